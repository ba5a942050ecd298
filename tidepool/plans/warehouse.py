"""The derived tables of one data folder, built lazily from the raw tables.

``Warehouse`` is the composition root of the batch jobs: decode -> de-duplicate
-> registry -> route -> metadata.  Every attribute is a lazy DataFrame, so a
job only pays for what its plan uses and Catalyst prunes the rest.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decode, metadata, route
from ..sources.tables import ChainData, input_fingerprint

# The raw tables that the staged factory and event tables are built from.
_STAGED_INPUTS = ("chain_logs", "metadata_calls")
# Folders whose warehouses one application keeps open at a time.
_MAX_OPEN = 8


class Warehouse:
    _open: dict[tuple, "Warehouse"] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """The session's warehouse for ``data_dir``, shared by every job that reads that folder.

        Decoding and de-duplicating the logs is the expensive, shuffled part of
        every report, and it does not depend on the report.  Jobs that open the
        same folder in one application therefore reuse the staged factory and
        event tables.  The key includes a fingerprint of the input files (path,
        length, modification time), so replaced or added files give a new
        warehouse and nothing stale is read.
        """
        key = (spark.sparkContext.applicationId, data_dir, input_fingerprint(spark, data_dir, _STAGED_INPUTS))
        found = cls._open.pop(key, None)
        if found is None:
            found = cls(spark, data_dir)
        cls._open[key] = found  # most recently used last
        while len(cls._open) > _MAX_OPEN:
            cls._open.pop(next(iter(cls._open)))
        return found

    def __init__(self, spark: SparkSession, data_dir: str, logs: DataFrame | None = None,
                 known_factory_events: DataFrame | None = None):
        """``logs`` replaces ``chain_logs`` (a block window or a stream's micro-batch);
        ``known_factory_events`` are creation events stored earlier, so pools
        created before that batch are still recognised."""
        self.spark = spark
        self.data_dir = data_dir
        self.raw = ChainData(spark, data_dir)
        self._logs = logs
        self._known = known_factory_events

    @property
    def logs(self) -> DataFrame:
        return self._logs if self._logs is not None else self.raw.chain_logs

    @cached_property
    def specs(self) -> DataFrame:
        return decode.event_specs(self.spark)

    @cached_property
    def storable_addresses(self) -> DataFrame:
        """Every pool, pair and factory: the emitters whose logs can be stored."""
        return (self.contracts.select("address")
                .unionByName(self.factory_events.select(F.col("factory_address").alias("address"))))

    @cached_property
    def unique_logs(self) -> DataFrame:
        """One decoded row per log key (removed logs dropped), logs with an event table winning key collisions."""
        return decode.unique_logs(self.logs, self.specs, self.contracts)

    @cached_property
    def factory_events(self) -> DataFrame:
        """Both factory tables stacked: one row per creation log (copies included; the registry keeps one).

        Materialized once: creation logs are few, and the registry, the set of
        storable emitters and the contract kinds all derive from them, so the
        logs are scanned for them once per job.
        """
        creation_specs = self.specs.filter(F.col("event").isin("PoolCreated", "PairCreated"))
        classified = decode.classify_logs(decode.clean_logs(self.logs), creation_specs)
        creations = classified.filter(F.col("event").isNotNull())
        events = route.factory_events(route.creation_events(decode.slot_values(creations)))
        events = self.materialize(events, "factory-events")
        if self._known is not None:
            events = events.unionByName(self._known.select(*events.columns))
        return events

    @cached_property
    def registry(self) -> DataFrame:
        """Pool registry from the factories (``discover_pools``)."""
        return metadata.discover_pools(self.factory_events)

    @cached_property
    def contracts(self) -> DataFrame:
        """(address, design) for every pool and pair."""
        return route.contract_registry(self.registry, metadata.pool_fields(self.raw.metadata_calls))

    @cached_property
    def assigned(self) -> DataFrame:
        """Unique logs with ``event_table`` (null when not stored)."""
        return route.assign_tables(self.unique_logs, self.contracts)

    @cached_property
    def stored_plan(self) -> DataFrame:
        """Stored events only, as a lazy plan.  De-duplicates just the logs that have an event table,
        which picks the same row per stored key as the full de-duplication in ``assigned``."""
        cand = decode.unique_logs(self.logs, self.specs, self.contracts, only_stored=True)
        return route.assign_tables(cand, self.contracts).filter(F.col("event_table").isNotNull())

    @cached_property
    def stored(self) -> DataFrame:
        """``stored_plan`` written once to the shared checkpoint folder and read back.

        A job reads its event tables several times (ledger, totals, labels,
        summaries); reading the written events cuts the decode lineage so the
        logs are decoded and shuffled once per job, and a lost executor re-reads
        files instead of recomputing the decode.
        """
        return self.materialize(self.stored_plan, "stored-events")

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        from .ingest import stage
        return stage(self.spark, df, name)

    def table(self, name: str) -> DataFrame:
        return route.event_table(self.stored, name)

    @cached_property
    def pool_metadata(self) -> DataFrame:
        return metadata.refresh_pool_metadata(self.raw.metadata_calls, self.registry)

    @cached_property
    def token_names(self) -> DataFrame:
        return metadata.clean_token_names(self.raw.metadata_calls)

    # -- enrichment -------------------------------------------------------

    def normalized(self, name: str) -> DataFrame:
        """An event table with amounts scaled by its pool's real decimals."""
        from ..operators.market import SCALED_COLUMNS, normalize_amounts
        df = self.table(name)
        if name not in SCALED_COLUMNS:
            return df
        return normalize_amounts(df, self.pool_metadata, name)

    def timed(self, name: str) -> DataFrame:
        """A scaled pool table with block timestamps from the headers."""
        from ..operators.market import attach_block_time
        return attach_block_time(self.normalized(name), self.raw.chain_blocks)

    @cached_property
    def pair_ids(self) -> DataFrame:
        """Pairs with any stored pair event."""
        return self.stored.filter(F.col("event_table").startswith("pair_")).select("pair_address").distinct()
