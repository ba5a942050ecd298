"""Readers for the raw chain tables, with explicit schemas.

Every boundary uses a declared ``StructType``: an inferred numeric type could
not hold a 256-bit integer, and a declared schema lets Parquet prune columns
and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "chain_logs": _schema(("address", S), ("topics", T.ArrayType(S)), ("data", S), ("block_number", L),
                          ("transaction_hash", S), ("transaction_index", I), ("log_index", I), ("removed", B)),
    "chain_txs": _schema(("hash", S), ("block_number", L), ("transaction_index", I), ("from_address", S),
                         ("to_address", S), ("value", S), ("input", S), ("gas", L), ("gas_price", L), ("nonce", L)),
    "tx_receipts": _schema(("transaction_hash", S), ("block_number", L), ("contract_address", S), ("status", I),
                           ("gas_used", L), ("effective_gas_price", L)),
    "call_traces": _schema(("transaction_hash", S), ("trace", S)),
    "chain_blocks": _schema(("block_number", L), ("block_timestamp", T.TimestampType()), ("block_hash", S)),
    "contract_abis": _schema(("contract_address", S), ("abi_json", S), ("is_verified", B), ("file_path", S),
                             ("file_size", L)),
    "metadata_calls": _schema(("target", S), ("method", S), ("success", B), ("data", S)),
    "scan_ranges": _schema(("pair_address", S), ("start_block", L), ("end_block", L), ("status", S),
                           ("events_found", L)),
    "v1_event_lines": _schema(("file_name", S), ("line", S)),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def input_fingerprint(spark: SparkSession, data_dir: str, names) -> tuple:
    """(files, bytes, newest change, hash of every file's path, length and time) of the named tables.

    Listed with the ``binaryFile`` source without reading any content, and
    reduced to one row on the executors, so the listing of a large table never
    travels to the driver.
    """
    paths = [os.path.join(data_dir, f"{n}.parquet") for n in names]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select("path", "length", "modificationTime"))
    row = files.agg(F.count(F.lit(1)), F.sum("length"), F.max("modificationTime"),
                    F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return tuple(row)


class ChainData:
    """Lazy accessors for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
