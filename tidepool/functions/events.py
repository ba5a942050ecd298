"""The standard event layouts the decoder knows.

Each layout is (design, event name, arguments), every argument being
(name, Solidity type, indexed).  ``design`` says which kind of contract emits
it: ``token`` events (ERC-20 Transfer and Approval) are decoded for every
emitter; ``pool`` events belong to concentrated-liquidity pools, ``pair``
events to constant-product pairs, ``factory`` events to the two factories.
The layouts are the public interface definitions of those contracts.
"""

from __future__ import annotations

from .keccak import keccak_hex

# Standard event definitions: design, name, [(argument, type, indexed), ...].
STANDARD_EVENTS = [
    ("token", "Transfer", [("from", "address", True), ("to", "address", True), ("value", "uint256", False)]),
    ("token", "Approval", [("owner", "address", True), ("spender", "address", True), ("value", "uint256", False)]),
    ("pool", "Swap", [("sender", "address", True), ("recipient", "address", True), ("amount0", "int256", False),
                      ("amount1", "int256", False), ("sqrtPriceX96", "uint160", False),
                      ("liquidity", "uint128", False), ("tick", "int24", False)]),
    ("pool", "Mint", [("sender", "address", False), ("owner", "address", True), ("tickLower", "int24", True),
                      ("tickUpper", "int24", True), ("amount", "uint128", False), ("amount0", "uint256", False),
                      ("amount1", "uint256", False)]),
    ("pool", "Burn", [("owner", "address", True), ("tickLower", "int24", True), ("tickUpper", "int24", True),
                      ("amount", "uint128", False), ("amount0", "uint256", False), ("amount1", "uint256", False)]),
    ("pool", "Collect", [("owner", "address", True), ("recipient", "address", False), ("tickLower", "int24", True),
                         ("tickUpper", "int24", True), ("amount0", "uint128", False), ("amount1", "uint128", False)]),
    ("pool", "Flash", [("sender", "address", True), ("recipient", "address", True), ("amount0", "uint256", False),
                       ("amount1", "uint256", False), ("paid0", "uint256", False), ("paid1", "uint256", False)]),
    ("pair", "Swap", [("sender", "address", True), ("amount0In", "uint256", False), ("amount1In", "uint256", False),
                      ("amount0Out", "uint256", False), ("amount1Out", "uint256", False), ("to", "address", True)]),
    ("pair", "Mint", [("sender", "address", True), ("amount0", "uint256", False), ("amount1", "uint256", False)]),
    ("pair", "Burn", [("sender", "address", True), ("amount0", "uint256", False), ("amount1", "uint256", False),
                      ("to", "address", True)]),
    ("pair", "Sync", [("reserve0", "uint112", False), ("reserve1", "uint112", False)]),
    ("factory", "PoolCreated", [("token0", "address", True), ("token1", "address", True), ("fee", "uint24", True),
                                ("tickSpacing", "int24", False), ("pool", "address", False)]),
    ("factory", "PairCreated", [("token0", "address", True), ("token1", "address", True), ("pair", "address", False),
                                ("", "uint256", False)]),
]

MAX_TOPIC_ARGS = 3  # indexed arguments live in topics[1..3]
MAX_DATA_WORDS = 5  # the widest payload above (pool Swap) has five words
N_SLOTS = MAX_TOPIC_ARGS + MAX_DATA_WORDS


def signature(name: str, args) -> str:
    """Canonical ``Name(type1,type2,...)`` text."""
    return f"{name}({','.join(t for _, t, _ in args)})"


def kind_of(sol_type: str) -> str:
    """Decoding kind of a Solidity type: address, int or uint."""
    if sol_type == "address":
        return "address"
    return "int" if sol_type.startswith("int") else "uint"


def slot_layout(args) -> tuple[int, int, list, list, list[int]]:
    """Where an event's ``(name, type, indexed)`` arguments stand.

    Slots 0-2 are topics[1..3]; slots 3-7 are data words 0-4.  Returns the number
    of indexed and other arguments, each slot's argument name (null when unused)
    and kind, and the slot of each argument.
    """
    names, kinds = [None] * N_SLOTS, [None] * N_SLOTS
    order = []
    t_i = d_i = 0
    for arg_name, sol_type, indexed in args:
        if indexed:
            slot = t_i
            t_i += 1
        else:
            slot = MAX_TOPIC_ARGS + d_i
            d_i += 1
        names[slot], kinds[slot] = arg_name, kind_of(sol_type)
        order.append(slot)
    return t_i, d_i, names, kinds, order


def spec_rows() -> list[tuple]:
    """One row per standard event with its topic and per-slot layout."""
    rows = []
    for design, name, args in STANDARD_EVENTS:
        sig = signature(name, args)
        rows.append((keccak_hex(sig), design, name, sig, *slot_layout(args)))
    return rows


SPEC_SCHEMA = ("topic0 string, spec_design string, event string, signature string, n_indexed int, "
               "n_data int, slot_names array<string>, slot_kinds array<string>, arg_order array<int>")
