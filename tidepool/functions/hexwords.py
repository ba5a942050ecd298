"""Column expressions over ABI-encoded hex text.

Event payloads and call results are ``0x`` hex strings made of 32-byte words
(64 hex digits).  Everything here is a built-in Spark expression that stays
inside whole-stage codegen; 256-bit integers are converted to exact base-10
text with decimal limb arithmetic rather than a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = 64  # hex digits per 32-byte word
ZERO_ADDRESS = "0x" + "0" * 40
_HEX_DIGITS = "0123456789abcdef"
_HEX_INVERTED = "fedcba9876543210"


def try_cast(c: Column, type_name: str) -> Column:
    """Cast that gives null instead of raising on a bad value."""
    return c.try_cast(type_name)


def strip0x(c: Column) -> Column:
    """Hex text without its ``0x`` prefix, lower-cased."""
    return F.lower(F.regexp_replace(c, r"^0[xX]", ""))


def is_hex(c: Column) -> Column:
    """True when ``c`` is ``0x`` followed by hex digits only (possibly none)."""
    return c.rlike(r"^0[xX][0-9a-fA-F]*$")


def data_word(data: Column, i: int) -> Column:
    """The ``i``-th 32-byte word (0-based) of ``0x`` data, as 64 hex digits."""
    return F.lower(F.substring(data, 3 + WORD * i, WORD))


def n_words(data: Column) -> Column:
    """Number of whole words in ``0x`` data; fractional lengths give -1."""
    body = F.length(data) - 2
    return F.when(body % WORD == 0, (body / WORD).cast("int")).otherwise(F.lit(-1))


def topic_word(topics: Column, i: int) -> Column:
    """``topics[i]`` without its prefix, or null when absent."""
    return strip0x(F.get(topics, i))


def word_address(w: Column) -> Column:
    """Address held in the low 20 bytes of a word, ``0x`` + 40 lower-case hex."""
    return F.when(F.length(w) == WORD, F.concat(F.lit("0x"), F.substring(w, 25, 40)))


def _u64(h16: Column) -> Column:
    return F.conv(h16, 16, 10).cast("decimal(20,0)")


def _uint_small(w: Column) -> Column:
    """Unsigned value of a word as decimal(38,0), null when it does not fit."""
    hi = F.substring(w, 33, 16)
    lo = F.substring(w, 49, 16)
    v = F.try_add(F.try_multiply(_u64(hi), F.lit(str(2 ** 64)).cast("decimal(20,0)")), _u64(lo)).cast("decimal(38,0)")
    return F.when(F.substring(w, 1, 32) == F.lit("0" * 32), v)


def uint_decimal(w: Column) -> Column:
    """Unsigned 256-bit word -> decimal(38,0); null when wider than 38 digits."""
    return F.when(F.length(w) == WORD, _uint_small(w))


def int_decimal(w: Column) -> Column:
    """Two's-complement signed 256-bit word -> decimal(38,0); null when too wide."""
    negative = F.substring(w, 1, 1).isin(*"89abcdef")
    magnitude = F.try_add(_uint_small(F.translate(w, _HEX_DIGITS, _HEX_INVERTED)), F.lit(1))
    return F.when(F.length(w) == WORD,
                  F.when(negative, -magnitude.cast("decimal(38,0)")).otherwise(_uint_small(w)))


def small_int(w: Column, bits: int, signed: bool) -> Column:
    """Integer type of at most 32 bits (uint8, uint24, int24) from the low bytes of a word."""
    digits = bits // 4
    v = F.conv(F.substring(w, WORD - digits + 1, digits), 16, 10).cast("long")
    if signed:
        v = F.when(v >= 2 ** (bits - 1), v - 2 ** bits).otherwise(v)
    return F.when(F.length(w) == WORD, v.cast("int"))


# Exact base-10 text of a 256-bit word with built-in decimal arithmetic.
# The word is four unsigned 64-bit chunks c3..c0 (value = sum c_i * 2^(64 i));
# each power 2^(64 i) is written in base-10^18 limbs, so every partial product
# c_i * limb stays below 2^64 * 10^18 < 10^38 and fits decimal(38,0).
_LIMB_DIGITS = 18
_N_LIMBS = 5  # 90 digits, enough for 2^256


def _limbs_of(n: int) -> list[int]:
    base = 10 ** _LIMB_DIGITS
    return [(n // base ** k) % base for k in range(_N_LIMBS)]


_POW_LIMBS = [_limbs_of(2 ** (64 * i)) for i in range(4)]


def _dec(v: int) -> Column:
    return F.lit(str(v)).cast("decimal(38,0)")


def _magnitude_text(w: Column, plus_one: bool) -> Column:
    """Text of the unsigned value of 64 hex digits (plus one when asked)."""
    chunks = [F.conv(F.substring(w, 1 + 16 * (3 - i), 16), 16, 10).cast("decimal(38,0)") for i in range(4)]
    limbs = []
    for k in range(_N_LIMBS):
        terms = [chunks[i] * _dec(_POW_LIMBS[i][k]) for i in range(4) if _POW_LIMBS[i][k]]
        acc = terms[0] if terms else _dec(0)
        for t in terms[1:]:
            acc = acc + t
        if k == 0 and plus_one:
            acc = acc + _dec(1)
        limbs.append(acc.cast("decimal(38,0)"))
    base = _dec(10 ** _LIMB_DIGITS)

    def step(acc, x):
        v = (x + acc["c"]).cast("decimal(38,0)")
        r = F.pmod(v, base).cast("decimal(38,0)")
        return F.struct(((v - r) / base).cast("decimal(38,0)").alias("c"),
                        F.concat(F.lpad(r.cast("string"), _LIMB_DIGITS, "0"), acc["s"]).alias("s"))

    init = F.struct(_dec(0).alias("c"), F.lit("").alias("s"))
    text = F.aggregate(F.array(*limbs), init, step, lambda acc: F.regexp_replace(acc["s"], "^0+", ""))
    return F.when(text == "", F.lit("0")).otherwise(text)


def short_text(w: Column, signed: Column | bool) -> Column:
    """Base-10 text of a 256-bit word, null when it is wider than decimal(38,0).

    Most words are small: a magnitude below 2^64 (2^56 when negative) is
    converted in one step, and only longer ones take decimal arithmetic.
    """
    signed_col = signed if isinstance(signed, Column) else F.lit(bool(signed))
    low = F.substring(w, 49, 16)
    below_zero = -(F.conv(F.translate(low, _HEX_DIGITS, _HEX_INVERTED), 16, 10).cast("long") + 1)
    return F.when(F.length(w) == WORD,
                  F.when(F.startswith(w, F.lit("0" * 48)), F.conv(low, 16, 10))
                  .when(signed_col & F.startswith(w, F.lit("f" * 50)), below_zero.cast("string"))
                  .otherwise(F.when(signed_col, int_decimal(w)).otherwise(uint_decimal(w)).cast("string")))


def long_text(w: Column, signed: Column | bool) -> Column:
    """Base-10 text of a 256-bit word of any size, by base-10^18 limbs."""
    signed_col = signed if isinstance(signed, Column) else F.lit(bool(signed))
    negative = signed_col & F.substring(w, 1, 1).isin(*"89abcdef")
    inverted = F.translate(w, _HEX_DIGITS, _HEX_INVERTED)
    wide = F.when(negative, F.concat(F.lit("-"), _magnitude_text(inverted, True))).otherwise(
        _magnitude_text(w, False))
    return F.when(F.length(w) == WORD, wide)


def word_text(w: Column, signed: Column | bool) -> Column:
    """Exact base-10 text of a 256-bit word, signed (two's complement) or unsigned, at any size.

    Everything stays a built-in expression.
    """
    return F.coalesce(short_text(w, signed), long_text(w, signed))


def scaled(raw_text: Column, decimals: Column | int) -> Column:
    """Raw integer text divided by 10^decimals as a double; null stays null."""
    d = decimals if isinstance(decimals, Column) else F.lit(decimals)
    return try_cast(raw_text, "double") / F.pow(F.lit(10.0), d)


def price_from_sqrt(sqrt_text: Column) -> Column:
    """(sqrtPriceX96 / 2^96)^2 in raw token1 per raw token0; null for null or 0."""
    x = try_cast(sqrt_text, "double") / F.lit(float(2 ** 96))
    return F.when(x > 0, x * x)


def short_address(addr: Column) -> Column:
    """First 6 and last 4 characters: ``0x1234...abcd``."""
    return F.concat(F.substring(addr, 1, 6), F.lit("..."), F.substring(addr, -4, 4))


def canonical_address(c: Column) -> Column:
    """Lower-case address when ``c`` is 0x + exactly 40 hex digits, else null."""
    return F.when(c.rlike(r"^0[xX][0-9a-fA-F]{40}$"), F.concat(F.lit("0x"), F.lower(F.substring(c, 3, 40))))
