"""Keccak-256 as used for event topics and function selectors.

This is the original Keccak submission padding (domain byte 0x01), not the
standardised SHA3-256 (domain byte 0x06) that ``hashlib`` offers.  It only
ever runs on a handful of distinct signature strings, never per log row, so a
plain-Python permutation is fast enough.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MASK = (1 << 64) - 1
_RATE = 136  # bytes absorbed per block for a 256-bit output

# Round constants of Keccak-f[1600], generated by the LFSR x^8+x^6+x^5+x^4+1.
def _round_constants() -> list[int]:
    out, r = [], 1
    for _ in range(24):
        c = 0
        for j in range(7):
            if r & 1:
                c |= 1 << ((1 << j) - 1)
            r = ((r << 1) ^ 0x71) & 0xFF if r & 0x80 else (r << 1) & 0xFF
        out.append(c)
    return out


# Rotation offsets, generated from the (x, y) -> (y, 2x + 3y) walk.
def _rotations() -> list[list[int]]:
    rot = [[0] * 5 for _ in range(5)]
    x, y = 1, 0
    for t in range(24):
        rot[x][y] = ((t + 1) * (t + 2) // 2) % 64
        x, y = y, (2 * x + 3 * y) % 5
    return rot


_RC = _round_constants()
_ROT = _rotations()


def _rol(v: int, n: int) -> int:
    return ((v << n) | (v >> (64 - n))) & _MASK if n else v


def _permute(a: list[list[int]]) -> None:
    for rc in _RC:
        c = [a[x][0] ^ a[x][1] ^ a[x][2] ^ a[x][3] ^ a[x][4] for x in range(5)]
        d = [c[(x - 1) % 5] ^ _rol(c[(x + 1) % 5], 1) for x in range(5)]
        for x in range(5):
            for y in range(5):
                a[x][y] ^= d[x]
        b = [[0] * 5 for _ in range(5)]
        for x in range(5):
            for y in range(5):
                b[y][(2 * x + 3 * y) % 5] = _rol(a[x][y], _ROT[x][y])
        for x in range(5):
            for y in range(5):
                a[x][y] = b[x][y] ^ ((~b[(x + 1) % 5][y]) & b[(x + 2) % 5][y])
        a[0][0] ^= rc


def keccak256(data: bytes) -> bytes:
    """Keccak-256 digest of ``data``."""
    padded = bytearray(data)
    padded.append(0x01)
    while len(padded) % _RATE:
        padded.append(0)
    padded[-1] |= 0x80
    a = [[0] * 5 for _ in range(5)]
    for off in range(0, len(padded), _RATE):
        block = padded[off:off + _RATE]
        for i in range(_RATE // 8):
            a[i % 5][i // 5] ^= int.from_bytes(block[8 * i:8 * i + 8], "little")
        _permute(a)
    return b"".join(a[i % 5][i // 5].to_bytes(8, "little") for i in range(4))


def keccak_hex(text: str) -> str:
    """``0x`` + 64 lower-case hex digits of the Keccak-256 of UTF-8 ``text``."""
    return "0x" + keccak256(text.encode("utf-8")).hex()


def selector_hex(signature: str) -> str:
    """First four bytes of the Keccak-256 of a function signature, as ``0x`` hex."""
    return keccak_hex(signature)[:10]


@F.pandas_udf(T.StringType())
def keccak_hex_udf(texts: pd.Series) -> pd.Series:
    """Arrow-batched Keccak-256 of a text column; apply it to distinct values."""
    return texts.map(lambda s: None if s is None else keccak_hex(s))
