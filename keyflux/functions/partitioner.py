"""The partition that producers choose for a keyed record, as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the 32-bit murmur2 hash with the seed that producers use.
SEED = 0x9747B28C
FACTOR = 0x5BD1E995
LOW_32 = 0xFFFFFFFF


def _times(x: Column) -> Column:
    """The low 32 bits of `x` times the factor; the whole product fits a long."""
    return (x * F.lit(FACTOR)).bitwiseAND(F.lit(LOW_32))


def _folded(x: Column, bits: int) -> Column:
    return x.bitwiseXOR(F.shiftright(x, bits))


def _number(octets: Column) -> Column:
    """Up to four octets in hexadecimal as a number, the first octet lowest."""
    pairs = [F.substring(F.rpad(octets, 8, "0"), at, 2) for at in (7, 5, 3, 1)]
    return F.conv(F.concat(*pairs), 16, 10).cast("long")


def key_hash(key: Column) -> Column:
    """Murmur2 hash of a text's UTF-8 bytes with the sign bit cleared; null for null."""
    octets = F.hex(key)
    blocks = F.transform(F.regexp_extract_all(octets, F.lit("[0-9A-F]{8}"), F.lit(0)), lambda x: _times(_number(x)))
    start = F.lit(SEED).bitwiseXOR(F.octet_length(key).cast("long"))
    body = F.aggregate(blocks, start, lambda h, x: _times(h).bitwiseXOR(_times(_folded(x, 24))))
    rest = F.substring_index(F.regexp_replace(octets, "[0-9A-F]{8}", " "), " ", -1)
    # One step in each transform, so that what a step uses twice is computed once.
    ended = F.transform(F.array(body), lambda h: F.when(rest == "", h).otherwise(_times(h.bitwiseXOR(_number(rest)))))
    mixed = F.transform(ended, lambda h: _times(_folded(h, 13)))
    return F.get(mixed, F.lit(0)).bitwiseXOR(F.shiftright(F.get(mixed, F.lit(0)), 15)).bitwiseAND(F.lit(0x7FFFFFFF))


def producer_partition(key: Column, partitions: Column, unkeyed: Column) -> Column:
    """Which of `partitions` a record goes to: by its key, or by the number `unkeyed` if it has none."""
    return F.pmod(F.coalesce(key_hash(key), unkeyed), partitions).cast("int")
