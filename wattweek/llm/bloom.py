"""A blocked Bloom filter as a small table, to thin out rows before an exact join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each block is one 64-bit word; keys share a block four by four and set four bits each.
KEYS_PER_BLOCK = 4
BITS_PER_KEY = 4
#: At most 2^20 blocks (8 MB) are broadcast; with more keys only more false positives pass.
MAX_BLOCKS = 1 << 20


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """The key's bits within its block."""
    spread = F.xxhash64(key, F.lit(1))
    bits = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(spread, 6 * i).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def blocked_bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """(block, set_bits) of the keys; blocks without keys are left out."""
    return keys.groupBy(_block(F.col(key), blocks).alias("block")).agg(F.bit_or(_bits(F.col(key))).alias("set_bits"))


def possibly_listed(rows: DataFrame, keys: DataFrame, key: str, n_keys: int) -> DataFrame:
    """The rows whose ``key`` may be among the ``n_keys`` keys: all that are, and a few others."""
    blocks = min(MAX_BLOCKS, n_keys // KEYS_PER_BLOCK + 1)
    bloom = F.broadcast(blocked_bloom_filter(keys, key, blocks))
    own = rows.withColumn("block", _block(F.col(key), blocks))
    found = own.join(bloom, "block").where(F.col("set_bits").bitwiseAND(_bits(F.col(key))) == _bits(F.col(key)))
    return found.select(rows.columns)
