"""A blocked Bloom filter as plain column expressions.

Each key touches one 64-bit word. The filter has a fixed size, so it can always be sent to every
task; with very many keys it lets more strangers pass, never fewer members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of the filter: 512 KB, whatever the number of keys.
BLOCKS = 1 << 16

#: Bits that a key sets in its word.
BITS_PER_KEY = 5


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _mask(key: Column) -> Column:
    """The bits of a key within its word, from a second hash."""
    second = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(second, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def bloom_filter(keys: DataFrame, column: str, blocks: int = BLOCKS) -> DataFrame:
    """One row with the filter's words in order, as ``words``."""
    words = keys.select(_block(F.col(column), blocks).alias("block"), _mask(F.col(column)).alias("word"))
    empty = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"), F.lit(0).cast("long").alias("word"))
    merged = words.union(empty).groupBy("block").agg(F.bit_or("word").alias("word"))
    return merged.agg(F.transform(F.sort_array(F.collect_list(F.struct("block", "word"))), lambda x: x["word"]).alias("words"))


def may_contain(words: DataFrame, key: Column, blocks: int = BLOCKS) -> Column:
    """False only for keys that are not in the filter."""
    mask = _mask(key)
    return F.get(words.scalar(), _block(key, blocks)).bitwiseAND(mask) == mask
