"""A Bloom filter of bounded size, which thins a scan before anything is shuffled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.sources.scratch import materialize

# Every task receives up to this many 64-bit words. With a word per key, about one other key in
# ten thousand passes; with six keys per word, one in a hundred.
MAX_WORDS = 2**20
_BITS_PER_KEY = 5


def may_be_among(keys: DataFrame, reused: bool = False) -> Column:
    """A condition on columns named as in ``keys``, true for all of its rows and for few others.

    Each job that tests it builds the filter anew, unless it is ``reused``: then it is materialized.
    """
    words = min(max(keys.count(), 1), MAX_WORDS)
    hashed = F.xxhash64(
        *(F.col(key.name).try_cast(key.dataType) for key in keys.schema)
    )
    place = F.pmod(F.shiftright(hashed, 6 * _BITS_PER_KEY), F.lit(words))
    shifts = (
        F.shiftright(hashed, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), shift) for shift in shifts
    )
    mask = reduce(lambda some, more: some.bitwiseOR(more), bits)
    blank = keys.sparkSession.range(words).selectExpr("id AS place", "0L AS word")
    marks = blank.union(keys.select(place, mask))
    marked = marks.groupBy("place").agg(F.bit_or("word").alias("word"))
    ordered = F.sort_array(F.collect_list(F.struct("place", "word")))
    whole = marked.agg(ordered["word"].alias("words"))
    bitmap = (materialize(whole) if reused else whole).scalar()
    # A filter hashes the key anew for each mention, so the mask is named only once.
    return F.bitwise_not(bitmap[place]).bitwiseAND(mask) == 0
