"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

The first filter holds the member keys, and each subsequent filter holds the false positives of the
previous one, until a filter has none. The cascade is then exact for every key in the universe it
was built over. It takes a few bytes per member key and evaluates as a column expression, so
lookups need no join.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.sources.scratch import materialized

# Filters are sent to every task, so cap their size. This limit fits about five million keys.
MAX_BITS = 2**27


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    hashes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys: DataFrame, size: int, num_negatives: int, seed: int
    ) -> BloomFilter:
        """Build a filter of ``size`` keys that expects fewer than ``size`` false positives.

        ``num_negatives`` is the number of non-member keys that will be tested against it.
        """
        num_hashes = 2 + ceil(log2(max(num_negatives / size, 1)))
        num_words = ceil(size * num_hashes / log(2) / 64)
        if num_words * 64 > MAX_BITS:
            raise ValueError(
                f"{size} keys need more than {MAX_BITS} bits; split the list"
            )
        bits = keys.select(
            F.explode(_bit_positions(F.col("key"), seed, num_hashes, num_words)).alias(
                "bit"
            )
        )
        words = bits.groupBy(F.expr("bit div 64")).agg(
            F.expr("bit_or(shiftleft(1L, bit % 64))")
        )
        words_by_index = dict(words.collect())
        return cls(
            seed,
            num_hashes,
            tuple(words_by_index.get(index, 0) for index in range(num_words)),
        )

    def passes(self, key: Column) -> Column:
        # A string is much faster to send to the JVM than a list; the split is constant-folded.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )
        return F.forall(
            _bit_positions(key, self.seed, self.hashes, len(self.words)),
            lambda bit: F.getbit(words[F.shiftright(bit, 6)], bit % 64) == 1,
        )


@dataclass(frozen=True)
class BloomFilterCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, members: DataFrame, universe: DataFrame) -> BloomFilterCascade:
        """Build a cascade separating ``members`` from the rest of ``universe`` by non-null ``key``."""
        levels = []
        with ExitStack() as stack:
            positives = stack.enter_context(
                materialized(members.select("key").distinct())
            )
            negatives, num_negatives = (
                universe,
                universe.agg(F.approx_count_distinct("key")).first()[0],
            )
            while size := positives.count():
                levels.append(
                    BloomFilter.of(positives, size, num_negatives, seed=len(levels))
                )
                matches = negatives.filter(levels[-1].passes(F.col("key"))).select(
                    "key"
                )
                false_positives = matches.distinct().join(positives, "key", "left_anti")
                positives, negatives, num_negatives = (
                    stack.enter_context(materialized(false_positives)),
                    positives,
                    size,
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test a key from the universe for membership. Each level corrects the previous one."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def _bit_positions(key: Column, seed: int, num_hashes: int, num_words: int) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(num_hashes)),
        lambda i: F.pmod(F.xxhash64(F.lit(seed), i, key), F.lit(num_words * 64)).cast(
            "int"
        ),
    )
