"""Semi and anti joins that avoid shuffling wide unmatched rows, even when the keys are too large to broadcast.

The keys are summarised in a split-block Bloom filter (Putze et al., 2007): one hash selects a block of eight words, and
another sets one bit in each of them. Spark's built-in runtime filter is no substitute, since it is planned only when
the key side is small.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmill.operators.joining import fits_broadcast
from ballotmill.operators.shaping import with_pushdown_barrier

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16

# Maximum filter size. Holds 32 million keys at a 0.1% false positive rate, or 64 million at 3%.
MAX_FILTER_BYTES = 64 << 20

_WORDS, _BLOCK_BYTES = 8, 64


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return all rows that match `keys` on its columns, plus a few false positives, without shuffling `rows`."""
    return split_by_bloom_filter(rows, keys, max_bytes)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches of `keys` and definite non-matches. The comparison is null-safe."""
    num_blocks = (
        min(keys.count() * BITS_PER_KEY // 8, max_bytes - 1) // _BLOCK_BYTES + 1
    )
    block_index = F.pmod(F.xxhash64(*keys.columns), F.lit(num_blocks)).cast("int")
    bit_hash = F.xxhash64(F.lit(1), *keys.columns)
    bit_positions = (
        F.shiftright(bit_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS)
    )
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]

    word_cols = [f"word_{word}" for word in range(_WORDS)]
    empty_blocks = keys.sparkSession.range(num_blocks).select(
        "id", *[F.lit(0)] * _WORDS
    )
    by_block = (
        keys.select(block_index, *masks)
        .union(empty_blocks)
        .toDF("block", *word_cols)
        .groupBy("block")
    )
    blocks = by_block.agg(F.array(*map(F.bit_or, word_cols)).alias("words"))
    bloom_filter = blocks.agg(
        F.sort_array(F.collect_list(F.struct("block", "words")))["words"]
    ).scalar()

    probed = with_pushdown_barrier(
        rows.withColumn("filter_block", F.get(bloom_filter, block_index)),
        "filter_block",
    )
    bit_checks = (
        F.get("filter_block", word).bitwiseAND(mask) != 0
        for word, mask in enumerate(masks)
    )
    might_match = reduce(and_, bit_checks)
    return probed.where(might_match).drop("filter_block"), probed.where(
        ~might_match
    ).drop("filter_block")


def semi_join(
    rows: DataFrame, keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that match the materialized table `keys` on all of its columns.

    The keys are broadcast if they are small enough. Otherwise a Bloom filter prunes the rows during the scan,
    and an exact join removes the false positives.
    """
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), keys.columns, "left_semi")
    return apply_bloom_filter(rows, keys, max_bytes).join(
        keys.hint("merge"), keys.columns, "left_semi"
    )


def anti_join(
    rows: DataFrame, keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that `semi_join` excludes. Only rows passing the Bloom filter are shuffled for the exact join."""
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), keys.columns, "left_anti")
    possible_matches, non_matches = split_by_bloom_filter(rows, keys, max_bytes)
    return possible_matches.join(
        keys.hint("merge"), keys.columns, "left_anti"
    ).unionByName(non_matches)
