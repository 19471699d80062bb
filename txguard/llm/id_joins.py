"""Join documents to a narrow lookup table of ids while avoiding a shuffle of unmatched documents' text.

Small lookups are broadcast. For larger ones, a blocked Bloom filter (Putze, Sanders and Singler, 2007) of at
most 64 MB prefilters the documents before the shuffle. The join removes false positives, so the filter never
affects the result. The implementation uses only Spark SQL functions.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.llm.frames import max_broadcast_rows

_BLOCK_BITS = 1 << 15
_MAX_BLOCKS = 1 << 14
_PROBES = 3
# The false positive rate is about 0.5% at 16 bits per id. At 2 it is about 50%, and the filter is not worth building.
_BITS_PER_ID, _LEAST_BITS_PER_ID = 16, 2


def join_by_doc_id(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join documents to a narrow, materialized lookup table on ``doc_id``. Null ids never match."""
    n_ids = lookup.count()
    if n_ids <= max_broadcast_rows(docs.sparkSession):
        return docs.join(F.broadcast(lookup), "doc_id")
    return split_by_bloom_filter(docs, lookup, n_ids)[0].join(lookup, "doc_id")


def anti_join_by_doc_id(
    docs: DataFrame, lookup: DataFrame, extra_condition: Column | bool = True
) -> DataFrame:
    """Anti join documents to a materialized lookup table on ``doc_id`` and ``extra_condition``, keeping all columns.

    The id comparison is null-safe, so null ids match each other.
    """
    n_ids = lookup.count()
    join_condition = docs["doc_id"].eqNullSafe(lookup["doc_id"]) & extra_condition
    if n_ids <= max_broadcast_rows(docs.sparkSession):
        return docs.join(F.broadcast(lookup), join_condition, "left_anti")
    candidates, unmatched = split_by_bloom_filter(docs, lookup, n_ids)
    return unmatched.union(candidates.join(lookup, join_condition, "left_anti"))


def split_by_bloom_filter(
    docs: DataFrame, lookup: DataFrame, n_ids: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches for the ``n_ids`` ids in ``lookup``."""
    if n_ids * _LEAST_BITS_PER_ID > _MAX_BLOCKS * _BLOCK_BITS:
        return docs, docs.limit(0)
    n_blocks = min(n_ids * _BITS_PER_ID // _BLOCK_BITS + 1, _MAX_BLOCKS)

    def hash_to_positions(df: DataFrame) -> tuple[Column, list[Column]]:
        sizes = [n_blocks, *[_BLOCK_BITS] * _PROBES]
        doc_id = df["doc_id"].cast("bigint")
        block, *bits = (
            F.pmod(F.xxhash64(F.lit(seed), doc_id), size)
            for seed, size in enumerate(sizes)
        )
        return block, bits

    block, bits = hash_to_positions(lookup)
    set_bits = lookup.select(
        block.alias("block"), F.explode(F.array(*bits)).alias("bit")
    )
    blocks = F.broadcast(
        set_bits.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )

    block, bits = hash_to_positions(docs)
    might_contain = reduce(
        operator.and_,
        (_is_set(blocks["bitmap"], bit) for bit in bits),
        block == blocks["block"],
    )
    return docs.join(blocks, might_contain, "left_semi"), docs.join(
        blocks, might_contain, "left_anti"
    )


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.substring(bitmap, F.shiftright(bit, 3).cast("int") + 1, 1)
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
