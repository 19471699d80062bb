"""Exact deduplication with salted aggregation to handle skew, using only Spark SQL functions.

Identical texts are aggregated in three stages. The full text is part of the grouping key in every stage, so
digests only route rows and a hash collision cannot produce a false duplicate:

1. locally, by partial aggregation within each input partition, which emits one row per distinct text;
2. per digest and salt, which spreads the partial aggregates of a frequent text across many tasks;
3. globally, by merging the per-salt aggregates.

Only the most frequent digests are salted. All other texts are fully aggregated after the second stage, so they
avoid a second shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.functions.scalars import columns
from txguard.llm.frames import (
    TEXT,
    broadcast_if_small,
    select_id_and_text,
    most_frequent,
    drop_duplicate_rows,
)
from txguard.llm.id_joins import anti_join_by_doc_id
from txguard.storage.scratch import materialize

_MERGE_AGGREGATES = {"keep_id": "max(keep_id)", "group_size": "sum(group_size)"}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame,
    salts: int = 64,
    max_salted: int = 100_000,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest`` for each input row.

    Rows are grouped by exact text, treating null as empty, and the largest id in each group is kept.
    Duplicate rows all count towards ``group_size`` and get the same result. A row with a null id is kept only
    if every id in its group is null. At most ``max_salted`` digests are salted, which bounds the broadcast size.
    """
    texts = select_id_and_text(docs).withColumn("digest", digest(F.col("text")))
    digests = materialize(texts.drop("text"), "digests")
    duplicate_counts = materialize(
        digests.groupBy("digest").agg(*columns({"n": "count(*)"})).filter("n > 1"),
        "repeated",
    )
    hot_keys = most_frequent(duplicate_counts, max_salted)

    partials = _aggregate_by_salt(texts, hot_keys, salts).withColumn(
        "text", F.expr("if(salt IS NULL, NULL, text)")
    )
    partials = materialize(partials, "salt-winners")
    merged = materialize(
        _merge_salted_aggregates(partials.filter("salt IS NOT NULL")).drop("text"),
        "global-winners",
    )
    groups = merged.unionByName(partials.filter("salt IS NULL").drop("salt", "text"))

    collisions = materialize(
        groups.groupBy("digest").count().filter("count > 1").select("digest"),
        "shared-digests",
    )
    if collisions.isEmpty():
        members = digests.join(groups, "digest")
    else:
        # Resolve hash collisions by adding the full text to the join key for the affected rows.
        collisions = broadcast_if_small(collisions)
        colliding = texts.join(collisions, "digest")
        resolved_groups = materialize(
            _merge_salted_aggregates(_aggregate_by_salt(colliding, hot_keys, salts)),
            "ambiguous-groups",
        )
        members = digests.join(
            groups.join(collisions, "digest", "left_anti"), "digest"
        ).unionByName(colliding.join(resolved_groups, ["digest", "text"]).drop("text"))
    return members.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id per group and preserving all columns."""
    duplicates = materialize(
        find_exact_duplicates(docs).filter("NOT kept").select("doc_id", "digest"),
        "dropped",
    )
    return anti_join_by_doc_id(
        drop_duplicate_rows(docs),
        duplicates,
        sha256(F.expr(TEXT)) == duplicates["digest"],
    )


def _aggregate_by_salt(texts: DataFrame, hot_keys: DataFrame, salts: int) -> DataFrame:
    """Aggregate to one row per distinct text and ``salt``. The salt is null unless the digest is in ``hot_keys``."""
    salted = texts.join(F.broadcast(hot_keys), "digest", "left").selectExpr(
        "digest",
        f"if(n IS NULL, NULL, spark_partition_id() % {salts}) AS salt",
        "text",
        "doc_id AS keep_id",
        "1L AS group_size",
    )
    return salted.groupBy("digest", "salt", "text").agg(*columns(_MERGE_AGGREGATES))


def _merge_salted_aggregates(partials: DataFrame) -> DataFrame:
    return partials.groupBy("digest", "text").agg(*columns(_MERGE_AGGREGATES))
