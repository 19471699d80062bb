import pytest

from tests.llm.support import sort_nulls_first, with_conflicting_columns
from tests.support import explain_plan, settings
from txguard.llm.frames import MAX_BROADCAST_ROWS_SETTING
from txguard.llm.id_joins import (
    anti_join_by_doc_id,
    join_by_doc_id,
    split_by_bloom_filter,
)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    docs = spark.range(100_000).toDF("doc_id")
    lookup = spark.range(0, 100_000, 5).selectExpr("int(id) AS doc_id")
    candidates, unmatched = (
        set(df.toArrow()["doc_id"].to_pylist())
        for df in split_by_bloom_filter(docs, lookup, 20_000)
    )
    assert set(range(0, 100_000, 5)) <= candidates and len(candidates) < 20_800
    assert unmatched == set(range(100_000)) - candidates


def test_bloom_filter_is_skipped_when_it_would_saturate(spark):
    candidates, unmatched = split_by_bloom_filter(
        spark.range(9).toDF("doc_id"), spark.range(3).toDF("doc_id"), 10**10
    )
    assert (candidates.count(), unmatched.count()) == (
        9,
        0,
    ) and "Broadcast" not in explain_plan(candidates)


@pytest.mark.parametrize("max_broadcast", ["100", "0"], ids=["broadcast", "sieved"])
def test_joins_handle_null_and_duplicate_ids_and_conflicting_columns(
    spark, max_broadcast
):
    ids = spark.sql(
        "SELECT explode(array(NULL, -7L, 1L, 1L, 2L, 2L, 3L)) AS doc_id, 0 AS block, 0 AS bitmap"
    )
    docs = with_conflicting_columns(ids)
    lookup = spark.sql("SELECT explode(array(NULL, -7L, 1L, 3L, 3L, 9L)) AS doc_id")
    with settings(spark, {MAX_BROADCAST_ROWS_SETTING: max_broadcast}):
        results = (
            join_by_doc_id(docs, lookup),
            anti_join_by_doc_id(docs, lookup),
            anti_join_by_doc_id(docs, lookup, lookup["doc_id"] > 1),
        )
    assert all(result.columns == docs.columns for result in results)
    assert [
        [row[0] for row in sort_nulls_first(result.collect())] for result in results
    ] == [
        [-7, 1, 1, 3, 3],
        [2, 2],
        [None, -7, 1, 1, 2, 2],
    ]
