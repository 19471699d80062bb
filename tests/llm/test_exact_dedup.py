import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    sort_nulls_first,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, explain_plan
from txguard.llm import exact_dedup
from txguard.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from txguard.llm.queries import load_reference_sql, exact_duplicate_groups

# A third of the generated rows share one text (a hot key); the other texts differ only slightly.
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (100 + n, "hot" if n % 3 == 0 else ["Hot", "hot ", "ho", "é", "é"][n % 5])
        for n in range(300)
    ),
]


def brute_force_duplicates(rows) -> list[tuple]:
    expected = []
    for doc_id, text in rows:
        duplicate_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in duplicate_ids if other_id is not None),
            default=None,
        )
        expected.append((doc_id, keep_id, len(duplicate_ids), doc_id == keep_id))
    return sort_nulls_first(expected)


@pytest.mark.parametrize("max_salted", [0, 1, 1000])
def test_groups_do_not_depend_on_which_digests_are_salted(
    spark, max_salted, no_broadcasts
):
    result = find_exact_duplicates(
        with_conflicting_columns(create_corpus_df(spark, ROWS).repartition(7)),
        3,
        max_salted,
    )
    assert sort_nulls_first(result.drop("digest").collect()) == brute_force_duplicates(
        ROWS
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    result = find_exact_duplicates(
        create_corpus_df(spark, ROWS).repartition(7),
        salts=3,
        max_salted=1,
        digest=F.length,
    )
    assert sort_nulls_first(result.drop("digest").collect()) == brute_force_duplicates(
        ROWS
    )


def test_all_aggregates_group_by_text_without_python_udfs(spark):
    docs = create_corpus_df(spark, ROWS).withColumn("digest", F.md5("text"))
    hot_digests = docs.selectExpr("digest", "2 AS n").limit(1)
    plan = explain_plan(
        exact_dedup._merge_salted_aggregates(
            exact_dedup._aggregate_by_salt(docs, hot_digests, 4)
        )
    )
    grouping_keys = re.findall(r"HashAggregate\(keys=\[(.*?)\]", plan)
    assert (
        len(grouping_keys) == 4
        and all("text" in keys for keys in grouping_keys)
        and "salt" in grouping_keys[-1]
    )
    assert not re.search("Python|Arrow", plan)


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = with_conflicting_columns(create_corpus_df(spark, ROWS))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.text or "" for row in deduplicated.collect()) == sorted(
        {text or "" for _, text in ROWS}
    )
    assert {row.doc_id for row in deduplicated.collect()} == {
        keep_id for _, keep_id, *_ in brute_force_duplicates(ROWS)
    }


def test_dedup_returns_same_rows_when_dropped_ids_exceed_broadcast_limit(
    spark, no_broadcasts
):
    deduplicated = drop_exact_duplicates(
        with_conflicting_columns(create_corpus_df(spark, ROWS))
    ).collect()
    assert sorted(row.text or "" for row in deduplicated) == sorted(
        {text or "" for _, text in ROWS}
    )
    assert {row.doc_id for row in deduplicated} == {
        keep_id for _, keep_id, *_ in brute_force_duplicates(ROWS)
    }


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_corpus_df(spark, [])).isEmpty()


def test_exact_duplicate_groups(spark, data_dir, definitions):
    expected = (
        definitions(data_dir)
        .connection.sql(load_reference_sql("exact_duplicate_groups"))
        .to_arrow_table()
    )
    assert_same_rows(exact_duplicate_groups(spark, data_dir), expected)
