"""The email address in these rows is synthetic."""

import re
from collections import defaultdict

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    reference_token_ids,
    sort_nulls_first,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import settings
from txguard.llm.frames import MAX_BROADCAST_ROWS_SETTING
from txguard.llm.personal_data.spans import find_base_spans
from txguard.storage.scratch import materialize


def outputs(spark, docs_df, data_dir: str) -> list:
    results = [docs_df]
    for name, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    return results[1:]


@pytest.mark.parametrize(
    "changes", [{}, {MAX_BROADCAST_ROWS_SETTING: "0"}], ids=["broadcast", "sieved"]
)
def test_each_stage_processes_previous_stage_output(
    spark, data_dir, sample_texts, changes
):
    plain_texts = (
        text
        for text in dict.fromkeys(sample_texts.values())
        if re.fullmatch(r"[A-Za-z,.\s]+", text)
    )
    clean_text, other_text, *_ = (
        text for text in plain_texts if len(set(text.split())) > 300
    )
    low_quality_text = "!! ".join(clean_text.upper().split())
    injected_rows = enumerate(
        [
            clean_text,
            clean_text,
            f"{clean_text} More.",
            f"{other_text} jo@example.org",
            low_quality_text,
        ],
        10,
    )
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [*EDGE_CASE_ROWS, *injected_rows]).selectExpr(
            "*", "1L * length(text) AS n_chars"
        )
    )
    with settings(spark, changes):
        *filtered_dfs, packed_df = outputs(spark, docs_df, data_dir)

    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in filtered_dfs)
    retained_ids = [
        sorted(
            row.doc_id for row in stage_df.filter("doc_id BETWEEN 10 AND 14").collect()
        )
        for stage_df in filtered_dfs
    ]
    assert retained_ids == [[10, 11, 12, 13], [11, 12, 13], [11, 13], [11, 13]]
    assert filtered_dfs[-1].filter("doc_id = 13").select("text", "n_chars").first() == (
        f"{other_text} [EMAIL]",
        len(other_text) + 8,
    )
    assert sort_nulls_first(
        packed_df.filter("start = 0").select("doc_id", "doc_tokens").collect()
    ) == sort_nulls_first(
        (row.doc_id, len(reference_token_ids(row.text, 2)))
        for row in filtered_dfs[-1].collect()
    )


def test_empty_input_produces_empty_output(spark, small_dir):
    assert all(
        stage_df.isEmpty()
        for stage_df in outputs(spark, create_corpus_df(spark, []), small_dir)
    )


def test_pipeline_deduplicates_sample_corpus_and_redacts_pii(
    spark, data_dir, sample_texts
):
    token_ids_by_doc = defaultdict(list)
    for segment in sorted(run(spark, data_dir).collect()):
        token_ids_by_doc[segment.doc_id] += unpack_token_ids(segment.ids)
    assert (
        0.7 * len(sample_texts)
        < len(token_ids_by_doc)
        == len({sample_texts[doc_id] for doc_id in token_ids_by_doc})
    )
    for doc_id, token_ids in token_ids_by_doc.items():
        text = sample_texts[doc_id]
        if find_base_spans(text):
            assert token_ids != reference_token_ids(text, 2)
        elif "=" not in text and "AKIA" not in text:
            assert token_ids == reference_token_ids(text, 2)
