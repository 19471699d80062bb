"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    sort_nulls_first,
    generate_text,
    with_conflicting_columns,
)
from txguard.llm.kernels.boosting import fit_boosted_trees
from txguard.llm.personal_data import (
    find_personal_data,
    fit_detector,
    generate_synthetic_examples,
    redact,
)
from txguard.llm.personal_data.examples import make_example
from txguard.llm.personal_data.spans import (
    BASE_KINDS,
    Span,
    find_base_spans,
    redact_spans,
)
from txguard.llm.queries import personal_data_spans


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit << position % 2, 10))
                for position, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(
        generate_synthetic_examples(
            create_corpus_df(
                spark,
                [*EDGE_CASE_ROWS, *((n, generate_text(50, n)) for n in range(20))],
            )
        )
    )


def detect_and_redact(detector, text: str) -> str:
    return redact_spans(text, detector.find(pa.array([text]))[0])


@given(
    st.lists(
        st.sampled_from(
            [*"aé@.+- (0\n_", "a@b.c", "1.2.", "255", "256", "0000", "4111 1111 "]
        )
    ).map("".join)
)
@settings(deadline=None, max_examples=1000, database=None)
def test_base_spans_match_reference_implementation(text):
    assert find_base_spans(text) == find_reference_spans(text)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(64, size=(3000, 3))
    labels = (features[:, 0] > 20) ^ (features[:, 1] > 40)
    trees = fit_boosted_trees(features[:2000], labels[:2000], n_trees=10, depth=3)
    assert ((trees.margins(features[2000:]) > 0) == labels[2000:]).all()


def test_recall_and_specificity_on_held_out_examples(detector):
    texts, ground_truth = zip(
        *(
            make_example("quite other words than it has seen".split(), 10**6 + n)
            for n in range(1500)
        )
    )
    predictions = detector.find(pa.array(texts))
    is_detected = [
        any(
            predicted.start <= span.start and span.end <= predicted.end
            for predicted in predictions[row]
        )
        for row, true_spans in enumerate(ground_truth)
        for span in true_spans
    ]
    has_only_base_spans = [
        all(predicted.base for predicted in predictions[row])
        for row, true_spans in enumerate(ground_truth)
        if not true_spans
    ]
    assert np.mean(is_detected) > 0.93 and np.mean(has_only_base_spans) > 0.96


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Reach jo [at] example [dot] org today", "Reach [EMAIL] today"),
        (
            "😀 first line\nor (415) 555-0134, evenings",
            "😀 first line\nor [PHONE], evenings",
        ),
        ("pay to DE89 3704 0044 0532 0130 00 soon", "pay to [IBAN] soon"),
        ("was born 04/12/1987 there", "was born [BIRTH_DATE] there"),
        ("use password=9f2c41d07be3a6e815 now", "use password=[SECRET] now"),
        ("from 10.1.2.3 4111111111111111 too", "from [IP] [CARD] too"),
        ("the meeting on 04/12/1987 ended", None),
        ("see commit 9f2c41d07be3a6e8159f2c41d07be3a6e815aa01 here", None),
        ("Licensed under the Apache License, Version 2.0.", None),
        ("from 1990-2015 it grew to 3 450 000, or 3.14159265 each, at 12:30:45", None),
    ],
)
def test_redaction_depends_on_format_and_context(detector, text, expected):
    assert detect_and_redact(detector, text) == (expected or text)


def test_redaction_merges_overlapping_spans():
    assert (
        redact_spans(
            "0123456789", [Span("card", 3, 8), Span("ip", 1, 5), Span("phone", 8, 9)]
        )
        == "0[IP][PHONE]9"
    )


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1 ", "a-", ":", "a at "])
def test_long_repetitive_input_takes_linear_time(detector, unit):
    assert detect_and_redact(detector, unit * 20_000 + " a@b.org").endswith("[EMAIL]")


def test_redaction_preserves_columns_and_pii_free_text_on_edge_case_rows(
    spark, detector
):
    docs = with_conflicting_columns(
        create_corpus_df(spark, [*EDGE_CASE_ROWS, (9, "é a@b.org")])
    )
    redacted = redact(docs, detector)
    assert redacted.columns == docs.columns
    assert sort_nulls_first(
        redacted.select("doc_id", "text").collect()
    ) == sort_nulls_first([*EDGE_CASE_ROWS, (9, "é [EMAIL]")])
    detections = find_personal_data(docs, detector).collect()
    assert len(detections) == docs.count() and [
        row for row in detections if row.spans
    ] == [(9, [("email", 2, 9, 1, True)])]


def test_untrained_detector_finds_only_base_spans(spark):
    empty_docs = create_corpus_df(spark, [])
    untrained_detector = fit_detector(
        generate_synthetic_examples(empty_docs, n_examples=0)
    )
    assert (
        detect_and_redact(untrained_detector, "a@b.org, (415) 555-0134")
        == "[EMAIL], (415) 555-0134"
    )
    assert find_personal_data(empty_docs, untrained_detector).isEmpty()


def test_personal_data_spans(spark, data_dir, sample_texts):
    rows = personal_data_spans(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    for row in rows:
        text = sample_texts[row.doc_id]
        base_spans = [":".join(map(str, span)) for span in find_reference_spans(text)]
        secret_matches = re.finditer(
            r'(?<=token = ")\w+|(?<=password=)\w+|AKIA\w{16}', text
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
            for kind in BASE_KINDS
        )
        # The base regex misses card numbers adjacent to another number; these are the only extra spans the model may add.
        card_spans = {
            f"card:{m.start()}:{m.end()}"
            for m in re.finditer(r"\b[0-9]{16}\b", text)
            if find_reference_spans(m[0])
        }
        required_spans = {
            *base_spans,
            *(f"secret:{m.start()}:{m.end()}" for m in secret_matches),
        }
        assert (
            required_spans
            <= set(row.spans.split(",")) - {""}
            <= required_spans | card_spans
        )
