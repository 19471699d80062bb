"""Identify the language of web pages by Bayesian fusion of their text, markup and URL.

    P(language | page) ∝ P(text | language) · P(declared language | language) · P(language | host)

The text model is naive Bayes on byte trigrams, counted over all labelled documents. The other two factors
need no labels: each page's text-only posterior acts as a soft vote, and the votes are summed by group. The
prior is smoothed hierarchically: host towards domain, domain towards TLD, and TLD towards the whole crawl.
A page's own vote is excluded at every level (leave-one-out) to avoid counting its text twice.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.functions.scalars import columns, array_literal, literal
from txguard.llm.frames import (
    TEXT,
    Batches,
    Columns,
    BroadcastModel,
    materialize_lookup,
    map_batches,
    map_texts,
    materialize_result,
)
from txguard.llm.kernels.arrays import as_lists, segment_sums, text_batches
from txguard.llm.kernels.ngrams import N_TRIGRAMS, byte_trigrams
from txguard.llm.web_pages import (
    extract_declared_language,
    extract_domain,
    extract_host,
    extract_tld,
    extract_visible_text,
)
from txguard.storage.scratch import collect_bounded, materialize

# Country-code TLDs whose language has a different code. Any TLD that matches a language code suggests that language.
SUFFIX_LANGUAGES = {
    "at": "de",
    "au": "en",
    "br": "pt",
    "cn": "zh",
    "jp": "ja",
    "mx": "es",
    "uk": "en",
    "us": "en",
}

_MAX_LANGUAGES = 256
_SMOOTHING = 0.1
_TRIGRAMS_PER_LETTER = 3


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of hashed trigrams, with one row per language in the order of ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's letter byte count and its per-language log-likelihoods relative to the maximum.

        Each letter appears in three trigrams, so the sum is divided by three to count its evidence once.
        """
        trigrams, offsets = byte_trigrams(texts)
        totals = np.column_stack(
            [segment_sums(row[trigrams], offsets) for row in self.log_probabilities]
        )
        return (
            np.diff(offsets),
            (totals - totals.max(axis=1, keepdims=True)) / _TRIGRAMS_PER_LETTER,
        )


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit the trigram model on the ``text`` and ``lang`` columns, skipping rows without a language."""

    def count_trigrams(batches: Batches) -> Iterator[Columns]:
        for batch in text_batches(batches):
            (trigrams, offsets), languages = (
                byte_trigrams(batch["text"]),
                batch["lang"].dictionary_encode(),
            )
            flat_indices = (
                np.repeat(
                    languages.indices.to_numpy().astype(np.int64) * N_TRIGRAMS,
                    np.diff(offsets),
                )
                + trigrams
            )
            unique_indices, counts = pa.array(flat_indices).value_counts().flatten()
            yield languages.dictionary.take(
                unique_indices.to_numpy() // N_TRIGRAMS
            ), unique_indices.to_numpy() % N_TRIGRAMS, counts

    labelled = docs.filter("lang <> ''").selectExpr(
        "lower(lang) AS lang", f"{TEXT} AS text"
    )
    partial_counts = map_batches(
        labelled, count_trigrams, "lang string, trigram int, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "trigram").agg(*columns({"n": "sum(n)"})),
        "trigram-counts",
    )
    languages = sorted(
        collect_bounded(counts.select("lang").distinct(), _MAX_LANGUAGES, "languages")[
            "lang"
        ].to_pylist()
    )

    count_matrix = np.full((len(languages), N_TRIGRAMS), _SMOOTHING)
    indexed_counts = counts.selectExpr(
        f"int(array_position({_string_array_sql(languages)}, lang)) - 1", "trigram", "n"
    ).toArrow()
    language, trigram, n = (column.to_numpy() for column in indexed_counts.columns)
    count_matrix[language, trigram] += n
    return TextModel(
        languages,
        np.log(count_matrix / count_matrix.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
    )


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    prior_strength: float = 8.0,
    declaration_accuracy: float = 0.9,
) -> DataFrame:
    """Predict ``language`` and its posterior ``confidence`` for each row of ``page_id``, ``url`` and ``html``.

    The output also includes the evidence: ``host``, ``declared_language``, ``text_language`` and ``host_language``.
    Evidence that is null, empty or names an unknown language is ignored, so a page with none gets the crawl's most
    common language. Ties are broken alphabetically. Predictions are null if the model has no languages.

    ``prior_strength`` is the pseudo-count, in pages, given to a group's parent. ``declaration_accuracy`` is the
    assumed accuracy of declared languages before it is updated from the crawl's own pages.
    """
    parsed = pages.selectExpr(
        "page_id",
        f"{extract_host('url')} AS host",
        f"{extract_declared_language('html')} AS declared_language",
        f"{extract_visible_text('html')} AS text",
    )
    if not model.languages:
        prediction_types = {
            "language": "string",
            "confidence": "double",
            "text_language": "string",
            "host_language": "string",
        }
        return _select_output_columns(
            parsed.withColumns(
                {
                    name: F.lit(None).cast(dtype)
                    for name, dtype in prediction_types.items()
                }
            )
        )

    def build() -> DataFrame:
        predictions = materialize(_with_text_predictions(parsed, model), "votes")
        factors = _FusionFactors(predictions, model.languages, prior_strength)
        with_factors = factors.with_host_prior().selectExpr(
            "*",
            f"{factors.declaration_likelihoods(declaration_accuracy)} AS declaration",
        )
        evidence_expr = "transform(prior, (share, i) -> ln(share) + ln(declaration[i]) + text_evidence[i])"
        scored = with_factors.selectExpr(
            "*", f"{evidence_expr} AS evidence"
        ).selectExpr("*", "array_max(evidence) AS highest")
        return _select_output_columns(
            scored.selectExpr(
                "*",
                f"{factors.best('evidence')} AS language",
                "1 / aggregate(evidence, 0d, (total, value) -> total + exp(value - highest)) AS confidence",
                f"if(n_letters > 0, {factors.best('text_evidence')}, NULL) AS text_language",
                f"{factors.best('prior')} AS host_language",
            )
        )

    return materialize_result(pages.sparkSession, "languages", build)


def _select_output_columns(df: DataFrame) -> DataFrame:
    evidence_columns = ("host", "declared_language", "text_language", "host_language")
    return df.select("page_id", "language", "confidence", *evidence_columns)


def _string_array_sql(values: list[str]) -> str:
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def _with_text_predictions(parsed: DataFrame, model: TextModel) -> DataFrame:
    """Replace the text with per-language ``text_evidence`` and a posterior ``vote`` (all zeros if it has no letters)."""
    broadcast_model = BroadcastModel(parsed.sparkSession, model)

    def score_texts(texts: pa.Array) -> Columns:
        n_letters, evidence = broadcast_model.value.log_likelihoods(texts)
        votes = (
            np.exp(evidence)
            * (n_letters > 0)[:, None]
            / np.exp(evidence).sum(axis=1, keepdims=True)
        )
        offsets = evidence.shape[1] * np.arange(len(texts) + 1)
        return (
            n_letters,
            as_lists(evidence.ravel(), offsets),
            as_lists(votes.ravel(), offsets),
        )

    return map_texts(
        parsed,
        score_texts,
        "n_letters bigint, text_evidence array<double>, vote array<double>",
    )


class _FusionFactors:
    """Factors estimated from the pages' votes, expressed as SQL arrays with one value per language."""

    def __init__(
        self, predictions: DataFrame, languages: list[str], prior_strength: float
    ):
        self._voted = predictions
        self._languages = languages
        self._strength = prior_strength
        self._declared = f"int(coalesce(array_position({_string_array_sql(languages)}, declared_language), 0))"
        # Row 0 is for pages that do not declare a known language.
        self._by_declaration = np.zeros((len(languages) + 1, len(languages)))
        for declared_index, votes in self._summed(
            predictions, {"declared": self._declared}, "votes"
        ).collect():
            self._by_declaration[declared_index] = votes

    def best(self, scores: str) -> str:
        return f"{_string_array_sql(self._languages)}[int(array_position({scores}, array_max({scores}))) - 1]"

    def declaration_likelihoods(self, declaration_accuracy: float) -> str:
        """Return SQL for P(declared language | language), from a confusion matrix smoothed towards ``declaration_accuracy``."""
        n_languages = len(self._languages)
        confusion = self._by_declaration[1:] + self._strength * (
            declaration_accuracy * np.eye(n_languages)
            + (1 - declaration_accuracy) / n_languages
        )
        likelihoods = [
            [1.0] * n_languages,
            *(confusion / confusion.sum(axis=0)).tolist(),
        ]
        return f"{array_literal(likelihoods, 'array<array<double>>')}[{self._declared}]"

    def with_host_prior(self) -> DataFrame:
        """Return the pages with a ``prior`` column. Votes are pre-aggregated per partition to handle host skew."""
        hosts = materialize(
            self._summed(
                self._voted.filter("host IS NOT NULL"), {"host": "host"}, "vote"
            ),
            "hosts",
        )
        hierarchy = hosts.selectExpr(
            "host",
            f"{extract_domain('host')} AS domain",
            f"{extract_tld('host')} AS suffix",
            "vote",
        )
        host_context = hierarchy.withColumnRenamed("vote", "host_votes")
        for level in ("domain", "suffix"):
            totals = self._summed(hierarchy, {level: level}, f"{level}_votes")
            host_context = host_context.join(
                materialize_lookup(totals, level, len(self._languages)), level
            )
        pages = self._voted.join(
            materialize_lookup(host_context, "host-context", 3 * len(self._languages)),
            "host",
            "left",
        )

        crawl_votes = array_literal(
            self._by_declaration.sum(axis=0).tolist(), "array<double>"
        )
        uniform_prior = (
            f"array_repeat(1d / {len(self._languages)}, {len(self._languages)})"
        )
        tld_entries = ", ".join(
            f"'{suffix}', '{language}'" for suffix, language in SUFFIX_LANGUAGES.items()
        )
        tld_language_index = f"array_position({_string_array_sql(self._languages)}, coalesce(map({tld_entries})[suffix], suffix))"
        pages = pages.selectExpr(
            "*", f"{uniform_prior} AS prior", f"{tld_language_index} AS suggested"
        )
        for prior_expr in (
            self._smoothed(crawl_votes),
            "if(suggested > 0, transform(prior, (share, i) -> (share + int(i + 1 = suggested)) / 2), prior)",
            *map(self._smoothed, ("suffix_votes", "domain_votes", "host_votes")),
        ):
            pages = pages.withColumn("prior", F.expr(prior_expr))
        return pages

    def _smoothed(self, votes: str) -> str:
        """Return SQL that smooths leave-one-out votes towards the current ``prior``; ungrouped pages keep that prior."""
        array_sum = "aggregate({}, 0d, (total, value) -> total + value)".format
        n_other_votes = f"greatest({array_sum(votes)} - {array_sum('vote')}, 0)"
        smoothed_expr = f"(greatest({votes}[i] - vote[i], 0) + {self._strength}d * share) / ({n_other_votes} + {self._strength}d)"
        return f"transform(prior, (share, i) -> {smoothed_expr})"

    def _summed(
        self, df: DataFrame, group_keys: dict[str, str], output_column: str
    ) -> DataFrame:
        totals = ", ".join(f"sum(vote[{i}])" for i in range(len(self._languages)))
        return df.groupBy(*columns(group_keys)).agg(
            *columns({output_column: f"array({totals})"})
        )
