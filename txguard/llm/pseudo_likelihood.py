"""Score documents by masked pseudo-likelihood: the sum over words of log P(word | left and right context).

The softmax is factored by word class: P(word | context) = P(class | context) * P(word | class). A window
network gives the first factor and corpus word counts give the second, so the vocabulary is unbounded
while prediction stays cheap. Both are fitted on every word of the corpus. The counts of a bounded number
of frequent words are broadcast; the remaining counts are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txguard.functions.scalars import columns
from txguard.llm.frames import (
    Batches,
    Columns,
    BroadcastModel,
    select_id_and_text,
    map_batches,
    map_texts,
    most_frequent,
    materialize_result,
    sum_over_partitions,
)
from txguard.llm.kernels.arrays import BATCH_BYTES, as_lists, segment_sums, text_batches
from txguard.llm.kernels.lexicon import N_WORD_FORMS, SMOOTHING, Lexicon, word_form_ids
from txguard.llm.kernels.window_network import Architecture, Trainer, WindowNetwork
from txguard.llm.kernels.words import split_words
from txguard.storage.scratch import collect_bounded, materialize

# An epoch has four passes, each defined by its document hash buckets (out of 16) and its learning rate scale.
_LEARNING_RATE_SCHEDULE = (
    (range(0, 1), 1.0),
    (range(1, 4), 0.7),
    (range(4, 9), 0.4),
    (range(9, 16), 0.15),
)


@dataclass(frozen=True)
class MaskedModel:
    """A fitted masked language model. Words are split on ASCII whitespace and keep their case and punctuation."""

    counts: DataFrame
    lexicon: Lexicon
    network: WindowNetwork

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, total ``log_likelihood`` (natural log) and ``pseudo_perplexity`` per row.

        A text without words has a log-likelihood of 0 and a null perplexity. Unseen words are smoothed.
        """
        broadcast_model = BroadcastModel(
            docs.sparkSession, (self.lexicon, self.network)
        )

        def score_texts(texts: pa.Array) -> Columns:
            lexicon, network = broadcast_model.value
            words = split_words(texts)
            entries = lexicon.entries(words)
            codes = words.codes
            class_log_probs = network.log_probabilities(
                entries.inputs[codes], entries.classes[codes], words.offsets
            )
            rare_indices = np.flatnonzero(entries.rare[codes])
            rare_words = as_lists(
                entries.hashes[codes[rare_indices]],
                rare_indices.searchsorted(words.offsets),
            )
            return (
                np.diff(words.offsets),
                segment_sums(
                    class_log_probs + entries.within_class[codes], words.offsets
                ),
                rare_words,
            )

        def build_scores() -> DataFrame:
            partial_scores = map_texts(
                select_id_and_text(docs),
                score_texts,
                "n_tokens bigint, known double, rare array<bigint>",
            )
            partial_scores = materialize(
                partial_scores.selectExpr("*", "monotonically_increasing_id() AS row"),
                "partly-scored",
            )
            rare_word_scores = (
                partial_scores.selectExpr("row", "explode(rare) AS word")
                .join(self.counts, "word", "left")
                .groupBy("row")
                .agg(*columns({"rest": f"sum(ln(coalesce(n, 0) + {SMOOTHING}d))"}))
            )
            joined = partial_scores.join(rare_word_scores, "row", "left")
            total_scores = joined.selectExpr(
                "doc_id", "n_tokens", "known + coalesce(rest, 0) AS log_likelihood"
            )
            return total_scores.selectExpr(
                "*", "exp(try_divide(-log_likelihood, n_tokens)) AS pseudo_perplexity"
            )

        return materialize_result(docs.sparkSession, "pseudo-likelihoods", build_scores)


def fit_masked_model(
    docs: DataFrame,
    epochs: int = 1,
    n_embedded: int = 8192,
    max_shared_words: int = 1 << 19,
    seed: int = 0,
) -> MaskedModel:
    """Fit a masked language model by counting all words, then masking each word once per epoch.

    In every pass each partition trains a copy of the network, and the copies are averaged, weighted by word count.
    The weights therefore depend slightly on the partitioning. The ``n_embedded`` most frequent words get their own
    embedding; the rest share one per word form. ``max_shared_words`` bounds the broadcast size.
    """
    texts = select_id_and_text(docs).select("text")
    counts = materialize(_count_words(texts), "word-counts")
    form_totals = counts.groupBy("form").agg(
        *columns({"n": "sum(n)", "n_words": "count(*)"})
    )
    frequent_words = most_frequent(counts, max_shared_words).toArrow()
    lexicon = Lexicon(
        frequent_words, collect_bounded(form_totals, N_WORD_FORMS, "forms"), n_embedded
    )

    architecture = Architecture(lexicon.n_inputs, len(lexicon.class_masses))
    network = WindowNetwork.untrained(
        architecture, lexicon.class_masses / lexicon.class_masses.sum(), seed
    )
    broadcast_lexicon = BroadcastModel(docs.sparkSession, lexicon)
    for epoch_seed in range(seed, seed + epochs):
        for buckets, lr_scale in _LEARNING_RATE_SCHEDULE:
            subset = texts.filter(
                f"pmod(xxhash64({epoch_seed}, text), 16) BETWEEN {buckets[0]} AND {buckets[-1]}"
            )
            network = _train(subset, broadcast_lexicon, network, lr_scale, epoch_seed)
    return MaskedModel(counts.select("word", "n"), lexicon, network)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_per_batch(batches: Batches) -> Iterator[Columns]:
        for batch in text_batches(batches, 4 * BATCH_BYTES):
            words = split_words(batch["text"])
            yield words.hashes().view(np.int64), word_form_ids(
                words.spellings
            ), words.counts()

    partial_counts = map_batches(
        texts, count_per_batch, "word bigint, form int, n bigint"
    )
    return partial_counts.groupBy("word").agg(
        *columns({"form": "min(form)", "n": "sum(n)"})
    )


def _train(
    texts: DataFrame,
    lexicon: BroadcastModel,
    network: WindowNetwork,
    lr_scale: float,
    seed: int,
) -> WindowNetwork:
    def train_partition(batches: Batches) -> np.ndarray:
        trainer = Trainer(network, lr_scale, seed)
        for batch in text_batches(batches):
            words = split_words(batch["text"])
            entries = lexicon.value.entries(words)
            trainer.learn(
                entries.inputs[words.codes], entries.classes[words.codes], words.offsets
            )
        return trainer.n_words * np.append(trainer.parameters.astype(np.float64), 1)

    weighted_sum = sum_over_partitions(
        texts, train_partition, len(network.parameters) + 1
    )
    return (
        WindowNetwork(network.architecture, weighted_sum[:-1] / weighted_sum[-1])
        if weighted_sum[-1]
        else network
    )
