"""Pigeonhole similarity join: find buckets of documents whose parity sketches match in a segment.

A document emits about one key per two shingles, and nearly all keys are unique to that document. Postings
(key and document id pairs) are therefore shuffled as packed arrays, and only shared keys are expanded into rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txguard.functions.scalars import columns
from txguard.llm.frames import Batches, Columns, map_batches
from txguard.llm.kernels.arrays import (
    as_binaries,
    flatten_bytes,
    mix64,
    find_runs,
    text_batches,
)
from txguard.llm.kernels.parity import JaccardSimilarity

_SHINGLES_PER_CELL = 1 << 21
_HOT_KEY_THRESHOLD = 4

# Tag in the lowest two bits of a packed key: a plain posting, a salted hot-key posting, or a hot-key marker.
_PLAIN, _SALTED, _NOTICE = range(3)


def find_shared_buckets(
    texts: DataFrame, similarity: JaccardSimilarity, n_shingles: int
) -> DataFrame:
    """Return ``doc_id``, ``band``, ``bucket`` and ``n_keys`` for the keys emitted by more than one row.

    Keys shared by exactly the same documents form one bucket of ``n_keys`` keys. The corpus-wide total
    ``n_shingles`` sets the number of cells (hash partitions of the keys), so that each fits in a task's memory.
    """
    n_cells = max(
        n_shingles // _SHINGLES_PER_CELL,
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def emit_postings(batches: Batches) -> Iterator[Columns]:
        for batch in text_batches(batches):
            postings = list(
                similarity.keys(similarity.sketches(similarity.words(batch["text"])))
            )
            if postings:
                keys, row_indices = map(np.concatenate, zip(*postings))
                yield _partition_postings(
                    keys, batch["doc_id"].to_numpy()[row_indices], n_cells
                )

    # A posting's cell depends on its batch, so a retried task must see its rows in the same order.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    cells = map_batches(
        sorted_texts, emit_postings, "cell bigint, keys binary, doc_ids binary"
    ).groupBy("cell")
    shared_buckets = cells.applyInArrow(
        _find_shared_keys, "doc_id bigint, band int, bucket bigint, n_keys bigint"
    )
    return shared_buckets.groupBy("doc_id", "band", "bucket").agg(
        *columns({"n_keys": "sum(n_keys)"})
    )


def _partition_postings(keys: np.ndarray, doc_ids: np.ndarray, n_cells: int) -> Columns:
    """Hash-partition postings into cells by key and pack each cell's postings into binary arrays.

    A key that is hot within the batch is known to be shared. To limit skew, its postings are salted and its
    unsalted cell receives only a marker, so that cell gets at most a few postings of the key per batch.
    """
    keys = keys << 2
    order = keys.argsort()
    keys, doc_ids = keys[order], doc_ids[order]
    starts, lengths = find_runs(keys)
    is_hot = np.repeat(lengths >= _HOT_KEY_THRESHOLD, lengths)
    hot_keys = keys[starts[lengths >= _HOT_KEY_THRESHOLD]]
    keys = np.append(keys | np.where(is_hot, _SALTED, _PLAIN), hot_keys | _NOTICE)
    salts = np.where(keys & 3 == _SALTED, doc_ids.sum(), 0)
    doc_ids = np.append(doc_ids, np.zeros_like(hot_keys))

    cells = (mix64((keys >> 2) + salts) % n_cells).view(np.int64)
    order = np.sort(cells << 32 | np.arange(len(cells))) & 0xFFFFFFFF
    starts, _ = find_runs(cells[order])
    offsets = np.append(starts, len(cells))
    return (
        cells[order[starts]],
        as_binaries(keys[order], offsets),
        as_binaries(doc_ids[order], offsets),
    )


def _find_shared_keys(cell: pa.Table) -> pa.Table:
    keys, doc_ids = (
        flatten_bytes(cell[name].combine_chunks())[0].view(np.int64)
        for name in ("keys", "doc_ids")
    )
    order = keys.argsort()
    _, lengths = find_runs(keys[order] >> 2)
    order = order[np.repeat(lengths > 1, lengths)]
    keys, tags, doc_ids = keys[order] >> 2, keys[order] & 3, doc_ids[order]

    # The bucket id is a hash of the members if they are all in this cell, or the key if it was salted across cells.
    starts, lengths = find_runs(keys)
    member_hashes = np.add.reduceat(
        mix64(mix64(doc_ids).view(np.int64) + (keys & 63) + 1), starts
    ).view(np.int64)
    buckets = np.repeat(
        np.where(
            np.maximum.reduceat(tags, starts) == _PLAIN, member_hashes, keys[starts]
        ),
        lengths,
    )
    postings = pa.table(
        {"doc_id": doc_ids, "band": (keys & 63).astype(np.int32), "bucket": buckets}
    )
    grouped = postings.filter(tags != _NOTICE).group_by(
        postings.column_names, use_threads=False
    )
    return grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "n_keys"}
    )
