"""Pack tokenized documents into training sequences with little padding.

Only the histogram of chunk lengths is collected to the driver. The cutting-stock solver turns it into patterns
(:mod:`txguard.llm.kernels.cutting_stock`), which define the number of slots for each chunk size. Chunks of
each size are ranked in parallel slices, and a chunk's rank determines its slot.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.functions.scalars import columns, array_literal
from txguard.llm.frames import (
    Batches,
    Columns,
    select_id_and_text,
    materialize_lookup,
    map_batches,
    shuffle_partitions,
)
from txguard.llm.kernels.arrays import as_binaries, ranges, text_batches
from txguard.llm.kernels.cutting_stock import Pattern, solve_cutting_stock
from txguard.llm.tokenization import DocumentTokenizer
from txguard.operators.running import RunningAggregate, with_running_aggregates
from txguard.storage.scratch import materialize

_SLICES_PER_PARTITION = 4
_PLACEMENT_COLUMNS = (
    "size",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
)


def split_into_chunks(
    docs: DataFrame, tokenizer: DocumentTokenizer, capacity: int
) -> DataFrame:
    """Tokenize documents, splitting only those longer than ``capacity`` into full sequences and a remainder.

    Each chunk has ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, and the ``ids`` as
    little-endian unsigned 32-bit integers. An empty or null text yields one chunk containing the end token id.
    Duplicate rows and rows with a null id are treated as ordinary documents.
    """

    def tokenize_and_split(batches: Batches) -> Iterator[Columns]:
        for batch in text_batches(batches):
            ids, offsets = tokenizer.encode(batch["text"])
            doc_tokens = np.diff(offsets)
            n_chunks = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_chunks)
            starts = capacity * ranges(np.zeros_like(n_chunks), n_chunks)
            bounds = np.append(offsets[doc_indices] + starts, len(ids))
            yield batch["doc_id"].take(doc_indices), starts, np.diff(
                bounds
            ), doc_tokens[doc_indices], as_binaries(ids, bounds)

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_batches(select_id_and_text(docs), tokenize_and_split, schema)


def pack_chunks(chunks: DataFrame, capacity: int, max_sizes: int = 1024) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Chunks need ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Other columns are preserved, but
    existing ``sequence_id`` and ``offset`` columns are replaced. For planning, lengths are rounded up to
    ``max_sizes`` steps, which bounds the linear program and wastes half a step per chunk. Chunks of the same size
    are assigned slots in the order of a hash of their ids, which also mixes neighbouring documents.
    """
    chunks = chunks.drop("sequence_id", "offset")
    indexed_chunks = materialize(
        chunks.selectExpr(
            "monotonically_increasing_id() AS number", "struct(*) AS piece"
        ),
        "pieces",
    )
    n_sizes = min(max_sizes, capacity)
    chunk_sizes = indexed_chunks.selectExpr(
        "number",
        "piece.length",
        f"(piece.length * {n_sizes} + {capacity - 1}) div {capacity} AS size",
        "xxhash64(coalesce(piece.doc_id, number), piece.start) AS lot",
        "1L AS one",
    )
    demand = dict(
        chunk_sizes.groupBy(F.expr(f"if(size BETWEEN 1 AND {n_sizes}, size, 0)"))
        .count()
        .collect()
    )
    if 0 in demand:
        raise ValueError(
            f"{demand[0]:,} pieces do not have a length from 1 to {capacity}"
        )

    slice_expr = _slice_expr(demand, shuffle_partitions(chunks.sparkSession))
    ranked = with_running_aggregates(
        chunk_sizes,
        ["size"],
        ["lot", "number"],
        [RunningAggregate("before", "sum", "one")],
        slice_expr,
    )
    placements = chunks.sparkSession.createDataFrame(
        _build_placement_table(solve_cutting_stock(demand, n_sizes))
    )
    assigned = (
        ranked.selectExpr("*", "coalesce(before, 0) AS rank")
        .join(F.broadcast(placements), "size")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "number",
            "length",
            "lot",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        )
    )
    cumulative_length = "sum(length) OVER (PARTITION BY sequence_id ORDER BY lot, number ROWS UNBOUNDED PRECEDING)"
    layout = assigned.selectExpr(
        "number", "sequence_id", f"{cumulative_length} - length AS offset"
    )
    return indexed_chunks.join(materialize_lookup(layout, "layout"), "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, its chunks' ``doc_ids`` and ``offsets``, and ``ids``.

    Token ids are padded to ``capacity``, unless their count is a power of two and so fits a smaller batch shape.
    """
    aggregations = {
        "n_tokens": "sum(length)",
        "pieces": "array_sort(collect_list(struct(offset, doc_id, ids)))",
    }
    pad_count = f"if(bit_count(n_tokens) = 1, 0, int({capacity} - n_tokens))"
    pad_bytes = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_count}))"
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(*columns(aggregations))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            f"concat(aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)), {pad_bytes}) AS ids",
        )
    )


def _slice_expr(demand: dict[int, int], n_partitions: int) -> str:
    """Return SQL for enough leading bits of the ``lot`` hash to split each size into slices well below a task's share."""
    rows_per_slice = max(
        sum(demand.values()) // (_SLICES_PER_PARTITION * n_partitions), 1
    )
    bits_by_size = [
        (demand.get(size, 0) // rows_per_slice).bit_length() or 1
        for size in range(max(demand, default=0) + 1)
    ]
    return (
        f"shiftright(lot, 64 - {array_literal(bits_by_size, 'array<int>')}[int(size)])"
    )


def _build_placement_table(plan: list[tuple[Pattern, int]]) -> pa.Table:
    """Return the rank range, first sequence id and chunks per sequence for each pattern and size."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, n_sequences in plan:
        for size, count in pattern.items():
            rows.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + count * n_sequences,
                    first_sequence,
                    count,
                )
            )
            next_rank[size] += count * n_sequences
        first_sequence += n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        list(_PLACEMENT_COLUMNS),
    )
