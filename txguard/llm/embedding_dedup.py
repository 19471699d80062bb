"""Near-duplicate embedding detection with a pivot-permutation index (Chávez, Figueroa and Navarro, 2008).

Identical vectors are deduplicated first. Each vector gets a signature of its ranked nearest pivots and is added
to the inverted lists of the top few. Long lists are split into blocks, and each pair of blocks forms a tile,
which is searched in two passes:

1. Retrieval reads only the signatures, whose size is independent of the dimension. Shared-pivot counts select
   candidate pairs, and random-hyperplane bits prune those that are clearly dissimilar.
2. Verification joins a vector only to the tiles where it still has a candidate, and checks cosine similarity.
   Each tile returns link counts and a spanning forest instead of all matching pairs.

When the average list would be too long, lists are keyed by pivot pair instead. Candidates must share two pivots
anyway, so this affects the cost but not the result.
"""

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txguard.functions.scalars import columns
from txguard.kernels.groups import group_numbers, align_batches_to_groups
from txguard.llm.frames import (
    Batches,
    Columns,
    BroadcastModel,
    materialize_lookup,
    map_batches,
    materialize_result,
)
from txguard.llm.kernels.arrays import as_binaries, as_lists, flatten_bytes, find_runs
from txguard.llm.kernels.pivots import (
    MAX_PIVOTS,
    RetrievalSettings,
    choose_pivots,
    lowest_connected,
    nearest_pivots,
    hyperplane_signatures,
    normalize_rows,
)
from txguard.operators.components import connected_components, unique_links
from txguard.storage.scratch import materialize

_VALID_EMBEDDING = "forall(embedding, x -> (abs(x) < double('inf')) IS TRUE) AND exists(embedding, x -> x <> 0)"
_MIN_PIVOTS = 256
_TILE_KEYS = ["list", "low", "high"]
_TILE_SORT_KEYS = [*_TILE_KEYS, "block", "number"]


def near_duplicate_vectors(
    embeddings: DataFrame,
    retrieval: RetrievalSettings = RetrievalSettings(),
    max_pivots: int = 16_384,
    block_rows: int = 1024,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each row of ``vec_id`` and ``embedding``.

    Each connected component is identified by its smallest id, which is the one kept. Every link is verified, but
    the index may miss a few; use :func:`measure_recall` to estimate how many. Rows with a null id and vectors that
    are null, empty, all zero or contain a null or non-finite value have no links. Vectors of different dimensions
    never match. Duplicate rows link to each other, and distinct vectors with the same id have their links
    combined. Pivots are fitted on a sample of at most ``max_pivots`` rows; all rows are indexed.
    """
    if not retrieval.described <= max_pivots <= MAX_PIVOTS:
        raise ValueError(
            f"max_pivots must be from {retrieval.described} to {MAX_PIVOTS:,}"
        )
    df = _prepare_embeddings(embeddings)

    def build() -> DataFrame:
        deduped = (
            df.filter("usable")
            .groupBy("embedding")
            .agg(*columns({"node": "min(vec_id)", "copies": "count(*)"}))
        )
        vectors = materialize(
            deduped.selectExpr("*", "monotonically_increasing_id() AS number"),
            "vectors",
        )
        matches = materialize(
            _search(vectors, retrieval, max_pivots, block_rows), "found"
        )
        link_counts = materialize_lookup(
            matches.groupBy("node").agg(*columns({"n_found": "sum(n_found)"})),
            "link-counts",
        )
        components = connected_components(unique_links(matches, "node", "root")).select(
            "node", "lowest"
        )

        singletons = vectors.filter("copies = 1").selectExpr(
            "node AS vec_id", "node", "copies"
        )
        duplicates = df.filter("usable").join(
            materialize(vectors.filter("copies > 1"), "copied"), "embedding"
        )
        members = singletons.union(duplicates.select(*singletons.columns))
        return (
            members.join(link_counts, "node", "left")
            .join(materialize_lookup(components, "components"), "node", "left")
            .selectExpr(
                "vec_id", "coalesce(n_found, 0) + copies - 1", "coalesce(lowest, node)"
            )
            .union(df.filter("NOT usable").selectExpr("vec_id", "0L", "vec_id"))
            .toDF("vec_id", "n_links", "component_id")
            .selectExpr("*", "vec_id <=> component_id AS kept")
        )

    return materialize_result(embeddings.sparkSession, "near-duplicate-vectors", build)


def measure_recall(
    embeddings: DataFrame,
    results: DataFrame,
    threshold: float = 0.9,
    every: int = 100,
    block_rows: int = 2048,
) -> float:
    """Return the fraction of the query rows' true links counted in ``results``, or 1 if they have none.

    Query rows are those whose id is divisible by ``every``. The ground truth comes from a blockwise brute-force
    comparison of each query against all rows.
    """
    valid_df = (
        _prepare_embeddings(embeddings)
        .filter("usable")
        .selectExpr("vec_id", "embedding", "size(embedding) AS dimension")
    )
    queries = valid_df.filter(f"vec_id % {every} = 0")
    last_row_block, last_query_block = (
        df.count() // block_rows for df in (valid_df, queries)
    )

    def count_links(tile: pa.Table) -> pa.Table:
        vectors = normalize_rows(_as_matrix(tile["embedding"].combine_chunks()))
        is_query = tile["asking"].to_numpy()
        return pa.table(
            {
                "n": [
                    np.count_nonzero(
                        vectors[is_query] @ vectors[~is_query].T >= threshold
                    )
                ]
            }
        )

    bucket = "pmod(xxhash64(vec_id), {} + 1)".format
    replicate = "explode(sequence(0L, {}L))".format
    left = queries.selectExpr(
        "*",
        "true AS asking",
        f"{bucket(last_query_block)} AS a",
        f"{replicate(last_row_block)} AS b",
    )
    right = valid_df.selectExpr(
        "*",
        "false AS asking",
        f"{replicate(last_query_block)} AS a",
        f"{bucket(last_row_block)} AS b",
    )
    link_counts = (
        left.union(right)
        .groupBy("dimension", "a", "b")
        .applyInArrow(count_links, "n bigint")
    )
    n_true = link_counts.selectExpr("coalesce(sum(n), 0)").first()[0] - queries.count()
    n_found = (
        results.filter(f"vec_id % {every} = 0")
        .selectExpr("coalesce(sum(n_links), 0)")
        .first()[0]
    )
    return n_found / n_true if n_true else 1.0


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id",
        "embedding",
        f"(vec_id IS NOT NULL AND {_VALID_EMBEDDING}) IS TRUE AS usable",
    )


def _as_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _search(
    vectors: DataFrame, retrieval: RetrievalSettings, max_pivots: int, block_rows: int
) -> DataFrame:
    """Return one row per tile and linked ``node``, with its link count ``n_found`` and component ``root`` in that tile."""
    schema = "node bigint, root bigint, n_found bigint"
    n_vectors = vectors.count()
    if not n_vectors:
        return vectors.sparkSession.createDataFrame([], schema)
    n_pivots = min(max(8 * math.isqrt(n_vectors), _MIN_PIVOTS), max_pivots)
    signatures = materialize(
        _compute_signatures(
            vectors, _fit_pivots(vectors, n_pivots, retrieval), retrieval
        ),
        "described",
    )
    pivots_per_list = (
        1 if n_vectors * retrieval.listed <= 4 * block_rows * n_pivots else 2
    )

    def retrieve_candidates(tile: pa.RecordBatch) -> Columns:
        candidate_indices = np.flatnonzero(
            np.bincount(_candidates(tile, retrieval).ravel())
        )
        return [tile[name].to_numpy()[candidate_indices] for name in _TILE_SORT_KEYS]

    def verify_candidates(tile: pa.RecordBatch) -> Columns:
        src, dst = retrieval.linked(
            _candidates(tile, retrieval), _as_matrix(tile["embedding"])
        )
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        n_found = np.bincount(
            np.append(src, dst), copies[np.append(dst, src)], len(tile)
        ).astype(np.int64)
        linked = np.flatnonzero(n_found)
        return (
            nodes[linked],
            nodes[lowest_connected(len(tile), src, dst)[linked]],
            n_found[linked],
        )

    entries = _assign_tiles(signatures, retrieval, pivots_per_list, block_rows)
    candidates = materialize(
        _map_tiles(
            entries,
            retrieve_candidates,
            ", ".join(f"{name} bigint" for name in _TILE_SORT_KEYS),
        ),
        "places",
    )
    return _map_tiles(
        candidates.join(signatures, "number").join(vectors, "number"),
        verify_candidates,
        schema,
    )


def _map_tiles(
    entries: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each tile with more than one entry. Entries within a tile are sorted by block."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in align_batches_to_groups(batches, _TILE_KEYS):
            tiles = [
                batch.slice(start, size)
                for start, size in zip(*find_runs(group_numbers(batch, _TILE_KEYS)))
                if size > 1
            ]
            if tiles:
                yield [np.concatenate(parts) for parts in zip(*map(func, tiles))]

    return map_batches(
        entries.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "block"),
        process_partition,
        schema,
    )


def _candidates(tile: pa.RecordBatch, retrieval: RetrievalSettings) -> np.ndarray:
    """Return the candidate pairs to verify in a tile, or no pairs if either of its blocks is empty."""
    n_left = pc.sum(pc.equal(tile["block"], tile["low"])).as_py()
    if tile["low"][0] != tile["high"][0] and n_left in (0, len(tile)):
        return np.empty((2, 0), np.int64)
    list_pivots = set(divmod(tile["list"][0].as_py() % MAX_PIVOTS**2, MAX_PIVOTS))
    hyperplane_bits = (
        flatten_bytes(tile["sides"])[0].view(np.uint64).reshape(len(tile), -1)
    )
    return retrieval.plausible(
        retrieval.candidates(_as_matrix(tile["nearest"]), n_left, list_pivots),
        hyperplane_bits,
    )


def _fit_pivots(
    vectors: DataFrame, n_pivots: int, retrieval: RetrievalSettings
) -> np.ndarray:
    """Select pivots of the most common dimension that are separated by at least twice the threshold angle."""
    dimension_counts = vectors.groupBy(
        *columns({"dimension": "size(embedding)"})
    ).count()
    dimension, n_rows = dimension_counts.orderBy(
        "count", "dimension", ascending=False
    ).first()
    hashed_df = vectors.filter(f"size(embedding) = {dimension}").selectExpr(
        "embedding", "xxhash64(embedding) AS lot"
    )
    sample_df = (
        hashed_df.filter(f"pmod(lot, {n_rows}) < {2 * n_pivots}")
        .orderBy("lot")
        .limit(n_pivots)
    )
    sample = (
        pc.list_flatten(sample_df.toArrow()["embedding"])
        .to_numpy()
        .reshape(-1, dimension)
    )
    return choose_pivots(sample, n_pivots, 2 * retrieval.threshold**2 - 1)


def _compute_signatures(
    vectors: DataFrame, pivots: np.ndarray, retrieval: RetrievalSettings
) -> DataFrame:
    """Return each vector's ``dimension``, ``nearest`` pivots and random-hyperplane bits (``sides``), keyed by ``number``."""
    broadcast_pivots = BroadcastModel(vectors.sparkSession, pivots)
    n_nearest = retrieval.described

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for dimension in batch["dimension"].unique():
                group = batch.filter(pc.equal(batch["dimension"], dimension))
                matrix = _as_matrix(group["embedding"])
                offsets = np.arange(len(group) + 1)
                nearest = nearest_pivots(matrix, broadcast_pivots.value, n_nearest)
                bits = hyperplane_signatures(matrix)
                packed = as_lists(nearest.ravel(), n_nearest * offsets), as_binaries(
                    bits.ravel(), bits.shape[1] * offsets
                )
                yield group["number"], group["dimension"], *packed

    input_df = vectors.selectExpr("number", "size(embedding) AS dimension", "embedding")
    return map_batches(
        input_df,
        process_partition,
        "number bigint, dimension int, nearest array<smallint>, sides binary",
    )


def _assign_tiles(
    signatures: DataFrame,
    retrieval: RetrievalSettings,
    pivots_per_list: int,
    block_rows: int,
) -> DataFrame:
    """Assign each signature a ``block`` in each of its inverted lists, and replicate it to every tile of that block.

    The ``list`` key packs three base-``MAX_PIVOTS`` digits: the dimension, the lowest pivot and the highest pivot.
    """
    rank_combinations = combinations(range(retrieval.listed), pivots_per_list)
    lists_sql = ", ".join(
        "array(" + ", ".join(f"nearest[{rank}]" for rank in ranks) + ")"
        for ranks in rank_combinations
    )
    entries = signatures.selectExpr(
        "*", f"explode(array({lists_sql})) AS pivots"
    ).selectExpr(
        "*",
        f"(dimension * {MAX_PIVOTS}L + array_min(pivots)) * {MAX_PIVOTS} + array_max(pivots) AS list",
    )
    block_counts = entries.groupBy("list").agg(
        *columns({"n_blocks": f"ceil(count(*) / {block_rows})"})
    )
    return (
        entries.join(
            materialize_lookup(block_counts.filter("n_blocks > 1"), "long-lists"),
            "list",
            "left",
        )
        .selectExpr("*", "pmod(xxhash64(number), coalesce(n_blocks, 1)) AS block")
        .selectExpr("*", "explode(sequence(0L, coalesce(n_blocks, 1) - 1)) AS other")
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .select(*_TILE_SORT_KEYS, "nearest", "sides")
    )
