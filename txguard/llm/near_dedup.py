"""Group near-duplicate documents using an exact Jaccard join on parity sketches of word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. The pigeonhole join buckets representatives whose sketches match in a segment. Similar documents share
   several buckets, so each can be pruned from its largest ones, which removes most buckets caused by boilerplate.
3. The remaining documents are partitioned into size-bounded blocks that co-locate neighbours. Blocks that share
   a bucket are compared in a tile, where candidates are filtered by sketch and verified on their words. A tile
   returns a spanning forest rather than all matching pairs.
4. Connected components merge the forests.

A neighbourhood too large for one block is split, and its blocks are first compared only with a few sampled
pivot documents. This connects a large group of near-duplicates in linear time, and only documents that remain
disconnected are then compared block by block.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from txguard.functions.scalars import columns, array_literal
from txguard.kernels.groups import align_batches_to_groups
from txguard.llm.frames import (
    Batches,
    Columns,
    broadcast_if_small,
    select_id_and_text,
    materialize_lookup,
    map_batches,
    map_texts,
    materialize_result,
    drop_duplicate_rows,
)
from txguard.llm.id_joins import anti_join_by_doc_id, join_by_doc_id
from txguard.llm.kernels.arrays import flatten_lists, find_runs, text_batches
from txguard.llm.kernels.parity import GroupSimilaritySearch, JaccardSimilarity
from txguard.llm.pigeonholes import find_shared_buckets
from txguard.operators.components import connected_components, unique_links
from txguard.storage.scratch import materialize

# Minimum weight per document, so that a block's document count is bounded as well as its size in bytes.
_MIN_DOC_BYTES = 1024
_MAX_REPRESENTATIVES = 64


def near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its similarity component.

    The join has no false negatives or false positives. A text without words forms its own component. A row with
    a null id has no links and a null component; rows that share an id share a component. ``block_bytes``
    bounds the amount of text that a task compares at once and does not affect the result.
    """
    texts = select_id_and_text(docs)
    texts_with_id = texts.filter("doc_id IS NOT NULL")

    def build() -> DataFrame:
        members = materialize(_with_representatives(texts, similarity), "members")
        n_shingles = members.selectExpr("coalesce(sum(n_shingles), 0)").first()[0]
        representatives = materialize_lookup(
            members.filter("doc_id = node").select("doc_id", "weight"),
            "representatives",
        )
        shared_buckets = find_shared_buckets(
            texts_with_id, similarity, n_shingles
        ).join(representatives, "doc_id", "left_semi")
        postings = materialize(
            _prune_largest_buckets(materialize(shared_buckets, "shared"), similarity),
            "postings",
        )

        links = _CandidatePairTiler(
            texts_with_id,
            _candidates(postings, representatives),
            similarity,
            block_bytes,
        ).links()
        components = materialize_lookup(
            connected_components(links).select("node", "lowest"), "components"
        )
        joined = members.join(components, "node", "left")
        return joined.selectExpr(
            "doc_id", "n_shingles", "coalesce(lowest, node) AS component_id"
        )

    return materialize_result(docs.sparkSession, "near-duplicates", build)


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep a single row with the smallest id per near-duplicate group. All columns and rows with a null id are kept."""
    duplicate_ids = (
        near_duplicates(docs, similarity)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    return anti_join_by_doc_id(
        drop_duplicate_rows(docs), materialize(duplicate_ids, "dropped")
    )


def _with_representatives(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each row's ``n_shingles``, its ``weight`` in a block, and the ``node`` representing its shingle set."""

    def compute_fingerprints(batch: pa.Array) -> Columns:
        positions, offsets = similarity.sketches(similarity.words(batch))
        fingerprints = [
            xxhash.xxh3_128_digest(positions[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        return np.diff(offsets), fingerprints

    weighted = texts.selectExpr(
        "*", f"greatest(octet_length(text), {_MIN_DOC_BYTES}) AS weight"
    )
    profiles = materialize(
        map_texts(
            weighted, compute_fingerprints, "n_shingles bigint, fingerprint binary"
        ),
        "profiles",
    )
    by_fingerprint = profiles.filter("n_shingles > 0").groupBy("fingerprint")
    duplicates = (
        by_fingerprint.agg(*columns({"first_id": "min(doc_id)", "n": "count(*)"}))
        .filter("n > 1")
        .drop("n")
    )
    return profiles.join(
        materialize_lookup(duplicates, "repeated-sets"), "fingerprint", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "weight",
        "if(doc_id IS NULL, NULL, coalesce(first_id, doc_id)) AS node",
    )


def _prune_largest_buckets(
    shared_buckets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``doc_id`` and ``bucket`` after dropping each document's largest buckets, up to its spare key count.

    All documents rank buckets in the same order, so both sides of a similar pair keep their smallest shared bucket.
    """
    sizes = (
        shared_buckets.groupBy("bucket")
        .agg(*columns({"size": "count(*)"}))
        .filter("size > 1")
    )
    spare_keys = array_literal(
        [similarity.spare_keys(band) for band in range(40)], "array<bigint>"
    )
    cumulative_keys = "sum(n_keys) OVER (PARTITION BY doc_id, band ORDER BY size DESC, bucket ROWS UNBOUNDED PRECEDING)"
    ranked = shared_buckets.join(
        materialize_lookup(sizes, "bucket-sizes"), "bucket"
    ).selectExpr("*", f"{cumulative_keys} AS passed")
    return ranked.filter(f"passed > {spare_keys}[band]").select("doc_id", "bucket")


def _candidates(postings: DataFrame, weights: DataFrame) -> DataFrame:
    """Return documents that still share a bucket, with their ``weight``, ``buckets`` and blocking key ``home``.

    The key is the lowest-id neighbour of the lowest-id neighbour, which is the same for most of a neighbourhood.
    """
    buckets = (
        postings.groupBy("bucket")
        .agg(*columns({"leader": "min(doc_id)", "n": "count(*)"}))
        .filter("n > 1")
    )
    candidates = (
        postings.join(materialize_lookup(buckets.drop("n"), "buckets"), "bucket")
        .join(weights, "doc_id")
        .groupBy("doc_id")
        .agg(
            *columns(
                {
                    "lowest": "min(leader)",
                    "weight": "max(weight)",
                    "buckets": "collect_set(bucket)",
                }
            )
        )
    )
    candidates = materialize(candidates, "neighbours")
    blocking_keys = broadcast_if_small(
        candidates.selectExpr("doc_id AS lowest", "lowest AS home")
    )
    return materialize(
        candidates.join(blocking_keys, "lowest").drop("lowest"), "candidates"
    )


class _CandidatePairTiler:
    """Routes every pair of documents sharing a bucket to a common tile, unless they are known to be connected."""

    def __init__(
        self,
        texts: DataFrame,
        candidates: DataFrame,
        similarity: JaccardSimilarity,
        block_bytes: int,
    ):
        self._texts, self._candidates = texts, candidates
        self._similarity = similarity
        self._block_bytes = block_bytes

    def links(self) -> DataFrame:
        """Return enough links ``a < b`` to connect all similar documents."""
        blocks = self._blocks(
            self._candidates.selectExpr("*", "CAST(NULL AS bigint) AS family")
        )
        # In the first pass, non-pivot blocks of oversized groups share one ``family`` to skip comparisons among them.
        first_pass_blocks = blocks.drop("family").selectExpr(
            "*", "if(slice > 0, 0L, NULL) AS family"
        )
        forest = materialize(self._search(first_pass_blocks), "forest")
        deferred_docs = blocks.filter("slice > 0").select(*self._candidates.columns)
        if not deferred_docs.isEmpty():
            forest = forest.union(
                self._search(self._blocks(self._with_families(deferred_docs, forest)))
            )
        return unique_links(forest, "doc_id", "root")

    def _with_families(self, deferred_docs: DataFrame, forest: DataFrame) -> DataFrame:
        """Assign a ``family`` id to documents connected to the same root, if they fill at least one block."""
        roots = materialize_lookup(
            forest.groupBy("doc_id").agg(*columns({"root": "min(root)"})), "roots"
        )
        with_roots = deferred_docs.join(roots, "doc_id", "left")
        root_weights = with_roots.groupBy("root").agg(
            *columns({"total": "sum(weight)"})
        )
        large_components = root_weights.filter(
            f"total >= {self._block_bytes}"
        ).selectExpr("root", "root AS family")
        return with_roots.join(
            materialize_lookup(large_components, "families"), "root", "left"
        )

    def _blocks(self, candidates: DataFrame) -> DataFrame:
        """Group documents by ``family``, falling back to ``home``, and split each group into roughly block-sized slices.

        Slice 0 holds the whole group if it fits in a block, and otherwise only its sampled pivots.
        """
        keyed = candidates.selectExpr(
            "*", "xxhash64(family IS NULL, coalesce(family, home)) AS crowd"
        )
        aggregations = {
            "n_slices": f"ceil(sum(weight) / {self._block_bytes})",
            "n_docs": "count(*)",
        }
        oversized_groups = materialize_lookup(
            keyed.groupBy("crowd").agg(*columns(aggregations)).filter("n_slices > 1"),
            "crowds",
        )
        is_pivot = f"pmod(xxhash64(doc_id), greatest(n_slices, n_docs div {_MAX_REPRESENTATIVES})) = 0"
        slice_expr = f"if(n_slices IS NULL OR {is_pivot}, 0, 1 + pmod(xxhash64(doc_id, crowd), n_slices))"
        sliced = keyed.join(oversized_groups, "crowd", "left").selectExpr(
            "*", f"{slice_expr} AS slice"
        )
        return sliced.selectExpr(
            *self._candidates.columns,
            "family",
            "slice",
            "xxhash64(crowd, slice) AS block",
        )

    def _search(self, blocks: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``root`` connected to it, skipping block pairs with the same ``family``."""
        postings = blocks.selectExpr(
            "doc_id", "family", "block", "explode(buckets) AS bucket"
        )
        grouped_postings = postings.selectExpr(
            "bucket", "family AS other_family", "block"
        ).groupBy("bucket", "other_family")
        bucket_blocks = materialize(
            grouped_postings.agg(
                *columns({"others": "sort_array(collect_set(block))"})
            ),
            "bucket-blocks",
        )
        # Most of a document's buckets map to the same blocks, so deduplicate the lists before exploding them.
        routes = (
            postings.join(bucket_blocks, "bucket")
            .filter("(family = other_family) IS NOT TRUE")
            .select("doc_id", "family", "block", "others")
            .distinct()
            .selectExpr("doc_id", "family", "block", "explode(others) AS other")
            .selectExpr(
                "doc_id",
                "family",
                "xxhash64(least(block, other), greatest(block, other)) AS tile",
            )
            .distinct()
        )
        routed_texts = join_by_doc_id(self._texts, materialize(routes, "routes"))
        tile_docs = routed_texts.join(
            self._candidates.select("doc_id", "buckets"), "doc_id"
        )
        similarity = self._similarity

        def search_tiles(batches: Batches) -> Iterator[Columns]:
            for batch in align_batches_to_groups(text_batches(batches), ["tile"]):
                search = GroupSimilaritySearch(
                    similarity, batch["text"], flatten_lists(batch["buckets"])
                )
                tiles = zip(*find_runs(batch["tile"].to_numpy()))
                roots = np.concatenate(
                    [
                        start + search.components(start, start + size)
                        for start, size in tiles
                    ]
                )
                non_root_indices = np.flatnonzero(roots != np.arange(len(roots)))
                yield batch["doc_id"].take(non_root_indices), batch["doc_id"].take(
                    roots[non_root_indices]
                )

        # Pivots sort first in each tile, so all blocks of an oversized group pick the same pivot as their root.
        tiles = tile_docs.repartition("tile").sortWithinPartitions(
            "tile", "family", "doc_id"
        )
        return map_batches(tiles, search_tiles, "doc_id bigint, root bigint")
