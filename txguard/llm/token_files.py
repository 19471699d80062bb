"""Store a corpus as bit-packed token ids in binary shards, sorted by document id.

A single range shuffle sorts the texts; each task then encodes its texts and streams them into shards
(:mod:`txguard.llm.kernels.shards`). Every task attempt writes to unique file names, and only the
shards listed in the manifest, which Spark commits last, belong to the corpus. At worst, a lost executor
therefore leaves orphan files that are never read.
"""

import os
import re
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from txguard.llm.frames import Batches, Columns, select_id_and_text, map_batches
from txguard.llm.kernels.arrays import (
    BATCH_BYTES,
    as_binaries,
    slice_by_size,
    text_batches,
)
from txguard.llm.kernels.shards import Shard, ShardWriter
from txguard.llm.tokenization import DocumentTokenizer
from txguard.operators.running import RunningAggregate, with_running_aggregates
from txguard.storage.files import Location
from txguard.storage.scratch import materialize

_IDS_PER_READ = 1 << 21


class TokenFiles:
    """A folder of token shards. Both Spark and PyArrow must be able to access it from every executor."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        self._spark = spark
        self._folder = Location(spark, folder)

    def write(
        self,
        docs: DataFrame,
        tokenizer: DocumentTokenizer,
        shard_ids: int = 1 << 26,
        block_ids: int = 1 << 16,
    ) -> "TokenFiles":
        """Write all documents using the minimum bit width for the vocabulary. Fails if the folder already holds a corpus.

        An empty or null text is stored as just the end id. Rows with a null ``doc_id`` come first, and rows with the
        same ``doc_id`` are adjacent, ordered by text hash. A shard is closed soon after reaching ``shard_ids`` tokens.
        """
        if (self._folder / "manifest").exists():
            raise FileExistsError(f"{self._folder} already holds token files")
        self._folder.create_folder()
        uri = self._folder.uri()
        bit_width = max(tokenizer.highest_id.bit_length(), 1)

        def write_shards(batches: Batches) -> Iterator[Columns]:
            partition_id = TaskContext.get().partitionId()
            remaining_batches = text_batches(batches, min(shard_ids, BATCH_BYTES))
            for shard_index, first_batch in enumerate(remaining_batches):
                file_name = f"shard-{partition_id:07}-{shard_index:05}-{uuid4().hex[:12]}.tokens"
                with _resolve_file_system(uri).open_output_stream(file_name) as sink:
                    writer = ShardWriter(sink, bit_width, block_ids)
                    for batch in chain([first_batch], remaining_batches):
                        writer.add(batch["doc_id"], *tokenizer.encode(batch["text"]))
                        if writer.n_ids >= shard_ids:
                            break
                    doc_ids = writer.finish()
                yield [partition_id], [shard_index], [file_name], doc_ids[:1], doc_ids[
                    -1:
                ], [writer.n_ids]

        # The two tie-breakers let the range shuffle split rows with the same doc_id across partitions.
        keyed_texts = select_id_and_text(docs).selectExpr(
            "*", "xxhash64(text) AS tie", "spark_partition_id() AS origin"
        )
        sorted_texts = keyed_texts.repartitionByRange(
            "doc_id", "tie", "origin"
        ).sortWithinPartitions("doc_id", "tie")
        schema = "part int, number int, file string, first_doc_id bigint, last_doc_id bigint, n_ids bigint"
        shards = materialize(map_batches(sorted_texts, write_shards, schema), "shards")
        with_offsets = with_running_aggregates(
            shards,
            [],
            ["part", "number"],
            [RunningAggregate("before", "sum", "n_ids")],
            "part div 1024",
        )
        manifest = with_offsets.selectExpr(
            "file",
            "first_doc_id",
            "last_doc_id",
            "coalesce(before, 0) AS start",
            "n_ids",
        )
        manifest.write.parquet((self._folder / "manifest").path)
        return self

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``first_doc_id``, ``last_doc_id``, ``start`` (token offset) and ``n_ids``."""
        return self._spark.read.parquet((self._folder / "manifest").path)

    def read(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

        ``ids`` is a single binary value of little-endian unsigned 32-bit integers.
        """
        uri = self._folder.uri()

        def read_shard(file_name: str, shard_start: int) -> Iterator[Columns]:
            with _resolve_file_system(uri).open_input_file(file_name) as source:
                shard = Shard(source)
                for doc_slice in slice_by_size(np.diff(shard.offsets), _IDS_PER_READ):
                    offsets = shard.offsets[doc_slice.start : doc_slice.stop + 1]
                    ids = as_binaries(
                        shard.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    yield shard.doc_ids[doc_slice], shard_start + offsets[:-1], np.diff(
                        offsets
                    ), ids

        def read_shards(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield from read_shard(row["file"], row["start"])

        shards = self.manifest().select("file", "start")
        repartitioned = shards.repartitionByRange(max(shards.count(), 1), "start")
        return map_batches(
            repartitioned,
            read_shards,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def span(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at corpus offsets ``[start, stop)``, reading only the blocks that contain them."""
        parts = [np.empty(0, "<u4")]
        for shard_start, shard in self._shards(
            f"start < {stop} AND start + n_ids > {start}"
        ):
            parts.append(shard.ids(start - shard_start, stop - shard_start))
        return np.concatenate(parts)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with the given ``doc_id``."""
        for _, shard in self._shards(
            f"{doc_id} BETWEEN coalesce(first_doc_id, {doc_id}) AND last_doc_id"
        ):
            doc_index = shard.doc_ids.index(doc_id).as_py()
            if doc_index >= 0:
                return shard.ids(*shard.offsets[doc_index : doc_index + 2])
        raise KeyError(doc_id)

    def _shards(self, condition: str) -> Iterator[tuple[int, Shard]]:
        for shard_start, file_name in sorted(
            self.manifest().filter(condition).select("start", "file").collect()
        ):
            with _resolve_file_system(self._folder.uri()).open_input_file(
                file_name
            ) as source:
                yield shard_start, Shard(source)


def _resolve_file_system(uri: str) -> FileSystem:
    """Return a PyArrow file system rooted at a Hadoop-style folder URI."""
    file_system, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return SubTreeFileSystem(path, file_system)
