"""Spark utilities shared by the corpus operators."""

import gc
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txguard.functions.scalars import hash_sample
from txguard.llm.kernels.arrays import as_binaries, flatten_bytes, text_batches
from txguard.session import apply_runtime_settings
from txguard.storage.files import Location
from txguard.storage.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_and_read,
)

MAX_BROADCAST_ROWS_SETTING = "spark.txguard.maxBroadcastRows"

TEXT = "coalesce(CAST(text AS string), '')"

_DEFAULT_MAX_BROADCAST_ROWS = 500_000
_SMALL_BYTES_PER_CORE = 4 << 20
_CHUNK_SIZE = 1024

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | list]


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<table>.parquet``, repartitioning across all cores if it is too small to have a row group per core."""
    location = Location(spark, data_dir) / f"{table}.parquet"
    df = apply_runtime_settings(spark).read.parquet(location.path)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, df.columns[0])
        if location.size() < n_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", f"{TEXT} AS text")


class BroadcastModel:
    """A bounded-size model or encoder, broadcast once per executor and deserialized once per Python worker."""

    def __init__(self, spark: SparkSession, value):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self):
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["pickled"])
        return cache["value"]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Run ``func`` with ``mapInArrow``, converting the columns it yields to record batches matching ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        yield from (
            pa.record_batch(list(columns), arrow_schema) for columns in func(batches)
        )
        # Python workers are reused, so release memory to avoid carrying peak usage into later stages.
        gc.collect()
        pa.default_memory_pool().release_unused()

    apply_runtime_settings(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace ``text`` with the columns ``func`` returns for each size-limited batch. ``text`` must not contain nulls."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in text_batches(batches):
            yield *batch.drop_columns("text").columns, *func(batch["text"])

    return map_batches(
        df,
        process_partition,
        ", ".join([*map(" ".join, df.drop("text").dtypes), schema]),
    )


def text_udf_column(func: Callable[[pa.Array], pa.Array], data_type: str) -> Column:
    """Apply ``func`` to size-limited batches of ``text`` as a UDF, for filters and rewrites that keep all other columns."""

    @F.arrow_udf(data_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch["text"])
                for batch in text_batches([pa.record_batch({"text": texts})])
            ]
        )

    return apply(F.expr(TEXT))


def sum_over_partitions(
    df: DataFrame, aggregate_partition: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum one vector of length ``size`` per partition. Vectors are shuffled in chunks to parallelize the reduction."""

    def encode_chunks(chunk_ids: Sequence[int], chunks: np.ndarray) -> Columns:
        return chunk_ids, as_binaries(
            chunks.ravel(), _CHUNK_SIZE * np.arange(len(chunk_ids) + 1)
        )

    def compute_chunks(batches: Batches) -> Iterator[Columns]:
        chunks = np.append(
            aggregate_partition(batches), np.zeros(-size % _CHUNK_SIZE)
        ).reshape(-1, _CHUNK_SIZE)
        nonzero_ids = np.flatnonzero(chunks.any(axis=1))
        yield encode_chunks(nonzero_ids, chunks[nonzero_ids])

    def sum_chunks(batches: Batches) -> Iterator[Columns]:
        totals = defaultdict(float)
        for batch in batches:
            for chunk_id, chunk in zip(
                batch["number"].to_pylist(), _decode_chunks(batch)
            ):
                totals[chunk_id] += chunk
        if totals:
            yield encode_chunks(list(totals), np.array(list(totals.values())))

    schema = "number int, chunk binary"
    total = np.zeros((-(-size // _CHUNK_SIZE), _CHUNK_SIZE))
    for batch in (
        map_batches(
            map_batches(df, compute_chunks, schema).repartition("number"),
            sum_chunks,
            schema,
        )
        .toArrow()
        .to_batches()
    ):
        total[batch["number"].to_numpy()] = _decode_chunks(batch)
    return total.ravel()[:size]


def _decode_chunks(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(batch["chunk"])[0].view(np.float64).reshape(-1, _CHUNK_SIZE)


def max_broadcast_rows(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(_DEFAULT_MAX_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, row_weight: int = 1) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small. Use ``row_weight`` to account for wide rows.

    Above the row limit, the join uses a shuffle and adaptive query execution handles skewed keys.
    """
    return (
        F.broadcast(df)
        if df.count() * row_weight <= max_broadcast_rows(df.sparkSession)
        else df
    )


def materialize_lookup(df: DataFrame, label: str, row_weight: int = 1) -> DataFrame:
    """Materialize the narrow side of a join, and broadcast it if it is small enough."""
    return broadcast_if_small(materialize(df, label), row_weight)


def most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the highest ``n``. Tied rows are either all included or all excluded.

    The cutoff is computed from the histogram of ``n``, which has fewer than √(2 Σn) rows.
    """
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    cutoff_index = (
        histogram["count"].to_numpy().cumsum().searchsorted(max_rows, "right")
    )
    return (
        counts
        if cutoff_index == len(histogram)
        else counts.where(f"n > {histogram['n'][cutoff_index]}")
    )


def sample_by_hash(
    df: DataFrame, hash_expr: str, sample_size: float, n_rows: int
) -> DataFrame:
    """Sample about ``sample_size`` of ``n_rows`` rows by filtering on ``hash_expr``, independently of partitioning."""
    return df.where(hash_sample(hash_expr, sample_size / max(n_rows, 1)))


def materialize_result(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and clean up its intermediate scratch tables."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope():
        return write_and_read(build(), folder)


def drop_duplicate_rows(docs: DataFrame) -> DataFrame:
    """Deduplicate rows on ``doc_id`` and ``text``. Only rows with a duplicate id are compared."""
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().where("count > 1").select("doc_id"),
        "repeated-ids",
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    same_id = docs["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    candidates = docs.join(duplicate_ids, same_id, "left_semi").selectExpr(
        "doc_id", f"{TEXT} AS text", "struct(*) AS row"
    )
    deduped = candidates.groupBy("doc_id", "text").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return docs.join(duplicate_ids, same_id, "left_anti").union(deduped.select("row.*"))
