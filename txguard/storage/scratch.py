"""Materialization of intermediate results that are read more than once.

Results are written as Parquet to the cluster's shared checkpoint folder. This truncates lineage, survives
executor loss, enables column pruning in later passes, and gives Spark accurate size statistics for
choosing between a broadcast join and a shuffle join.
"""

import atexit
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import lru_cache

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from txguard.storage.files import Location, ManagedFolder

_process_folders: list[ManagedFolder] = []
_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar(
    "folders_in_scope", default=_process_folders
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting. It uses its warehouse or, if that is read-only, the
    working folder of its Hadoop configuration.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_root(spark)


@lru_cache(maxsize=8)
def _get_local_scratch_root(spark: SparkSession) -> str:
    warehouse = Location(spark, spark.conf.get("spark.sql.warehouse.dir"))
    return (
        warehouse.path
        if warehouse.is_writable()
        else spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
    )


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Allocate a scratch folder, deleted when the enclosing :func:`scratch_scope` exits, or else at process exit."""
    folder = ManagedFolder(Location(spark, get_scratch_root(spark)) / "txguard", label)
    _scoped_folders.get().append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit; results must be written before then."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@atexit.register
def _cleanup_process_folders() -> None:
    with suppress(Py4JError, OSError):
        for folder in _process_folders:
            folder.remove()


def write_and_read(rows: DataFrame, folder: Location) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back."""
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by a scratch table."""
    return write_and_read(rows, create_scratch_folder(rows.sparkSession, label))


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return ``None`` if there are more than ``max_rows``."""
    arrow_table = rows.limit(max_rows + 1).toArrow()
    return arrow_table if arrow_table.num_rows <= max_rows else None


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a DataFrame expected to be small, such as a model; raise ``ValueError`` if it exceeds ``max_rows``."""
    arrow_table = collect_if_small(rows, max_rows)
    if arrow_table is None:
        raise ValueError(f"expected at most {max_rows:,} {description}")
    return arrow_table


def materialize_summary(
    rows: DataFrame, label: str, max_inline_rows: int = 10_000
) -> DataFrame:
    """Inline a typically small result in the query plan, falling back to :func:`materialize` if it is too large."""
    arrow_table = collect_if_small(rows, max_inline_rows)
    return (
        materialize(rows, label)
        if arrow_table is None
        else rows.sparkSession.createDataFrame(arrow_table, rows.schema)
    )
