"""Versioned tables and documents with atomic commits.

Overwriting a folder in place leaves it unreadable if the job fails mid-write. Instead, data is always written
to a new folder, and a small numbered JSON manifest then lists the current folders. Like Spark's own
streaming checkpoints, this assumes one writer per output and a file system with atomic renames.
"""

import os
import time
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txguard.functions.scalars import quoted
from txguard.storage.files import Location, ManagedFolder

RETENTION_SETTING = "spark.txguard.retentionMinutes"

_DEFAULT_RETENTION_MINUTES = 6 * 60
_MAX_SEGMENTS = 12

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class VersionedDocument:
    """A JSON document stored as numbered revisions in a folder; the highest number is current."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.folder = Location(spark, path)
        self._known = 0

    def read(self) -> dict[str, Any] | None:
        """Return the current revision, or ``None`` if none exists."""
        current_number = self._current_number()
        return self._revision(current_number).read_json() if current_number else None

    def write(self, content: dict[str, Any]) -> None:
        """Write ``content`` as the new current revision."""
        self._revision(self._current_number() + 1).create_json(content)

    def _revision(self, number: int) -> Location:
        return self.folder / f"{number:010d}.json"

    def _current_number(self) -> int:
        """Find the latest revision number. Numbers are contiguous, so exponential search avoids a large listing."""
        number, step = self._known, 1
        while step:
            if self._revision(number + step).exists():
                number, step = number + step, 2 * step
            else:
                step //= 2
        self._known = number
        return number


class VersionedTable:
    """A table of immutable folders (segments), where each change is committed atomically as a new version.

    Each commit can store metadata in ``notes``, such as streaming progress. A superseded segment stays
    readable for ``spark.txguard.retentionMinutes``, regardless of how many versions follow. After that it
    is deleted by the instance that wrote it; an instance never deletes segments written by another.

    ``arrange`` is applied before every write, including compaction. It may sort rows to enable data
    skipping, or pre-aggregate rows that readers would aggregate anyway.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self._arrange = arrange
        self._versions = VersionedDocument(spark, self.folder / "_versions")
        self._superseded_at: dict[ManagedFolder, float | None] = {}

    def exists(self) -> bool:
        return self._versions.read() is not None

    def notes(self) -> dict[str, Any]:
        """Return the latest commit's metadata, or an empty dict before the first commit."""
        return (self._versions.read() or {}).get("notes", {})

    def paths(self) -> list[str]:
        """Return the segment paths of the current version."""
        return [(self.folder / segment).path for segment in self._current()["segments"]]

    def read(self) -> DataFrame:
        """Read the current version. Later commits do not affect the returned DataFrame."""
        version = self._current()
        return self._merged(version, version["segments"])

    def replace(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        **notes,
    ) -> None:
        """Overwrite the table with ``df``; ``options`` override the format's default options."""
        version = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "partition_by": list(partition_by),
        }
        version["options"] = dict(options or {})
        self._publish(
            {**version, "segments": [self._write(df, version)], "notes": notes}
        )

    def append(
        self,
        df: DataFrame,
        keep: str = "true",
        partition_by: Sequence[str] = (),
        **notes,
    ) -> None:
        """Append ``df`` and filter the whole table by the ``keep`` predicate, which may only get stricter over time."""
        self._add(
            df.filter(keep),
            {"keep": keep, "partition_by": list(partition_by), "notes": notes},
        )

    def upsert(
        self, df: DataFrame, key: Sequence[str], newest_by: Sequence[str] = (), **notes
    ) -> None:
        """Upsert ``df``, whose keys must be unique and non-null. Cost scales with ``df``, not with the table.

        When rows share a key, the one with the greatest ``newest_by`` values is kept. Ties are broken by
        the most recent write.
        """
        self._add(df, {"key": list(key), "newest_by": list(newest_by), "notes": notes})

    def _current(self) -> dict[str, Any]:
        version = self._versions.read()
        if version is None:
            raise FileNotFoundError(f"no table has been published at {self.folder}")
        return version

    def _add(self, df: DataFrame, version_updates: dict[str, Any]) -> None:
        previous_version = self._versions.read() or {
            "format": "parquet",
            "schema": df.schema.jsonValue(),
            "segments": [],
        }
        version = {**previous_version, **version_updates}
        segments = [*previous_version["segments"], self._write(df, version)]
        if len(segments) > _MAX_SEGMENTS:
            while len(segments) > 1 and self._merged(version, segments[:1]).isEmpty():
                del segments[0]
        if len(segments) > _MAX_SEGMENTS:
            merge_start = self._first_to_merge(segments)
            segments[merge_start:] = [
                self._write(self._merged(version, segments[merge_start:]), version)
            ]
        self._publish({**version, "segments": segments})

    def _first_to_merge(self, segments: list[str]) -> int:
        """Return the index at which compaction starts.

        This is the first segment no larger than all later ones combined, or else the second-to-last.
        """
        sizes = [(self.folder / segment).size() for segment in segments]
        return next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )

    def _merged(self, version: dict[str, Any], segments: list[str]) -> DataFrame:
        schema = StructType.fromJson(version["schema"])
        reader = (
            self.spark.read.format(version["format"])
            .schema(schema)
            .options(**_get_format_options(version))
        )
        paths = [(self.folder / segment).path for segment in segments]
        if "key" in version and len(paths) > 1:
            df = _get_latest_per_key(
                list(map(reader.load, paths)), version["key"], version["newest_by"]
            )
        elif version.get("partition_by"):
            df = reduce(DataFrame.unionByName, map(reader.load, paths))
        else:
            return reader.load(paths).filter(version.get("keep", "true"))
        return df.selectExpr(*map(quoted, schema.names)).filter(
            version.get("keep", "true")
        )

    def _write(self, df: DataFrame, version: dict[str, Any]) -> str:
        segment = ManagedFolder(self.folder, "segment")
        self._superseded_at[segment] = None
        writer = (self._arrange(df) if self._arrange else df).write.options(
            **_get_format_options(version)
        )
        writer.save(
            segment.path,
            version["format"],
            partitionBy=version.get("partition_by") or None,
        )
        return segment.name

    def _publish(self, version: dict[str, Any]) -> None:
        self._versions.write(version)
        for segment, superseded_at in list(self._superseded_at.items()):
            if superseded_at is None and segment.name not in version["segments"]:
                self._superseded_at[segment] = time.monotonic()
            elif (
                superseded_at is not None
                and time.monotonic() - superseded_at >= self._retention_seconds()
            ):
                segment.remove()
                del self._superseded_at[segment]

    def _retention_seconds(self) -> float:
        return 60 * float(
            self.spark.conf.get(RETENTION_SETTING, str(_DEFAULT_RETENTION_MINUTES))
        )


class StateTable(VersionedTable):
    """A table read only by the job that writes it, so superseded segments can be deleted on the next commit."""

    def _retention_seconds(self) -> float:
        return 0


def publish(df: DataFrame, path: str | os.PathLike) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read back the new version."""
    table = VersionedTable(df.sparkSession, path)
    table.replace(df)
    return table.read()


def _get_format_options(version: dict[str, Any]) -> dict[str, str]:
    return {
        **(_CSV_OPTIONS if version["format"] == "csv" else {}),
        **version.get("options", {}),
    }


def _get_latest_per_key(
    segments: list[DataFrame], key: list[str], newest_by: list[str]
) -> DataFrame:
    """Resolve upserts to the latest row per key. Unchanged rows in the large base segment skip the ranking window."""
    base_df, *update_dfs = (
        segment.selectExpr("*", f"{number} AS _segment")
        for number, segment in enumerate(segments)
    )
    changes_df = reduce(DataFrame.unionByName, update_dfs)
    changed_keys_df = changes_df.select(*key)
    candidates_df = (
        changes_df.unionByName(base_df.join(changed_keys_df, key, "left_semi"))
        if newest_by
        else changes_df
    )
    order_by = ", ".join(f"{column} DESC" for column in (*newest_by, "_segment"))
    ranked_df = candidates_df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by}) AS _rank",
    )
    latest_df = ranked_df.filter("_rank = 1").drop("_rank")
    return latest_df.unionByName(base_df.join(changed_keys_df, key, "left_anti")).drop(
        "_segment"
    )
