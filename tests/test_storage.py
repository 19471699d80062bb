import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import create_df, index_by_key, settings
from txguard.session import run_concurrently
from txguard.storage import tables
from txguard.storage.files import Location
from txguard.storage.scratch import (
    collect_bounded,
    materialize,
    materialize_summary,
    scratch_scope,
    get_scratch_root,
)
from txguard.storage.tables import (
    RETENTION_SETTING,
    VersionedDocument,
    StateTable,
    VersionedTable,
)


def create_versioned_df(spark, *rows: tuple):
    return create_df(
        spark,
        (dict(zip(("id", "version", "text"), row)) for row in rows),
        "id int, version int, text string",
    )


def read_texts_by_id(table: VersionedTable) -> dict:
    return {key: row["text"] for key, row in index_by_key(table.read(), "id").items()}


def test_versioned_document_reads_latest_revision(spark, tmp_path):
    document = VersionedDocument(spark, tmp_path)
    assert document.read() is None
    for i in range(21):
        document.write({"number": i, "text": "é"})
        assert VersionedDocument(spark, tmp_path).read() == {"number": i, "text": "é"}
    assert json.loads((tmp_path / "0000000021.json").read_text())["number"] == 20


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    file = Location(spark, tmp_path) / "a.json"
    file.create_json(1)
    with pytest.raises(FileExistsError):
        file.create_json(2)
    assert file.read_json() == 1


def test_replace_is_atomic_and_preserves_reader_snapshot(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(create_versioned_df(spark, (1, 1, "old")), step=1)
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("string(raise_error('disk full'))"), step=2
        )
    assert (read_texts_by_id(table), table.notes()) == ({1: "old"}, {"step": 1})

    table.replace(create_versioned_df(spark, (2, 1, "new")))
    assert read_texts_by_id(VersionedTable(spark, tmp_path)) == {2: "new"}
    assert snapshot_df.first().text == "old"


def test_reading_unpublished_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        VersionedTable(spark, tmp_path).read()


@pytest.mark.parametrize(
    ("newest_by", "winner"), [((), "written 5"), (("version",), "written 2")]
)
def test_compaction_preserves_upsert_results(
    spark, tmp_path, monkeypatch, newest_by, winner
):
    monkeypatch.setattr(tables, "_MAX_SEGMENTS", 3)
    table = VersionedTable(spark, tmp_path)
    for i, version in enumerate([3, 1, 9, 2, 8, 4]):
        table.upsert(
            create_versioned_df(spark, (-1, version, f"written {i}"), (i, 0, "once")),
            ["id"],
            newest_by,
        )
    assert read_texts_by_id(table) == {-1: winner, **dict.fromkeys(range(6), "once")}
    assert len(table.paths()) <= 3


def test_snapshot_remains_readable_after_many_overwrites(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.replace(create_versioned_df(spark, (1, 1, "first")))
    snapshot_df = table.read()
    for _ in range(100):
        table.replace(spark.range(1, numPartitions=1))
    assert snapshot_df.first().text == "first"


@pytest.mark.parametrize(
    ("kind", "retention"), [(VersionedTable, "0"), (StateTable, "60")]
)
def test_retention_purges_expired_rows_but_keeps_other_writers_segments(
    spark, tmp_path, monkeypatch, kind, retention
):
    monkeypatch.setattr(tables, "_MAX_SEGMENTS", 2)
    other_writer = kind(spark, tmp_path)
    other_writer.append(create_versioned_df(spark, (0, 0, "x")))
    other_writer_paths = other_writer.paths()

    table = kind(spark, tmp_path)
    with settings(spark, {RETENTION_SETTING: retention}):
        for row_id in range(1, 5):
            previous_paths = table.paths()
            table.append(
                create_versioned_df(spark, (row_id, 0, "x")), keep=f"id >= {row_id - 1}"
            )
            assert set(read_texts_by_id(table)) == {row_id - 1, row_id}
    assert spark.read.parquet(*table.paths()).count() == 2
    assert {str(path) for path in tmp_path.glob("segment-*")} == {
        *other_writer_paths,
        *previous_paths,
        *table.paths(),
    }


def test_small_appends_do_not_rewrite_large_segment(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_MAX_SEGMENTS", 3)
    table = VersionedTable(spark, tmp_path)
    table.append(
        spark.range(100_000).selectExpr("id % 2 AS part", "id"), partition_by=["part"]
    )
    (large_segment_path,) = table.paths()
    for _ in range(6):
        VersionedTable(spark, tmp_path).append(
            spark.sql("SELECT 2L AS part, 0L AS id"), partition_by=["part"]
        )
    assert table.paths()[0] == large_segment_path and len(table.paths()) <= 3
    assert (
        table.read().columns == ["part", "id"]
        and table.read().filter("part = 2").count() == 6
    )


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        (materialized_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "numbers")
        )
        file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(get_scratch_root(spark).removeprefix("file:"))
            and file.exists()
        )
    assert not file.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_only_small_results_are_collected_to_driver(spark):
    assert not materialize_summary(
        spark.range(5), "few", max_inline_rows=5
    ).inputFiles()
    large_df = materialize_summary(spark.range(9), "many", max_inline_rows=5)
    assert large_df.inputFiles() and large_df.count() == 9
    with pytest.raises(ValueError, match="at most 5 rules"):
        collect_bounded(spark.range(6), 5, "rules")
