import json

import pytest
from txguard.cli import main
from txguard.plans.ingest import read_published
from txguard.storage.tables import VersionedTable

AS_OF = "2025-03-17T09:00:40"


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command with keyword options and returns its parsed JSON report."""

    def run_command(command: str, *flags: str, **options):
        arguments = [
            arg
            for name, value in options.items()
            for arg in (f"--{name.replace('_', '-')}", str(value))
        ]
        assert main([command, *flags, *arguments]) == 0
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_end_to_end_from_export_pages_to_stream_scoring(
    spark, run, small_dir, tmp_path
):
    models_dir = tmp_path / "models"
    deployment_dir = tmp_path / "deployment"
    payments_path = f"{small_dir}/transfers.parquet"
    n_payments = run(
        "extract", pages=f"{small_dir}/export_pages.parquet", output=tmp_path
    )["payments"]
    (extract_path,) = VersionedTable(spark, tmp_path / "csv").paths()

    train_report = run(
        "train",
        "--approximate",
        payments=extract_path,
        format="csv",
        models=models_dir,
        version="v1",
    )
    assert (
        train_report["metadata"]["n_train"] == n_payments
        and len(train_report["strangest"]) == 10
    )
    assert run("distil", models=models_dir, version="v1")["mae"] < 0.1

    deploy_report = run(
        "deploy",
        deployment=deployment_dir,
        payments=payments_path,
        models=models_dir,
        version="v1",
        as_of=AS_OF,
    )
    assert (
        run("deploy", "--smoke-only", deployment=deployment_dir)["outlier_score"]
        == deploy_report["outlier_score"]
    )
    initial_status = run("status", deployment=deployment_dir)
    run(
        "stream-lookup",
        "--reset",
        "--drain",
        payments=f"{payments_path}*",
        deployment=deployment_dir,
        as_of=AS_OF,
    )
    assert (
        run("status", deployment=deployment_dir) == initial_status
        and len(initial_status["lookup"]["sample"]) == 10
    )

    requests_path = f"{small_dir}/score_requests.parquet"
    band_counts = run(
        "score",
        requests=requests_path,
        snapshot=deployment_dir / "lookup",
        models=models_dir,
        version="v1",
        output=tmp_path / "batch",
    )
    for _ in range(2):
        run(
            "stream-score",
            "--drain",
            requests=f"{requests_path}*",
            deployment=deployment_dir,
            output=tmp_path / "stream",
        )
    assert (
        dict(
            spark.read.parquet(str(tmp_path / "stream/scored"))
            .groupBy("band")
            .count()
            .collect()
        )
        == band_counts
    )
    run(
        "stream-answer",
        "--drain",
        requests=f"{requests_path}*",
        deployment=deployment_dir,
        output=tmp_path / "answers",
    )
    reply_bands_df = spark.read.parquet(str(tmp_path / "answers/replies")).selectExpr(
        "explode(bands) AS band"
    )
    assert (
        dict(reply_bands_df.filter("band <> 'ERROR'").groupBy("band").count().collect())
        == band_counts
    )


def test_query_command_publishes_named_query(spark, run, small_dir, tmp_path):
    run("query", name="snapshot_sample", data_dir=small_dir, output=tmp_path)
    assert VersionedTable(spark, tmp_path).read().count() == 10


def test_invalid_arguments_report_error_and_exit_nonzero(
    spark, tmp_path, caplog, capsys
):
    assert main(["distil", "--models", str(tmp_path), "--version", "v9"]) == 1
    assert "no completed training of model version 'v9'" in caplog.text
    with pytest.raises(SystemExit, match="2"):
        main(["deploy", "--deployment", str(tmp_path)])
    assert "needs --payments and --version" in capsys.readouterr().err


def test_history_commands(run, small_dir, tmp_path):
    payments_path = f"{small_dir}/transfers.parquet"
    pages_path = f"{small_dir}/export_pages.parquet"
    initial_counts = run(
        "merge", pages=pages_path, payments=payments_path, output=tmp_path / "history"
    )
    assert run("merge", pages=pages_path, output=tmp_path / "history") == {
        "kept": sum(initial_counts.values())
    }
    band_counts = run(
        "rescore",
        payments=payments_path,
        models=small_dir,
        version="v2",
        output=tmp_path / "store",
    )
    assert band_counts.keys() == {"LOW", "MEDIUM", "HIGH"}

    # Synthetic extract with a deliberately truncated last line.
    (tmp_path / "extract.csv").write_text('amount,fee\n1,2\n3,"4\n')
    assert run(
        "load-csv", payments=tmp_path / "extract.csv", output=tmp_path / "csv"
    ) == {"payments": 1}


def test_answer_command_serves_requests_from_new_snapshot(run, small_dir, tmp_path):
    assert run(
        "snapshot",
        payments=f"{small_dir}/transfers.parquet",
        as_of=AS_OF,
        output=tmp_path / "lookup",
    )["accounts"]
    inputs = {
        "requests": f"{small_dir}/score_requests.parquet",
        "snapshot": tmp_path / "lookup",
        "models": small_dir,
    }
    assert run("answer", **inputs, version="v3", output=tmp_path / "replies")["200"]


@pytest.mark.parametrize(
    ("command", "option", "table", "written"),
    [
        ("stream-pages", "pages", "export_pages", "payments"),
        ("stream-alerts", "payments", "transfers", "alerts"),
        ("stream-delays", "payments", "transfers", "delays"),
        ("stream-replies", "replies", "backend_replies", "totals"),
    ],
)
def test_stream_commands_publish_output_in_drain_mode(
    spark, run, small_dir, tmp_path, command, option, table, written
):
    run(
        command, "--drain", output=tmp_path, **{option: f"{small_dir}/{table}.parquet*"}
    )
    assert read_published(spark, tmp_path / written).count()


def test_recorded_version_scores_precomputed_velocity_and_exports_csv(
    spark, run, small_dir, tmp_path
):
    model_options = {"models": small_dir, "version": "v3"}
    record = run(
        "record",
        payments=f"{small_dir}/transfers.parquet",
        **model_options,
        output=tmp_path,
    )
    requests_path = f"{small_dir}/score_requests.parquet"
    assert run(
        "score-given",
        documents=requests_path,
        **model_options,
        records=tmp_path,
        output=tmp_path / "given",
    )["LOW"]
    export_dirs = run(
        "export-csv",
        payments=f"{small_dir}/transfers.parquet",
        **model_options,
        output=tmp_path,
    )
    for export_dir in export_dirs.values():
        assert (
            spark.read.csv(export_dir, header=True, multiLine=True, escape='"').count()
            == record["n_train"]
        )
