from txguard.llm.__main__ import main


def test_cli_runs_query_by_name(spark, data_dir, sample_texts, tmp_path):
    main(["exact_duplicate_groups", data_dir, str(tmp_path / "groups")])
    assert spark.read.parquet(str(tmp_path / "groups")).filter("kept").count() == len(
        set(sample_texts.values())
    )
