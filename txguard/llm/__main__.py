"""``python -m txguard.llm QUERY DATA_DIR OUTPUT`` runs one corpus query and writes its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from txguard.llm import queries
from txguard.session import build_session
from txguard.storage.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m txguard.llm", description="Run a corpus query."
    )
    parser.add_argument("query", choices=queries.__all__)
    parser.add_argument("data_dir", help="a folder with the input tables")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"txguard {args.query}")
    with scratch_scope():
        getattr(queries, args.query)(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
