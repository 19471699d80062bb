from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from tests.support import settings
from txguard.llm.frames import MAX_BROADCAST_ROWS_SETTING


@pytest.fixture(scope="session")
def sample_texts(data_dir) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable broadcast joins to force the shuffle joins used for large inputs."""
    with settings(
        spark,
        {MAX_BROADCAST_ROWS_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
