import os
from collections.abc import Iterator
from functools import cache

import pytest
from pyspark.sql import SparkSession

from tests.support import SqlReference, settings
from txguard.models.serving import ServingModel
from txguard.models.stores import ModelTables
from txguard.operators.hot_keys import MIN_HOT_ROWS_SETTING
from txguard.session import build_session
from txguard.storage.scratch import scratch_scope


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session with a fractional UTC offset, to catch results that depend on the time zone."""
    local_conf = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("txguard-tests", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope():
        yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def definitions():
    """Return a cached factory that provides the reference SQL results for a data directory."""
    return cache(SqlReference)


@pytest.fixture(scope="session")
def stored_models(spark, small_dir) -> ModelTables:
    return ModelTables(spark, small_dir)


@pytest.fixture(scope="session")
def serving_model(stored_models) -> ServingModel:
    return stored_models.serving_model("v3")


@pytest.fixture(params=["whole_keys", "sliced_keys"])
def key_handling(request, spark) -> Iterator[str]:
    """Run a test twice: with default settings, and with the hot-key threshold lowered to trigger skew handling."""
    with settings(
        spark, {MIN_HOT_ROWS_SETTING: "1"} if request.param == "sliced_keys" else {}
    ):
        yield request.param
