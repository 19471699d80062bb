import numpy as np
import pyarrow as pa

from tests.support import explain_plan, settings
from txguard.llm.frames import (
    MAX_BROADCAST_ROWS_SETTING,
    broadcast_if_small,
    most_frequent,
    sum_over_partitions,
)
from txguard.llm.kernels.arrays import text_batches


def test_batches_are_split_by_byte_size_without_losing_rows():
    texts = ["", "a" * 9, "b" * 25, "", "c", "d" * 10]
    batches = [
        batch["text"].to_pylist()
        for batch in text_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert batches == [texts[:3], texts[3:]]


def test_most_frequent_never_exceeds_limit(spark):
    counts = spark.sql("SELECT explode(array(9, 5, 5, 1)) AS n")
    assert [most_frequent(counts, limit).count() for limit in range(6)] == [
        0,
        1,
        1,
        3,
        4,
        4,
    ]


def test_vectors_are_summed_over_partitions(spark):
    def histogram(batches):
        return sum(
            (
                np.bincount(batch["id"].to_numpy() % 2500, minlength=3000)
                for batch in batches
            ),
            np.zeros(3000),
        )

    assert (
        sum_over_partitions(
            spark.range(5000, numPartitions=7), histogram, 3000
        ).tolist()
        == [2] * 2500 + [0] * 500
    )


def test_broadcast_join_is_used_only_within_row_limit(spark):
    with settings(
        spark,
        {
            MAX_BROADCAST_ROWS_SETTING: "10",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        plans = [
            explain_plan(
                spark.range(99).join(broadcast_if_small(spark.range(size)), "id")
            )
            for size in (10, 11)
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]
