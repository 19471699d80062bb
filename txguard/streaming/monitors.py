"""Streaming metrics for the live system: payment arrival delays and scoring service replies."""

import os

from pyspark.sql import DataFrame, SparkSession

from txguard.functions.scalars import UNKNOWN, category, columns
from txguard.functions.times import DAY, HOUR, SECOND, period_start, utc_date
from txguard.operators.snapshots import SKETCH_SIZE_BITS
from txguard.plans.lookup import ALLOWED_LATENESS
from txguard.session import run_concurrently, clone_session
from txguard.sources.replies import load_replies
from txguard.storage.tables import VersionedTable
from txguard.streaming.job import DeliveryDeduplicator, StreamingJob, has_batch
from txguard.streaming.velocity import ARRIVAL_DELAY_EXPR


class DelayMonitor(StreamingJob):
    """Maintains payment delay metrics per arrival hour and channel in the ``delays`` table.

    There is no watermark because it would drop the late rows being counted. The state is one small row per
    group, and each state partition writes a file per micro-batch, so streams read through this job's own
    ``spark`` session use only ``state_partitions`` partitions.
    """

    output_mode = "update"
    inputs = ("indexed_at", "event_ts", "channel")

    def __init__(
        self, spark: SparkSession, path: str | os.PathLike, state_partitions: int = 8
    ):
        super().__init__(
            clone_session(
                spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
            ),
            path,
        )
        self.delays = VersionedTable(spark, self.folder / "delays")

    def prepare(self, *streams: DataFrame) -> DataFrame:
        (payments_df,) = streams
        group_exprs = {
            "hour_start": period_start("indexed_at", HOUR),
            "channel": category("channel"),
        }
        metric_exprs = {
            "n_rows": "count(*)",
            "n_untimed": "count_if(event_ts IS NULL)",
            "n_future": f"count_if({ARRIVAL_DELAY_EXPR} < 0)",
            "n_late": f"count_if({ARRIVAL_DELAY_EXPR} > {ALLOWED_LATENESS}L)",
            "n_expired": f"count_if({ARRIVAL_DELAY_EXPR} > {DAY}L)",
            "max_delay_seconds": f"max({ARRIVAL_DELAY_EXPR}) / {SECOND}",
        }
        return payments_df.groupBy(*columns(group_exprs)).agg(*columns(metric_exprs))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.delays.upsert(batch_df, ["hour_start", "channel"])


class ReplyMonitor(StreamingJob):
    """Aggregates deduplicated replies into volumes, error counts and a flagged-account sketch per date and model."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        super().__init__(spark, path)
        self._totals = VersionedTable(spark, self.folder / "totals")
        self._deliveries = DeliveryDeduplicator(
            self.folder / "deliveries", "reply_id", "replied_at"
        )

    def figures(self) -> DataFrame:
        """Return the metrics per ``reply_date`` and ``model_id``. Only ``flagged_accounts`` is approximate."""
        return self._totals.read().selectExpr(
            "reply_date",
            "model_id",
            "n_docs",
            "n_medium",
            "n_high",
            "n_errors",
            "try_divide(score_sum, n_scores) AS mean_score",
            "theta_sketch_estimate(flagged) AS flagged_accounts",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        unseen_df = self._deliveries.first_time(batch_df, batch_id)
        run_concurrently(
            self.spark,
            lambda: self._add(unseen_df, batch_id),
            lambda: self._deliveries.record(batch_df, batch_id),
        )

    def _add(self, replies_df: DataFrame, batch_id: int) -> None:
        if has_batch(self._totals, batch_id):
            return
        group_exprs = {
            "reply_date": utc_date("replied_at"),
            "model_id": f"coalesce(model_id, '{UNKNOWN}')",
        }
        additive_exprs = {
            "n_docs": "count(*)",
            "n_medium": "count_if(band = 'MEDIUM')",
            "n_high": "count_if(band = 'HIGH')",
            "n_errors": "count(error_type)",
            "n_scores": "count(outlier_score)",
            "score_sum": "sum(outlier_score)",
        }
        flagged_account_hash = "if(band IN ('MEDIUM', 'HIGH') AND source_account IS NOT NULL, xxhash64(source_account), NULL)"
        sketch_exprs = {
            "flagged": f"theta_sketch_agg({flagged_account_hash}, {SKETCH_SIZE_BITS})"
        }
        totals_df = (
            load_replies(replies_df)
            .rows.groupBy(*columns(group_exprs))
            .agg(*columns({**additive_exprs, **sketch_exprs}))
        )
        if self._totals.exists():
            merge_exprs = {
                **{name: f"sum({name})" for name in additive_exprs},
                "flagged": f"theta_union_agg(flagged, {SKETCH_SIZE_BITS})",
            }
            totals_df = (
                totals_df.union(self._totals.read())
                .groupBy(*group_exprs)
                .agg(*columns(merge_exprs))
            )
        self._totals.replace(totals_df, batch_id=batch_id)
