"""Replay stored rows through a streaming job in arrival order, for backfills and dry runs."""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from txguard.functions.times import MAX_TIME_MICROS, timestamp
from txguard.storage.scratch import create_scratch_folder
from txguard.streaming.job import StreamingJob

DELIVERIES_SETTING = "spark.txguard.replayDeliveries"

_DEFAULT_DELIVERIES = 2


class StreamReplay:
    """Expose all rows of a DataFrame, unchanged, as a file stream split into batches by arrival time.

    ``cuts`` gives the batch boundaries. By default, the time range is split into
    ``spark.txguard.replayDeliveries`` equal intervals.
    """

    def __init__(
        self, df: DataFrame, arrival_col: str, cuts: Sequence[int] | None = None
    ):
        folder = create_scratch_folder(df.sparkSession, "replay")
        self._staged = folder / "staged"
        self._landed = folder / "landed"
        cutoffs = [
            *(_compute_even_cutoffs(df, arrival_col) if cuts is None else cuts),
            MAX_TIME_MICROS,
        ]
        delivery_expr = " + ".join(
            f"int({arrival_col} >= {timestamp(cutoff)})" for cutoff in cutoffs
        )
        df.selectExpr("*", f"{delivery_expr} AS delivery").write.partitionBy(
            "delivery"
        ).parquet(self._staged.path)
        self._waiting = deque(
            batch
            for batch in enumerate(cutoffs)
            if (self._staged / f"delivery={batch[0]}").exists()
        )
        if not self._waiting:
            df.write.parquet((self._staged / "delivery=0").path)
            self._waiting.append((0, MAX_TIME_MICROS))
        self._landed.create_folder()
        self.stream = df.sparkSession.readStream.schema(df.schema).parquet(
            (self._landed / "*").path
        )

    def deliver(self, until: int = MAX_TIME_MICROS) -> bool:
        """Publish the next batch's files atomically. Return False if no pending batch ends by ``until``."""
        if not self._waiting or self._waiting[0][1] > until:
            return False
        delivery_id, _ = self._waiting.popleft()
        (self._staged / f"delivery={delivery_id}").rename(
            self._landed / f"delivery-{delivery_id}"
        )
        return True


@contextmanager
def replaying(
    job: StreamingJob, *replays: StreamReplay
) -> Iterator[Callable[[int], None]]:
    """Run a job with one micro-batch per delivery, yielding a function that advances the replays to a timestamp."""
    query = job.start(*(replay.stream for replay in replays))

    def advance_to(until: int) -> None:
        while any([replay.deliver(until) for replay in replays]):
            query.processAllAvailable()

    try:
        yield advance_to
    finally:
        query.stop()


def run_to_completion(job: StreamingJob, *replays: StreamReplay) -> None:
    """Run a job until the replays are exhausted, then stop it."""
    with replaying(job, *replays) as advance_to:
        advance_to(MAX_TIME_MICROS)


def _compute_even_cutoffs(df: DataFrame, arrival_col: str) -> range:
    n_deliveries = int(
        df.sparkSession.conf.get(DELIVERIES_SETTING, str(_DEFAULT_DELIVERIES))
    )
    first, last = df.selectExpr(
        f"unix_micros(min({arrival_col}))", f"unix_micros(max({arrival_col}))"
    ).first()
    if first is None:
        return range(0)
    step = (last - first) // n_deliveries + 1
    return range(first + step, last + 1, step)
