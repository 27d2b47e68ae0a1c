"""Event-time windows that close once every broker partition has passed them.

Spark keeps one watermark for a stream, moved on by its latest event. Where partitions are read at
different paces, the fast ones then close windows that the slow ones still have signals for. Here
each partition has a mark, the latest event time of its signals, and windows close up to the
smallest mark. A partition that stays far behind counts as idle and holds nothing back.

Each micro-batch leaves its open signals and the marks to the next one, in folders named by batch
id. So a batch that is repeated after a failure starts from what its predecessor left, and closes
the same windows again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitscore.config import DEFAULT, ScoringConfig
from transitscore.operators import realtime
from transitscore.sources.tables import delete_own_path
from transitscore.streaming import sinks
from transitscore.streaming.drift import DRIFT_SCHEMA

MARK_SCHEMA = "partition int, mark bigint, watermark bigint"
SIGNAL_SCHEMA = f"{DRIFT_SCHEMA}, window_end bigint, late boolean, fresh boolean"


@dataclass
class BatchState:
    """Small tables that each micro-batch leaves to the next, under a folder of their own."""

    root: str
    _made: list[str] = field(default_factory=list)

    def left_before(self, spark: SparkSession, name: str, batch_id: int, schema: str) -> DataFrame:
        """What the batch before ``batch_id`` left; no rows before the first batch."""
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self._path(name, batch_id - 1))

    def leave(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        path = self._path(name, batch_id)
        df.write.mode("overwrite").parquet(path)
        self._made.append(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def forget_before(self, spark: SparkSession, batch_id: int) -> None:
        """Removes what this run left for batches that can't be repeated any more."""
        old = [p for p in self._made if int(p.rsplit("=", 1)[1]) < batch_id - 1]
        for path in old:
            delete_own_path(spark, path)
        self._made = [p for p in self._made if p not in old]

    def _path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch={batch_id}"


def watermark_of(marks: dict[int, int], before: int, idle_seconds: int) -> int:
    """The smallest mark of the partitions that are at most ``idle_seconds`` behind the first; never
    lower than ``before``."""
    if not marks:
        return before
    first = max(marks.values())
    return max(before, min(m for m in marks.values() if m >= first - idle_seconds))


def closed_signals(
    signals: DataFrame, batch_id: int, state: BatchState, delay_seconds: int = 0, idle_seconds: int = 7200,
    config: ScoringConfig = DEFAULT,
) -> tuple[DataFrame, DataFrame]:
    """Takes in the drift signals of a micro-batch and returns all signals of the windows that it closes,
    and its late signals, whose windows were closed by earlier batches.

    A partition takes part from its first signal on.
    """
    spark = signals.sparkSession
    marks = state.left_before(spark, "marks", batch_id, MARK_SCHEMA).collect()  # a row for each partition
    closed_until = max((r.watermark for r in marks), default=0)
    size = config.window_seconds
    ends = (F.floor(F.col("feed_timestamp") / size) + 1) * size
    incoming = signals.withColumn("window_end", ends).withColumns(
        {"late": F.col("window_end") <= closed_until, "fresh": F.lit(True)}
    )
    waiting = state.left_before(spark, "signals", batch_id, SIGNAL_SCHEMA).filter(
        ~F.col("late") & (F.col("window_end") > closed_until)
    ).withColumn("fresh", F.lit(False))
    # Stored before anything reads it, so the stateful steps above run once.
    held = state.leave(waiting.unionByName(incoming), "signals", batch_id)

    latest = held.filter("fresh").groupBy("partition").agg(F.max("feed_timestamp").alias("mark")).collect()
    reached = {r.partition: r.mark for r in marks}
    for r in latest:
        reached[r.partition] = max(r.mark - delay_seconds, reached.get(r.partition, 0))
    watermark = watermark_of(reached, closed_until, idle_seconds)
    state.leave(spark.createDataFrame([(p, m, watermark) for p, m in reached.items()], MARK_SCHEMA), "marks", batch_id)
    state.forget_before(spark, batch_id)
    return held.filter(~F.col("late") & (F.col("window_end") <= watermark)).select(*signals.columns), held.filter("late").select(*signals.columns)


@dataclass(frozen=True)
class WatchedTables:
    """Where the tables of a watched topic lie."""

    root: str

    @property
    def stop_windows(self) -> str:
        return f"{self.root}/stop_windows"

    @property
    def late_signals(self) -> str:
        return f"{self.root}/late_signals"

    @property
    def alerts(self) -> str:
        return f"{self.root}/alerts"


ROUTE_STATE_SCHEMA = "route_id string, unstable boolean"


def write_closed_windows(
    tables: WatchedTables, idle_seconds: int = 7200, delay_seconds: int = 0, config: ScoringConfig = DEFAULT
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for drift signals: appends closed stop windows, late signals, and alerts for
    routes whose predictions turn unstable or settle."""
    state = BatchState(f"{tables.root}/_state")

    def write(signals: DataFrame, batch_id: int) -> None:
        spark = signals.sparkSession
        closed, late = closed_signals(signals, batch_id, state, delay_seconds, idle_seconds, config)
        sinks.append_batch(late, tables.late_signals, batch_id)
        sinks.append_batch(realtime.stop_reliability_windows(closed, config), tables.stop_windows, batch_id, stamp=True)
        known = state.left_before(spark, "routes", batch_id, ROUTE_STATE_SCHEMA)
        windows = realtime.window_stability(realtime.route_reliability_windows(closed, config), config)
        sinks.append_batch(realtime.stability_changes(windows, known), tables.alerts, batch_id)
        state.leave(realtime.latest_stability(windows, known), "routes", batch_id)

    return write
