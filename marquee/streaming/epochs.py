"""Exactly-once table state for ``foreachBatch`` streams.

``foreachBatch`` is at-least-once: after a failure the same micro-batch (same
epoch id, same rows) runs again.  Each epoch therefore reads the state committed
by the latest *earlier* epoch and writes its own state to a folder named after
its epoch id, overwriting whatever a failed attempt left there.  Only when every
table of the epoch is written does it write a commit marker.  A replayed epoch
recomputes the same state from the same predecessor, so retries, restarts and
any split of the input into micro-batches converge to the same final tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

StepFn = Callable[[DataFrame, dict[str, DataFrame], "EpochWriter"], None]


class EpochWriter:
    """Writes one epoch's tables under ``<root>/epoch=<id>/<table>``."""

    def __init__(self, spark: SparkSession, root: str, epoch: int):
        self.spark = spark
        self.root = root
        self.epoch = epoch
        self.tables: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/epoch={self.epoch}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self.tables.append(name)
        return self.spark.read.parquet(self.path(name))


class EpochState:
    """The committed epochs of one stream's state folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits(self) -> str:
        return f"{self.root}/_commits"

    def latest_before(self, epoch: int) -> int | None:
        try:
            marks = self.spark.read.parquet(self.commits)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        row = marks.where(F.col("epoch") < epoch).agg(F.max("epoch").alias("e")).first()
        return None if row is None or row["e"] is None else int(row["e"])

    def latest(self) -> int | None:
        return self.latest_before(2 ** 62)

    def read(self, epoch: int, names: list[str]) -> dict[str, DataFrame]:
        return {n: self.spark.read.parquet(f"{self.root}/epoch={epoch}/{n}") for n in names}

    def commit(self, writer: EpochWriter) -> None:
        mark = self.spark.createDataFrame([(writer.epoch, ",".join(writer.tables))], "epoch bigint, tables string")
        mark.write.mode("overwrite").parquet(f"{self.commits}/epoch_id={writer.epoch}")


def run_stream(stream: DataFrame, state_root: str, checkpoint: str, names: list[str],
               initial: Callable[[], dict[str, DataFrame]], step: StepFn,
               available_now: bool = True, processing_time: str | None = None):
    """Run ``step`` on every micro-batch with the previous committed state.

    ``initial`` gives the state before the first epoch; ``names`` are the tables a
    state holds.  With ``available_now`` the stream drains what is there and stops.
    Returns the started query (already finished when ``available_now``).
    """
    spark = stream.sparkSession
    state = EpochState(spark, state_root)

    def process(batch: DataFrame, epoch_id: int) -> None:
        before = state.latest_before(epoch_id)
        current = initial() if before is None else state.read(before, names)
        writer = EpochWriter(spark, state.root, epoch_id)
        step(batch, current, writer)
        state.commit(writer)

    query = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        query = query.trigger(availableNow=True)
    elif processing_time:
        query = query.trigger(processingTime=processing_time)
    started = query.start()
    if available_now:
        started.awaitTermination()
    return started


def final_state(spark: SparkSession, state_root: str, names: list[str],
                initial: Callable[[], dict[str, DataFrame]]) -> dict[str, DataFrame]:
    state = EpochState(spark, state_root)
    last = state.latest()
    return initial() if last is None else state.read(last, names)
