"""Results per run date that are kept current from a stream of input rows.

A store holds, for every run date, the rows that its result is made from: what was read out of the
input, merged by key, never the input itself. Each micro-batch (``foreachBatch``) writes three tables, all
keyed by its batch id, so a batch replayed after a failure rewrites exactly the same files:

1. ``state/batch_id=N``: for each run date the batch touched, its earlier state merged with the new rows;
2. ``rows/batch_id=N``: the result of these run dates, made from their state;
3. ``versions/batch_id=N``: these run dates.

A run date's current state and result are those of the latest batch that touched it. A batch
therefore reads the new rows and one merged state per date, however many batches came before. A date
whose new result is empty correctly shows no rows, and nothing is ever deleted. Late rows are never
dropped: they touch their own run date. Progress lives in the stream checkpoint under ``root/checkpoint``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.session import list_paths


class DateStore:
    """Maintain a result per run date under ``root`` from a stream of inputs.

    ``read`` turns a batch of input into narrow rows with a ``run_date``. ``merge`` reduces old and new rows
    together to those that still count; merging again must change nothing. ``result`` makes the rows shown.
    """

    def __init__(self, root: str, read: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
                 result: Callable[[DataFrame], DataFrame]):
        self.root = root
        self.read = read
        self.merge = merge
        self.result = result

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _latest(self, spark: SparkSession, name: str, before: int | None = None) -> DataFrame | None:
        """Rows of table ``name`` of each run date's latest batch, of those before batch ``before``."""
        if not list_paths(spark, self.path(f"{name}/batch_id=*/run_date=*")):
            return None
        versions = spark.read.parquet(self.path("versions"))
        if before is not None:
            versions = versions.where(F.col("batch_id") < before)
        latest = versions.groupBy("run_date").agg(F.max("batch_id").alias("batch_id"))
        return spark.read.parquet(self.path(name)).join(F.broadcast(latest), ["run_date", "batch_id"], "left_semi").drop("batch_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_path, state_path = self.path(f"new/batch_id={batch_id}"), self.path(f"state/batch_id={batch_id}")
        rows = self.read(batch).where("run_date IS NOT NULL")
        rows.write.mode("overwrite").parquet(new_path)
        new = spark.read.schema(rows.schema).parquet(new_path)
        days = sorted(r[0] for r in new.select("run_date").distinct().collect())
        if days:
            earlier = self._latest(spark, "state", batch_id) if list_paths(spark, self.path("versions/batch_id=*")) else None
            both = new if earlier is None else new.unionByName(earlier.where(F.col("run_date").isin(days)))
            self.merge(both).write.mode("overwrite").partitionBy("run_date").parquet(state_path)
            state = spark.read.schema(rows.schema).parquet(state_path)
            self.result(state).write.mode("overwrite").partitionBy("run_date").parquet(self.path(f"rows/batch_id={batch_id}"))
        spark.createDataFrame([(d,) for d in days], "run_date date").write.mode("overwrite").parquet(
            self.path(f"versions/batch_id={batch_id}"))

    def start(self, stream: DataFrame, available_now: bool = True, query_name: str | None = None):
        writer = stream.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", self.path("checkpoint"))
        if query_name:
            writer = writer.queryName(query_name)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def current(self, spark: SparkSession, schema: str) -> DataFrame:
        """The latest result of every run date so far."""
        rows = self._latest(spark, "rows")
        return spark.createDataFrame([], schema) if rows is None else rows


def run_to_end(query) -> None:
    """Wait for an available-now stream to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def distinct_ids(batch: DataFrame, id_col: str) -> DataFrame:
    """One row per id (replayed copies are identical)."""
    return batch.dropDuplicates([id_col])
