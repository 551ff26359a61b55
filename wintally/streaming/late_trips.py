"""Statistics with bounded state that lose no late trip.

A watermark bounds the state: windows that end behind it are dropped, and Spark
ignores trips that come later still.  Here the same query also hands on the trips
themselves.  Each micro-batch stores

* its trips that pass the filter, by pickup date;
* the groups that it changed, as the bounded state sees them;
* the windows of its late trips, those that end behind the watermark.

:func:`corrected_statistics` takes the newest version of every group, and counts the
windows that had late trips afresh from the stored trips.  So it does not matter
which of the late trips the state had still counted, nor how messages were batched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.windows import time_window
from ..operators.latest import latest_per_key
from ..operators.ordered_scan import null_safe_join
from ..operators.window_stats import kept_rows, window_statistics
from ..sources.trip_messages import all_trips
from ..spec import StatsSpec, parse_duration
from .stats_stream import DEFAULT_TRIGGER, stats_checkpoint

GROUP = ["window_start", "window_end", "group_value"]


@dataclass
class LateTripStore:
    """What the stream leaves in the folder ``root``, one sub-folder per batch and
    kind.  A batch that is repeated replaces its own."""

    root: str
    spec: StatsSpec
    delay: str

    def _write(self, rows: DataFrame, kind: str, batch_id: int, by: str | None = None) -> None:
        writer = rows.write.mode("overwrite")
        (writer.partitionBy(by) if by else writer).parquet(f"{self.root}/{kind}/batch_id={batch_id}")

    def read(self, spark: SparkSession, kind: str) -> DataFrame:
        """All batches of one kind: trips, groups, late or newest."""
        return spark.read.option("basePath", f"{self.root}/{kind}").parquet(f"{self.root}/{kind}/batch_id=*")

    def __call__(self, both: DataFrame, batch_id: int) -> None:
        spark, time = both.sparkSession, self.spec.time_column
        both.persist()
        try:
            trips = both.where("trip is not null").select("trip.*")
            self._write(both.where("stats is not null").select("stats.*"), "groups", batch_id)
            self._write(trips.withColumn("pickup_date", F.to_date(time)), "trips", batch_id, "pickup_date")
            # The watermark comes from earlier batches: each stores the newest time up to its end.
            before = None
            if batch_id > 0:
                before = spark.read.parquet(f"{self.root}/newest/batch_id={batch_id - 1}").first()[0]
            newest = trips.agg(F.greatest(F.max(time), F.lit(before).cast("timestamp")).alias("newest"))
            self._write(newest, "newest", batch_id)
            window = time_window(F.col(time), self.spec.window_s, self.spec.slide_s)
            behind = F.lit(before).cast("timestamp") - F.make_dt_interval(secs=F.lit(parse_duration(self.delay, "delay")))
            late = trips.select(window.alias("w")).where(F.col("w.end") <= behind).groupBy("w").agg(F.count("*").alias("late_trips"))
            self._write(late.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "late_trips"), "late", batch_id)
        finally:
            both.unpersist()


def start_late_safe_stream(
    spark: SparkSession, messages: DataFrame, store: LateTripStore, checkpoint_root: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the statistics stream with a watermark that feeds ``store``."""
    spec = store.spec
    checkpoint = stats_checkpoint(spark, checkpoint_root, spec, "late-safe")
    columns = list(dict.fromkeys([spec.time_column, spec.filter_column, spec.group_column, spec.measure]))
    trips = kept_rows(all_trips(messages).select(*columns), spec).withWatermark(spec.time_column, store.delay)
    stats = window_statistics(trips, spec)
    stats = stats.select(F.struct(*stats.columns).alias("stats"))
    trips = trips.select(F.struct(*columns).alias("trip"))
    both = stats.unionByName(trips, allowMissingColumns=True)
    return (
        both.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", f"{checkpoint}/state")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def corrected_statistics(spark: SparkSession, store: LateTripStore) -> DataFrame:
    """The statistics of all trips so far, as a stream without a watermark has them."""
    spec = store.spec
    late = store.read(spark, "late").select("window_start", "window_end").distinct()
    groups = latest_per_key(store.read(spark, "groups"), GROUP, ["batch_id"]).drop("batch_id")
    on_time = groups.join(late, ["window_start", "window_end"], "left_anti")
    # Only dates that late windows touch are read again.
    span = late.agg(F.min(F.to_date("window_start")), F.max(F.to_date("window_end"))).first()
    trips = store.read(spark, "trips").where(F.col("pickup_date").between(*map(F.lit, span)))
    again = window_statistics(trips, spec).join(late, ["window_start", "window_end"], "left_semi")
    return on_time.select(again.columns).union(again)
