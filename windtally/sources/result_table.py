"""The keyed result table of window totals, replaced a range of days at a time.

A backfill recomputes every window of a range of days and must *replace*
what the table held for that range, including keys that no longer have a
total.  Writes never delete anything: each write lands in a new
``write_id=N`` folder (partitioned by day of the result time) together with
one manifest row with the range of days it covers, and readers take, per day, the rows of the
newest write covering it.  A day covered by a newer write with no rows thus
reads as empty, as a replaced range should.
"""

from __future__ import annotations

import time as clock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_MS = 86_400_000


class ResultTable:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    @property
    def manifest_path(self) -> str:
        # Spark skips folders starting with "_" when it reads the table itself.
        return f"{self.path}/_writes"

    def _write_rows(self, totals: DataFrame, write_id: int, first_day: int | None, last_day: int | None) -> str:
        day = F.floor(F.col("time") / F.lit(DAY_MS)).cast("bigint")
        rows = totals.select("city", "time", "distance").withColumn("day", day)
        if first_day is not None:
            rows = rows.where(F.col("day").between(first_day, last_day))
        folder = f"{self.path}/write_id={write_id}"
        rows.repartitionByRange("day", "time", "city").write.partitionBy("day").parquet(folder)
        return folder

    def _cover(self, spark: SparkSession, write_id: int, first_day: int, last_day: int) -> None:
        # The manifest is written last: a write becomes visible only once its rows are complete.
        covered = spark.createDataFrame([(first_day, last_day)], "first_day bigint, last_day bigint")
        covered.write.parquet(f"{self.manifest_path}/write_id={write_id}")

    def replace_days(self, totals: DataFrame, first_day: int, last_day: int, write_id: int | None = None) -> int:
        """Replace days ``first_day..last_day`` (days since the epoch) with ``totals``; returns the write id."""
        write_id = write_id if write_id is not None else int(clock.time() * 1_000_000)
        self._write_rows(totals, write_id, first_day, last_day)
        self._cover(totals.sparkSession, write_id, first_day, last_day)
        return write_id

    def replace_all(self, totals: DataFrame, write_id: int | None = None) -> int:
        """Replace the days from the earliest to the latest result time in ``totals``.

        The totals are computed once: the covered range is taken from the
        day partitions just written.
        """
        spark = totals.sparkSession
        write_id = write_id if write_id is not None else int(clock.time() * 1_000_000)
        folder = self._write_rows(totals, write_id, None, None)
        try:
            written = spark.read.parquet(folder)
        except AnalysisException:  # no totals at all: nothing to cover
            return write_id
        bounds = written.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
        if bounds["first"] is not None:
            self._cover(spark, write_id, bounds["first"], bounds["last"])
        return write_id

    def read(self, spark: SparkSession) -> DataFrame:
        """The table: per day, the rows of the newest write covering that day."""
        try:
            manifest = spark.read.parquet(self.manifest_path)
        except AnalysisException:  # nothing written yet
            return spark.createDataFrame([], "city string, time bigint, distance bigint")
        rows = spark.read.parquet(self.path)
        written = rows.select("day", "write_id").distinct()  # partition columns, a few per write
        covers = F.broadcast(manifest.withColumnRenamed("write_id", "by"))  # one row per write
        newest = written.join(covers, F.col("day").between(F.col("first_day"), F.col("last_day"))).groupBy("day", "write_id").agg(
            F.max("by").alias("newest")
        ).where("write_id = newest")
        return rows.join(newest, ["day", "write_id"], "left_semi").select("city", "time", "distance")
