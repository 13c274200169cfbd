"""What streaming jobs keep between batches: small rows by day, and results that may change."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount import session
from framecount.operators.updates import UpdateTable


@dataclass
class DayRows:
    """Small rows with a ``day`` column, of which a batch reads only the days it touches.

    A batch that is run again appends its rows again, so readers remove repeats.
    """

    spark: SparkSession
    path: str
    rows: str

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").partitionBy("day").parquet(self.path)

    def read(self, days: list[int | None]) -> DataFrame:
        folders = [f"{self.path}/day={'__HIVE_DEFAULT_PARTITION__' if d is None else d}" for d in days]
        folders = [f for f in folders if session.path_exists(self.spark, f)]
        if not folders:
            return self.spark.createDataFrame([], self.rows)
        return self.spark.read.schema(self.rows).option("basePath", self.path).parquet(*folders)


@dataclass
class ResultFeed:
    """Rows with the columns ``rows`` under ``path``: ``raised`` when they appear, and once more, not raised, if withdrawn."""

    spark: SparkSession
    path: str
    rows: str

    def __post_init__(self):
        self.table = UpdateTable(self.spark, self.path, f"{self.rows}, raised boolean, version long", self._latest)

    @staticmethod
    def _latest(events: DataFrame) -> DataFrame:
        row = [c for c in events.columns if c not in ("raised", "version")]
        return events.groupBy(*row).agg(F.max_by("raised", "version").alias("raised"), F.max("version").alias("version"))

    def standing(self) -> DataFrame:
        """What has been raised and not withdrawn."""
        return self.table.read().filter("raised").drop("raised", "version")

    def publish(self, current: DataFrame, version: int) -> None:
        """Make ``current`` the standing result. Versions must grow; one that was published changes nothing."""
        standing = self.standing()
        current = current.select(standing.columns)
        raised, withdrawn = current.subtract(standing), standing.subtract(current)
        events = raised.withColumn("raised", F.lit(True)).unionByName(withdrawn.withColumn("raised", F.lit(False)))
        self.table.apply(events.withColumn("version", F.lit(version)), f"batch-{version}")
