"""Tables that are kept as updates and read as if every update had been merged.

An update is a folder of rows under its own id; it counts once Spark has marked its write
as successful, and an id that was applied before changes nothing. What merging means is
the table's own matter (sums, joined intervals): only the order and grouping of updates
must not matter. Compaction folds the updates so far into one snapshot. A snapshot counts
from the moment the list of what it folded is complete, and that list is written last, so
that readers see the old state or the new one, never a mix, also if a compaction breaks off.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framecount import session

FOLDED = "update_id string, folder string"


@dataclass
class UpdateTable:
    """A table at ``path`` with the columns ``rows``; ``merge`` brings rows of several updates together."""

    spark: SparkSession
    path: str
    rows: str
    merge: Callable[[DataFrame], DataFrame]
    written: list[str] = field(default_factory=list)  # folders of updates that this object wrote
    superseded: list[str] = field(default_factory=list)  # those of them that the last snapshot replaced

    def _folder(self, update_id: str) -> str:
        return f"{self.path.rstrip('/')}/update_id={update_id}"

    def apply(self, update: DataFrame, update_id: str) -> bool:
        """Add an update; returns False if its id was applied already."""
        folder = self._folder(update_id)
        snapshot = self._snapshot()
        if session.path_exists(self.spark, f"{folder}/_SUCCESS") or (
            snapshot and not self._folded(snapshot).filter(F.col("update_id") == update_id).isEmpty()
        ):
            return False
        self._columns(update).write.mode("overwrite").parquet(folder)
        self.written.append(folder)
        return True

    def apply_each(self, updates: DataFrame, group: str) -> None:
        """Add many small updates, told apart by ``update_id``, in one job; those applied already are left out."""
        folder = f"{self.path.rstrip('/')}/groups/group={group}"
        if session.path_exists(self.spark, f"{folder}/_SUCCESS"):
            return
        new = updates.join(self.applied(), "update_id", "left_anti").repartition("update_id")
        self._columns(new, "update_id").write.mode("overwrite").partitionBy("update_id").parquet(folder)
        self.written.append(folder)

    def _columns(self, rows: DataFrame, *more: str) -> DataFrame:
        """The table's columns with their types, whatever others ``rows`` has."""
        return rows.select(*more, *(F.col(f.name).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(self.rows)))

    def _snapshot(self) -> str | None:
        complete = session.matching_folders(self.spark, f"{self.path.rstrip('/')}/snapshots/*/folded/_SUCCESS")
        return max((f.rsplit("/", 1)[0] for f in complete), default=None)

    def _folded(self, snapshot: str | None) -> DataFrame:
        """What a snapshot holds: update ids and their folders."""
        return self.spark.read.schema(FOLDED).parquet(f"{snapshot}/folded") if snapshot else self.spark.createDataFrame([], FOLDED)

    def _live(self, snapshot: str | None) -> tuple[list[str], list[str]]:
        """Complete folders of single and of grouped updates that the snapshot does not hold."""
        found = [session.matching_folders(self.spark, f"{self.path.rstrip('/')}/{p}/_SUCCESS") for p in ("update_id=*", "groups/group=*")]
        if snapshot:
            names = {_name(f) for part in found for f in part}
            known = self._folded(snapshot).select("folder").distinct()
            held = {r[0] for r in known.join(self.spark.createDataFrame([(n,) for n in names], "folder string"), "folder").collect()}
            found = [[f for f in part if _name(f) not in held] for part in found]
        return found[0], found[1]

    def _updates(self, live: tuple[list[str], list[str]]) -> DataFrame:
        """Rows of live updates with ``update_id`` and ``folder``."""
        single, grouped = live
        reader = self.spark.read.schema(f"{self.rows}, update_id string")
        rows = self.spark.createDataFrame([], f"{self.rows}, {FOLDED}")
        if single:
            found = reader.option("basePath", self.path).parquet(*single)
            rows = rows.unionByName(found.withColumn("folder", F.concat(F.lit("update_id="), "update_id")))
        if grouped:
            reader = self.spark.read.schema(f"{self.rows}, group string, update_id string")
            found = reader.option("basePath", f"{self.path}/groups").parquet(*grouped)
            rows = rows.unionByName(found.withColumn("folder", F.concat(F.lit("group="), "group")).drop("group"))
        return rows

    def _state(self, snapshot: str | None, live: tuple[list[str], list[str]]) -> DataFrame:
        rows = self._updates(live).drop("update_id", "folder")
        if snapshot:
            rows = rows.unionByName(self.spark.read.schema(self.rows).parquet(f"{snapshot}/rows"))
        return self.merge(rows)

    def read(self) -> DataFrame:
        """The merged table as it is now."""
        snapshot = self._snapshot()
        return self._state(snapshot, self._live(snapshot))

    def applied(self) -> DataFrame:
        """Ids of all updates so far that had rows."""
        snapshot = self._snapshot()
        return self._updates(self._live(snapshot)).select("update_id").unionByName(self._folded(snapshot).select("update_id")).distinct()

    def compact(self) -> int:
        """Fold all updates so far into a new snapshot; returns how many folders it replaced.

        Readers that began before may still read these folders, so they are removed by the
        next compaction, and only if this object wrote them. Run one compaction at a time.
        """
        snapshot = self._snapshot()
        live = self._live(snapshot)
        replaced = [*live[0], *live[1]]
        if not replaced:
            return 0
        started = session.matching_folders(self.spark, f"{self.path.rstrip('/')}/snapshots/*/rows")
        number = 1 + max((int(re.search(r"(\d+)$", f).group(1)) for f in started), default=0)
        new = f"{self.path.rstrip('/')}/snapshots/{number:08d}"
        self._state(snapshot, live).write.parquet(f"{new}/rows")
        single = self.spark.createDataFrame([(f.rsplit("update_id=", 1)[1], _name(f)) for f in live[0]], FOLDED)
        folded = self._updates(([], live[1])).select("update_id", "folder").distinct().unionByName(single).unionByName(self._folded(snapshot))
        folded.coalesce(1).write.parquet(f"{new}/folded")
        for folder in self.superseded:
            session.remove_folder(self.spark, folder)
        names = {_name(f) for f in replaced}
        self.superseded = [f for f in self.written if _name(f) in names]
        self.written = [f for f in self.written if _name(f) not in names]
        return len(replaced)


def _name(folder: str) -> str:
    return folder.rstrip("/").rsplit("/", 1)[1]
