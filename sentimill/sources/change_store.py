"""A count model of which every version can be restored, kept as changes and snapshots.

A version is named by a moment, in microseconds since 1970 (UTC), and holds the counts of everything
up to it. Counts only add up, so the store keeps what each delivery added at each moment:

- ``changes/day=<d>/epoch=<e>/``: ``(at, label, bucket, n)``, what delivery e added at moment ``at`` of day d;
- ``snapshots/day=<d>/epoch=<e>/``: ``(label, bucket, n)``, all that deliveries up to e had added before day d;
- ``commits/epoch=<e>/``: written last, the number of changes by day. A delivery counts once it has one.

A version is the latest snapshot before it, the changes after that snapshot's day, and those of
deliveries that came after the snapshot was taken. A late delivery therefore counts in every version
from its own moment on, and nothing is rewritten. A snapshot is taken each time ``snapshot_rows``
changes have come together, so the store grows with the changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.operators.naive_bayes import merge_counts
from sentimill.sources.paths import path_exists

MICROS_PER_DAY = 86_400_000_000
#: Twenty times the size of a two-class model with 8,000 buckets.
SNAPSHOT_ROWS = 320_000
_COUNTS = "label int, bucket int, n bigint"
_KEYS = "day bigint, epoch bigint"


def day_of(at: Column) -> Column:
    """The day, counted from 1970 in UTC, of a moment in microseconds."""
    return F.floor(at / F.lit(MICROS_PER_DAY)).cast("bigint")


def write_partitions(df: DataFrame, path: str, *keys: str) -> None:
    """Write rows by folder; writing a folder again replaces it."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path))


class ChangeStore:
    """The changes, snapshots and commits of one model under ``root``."""

    def __init__(self, spark: SparkSession, root: str, snapshot_rows: int = SNAPSHOT_ROWS):
        self.spark, self.root, self.snapshot_rows = spark, root.rstrip("/"), snapshot_rows

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def add(self, changes: DataFrame, epoch: int) -> None:
        """Store a delivery's ``(at, label, bucket, n)`` rows; adding it again replaces them."""
        rows = changes.select("at", "label", "bucket", "n", day_of(F.col("at")).alias("day"), F.lit(epoch).cast("bigint").alias("epoch"))
        write_partitions(rows.hint("rebalance", "day"), f"{self.root}/changes", "day", "epoch")

    def changes(self, epoch: int) -> DataFrame:
        """Changes of all deliveries up to ``epoch``."""
        return self._read("changes", f"at bigint, {_COUNTS}, {_KEYS}").filter(F.col("epoch") <= epoch)

    def last_epoch(self) -> int:
        """The last committed delivery, or -1."""
        found = self._read("commits", f"rows bigint, {_KEYS}").agg(F.max("epoch")).first()[0]
        return -1 if found is None else found

    def commit(self, epoch: int) -> None:
        """Let a delivery's changes count, then take the snapshots that are due."""
        added = self.changes(epoch).filter(F.col("epoch") == epoch).groupBy("day", "epoch").agg(F.count("*").alias("rows"))
        write_partitions(added.coalesce(1), f"{self.root}/commits", "epoch")
        taken = self._snapshots().agg(F.max("day")).first()[0]
        sizes = (self._read("commits", f"rows bigint, {_KEYS}").filter(F.lit(taken is None) | (F.col("day") >= (taken or 0)))
                 .groupBy("day").agg(F.sum("rows").alias("rows")).orderBy("day").collect())
        waiting = 0
        for day, following in zip(sizes, sizes[1:]):
            waiting += day["rows"]
            if waiting >= self.snapshot_rows:
                self._take_snapshot(following["day"], epoch)
                waiting = 0

    def _snapshots(self) -> DataFrame:
        return self._read("snapshots", f"{_COUNTS}, {_KEYS}")

    def _take_snapshot(self, day: int, epoch: int) -> None:
        counts = self.restore(day * MICROS_PER_DAY - 1, epoch).withColumns(
            {"day": F.lit(day).cast("bigint"), "epoch": F.lit(epoch).cast("bigint")})
        write_partitions(counts.coalesce(1), f"{self.root}/snapshots", "day", "epoch")

    def restore(self, at: int, epoch: int | None = None) -> DataFrame:
        """``(label, bucket, n)`` of the version at a moment, from deliveries up to ``epoch``.

        By default these are all committed ones. The rows with a null bucket count training rows.
        """
        epoch = self.last_epoch() if epoch is None else epoch
        day = at // MICROS_PER_DAY
        base = (self._snapshots().filter((F.col("day") <= day) & (F.col("epoch") <= epoch))
                .agg(F.max(F.struct("day", "epoch")).alias("s")).select("s.*").first())
        rest = self.changes(epoch).filter((F.col("day") <= day) & (F.col("at") <= at))
        if base["day"] is None:
            return merge_counts(rest.select("label", "bucket", "n"))
        later = rest.filter((F.col("day") >= base["day"]) | (F.col("epoch") > base["epoch"]))
        snapshot = self._snapshots().filter((F.col("day") == base["day"]) & (F.col("epoch") == base["epoch"]))
        return merge_counts(snapshot.select("label", "bucket", "n"), later.select("label", "bucket", "n"))
