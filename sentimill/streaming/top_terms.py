"""Frequent bigrams by day batch and label, kept up to date on the tweet stream.

The state is one summary of bounded size per batch and label. A micro-batch is summarised on its own and
merged into the summaries of the batches that it touches; the others stay as they are. A summary has two
places: the merged one goes to the place that does not hold its predecessor, so a micro-batch that is
replayed after a failure finds the predecessor whole and writes the same again. Hashes of the rows taken in
are kept by batch, so that a row that is delivered again counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimill.operators import features, prepare
from sentimill.operators.heavy_hitters import capacity_for, cut_summaries, summarize_terms, top_terms
from sentimill.sources.change_store import write_partitions
from sentimill.sources.tables import read_table_stream
from sentimill.streaming.ingest import FILES_PER_TRIGGER, read_or_empty

KEYS = ["batch_id", "label"]
STATE = "label int, term string, n_est bigint, epoch bigint, batch_id bigint, place int"
SEEN = "tweet_id bigint, row_hash bigint, batch_id bigint, epoch bigint"


class TopBigrams:
    """Summaries and row hashes of one stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str, relative_error: float = 0.001):
        self.spark, self.root, self.capacity = spark, root.rstrip("/"), capacity_for(relative_error)

    def _latest(self, before: int | None = None) -> DataFrame:
        """The latest summary of each batch, or the latest from before a micro-batch."""
        state = read_or_empty(self.spark, f"{self.root}/summaries", STATE)
        if before is not None:
            state = state.filter(F.col("epoch") < before)
        last = F.max("epoch").over(Window.partitionBy("batch_id"))
        return state.withColumn("__last", last).filter("epoch = __last").drop("__last")

    def handle(self, batch: DataFrame, epoch: int) -> None:
        """Take in one micro-batch of tweets."""
        if batch.isEmpty():
            return
        row_hash = F.xxhash64("received_at", "posted_at", "handle", "text", "target")
        rows = prepare.label_tweets(batch).filter("reason IS NULL").withColumn("row_hash", row_hash)
        touched = [r["batch_id"] for r in rows.select("batch_id").distinct().collect()]
        seen = read_or_empty(self.spark, f"{self.root}/seen", SEEN).filter(
            F.col("batch_id").isin(*touched) & (F.col("epoch") < epoch)).select("tweet_id", "row_hash")
        new = rows.join(seen, ["tweet_id", "row_hash"], "left_anti").persist()
        try:
            own = summarize_terms(features.recipe_terms(new, "bigram"), KEYS, "terms", self.capacity)
            before = self._latest(epoch).filter(F.col("batch_id").isin(*touched))
            merged = cut_summaries(own.unionByName(before.select(*KEYS, "term", "n_est")), KEYS, self.capacity)
            places = before.groupBy("batch_id").agg((1 - F.max("place")).alias("place"))
            merged = merged.join(F.broadcast(places), "batch_id", "left").fillna(0, ["place"]).withColumn("epoch", F.lit(epoch))
            write_partitions(merged.hint("rebalance", "batch_id"), f"{self.root}/summaries", "batch_id", "place")
            write_partitions(new.select("tweet_id", "row_hash", "batch_id", F.lit(epoch).alias("epoch")).hint("rebalance", "batch_id"),
                             f"{self.root}/seen", "batch_id", "epoch")
        finally:
            new.unpersist()

    def top(self, k: int = 20) -> DataFrame:
        """The k most frequent bigrams of each batch and label so far."""
        return top_terms(self._latest().select(*KEYS, "term", "n_est"), KEYS, k)

    def run(self, data_dir: str) -> None:
        """Read all tweets that have arrived since the last run."""
        stream = read_table_stream(self.spark, data_dir, "tweets", max_files_per_trigger=FILES_PER_TRIGGER)
        (stream.writeStream.foreachBatch(self.handle).option("checkpointLocation", f"{self.root}/_checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
