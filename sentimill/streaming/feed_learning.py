"""From the raw tweet feed to a trained model in one stream.

Each micro-batch of lines is decoded and written (see ``ingest``), its training records are counted
into a :class:`ChangeStore`, its test records are kept with their features, and the metrics of all
one-second batches from the first touched day on are written anew. The model of a one-second batch holds
the training records of all batches up to and including it. As counts only add up, lines may
arrive in any order and number of deliveries; a late one makes no training record be read again.

Everything is written under the micro-batch's epoch, and the store's commit comes last. A micro-batch that
is replayed after a failure replaces what it had written, so decoding, learning and metrics agree
whenever the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimill.functions import metrics
from sentimill.operators import features, prepare
from sentimill.operators.naive_bayes import nb_counts, predict_as_of
from sentimill.sources.change_store import ChangeStore, day_of, write_partitions
from sentimill.sources.paths import path_exists
from sentimill.sources.tables import read_table_stream
from sentimill.streaming import ingest

KEYS = ["line_id", "piece", "record_key"]
MICROS = 1_000_000
METRICS_SCHEMA = ("at bigint, n_train bigint, n_test bigint, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, "
                  "precision double, recall double, f1 double, r2 double, max_f1 double, day bigint")
TESTS_SCHEMA = ("at bigint, line_id bigint, piece int, record_key string, label int, "
                "features array<struct<bucket: int, tf: bigint>>, day bigint, epoch bigint")


class FeedLearner:
    """The stream's tables under ``root``: records, rejects, test records, model store, metrics and marks."""

    def __init__(self, spark: SparkSession, root: str, **store_options):
        self.spark, self.root = spark, root.rstrip("/")
        self.store = ChangeStore(spark, f"{self.root}/model", **store_options)
        self.labels = sorted(prepare.TWEET_LABELS.values())

    def handle(self, batch: DataFrame, epoch: int) -> None:
        """Take in one micro-batch of feed lines."""
        if batch.isEmpty():
            return
        ingest.take_in(self.spark, batch, "tweets", self.root, epoch)
        rows = self._examples(epoch).persist()
        try:
            first_day = rows.agg(F.min("day")).first()[0]
            if first_day is None:
                return
            self.store.add(nb_counts(rows.filter("is_train"), by=["at"]), epoch)
            write_partitions(rows.filter("NOT is_train").drop("is_train").hint("rebalance", "day"), f"{self.root}/tests", "day", "epoch")
        finally:
            rows.unpersist()
        write_partitions(self._measure(first_day, epoch).repartition("day"), f"{self.root}/metrics", "day")
        self._mark()
        self.store.commit(epoch)

    def _examples(self, epoch: int) -> DataFrame:
        """The epoch's accepted records with batch, side of the split, and features."""
        records = ingest.read_records(self.spark, self.root, "tweets").filter(F.col("epoch") == epoch)
        at = F.floor(F.unix_micros("arrived_at") / F.lit(MICROS)).cast("bigint") * MICROS
        rows = records.select(at.alias("at"), *KEYS, "text", "label", prepare.is_train(F.concat_ws(":", *KEYS)).alias("is_train"))
        return (features.featurize(rows, "bigram").drop("text")
                .withColumns({"day": day_of(F.col("at")), "epoch": F.lit(epoch).cast("bigint")}))

    def _measure(self, first_day: int, epoch: int) -> DataFrame:
        """Metrics of every batch from ``first_day`` on."""
        start = first_day * 86_400 * MICROS
        recent = self.store.changes(epoch).filter(F.col("day") >= first_day).select("at", "label", "bucket", "n")
        before = self.store.restore(start - 1, epoch).select(F.lit(start - 1).cast("bigint").alias("at"), "label", "bucket", "n")
        tests = ingest.read_or_empty(self.spark, f"{self.root}/tests", TESTS_SCHEMA).filter(
            (F.col("day") >= first_day) & (F.col("epoch") <= epoch))
        scored = predict_as_of(tests, before.union(recent), self.labels, [*KEYS, "at", "label"])
        trained = recent.filter("bucket IS NULL").groupBy("at").agg(F.sum("n").alias("n_train"))
        counts = trained.join(metrics.confusion_counts(scored, ["at"], n_name="n_test"), "at", "full").fillna(0)
        earlier = 0.0
        if path_exists(self.spark, f"{self.root}/metrics"):
            earlier = self.metrics().filter(F.col("day") < first_day).agg(F.max("f1")).first()[0] or 0.0
        upto = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
        return (metrics.with_metrics(counts)
                .withColumns({"max_f1": F.greatest(F.lit(earlier), F.coalesce(F.max("f1").over(upto), F.lit(0.0))),
                              "day": day_of(F.col("at"))}))

    def metrics(self) -> DataFrame:
        """One row per one-second batch with accepted records, ``at`` its start in microseconds."""
        return ingest.read_or_empty(self.spark, f"{self.root}/metrics", METRICS_SCHEMA)

    def _mark(self) -> None:
        """Name the latest version and the best one: highest F1 above 0, the earliest on ties."""
        best = F.max(F.when(F.col("f1") > 0, F.struct("f1", (-F.col("at")).alias("at"))))
        found = self.metrics().agg(F.max("at").alias("latest"), (-best["at"]).alias("best"))
        found.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/marks")

    def marked(self, name: str) -> DataFrame | None:
        """The ``latest`` or ``best`` model, or None when there is none."""
        if not path_exists(self.spark, f"{self.root}/marks"):
            return None
        at = self.spark.read.parquet(f"{self.root}/marks").first()[name]
        return None if at is None else self.store.restore(at)

    def run(self, data_dir: str, available_now: bool = True, processing_time: str = "1 second"):
        """Start the stream on the envelope table, or resume it; by default, wait until it has read everything."""
        source = read_table_stream(self.spark, data_dir, "envelopes", max_files_per_trigger=ingest.FILES_PER_TRIGGER)
        writer = (source.filter(F.col("feed") == "tweets").writeStream.foreachBatch(self.handle)
                  .option("checkpointLocation", f"{self.root}/_checkpoint"))
        query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()
        if available_now:
            query.awaitTermination()
        return query
