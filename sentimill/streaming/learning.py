"""The incremental learning stream: per day batch, train first, then score and log.

``readStream`` delivers rows; ``foreachBatch`` labels each micro-batch and then:

1. stages its rows by day batch and epoch, so later deliveries of a day add to it;
   exact repeats are dropped when a day is read, over all its deliveries;
2. writes the excluded rows of the touched days to the rejects table, with the reason;
3. redoes the model from the earliest touched day on, in segments, each starting from
   the version before it: state first, then the metrics rows, then the manifests that
   commit the versions under this epoch;
4. marks the best version (highest F1 above 0, earliest on ties).

Rows may therefore arrive in any order and number of deliveries: the outcome is that
of one delivery. A replayed micro-batch learns from the rows that it had staged, or
replaces them if it was stopped before it had staged them all, and skips the versions it
had already committed. The streaming checkpoint keeps source offsets;
together with the store this resumes a stopped job from its last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimill.functions import metrics
from sentimill.sources.model_store import ModelStore

METRIC_COLUMNS = ["batch_id", "n_train", "n_test", "tp", "fp", "fn", "tn",
                  "accuracy", "precision", "recall", "f1", "r2", "max_f1"]


class StopRequested(Exception):
    """Raised by a hook to stop the stream at a chosen point (as an operator would)."""


def _chunks(items: list[int], size: int):
    for i in range(0, len(items), size):
        yield items[i:i + size]


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def process_rows(spark: SparkSession, labelled: DataFrame, learner, store: ModelStore, epoch_id: int,
                 segment_batches: int | None = None,
                 on_states_written: Callable[[list[int]], None] | None = None,
                 on_committed: Callable[[list[int]], None] | None = None,
                 stream_id: str | None = None) -> None:
    """Handle one micro-batch of labelled rows (see the module description).

    ``stream_id`` names the stream that numbers its deliveries by ``epoch_id``; without it,
    rows are staged each time.
    """
    days = store.noted_delivery(stream_id, epoch_id) if stream_id else {}
    replayed = bool(days)
    if not replayed:
        days = store.stage_rows(labelled, epoch_id)
    touched = list(days)
    staged = store.staged()
    if not replayed:
        store.write_rejects(store.without_repeats(staged.filter(F.col("batch_id").isin(*touched) & F.col("reason").isNotNull())))
        if stream_id:
            store.note_delivery(stream_id, epoch_id, days)
    current = store.current_version(touched[0], epoch_id)
    kept = staged.filter(F.col("reason").isNull())
    later = F.lit(True) if current is None else F.col("batch_id") > current
    pending = {b for b, learns in days.items() if learns and (current is None or b > current)}
    pending = sorted(pending.union(store.batches_of(kept.filter(later & (F.col("epoch") != epoch_id)))))
    for segment in _chunks(pending, segment_batches or learner.segment_batches):
        rows = store.without_repeats(kept.filter(F.col("batch_id").between(segment[0], segment[-1]) & learner.rows_to_read(touched)))
        feats = learner.featurize(rows)
        context = store.features_by_batch(feats) if learner.one_by_one else _cached(feats)
        with context as feats:
            counts = learner.advance(spark, store, current, feats, segment, touched)
            if on_states_written:
                on_states_written(segment)
            before = store.max_f1_before(segment[0])
            report = metrics.with_metrics(counts)
            upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
            report = report.withColumn("max_f1", F.greatest(F.lit(before), F.coalesce(F.max("f1").over(upto), F.lit(0.0))))
            store.write_metrics(report.select(*METRIC_COLUMNS))
            store.write_manifests(segment, learner.name, learner.recipe, learner.width, learner.classes,
                                  {v: learner.params(v) for v in segment}, epoch_id)
        current = segment[-1]
        if on_committed:
            on_committed(segment)
    store.mark_best()


def run_learning_stream(spark: SparkSession, stream: DataFrame, label_rows: Callable[[DataFrame], DataFrame],
                        learner, store: ModelStore, checkpoint_dir: str, *,
                        segment_batches: int | None = None, available_now: bool = True,
                        processing_time: str = "1 second",
                        on_states_written: Callable[[list[int]], None] | None = None,
                        on_committed: Callable[[list[int]], None] | None = None) -> bool:
    """Run the stream until its input is exhausted (or a hook stops it).

    Returns True when the input was exhausted, False when a hook raised
    :class:`StopRequested`.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        # The id stays the same when the stream restarts from its checkpoint.
        process_rows(spark, label_rows(batch), learner, store, epoch_id, segment_batches, on_states_written, on_committed,
                     stream_id=spark.sparkContext.getLocalProperty("sql.streaming.queryId"))

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if not available_now:
        return True
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if "StopRequested" in str(exc):
            return False
        raise
    return True


def read_metrics(store: ModelStore) -> DataFrame:
    """One metrics row per batch; an empty table before the first one."""
    m = store.metrics()
    if m is None:
        counts = {"batch_id", "n_train", "n_test", "tp", "fp", "fn", "tn"}
        return store.spark.createDataFrame([], ", ".join(f"{c} {'bigint' if c in counts else 'double'}" for c in METRIC_COLUMNS))
    return m.select(*[F.col(c).cast("bigint") if c in ("batch_id", "n_train", "n_test", "tp", "fp", "fn", "tn")
                      else F.col(c) for c in METRIC_COLUMNS])
