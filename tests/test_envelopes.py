"""Envelope decoding, record projection, rejects and the ingestion stream."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sentimill.plans import feed_jobs
from sentimill.sources import envelopes
from sentimill.sources.tables import ENVELOPES_SCHEMA
from tests.conftest import rows_of

T0 = dt.datetime(2026, 4, 1, 12, 0, 0)

# Made-up feed lines for the tests: good, tab inside a string, repeated key, truncated,
# empty object, blank, two envelopes in one line, a record that is not an object.
LINES = [
    (1, "tweets", '{"0": {"feature0": 4, "feature1": "@bob I love\tthis"}, "1": {"feature0": " 0 ", "feature1": "meh"}}'),
    (2, "tweets", '{"0": {"feature0": 2, "feature1": "x"}, "0": {"feature0": "4", "feature1": "last"}}'),
    (3, "tweets", '{"0": {"feature0": 4, "feature1": "cut'),
    (4, "tweets", "{}"),
    (5, "tweets", ""),
    (6, "tweets", '{"0": {"feature1": "no label"}}\n{"0": {"feature0": 0, "feature1": null}, "1": 5}'),
    (7, "messages", '{"0": {"feature0": " Offer ", "feature1": " win now ", "feature2": "spam"}, "1": {"feature0": "a", "feature1": "b", "feature2": "Spam"}}'),
    (8, "tweets", '   \n{"0": {"feature0": 4.0, "feature1": "y"}}'),
]


def _lines(spark):
    return spark.createDataFrame([(i, f, T0 + dt.timedelta(seconds=i), v) for i, f, v in LINES], ENVELOPES_SCHEMA)


def test_decode_and_unnest(spark):
    decoded = envelopes.decode_pieces(envelopes.split_pieces(_lines(spark)))
    got = {(r["line_id"], r["piece"]): (r["ok"], len(r["entries"]) if r["entries"] is not None else None)
           for r in decoded.collect()}
    assert got[(1, 0)] == (True, 2)
    assert got[(2, 0)] == (True, 1)
    assert got[(3, 0)] == (False, None)
    assert got[(4, 0)] == (True, 0)
    assert got[(5, 0)] == (False, None)
    assert got[(6, 0)] == (True, 1) and got[(6, 1)] == (True, 2)
    assert got[(8, 0)] == (False, None) and got[(8, 1)] == (True, 1)
    recs = {(r["line_id"], r["piece"], r["record_key"]): r for r in envelopes.unnest_records(decoded).collect()}
    assert recs[(1, 0, "0")]["feature1"] == "@bob I love\tthis"
    assert recs[(1, 0, "0")]["feature0"] == "4"
    assert recs[(2, 0, "0")]["feature1"] == "last"
    assert recs[(6, 1, "1")]["feature0"] is None
    assert recs[(8, 1, "0")]["feature0"] == "4.0"


@pytest.mark.parametrize("piece, want", [
    ('{"0": {"feature0": 4.10, "feature1": "a"}}', [("0", "4.10", "a", None)]),
    ('{"0": "{\\"feature0\\": 4}", "1": [1], "2": {"feature0": {"a": 4.10}, "feature1": true}}',
     [("0", None, None, None), ("1", None, None, None), ("2", '{"a": 4.1}', "true", None)]),
    (' {"0": {"feature1": "\\ud83d \\u00e9\t"}} ', [("0", None, "? \u00e9\t", None)]),
    ('{"0": {"feature0": 1}}]', None), ('{"0": {"feature0": 1}}] junk {', None), ('{"0": {}}{"1": {}}', None), ('{"0": {}},', None),
    ("{'0': {}}", None), ('{"0": {"feature0": NaN}}', None), ('[{"0": {}}]', None), ("4", None), ("null", None),
    ("[" * 100_000, None), (" ", None), ("{}", []),
])
def test_pieces_are_read_as_json_is_defined(spark, piece, want):
    got = envelopes.decode_pieces(spark.createDataFrame([(piece,)], "value string")).first()
    assert got["ok"] == (want is not None)
    assert got["entries"] == want


def test_reject_reasons(spark):
    got = {(r["line_id"], r["piece"], r["record_key"]): r["reason"] for r in envelopes.rejects(_lines(spark)).collect()}
    assert got == {
        (3, 0, None): "bad_json",
        (6, 0, "0"): "missing_field",
        (6, 1, "0"): "missing_field",
        (6, 1, "1"): "missing_field",
        (7, 0, "1"): "unknown_label",
        (8, 1, "0"): "unknown_label",
    }


def test_accepted_records(spark):
    decoded = envelopes.decode_pieces(envelopes.split_pieces(_lines(spark)))
    recs = envelopes.unnest_records(decoded)
    tweets = {(r["line_id"], r["record_key"]): (r["text"], r["raw_label"], r["label"])
              for r in envelopes.accepted_tweets(recs).collect()}
    assert tweets == {(1, "0"): ("@bob I love\tthis", "4", 1), (1, "1"): ("meh", "0", 0), (2, "0"): ("last", "4", 1)}
    msgs = envelopes.accepted_messages(recs).collect()
    assert [(m["length"], m["subject"], m["body"], m["label"]) for m in msgs] == [(9, "Offer", "win now", 1)]


def test_split_round_trip(spark, small):
    pieces = feed_jobs.split_stream_lines(spark, small)
    joined = (pieces.groupBy("line_id").agg(F.array_join(F.transform(F.sort_array(F.collect_list(
        F.struct("piece", "value"))), lambda s: s.getField("value")), "\n").alias("value")))
    lines = spark.read.parquet(f"{small}/envelopes.parquet").dropDuplicates(["line_id"]).select("line_id", "value")
    # line_id is unique on both sides, so equal counts plus a full match on (line_id, value)
    # means both sides hold the same lines.
    n = lines.count()
    assert joined.count() == n
    assert joined.join(lines, ["line_id", "value"]).count() == n


def test_ingest_stream_equals_batch_projection(spark, small, tmp_path):
    streamed = feed_jobs.ingest_tweet_envelopes(spark, small, str(tmp_path / "t"))
    decoded = envelopes.decode_pieces(envelopes.split_pieces(
        envelopes.distinct_lines(spark.read.parquet(f"{small}/envelopes.parquet"))))
    batch = envelopes.accepted_tweets(envelopes.unnest_records(decoded)).select(
        "line_id", "piece", "record_key", "text", "raw_label", "label")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    # A restart on the same checkpoint finds nothing new and changes nothing.
    again = feed_jobs.ingest_tweet_envelopes(spark, small, str(tmp_path / "t"))
    assert again.count() == streamed.count()


def test_accepted_plus_rejected_equals_decoded(spark, odd):
    recs = feed_jobs.unnest_envelope_records(spark, odd).count()
    rejected = feed_jobs.reject_bad_records(spark, odd).filter(F.col("record_key").isNotNull()).count()
    accepted = feed_jobs.ingest_tweet_envelopes(spark, odd).count() + feed_jobs.ingest_message_envelopes(spark, odd).count()
    assert accepted + rejected == recs


def test_socket_lines_have_the_envelope_shape(spark):
    # Only the schema is checked: the socket is opened when a query starts, never here.
    from sentimill.streaming.ingest import socket_lines

    lines = socket_lines(spark, "localhost", 6100, "tweets")
    assert lines.isStreaming
    assert [(f.name, f.dataType.simpleString()) for f in lines.schema.fields] == \
        [(f.name, f.dataType.simpleString()) for f in ENVELOPES_SCHEMA.fields]


def test_records_are_decoded_a_few_pieces_at_a_time():
    # Made-up pieces with one record each.
    batch = pa.RecordBatch.from_pydict({"value": ['{"0": {"feature0": "4"}}'] * 1_001})
    parts = list(envelopes._decoded_steps()(iter([batch])))
    assert max(p.num_rows for p in parts) <= envelopes.DECODED_PIECES
    entries = [e for p in parts for e in p.column("entries").to_pylist()]
    assert entries == [[{"record_key": "0", "feature0": "4", "feature1": None, "feature2": None}]] * 1_001
