"""The socket feed: raw lines holding JSON envelopes of labelled records.

Each delivered line may hold several envelopes separated by line feeds. An envelope
is one JSON object mapping a record key ("0", "1", ...) to a record: tweets carry
``feature0`` (label) and ``feature1`` (text); mail messages ``feature0`` (subject),
``feature1`` (body) and ``feature2`` (label). Raw control characters may appear inside
strings. Pieces go to Python's JSON decoder in Arrow batches on the executors: Spark's
own reader accepts text after an object and rewrites numbers, so it can tell neither an
invalid piece nor how a label was written.

Rejected units carry a reason: ``bad_json`` for a non-blank piece that is not one
JSON object, ``missing_field`` for a record without a required field, and
``unknown_label`` for a complete record whose trimmed label the feed does not accept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from sentimill.functions.text import code_points, trim_spaces
from sentimill.operators.prepare import MESSAGE_LABELS, TWEET_LABELS

FIELDS = ("feature0", "feature1", "feature2")
ENTRIES = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in ("record_key", *FIELDS)]))
# Pieces whose records are in a task's memory at one time.
DECODED_PIECES = 200

# Required fields and accepted labels per feed.
FEEDS = {
    "tweets": {"required": ["feature0", "feature1"], "label_field": "feature0", "labels": TWEET_LABELS},
    "messages": {"required": ["feature0", "feature1", "feature2"], "label_field": "feature2",
                 "labels": MESSAGE_LABELS},
}


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines with the same id are replays of one delivery: keep one."""
    return lines.dropDuplicates(["line_id"])


def split_pieces(lines: DataFrame) -> DataFrame:
    """One row per line-feed separated piece; empty pieces stay, positions from 0."""
    return lines.select("line_id", "feed", "arrived_at",
                        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("piece", "value"))


def is_blank(value: Column) -> Column:
    return F.regexp_like(value, F.lit(r"^\s*$"))


def _decoder():
    """A function from a piece to its records, or to None when it is not one JSON object."""
    import json

    def constant(name: str):
        raise ValueError(name)

    def clean(text: str) -> str:
        # Half a surrogate pair has no UTF-8 form.
        return text if text.isascii() else text.encode("utf-8", "replace").decode()

    def decode(piece: str) -> list[dict] | None:
        plain = None

        def text_of(key: str, name: str, value) -> str | None:
            nonlocal plain
            if value is None or isinstance(value, str):
                return value if value is None else clean(value)
            plain = plain or json.loads(piece, strict=False)
            return clean(json.dumps(plain[key][name], ensure_ascii=False))

        try:
            found = json.loads(piece, strict=False, parse_int=str, parse_float=str, parse_constant=constant)
        except (ValueError, RecursionError):
            return None
        if not isinstance(found, dict):
            return None
        return [{"record_key": clean(key)} | {f: text_of(key, f, record.get(f)) for f in FIELDS if isinstance(record, dict)}
                for key, record in found.items()]
    return decode


def _decoded_steps():
    """A function that adds ``entries`` to Arrow batches, ``DECODED_PIECES`` rows at a time."""
    decode, entries, step = _decoder(), to_arrow_type(ENTRIES), DECODED_PIECES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                found = pa.array([decode(v or "") for v in part.column("value").to_pylist()], entries)
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "entries"])
    return run


def decode_pieces(pieces: DataFrame) -> DataFrame:
    """Add ``ok`` (the piece is one JSON object) and ``entries``, its records.

    An entry has the record's key and its three fields: strings as decoded, numbers as they are
    written, other values as JSON text; null when the field is missing or the record is not
    an object. The last of several records with one key counts.
    """
    decoded = pieces.mapInArrow(_decoded_steps(), T.StructType([*pieces.schema.fields, T.StructField("entries", ENTRIES)]))
    return decoded.withColumn("ok", F.col("entries").isNotNull())


def unnest_records(decoded: DataFrame) -> DataFrame:
    """One row per distinct record key of every decoded envelope, raw fields as text."""
    return decoded.filter("ok").select("line_id", "feed", "arrived_at", "piece", F.inline("entries"))


def record_reason(feed: str) -> Column:
    """Why a record of ``feed`` is rejected, or null when it is accepted."""
    spec = FEEDS[feed]
    missing = None
    for name in spec["required"]:
        cond = F.col(name).isNull()
        missing = cond if missing is None else (missing | cond)
    label = trim_spaces(F.col(spec["label_field"]))
    return (F.when(missing, F.lit("missing_field"))
            .when(~label.isin(*spec["labels"]), F.lit("unknown_label")))


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``reason`` to each record according to its feed's rules."""
    reason = None
    for feed in FEEDS:
        branch = record_reason(feed)
        reason = (F.when(F.col("feed") == feed, branch) if reason is None
                  else reason.when(F.col("feed") == feed, branch))
    return records.withColumn("reason", reason.otherwise(F.lit("unknown_feed")))


def classified_units(lines: DataFrame) -> DataFrame:
    """Every record, and every piece that is not one JSON object, with its reason.

    Each piece is decoded once. A bad piece is one row without record key or fields;
    blank pieces give no row. The reason of an accepted record is null.
    """
    decoded = decode_pieces(split_pieces(lines))
    bad_piece = F.array(F.struct(*(F.lit(None).cast("string").alias(f) for f in ("record_key", *FIELDS))))
    units = (decoded.withColumn("entries", F.when(F.col("ok"), F.col("entries")).when(~is_blank(F.col("value")), bad_piece))
             .select("line_id", "feed", "arrived_at", "piece", "ok", F.inline("entries")))
    return (classify_records(units)
            .withColumn("reason", F.when(F.col("ok"), F.col("reason")).otherwise(F.lit("bad_json"))).drop("ok"))


def rejected_units(units: DataFrame) -> DataFrame:
    """The rejected pieces and records among classified units."""
    return (units.filter(F.col("reason").isNotNull())
            .select("line_id", "feed", "arrived_at", "piece", "record_key", "reason"))


def rejects(lines: DataFrame) -> DataFrame:
    """Every rejected piece or record of already de-duplicated lines, with its reason."""
    return rejected_units(classified_units(lines))


def accepted_tweets(records: DataFrame) -> DataFrame:
    """Accepted tweet records: text unchanged, trimmed raw label and its number."""
    raw = trim_spaces(F.col("feature0"))
    return (records.filter((F.col("feed") == "tweets") & record_reason("tweets").isNull())
            .select("line_id", "arrived_at", "piece", "record_key", F.col("feature1").alias("text"),
                    raw.alias("raw_label"), _label_of(raw, TWEET_LABELS).alias("label")))


def accepted_messages(records: DataFrame) -> DataFrame:
    """Accepted mail records: untrimmed body length, trimmed fields and label."""
    raw = trim_spaces(F.col("feature2"))
    return (records.filter((F.col("feed") == "messages") & record_reason("messages").isNull())
            .select("line_id", "arrived_at", "piece", "record_key",
                    code_points(F.col("feature1")).cast("int").alias("length"),
                    trim_spaces(F.col("feature0")).alias("subject"),
                    trim_spaces(F.col("feature1")).alias("body"),
                    raw.alias("raw_label"), _label_of(raw, MESSAGE_LABELS).alias("label")))


def _label_of(raw: Column, labels: dict[str, int]) -> Column:
    expr = None
    for key, value in labels.items():
        expr = F.when(raw == key, F.lit(value)) if expr is None else expr.when(raw == key, F.lit(value))
    return expr.cast("int")
