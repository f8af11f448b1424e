"""A log of the lines that arrive over a socket, so that streams on them can stop, resume and replay.

Spark's own socket source forgets what it has handed over. Here a receiver writes every line with its offset
before anything else reads it, and streams read the log's files. Each file's folder is named by its first
offset: a receiver that starts again goes on after the last line written, and a part that had not been
finished is replaced. A feed that comes in shards is received by Spark's tasks, side by side.
"""

from __future__ import annotations

import socket
import sys
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.sources.paths import path_exists

# Shards of a feed are received in Python workers; ship this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "line_offset bigint, value string"
#: A part of the log is written once it has this many bytes, or when the socket has been silent for a while.
PART_BYTES = 8 << 20
SILENCE = 1.0


def received_parts(feed: socket.socket, part_bytes: int = PART_BYTES, silence: float = SILENCE) -> Iterator[list[str]]:
    """Lines from a socket in parts, split at line feeds alone, however the bytes are divided.

    Ends when the sender closes. What follows the last line feed is a line too, unless it is empty.
    """
    feed.settimeout(silence)
    lines, rest, size, more = [], [], 0, True
    while more:
        try:
            data = feed.recv(1 << 16)
            more = bool(data)
            if data and b"\n" not in data:
                rest.append(data)
                continue
            first, *others = data.split(b"\n")
            rest.append(first)
            if others:
                whole = [b"".join(rest), *others[:-1]]
                lines += [line.decode("utf-8", "replace") for line in whole]
                size, rest = size + sum(map(len, whole)), [others[-1]]
        except TimeoutError:
            size = part_bytes
        if not more and any(rest):
            lines.append(b"".join(rest).decode("utf-8", "replace"))
        if lines and (size >= part_bytes or not more):
            yield lines
            lines, size = [], 0


class FeedLog:
    """The log under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def next_offset(self) -> int:
        """The offset of the next line to be logged."""
        if not path_exists(self.spark, self.path):
            return 0
        last = self.replay().agg(F.max("line_offset")).first()[0]
        return 0 if last is None else last + 1

    def receive(self, feed: socket.socket, **options) -> int:
        """Log everything that a socket brings until its sender closes it; returns the number of lines."""
        start = offset = self.next_offset()
        for lines in received_parts(feed, **options):
            rows = self.spark.createDataFrame([(offset + k, line) for k, line in enumerate(lines)], SCHEMA)
            rows.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/start={offset}")
            offset += len(lines)
        return offset - start

    def receive_shards(self, shards: DataFrame, connect: Callable[[Iterator[pa.RecordBatch]], AbstractContextManager[socket.socket]],
                       **options) -> int:
        """Log the shards of a feed where the tasks are, so that no line passes through the driver; returns the number of lines.

        Each partition of ``shards`` is one shard: ``connect`` turns its rows into a connected socket, and their
        column ``start`` is the number of lines in the shards before it. All shards are logged, or none.
        """
        first = self.next_offset()

        def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = (batch for batch in batches if batch.num_rows)
            for head in batches:
                offset = first + head.column("start")[0].as_py()
                with connect(chain([head], batches)) as feed:
                    for lines in received_parts(feed, **options):
                        end = offset + len(lines)
                        yield pa.RecordBatch.from_pydict({"line_offset": range(offset, end), "value": lines, "start": [offset] * len(lines)})
                        offset = end

        logged = shards.mapInArrow(receive, f"{SCHEMA}, start bigint")
        logged.write.mode("append").partitionBy("start").parquet(self.path)
        return self.next_offset() - first

    def stream(self, parts_per_trigger: int = 100) -> DataFrame:
        """The log as a stream of ``(line_offset, value)``; its checkpoint remembers what was read."""
        return (self.spark.readStream.schema(f"{SCHEMA}, start bigint").option("maxFilesPerTrigger", parts_per_trigger)
                .parquet(self.path).drop("start"))

    def replay(self, offset: int = 0) -> DataFrame:
        """All lines from an offset on."""
        return (self.spark.read.schema(f"{SCHEMA}, start bigint").parquet(self.path)
                .filter(F.col("line_offset") >= offset).drop("start"))
