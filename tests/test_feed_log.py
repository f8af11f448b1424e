"""Lines from a connected pair of sockets: none lost, repeated or cut, also after a stop."""

import random
import socket
import threading
from contextlib import contextmanager

from pyspark.sql import functions as F

from sentimill.streaming.feed_log import FeedLog, received_parts


def over_sockets(data, sizes, receive):
    """Send bytes in pieces of the given sizes while ``receive`` reads the other end."""
    near, far = socket.socketpair()

    def send():
        with far:
            at = 0
            while at < len(data):
                size = next(sizes)
                far.sendall(data[at:at + size])
                at += size
    sender = threading.Thread(target=send)
    sender.start()
    with near:
        found = receive(near)
    sender.join()
    return found


def test_lines_do_not_depend_on_how_bytes_are_divided():
    rng = random.Random(1)
    lines = ["", "é日本\r", "a b", "x" * 200_000, "", "{}", "\t"] * 20
    data = "".join(line + "\n" for line in lines).encode()
    for low, high in ((1, 3), (1, 70_000), (1 << 20, 1 << 20)):
        small = data if high > 10 else data.replace(b"x", b"")
        want = lines if high > 10 else [line.replace("x", "") for line in lines]
        parts = over_sockets(small, iter(lambda: rng.randint(low, high), None), lambda s: list(received_parts(s, part_bytes=1_000)))
        assert len(parts) > 1 or high <= 10
        assert [line for part in parts for line in part] == want
    assert over_sockets(b"a\nb", iter([3]), lambda s: list(received_parts(s))) == [["a", "b"]]
    assert over_sockets(b"", iter([]), lambda s: list(received_parts(s))) == []


def test_a_log_goes_on_where_it_stopped_and_replays(spark, tmp_path):
    log = FeedLog(spark, str(tmp_path / "log"))
    assert over_sockets(b"one\ntwo\n", iter([5, 5]), log.receive) == 2
    seen = []

    def run():
        (log.stream().writeStream.foreachBatch(lambda batch, _: seen.extend(map(tuple, batch.collect())))
         .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination())
    run()
    assert sorted(seen) == [(0, "one"), (1, "two")]
    assert over_sockets("three\né\n".encode(), iter([7, 1, 9]), FeedLog(spark, log.path).receive) == 2
    run()
    assert sorted(seen) == [(0, "one"), (1, "two"), (2, "three"), (3, "é")]
    assert sorted(map(tuple, log.replay(1).collect())) == sorted(seen)[1:]


@contextmanager
def connected(batches):
    near, far = socket.socketpair()
    with near:
        with far:
            far.sendall("".join(f"{value}\n" for batch in batches for value in batch.column("value").to_pylist()).encode())
        yield near


def test_shards_are_received_by_tasks(spark, tmp_path):
    log = FeedLog(spark, str(tmp_path / "log"))
    # Made-up lines: shard k has the numbers from 10 k on, two of them in one value.
    rows = spark.range(4).select((F.col("id") * 10).alias("start"), F.explode(F.sequence(F.col("id") * 10, F.col("id") * 10 + 8)).alias("n"))
    values = rows.select("start", F.when(F.col("n") % 10 == 8, F.concat_ws("\n", "n", F.col("n") + 1)).otherwise(F.col("n").cast("string")).alias("value"))
    shards = values.repartitionById(5, (F.col("start") / 10).cast("int")).sortWithinPartitions(F.split("value", "\n")[0].cast("int"))
    for turn in range(2):
        assert log.receive_shards(shards, connected, part_bytes=6) == 40
        assert sorted(map(tuple, log.replay(40 * turn).collect())) == [(40 * turn + k, str(k)) for k in range(40)]
