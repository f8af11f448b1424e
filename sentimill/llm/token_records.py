"""Token ids in length-delimited binary files with an offset index.

A file holds one record per document: the payload's length (8 bytes, little-endian), the
masked CRC-32 of those 8 bytes, the payload (ids as little-endian unsigned integers, of 16 bits
if the vocabulary allows, else 32) and the payload's masked CRC-32. The index, a Parquet table, has every record's file, offset
and length, so a reader can fetch records in any order. Files lie in the cluster's shared
folder. A repeated task writes a new file, and only files that the index names count.
"""

from __future__ import annotations

import struct
import sys
import types
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.llm.common import slices, whole_text, written
from sentimill.llm.word_bpe import load_tokenizer
from sentimill.session import new_run_dir

INDEX_SCHEMA = ("part int, number long, doc_id long, path string, offset long, n_bytes long, "
                "before long, n_tokens long")
#: Words that a worker process remembers; later ones are encoded whenever a batch has them.
KNOWN_WORDS = 800_000
#: Code points from which on a word is not remembered.
LONG_WORD = 40


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of data with checksums stays sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_crc(size)), payload,
                     struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one record; raises ValueError if a checksum does not match."""
    size, check = struct.unpack_from("<QI", record)
    payload = record[12:12 + size]
    if check != masked_crc(record[:8]) or record[12 + size:] != struct.pack("<I", masked_crc(payload)):
        raise ValueError("record is damaged")
    return payload


class WordIds:
    """Ids of texts under a byte-level tokenizer, each distinct word encoded once.

    Such a tokenizer never joins a word with the white space after it. Where spaces and line
    ends stand alone, a text is cut before each of them; other texts are encoded whole. Ids of
    remembered words lie one after the other in one array, from which texts are put together.
    """

    #: White space other than single spaces and line ends.
    WHOLE = (r"[\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
             r"|[ \n][ \n]")

    def __init__(self, model: str, kind: str):
        self.model, self.kind = model, kind
        self.tokenizer, self.known = load_tokenizer(model), {}
        self.ids, self.sizes = np.empty(0, kind), np.empty(0, np.int64)

    @classmethod
    def of_process(cls, model: str, kind: str) -> WordIds:
        """The encoder that all tasks of a worker process share, so they share its words."""
        shared = sys.modules.setdefault("sentimill_worker", types.ModuleType("sentimill_worker"))
        found = getattr(shared, "word_ids", None)
        if found is None or (found.model, found.kind) != (model, kind):
            found = shared.word_ids = cls(model, kind)
        return found

    def _look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids at hand, the number of ids of each word in them, and the given words' places."""
        known, n_known = self.known, len(self.known)
        places = np.array([known.get(w, -1) for w in words], np.int64)
        missing = np.flatnonzero(places < 0)
        lacking = [words[k] for k in missing.tolist()]
        new = sorted(set(lacking), key=lambda w: len(w) >= LONG_WORD)
        coded = [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(coded), self.kind)))
        sizes = np.concatenate((self.sizes, np.fromiter(map(len, coded), np.int64, len(coded))))
        fresh = dict(zip(new, range(n_known, len(sizes))))
        places[missing] = [fresh[w] for w in lacking]
        if n_known < KNOWN_WORDS:
            short = sum(len(w) < LONG_WORD for w in new)
            known.update(islice(fresh.items(), min(short, KNOWN_WORDS - n_known)))
        self.sizes = sizes[:len(known)]
        self.ids = ids[:self.sizes.sum()]
        return ids, sizes, places

    def __call__(self, texts: pa.Array) -> list[bytes]:
        whole = pc.match_substring_regex(texts, self.WHOLE)
        lists = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), "\n", " \n"), " ")
        starts = lists.offsets.to_numpy().astype(np.int64)
        starts = starts - starts[0]
        coded = lists.flatten().dictionary_encode()
        # A text's first word has no space before it; a text that stays whole is one such word.
        heads = pc.if_else(whole, texts, pc.take(coded.dictionary, coded.indices.take(pa.array(starts[:-1]))))
        words = pc.if_else(pc.starts_with(coded.dictionary, "\n"), coded.dictionary,
                           pc.binary_join_element_wise(" ", coded.dictionary, ""))
        ids, sizes, places = self._look_up(
            [w for part in (words, heads) for w in part.to_numpy(zero_copy_only=False).tolist()])
        at = coded.indices.to_numpy().astype(np.int64)
        at[starts[:-1]] = len(words) + np.arange(len(texts))
        at = places[at]
        ends = np.cumsum(sizes[at])
        out = ids[np.repeat((np.cumsum(sizes) - sizes)[at] - ends + sizes[at], sizes[at]) + np.arange(ends[-1])]
        bounds = np.concatenate(([0], ends))[starts].tolist()
        return [out[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


def _write(folder: str, model: str, end_id: int, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}.records")
        store.create_dir(path.rpartition("/")[0], recursive=True)
        part, encode = TaskContext.get().partitionId(), WordIds.of_process(model, kind)
        end, width = np.array([end_id], kind).tobytes(), np.dtype(kind).itemsize
        number = offset = before = 0
        with store.open_output_stream(path) as out:
            for batch in slices(batches):
                rows = []
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                       encode(batch.column("text"))):
                    record = frame(ids + end)
                    out.write(record)
                    rows.append((part, number, doc_id, path, offset, len(record), before, len(ids) // width + 1))
                    number, offset, before = number + 1, offset + len(record), before + len(ids) // width + 1
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 4)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["part", "number", "doc_id", "path", "offset", "n_bytes", "before",
                                             "n_tokens"])
    return run


def write_token_records(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> tuple[DataFrame, str]:
    """Encode every text, append ``end_id`` and write records in ascending order of doc_id.

    Returns the written index and the files' folder. Index rows have part and number (a
    record's place), doc_id, path, offset, n_bytes, before (ids earlier in the file) and n_tokens. Rows
    without a doc_id come first, equal ids in the order of their texts; null and empty texts
    hold the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    folder = new_run_dir(docs.sparkSession, "token-records")
    kind = "<u2" if max(end_id + 1, load_tokenizer(model).get_vocab_size()) <= 1 << 16 else "<u4"
    rows = (docs.select("doc_id", whole_text().alias("text")).repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text"))
    return written(rows.mapInArrow(_write(folder, model, end_id, kind), INDEX_SCHEMA),
                   "token-records"), folder


def _read(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, _ = fs.FileSystem.from_uri(folder)
        opened, source = None, None
        for batch in batches:
            places = zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "n_bytes", "n_tokens")))
            payloads, start, size = [], 0, 0
            for k, (path, offset, n_bytes, n_tokens) in enumerate(places):
                if path != opened:
                    opened, source = path, store.open_input_file(path)
                payload = unframe(source.read_at(n_bytes, offset))
                kind = "<u2" if len(payload) == 2 * n_tokens else "<u4"
                payloads.append(np.frombuffer(payload, kind).astype("<u4").tobytes())
                size += len(payloads[-1])
                if size > 8 << 20 or k == batch.num_rows - 1:
                    own = batch.slice(start, len(payloads))
                    yield pa.record_batch([*own.columns, pa.array(payloads, pa.binary())],
                                          names=[*batch.schema.names, "ids"])
                    payloads, start, size = [], k + 1, 0
    return run


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """The index's rows with their ids (unsigned 32-bit), fetched by offset and checked; any subset or order."""
    return index.mapInArrow(_read(folder), f"{INDEX_SCHEMA}, ids binary")


def record_summary(index: DataFrame, folder: str) -> DataFrame:
    """doc_id, start (ids of all earlier documents), n_tokens and ids_crc32, read from the files."""
    from pyspark.sql import Window

    parts = (index.groupBy("part").agg(F.sum("n_tokens").alias("held"))
             .withColumn("earlier", F.coalesce(F.sum("held").over(
                 Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    placed = index.join(parts.select("part", "earlier"), "part").withColumn(
        "before", F.col("before") + F.col("earlier")).select(*index.columns)
    return read_token_records(placed, folder).select(
        "doc_id", F.col("before").alias("start"), "n_tokens", F.crc32("ids").alias("ids_crc32"))
