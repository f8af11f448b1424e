"""Byte-pair encoding of a corpus through a table of its distinct words.

The tokenizer drops white space, so a text's ids are the ids of its white-space-separated
words one after the other. The texts are split into words block by block; each block keeps
its documents as positions in a list of its distinct words. The lists are dealt by word over
buckets, where every distinct word is encoded once, and the ids go back to the blocks and
into the words' positions. Only distinct words and ids travel, never one row per word of the
text. Decoding looks each id up in the vocabulary's table of pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.llm.common import slices, whole_text, written

BLOCK_BYTES = 32 << 20
OUT_BYTES = 8 << 20
PACKED = "block string, bucket int, packed binary, doc_ids array<long>, sizes array<long>"


def load_tokenizer(model: str):
    """A tokenizer from the text of its JSON file, working in one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _packed(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed with their bytes ordered by significance."""
    planes = np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return planes.reshape(4, -1).T.copy().view("<u4").reshape(-1)


def _split(buckets: int, block_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of documents: a row of distinct words for each bucket, and one of positions.

    The i-th most frequent word of bucket b has number i * buckets + b, so frequent words
    have small numbers, whose bytes compress well when they lie by significance.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(slices(batches, limit=block_bytes)):
            block = f"{TaskContext.get().partitionId()}-{number}"
            lists = pc.ascii_split_whitespace(part.column("text"))
            words, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
            filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
            ends = np.concatenate(([0], np.cumsum(filled)))[starts - starts[0]]
            coded = words.filter(pa.array(filled)).dictionary_encode()
            names = coded.dictionary.to_numpy(zero_copy_only=False)
            bucket = (pd.util.hash_array(names, categorize=False) % np.uint64(buckets)).astype(np.int32) \
                if len(names) else np.empty(0, np.int32)
            at = coded.indices.to_numpy() if len(names) else np.empty(0, np.int64)
            order = np.lexsort((-np.bincount(at, minlength=len(names)), bucket))
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            place = np.empty(len(order), np.uint32)
            place[order] = (np.arange(len(order)) - cuts[bucket[order]]) * buckets + bucket[order]
            names = names[order]
            pack = zstandard.ZstdCompressor(level=9).compress
            rows = [(block, b, pack("\n".join(names[x:y]).encode()), None, None)
                    for b, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])) if x < y]
            rows.append((block, buckets, _packed(place[at]), part.column("doc_id").to_pylist(),
                         np.diff(ends).tolist()))
            kinds = (pa.string(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                  names=["block", "bucket", "packed", "doc_ids", "sizes"])
            del lists, words, coded, names, rows, at
            pa.default_memory_pool().release_unused()
    return run


def _encode(model: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace lists of words by their ids; a word that several blocks hold is encoded once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = load_tokenizer(model), {}
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for packed in batch.column("packed"):
                words = unpack(packed.as_py()).decode().split("\n")
                new = [w for w in words if w not in known]
                for word, found in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                    known[word] = np.array(found.ids, "<u4").tobytes()
                ids = [known[w] for w in words]
                sizes = np.array([len(ids), *map(len, ids)], "<u4")
                out.append(_packed(np.concatenate((sizes, np.frombuffer(b"".join(ids), "<u4")))))
            none = pa.nulls(batch.num_rows, pa.list_(pa.int64()))
            yield pa.record_batch([batch.column("block"), batch.column("bucket"),
                                   pa.array(out, pa.binary()), none, none], names=batch.schema.names)
    return run


def _fill(model: str, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put ids and pieces into the words' positions, block by block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(model)
        pieces = {k: b" " + v.encode() for v, k in tokenizer.get_vocab(with_added_tokens=True).items()}
        ids: list[bytes] = []
        for batch in batches:
            for row in range(batch.num_rows):
                numbers = _unpacked(batch.column("packed")[row].as_py())
                doc_ids = batch.column("doc_ids")[row].as_py()
                if doc_ids is None:
                    n, own = int(numbers[0]), numbers[numbers[0] + 1:].tobytes()
                    ends = np.cumsum(numbers[1:n + 1]).tolist()
                    word = batch.column("bucket")[row].as_py()
                    ids.extend([b""] * (buckets * n - len(ids)))
                    ids[word:buckets * n:buckets] = [own[a:b] for a, b in zip([0, *ends], ends)]
                    continue
                shown = [b"".join([pieces[i] for i in memoryview(x).cast("I")]) for x in ids]
                start, docs, size = 0, [], 0
                for doc_id, n in zip(doc_ids, batch.column("sizes")[row].as_py()):
                    own = numbers[start:start + n].tolist()
                    start += n
                    docs.append((doc_id, b"".join(map(ids.__getitem__, own)),
                                 b"".join(map(shown.__getitem__, own))[1:]))
                    size += len(docs[-1][1]) + len(docs[-1][2])
                    if size > OUT_BYTES:
                        yield _texts(docs)
                        docs, size = [], 0
                yield _texts(docs)
                ids, docs = [], []
                del shown, numbers
            pa.default_memory_pool().release_unused()
    return run


def _texts(docs: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([d[0] for d in docs], pa.int64()),
                            pa.array([d[1] for d in docs], pa.binary()),
                            pa.array([d[2] for d in docs], pa.binary())],
                           names=["doc_id", "ids", "decoded"])


def encode_decode(docs: DataFrame, tokenizer_file: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit) and decoded (UTF-8) of every text.

    Equal to encoding whole texts without added special tokens and decoding with special
    tokens kept. ``tokenizer_file`` holds a tokenizer of the tokenizers library that drops
    white space and has no decoder of its own, read on the driver. Null and empty texts have no
    ids; repeated rows come back each; an empty table gives an empty result. Smaller blocks
    of ``block_bytes`` of text take less memory in the workers and a little more disk.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = written(docs.select("doc_id", whole_text().alias("text"))
                     .mapInArrow(_split(buckets, block_bytes), PACKED), "word-bpe")
    ids = (blocks.filter("doc_ids IS NULL").repartition(buckets, "bucket")
           .mapInArrow(_encode(model), PACKED))
    return (ids.union(blocks.filter("doc_ids IS NOT NULL")).repartition("block")
            .sortWithinPartitions("block", "bucket")
            .mapInArrow(_fill(model, buckets), "doc_id long, ids binary, decoded binary"))


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Number of tokens and SHA-256 of the ids and of the decoded text, by document."""
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
