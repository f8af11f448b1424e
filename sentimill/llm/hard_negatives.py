"""Hard negatives: rows of another label that score just below an anchor's positives.

The search is a threshold join in the manner of L2AP. The rows are dealt over groups of bounded
size, and each group is an inverted index: a strip of dimensions lists only those rows whose
dimensions from there on are long enough to reach the threshold, so each row's last dimensions
are left out. Anchors stream past the index. Their partial scores are accumulated strip by
strip; a pair is dropped when its partial score and the norms of what was left out cannot reach
the threshold, and the others get their missing part. Each anchor has windows of scores to fill.
The threshold starts near a window's top and is lowered until the group has filled them or has no
more rows for them. The windows' rows are then merged over all groups.

Every anchor must meet every row, so the work grows with their product. Rows are sent to one
group and anchors to all of them, which costs little beside the arithmetic, and neither has to
fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentimill.llm.common import written

#: Rows of one group, about; small tables are dealt over ``GROUPS`` groups.
GROUP_ROWS, GROUPS = 1 << 16, 32
STRIPS = 8
#: Partial scores that are held at once.
SCORES = 1 << 21
#: Where the threshold stands between a window's bottom and top, before it reaches the bottom.
LEVELS = (0.75, 0.5, 0.25)
POSITIVES, NEGATIVES = 5, 3
#: Percent of the positive's score that a negative must reach and may not exceed.
LEAST, MOST = 50, 95
FOUND = "anchor_id long, of long, found_id long, score long"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of equal width; shorter ones end in zeros."""
    sizes = np.minimum(vectors.value_lengths().to_numpy(), width)
    out = np.zeros((len(vectors), width), np.int64)
    starts = vectors.offsets.to_numpy()[:-1].astype(np.int64)
    if len(sizes) and (sizes == width).all() and (np.diff(starts) == width).all():
        return vectors.flatten().to_numpy().reshape(-1, width)
    values = vectors.values.to_numpy()
    for row, (start, size) in enumerate(zip(starts, sizes)):
        out[row, :size] = values[start:start + size]
    return out


class StripIndex:
    """Inverted index of a group of rows, its dimensions cut into strips, the longest first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.width = ids, labels, values.shape[1]
        self.dims = np.argsort(-(values.astype(np.float64) ** 2).sum(axis=0), kind="stable")
        self.cuts = np.linspace(0, self.width, STRIPS + 1).astype(int)
        self.values = values[:, self.dims]
        self.tails = self._tails(self.values)

    def _tails(self, values: np.ndarray) -> np.ndarray:
        """Norms of what each row has from every strip on; nothing is left after the last."""
        squares = np.column_stack([(values[:, a:b].astype(np.float64) ** 2).sum(axis=1)
                                   for a, b in zip(self.cuts[:-1], self.cuts[1:])])
        return np.sqrt(np.column_stack([np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros(len(values))]))

    def above(self, anchors: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs (anchor, row) that score at least the anchor's floor, with their exact scores."""
        anchors = anchors[:, self.dims]
        tails = self._tails(anchors)
        reach = tails[:, 0].max()
        bound = reach * self.tails[:, 0].max()
        exact = np.float32 if bound < 2 ** 24 else np.float64
        slack = 1 + 1e-6 * bound
        listed = (self.tails[:, :-1] * reach >= floor.min() - slack).sum(axis=1)
        order = np.argsort(-listed, kind="stable")
        listed = listed[order]
        query, values = anchors.astype(exact), self.values[order].astype(exact)
        score = np.zeros((len(anchors), len(order)), exact)
        for k, (a, b) in enumerate(zip(self.cuts[:-1], self.cuts[1:])):
            n = int(np.searchsorted(-listed, -k, side="left"))
            score[:, :n] += query[:, a:b] @ values[:n, a:b].T
        left_out = tails[:, listed] * self.tails[order, listed]
        i, j = np.nonzero(score + left_out >= (floor - slack)[:, None])
        found = score[i, j].astype(np.int64)
        for k in np.unique(listed[j]):
            some, cut = np.flatnonzero(listed[j] == k), self.cuts[k]
            if cut < self.width:
                found[some] += np.einsum("ij,ij->i", anchors[i[some], cut:], self.values[order[j[some]], cut:])
        keep = found >= floor[i]
        return i[keep], order[j[keep]], found[keep]

    def fill(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray,
             size: int, same: bool) -> Iterator[tuple[np.ndarray, ...]]:
        """The first ``size`` rows in each window of each anchor: anchor, window, row and score.

        ``same`` asks for other rows of the anchor's label, otherwise for rows of other labels. A window whose
        bottom is above its top asks for nothing.
        """
        wanted = low <= high
        top = np.where(wanted, high, np.inf).min(axis=1)
        top = np.minimum(top, np.sqrt((anchors.astype(np.float64) ** 2).sum(axis=1)) * self.tails[:, 0].max())
        bottom = np.where(wanted, low, np.inf).min(axis=1)
        open_ones = np.flatnonzero(wanted.any(axis=1))
        for level in (*LEVELS, None):
            if not len(open_ones):
                return
            base = np.maximum(bottom[open_ones], 0)
            floor = bottom[open_ones] if level is None else base + level * np.maximum(top[open_ones] - base, 0)
            i, row, score = self.above(anchors[open_ones], floor)
            i = open_ones[i]
            right = (self.labels[row] == labels[i]) == same
            right &= self.ids[row] != ids[i]
            i, row, score = i[right], row[right], score[right]
            order = np.lexsort((self.ids[row], -score, i))
            i, row, score = i[order], row[order], score[order]
            starts = np.searchsorted(i, np.arange(len(ids) + 1))
            full, found = np.ones(len(ids), bool), []
            for w in range(low.shape[1]):
                first = starts[:-1] + np.bincount(i[score > high[i, w]], minlength=len(ids))
                for at in (first[open_ones] + k for k in range(size)):
                    inside = at < starts[open_ones + 1]
                    inside[inside] = score[at[inside]] >= low[open_ones[inside], w]
                    full[open_ones] &= inside | ~wanted[open_ones, w]
                    found.append((open_ones[inside], np.full(inside.sum(), w), row[at[inside]], score[at[inside]]))
            if level is None:
                full[:] = True
            done = [(a[full[a]], w[full[a]], r[full[a]], s[full[a]]) for a, w, r, s in found]
            yield tuple(np.concatenate(c) for c in zip(*done))
            open_ones = open_ones[~full[open_ones]]


def _search(size: int, same: bool):
    """Build each group's index from its rows, which come first, and run its anchors past it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows, index = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in ("own", "part")])
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1) | (asks[1:] != asks[:-1])) + 1
            for start, stop in zip((0, *cuts), (*cuts, len(keys))):
                if group != tuple(keys[start]):
                    group, rows, index = tuple(keys[start]), [], None
                part = batch.slice(start, stop - start)
                if not asks[start]:
                    rows.append(part)
                    continue
                if index is None and rows:
                    table = pa.Table.from_batches(rows).combine_chunks()
                    vectors = table.column("vector").combine_chunks()
                    index = StripIndex(table.column("vec_id").to_numpy(), table.column("label").to_numpy(),
                                       _matrix(vectors, max(1, int(vectors.value_lengths().to_numpy().max()))))
                    rows = []
                if index:
                    yield from _answers(index, part, size, same)
    return run


def _answers(index: StripIndex, part: pa.RecordBatch, size: int, same: bool) -> Iterator[pa.RecordBatch]:
    step = max(1, SCORES // len(index.ids))
    for piece in (part.slice(k, step) for k in range(0, part.num_rows, step)):
        ids, windows = piece.column("vec_id").to_numpy(), piece.column("windows")
        sizes = windows.value_lengths().to_numpy()
        owner, flat = np.repeat(np.arange(len(ids)), sizes), windows.flatten()
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        shape = (len(ids), max(1, int(sizes.max())))
        low, high, of = np.ones(shape), np.zeros(shape), np.zeros(shape, np.int64)
        for table, name in ((low, "low"), (high, "high"), (of, "of")):
            table[owner, place] = flat.field(name).to_numpy()
        for i, w, row, score in index.fill(ids, piece.column("label").to_numpy(),
                                           _matrix(piece.column("vector"), index.width), low, high, size, same):
            yield pa.record_batch([pa.array(ids[i]), pa.array(of[i, w]), pa.array(index.ids[row]), pa.array(score)],
                                  names=["anchor_id", "of", "found_id", "score"])


def _join(rows: DataFrame, anchors: DataFrame, own: Column, groups: int, size: int, same: bool) -> DataFrame:
    """The first ``size`` rows in each window of each anchor.

    Rows with the same ``own`` key are dealt over ``groups`` parts. The anchors go to every part of their key.
    """
    columns = ("vec_id", "label", "vector", "windows", own.alias("own"), "part", "asks")
    dealt = rows.withColumns({"part": F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"), "asks": F.lit(False),
                              "windows": F.lit(None).cast(anchors.schema["windows"].dataType)})
    sent = anchors.withColumns({"part": F.explode(F.sequence(F.lit(0), F.lit(groups - 1))), "asks": F.lit(True)})
    found = (dealt.select(*columns).union(sent.select(*columns)).repartition(groups, "own", "part")
             .sortWithinPartitions("own", "part", "asks").mapInArrow(_search(size, same), FOUND))
    best = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= size)


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        scale: int = 256) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    ``rows`` has vec_id, label and embedding; ``anchors`` marks the rows to mine for. A component x counts
    as floor(scale * x), and a row's score is its inner product with the anchor, ties by smaller
    vec_id. An anchor's positives are its first rows of the same label. Of the rows of other labels
    that score between 50 and 95 percent of a positive, the first are that positive's negatives.
    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows without vec_id, label or vector, or with a null or non-finite component, take no part. Of
    rows that repeat a vec_id, the one with the smallest label and vector counts. Shorter vectors
    end in zeros. Scores must stay below 2^53. An empty table gives an empty result.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    known = written(rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
                    .filter(usable).withColumn("chosen", F.coalesce(anchors, F.lit(False)))
                    .select("vec_id", F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), "chosen").alias("row"))
                    .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "hard-negatives")
    groups = max(GROUPS, -(-known.count() // GROUP_ROWS))
    window = "array<struct<low double, high double, of long>>"
    chosen = known.filter("chosen").withColumn("windows", F.expr("array(struct(-double('inf'), double('inf'), 0L))").cast(window))
    pairs = written(_join(known, chosen, F.col("label"), groups, positives, True), "hard-negatives")

    asked = F.struct(F.expr(f"({LEAST} * score + 99) div 100"), F.expr(f"{MOST} * score div 100"), "found_id")
    windows = (pairs.filter("score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.collect_list(asked).cast(window).alias("windows")))
    found = _join(known, known.join(windows, "vec_id"), F.lit(0).cast("long"), groups, negatives, False)
    scores = pairs.select("anchor_id", F.col("found_id").alias("of"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "of"]).select(
        "anchor_id", F.col("of").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
