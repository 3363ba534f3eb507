"""Hard negatives for contrastive training: vectors that score high against an anchor but carry another label.

For each positive of an anchor, negatives are wanted from a window of scores below
the positive's own.  The windows of one anchor overlap.  Their upper limits cut the
scores into disjoint slots, each candidate counts in one slot only, and the best of
a window are the best of its own slot and of all slots below, taken together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.tables import materialize

#: Vectors and anchors that meet in one cell of the grid.
ROWS_IN_CELL, ANCHORS_IN_CELL = 1 << 14, 1 << 13
#: Scores held at once by a task.
TILE = 1 << 21
NO_SCORE = 1 - (1 << 63)


def _matrix(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Scaled components rounded down, as exact floats; shorter vectors are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))))
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b`` as 64-bit integers."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2.0**53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return (whole(a) @ whole(b).T).astype(np.int64)


class Best:
    """The ``most`` best candidates of every anchor and slot so far: high scores first, then small ids."""

    def __init__(self, groups: int, most: int):
        self.most, self.least = most, np.full(groups, NO_SCORE)
        self.rows = np.zeros((3, 0), np.int64)  # group, score, id

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        group, score, ids = np.concatenate([self.rows, np.stack([group, score, ids])], axis=1)
        order = np.lexsort((ids, -score, group))
        group = group[order]
        first = np.flatnonzero(np.diff(group, prepend=-1))
        place = np.arange(len(group)) - np.repeat(first, np.diff(first, append=len(group)))
        kept = order[place < self.most]
        self.rows = np.stack([group[place < self.most], score[kept], ids[kept]])
        full = place == self.most - 1
        self.least[group[full]] = score[order[full]]


class Cell:
    """The anchors of one cell, and what they found among the vectors that passed by."""

    def __init__(self, most: int, same_label: bool, scale: int):
        self.most, self.same_label, self.scale, self.parts, self.best = most, same_label, scale, [], None

    def open(self) -> None:
        table = pa.Table.from_batches(self.parts).combine_chunks()
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        self.vectors = _matrix(table["vector"].chunk(0), 0, self.scale)
        limits = table["limits"].to_pylist()
        self.slots = max(len(x) for x in limits) - 1
        self.limits = np.array([x[:-1] + [NO_SCORE] * (self.slots + 1 - len(x)) + x[-1:] for x in limits], np.int64)
        self.best = Best(len(limits) * self.slots, self.most)

    def meet(self, batch: pa.RecordBatch) -> None:
        if self.best is None:
            self.open()
        ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
        vectors = _matrix(batch.column("vector"), self.vectors.shape[1], self.scale)
        step = max(1, TILE // len(ids))
        for at in range(0, len(self.ids), step):
            some = slice(at, at + step)
            score = _scores(self.vectors[some], vectors)
            fits = (self.labels[some, None] == labels) == self.same_label
            fits &= (self.ids[some, None] != ids) & (score >= self.limits[some, -1:])
            for slot in range(self.slots):
                least = self.best.least[np.arange(at, at + len(score)) * self.slots + slot]
                here = fits & (score <= self.limits[some, slot, None]) & (score >= least[:, None])
                if slot + 1 < self.slots:
                    here &= score > self.limits[some, slot + 1, None]
                if np.count_nonzero(here) > 8 * self.most * len(here):
                    last = np.partition(np.where(here, score, NO_SCORE), -self.most, axis=1)[:, -self.most]
                    here &= score >= last[:, None]
                anchor, row = np.nonzero(here)
                if len(anchor):
                    self.best.add((at + anchor) * self.slots + slot, score[anchor, row], ids[row])

    def found(self) -> Iterator[pa.RecordBatch]:
        if self.best is not None:
            group, score, ids = self.best.rows
            columns = [self.ids[group // self.slots], group % self.slots, score, ids]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["anchor_id", "slot", "score", "id"])


def best_in_slots(vectors: DataFrame, anchors: DataFrame, most: int, same_label: bool, scale: int) -> DataFrame:
    """The ``most`` best vectors of every anchor and slot: ``anchor_id, slot, score, id``.

    ``vectors`` has ``id, label, vector``, ``anchors`` also ``limits``: the upper limits of its slots in
    descending order, then the lowest score wanted.  Vectors and anchors are dealt
    to the rows and columns of a grid and meet once, in one cell, so that neither has
    to fit into one task.  Each cell sends on only the best of each slot.
    """
    across = max(1, -(-vectors.count() // ROWS_IN_CELL))
    down = max(1, -(-anchors.count() // ANCHORS_IN_CELL))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["second", "id", "label", "vector", "limits"]
    asking = anchors.withColumns({"column": place(down), "second": F.lit(False)}).select(every(across).alias("row"), "column", *columns)
    asked = vectors.withColumns({"row": place(across), "second": F.lit(True), "limits": F.lit(None).cast("array<long>")})
    cells = asking.union(asked.select("row", every(down).alias("column"), *columns))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, at = Cell(most, same_label, scale), None
        for batch in batches:
            row, column, second = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row", "column", "second"))
            edges = np.flatnonzero((np.diff(row) != 0) | (np.diff(column) != 0) | (second[1:] != second[:-1])) + 1
            for start, end in zip([0, *edges], [*edges, batch.num_rows]):
                if start == end:
                    continue
                if (row[start], column[start]) != at:
                    yield from cell.found()
                    cell, at = Cell(most, same_label, scale), (row[start], column[start])
                if not second[start]:
                    cell.parts.append(batch.slice(start, end - start))
                elif cell.parts:
                    cell.meet(batch.slice(start, end - start))
        yield from cell.found()

    met = cells.repartition("row", "column").sortWithinPartitions("row", "column", "second", "id")
    found = met.mapInArrow(meet, "anchor_id long, slot long, score long, id long")
    place_in_slot = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(place_in_slot)).filter(F.col("place") <= most).drop("place")


def _percent(x: str, percent: int) -> str:
    """SQL for so many percent of an integer, rounded down, without leaving 64 bits."""
    rest = f"pmod({x}, 100)"
    return f"(({x} - {rest}) div 100 * {percent} + {rest} * {percent} div 100)"


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """The best negatives between ``low`` and ``high`` percent of the score of each of an anchor's best positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; rows for which
    ``anchors`` holds are the anchors.  Components are multiplied by ``scale``
    and rounded down, so scores are exact integers: the inner products.  An anchor's
    positives are its ``positives`` best other rows of the same label.  Equal scores
    go by the smaller id.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``, with ``rank`` from 1 for each positive.

    Rows take no part that lack an id, a label or a vector, or whose vector has a
    null or non-finite component.  Shorter vectors count as filled up with zeros.
    Rows that repeat an id are candidates of their own, but only one of them (the
    first by label and vector) is an anchor, and none meets an anchor of its id.
    Positives at or below zero have no negatives but those of score zero.  Other columns are not
    read.  An empty table gives an empty result.  A score beyond 64 bits is an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    known = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = known.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))
    asking = known.filter(anchors).groupBy(F.col("vec_id").cast("long").alias("id"))
    asking = asking.agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))).alias("of"))
    asking = materialize(asking.select("id", "of.*"), "anchors")

    everything = asking.withColumn("limits", F.array(F.lit(-NO_SCORE), F.lit(NO_SCORE)))
    near = best_in_slots(rows, everything, positives, True, scale)
    near = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id"))).alias("near"))
    near = materialize(near, "positives")

    # The highest score of each positive's window, and the lowest.
    near = near.withColumn("upper", F.expr(f"transform(near, x -> {_percent('-x.minus', high)})"))
    near = near.withColumn("lower", F.expr(f"transform(near, x -> -{_percent('x.minus', low)})"))
    limits = near.select(F.col("anchor_id").alias("id"), F.concat("upper", F.array(F.array_min("lower"))).alias("limits"))
    slots = best_in_slots(rows, asking.join(limits, "id"), negatives, False, scale)
    far = slots.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id", "slot"))).alias("far")
    )
    each = near.join(far, "anchor_id").select("anchor_id", "far", "lower", F.posexplode("near").alias("slot", "positive"))
    below = F.slice(F.filter("far", lambda x: x["slot"] >= F.col("slot")), 1, negatives)
    window = each.withColumn("best", below).withColumn("least", F.col("lower")[F.col("slot")])
    inside = window.select("anchor_id", "positive", F.posexplode(F.filter("best", lambda x: -x["minus"] >= F.col("least"))).alias("at", "negative"))
    return inside.select(
        "anchor_id",
        F.col("positive.id").alias("positive_id"),
        (F.col("at") + 1).cast("int").alias("rank"),
        F.col("negative.id").alias("negative_id"),
        (-F.col("positive.minus")).alias("positive_score"),
        (-F.col("negative.minus")).alias("negative_score"),
    )
