"""Hard negatives for contrastive training: rows that are nearly, but not quite, as close
to an anchor as its positives, and carry another label.

The search is exact. Anchors are clustered by direction. For a cluster, no member can
score more with a candidate than the candidate's length times the cosine of its
angle to the centre less the cluster's spread, times the member's own length. Each list of
candidates is sorted by that bound once for the whole cluster, and every member walks it
until the bound falls below the score it still needs, which proves that nothing
further on matters.

Anchors are dealt into blocks of a fixed size. Each block meets all rows where Spark
reads them: a task goes through its rows list by list, remembers only the best for each
anchor, and Spark merges what the tasks found.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.sources.workspace import scratch_table

NONE = np.iinfo(np.int64)
STEP = 1024  # candidates scored at once
MEMBERS = 256  # anchors of a cluster, on average
_FOUND = "anchor bigint, nth int, score bigint, id bigint"


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Lists of whole numbers as rows of ``size``; what a list lacks is zero."""
    values, lengths = vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy()
    if (lengths == size).all():
        return values.reshape(-1, size)
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out, fits = np.zeros((len(lengths), size), np.int64), column < size
    out[row[fits], column[fits]] = values[fits]
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``, in the fastest type that
    holds every partial sum. Beyond 64 bits they count as the nearest such number."""
    largest = np.prod([np.sqrt((x.astype(float) ** 2).sum(axis=1).max(initial=0)) for x in (a, b)])
    for kind, limit in ((np.float32, 1 << 24), (np.float64, 1 << 53)):
        if largest < limit:
            return a.astype(kind) @ b.astype(kind).T
    return np.clip(a.astype(object) @ b.astype(object).T, NONE.min + 1, NONE.max).astype(np.int64)


class AnchorSearch:
    """The best candidates of many anchors, kept while lists of rows go by.

    Each anchor has one or more ranges of scores (``low`` to ``high``, a column each) and
    keeps the first ``k`` candidates of each range, ties by smaller id.
    """

    def __init__(self, ids, labels, vectors, low, high, k: int, same_label: bool):
        self.ids, self.labels, self.vectors, self.low, self.high = ids, labels, vectors, low, high
        self.k, self.same_label = k, same_label
        self.norms = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        self.score = np.full((low.size, k), NONE.min)
        self.found = np.full((low.size, k), NONE.max)
        self.clusters = self._clusters()

    def _clusters(self, rounds: int = 5) -> list[tuple[np.ndarray, np.ndarray, float]]:
        """``(members, centre, spread)``; members of a cluster share their label."""
        unit = self.vectors / np.maximum(self.norms, 1e-300)[:, None]
        centres = unit[::MEMBERS]
        for _ in range(rounds):
            nearest = (unit @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, unit)
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
        nearest = (unit @ centres.T).argmax(axis=1)
        order = np.lexsort((self.labels, nearest))
        new = np.flatnonzero(np.diff(nearest[order]) | (np.diff(self.labels[order]) != 0)) + 1
        out = []
        for members in np.split(order, new) if len(order) else []:
            centre = centres[nearest[members[0]]]
            angles = np.arccos(np.clip(unit[members] @ centre, -1, 1))[self.norms[members] > 0]
            out.append((members, centre, angles.max(initial=0)))
        return out

    def needed(self, members: np.ndarray) -> np.ndarray:
        """The least score that could still change each member's finds."""
        last = self.score[:, -1].reshape(self.low.shape)[members]
        return np.where(self.low[members] <= self.high[members], np.maximum(last, self.low[members]), NONE.max).min(axis=1)

    def walk(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Let every anchor look through a list of rows."""
        norms = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        slack = 1 + 1e-6 * norms.max(initial=0) * self.norms  # for rounding
        for members, centre, spread in self.clusters:
            rows = np.flatnonzero((labels == self.labels[members[0]]) == self.same_label)
            angle = np.arccos(np.clip(vectors[rows] @ centre / np.maximum(norms[rows], 1e-300), -1, 1))
            bound = norms[rows] * np.cos(np.maximum(angle - spread, 0))
            order = np.argsort(-bound)
            rows, bound = rows[order], bound[order]
            for start in range(0, len(rows), STEP):
                members = members[bound[start] * self.norms[members] + slack[members] >= self.needed(members)]
                if not len(members):
                    break
                part = rows[start:start + STEP]
                self._take(members, products(self.vectors[members], vectors[part]), ids[part])

    def _take(self, members: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        ranges, least = self.low.shape[1], self.score[:, -1].reshape(self.low.shape)
        for n in range(ranges):
            low, high = np.maximum(self.low[members, n], least[members, n])[:, None], self.high[members, n][:, None]
            who, what = np.nonzero((scores >= low) & (scores <= high) & (ids != self.ids[members][:, None]))
            if not len(who):
                continue
            place = members[who] * ranges + n
            held = np.unique(place)
            place = np.r_[place, np.repeat(held, self.k)]
            score = np.r_[scores[who, what].astype(np.int64), self.score[held].ravel()]
            found = np.r_[ids[what], self.found[held].ravel()]
            order = np.lexsort((found, ~score, place))
            place = place[order]
            rank = np.arange(len(place)) - np.searchsorted(place, place)
            best = rank < self.k
            self.score[place[best], rank[best]] = score[order][best]
            self.found[place[best], rank[best]] = found[order][best]

    def finds(self) -> pa.RecordBatch:
        place, rank = np.nonzero(self.score > NONE.min)
        anchor, nth = np.divmod(place, self.low.shape[1])
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[anchor]), pa.array(nth.astype(np.int32)), pa.array(self.score[place, rank]),
             pa.array(self.found[place, rank])], names=["anchor", "nth", "score", "id"])


def _part(score: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of each score, rounded down without leaving 64 bits."""
    return score // 100 * percent + score % 100 * percent // 100


def _search(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool, blocks: int,
            percent: tuple[int, int] = (0, 0)) -> DataFrame:
    """The first ``k`` finds of every anchor and range, from all rows."""
    spark = rows.sparkSession

    def run(batches, shared):
        block = shared.value
        labels, size = block["label"].to_numpy(), int(block["vector"].combine_chunks().value_lengths().to_numpy().max())
        if same_label:
            low, high = np.full((len(labels), 1), NONE.min), np.full((len(labels), 1), NONE.max)
        else:
            wanted = block["positives"].combine_chunks()
            width = int(wanted.value_lengths().to_numpy().max())
            score, known = matrix(wanted, width), np.arange(width) < wanted.value_lengths().to_numpy()[:, None]
            low = np.where(known, -_part(-score, percent[0]), 1)
            high = np.where(known, _part(score, percent[1]), 0)
        search = AnchorSearch(block["id"].to_numpy(), labels, matrix(block["vector"].combine_chunks(), size), low, high, k, same_label)
        for batch in batches:
            search.walk(batch["id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"], size))
        yield search.finds()

    found = []
    for b in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toArrow()  # of bounded size
        if len(block):
            shared = spark.sparkContext.broadcast(block)
            found.append(rows.mapInArrow(lambda batches, shared=shared: run(batches, shared), _FOUND))
    if not found:
        return spark.createDataFrame([], f"{_FOUND}, rank int")
    order = Window.partitionBy("anchor", "nth").orderBy(F.desc("score"), "id")
    return (functools.reduce(DataFrame.unionByName, found)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
                   levels: int = 256, anchors_per_block: int = 50_000) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Components are rounded down to whole ``levels``-ths and scores are inner products of
    those, so they are exact. An anchor's positives are the ``positives`` best rows of its own
    label. Each gets the best ``negatives`` rows of other labels whose score is within
    ``percent`` of its own; ties go to the smaller id. A positive that scores below zero has
    none.

    Ids and labels are whole numbers. Rows that lack an id, label or vector, or with a
    component that is missing or not finite, take no part. Of rows that repeat an id, the one with
    the smallest label and vector counts. Vectors may differ in length; what one lacks is zero.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    known = (vectors.where(F.col(f"`{id_col}`").isNotNull() & F.col(f"`{label_col}`").isNotNull() & finite)
             .select(F.col(f"`{id_col}`").cast("bigint").alias("id"), is_anchor.alias("anchor"), F.struct(
                 F.col(f"`{label_col}`").cast("bigint").alias("label"),
                 F.transform(vector, lambda x: F.floor(x * levels).cast("bigint")).alias("vector")).alias("row")))
    rows, _ = scratch_table(known.groupBy("id").agg(F.min("row").alias("row"), F.bool_or("anchor").alias("anchor"))
                            .select("id", "row.*", "anchor"), "vectors")
    anchors = rows.where("anchor").drop("anchor")
    blocks, rows = -(-anchors.count() // anchors_per_block), rows.drop("anchor")
    near, _ = scratch_table(_search(rows, anchors, positives, True, blocks), "positives")
    wanted = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score")))["score"].alias("positives"))
    # As many blocks as before, so each stays within its size.
    hard = _search(rows, anchors.join(wanted, F.col("id") == F.col("anchor")).drop("anchor"), negatives, False, blocks, percent)
    return (near.select("anchor", (F.col("rank") - 1).alias("nth"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(hard, ["anchor", "nth"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
