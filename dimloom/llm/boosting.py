"""Document quality by histogram gradient-boosted trees over text statistics.

Trees are grown on binned statistics of a bounded sample of labelled documents
and laid out in arrays, level by level, so that a batch of documents walks all
trees in a few numpy steps a level.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.llm.texts import RunHasher, map_texts, utf8_parts, words_of

BINS = 64
_CLASSES = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789", "space": " \t\r\v\f", "newline": "\n",
    "stop": ".,;:", "mark": "!?", "symbol": "#*$%&<>", "bar": "|", "quote": "\"'()[]{}", "other": "@\\^_`~+=/-",
}
_TABLES = [np.isin(np.arange(256), list(c.encode())) for c in _CLASSES.values()]


def text_features(texts: pa.Array, hasher: RunHasher) -> np.ndarray:
    """Statistics of each text, one row a text: its size, shares of character
    classes, word lengths, and shares of new words and of words said twice in a row."""
    raw, offsets = utf8_parts(texts)
    n, size = len(texts), np.diff(offsets)
    out = np.zeros((n, len(_TABLES) + 5))
    out[:, 0] = np.log1p(size)
    some = np.flatnonzero(size)
    if not len(some):
        return out
    for i, table in enumerate(_TABLES):
        out[some, i + 1] = np.add.reduceat(table[raw], offsets[some], dtype=np.int64) / size[some]
    text, start, stop, low = words_of(raw, offsets)
    h = hasher(low, start, stop)
    words = np.maximum(np.bincount(text, minlength=n), 1)
    tagged = np.sort(text.astype(np.uint64) << np.uint64(40) | h >> np.uint64(24))
    new = np.r_[True, tagged[1:] != tagged[:-1]][:len(tagged)]
    twice = (h[1:] == h[:-1]) & (text[1:] == text[:-1])
    out[:, -4] = np.log1p(words)
    out[:, -3] = np.bincount(text, stop - start, n) / words
    out[:, -2] = np.bincount((tagged >> np.uint64(40)).astype(np.int64)[new], minlength=n) / words
    out[:, -1] = np.bincount(text[1:][twice], minlength=n) / words
    return out


class BoostedTrees:
    """Binary classifier of trees of equal depth, flattened into arrays."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
                 least: int = 10, ridge: float = 1.0):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        self.depth, inner = depth, (1 << depth) - 1
        self.feature = np.zeros((trees, inner), np.int64)
        self.cut = np.full((trees, inner), BINS, np.uint8)  # a node that doesn't split sends all rows left
        self.leaf = np.zeros((trees, 1 << depth))
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = np.log(share / (1 - share))
        codes, score = self._bin(x), np.full(len(y), self.start)
        for t in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, bend = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            for level in range(depth):
                self._split(t, (1 << level) - 1, 1 << level, codes, node, slope, bend, least, ridge)
                at = node + (1 << level) - 1
                node = 2 * node + (codes[np.arange(len(y)), self.feature[t, at]] > self.cut[t, at])
            g, h = (np.bincount(node, v, 1 << depth) for v in (slope, bend))
            self.leaf[t] = rate * g / (h + ridge)
            score += self.leaf[t, node]

    def _split(self, t, base, nodes, codes, node, slope, bend, least, ridge):
        best = np.full(nodes, 1e-6)
        for f in range(codes.shape[1]):
            cell = node * BINS + codes[:, f]
            g, h, n = (np.bincount(cell, v, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
                       for v in (slope, bend, None))
            all_g, all_h, all_n = g[:, -1:], h[:, -1:], n[:, -1:]
            gain = g**2 / (h + ridge) + (all_g - g)**2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain[(n < least) | (all_n - n < least)] = 0
            cut = gain.argmax(axis=1)
            gain = gain[np.arange(nodes), cut]
            better = np.flatnonzero(gain > best)
            best[better] = gain[better]
            self.feature[t, base + better], self.cut[t, base + better] = f, cut[better]

    def _bin(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c) for e, c in zip(self.edges, x.T)], axis=1).astype(np.uint8)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        codes, rows, score = self._bin(x), np.arange(len(x)), np.full(len(x), self.start)
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                at = node + (1 << level) - 1
                node = 2 * node + (codes[rows, feature[at]] > cut[at])
            score += leaf[node]
        return 1 / (1 + np.exp(-score))


def sample_labels(labels: DataFrame, id_col: str, label_col: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` ids with their label, chosen by a hash of the id.
    Missing labels and ids with contradicting ones are left out."""
    return (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col)
            .agg(F.min(label_col).alias("label"), F.max(label_col).alias("_other")).where("label = _other")
            .select(id_col, "label").orderBy(F.xxhash64(id_col), id_col).limit(max_rows))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_rows: int = 20_000) -> BoostedTrees | None:
    """Trees from at most ``max_rows`` labelled documents; None without any."""
    sample = F.broadcast(sample_labels(labels, id_col, label_col, max_rows))  # bounded by max_rows
    field = T.StructField("features", T.ArrayType(T.DoubleType()))
    rows = map_texts(docs.select(id_col, text_col).join(sample, id_col), text_col, [field], _features, ["label"]).toArrow()
    if not len(rows):
        return None
    x = np.array(rows["features"].to_pylist())
    return BoostedTrees(x, rows["label"].to_numpy().astype(float))


def _features():
    hasher = RunHasher()
    return lambda texts: [pa.array(list(text_features(texts, hasher)), pa.list_(pa.float64()))]


def score_quality(docs: DataFrame, model: BoostedTrees | None, text_col: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, from the whole
    text alone. A missing text counts as empty. Without a model all score 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        trees, hasher = shared.value, RunHasher()
        return lambda texts: [trees.predict(text_features(texts, hasher)) if trees else np.full(len(texts), 0.5)]
    return map_texts(docs, text_col, [T.StructField("score", T.DoubleType())], make, keep)
