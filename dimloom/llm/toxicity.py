"""Toxicity scores from confirmed toxic examples and unlabelled text.

Few texts are confirmed toxic and hardly any confirmed clean, so the classifier
learns from positives and unlabelled text with a non-negative risk estimator: the
risk on clean text is that on unlabelled text less the toxic share's part, with the
share of toxic text (the class prior) given, and never counts below zero.

The classifier weighs which telling words and word beginnings a text contains: all
that are clearly more frequent in toxic texts than in the whole corpus, in which
Spark counts them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.llm.boosting import sample_labels
from dimloom.llm.texts import RunHasher, map_texts, slices, utf8_parts, words_of
from dimloom.sources.workspace import scratch_table


# First two UTF-8 bytes of letters that are written without spaces between words:
# Thai and Lao, Burmese, Khmer, Japanese and Chinese, rare Chinese characters.
UNSPACED = [(0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE9BF), (0xF0A0, 0xF0B3)]
_WIDTH = np.array([1 + (b >= 0xC0) + (b >= 0xE0) + (b >= 0xF0) for b in range(256)])  # bytes of a letter, by its first


def word_hashes(texts: pa.Array, hasher: RunHasher) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of every word, and of its first four, five and six letters,
    which stand for its inflections and compounds. In scripts without spaces, also
    of every two and three letters in a row."""
    text, start, stop, low = words_of(*utf8_parts(texts))
    if not len(start):
        return text, np.zeros(0, np.uint64)
    found, at = [(text, start, stop)], start
    for n in range(1, 7):
        at = np.minimum(at + _WIDTH[low.take(at, mode="clip")], stop)
        if n > 3:
            found.append((text, start, at))
    wide = np.flatnonzero(low >= 0xE0)
    lead = low[wide].astype(np.int64) << 8 | low[wide + 1]
    at = wide = wide[np.any([(lead >= a) & (lead <= b) for a, b in UNSPACED], axis=0)]
    word = np.searchsorted(start, wide, "right") - 1
    for n in range(1, 4):
        at = at + _WIDTH[low.take(at, mode="clip")] if len(at) else at
        if n > 1:
            inside = at <= stop[word]
            found.append((text[word][inside], wide[inside], at[inside]))
    text, start, stop = map(np.concatenate, zip(*found))
    return text, hasher(low, start, stop)


class Presence:
    """Which texts contain which words, as index pairs. Texts with the same words can
    stand as one, with their number in ``counts``."""

    def __init__(self, found: pa.ChunkedArray, words: int, counts: np.ndarray | None = None):
        lists = found.combine_chunks()
        self.texts, self.words = len(lists), words
        self.share = np.full(self.texts, 1 / self.texts) if counts is None else counts / counts.sum()
        self.text, self.word = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy()

    def per_text(self, weights: np.ndarray) -> np.ndarray:
        """Each text's sum over its words."""
        return np.bincount(self.text, weights[self.word], self.texts)

    def per_word(self, weights: np.ndarray) -> np.ndarray:
        """Each word's sum over its texts."""
        return np.bincount(self.word, weights[self.text], self.words)


class WordModel:
    """Linear classifier over the presence of chosen words and stems (by hash)."""

    def __init__(self, words: np.ndarray):
        self.words = np.sort(words)
        self.weights, self.bias = np.zeros(len(words)), -4.0

    def fit(self, toxic: "Presence", unlabelled: list["Presence"], share: np.ndarray, prior: float, steps: int = 500,
            rate: float = 0.1, ridge: float = 1e-4) -> "WordModel":
        """Minimise the non-negative risk with sigmoid loss by Adam. Each step takes the next
        part of the unlabelled texts, and the weights are the mean of the last fifth of the steps.

        ``share`` is the part of all texts that contains each word. The penalty on
        a weight falls with the word's share once under a hundredth of toxic texts have
        it, as does what they can add to the slope; else rare words would count nothing.
        """
        moment, spread = np.zeros(len(self.words) + 1), np.zeros(len(self.words) + 1)
        common = toxic.per_word(toxic.share)
        theta = np.r_[np.clip(np.log((common + 1e-9) / (share + 1e-9)), 0, 4), -2.0]
        mean = np.zeros_like(theta)
        for step in range(1, steps + 1):
            part = unlabelled[step % len(unlabelled)]
            # Sigmoid loss: s(-z) for a toxic text, s(z) for a clean one.
            p, u = (1 / (1 + np.exp(-np.clip(x.per_text(theta[:-1]) + theta[-1], -30, 30))) for x in (toxic, part))
            on_toxic, on_all = toxic.share * p * (1 - p), part.share * u * (1 - u)
            pull = np.r_[toxic.per_word(on_toxic), on_toxic.sum()]
            clean = np.r_[part.per_word(on_all), on_all.sum()] - prior * pull
            # Below zero the clean part overfits, so the step goes back up.
            slope = clean - prior * pull if part.share @ u >= prior * (toxic.share @ p) else -clean
            slope += ridge * np.r_[theta[:-1] * np.minimum(1, 100 * common), 0]
            moment, spread = 0.9 * moment + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
            theta -= rate * moment / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
            mean += theta * (step > steps - steps // 5) / (steps // 5)
        self.weights, self.bias = mean[:-1], mean[-1]
        return self

    def present(self, texts: pa.Array, hasher: RunHasher) -> tuple[np.ndarray, np.ndarray]:
        """``(text, word)`` index pairs, each once, of the chosen words in the texts."""
        text, h = word_hashes(texts, hasher)
        at = np.minimum(np.searchsorted(self.words, h), len(self.words) - 1)
        hit = self.words[at] == h
        return np.divmod(np.unique(text[hit] * len(self.words) + at[hit]), len(self.words))

    def predict(self, texts: pa.Array, hasher: RunHasher) -> np.ndarray:
        """The toxicity of each text, 0 to 1."""
        z = np.full(len(texts), self.bias)
        if len(self.words):
            text, word = self.present(texts, hasher)
            z += np.bincount(text, self.weights[word], len(texts))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _distinct_words():
    hasher = RunHasher()

    def run(texts):
        text, h = word_hashes(texts, hasher)
        order = np.lexsort((h, text))
        text, h = text[order], h[order]
        new = np.r_[True, (text[1:] != text[:-1]) | (h[1:] != h[:-1])][:len(h)]
        ends = np.cumsum(np.bincount(text[new], minlength=len(texts)))
        return [pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(h[new].view(np.int64)))]
    return run


def count_texts(docs: DataFrame, text_col: str, words: np.ndarray) -> np.ndarray:
    """In how many of all texts each of the sorted words occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(WordModel(words))

    def run(batches):
        listed, hasher, n = shared.value, RunHasher(), np.zeros(len(words), np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                n += np.bincount(listed.present(part.column(0), hasher)[1], minlength=len(n))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], names=["word", "n"])
    found = (docs.select(F.col(text_col).cast("string")).mapInArrow(run, "word bigint, n bigint")
             .groupBy("word").agg(F.sum("n").alias("n")).toArrow())
    n = np.zeros(len(words))
    n[found["word"].to_numpy()] = found["n"].to_numpy()
    return n


def _words_present(docs: DataFrame, text_col: str, model: WordModel, keep: list[str]) -> DataFrame:
    """``words``, the sorted places in the model of the words each text contains."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        listed, hasher = shared.value, RunHasher()

        def run(texts):
            text, at = listed.present(texts, hasher)
            ends = np.cumsum(np.bincount(text, minlength=len(texts)))
            return [pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(at))]
        return run
    return map_texts(docs, text_col, [T.StructField("words", T.ArrayType(T.LongType()))], make, keep)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_rows: int = 10_000, part_rows: int = 10_000, parts: int = 25) -> WordModel:
    """A model from confirmed toxic documents and all documents as unlabelled text.

    At most ``max_rows`` of the toxic ones serve, chosen by a hash of the id. The model's
    words are all those in excess among them. The class prior is the toxic share among
    labelled documents; labels serve for nothing else.

    All documents are dealt by a hash into parts of about ``part_rows``, in which those with
    the same telling words are counted together. ``parts`` of them make a shard. Every shard
    fits the weights to the toxic documents and its own texts, part after part, and the
    model takes their mean.
    """
    known = labels.where(F.col(label_col).isNotNull())
    prior = known.agg(F.avg((F.col(label_col) == 1).cast("double"))).first()[0] or 0.0
    chosen = sample_labels(known.where(F.col(label_col) == 1), id_col, label_col, max_rows).select(id_col)
    toxic, _ = scratch_table(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)  # bounded by max_rows
                             .select(F.col(text_col).alias("text")), "toxicity-sample")
    size = toxic.count()
    if not size:
        return WordModel(np.zeros(0, np.uint64))
    words = map_texts(toxic, "text", [T.StructField("words", T.ArrayType(T.LongType()))], _distinct_words, [])
    often = words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("t")).where("t >= 3").toArrow()
    word, t = often["word"].to_numpy().view(np.uint64), often["t"].to_numpy() / size
    order = np.argsort(word)
    word, t = word[order], t[order]
    if not len(word):
        return WordModel(word)
    # Words in excess among toxic texts, by standard errors.
    total = docs.count()
    u = (count_texts(docs, text_col, word) + 1) / (total + 1)
    telling = (t - u) / np.sqrt(u * (1 - u) / size + 1e-9) > 4
    model, share, prior = WordModel(word[telling]), u[telling], float(np.clip(prior, 1e-3, 0.9))
    if not len(model.words):
        return model
    known_toxic = _words_present(toxic, "text", model, []).toArrow()["words"]

    def fit(shard: pa.Table) -> pa.Table:
        n, part = len(model.words), shard["part"].to_numpy()
        own = [shard.filter(pa.array(part == p)) for p in np.unique(part)]
        fitted = WordModel(model.words).fit(Presence(known_toxic, n), [Presence(t["words"], n, t["n"].to_numpy()) for t in own], share, prior)
        return pa.table({"word": np.arange(n + 1), "weight": np.r_[fitted.weights, fitted.bias]})

    part = F.pmod(F.xxhash64(id_col, F.octet_length(text_col)), F.lit(-(-total // part_rows)))
    shard = F.pmod("part", F.lit(-(-total // (part_rows * parts)))).alias("shard")
    alike = (_words_present(docs.select(F.col(text_col).alias("text"), part.alias("part")), "text", model, ["part"])
             .groupBy("part", "words").agg(F.count(F.lit(1)).alias("n")).select("*", shard))
    weights = (alike.groupBy("shard").applyInArrow(fit, "word bigint, weight double")
               .groupBy("word").agg(F.avg("weight").alias("weight")).toArrow().sort_by("word")["weight"].to_numpy())
    model.weights, model.bias = weights[:-1], weights[-1]
    return model


def score_toxicity(docs: DataFrame, model: WordModel, text_col: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``score``, from the whole text alone. Missing and empty texts
    score as texts without any telling word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        found, hasher = shared.value, RunHasher()
        return lambda texts: [found.predict(texts, hasher)]
    return map_texts(docs, text_col, [T.StructField("score", T.DoubleType())], make, keep)
