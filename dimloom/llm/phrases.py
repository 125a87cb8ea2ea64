"""Mining collocations: phrases of a few words that belong together.

1. Tasks turn the texts into shards: the words of one language by number, pieces of text set
   apart. Spark sums how often each word occurs; a phrase can't be more frequent than its
   rarest word, so rare words only separate from here on.
2. Each shard becomes an FM-index: for every suffix, in the order of its first four words,
   the word before it. Suffixes that begin with the same phrase are an interval, which
   extends to the left by the words before it and to the right by those that follow.
3. Intervals of two words are counted in each shard and summed over all. Only pairs that
   are frequent overall go back to the shards that hold them, where they extend to phrases of
   three and four words. Those counts are summed in turn.

So every count covers all texts, and no table of phrases has to fit in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.texts import slices
from dimloom.sources.workspace import remove_scratch_table, scratch_table

LONGEST = 4  # words of a phrase
SHARD_WORDS = 2_000_000
UNKNOWN = "und"

# 2: ends a piece of text; 1: between words; 0: part of a word.
_KIND = np.array([2 if b in b".,;:!?\n\x0b\x0c\r" else b in b" \t" for b in range(256)], np.int8)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def split_words(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of all texts in order, and which of them begin a piece."""
    raw = np.frombuffer("\n".join(t or "" for t in texts).encode(), np.uint8)
    kind = _KIND[raw]
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = kind == 0
    edges = np.flatnonzero(np.diff(inside))  # start and stop of each word in turn
    ends = np.cumsum(kind == 2)[edges[::2]] if len(edges) else np.zeros(0, int)
    runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), max(len(edges) - 1, 0), [
        None, pa.py_buffer((edges if len(edges) else np.zeros(1, int)).astype(np.int64)), pa.py_buffer(_LOWER[raw])])
    return runs.take(pa.array(np.arange(0, len(runs), 2))), np.diff(ends, prepend=-1) > 0


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers byte by byte, all lowest bytes first, which compresses well."""
    return np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


class PhraseIndex:
    """FM-index over a sequence of word numbers in which 0 separates pieces.

    ``before`` holds the word before each suffix, with suffixes sorted by their first
    ``LONGEST`` words, so phrases of up to that many words are intervals of rows.
    """

    def __init__(self, before: np.ndarray):
        self.before = before
        # Rows that begin with a word stand in the order of the rows it precedes.
        self.after = np.argsort(before, kind="stable").astype(np.int32)
        self.first = before[self.after]

    @classmethod
    def of(cls, words: np.ndarray) -> "PhraseIndex":
        """Sorts by one word, then two, then four; the sequence counts as a ring."""
        rank, width = words.astype(np.int64), 1
        while width < LONGEST:
            key = rank * (rank.max(initial=0) + 1) + np.roll(rank, -width)
            order = np.argsort(key)
            rank = np.empty_like(order)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
            width *= 2
        return cls(words[order - 1])

    def singles(self) -> np.ndarray:
        """The interval that each row belongs to; -1 for none."""
        return np.where(self.first > 0, self.first, np.int32(-1))

    def _intervals(self, *marks: np.ndarray) -> np.ndarray:
        new = np.zeros(len(self.first), bool)
        for m in marks:
            new[1:] |= m[1:] != m[:-1]
        return np.where(np.logical_and.reduce([m >= 0 for m in marks]), np.cumsum(new, dtype=np.int32), np.int32(-1))

    def extend_left(self, intervals: np.ndarray) -> np.ndarray:
        """Intervals of all phrases that put one word before those given."""
        return self._intervals(self.singles(), intervals[self.after])

    def extend_right(self, intervals: np.ndarray, size: int) -> np.ndarray:
        """Intervals of all phrases that put one word after those given, of ``size`` words."""
        row = self.after
        for _ in range(size - 1):
            row = self.after[row]
        return self._intervals(intervals, self.singles()[row])

    def phrases(self, intervals: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Words (a row for each interval) and counts."""
        rows = np.flatnonzero(intervals >= 0)
        _, at, n = np.unique(intervals[rows], return_index=True, return_counts=True)
        row, words = rows[at], []
        for _ in range(size):
            words.append(self.first[row])
            row = self.after[row]
        return np.stack(words, axis=1), n


def _shards(docs: DataFrame, text_col: str, lang_col: str, shard_words: int) -> DataFrame:
    """``(shard, lang, words, counts, sequence)``: words by number, from 1."""
    def run(batches):
        held: dict[str, list] = {}
        count = made = 0

        def close():
            nonlocal made
            for lang, parts in held.items():
                coded = pa.concat_arrays([w for w, _ in parts]).dictionary_encode()
                number = coded.indices.to_numpy() + 1
                sequence = np.insert(number, np.flatnonzero(np.concatenate([new for _, new in parts])), 0)
                n = np.bincount(number, minlength=len(coded.dictionary) + 1)[1:]
                shard, made = (TaskContext.get().partitionId() << 32) + made, made + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard]), pa.array([lang]), pa.ListArray.from_arrays([0, len(n)], coded.dictionary.cast(pa.binary()).cast(pa.string())),
                     pa.array([n], pa.list_(pa.int64())), pa.array([pack(sequence)], pa.binary())],
                    names=["shard", "lang", "words", "counts", "sequence"])

        for batch in batches:
            for part in slices(batch, 1):
                langs, texts = part.column(0).to_pylist(), part.column(1).to_pylist()
                for lang in dict.fromkeys(langs):
                    words, new = split_words([t for t, x in zip(texts, langs) if x == lang])
                    if len(words):
                        held.setdefault(lang, []).append((words, new))
                        count += len(words)
                if count >= shard_words:
                    yield from close()
                    held, count = {}, 0
        yield from close()

    lang = F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit(UNKNOWN))
    return docs.select(lang, F.col(f"`{text_col}`").cast("string")).mapInArrow(
        run, "shard bigint, lang string, words array<string>, counts array<bigint>, sequence binary")


def _build(batches):
    """Shards with their frequent words as indexes over those alone."""
    for batch in batches:
        out = []
        for i in range(len(batch)):
            numbers, ids = (np.array(batch[c][i].values.field(f)) for c, f in (("known", 0), ("known", 1)))
            sequence = unpack(batch["sequence"][i].as_py())
            new = np.zeros(sequence.max() + 1, np.int32)
            new[numbers] = np.arange(1, len(numbers) + 1)
            words = new[sequence]
            words = words[np.r_[True, (words[1:] > 0) | (words[:-1] > 0)]]  # one separator is enough
            out.append((ids, pack(PhraseIndex.of(words).before)))
        yield pa.RecordBatch.from_arrays(
            [batch["shard"], pa.array([i for i, _ in out], pa.list_(pa.int64())), pa.array([b for _, b in out], pa.binary())],
            names=["shard", "ids", "before"])


def _pairs(batches):
    """Every two-word phrase of each shard with its count."""
    for batch in batches:
        for i in range(len(batch)):
            index, ids = PhraseIndex(unpack(batch["before"][i].as_py())), batch["ids"][i].values.to_numpy()
            words, n = index.phrases(index.extend_right(index.singles(), 1), 2)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(batch["shard"][i], len(n)), *(pa.array(ids[w - 1]) for w in words.T), pa.array(n)],
                names=["shard", "first", "second", "n"])


def _longer(batches):
    """Phrases of three and four words of which all pairs are among ``pairs``."""
    for batch in batches:
        for i in range(len(batch)):
            index, ids = PhraseIndex(unpack(batch["before"][i].as_py())), batch["ids"][i].values.to_numpy()
            order = np.argsort(ids)
            first, second = (order[np.searchsorted(ids, batch["pairs"][i].values.field(f).to_numpy(), sorter=order)] + 1 for f in (0, 1))
            two = index.extend_right(index.singles(), 1)
            size = len(ids) + 1
            frequent = np.isin(index.first.astype(np.int64) * size + index.first[index.after], first * size + second)
            two[~frequent] = -1
            three = index.extend_right(two, 2)
            three[two[index.after] < 0] = -1
            four = index.extend_left(three)
            four[two < 0] = -1
            for size, found in ((3, three), (4, four)):
                words, n = index.phrases(found, size)
                at = pa.array(np.arange(0, words.size + 1, size, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(at, pa.array(ids[words.ravel() - 1])), pa.array(n)],
                                                 names=["words", "n"])


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30,
                     shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All words and phrases found at least ``least`` times in a language.

    Returns ``(words, phrases, totals)``: ``words(id, lang, word, n)``, ``phrases(words, n)``
    with arrays of one to four word ids, and ``totals(lang, total)``, the number of all words.
    """
    shards, shards_path = scratch_table(_shards(docs, text_col, lang_col, shard_words), "phrase-shards")
    each = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "w"))
    each = each.select("shard", "lang", (F.col("number") + 1).alias("number"), F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    totals, _ = scratch_table(each.groupBy("lang").agg(F.sum("n").alias("total")), "phrase-totals")
    # Common words first: their small ids make what is shuffled later compress well.
    words, _ = scratch_table(each.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
                             .orderBy(F.desc("n")).withColumn("id", F.monotonically_increasing_id()), "phrase-words")
    known = (each.drop("n").join(words.drop("n"), ["lang", "word"]).groupBy("shard")
             .agg(F.collect_list(F.struct("number", "id")).alias("known")))
    index, _ = scratch_table(shards.select("shard", "sequence").join(known, "shard").select("shard", "sequence", "known")
                             .mapInArrow(_build, "shard bigint, ids array<bigint>, before binary"), "phrase-index")
    remove_scratch_table(docs.sparkSession, shards_path)  # the index holds all that is still needed
    pairs = index.mapInArrow(_pairs, "shard bigint, first bigint, second bigint, n bigint")
    # A group has one row for each shard.
    pairs, _ = scratch_table(pairs.withColumn("total", F.sum("n").over(Window.partitionBy("first", "second")))
                             .where(F.col("total") >= least).drop("n"), "phrase-pairs")
    back = pairs.groupBy("shard").agg(F.collect_list(F.struct("first", "second")).alias("pairs"))
    longer = (index.join(back, "shard").select("ids", "before", "pairs").mapInArrow(_longer, "words array<bigint>, n bigint")
              .groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    phrases = (words.select(F.array("id").alias("words"), "n")
               .unionByName(pairs.select(F.array("first", "second").alias("words"), F.col("total").alias("n")).distinct())
               .unionByName(longer))
    phrases, _ = scratch_table(phrases, "phrases")
    return words, phrases, totals


def _wide(column):
    return F.col(column).cast("decimal(38,0)")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, top: int = 2000,
                 inside_percent: int = 80, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Each language's first ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    Words are runs of characters other than spaces and tabs, A-Z lower-cased; phrases don't
    cross punctuation, lines or texts. A phrase found ``a`` times that is cut in two
    parts found ``l`` and ``r`` times scores 2,000,000 * a / (l + r), rounded down; its weakest
    cut counts, the first of equal ones. A phrase goes if one longer phrase that holds it
    is found ``inside_percent`` percent as often or more. Equal scores rank by ``a``, then by the phrase.
    ``n`` is the number of all words of the language.

    Missing and empty texts hold no words, a missing language is ``und``, and repeated rows
    count each time.
    """
    words, phrases, totals = frequent_phrases(docs, text_col, lang_col, least, shard_words)
    size = F.size("words")
    candidates = phrases.where(size > 1)
    part = F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1)))
    # A phrase of two more words has one of one more word inside it, at least as frequent.
    around = candidates.where(size > 2).select(part.alias("words"), "n").groupBy("words").agg(F.max("n").alias("most"))
    alone = (candidates.join(around, "words", "left")
             .where(F.col("most").isNull() | (100 * _wide("most") < inside_percent * _wide("n"))).select("words", F.col("n").alias("a")))
    cuts = alone.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size).alias("right"))
    counted = (cuts.join(phrases.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
               .join(phrases.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
               .withColumn("score", F.expr("(cast(2000000 as decimal(38,0)) * a) div (l + r)")))
    weakest = counted.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spelled = (weakest.select("words", F.posexplode("words").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
               .groupBy("words").agg(F.first("lang").alias("lang"), F.array_join(
                   F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.join(spelled, "words").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(totals), "lang")  # a row for each language
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
