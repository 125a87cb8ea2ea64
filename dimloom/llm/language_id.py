"""Language identification by character language models.

Every language has an interpolated Kneser-Ney model of four characters. Spark
counts the strings of all labelled texts and writes every count, sorted by string,
to blocks of files in the shared work folder. Tasks read the blocks that their texts
need and keep the last ones, so models may be larger than memory. A text gets the
language with the least cross-entropy per character. It is rejected if it has no
letter, or fits that language worse than nearly all labelled texts do.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.llm.texts import map_texts, slices
from dimloom.llm.warc import _store
from dimloom.sources.workspace import new_work_folder, scratch_table

ORDER = 4
UNKNOWN = "und"
PIECE = 1 << 18  # characters that are taken apart at once
# A string's count in one language and, for the strings one longer that begin with it,
# their counts' sum and how many differ.
_ENTRY = np.dtype([("key", "<i8"), ("lang", "<i4"), ("n", "<f4"), ("total", "<f4"), ("types", "<f4")])


@functools.cache
def _symbols() -> np.ndarray:
    """A 16-bit symbol per code point: 0 starts a text, 1 is any non-letter,
    letters are themselves in lower case (rare ones beyond 16 bits share symbols)."""
    table = np.ones(0x110000, np.uint16)
    for c in range(0x110000):
        if (ch := chr(c)).isalpha():
            low = ord(ch.lower()[0])
            table[c] = low if low < 0x10000 else 0xE000 | low & 0xFFF
    table[0] = 0
    return table


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Four symbols packed in 64 bits for each character of each text, the offset
    where each text starts, and whether it has a letter. Runs of non-letters
    count as one."""
    start = "\0" * (ORDER - 1)
    clean = [start + (t or "").replace("\0", " ") for t in texts]
    points = np.frombuffer("".join(clean).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) for t in clean])
    symbol = _symbols()[points]
    kept = np.r_[True, (symbol[1:] != 1) | (symbol[:-1] != 1)]
    ends = np.r_[0, np.cumsum(kept)[ends - 1]]
    symbol = symbol[kept].astype(np.uint64)
    code = symbol.copy()
    for back in range(1, ORDER):
        code[back:] |= symbol[:-back] << np.uint64(16 * back)
    inside = symbol != 0
    letters = np.add.reduceat(symbol > 1, ends[:-1]) > 0
    return code[inside], ends - (ORDER - 1) * np.arange(len(ends)), letters


def distinct_grams(texts: list[str | None]) -> tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray]], np.ndarray]:
    """The different ``grams`` of all texts, and for consecutive runs of texts the place
    of each character's among them, where each text starts, and whether it has a letter.
    Only one run's grams are in memory at a time."""
    run = np.cumsum([len(t or "") for t in texts]) // PIECE
    parts, seen = [], []
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(run)) + 1):
        code, offsets, letters = grams([texts[i] for i in part])
        at, distinct = pd.factorize(code)
        parts.append((at.astype(np.int32), offsets, letters))
        seen.append(distinct)
    places, distinct = pd.factorize(np.concatenate(seen))
    places = np.split(places.astype(np.int32), np.cumsum([len(s) for s in seen])[:-1])
    return [(place[at], offsets, letters) for place, (at, offsets, letters) in zip(places, parts)], distinct


def _lowest(code: np.ndarray, n: int) -> np.ndarray:
    return code & np.uint64((1 << 16 * n) - 1)


def _key(code: np.ndarray, n: int) -> np.ndarray:
    """Distinct for all strings of up to four symbols, and sorted by first symbol.
    Only a string of text starts alone is all zeros; no symbol is 2 to 5."""
    key = code << np.uint64(16 * (ORDER - n)) if n else np.zeros_like(code)
    return np.where(key == 0, np.uint64(n + 2), key).view(np.int64)


def _key_column(code: Column, n: int) -> Column:
    """``_key`` in Spark."""
    key = F.shiftleft(code, 16 * (ORDER - n)) if n else F.lit(0).cast("bigint")
    return F.when(key == 0, F.lit(n + 2).cast("bigint")).otherwise(key)


class Models:
    """Kneser-Ney models of several languages over sorted blocks of counts."""

    def __init__(self, languages: list[str], discounts: np.ndarray, symbols: int, folder: str,
                 blocks: Sequence[tuple[int, str, int, int]]):
        """``discounts``: a row per string length, a column per language. ``blocks``:
        first key, file, offset and bytes of each."""
        self.languages, self.discounts, self.size = languages, discounts, symbols + 1
        self.folder, self.blocks = folder, sorted(blocks)
        self.firsts = np.array([b[0] for b in self.blocks], np.int64)

    @functools.cached_property
    def _block(self):
        """Reads a block. The last ones are kept, 120 MB at most by default (10,000 entries
        each), and go with the models, so they take no memory from later work."""
        fs, root = _store(self.folder)

        @functools.lru_cache(maxsize=500)
        def read(file: str, offset: int, size: int) -> np.ndarray:
            with fs.open_input_file(f"{root}/{file}") as f:
                return np.frombuffer(f.read_at(size, offset), _ENTRY)
        return read

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_block"}

    def _find(self, keys: np.ndarray, *fields: str) -> list[np.ndarray]:
        """Per field a row for each key, a column per language; 0 if absent."""
        wanted, at = np.unique(keys, return_inverse=True)
        found = [np.zeros((len(wanted), len(self.languages)), np.float32) for _ in fields]
        # A key's languages may go on in the next block.
        low = np.searchsorted(wanted, self.firsts)
        high = np.r_[np.searchsorted(wanted, self.firsts[1:], "right"), len(wanted)]
        for i in np.flatnonzero(high > low):
            entries, part = self._block(*self.blocks[i][1:]), wanted[low[i]:high[i]]
            row = np.minimum(np.searchsorted(part, entries["key"]), len(part) - 1)
            hit = part[row] == entries["key"]
            for values, field in zip(found, fields):
                values[low[i] + row[hit], entries["lang"][hit]] = entries[field][hit]
        return [values[at] for values in found]

    def surprise(self, code: np.ndarray) -> np.ndarray:
        """Negative log probability of each string's last character, per language."""
        p = np.float32(1 / self.size)
        for n in range(1, ORDER + 1):
            low, discount = _lowest(code, n), self.discounts[n - 1]
            count, = self._find(_key(low, n), "n")
            total, types = self._find(_key(low >> np.uint64(16), n - 1), "total", "types")
            p = np.where(total > 0, (np.maximum(count - discount, 0) + discount * types * p) / np.maximum(total, 1), p)
        return -np.log(p)

    def __call__(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Best language, its confidence and its cross-entropy per character."""
        parts, distinct = distinct_grams(texts)
        costs, means = self.surprise(distinct), []
        for at, offsets, _ in parts:
            mean, some = np.full((len(offsets) - 1, len(self.languages)), np.inf), np.flatnonzero(np.diff(offsets))
            for column in range(len(self.languages) if len(some) else 0):
                each = costs[:, column][at]
                mean[some, column] = np.add.reduceat(each, offsets[some], dtype=np.float64) / np.diff(offsets)[some]
            means.append(mean)
        mean, letters = np.concatenate(means), np.concatenate([letters for _, _, letters in parts])
        best = mean.argmin(axis=1)
        least = np.where(letters, mean.min(axis=1), 0)
        with np.errstate(invalid="ignore"):
            sure = np.where(letters, 1 / np.exp(-10 * (mean - mean.min(axis=1)[:, None])).sum(axis=1), 0)
        return [self.languages[b] if x else UNKNOWN for b, x in zip(best, letters)], sure, least


def count_strings(labelled: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``(lang, code, n)`` over all texts, summed within each task first."""
    def run(batches):
        totals: dict[str, pd.Series] = {}
        for batch in batches:
            for part in slices(batch, 1):
                texts, langs = part.column(1).to_pylist(), part.column(0).to_pylist()
                for lang in set(langs):
                    parts, distinct = distinct_grams([t for t, l in zip(texts, langs) if l == lang])
                    found = pd.Series(sum(np.bincount(at, minlength=len(distinct)) for at, _, _ in parts), distinct)
                    totals[lang] = totals[lang].add(found, fill_value=0) if lang in totals else found
        for lang, n in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.array(n.index.to_numpy().view(np.int64)),
                 pa.array(n.to_numpy().astype(np.int64))], names=["lang", "code", "n"])
    return (labelled.select(F.col(lang_col), F.col(text_col).cast("string"))
            .mapInArrow(run, "lang string, code bigint, n bigint")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")))


def _all_lengths(counts: DataFrame) -> DataFrame:
    """``(key, size, lang, n, total, types)`` of all strings of up to four symbols."""
    parts, none, code = [], F.lit(0).cast("bigint"), F.col("code")
    for size in range(ORDER, 0, -1):
        parts.append(counts.select(_key_column(code, size).alias("key"), F.lit(size).alias("size"), "lang", "n",
                                   none.alias("total"), none.alias("types")))
        contexts = (counts.groupBy("lang", F.shiftrightunsigned(code, 16).alias("code"))
                    .agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("types")))
        parts.append(contexts.select(_key_column(code, size - 1).alias("key"), F.lit(size - 1).alias("size"), "lang",
                                     none.alias("n"), "total", "types"))
        # Shorter strings count the different characters seen before them.
        counts = (counts.groupBy("lang", code.bitwiseAND(F.lit((1 << 16 * (size - 1)) - 1)).alias("code"))
                  .agg(F.count(F.lit(1)).alias("n")))
    return (functools.reduce(DataFrame.unionByName, parts).groupBy("key", "size", "lang")
            .agg(*[F.sum(c).alias(c) for c in ("n", "total", "types")]))


def _write_blocks(entries: DataFrame, folder: str) -> list[tuple[int, str, int, int]]:
    """Write entries sorted by key, a block per Arrow batch; returns where each lies."""
    def run(batches):
        fs, root = _store(folder)
        name, offset, found = f"strings-{uuid.uuid4().hex}", 0, []
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                if len(batch):
                    block = np.empty(len(batch), _ENTRY)
                    for field in _ENTRY.names:
                        block[field] = batch.column(field).to_numpy(zero_copy_only=False)
                    out.write(block.tobytes())
                    found.append((int(block["key"][0]), name, offset, block.nbytes))
                    offset += block.nbytes
        yield pa.RecordBatch.from_pylist([dict(zip(("first", "file", "offset", "size"), f)) for f in found], pa.schema(
            [("first", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("size", pa.int64())]))
    written = (entries.repartitionByRange("key").sortWithinPartitions("key")
               .mapInArrow(run, "first bigint, file string, offset bigint, size bigint"))
    return [tuple(r) for r in written.collect()]  # one row per block


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Models | None:
    """Models from every row with a text and a language; None if there is none."""
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts, _ = scratch_table(count_strings(known, text_col, lang_col), "language-counts")
    entries, _ = scratch_table(_all_lengths(counts), "language-strings")
    rare = (entries.where("n > 0").groupBy("lang", "size")
            .agg(F.count_if(F.col("n") == 1).alias("ones"), F.count_if(F.col("n") == 2).alias("twos")).collect())
    if not rare:
        return None
    languages = sorted({r["lang"] for r in rare})
    discounts = np.full((ORDER, len(languages)), 0.5, np.float32)
    for r in rare:
        if r["ones"] and r["twos"]:
            discounts[r["size"] - 1, languages.index(r["lang"])] = r["ones"] / (r["ones"] + 2 * r["twos"])
    symbols = entries.where("size = 1 and n > 0").select("key").distinct().count()
    column = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
    folder = new_work_folder(labelled.sparkSession, "language-models")
    return Models(languages, discounts, symbols, folder, _write_blocks(entries.withColumn("lang", column), folder))


def identify(docs: DataFrame, training, text_col: str = "text", lang_col: str = "lang", quantile: float = 0.999,
             slack: float = 0.5, keep=None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (confidence, 0 to 1) and ``rejected``.

    ``training`` is a condition on the rows to learn from. A text without a letter,
    or missing, is ``und`` with score 0 and rejected. Others are rejected if their
    cross-entropy exceeds by more than ``slack`` what the ``quantile`` of training
    texts of that language reach. With no labelled text everything is ``und``.
    """
    models = docs.sparkSession.sparkContext.broadcast(train(docs.where(training), text_col, lang_col))

    def make(limits=None):
        found = models.value

        def run(texts):
            if not found:
                return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
            best, sure, surprise = found(texts.to_pylist())
            if limits is None:
                return best, sure, surprise
            return best, sure, [b == UNKNOWN or x > limits.get(b, np.inf) for b, x in zip(best, surprise.tolist())]
        return run

    def fields(last: str, kind: T.DataType) -> list[T.StructField]:
        return [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField(last, kind)]

    limits = {}
    if models.value:
        known = docs.where(training).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
        usual = (map_texts(known, "text", fields("surprise", T.DoubleType()), make, ["lang"]).where("lang = lang_pred")
                 .groupBy("lang").agg(F.percentile_approx("surprise", quantile, 10000)))
        limits = {lang: most + slack for lang, most in usual.collect()}  # a row per language
    return map_texts(docs, text_col, fields("rejected", T.BooleanType()), lambda: make(limits), keep)
