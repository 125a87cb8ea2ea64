"""Removing passages that already stand earlier in a corpus, with suffix arrays.

A byte is removed if a string of ``length`` bytes that covers it also starts
earlier: in a document of smaller id, or earlier in the same one.

1. Anchors. Among the hashes of the 32-byte grams inside each ``length``-byte
   window the least is the window's anchor, so equal windows have equal anchors
   at equal places. Consecutive windows mostly share theirs, which leaves some
   three anchors per hundred bytes. Only these hashes are shuffled, not text.
2. An anchor found once belongs to no repeated window. Where anchor and
   surrounding text (all windows on the anchor) repeat, everything but the first
   copy goes, without another look at the text.
3. Where an anchor occurs within differing surroundings (the edges of repeated
   passages, and edits in copies), those texts are sent to the anchor's shard.
   Shards build suffix arrays by Larsson-Sadakane refinement, take common prefixes
   by Kasai's rule, and so find equal windows. An anchor with more text than one
   array holds spans several; each new array's windows are then looked up in the
   sorted windows of the earlier ones by binary search.
4. A phrase can stand in any number of different texts. Beyond ``crowd`` of them
   its windows are compared by hash instead, spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.llm.texts import RunHasher, slices, unused, utf8_parts
from dimloom.sources.workspace import scratch_table

GRAM = 32
ARRAY_BYTES = 1 << 18  # small enough for a processor cache
_PIECE = 1 << 21
_SALTS = 32
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _words(raw: np.ndarray, n: int) -> np.ndarray:
    """The eight bytes from each of the first ``n`` places as one number."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    return np.ndarray(n, "<u8", padded.tobytes(), 0, (1,)).astype(np.uint64)


class AnchorFinder:
    """Finds the anchors of texts laid end to end."""

    def __init__(self, length: int):
        self.length, self.hashes = length, RunHasher()

    def __call__(self, raw: np.ndarray, offsets: np.ndarray):
        """``(text, start, size, anchor hash, surroundings hash)`` per run of
        windows on one anchor; ``start`` and ``size`` give the bytes they cover."""
        n, width = len(raw), self.length - GRAM + 1
        if n < self.length:
            return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
        word, m = _words(raw, n), n - GRAM + 1
        h = word[:m] * _M1
        for at in range(8, GRAM, 8):
            h ^= h >> np.uint64(29)
            h *= _M2
            h += word[at:at + m]
        h ^= h >> np.uint64(32)
        h *= _M1
        # The place in the low bits makes the minimum name its gram (the first of equals).
        least = (h & np.uint64(0xFFFFFFFFFF000000)) | np.arange(m, dtype=np.uint64)
        span = 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[:span - width], least[width - span:])
        gram = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(gram)]
        start = np.flatnonzero(np.arange(len(gram)) + self.length <= offsets[text + 1])
        if not len(start):
            return self(raw[:0], offsets)
        gram, text = gram[start], text[start]
        first = np.flatnonzero(np.r_[True, (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])])
        a, b = start[first], start[np.r_[first[1:] - 1, len(start) - 1]] + self.length
        around = self.hashes(raw, a, b)
        # Where the anchor stands within the run matters: equal runs align only there.
        around ^= (b - a).astype(np.uint64) << np.uint64(32) ^ (gram[first] - a).astype(np.uint64)
        return text[first], a - offsets[text[first]], b - a, h[gram[first]], around


def _known_copies(key, start, anchor, around) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors of a batch repeat an earlier one of it, surroundings and all, and
    the anchors to group by. A known copy needs no comparison, so it gets a hash
    of its place instead: however common a passage is, a batch sends it once."""
    order = np.lexsort((start, key, around, anchor))
    copy = np.zeros(len(order), bool)
    copy[order[1:]] = (anchor[order[1:]] == anchor[order[:-1]]) & (around[order[1:]] == around[order[:-1]])
    place = (key.view(np.uint64) * _M1 + start.view(np.uint64)) * _M2
    return copy, np.where(copy, place, anchor)


def _anchors(docs: DataFrame, length: int) -> DataFrame:
    """One row per anchor of ``docs(key, text)``; ``copy`` marks the known copies."""
    def run(batches):
        find = AnchorFinder(length)
        for batch in batches:
            found = []
            for part in slices(batch, 1, 1 << 18):
                keys = part.column(0).to_numpy()
                raw, offsets = utf8_parts(part.column(1))
                # Very long texts go in pieces that overlap by a window less a byte.
                step = max(_PIECE, int(offsets[-1]) if len(keys) > 1 else 0)
                for at in range(0, max(1, len(raw) - length + 1), step):
                    piece = raw[at:at + step + length - 1]
                    text, start, size, h, c = find(piece, offsets if len(keys) > 1 else np.array([0, len(piece)]))
                    found.append((keys[text], start + at, size, h, c))
            if not found:
                continue
            key, start, size, anchor, around = map(np.concatenate, zip(*found))
            copy, anchor = _known_copies(key, start, anchor, around)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (key, start.astype(np.int64), size.astype(np.int32), anchor.view(np.int64),
                                       around.view(np.int64), copy)],
                names=["key", "start", "size", "anchor", "around", "copy"])
    return docs.mapInArrow(run, "key bigint, start bigint, size int, anchor bigint, around bigint, copy boolean")


def suffix_array(raw: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by Larsson-Sadakane refinement.

    Suffixes are sorted by their first four bytes, then by the ranks of what
    follows, which doubles the length compared each time. Places already in
    order are left alone. ``raw`` may hold up to two million bytes.
    """
    n = len(raw)
    low = np.uint64(21)
    place = np.arange(n, dtype=np.uint64)
    padded = np.concatenate([raw.astype(np.uint64) + np.uint64(1), np.zeros(4, np.uint64)])
    key = np.zeros(n, np.uint64)
    for i in range(4):
        key = key << np.uint64(9) | padded[i:i + n]
    ranked = np.sort(key << low | place)
    order = (ranked & np.uint64((1 << 21) - 1)).astype(np.int64)
    key = ranked >> low
    rank = np.zeros(n + 1, np.int64)  # 0: past the end
    head = np.r_[True, key[1:] != key[:-1]]
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0)) + 1
    done, depth = head & np.r_[head[1:], True], 4
    active = np.flatnonzero(~done)  # slots of the array not yet in final order
    while len(active):
        at = order[active]
        group = rank[at]
        after = rank[np.minimum(at + depth, n)]
        ranked = np.sort(group.astype(np.uint64) << np.uint64(42) | after.astype(np.uint64) << low | at.astype(np.uint64))
        at = (ranked & np.uint64((1 << 21) - 1)).astype(np.int64)
        order[active] = at
        pair = ranked >> low
        head = np.r_[True, pair[1:] != pair[:-1]]
        rank[at] = active[np.maximum.accumulate(np.where(head, np.arange(len(at)), 0))] + 1
        active = active[~(head & np.r_[head[1:], True])]
        depth *= 2
    return order


def common_prefixes(raw: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each slot of a suffix array, the bytes shared with the slot before.

    By Kasai's rule the prefix shared by a suffix and its neighbour is one
    shorter than that of the suffix a byte earlier, if the bytes before both
    are equal. So only the others are compared, all at once, eight bytes a step.
    """
    n = len(order)
    before = np.full(n, n, np.int64)
    before[order[1:]] = order[:-1]
    place = np.arange(n)
    here, there = np.r_[np.int64(256), raw[:-1]], np.r_[np.int64(257), raw][np.minimum(before, n)]
    own = (before == n) | (before == 0) | (here != there)
    shared = np.zeros(n, np.int64)
    word = np.concatenate([_words(raw, n), np.zeros(1, np.uint64)])
    left = np.flatnonzero(own & (before < n))
    while len(left):
        a, b = left + shared[left], before[left] + shared[left]
        x = word[np.minimum(a, n)] ^ word[np.minimum(b, n)]
        same = np.where(x == 0, 8, np.bitwise_count((x & (~x + np.uint64(1))) - np.uint64(1)) // 8).astype(np.int64)
        shared[left] += np.minimum(same, n - np.maximum(a, b))
        left = left[(same == 8) & (np.maximum(a, b) + 8 < n)]
    last = np.maximum.accumulate(np.where(own, place, 0))
    return np.maximum(shared[last] - (place - last), 0)[order]


class WindowIndex:
    """Finds which windows of texts stand earlier, array after array."""

    def __init__(self, length: int):
        self.length, self.earlier = length, []

    def repeats(self, texts: list[bytes], open_from: int, continued: int) -> np.ndarray:
        """Whether each window (of all texts in turn) has an equal one earlier.

        The first ``continued`` texts go on with the last anchor of the previous
        call, so they are also looked up there; the texts from ``open_from`` on
        may be continued by the next.
        """
        length = self.length
        raw = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)  # never a byte of UTF-8
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = np.r_[0, ends[:-1] + 1]
        counts = ends - starts - length + 1
        windows = np.repeat(starts - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
        is_window = np.zeros(len(raw), bool)
        is_window[windows] = True
        order = suffix_array(raw)
        head = common_prefixes(raw, order) < length
        klass, order = np.cumsum(head)[is_window[order]], order[is_window[order]]
        head = np.flatnonzero(np.r_[True, klass[1:] != klass[:-1]])
        first = np.minimum.reduceat(order, head)
        found = np.ones(len(raw), bool)
        found[first] = False
        if not continued:
            self.earlier = []
        view = np.lib.stride_tricks.sliding_window_view(raw, length)
        as_text = lambda at: np.ascontiguousarray(view[at]).view(f"S{length}").ravel()
        if self.earlier:
            upto = ends[continued - 1]
            mine = first < upto
            strings = as_text(order[head][mine])
            old = np.zeros(len(strings), bool)
            for run in self.earlier:
                slot = np.minimum(np.searchsorted(run, strings), len(run) - 1)
                old |= run[slot] == strings
            found[first[mine][old]] = True
        if open_from < len(texts):
            if open_from or not continued:
                self.earlier = []
            self.earlier.append(as_text(order[head][first >= starts[open_from]]))
        return found[windows]


def _compare(length: int, array_bytes: int):
    """Arrow function from texts sorted by anchor and order to removed spans."""
    def run(batches):
        index, texts, rows, last, before = WindowIndex(length), [], [], None, None

        def flush(goes_on):
            anchors = [r[0] for r in rows]
            continued = next((i for i, a in enumerate(anchors) if a != before), len(rows)) if before is not None else 0
            open_from = next((i for i, a in enumerate(anchors) if a == anchors[-1]), 0) if goes_on else len(rows)
            gone = index.repeats(texts, open_from, continued)
            at, out = 0, []
            for (_, key, start), text in zip(rows, texts):
                hits = np.flatnonzero(gone[at:(at := at + len(text) - length + 1)])
                if len(hits):
                    out.append((key, start + int(hits[0]), start + int(hits[-1]) + length))
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else ([], [], []))],
                                              names=["key", "start", "stop"])

        held = 0
        for batch in batches:
            for anchor, key, start, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if held >= array_bytes:
                    yield flush(anchor == last)
                    before = last if anchor == last else None
                    texts, rows, held = [], [], 0
                texts.append(text)
                rows.append((anchor, key, start))
                held, last = held + len(text) + 1, anchor
        if rows:
            yield flush(False)
    return run


def _surroundings(batches):
    """Cuts the bytes around the listed anchors out of each text."""
    for batch in batches:
        out = ([], [], [], [], [])
        for key, text, marks in zip(*(batch.column(i) for i in range(3))):
            raw = text.as_py().encode()
            for m in marks.as_py():
                for column, value in zip(out, (m["anchor"], key.as_py(), m["start"],
                                               raw[m["start"]:m["start"] + m["size"]], m["crowded"])):
                    column.append(value)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in out[:3]), pa.array(out[3], pa.binary()), pa.array(out[4], pa.bool_())],
            names=["anchor", "key", "start", "around", "crowded"])


def _crowded_spans(around: DataFrame, length: int) -> DataFrame:
    """Spans of windows that stand earlier, for anchors of any number of texts.

    Equal windows have equal hashes; the first of them is found by an aggregate that
    combines before its shuffle, and looked up under salted keys.
    """
    def run(batches):
        hashes = RunHasher()
        for batch in batches:
            anchor, key, start = (batch.column(i).to_numpy() for i in range(3))
            texts = batch.column(3).to_pylist()
            size = np.array([len(t) for t in texts], np.int64)
            counts = size - length + 1
            row = np.repeat(np.arange(len(texts)), counts)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            at = (np.cumsum(size) - size)[row] + nth
            window = hashes(np.frombuffer(b"".join(texts), np.uint8), at, at + length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (anchor[row], window.view(np.int64), key[row], start[row] + nth)],
                names=["anchor", "window", "key", "start"])

    windows = around.mapInArrow(run, "anchor bigint, window bigint, key bigint, start bigint")
    first = (windows.groupBy("anchor", "window")
             .agg(F.min(F.struct("key", "start")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))))
    return (windows.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(_SALTS)).cast("int"))
            .join(first, ["anchor", "window", "salt"])
            .where(F.struct("key", "start") != F.col("first"))
            .select("key", "start", (F.col("start") + length).alias("stop")))


def repeated_spans(texts: DataFrame, length: int = 100, array_bytes: int = ARRAY_BYTES, crowd: int = 50_000) -> DataFrame:
    """``(key, spans)``: byte runs (start, stop) to remove from each text of
    ``texts(key, text)`` that has any. They may overlap.

    ``key`` is a unique BIGINT; the smaller key is the earlier text. Anchors found
    more than ``crowd`` times are compared by hash, with the same result: a task
    holds some 4 kB of sorted windows for each place of the anchor that it compares.
    """
    same = Window.partitionBy("anchor", "around").orderBy("key", "start")
    all_of = Window.partitionBy("anchor")
    marks = (_anchors(texts, length).repartition("anchor")
             .withColumn("nth", F.row_number().over(same))
             .withColumn("mixed", F.min("around").over(all_of) != F.max("around").over(all_of))
             .withColumn("crowded", F.count(F.lit(1)).over(all_of) > crowd)
             .where("copy or nth > 1 or mixed")
             .select("key", "start", "size", "anchor", "crowded", F.expr("copy or nth > 1").alias("copy")))
    marks, _ = scratch_table(marks, "repeats-anchors")
    wanted = (marks.where("not copy").groupBy("key")
              .agg(F.collect_list(F.struct("anchor", "start", "size", "crowded")).alias("marks")))
    around = (texts.join(wanted, "key").select("key", "text", "marks")
              .mapInArrow(_surroundings, "anchor bigint, key bigint, start bigint, around binary, crowded boolean"))
    around, _ = scratch_table(around, "repeats-surroundings")
    compared = (around.where("not crowded").repartition("anchor").sortWithinPartitions("anchor", "key", "start")
                .mapInArrow(_compare(length, array_bytes), "key bigint, start bigint, stop bigint"))
    copies = marks.where("copy").select("key", "start", (F.col("start") + F.col("size")).alias("stop"))
    return copies.unionByName(compared).unionByName(_crowded_spans(around.where("crowded"), length)).groupBy("key").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans"))


def in_order(docs: DataFrame, id_col: str, text_col: str, key: str) -> DataFrame:
    """``docs`` with a unique BIGINT ``key`` that rises with the id.

    Usually the id itself. Where ids are missing or repeat, rows are numbered by
    id, then by a hash of the text; rows without an id come last.
    """
    ids = docs.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
    if ids.where(F.col(id_col).isNull() | (F.col("n") > 1)).isEmpty():
        return docs.withColumn(key, F.col(id_col).cast("bigint"))
    order = [F.col(id_col).asc_nulls_last(), F.xxhash64(text_col).asc()]
    numbered, _ = scratch_table(docs.repartitionByRange(*order).sortWithinPartitions(*order)
                                .withColumn(key, F.monotonically_increasing_id()), "repeats-ordered")
    return numbered


def _cut(text: bytes, spans: list[dict], whole_characters: bool) -> tuple[bytes, int]:
    """What is left of ``text`` without the spans, and how many runs went."""
    at = np.array(sorted((s["start"], s["stop"]) for s in spans))
    start, reach = at[:, 0], np.maximum.accumulate(at[:, 1])
    new = np.r_[True, start[1:] > reach[:-1]]
    kept, last, runs = [], 0, 0
    for a, b in zip(start[new].tolist(), reach[np.r_[new[1:], True]].tolist()):
        if whole_characters:  # a character that is only partly repeated stays
            while a < b and text[a] & 0xC0 == 0x80:
                a += 1
            while b > a and b < len(text) and text[b] & 0xC0 == 0x80:
                b -= 1
        kept.append(text[last:a])
        last, runs = b, runs + (b > a)
    return b"".join([*kept, text[last:]]), runs


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                   whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes left of each text (BINARY), and
    ``n_spans``, the number of separate runs removed.

    Texts shorter than ``length`` bytes keep everything; a missing text counts
    as empty. Of rows that repeat a text, that of the smallest id keeps it. With
    ``whole_characters`` no character is split, so ``kept`` is valid UTF-8.
    """
    key, found, done = (unused(docs.columns, n) for n in ("_key", "_spans", "_cut"))
    rows = in_order(docs, id_col, text_col, key)
    texts = (rows.select(F.col(key).alias("key"), F.col(text_col).cast("string").alias("text"))
             .where(F.octet_length("text") >= length))
    spans = repeated_spans(texts, length).withColumnsRenamed({"key": key, "spans": found})

    @F.arrow_udf("struct<kept:binary,runs:int>")
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        left = [_cut(t.as_py().encode(), s.as_py(), whole_characters) if s.is_valid else (b"", 0)
                for t, s in zip(text, spans)]
        return pa.StructArray.from_arrays([pa.array([k for k, _ in left], pa.binary()),
                                           pa.array([n for _, n in left], pa.int32())], ["kept", "runs"])

    # Spark repeats a deterministic function for every filter on its result, each time in
    # another Python process of the same task; texts are cut once.
    cut = cut.asNondeterministic()
    touched = F.col(found).isNotNull()
    whole = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    return (rows.join(spans, key, "left")
            .withColumn(done, cut(F.when(touched, F.col(text_col).cast("string")), found))
            .select(*[c for c in docs.columns if c not in ("kept", "n_spans")],
                    F.when(touched, F.col(done)["kept"]).otherwise(whole).alias("kept"),
                    F.col(done)["runs"].alias("n_spans")))
