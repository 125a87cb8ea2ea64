"""Finding benchmark items inside training documents, small edits included.

An item with ``k`` edits allowed is cut into ``k + 1`` pieces. Wherever the item
occurs with at most ``k`` edits, one piece is untouched, so exact hits of pieces
(found together by one automaton) are all the places to look at. There Myers'
bit-parallel algorithm gives the least edit distance of the item to the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from dimloom.llm.texts import slices
from dimloom.llm.warc import _store
from dimloom.sources.workspace import new_work_folder

RUN_BYTES = 16 << 20  # of text that a task compares with each block of items


def normal(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def least_distance(item: str, text: str) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into some part of ``text``, and where
    that part ends. One step a character, all of the item's rows as bits."""
    size = len(item)
    every, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score, best = every, 0, size, (size, 0)
    for at, c in enumerate(text, 1):
        equal = where.get(c, 0)
        vertical = equal | down
        across = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (every & ~(across | up)), up & across
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | (every & ~(vertical | rise)), rise & vertical
        best = min(best, (score, at))
    return best


class ItemFinder:
    """Finds any of several items in texts."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float, least_piece: int):
        self.items, self.budget = items, []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, item) in enumerate(items):
            budget = min(int(edit_rate * len(item)), max(len(item) // least_piece - 1, 0))
            self.budget.append(budget)
            cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(item[a:b], []).append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def __call__(self, text: str) -> Iterator[tuple[int, int]]:
        """``(item id, edits)`` of each item in the normalised text, once."""
        best: dict[int, int] = {}
        tried: dict[int, int] = {}
        for end, (size, places) in self.automaton.iter(text):
            for n, offset in places:
                item, budget = self.items[n][1], self.budget[n]
                start = end + 1 - size - offset
                if best.get(n) == 0 or tried.get(n) == start:
                    continue
                tried[n] = start  # the next piece of the same occurrence
                if start >= 0 and text.startswith(item, start):
                    best[n] = 0
                elif budget:
                    edits, _ = least_distance(item, text[max(start - budget, 0):start + len(item) + budget])
                    if edits <= budget:
                        best[n] = min(edits, best.get(n, edits))
        for n, edits in best.items():
            yield self.items[n][0], edits


class ItemBlocks:
    """All items in files of about ``block`` in the shared folder, so that a task holds
    one block at a time, however many there are."""

    def __init__(self, benchmark: DataFrame, item_col: str, text_col: str, edit_rate: float, least_piece: int, block: int):
        wanted = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).cast("string").alias("t")).where("trim(t) <> ''")
        self.folder = new_work_folder(benchmark.sparkSession, "benchmark-items")
        _store(self.folder)  # fails here, before any work, if the store can't be reached
        blocks = max(1, -(-wanted.count() // block))
        (wanted.withColumn("block", F.pmod(F.xxhash64("t", "item"), F.lit(blocks)).cast("int")).repartition("block")
         .write.partitionBy("block").parquet(self.folder))
        self.rules = edit_rate, least_piece

    def finders(self) -> Iterator["ItemFinder"]:
        """A finder for each block in turn."""
        fs, root = _store(self.folder)
        for place in fs.get_file_info(pafs.FileSelector(root)):
            if place.type == pafs.FileType.Directory:
                rows = pq.read_table(place.path, filesystem=fs, partitioning=None)
                items = [(i, t) for i, t in zip(rows["item"].to_pylist(), map(normal, rows["t"].to_pylist())) if t]
                if items:
                    yield ItemFinder(items, *self.rules)


def _in_runs(batches: Iterator[pa.RecordBatch], column: int, limit: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in runs of about ``limit`` bytes of text, across batches."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, column):
            held.append(part)
            size += part.column(column).nbytes
            if size >= limit:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", edit_rate: float = 0.05,
               least_piece: int = 12, block: int = 5000) -> DataFrame:
    """``(doc, item, edits)`` for every document that holds a benchmark item.

    Case and spacing don't count. An item of n characters may differ in
    ``edit_rate`` * n of them, or fewer if its pieces would be shorter than
    ``least_piece``. Documents are read once, some megabytes at a time, and compared with
    all items, of which a task holds about ``block`` at once. Missing or empty texts match
    nothing; repeated rows match each time.
    """
    doc_type, item_type = docs.schema[id_col].dataType, benchmark.schema[item_col].dataType
    schema = T.StructType([T.StructField("doc", doc_type), T.StructField("item", item_type),
                           T.StructField("edits", T.IntegerType())])
    kind = to_arrow_type(item_type)
    blocks = ItemBlocks(benchmark, item_col, item_text_col, edit_rate, least_piece, block)

    def run(batches):
        for rows in _in_runs(batches, 1):
            texts = [normal(t) for t in rows.column(1).to_pylist()]
            for find in blocks.finders():
                hits = [(i, *hit) for i, t in enumerate(texts) for hit in find(t)]
                at, item, edits = zip(*hits) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(at, pa.int64())), pa.array(item, kind), pa.array(edits, pa.int32())],
                    names=schema.names)
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema).toDF(id_col, item_col, "edits")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", edit_rate: float = 0.05, least_piece: int = 12,
                      block: int = 5000) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item, as ``find_items`` finds them."""
    blocks = ItemBlocks(benchmark, item_col, item_text_col, edit_rate, least_piece, block)
    columns = [f"c{i}" for i in range(len(docs.columns))]  # so that no name can clash with the text's
    source = docs.toDF(*columns).withColumn("t", F.col(columns[docs.columns.index(text_col)]).cast("string"))

    def run(batches):
        for rows in _in_runs(batches, len(columns)):
            texts, clean = [normal(t) for t in rows.column(len(columns)).to_pylist()], np.ones(len(rows), bool)
            for find in blocks.finders():
                for i in np.flatnonzero(clean):
                    clean[i] = next(find(texts[i]), None) is None
            yield rows.select(columns).filter(pa.array(clean))
    return source.mapInArrow(run, source.drop("t").schema).toDF(*docs.columns)
