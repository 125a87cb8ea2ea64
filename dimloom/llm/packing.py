"""Packing tokenized documents into training sequences of a fixed length.

Texts are tokenized and cut in parallel; only the pieces' lengths go on to the
packer. Each packing task reads up to ``pieces_per_task`` pieces as a stream and
places each in the fullest open sequence that has room (best fit). A fixed number
of sequences stay open, held in a bitset keyed by free space; when one more is
needed the fullest closes first.
"""

from __future__ import annotations

import json
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimloom.llm.texts import slices
from dimloom.sources.workspace import scratch_table

# How byte-level vocabularies split text before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(vocabulary: str) -> dict[bytes, int]:
    """Token bytes to ids, from the JSON text of a byte-level BPE tokenizer.

    Ids must follow the order of merges, as then the id is also the merge rank.
    """
    model = json.loads(vocabulary)["model"]
    ids = model["vocab"]
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("token ids don't follow the order of merges")
    # The file writes printable bytes as themselves and the others from U+0100 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    byte_of = {chr(b if b in printable else next(others)): b for b in range(256)}
    return {bytes(byte_of[c] for c in token): i for token, i in ids.items() if all(c in byte_of for c in token)
            and not (token.startswith("<|") and token.endswith("|>"))}


def special_ids(vocabulary: str) -> dict[str, int]:
    """Texts that stand for one token wherever they occur, such as an end-of-text mark."""
    return {t["content"]: t["id"] for t in json.loads(vocabulary).get("added_tokens") or ()}


class ByteTokenizer:
    """Texts to token ids. The fast tokenizer refuses texts with very long runs of white
    space; those go to the slower one, which gives the same ids."""

    def __init__(self, vocabulary: str, ranks: dict[bytes, int], special: dict[str, int]):
        self.vocabulary, self.slow = vocabulary, None
        self.fast = tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            self.slow = self.slow or Tokenizer.from_str(self.vocabulary)
            return self.slow.encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Every document's token pieces: ``piece``, ``start``, ``length`` and the
    CRC-32 of its ids. Each document ends in ``separator``; a missing or empty text is that
    alone, and repeated rows are packed each time. Only documents longer than ``capacity`` are cut, the first piece
    taking what is left over.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, byte_ranks(vocabulary), special_ids(vocabulary)))
    end = np.array([separator], "<u4").tobytes()

    def run(batches):
        encode = ByteTokenizer(*shared.value)
        for batch in batches:
            for part in slices(batch, 1):
                doc, rows = [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    ids = np.array(encode(text or ""), "<u4").tobytes() + end
                    size = len(ids) // 4
                    stops = range(size % capacity or capacity, size + 1, capacity) if size > capacity else [size]
                    start = 0
                    for piece, stop in enumerate(stops):
                        doc.append(i)
                        rows.append((piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                        start = stop
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc)), *(pa.array(c, t) for c, t in zip(
                        zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64())))],
                    names=["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(id_col, F.col(text_col).cast("string"))
            .mapInArrow(run, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")
            .withColumnRenamed("id", id_col))


class BestFit:
    """Places lengths in sequences one by one; ``(sequence, offset)`` each."""

    def __init__(self, capacity: int, open_limit: int):
        self.capacity, self.open_limit = capacity, open_limit
        self.bins = [[] for _ in range(capacity + 1)]  # by free space
        self.free, self.open, self.made = 0, 0, 0

    def _take(self, space: int) -> int:
        found = self.bins[space].pop()
        if not self.bins[space]:
            self.free &= ~(1 << space)
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        roomy = self.free >> length
        if roomy:
            space = length + (roomy & -roomy).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.open_limit:
                self._take((self.free & -self.free).bit_length() - 1)
            space, sequence = self.capacity, self.made
            self.made += 1
        if space > length:
            self.bins[space - length].append(sequence)
            self.free |= 1 << (space - length)
            self.open += 1
        return sequence, self.capacity - space


def pack(pieces: DataFrame, capacity: int = 2048, open_limit: int = 4096,
         pieces_per_task: int = 1_000_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies, without
    gaps. No sequence holds more than ``capacity``.

    Every task packs its own sequences, so the number of tasks follows the
    number of pieces and at most ``open_limit`` sequences a task end part-full.
    """
    stored, _ = scratch_table(pieces, "token-pieces")
    tasks = -(-stored.count() // pieces_per_task) or 1

    def run(batches):
        fit, base = BestFit(capacity, open_limit), TaskContext.get().partitionId() << 40
        for batch in batches:
            at = [fit.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([base + s for s, _ in at], pa.int64()), pa.array([o for _, o in at], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"])

    kept = stored.drop("sequence_id", "offset")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.coalesce(tasks).mapInArrow(run, f"{fields}, sequence_id bigint, offset bigint")
