"""Near-duplicate groups by SimHash with covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority vote of the text's word shingles.
Fingerprints within ``radius`` bits are linked and links chain, so a group is
a connected set.

Candidates come from 2^(radius+1) - 1 bit masks. Each bit position carries a
non-zero vector of radius+1 bits, and the mask of vector v keeps the positions
whose vector has an odd product with v. Any ``radius`` positions leave some v
orthogonal to all of them, so two fingerprints that differ there agree under
that mask: no linked pair is missed.

Documents with equal fingerprints count once. A bucket of more than
``bucket_limit`` fingerprints is divided again by covering masks over the bits
it leaves free; after three levels so few are free that every bucket is small.
Within a bucket only links to one member per connected set are written, never
all pairs.
"""

from __future__ import annotations

import functools
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from dimloom.llm.texts import map_texts, unused
from dimloom.operators.components import connected_components
from dimloom.sources.workspace import scratch_table

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of one text as an unsigned number.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased. A
    text with fewer words than a shingle votes with its whole word sequence;
    one without words has fingerprint 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, grams), repeat(42)), np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = 3, keep=None,
                 name: str = "fingerprint") -> DataFrame:
    """``docs`` with a BIGINT column ``name`` holding the 64 bits, signed."""
    def make():
        return lambda texts: [np.array([fingerprint(t, shingle) for t in texts.to_pylist()],
                                       np.uint64).view(np.int64)]
    return map_texts(docs, text_col, [T.StructField(name, T.LongType())], make, keep)


def covering_masks(radius: int, positions=range(64)) -> list[int]:
    """Masks over ``positions``: any two words that differ in at most
    ``radius`` of them agree under at least one mask."""
    size = 1 << (radius + 1)
    return [sum(1 << p for i, p in enumerate(positions) if ((1 + i % (size - 1)) & v).bit_count() % 2)
            for v in range(1, size)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _buckets(spread: DataFrame, radius: int, masks: list[int]) -> DataFrame:
    """Divides fingerprints that share the bits of ``mask`` by covering masks
    over the bits it leaves free. Buckets of one fingerprint are dropped."""
    finer = [(m, _signed(m % (1 << 64) | c)) for m in masks
             for c in covering_masks(radius, [p for p in range(64) if not m >> p & 1])]
    # From an Arrow table, which Spark reads without starting Python on the executors.
    tables = spread.sparkSession.createDataFrame(pa.table(list(zip(*finer)), ["mask", "finer"]))
    each = (spread.join(F.broadcast(tables), "mask")
            .select("fingerprint", F.col("finer").alias("mask"),
                    F.col("fingerprint").bitwiseAND(F.col("finer")).alias("key")))
    sizes = each.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return each.join(sizes, ["mask", "key"])


def link_members(x: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """``(member, first)`` for the members of each connected set of two or more."""
    if len(x) == 2:
        a, b = int(x[0]), int(x[1])
        near = ((a ^ b) & (1 << 64) - 1).bit_count() <= radius
        return [(a, a), (b, a)] if near else []
    out, left = [], np.sort(x)
    while len(left):
        first, front, left = left[0], left[:1], left[1:]
        found = [front]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for i in range(0, len(front), 256):
                near |= (np.bitwise_count((front[i:i + 256, None] ^ left).view(np.uint64)) <= radius).any(axis=0)
            front, left = left[near], left[~near]
            found.append(front)
        members = np.concatenate(found)
        if len(members) > 1:
            out += zip(members.tolist(), repeat(int(first)))
    return out


def fingerprint_links(prints: DataFrame, radius: int = 3, bucket_limit: int = 2048) -> DataFrame:
    """Links ``(fingerprint, hub)`` whose chains connect exactly the distinct
    fingerprints that lie within ``radius`` bits of each other."""
    schema = "fingerprint bigint, hub bigint"

    def run(batches):
        for batch in batches:
            links = [p for m in batch.column(0) for p in link_members(m.values.to_numpy(), radius)]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                                             names=["fingerprint", "hub"])

    links, spread, masks = [], prints.select("fingerprint", F.lit(0).cast("bigint").alias("mask")), [0]
    while masks:
        buckets, _ = scratch_table(_buckets(spread, radius, masks), "simhash-buckets")
        links.append(buckets.where(F.col("n") <= bucket_limit).groupBy("mask", "key")
                     .agg(F.collect_list("fingerprint").alias("members")).select("members").mapInArrow(run, schema))
        spread = buckets.where(F.col("n") > bucket_limit).select("fingerprint", "mask")
        masks = [r["mask"] for r in spread.select("mask").distinct().collect()]  # a handful per level
    return functools.reduce(DataFrame.unionByName, links).distinct()


def group_fingerprints(prints: DataFrame, id_col: str = "doc_id", radius: int = 3) -> DataFrame:
    """Per distinct ``fingerprint`` of ``prints``: its group's smallest id as
    ``component_id``, and ``is_first``, true for the fingerprint of that document.

    A missing id names a group only if no member has one.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    links, _ = scratch_table(fingerprint_links(distinct, radius), "simhash-links")
    linked = connected_components(links, ["fingerprint"], "hub").select(
        "fingerprint", F.col("group_fingerprint").alias("group"))
    grouped = (distinct.join(linked, "fingerprint", "left")
               .withColumn("group", F.coalesce("group", "fingerprint")))
    first = grouped.groupBy("group").agg(
        F.min(F.struct(F.col("first_id").isNull(), "first_id", "fingerprint")).alias("first"))
    return grouped.join(first, "group").select(
        "fingerprint", F.col("first.first_id").alias("component_id"),
        (F.col("fingerprint") == F.col("first.fingerprint")).alias("is_first"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """Each document's id, ``fingerprint`` and ``component_id``, the smallest
    id in its group of near duplicates (its own if it has no others).

    A missing text counts as empty; texts without words have fingerprint 0 and
    are grouped like any other. Repeated rows fall in one group.
    """
    prints, _ = scratch_table(fingerprints(docs, text_col, shingle, [id_col]), "simhash-prints")
    groups = group_fingerprints(prints, id_col, radius)
    return prints.join(groups.drop("is_first"), "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the
    smallest id (of rows that repeat it with an equal fingerprint, any one)."""
    mark, own = unused(docs.columns, "_print"), unused(docs.columns, "_own")
    # Only ids and fingerprints are stored; making these again costs less than storing all texts.
    prints, _ = scratch_table(fingerprints(docs, text_col, shingle, [id_col]), "simhash-prints")
    groups = group_fingerprints(prints, id_col, radius)
    first = groups.where("is_first").select(F.struct(F.col("component_id").alias("id")).alias(own), F.col("fingerprint").alias(mark))
    # By id as well, so that the copies of one text don't meet in one task; in a struct, missing ids match.
    return (fingerprints(docs, text_col, shingle, name=mark).withColumn(own, F.struct(F.col(id_col).alias("id")))
            .join(first, [own, mark]).dropDuplicates([own, mark]).select(*docs.columns))
