"""Dropping lines that many documents share, such as menus, notices and license text.

Every line is brought to a plain form and hashed. Spark counts the documents that hold
each hash; only hashes and line numbers are shuffled for that. The numbers of the lines
to drop then go back to their documents, which are put together again without them.
"""

from __future__ import annotations

from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh3_128_digest

from dimloom.llm.texts import slices, unused
from dimloom.sources.workspace import scratch_table

SPACE = " \t\n\x0b\x0c\r"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def line_keys(text: str | None, least_chars: int = 1) -> list[bytes | None]:
    """A hash for each line of a text: white space at both ends and the case of A-Z
    don't count. None for a line of fewer than ``least_chars`` characters."""
    lines = (text or "").encode().translate(_LOWER).decode().split("\n")
    return [xxh3_128_digest(key) if len(key := line.strip(SPACE)) >= least_chars else None for line in lines]


def _places(docs: DataFrame, id_col: str, text_col: str, least_chars: int) -> DataFrame:
    """``(id, digest, line, key, first)`` of every line that has a key; ``first`` marks
    a key's first line in its document."""
    kind = docs.schema[id_col].dataType
    id_type = to_arrow_type(kind)

    def run(batches):
        for batch in batches:
            for part in slices(batch, 2):
                rows = []
                for i, text in enumerate(part.column(2).to_pylist()):
                    seen = set()
                    for n, key in enumerate(line_keys(text, least_chars)):
                        if key:
                            rows.append((i, n, key, key not in seen))
                            seen.add(key)
                at, line, key, first = zip(*rows) if rows else ((),) * 4
                at = pa.array(at, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(at).cast(id_type), part.column(1).take(at), pa.array(line, pa.int32()),
                     pa.array(key, pa.binary()), pa.array(first, pa.bool_())], names=["id", "digest", "line", "key", "first"])

    text = F.col(f"`{text_col}`").cast("string")
    return docs.select(F.col(f"`{id_col}`"), F.xxhash64(text), text).mapInArrow(
        run, f"id {kind.simpleString()}, digest bigint, line int, key binary, first boolean")


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept = []
    for text, gone in zip(texts, dropped):
        if gone.is_valid:
            lines = text.as_py().split("\n")
            stays = bytearray(b"\x01") * len(lines)
            for n in gone.as_py():
                stays[n] = 0
            kept.append("\n".join(compress(lines, stays)))
        else:
            kept.append(None)
    return pa.array(kept, pa.string())


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_docs: int = 10,
                      least_chars: int = 1) -> DataFrame:
    """``docs`` without the lines that at least ``least_docs`` documents hold, and with
    ``n_lines``, the lines each text had, and ``n_dropped``.

    Lines of fewer than ``least_chars`` characters stay, so by default blank ones do. A
    missing text stays missing and an empty one empty; both count as one line. Each row is a
    document, also where ids or whole rows repeat. A text of which every line goes is
    left empty. Input columns called like a new one give way to it.
    """
    places, _ = scratch_table(_places(docs, id_col, text_col, least_chars), "line-places")
    common = places.groupBy("key").agg(F.count_if("first").alias("docs")).where(F.col("docs") >= least_docs)
    # Rows that repeat both id and text lose the same lines.
    digest, own_id, gone = (unused(docs.columns, n) for n in ("_digest", "_id", "_gone"))
    dropped = (places.join(common, "key", "left_semi").groupBy(F.col("id").alias(own_id), F.col("digest").alias(digest))
               .agg(F.collect_set("line").alias(gone)))
    text = F.col(f"`{text_col}`").cast("string")
    rows = docs.join(dropped, F.col(f"`{id_col}`").eqNullSafe(F.col(own_id)) & (F.xxhash64(text) == F.col(digest)), "left")
    touched = F.col(gone).isNotNull()
    shorter = F.when(touched, _without(F.when(touched, text), gone)).otherwise(text)
    return rows.select(
        *[shorter.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.coalesce(F.size(F.split(text, "\n", -1)), F.lit(1)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("bigint").alias("n_dropped"))
