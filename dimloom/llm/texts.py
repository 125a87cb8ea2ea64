"""Running numpy code over a text column in Arrow batches.

``map_texts`` hands whole texts to a function a few megabytes at a time and
appends the columns it returns. Batches are re-cut by bytes, not rows, so a
task's memory follows its longest text and not the row count of a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SLICE_BYTES = 2 << 20


def utf8_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and the offset where each starts
    (one more offset than texts). A null counts as empty."""
    a = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = a.buffers()
    at = np.frombuffer(offsets, np.int64)[a.offset:a.offset + len(a) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive runs of rows whose texts hold about ``limit`` bytes; a
    longer text gets a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run, long = np.cumsum(sizes, dtype=np.int64) // limit, sizes >= limit
    cuts = np.flatnonzero((np.diff(run) > 0) | long[1:] | long[:-1]) + 1
    for a, b in zip([0, *cuts], [*cuts, len(batch)]):
        if b > a:
            yield batch.slice(a, b - a)


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base % (1 << 64), np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


class RunHasher:
    """64-bit hashes of many runs of one byte array, by differences of a running
    polynomial sum. Equal runs hash alike wherever they stand."""

    _base, _mix = 0x5851F42D4C957F2D, np.uint64(0x9E3779B97F4A7C15)

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, raw: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(raw):
            self.up = _powers(self._base, len(raw) + 1)
            self.down = _powers(pow(self._base, -1, 1 << 64), len(raw) + 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw + np.uint64(1)) * self.up[:len(raw)], out=sums[1:])
        h = (sums[stop] - sums[start]) * self.down[start] * self._mix
        return (h ^ h >> np.uint64(31)) * self._mix


def words_of(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, start, stop, letters)``: every word in texts laid end to end, and
    the bytes it is to be read from. Words are runs of letters (any byte beyond
    ASCII counts as one), A-Z lower-cased."""
    low = _LOWER[raw]
    letter = np.zeros(len(raw) + 2, bool)
    letter[1:-1] = low > 0
    edges = np.diff(letter.view(np.int8))
    edge_of_text = np.zeros(len(raw) + 1, bool)  # a word ends with its text
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(raw))]
    edge_of_text[inner[letter[inner] & letter[inner + 1]]] = True
    start = np.flatnonzero((edges == 1) | edge_of_text)
    stop = np.flatnonzero((edges == -1) | edge_of_text)
    return np.searchsorted(offsets, start, "right") - 1, start, stop, low


# Letters in lower case; 0 for everything else.
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 0 for b in range(256)], np.uint8)


def unused(columns: Sequence[str], name: str) -> str:
    """``name``, with underscores in front until no column is called so."""
    while name in columns:
        name = "_" + name
    return name


def map_texts(docs: DataFrame, text_col: str, fields: Sequence[T.StructField],
              make: Callable[[], Callable[[pa.Array], Sequence]],
              keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the columns ``fields`` computed from each text.

    ``make`` runs once per task and returns the function from an Arrow array
    of texts to one array per field. ``keep`` lists the input columns to
    return (all by default); one named like a new column gives way to it.
    """
    new = {f.name for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    # A text that is returned as well is sent once.
    once = text_col in kept and docs.schema[text_col].dataType == T.StringType()
    # Positional names inside, so no input name can clash with the text's.
    source = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)],
                         *([] if once else [F.col(f"`{text_col}`").cast("string").alias("t")]))
    schema = T.StructType([T.StructField(f"c{i}", docs.schema[c].dataType) for i, c in enumerate(kept)]
                          + [T.StructField(f"n{i}", f.dataType) for i, f in enumerate(fields)])
    n, text = len(kept), kept.index(text_col) if once else len(kept)
    names, kinds = schema.names, [to_arrow_type(f.dataType) for f in fields]

    def run(batches):
        compute = make()
        for batch in batches:
            for part in slices(batch, text):
                added = [x if isinstance(x, pa.Array) else pa.array(x, kind)
                         for x, kind in zip(compute(part.column(text)), kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns[:n], *added], names=names)

    out = source.mapInArrow(run, schema)
    return out.toDF(*kept, *[f.name for f in fields])


def held_out(id_col: str, modulus: int, remainder: int):
    """Whether crc32 of the id as text leaves ``remainder``: a fold that any
    other tool can recompute. A missing id is never held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % modulus == remainder, F.lit(False))
