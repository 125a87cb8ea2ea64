"""Tables from literal rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_table(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A table of literal rows with a declared schema.

    The rows become one inline array expanded by ``inline``, which the
    optimizer folds into a local relation; nothing is parallelized from the
    driver's memory as an RDD. Meant for small fixed lookups only.
    """
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
