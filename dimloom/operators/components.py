"""Connected components of records linked through shared keys.

The input is a distributed edge list of ``(record, key)`` pairs: records that
share a key are linked, and links chain transitively. Each record is labelled
with the smallest record of its component and the component's size.

1. Keys carried by a single record link nothing and are dropped, so records
   without a shared key (usually most of them) never enter the iteration;
   they form groups of one.
2. Each linked record gets a ``BIGINT`` id, written once so that it stays
   fixed. Labels are ids, so every ``min`` below is a fixed-width hash
   aggregate and every join is on a ``BIGINT``.
3. Iterative minimum-label propagation over the bipartite record-key graph,
   with pointer jumping. Per round: every key takes the smallest label among
   its records; every record takes the smallest label among its keys (and its
   own), and passes that on to the record its old label names, which hooks
   whole groups together; every record then takes its label's label, which
   halves long chains. The number of rounds grows with the logarithm of a
   chain's length.
   Labels start as the smallest id among the records of each record's keys,
   so components whose records all share one key are final from the start
   and need one round to confirm it.
4. One grouped pass per component gives its smallest record (ordered by the
   record columns) and its size, joined back to the members.

Each ``min`` and ``count`` combines map-side, so a key or component holding a
third of all records still reaches its reducer as one row per task; the joins
on such a key or label are split by adaptive execution's skew handling. Labels
only decrease and always name a record of the same component, so when a round
changes nothing every component carries a single label.

The ids, the linked pairs and each round's labels (with a flag telling
whether they changed) are written as Parquet tables in the shared work folder
(``spark.checkpoint.dir``) and read back. That cuts the lineage, survives the
loss of executors, and lets the convergence test read one table alone. Read
back, a table carries the true size of its files; a checkpoint would carry the
estimate of the plan that made it, and join estimates multiply, so after a
few rounds the estimates would grow without bound. A round's table is removed
once the next one is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.sources.workspace import remove_scratch_table, scratch_table


def _propagate(links: DataFrame, key_col: str, labels: DataFrame) -> DataFrame:
    """One round: ``(rid, label, changed)`` after key minima and a pointer jump."""
    key_min = (links.join(labels, "rid", "inner")
               .groupBy(key_col).agg(F.min("label").alias("key_label")))
    via_keys = (links.join(key_min, key_col, "inner")
                .groupBy("rid").agg(F.min("key_label").alias("key_label")))
    stepped = (labels.join(via_keys, "rid", "inner")
               .select("rid", F.col("label").alias("old"),
                       F.least("label", "key_label").alias("label")))
    # Hooking: the record named by an old label hears of every smaller one.
    heard = (stepped.where(F.col("label") < F.col("old"))
             .groupBy(F.col("old").alias("rid")).agg(F.min("label").alias("heard")))
    stepped = (stepped.join(heard, "rid", "left")
               .select("rid", "old", F.least("label", "heard").alias("label")))
    # Pointer jumping: take the label of the record named by the label.
    target = stepped.select(F.col("rid").alias("t_rid"), F.col("label").alias("jump"))
    jumped = (stepped.join(target, F.col("label") == F.col("t_rid"), "left")
              .select("rid", "old", F.least("label", "jump").alias("label")))
    return jumped.select("rid", "label", (F.col("label") != F.col("old")).alias("changed"))


def connected_components(edges: DataFrame, record_cols: Sequence[str], key_col: str,
                         records: DataFrame | None = None) -> DataFrame:
    """Label every record with the smallest record of its component.

    ``edges`` holds one row per (record, key) link; ``records`` lists every
    record, including those without links (defaults to the records of
    ``edges``), and must include every record of ``edges``. Records order as
    tuples of ``record_cols``. Returns the record columns, ``group_<c>`` for
    each record column, and ``group_size``.
    """
    rec = list(record_cols)
    lab = [f"group_{c}" for c in rec]
    edges = edges.select(*rec, key_col).distinct()
    base = (records if records is not None else edges).select(*rec).distinct()

    shared = (edges.groupBy(key_col).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).select(key_col))
    linked = edges.join(shared, key_col, "left_semi")
    spark = edges.sparkSession
    ids, _ = scratch_table(linked.select(*rec).distinct()
                           .withColumn("rid", F.monotonically_increasing_id()), "components-ids")
    links, links_path = scratch_table(linked.join(ids, rec, "inner").select("rid", key_col),
                                      "components-links")

    first_of_key = links.groupBy(key_col).agg(F.min("rid").alias("key_label"))
    labels = (links.join(first_of_key, key_col, "inner")
              .groupBy("rid").agg(F.min("key_label").alias("label")))
    labels_path = None
    while True:
        step, step_path = scratch_table(_propagate(links, key_col, labels), "components-labels")
        if labels_path is not None:
            remove_scratch_table(spark, labels_path)
        labels, labels_path = step.select("rid", "label"), step_path
        if step.where(F.col("changed")).limit(1).count() == 0:
            break
    remove_scratch_table(spark, links_path)

    members = ids.join(labels, "rid", "inner")
    per_group = (members.groupBy("label")
                 .agg(F.min(F.struct(*rec)).alias("first"), F.count(F.lit(1)).alias("group_size")))
    grouped = (members.join(per_group, "label", "inner")
               .select(*rec, *[F.col("first")[c].alias(g) for c, g in zip(rec, lab)],
                       "group_size"))
    alone = (base.join(ids.select(*rec), rec, "left_anti")
             .select(*rec, *[F.col(c).alias(g) for c, g in zip(rec, lab)],
                     F.lit(1).cast("bigint").alias("group_size")))
    return grouped.unionByName(alone)
