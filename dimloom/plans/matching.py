"""Records that likely belong to one person though they share no identifier.

Pairs are compared field by field: agree, differ, or unknown. How much each field counts
(Fellegi-Sunter) depends on how often it agrees by chance, which the whole register tells, and
on how often it agrees for one person. That is learned from the pairs themselves by
expectation maximisation, which only needs counts of the patterns that occur, at most three to
the power of the number of fields.

Only records that share a clinic number, or everything known about the person, are compared.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.functions.dates import PLACEHOLDER_DAY
from dimloom.functions.text import fold_name, strip_spaces
from dimloom.sources.workspace import scratch_table

RECORD = ["site_code", "patient_pk"]
FIELDS = ["clinic_number", "born", "sex", "marital_status", "patient_source", "transfer"]
# Pairs that agree in all fields of one of these are compared.
BLOCKS = [["clinic_number"], ["born", "sex", "marital_status", "patient_source"]]


def comparable(register: DataFrame) -> DataFrame:
    """One row per record with the fields to compare; NULL where nothing is known."""
    def known(column):
        return F.when(column != "", column)
    rows = register.where((F.col("site_code") > 0) & F.col("patient_pk").isNotNull()).select(
        *RECORD, known(strip_spaces("patient_id", "-")).alias("clinic_number"),
        F.when(F.col("dob") != F.lit(PLACEHOLDER_DAY), F.col("dob")).alias("born"),
        F.regexp_extract(F.upper(F.trim("gender")), "^(F|M)(EMALE|ALE)?$", 1).alias("sex"),
        known(fold_name("marital_status")).alias("marital_status"), known(fold_name("patient_source")).alias("patient_source"),
        fold_name("patient_type").startswith("TRANSFER").alias("arrived"))
    return rows.withColumn("sex", known(F.col("sex"))).groupBy(*RECORD).agg(*[F.min(c).alias(c) for c in rows.columns[2:]])


def compared_pairs(records: DataFrame) -> DataFrame:
    """Pairs from any block with its number, and ``agree``: an array with true, false or NULL
    for each field. The block's own fields are NULL, as they always agree there."""
    keys = [F.when(reduce(and_, [F.col(c).isNotNull() for c in block]), F.struct(F.lit(n).alias("block"), F.to_json(F.struct(*block)).alias("key")))
            for n, block in enumerate(BLOCKS)]
    blocked = records.withColumn("at", F.explode(F.array(*keys))).where(F.col("at").isNotNull())
    a, b = blocked.alias("a"), blocked.alias("b")
    earlier = F.struct("a.site_code", "a.patient_pk") < F.struct("b.site_code", "b.patient_pk")
    # Of two records of one person, the later one usually notes a transfer.
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in FIELDS[:-1]] + [F.col("a.arrived") != F.col("b.arrived")]
    ids = [F.col(f"a.{c}").alias(c) for c in RECORD] + [F.col(f"b.{c}").alias(f"other_{c}") for c in RECORD]
    pairs = (a.join(b, F.col("a.at") == F.col("b.at")).where(earlier)
             .select(*ids, F.col("a.at.block").alias("block"), *[x.alias(c) for x, c in zip(same, FIELDS)])
             .groupBy(*RECORD, *[f"other_{c}" for c in RECORD], *FIELDS).agg(F.max("block").alias("block")))
    told = [F.when(~F.col("block").isin([n for n, block in enumerate(BLOCKS) if c in block]), F.col(c)) for c in FIELDS]
    return pairs.select(*RECORD, *[f"other_{c}" for c in RECORD], "block", F.array(*told).alias("agree"))


def chance_agreement(records: DataFrame) -> list[float]:
    """How often two records picked at random agree in each field."""
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(c).cast("string").alias("value"))
                                 for n, c in enumerate([*FIELDS[:-1], "arrived"])]))
    n = F.col("n").cast("double")
    shares = (records.select(values.alias("v")).select("v.*").dropna().groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("field").agg((F.sum(n * n) / F.pow(F.sum(n), 2)).alias("same")))
    found = {r["field"]: r["same"] for r in shares.collect()}
    agree = [found.get(n, 0.5) for n in range(len(FIELDS))]
    return [min(max(x, 1e-9), 1 - 1e-9) for x in (*agree[:-1], 1 - agree[-1])]


def learn_weights(patterns: list[tuple[int, list[bool | None], int]], by_chance: list[float], rounds: int = 200) -> tuple[list[float], list[float]]:
    """For each block the share of pairs that are one person, and for each field how often
    two records of one person agree, from ``(block, agree, count)`` of all patterns."""
    shares, same = [0.5] * len(BLOCKS), [0.9] * len(FIELDS)
    for _ in range(rounds):
        weighed = [(block, agree, n, n * probability(agree, shares[block], same, by_chance)) for block, agree, n in patterns]
        # Half an imagined pair each way keeps every share off zero and one.
        shares = [(sum(w for b, _, _, w in weighed if b == block) + 0.5) / (sum(n for b, _, n, _ in weighed if b == block) + 1)
                  for block in range(len(BLOCKS))]
        same = [(sum(w for _, agree, _, w in weighed if agree[i]) + 0.5) / (sum(w for _, agree, _, w in weighed if agree[i] is not None) + 1)
                for i in range(len(FIELDS))]
    return shares, same


def probability(agree: list[bool | None], share: float, same: list[float], by_chance: list[float]) -> float:
    """How likely a pair with this pattern is one person."""
    odds = math.log(share / (1 - share)) + sum(
        math.log(m / u) if x else math.log((1 - m) / (1 - u)) for x, m, u in zip(agree, same, by_chance) if x is not None)
    return 1 / (1 + math.exp(-max(min(odds, 500), -500)))


def match_probabilities(register: DataFrame) -> DataFrame:
    """All compared pairs with the ``probability`` that they are one person."""
    records = comparable(register)
    pairs, _ = scratch_table(compared_pairs(records), "compared-pairs")
    patterns = [(r["block"], r["agree"], r["count"]) for r in pairs.groupBy("block", "agree").count().collect()]
    if not patterns:
        return pairs.select(*pairs.columns[:4], F.lit(0.0).alias("probability"))
    by_chance = chance_agreement(records)
    shares, same = learn_weights(patterns, by_chance)
    told = pairs.sparkSession.createDataFrame(
        [(block, agree, probability(agree, shares[block], same, by_chance)) for block, agree, _ in patterns],
        "block int, told array<boolean>, probability double")
    # In text, missing values match.
    return (pairs.join(F.broadcast(told), [pairs.block == told.block, F.to_json("agree") == F.to_json("told")])
            .select(*pairs.columns[:4], "probability"))


def likely_same_person(register: DataFrame, links: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of records that are one person with a probability of at least ``least``
    and that ``links``, as ``patient_record_links`` gives them, doesn't already join."""
    person = lambda of, name: links.select(*[F.col(c).alias(f"{of}{c}") for c in RECORD], F.struct("group_site_code", "group_patient_pk").alias(name))
    likely = match_probabilities(register).where(F.col("probability") >= least)
    return (likely.join(person("", "one"), RECORD).join(person("other_", "two"), [f"other_{c}" for c in RECORD])
            .where(F.col("one") != F.col("two")).select(*RECORD, *[f"other_{c}" for c in RECORD], "probability"))
