"""Quality rules whose cutoffs limit how many good documents they reject.

Statistics of every text come from built-in expressions alone. A cutoff is chosen
per stratum (such as a language) and rule from labelled documents: going from
lenient to strict, one is accepted while an exact binomial test shows that it
rejects less than the allowed share of good documents. The first failure ends
the sequence, so no correction is needed within it; the error allowed is divided
among strata and rules. A stratum with too few labels to prove anything
gets no cutoff and loses no document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.sources.workspace import scratch_table

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
# Rules as shares of a text's words or characters, rejected above a cutoff.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1) / 100",
}
# From lenient to strict.
CUTOFFS = [0.9, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02, 0.01]


def _neighbours(hashes: str, step: int) -> Column:
    """Each hash combined with the one ``step`` further on."""
    size = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), size), F.slice(hashes, F.lit(1 + step), size),
                      lambda a, b: F.xxhash64(a, b))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts of its texts; a missing text has none.

    ``n_words`` runs of characters other than ASCII white space; ``word_chars``
    the characters in them; ``n_symbols`` of ``#*$%&|<>``; ``n_lines`` lines with a
    word and ``n_dup_lines`` those equal to an earlier one; ``n_repeat_words`` words
    inside eight-word windows that occur more than once in the text.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    kept = [c for c in docs.columns if c not in new]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # Arrays are columns of their own, so each is computed once a row.
    out = docs.select(*kept, text.alias("_t")).select(
        *kept, F.filter(F.split("_t", SPACE), lambda w: w != "").alias("_w"),
        F.filter(F.split("_t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_l"),
        F.length(F.regexp_replace("_t", r"[^#*$%&|<>]+", "")).alias("n_symbols"))
    counts = [*kept, "n_symbols", "n_words", "word_chars", "n_lines", "n_dup_lines"]
    out = out.select(
        *kept, "n_symbols", F.size("_w").alias("n_words"), F.length(F.array_join("_w", "")).alias("word_chars"),
        F.size("_l").alias("n_lines"), (F.size("_l") - F.size(F.array_distinct("_l"))).alias("n_dup_lines"),
        F.transform("_w", lambda w: F.xxhash64(w)).alias("_h"))
    for step in (1, 2, 4):
        out = out.select(*counts, _neighbours("_h", step).alias("_h"))
    # Most texts repeat no window and stop here.
    repeats = F.size(F.array_distinct("_h")) < F.size("_h")
    out = out.select(*counts, F.when(repeats, F.sort_array(
        F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_s"))
    same = lambda a, b: F.col("_s")[a]["h"] == F.col("_s")[b]["h"]
    last = F.size("_s") - 1
    out = out.select(*counts, F.when(F.col("_s").isNotNull(), F.array_sort(F.transform(
        F.filter(F.sequence(F.lit(0), last),
                 lambda k: same(k, F.greatest(k - 1, F.lit(0))) & (k > 0) | same(k, F.least(k + 1, last)) & (k < last)),
        lambda k: F.col("_s")[k]["i"]))).alias("_at"))
    steps = F.zip_with(F.slice("_at", F.lit(1), F.size("_at") - 1), F.slice("_at", F.lit(2), F.size("_at") - 1),
                       lambda a, b: F.least(b - a, F.lit(WINDOW)))
    covered = F.when(F.col("_at").isNull(), 0).otherwise(F.aggregate(steps, F.lit(WINDOW), lambda s, x: s + x))
    return out.select(*kept, *[F.col(c).cast("bigint").alias(c) for c in new[:-1]],
                      covered.cast("bigint").alias("n_repeat_words"))


def _at_most(k: str, n: str, p: float) -> Column:
    """P(X <= k) of a binomial with n trials of probability p, term by term."""
    odds = p / (1 - p)
    start = F.struct((F.col(n) * F.log(F.lit(1 - p))).alias("log"), F.exp(F.col(n) * F.log(F.lit(1 - p))).alias("sum"))

    def add(acc, i):
        log = acc["log"] + F.log((F.col(n) - i + 1) / i * odds)
        return F.struct(log.alias("log"), (acc["sum"] + F.exp(log)).alias("sum"))
    terms = F.when(F.col(k) > 0, F.sequence(F.lit(1).cast("bigint"), F.least(k, n))).otherwise(
        F.expr("cast(array() as array<bigint>)"))
    return F.aggregate(terms, start, add)["sum"]


def choose_cutoffs(labelled: DataFrame, stratum_col: str, good: str = "good", max_rejected: float = 0.02,
                   error: float = 0.05) -> DataFrame:
    """``(stratum, cutoffs)`` from labelled statistics: a map from rule to cutoff.

    With probability ``1 - error`` no stratum's rules together reject more than
    ``max_rejected`` of its good documents.
    """
    good_docs = labelled.where(good)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.expr(e).alias("value")) for r, e in RULES.items()])
    valued = good_docs.select(F.coalesce(F.col(stratum_col), F.lit("")).alias("stratum"), F.explode(rules).alias("r"))
    counted = valued.groupBy("stratum", "r.rule").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("r.value") > c).alias(f"k{i}") for i, c in enumerate(CUTOFFS)])
    tests = counted.withColumn("strata", F.count(F.lit(1)).over(Window.partitionBy("rule")))
    passed = [_at_most(f"k{i}", "n", max_rejected / len(RULES)) <= error / len(RULES) / F.col("strata")
              for i in range(len(CUTOFFS))]
    verdicts = tests.select("stratum", "rule", F.array(*passed).alias("ok"))
    accepted = F.coalesce(F.nullif(F.array_position("ok", F.lit(False)), F.lit(0)) - 1, F.lit(len(CUTOFFS)))
    cut = F.get(F.array(*map(F.lit, CUTOFFS)), accepted.cast("int") - 1)
    return verdicts.select("stratum", "rule", cut.alias("cut")).where("cut is not null").groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cut"))).alias("cutoffs"))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          stratum_col: str = "lang", good_col: str = "quality", max_rejected: float = 0.02) -> DataFrame:
    """Every document's statistics, ``base_failed`` and ``kept``.

    ``base_failed``: under 20 words, or over 30 % of them in repeated windows. Other
    documents are kept unless they exceed a cutoff of their stratum. Labels that are
    missing or contradict each other are left out.
    """
    stats, _ = scratch_table(text_statistics(docs.select(id_col, stratum_col, text_col), text_col).drop(text_col),
                             "text-statistics")
    known = (labels.where(F.col(good_col).isNotNull()).groupBy(id_col)
             .agg(F.min(good_col).alias("lo"), F.max(good_col).alias("hi")).where("lo = hi")
             .select(id_col, (F.col("lo") == 1).alias("good")))
    base = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    # Documents that fail anyway say nothing about the other rules.
    cutoffs = choose_cutoffs(stats.where(~base).join(known, id_col), stratum_col, max_rejected=max_rejected)
    over = F.lit(False)
    for rule, value in RULES.items():
        over = over | F.coalesce(F.expr(value) > F.col("cutoffs")[rule], F.lit(False))
    return (stats.withColumn("stratum", F.coalesce(F.col(stratum_col), F.lit("")))
            .join(cutoffs, "stratum", "left")
            .withColumn("base_failed", base).withColumn("kept", ~base & ~over).drop("stratum", "cutoffs"))
