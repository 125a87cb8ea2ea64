"""Dropping common lines against a plain count over texts made up here."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from dimloom.llm import lines

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(texts, least_docs, least_chars=1):
    docs = collections.Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    out = []
    for t in texts:
        kept = [x for x in (t or "").split("\n") if len(key(x)) < least_chars or docs[key(x)] < least_docs]
        n = (t or "").count("\n") + 1
        out.append((None if t is None else "\n".join(kept), n, n - len(kept)))
    return out


@pytest.mark.parametrize("least_docs, least_chars", [(10, 1), (3, 1), (3, 6), (1, 2)])
def test_lines_match_brute_force(spark, least_docs, least_chars):
    rnd = random.Random(least_docs)
    pool = ["Menu", " menu\t", "ÉCOLE", "École", "\x0b©\r", "", "  ", "\xa0", "all rights\x00reserved"] + [f"line {i}" for i in range(60)]
    texts = ["\n".join(rnd.choices(pool, [9] * 9 + [1] * 60, k=rnd.randint(0, 12))) for _ in range(200)]
    texts += [None, "", "\n", "Menu", "menu\n" * 5, texts[0]]
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_lines string").repartition(5)
    found = lines.drop_common_lines(docs, least_docs=least_docs, least_chars=least_chars)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    wanted = [(r[0], *e) for r, e in zip(rows, expected(texts, least_docs, least_chars))]
    assert collections.Counter(map(tuple, found.collect())) == collections.Counter(wanted)


def test_repeated_rows_and_ids(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (1, "a\nb"), (1, "c\na"), (2, "b")], "doc_id int, text string")
    found = sorted(map(tuple, lines.drop_common_lines(docs, least_docs=3).collect()))
    assert found == [(1, "", 2, 2), (1, "", 2, 2), (1, "c", 2, 1), (2, "", 1, 1)]


def test_very_long_text(spark):
    text = "\n".join(f"own line {i}\nshared" for i in range(200_000))
    docs = spark.createDataFrame([(1, text), (2, "Shared\nrest")], "doc_id int, text string")
    found = lines.drop_common_lines(docs, least_docs=2).select("doc_id", "n_lines", "n_dropped", F.length("text")).collect()
    assert sorted(map(tuple, found)) == [(1, 400_000, 200_000, len(text) - 7 * 200_000), (2, 2, 1, 4)]
