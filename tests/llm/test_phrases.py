"""Collocations against plain counting over texts made up here."""

import collections
import random
import re

import numpy as np
import pytest

from dimloom.llm import phrases


def expected(docs, least, top=2000):
    f, total = collections.Counter(), collections.Counter()
    for text, lang in docs:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            for n in range(1, 5):
                f.update((lang or "und", *w[i:i + n]) for i in range(len(w) - n + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = {(q[0], *q[i:j]) for q, b in candidates.items() for i in range(1, len(q)) for j in range(i + 2, len(q) + 1)
              if j - i < len(q) - 1 and 100 * b >= 80 * f[(q[0], *q[i:j])]}
    ranked = collections.defaultdict(list)
    for p, a in candidates.items():
        if p not in inside:
            lang, w = p[0], p[1:]
            score, _, l, r = min((2000000 * a // (f[(lang, *w[:k])] + f[(lang, *w[k:])]), k, f[(lang, *w[:k])], f[(lang, *w[k:])])
                                 for k in range(1, len(w)))
            ranked[lang].append((-score, -a, " ".join(w).encode(), l, r))
    return [(lang, i, p.decode(), -a, l, r, total[lang], -s) for lang, found in ranked.items()
            for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]


def texts(seed, size=400):
    rnd = random.Random(seed)
    pool = ["a", "B", "new", "York", "é", "É", "x\xa0y", "日本", "q", "zz", "z", "\x00"]
    fixed = ["New york CITY hall", "a b a b a b", "日本 é", "in spite of the", "of the"]
    out = []
    for _ in range(size):
        parts = [rnd.choice(fixed) if rnd.random() < .4 else rnd.choice(pool) for _ in range(rnd.randint(0, 25))]
        out.append(("".join(p + rnd.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r", " ! "]) for p in parts), rnd.choice(["en", "en", "fr", None])))
    return out + [(None, "en"), ("", "fr"), (" . ,", "de"), ("word", "de")]


@pytest.mark.parametrize("seed, least, shard_words, top", [(1, 30, 2_000_000, 2000), (2, 5, 300, 2000), (3, 2, 50, 40)])
def test_collocations_match_brute_force(spark, seed, least, shard_words, top):
    docs = texts(seed)
    df = spark.createDataFrame(docs, "text string, lang string").repartition(3)
    found = phrases.collocations(df, least=least, shard_words=shard_words, top=top)
    wanted = expected(docs, least, top)
    assert len(wanted) > 20 and sorted(map(tuple, found.collect())) == sorted(wanted)


@pytest.mark.parametrize("size, letters", [(1, 2), (7, 3), (500, 3), (3000, 40)])
def test_index_counts_and_extends(size, letters):
    words = np.r_[0, np.random.default_rng(size).integers(0, letters, size)]
    index, ring = phrases.PhraseIndex.of(words), np.r_[words, words[:4]].tolist()

    def plain(n):
        found = collections.Counter(tuple(ring[i:i + n]) for i in range(len(words)))
        return {p: c for p, c in found.items() if 0 not in p}

    def read(intervals, n):
        return {tuple(w): c for w, c in zip(*(x.tolist() for x in index.phrases(intervals, n)))}
    one = index.singles()
    two = index.extend_right(one, 1)
    assert read(one, 1) == plain(1) and read(two, 2) == read(index.extend_left(one), 2) == plain(2)
    three = index.extend_left(two)
    assert read(three, 3) == read(index.extend_right(two, 2), 3) == plain(3)
    assert read(index.extend_left(three), 4) == read(index.extend_right(three, 3), 4) == plain(4)


def test_very_long_text(spark):
    docs = [("one two " * 300_000 + "x" * 100_000, "en")]
    found = phrases.collocations(spark.createDataFrame(docs, "text string, lang string")).collect()
    assert {r.phrase for r in found} == {"one two one two", "two one two one"} and sorted(map(tuple, found)) == sorted(expected(docs, 30))
