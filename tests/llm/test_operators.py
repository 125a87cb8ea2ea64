"""The corpus operators against brute force on small texts made up here."""

import collections
import hashlib
import math
import os
import pickle
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dimloom.llm import decontamination, language_id, packing, quality_rules, repeats, simhash, toxicity, url_rules, warc
from dimloom.sources.workspace import new_work_folder


def words(rnd, n, letters="abcdeéüß"):
    pool = ["".join(rnd.choice(letters) for _ in range(rnd.randint(2, 9))) for _ in range(300)]
    return " ".join(rnd.choice(pool) for _ in range(n))


def texts_with_repeats(seed):
    rnd = random.Random(seed)
    shared, docs = [words(rnd, k) for k in (15, 20, 40, 90)], []
    for i in range(150):
        parts = [words(rnd, rnd.randint(0, 60)), *(rnd.choice(shared) if rnd.random() < .6 else words(rnd, 20) for _ in range(3))]
        text = " ".join(parts)
        if i % 5 == 0 and docs:  # a copy with one character changed
            text = rnd.choice(docs)[1]
            at = rnd.randrange(len(text))
            text = text[:at] + "Q" + text[at + 1:]
        docs.append((i * 3, text))
    return docs + [(1000, None), (1001, ""), (1002, "ab" * 300), (1003, "z" * 500), (1004, docs[3][1]), (1005, "é" * 80)]


def expected_removal(docs, length=100):
    seen, out = set(), {}
    for i, text in docs:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - length + 1):
            if raw[p:p + length] in seen:
                gone[p:p + length] = True
            seen.add(raw[p:p + length])
        runs = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(raw) else 0
        out[i] = bytes(np.frombuffer(raw, np.uint8)[~gone]), runs
    return out


# One array, passages spanning many, and phrases of many texts compared by hash.
@pytest.mark.parametrize("array_bytes, crowd", [(1 << 18, 1000), (3000, 1000), (1 << 18, 3), (1 << 18, 0)])
def test_repeats_match_brute_force(spark, monkeypatch, array_bytes, crowd):
    docs, spans = texts_with_repeats(3), repeats.repeated_spans
    monkeypatch.setattr(repeats, "repeated_spans", lambda t, n: spans(t, n, array_bytes, crowd))
    found = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(7))
    assert {r.doc_id: (bytes(r.kept), r.n_spans or 0) for r in found.collect()} == expected_removal(docs)


def test_repeats_with_missing_and_repeated_ids(spark):
    text = words(random.Random(1), 60)
    docs = spark.createDataFrame([(None, text), (5, text), (5, text + " more"), (5, text)], "doc_id int, text string")
    kept = [len(r.kept) for r in repeats.remove_repeats(docs).collect()]
    assert sum(k >= len(text.encode()) for k in kept) == 1 and len(kept) == 4


def test_whole_characters_stay_valid(spark):
    docs = texts_with_repeats(4)
    found = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id bigint, text string"), whole_characters=True)
    for row in found.collect():
        bytes(row.kept).decode()


@pytest.mark.parametrize("size, letters", [(1, 3), (5, 2), (300, 2), (2000, 3), (2000, 250)])
def test_suffix_array_and_prefixes(size, letters):
    raw = np.random.default_rng(size).integers(0, letters, size).astype(np.uint8)
    raw = np.tile(raw[:size // 3 + 1], 4)[:size]
    text, order = raw.tobytes(), repeats.suffix_array(raw)
    assert order.tolist() == sorted(range(size), key=lambda i: text[i:])
    shared = repeats.common_prefixes(raw, order)
    assert shared[1:].tolist() == [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])]


def test_covering_masks_leave_no_pair_out():
    masks, rnd = simhash.covering_masks(3), random.Random(2)
    for _ in range(20000):
        flips = sum(1 << p for p in rnd.sample(range(64), rnd.randint(0, 3)))
        assert any(m & flips == 0 for m in masks)


def test_fingerprint_of_few_words():
    import xxhash
    assert simhash.fingerprint(None) == simhash.fingerprint(" \t\n") == 0
    assert simhash.fingerprint("One\vTWO") == xxhash.xxh64_intdigest(b"one two", 42)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d", b"c d a", b"d a b", b"a b c")]
    assert simhash.fingerprint("a b c d a b c") == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)


@pytest.mark.parametrize("bucket_limit", [2048, 8])  # the second divides buckets further
def test_groups_match_brute_force(spark, monkeypatch, bucket_limit):
    rnd = random.Random(5)
    prints = [rnd.getrandbits(64) for _ in range(40)]
    for _ in range(500):
        x = rnd.choice(prints)
        for _ in range(rnd.randint(1, 5)):
            x ^= 1 << rnd.randrange(64)
        prints.append(x)
    prints = sorted(set(prints))
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3 and label[j] < label[i]:
                    label[i], changed = label[j], True
    links = simhash.fingerprint_links
    monkeypatch.setattr(simhash, "fingerprint_links", lambda p, r: links(p, r, bucket_limit))
    rows = spark.createDataFrame([(x - (1 << 64) if x >> 63 else x, i) for i, x in enumerate(prints)], "fingerprint bigint, doc_id bigint")
    found = {r.fingerprint: r.component_id for r in simhash.group_fingerprints(rows).collect()}
    assert [found[x - (1 << 64) if x >> 63 else x] for x in prints] == label


def test_drop_near_duplicates_keeps_one_row_a_group(spark):
    text = words(random.Random(9), 400)
    rows = [(3, text, "b"), (2, text + " end", "a"), (2, text + " end", "a"), (None, text, "c"), (7, None, "d"), (8, "", "e"), (9, "other words here", "f")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string, _print string"))
    assert sorted((r.doc_id, r[2]) for r in kept.collect()) == [(2, "a"), (7, "d"), (9, "f")]


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    path, rnd = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(6)
    tokenizer = Tokenizer.from_file(path)
    docs = [(i, words(rnd, rnd.choice([3, 60, 300, 900, 5000]))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "a   b \n\n c  "), (103, "it's 12 ' ll\t\t x" * 3), (104, " " * 2_000_000 + "a"),
             (105, "one <|endoftext|> two<|endoftext|>"), (106, "<|endof")]
    pieces = packing.pack(packing.token_pieces(spark.createDataFrame(docs, "doc_id int, text string"), path), pieces_per_task=40)
    rows, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in pieces.collect():
        rows[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in docs:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        first = len(ids) % 2048 or 2048
        cuts = [0, *range(first, len(ids) + 1, 2048)] if len(ids) > 2048 else [0, len(ids)]
        assert sorted(rows[i]) == [(n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_fullest_sequence_closes_first():
    fit = packing.BestFit(10, 2)
    assert [fit.place(n) for n in (6, 7, 3, 8, 9, 2, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (3, 0), (0, 6), (4, 0)]


def test_text_statistics(spark):
    rnd = random.Random(8)
    texts = [None, "", "  \n\t", "one", "a b c d e f g h " * 3, "x # y\n\nx # y\nz|$\n x # y", "  é\x0bü"]
    texts += [" ".join(rnd.choice("abc") for _ in range(n)) + "\n" + words(rnd, 30) for n in (5, 20, 60, 300)]

    def expected(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = collections.Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if windows[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
    found = quality_rules.text_statistics(spark.createDataFrame(list(enumerate(texts)), "i int, text string"))
    got = {r.i: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found.collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_binomial_bound(spark):
    cases = [(k, n) for n in (1, 30, 2000) for k in (0, 1, 5, 40)]
    found = spark.createDataFrame(cases, "k bigint, n bigint").select("k", "n", quality_rules._at_most("k", "n", 0.01).alias("p"))
    for k, n, p in found.collect():
        exact = sum(math.comb(n, i) * 0.01**i * 0.99**(n - i) for i in range(min(k, n) + 1))
        assert p == pytest.approx(exact, rel=1e-6)


def test_cutoffs_reject_few_good_documents(spark):
    """Symbols: a hundredth of good texts have a share over 0.3, none over 0.5."""
    stats = spark.range(20000).select(
        F.lit("en").alias("lang"), F.lit(True).alias("good"), F.lit(100).alias("n_words"), F.lit(500).alias("word_chars"),
        F.when(F.col("id") % 100 == 0, 200).otherwise(0).alias("n_symbols"), F.lit(10).alias("n_lines"),
        F.lit(0).alias("n_dup_lines"), F.lit(0).alias("n_repeat_words"))
    few = stats.limit(50).withColumn("lang", F.lit("fr"))
    found = {r.stratum: r.cutoffs for r in quality_rules.choose_cutoffs(stats.unionByName(few), "lang").collect()}
    assert found["en"]["symbols"] == 0.4 and "fr" not in found


def test_least_distance():
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            last, row = row, [i]
            for j, d in enumerate(text, 1):
                row.append(min(last[j - 1] + (c != d), last[j] + 1, row[j - 1] + 1))
        return min(row)
    rnd = random.Random(4)
    for _ in range(300):
        item, text = ("".join(rnd.choice("abc") for _ in range(rnd.randint(1, n))) for n in (90, 120))
        assert decontamination.least_distance(item, text)[0] == plain(item, text)


def test_items_found_within_edit_budget(spark):
    rnd = random.Random(3)
    items = [(i, words(rnd, 30, "abcdefgh")) for i in range(12)] + [(50, None), (51, " ")]
    docs = []
    for i, text in items[:12]:
        budget, at = int(0.05 * len(decontamination.normal(text))), list(text)
        for p in rnd.sample(range(1, len(at) - 1), budget + 3 if i % 3 == 2 else i % 3 * budget):
            at[p] = "Z"
        docs.append((i, words(rnd, 40, "abcdefgh") + "\n" + "".join(at).upper() + "  " + words(rnd, 40, "abcdefgh")))
    docs += [(90, None), (91, "")]
    tables = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    expected = {(i, i) for i in range(12) if i % 3 != 2}
    for block in (5000, 4):
        found = decontamination.find_items(*tables, block=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected
        clean = decontamination.drop_contaminated(*tables, block=block)
        assert {r.doc_id for r in clean.collect()} == {i for i, _ in docs} - {i for i, _ in expected}


def test_documents_are_read_once_for_many_blocks_of_items(spark, tmp_path):
    items = spark.range(200).selectExpr("id as item_id", "concat('item number ', id, ' of a long list of questions') as text")
    docs = spark.range(300).selectExpr("id as doc_id", "concat('before it. Item  Number ', id, ' of a long list of questions, after') as text", "id as t")
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    found = decontamination.find_items(stored, items, block=7, edit_rate=0)
    assert sorted(tuple(r) for r in found.collect()) == [(i, i, 0) for i in range(200)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    left = decontamination.drop_contaminated(stored, items, block=7, edit_rate=0)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == list(range(200, 300))


def test_archive_round_trip(spark):
    same = "<p>" + "same " * 40 + "</p>"
    pages = [(4, "http://a.b.org/x?q=1 2", same), (2, "http://WWW.b.org/", same), (3, None, "é"), (5, "http://a.b.org/x", None),
             (6, "http://c.org/\r\nWARC-Type: x", "é"), (9, "http://a\tb.org/x", "tab"), (10, "http://a\r\nb.org/x", "break"),
             (7, "http://a.b.org/x?q=1 2", same + "!"), (8, "http://b.org/" + "y" * 3000, same)]
    pages += [(i, f"http://h{i % 5}.org/{i}", f"page {i}" * (i % 40)) for i in range(100, 400)]
    df, folder = spark.createDataFrame(pages, "page_id bigint, url string, html string"), new_work_folder(spark, "archive")
    shards = warc.write_index(warc.write_records(df, folder), folder, block_lines=7)
    wanted = df.select("url", F.col("page_id").alias("page"))
    found = {r.page: tuple(r)[1:] for r in warc.read_records(warc.locate(wanted, shards, folder), folder).collect()}
    first = {}
    for i, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html, i)
    for i, _, html in pages:
        raw = (html or "").encode()
        revisit = len(raw) >= 100 and first[html] != i
        assert found[i] == (len(raw), hashlib.sha256(raw).hexdigest(), *(("revisit", first[html]) if revisit else ("response", None)))
    assert warc.locate(wanted.where("page = 4"), shards, folder).count() == 1


def test_addresses_of_shared_stores():
    assert [warc.store_address(x) for x in ("s3a://b/x", "s3n://b/x", "s3://b/x", "hdfs://n:1/x", "file:/x", "/x")] == [
        "s3://b/x", "s3://b/x", "s3://b/x", "hdfs://n:1/x", "file:/x", "file:///x"]


def test_url_rules(spark):
    urls = {
        "http://A.net/": ("a.net", "/", "net/", "block"), "https://x.example.net/en/1?q#f": ("x.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"), "http://b.org/fr": ("b.org", "/fr", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "http://a.net": ("a.net", "", None, "allow"),
        None: ("", "", None, "allow"), "no address": ("", "", None, "allow"), "http://b.org?x=/fr/": ("b.org", "", None, "allow"),
        "http://b.com/Casino/games": ("b.com", "/Casino/games", None, "block"), "http://b.com/casinos/": ("b.com", "/casinos/", None, "allow"),
        "http://b.com/calendar/2020/day/3": ("b.com", "/calendar/2020/day/3", None, "block"),
    }
    df = spark.createDataFrame([(u, "extra") for u in urls], "url string, rule string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(df).collect()} == urls


@pytest.mark.parametrize("url, verdict", [  # addresses made up for the test
    ("http://casino-night.com/a", "block"), ("https://www.grand-casino.com", "block"), ("http://b.com/best-poker", "block"),
    ("http://m.cheap-pills.com/en/1.html", "block"), ("http://ads.b.com/1", "block"), ("http://b.com/adult/1", "block"),
    ("http://b.com/adult-education", "allow"), ("http://b.com/stop-spam.html", "allow"), ("http://casinova.com/", "allow"),
    ("http://b.com/downloads/pads", "allow"), ("http://b.com/?phpsessid=1", "block")])
def test_blocked_words_stand_at_any_word_edge(url, verdict):
    assert url_rules.UrlRules([], url_rules.BLOCK_PATTERNS, {})(url)[3] == verdict


def test_rare_language_beside_millions_of_strings(spark):
    """Texts made up of random characters: nearly every string of the large one differs."""
    rnd = np.random.default_rng(1)
    large = ["".join(map(chr, rnd.integers(0x3400, 0x4DB0, 525_000))) for _ in range(8)]
    rare = "".join(map(chr, rnd.integers(0x5000, 0x5020, 60)))
    docs = spark.createDataFrame([(t, "aa") for t in large] + [(rare, "bb")], "text string, lang string").repartition(4)
    models = language_id.train(docs)
    assert models.languages == ["aa", "bb"] and models([rare, large[0][:200]])[0] == ["bb", "aa"]


def test_toxic_words_of_a_rare_language_count(spark):
    """Nonsense words made up for the test; 150 stand for insults in a common language, 6 in a rare one."""
    rnd = random.Random(12)
    pool = ["".join(rnd.choices("abcdefghijklmnop", k=9)) for _ in range(1000)]
    insults, rare, plain, rare_plain = pool[:150], pool[300:306], pool[306:800], pool[800:]

    def text(common, telling):
        return " ".join(rnd.choices(common, k=30) + rnd.sample(telling, min(len(telling) - len(telling) // 6, 20)))
    toxic = [text(plain, insults) for _ in range(600)] + [text(rare_plain, rare) for _ in range(12)]
    clean = [text(plain, []) for _ in range(3000)] + [text(rare_plain, []) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(toxic + clean)), "doc_id int, text string")
    labels = docs.where("doc_id < 1800").selectExpr("doc_id", "int(doc_id < 612) as toxic")
    model = toxicity.train(docs, labels)
    unseen = [text(rare_plain, rare), text(plain, insults), text(rare_plain, []), text(plain, [])]
    found = toxicity.score_toxicity(spark.createDataFrame([(t,) for t in unseen], "text string").coalesce(1), model).collect()
    assert [r.score >= 0.5 for r in found] == [True, True, False, False]


def test_toxic_words_inside_text_without_spaces(spark):
    """Chinese characters in random order, made up for the test; three pairs stand for insults."""
    rnd = random.Random(13)
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 400)]
    insults = ["".join(rnd.sample(letters, 2)) for _ in range(3)]

    def text(telling):
        parts = ["".join(rnd.choices(letters, k=rnd.randint(5, 30))) for _ in range(4)]
        return rnd.choice(telling).join(parts) if telling else "".join(parts)
    docs = spark.createDataFrame([(i, text(insults if i < 300 else None)) for i in range(3000)], "doc_id int, text string")
    labels = docs.where("doc_id < 900").selectExpr("doc_id", "int(doc_id < 300) as toxic")
    unseen = spark.createDataFrame([(i, text(insults if i < 100 else None)) for i in range(300)], "doc_id int, text string")
    for sizes in ({}, {"part_rows": 500, "parts": 2}):  # one shard, and the mean of three
        model = toxicity.train(docs, labels, **sizes)
        found = {r.doc_id for r in toxicity.score_toxicity(unseen, model).where("score >= 0.5").collect()}
        assert len(found & set(range(100))) >= 95 and len(found - set(range(100))) <= 5


def test_word_beginnings_count_letters():
    """The first four letters of a Greek word hash like those four letters alone."""
    texts = pa.array(["αβγδεζηθ", "αβγδ", None, "", "αβγ"])
    text, h = toxicity.word_hashes(texts, toxicity.RunHasher())
    of = [set(h[text == i].tolist()) for i in range(5)]
    assert of[1] < of[0] and len(of[0]) == 4 and len(of[1]) == 1 and not of[2] and not of[3] and not of[4] & of[0]


def test_characters_are_taken_apart_in_small_pieces(monkeypatch):
    """However many texts come at once; the strings are the same. The texts are made up."""
    texts = ["Ein Satz.", None, "", "a third text, quite a bit longer than the others " * 4, "123", "último"] * 20
    code, offsets, letters = language_id.grams(texts)
    sizes, grams = [], language_id.grams
    monkeypatch.setattr(language_id, "PIECE", 300)
    monkeypatch.setattr(language_id, "grams", lambda some: sizes.append(sum(len(t or "") for t in some)) or grams(some))
    parts, distinct = language_id.distinct_grams(texts)
    assert max(sizes) <= 300 + max(len(t or "") for t in texts) and len(distinct) == len(set(code.tolist()))
    assert (np.concatenate([distinct[at] for at, _, _ in parts]) == code).all()
    assert (np.concatenate([np.diff(o) for _, o, _ in parts]) == np.diff(offsets)).all()
    assert (np.concatenate([x for _, _, x in parts]) == letters).all()


def test_passages_are_cut_once(spark):
    """A filter on what is left doesn't cut the texts again in a second Python process."""
    docs = spark.createDataFrame([(1, "a" * 150), (2, "a" * 150)], "doc_id bigint, text string")
    cut = repeats.remove_repeats(docs).where((F.octet_length("kept") > 0) | (F.col("n_spans") == 0))
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bArrowEvalPython\b", plan)) == 1
    assert [r.doc_id for r in cut.collect()] == [1]


def test_bucket_masks_need_no_python_processes(spark):
    prints = spark.range(4).selectExpr("id AS fingerprint", "0L AS mask")
    buckets = simhash._buckets(prints, 3, [0])
    assert "ExistingRDD" not in buckets._jdf.queryExecution().executedPlan().toString()
    shared = {simhash._signed(m) for m in simhash.covering_masks(3) if len({i & m for i in range(4)}) < 4}
    assert {r["mask"] for r in buckets.collect()} == shared


def test_language_models_keep_blocks_to_themselves(spark):
    """Blocks that were read go with the models and aren't sent with them."""
    docs = spark.createDataFrame([("abc def", "x"), ("uvw xyz", "y")], "text string, lang string")
    models = language_id.train(docs)
    sent = len(pickle.dumps(models))
    assert models(["abc", "xyz"])[0] == ["x", "y"] and models._block.cache_info().currsize
    assert len(pickle.dumps(models)) == sent and "_block" not in vars(pickle.loads(pickle.dumps(models)))
