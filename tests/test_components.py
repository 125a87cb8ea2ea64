"""Record linkage against a brute-force union-find on rows made here."""

import random

from dimloom.plans.linkage import patient_record_links
from dimloom.sources.schemas import PATIENT_REGISTER


def _brute(rows):
    recs = sorted({(r[2], r[1]) for r in rows if r[2] is not None and r[2] > 0 and r[1] is not None})
    parent = {r: r for r in recs}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    keys = {}
    for pid, pk, site, _, dob, _, nupi, _, _ in rows:
        if site is None or site <= 0 or pk is None:
            continue
        rec = (site, pk)
        ks = []
        if nupi:
            ks.append(("n", nupi))
        clean = (pid or "").replace(" ", "").replace("-", "")
        if clean and dob is not None and str(dob) != "1900-01-01":
            ks.append(("i", clean, dob))
        for k in ks:
            if k in keys:
                a, b = find(rec), find(keys[k])
                parent[max(a, b)] = min(a, b)
            else:
                keys[k] = rec
    out = {}
    for r in recs:
        out[r] = find(r)
    sizes = {}
    for g in out.values():
        sizes[g] = sizes.get(g, 0) + 1
    return {r: (g, sizes[g]) for r, g in out.items()}


def test_links_match_union_find(spark):
    import datetime as dt
    rnd = random.Random(7)
    rows = []
    # Made-up register rows: a long chain of transfers, shared identifiers,
    # placeholder birth dates, blank identifiers and repeated rows.
    for i in range(30):
        rows.append((f"A-{i}", i, 10 + i % 3, "F", dt.date(1990, 1, 1), None, f"N{i}", None, None))
        rows.append((f"A-{i + 1}", i + 100, 20 + i % 2, "F", dt.date(1990, 1, 1), None, f"N{i}", None, None))
    for i in range(40):
        rows.append((rnd.choice(["X 1", "X-1", "x1", "", None]), rnd.randint(1, 60), rnd.choice([None, 0, -1, 5, 6]),
                     "M", rnd.choice([None, dt.date(1900, 1, 1), dt.date(1980, 5, 5)]), None,
                     rnd.choice([None, "", "Z", "Y"]), None, None))
    rows += rows[:5]
    df = spark.createDataFrame(rows, PATIENT_REGISTER)
    got = {(r.site_code, r.patient_pk): ((r.group_site_code, r.group_patient_pk), r.group_size)
           for r in patient_record_links(df).collect()}
    assert got == _brute(rows)


def test_components_of_random_graphs_match_union_find(spark):
    from dimloom.operators.components import connected_components

    rnd = random.Random(11)
    recs = [(rnd.randint(1, 9), i) for i in range(400)]
    edges = []
    # A chain of 60 records, each sharing one key with the next, needs
    # several propagation rounds; the rest share keys at random.
    for j in range(60):
        edges += [(*recs[j], f"c{j}"), (*recs[j + 1], f"c{j}")]
    for r in recs[100:]:
        for _ in range(rnd.randint(0, 2)):
            edges.append((*r, f"k{rnd.randint(0, 250)}"))
    edges += edges[:20]
    parent = {r: r for r in recs}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for s, p, k in edges:
        if k in first:
            a, b = find((s, p)), find(first[k])
            parent[max(a, b)] = min(a, b)
        else:
            first[k] = (s, p)
    roots = {r: find(r) for r in recs}
    sizes = {}
    for g in roots.values():
        sizes[g] = sizes.get(g, 0) + 1

    e_df = spark.createDataFrame(edges, "s BIGINT, p BIGINT, k STRING").repartition(8)
    r_df = spark.createDataFrame(recs, "s BIGINT, p BIGINT")
    got = {(r.s, r.p): ((r.group_s, r.group_p), r.group_size)
           for r in connected_components(e_df, ["s", "p"], "k", records=r_df).collect()}
    assert got == {r: (g, sizes[g]) for r, g in roots.items()}


def test_long_shuffled_chain_takes_few_rounds(spark, monkeypatch):
    """5,000 records, each sharing a key with the next, in random order."""
    import random

    from dimloom.operators import components

    order = list(range(5000))
    random.Random(7).shuffle(order)
    rows = [(r, f"k{k}") for i, r in enumerate(order) for k in (i, i + 1)]
    rounds = []
    step = components._propagate
    monkeypatch.setattr(components, "_propagate", lambda *a: rounds.append(1) or step(*a))
    edges = spark.createDataFrame(rows, "record bigint, key string")
    groups = components.connected_components(edges, ["record"], "key").groupBy("group_record", "group_size").count()
    assert [tuple(r) for r in groups.collect()] == [(0, 5000, 5000)]
    assert len(rounds) < 30
