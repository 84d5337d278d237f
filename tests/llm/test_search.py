"""Hard negatives, ranked search and fingerprint groups against brute-force versions.

All rows are made up for the tests, with nulls, ties, repeated rows and
columns whose names the operators use themselves.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from recurring_analytics.llm import fuzzy_fingerprints, hard_negatives, lexical_search, queries
from recurring_analytics.llm.components import connected_components
from recurring_analytics.llm.storage import stored

VECTORS = "vec_id long, label int, vector array<long>, score string, cell string"


def brute_negatives(anchors, rows, positives=5, negatives=5):
    sound = lambda table: [r[:3] for r in table if None not in r[:3] and None not in r[2]]
    out, score = [], lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor, label, vector in {r[0]: r for r in sorted(sound(anchors), reverse=True)}.values():
        ranked = sorted((-score(vector, v), i, other == label) for i, other, v in sound(rows) if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2]][:positives]:
            fit = [(n, i) for n, i, same in ranked if not same and 80 * -p <= 100 * -n <= 100 * -p][:negatives]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(4096, 16384), (7, 40)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks[1])
    rng = random.Random(3)
    # Few values give many ties; a third of the rows are one vector.
    rows = [(i, rng.randrange(3), [4, 4, 4] if i % 3 == 0 else [rng.randint(-2, 5) for _ in range(3)], "x", "y") for i in range(150)]
    rows += [(900, None, [1, 1, 1], None, None), (901, 1, None, None, None), (902, 1, [1, None, 1], None, None), (None, 1, [1, 1, 1], None, None)]
    rows += [(903, 1, [5, 5], None, None), (904, 2, [], None, None), *rows[:4]]
    frame = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives.mine_hard_negatives(frame.where("vec_id % 10 = 0 or vec_id is null or vec_id > 900"), frame)
    asked = [r for r in rows if r[0] is None or r[0] % 10 == 0 or r[0] > 900]
    assert sorted(map(tuple, found.collect())) == brute_negatives(asked, rows)
    assert hard_negatives.mine_hard_negatives(frame.limit(0), frame.limit(0)).count() == 0


def test_large_products_stay_exact(spark):
    rows = [(i, i % 2, [2**27 + i, 1 - i]) for i in range(12)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    assert sorted(map(tuple, hard_negatives.mine_hard_negatives(frame, frame).collect())) == brute_negatives(rows, rows)


TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_ranks(items, docs, k=10):
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    number, length = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    wanted, out = defaultdict(set), []
    for item, text in items:
        wanted[item] |= set(terms(text))
    for item, words in wanted.items():
        scores = []
        for doc, c in counted:
            m = 10 + 90 * sum(c.values()) * number // max(length, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in words if c[t]), doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("terms_at_once", [1 << 20, 12])
def test_ranks_equal_brute_force(spark, monkeypatch, terms_at_once):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", terms_at_once)
    monkeypatch.setattr(lexical_search, "DOCUMENT_TILE", 16)
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("Ab", "éÉ", "x_", "9", "İ") for b in range(6)]
    text = lambda most: " ".join(rng.choice(words) for _ in range(rng.randint(1, most)))
    copies = text(20)
    docs = [(i, copies if i % 3 == 0 else text(40)) for i in range(300)]
    docs += [(500, None), (501, ""), (502, "-- ."), (None, "ab1"), (503, " ".join(words * 3000)), docs[7], docs[7]]
    rng.shuffle(docs)
    items = [(i, text(12)) for i in range(40)] + [(50, None), (51, "unseen"), (None, "Ab1 ab2"), (3, "ab1"), (4, copies), (4, copies)]
    found = lexical_search.rank_documents(
        spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, score int"),
        spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, id int").repartition(5),
    )
    assert sorted(map(tuple, found.collect()), key=str) == brute_ranks(items, docs)


def test_search_without_rows(spark):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert lexical_search.rank_documents(items, docs.limit(0)).count() == 0
    assert lexical_search.rank_documents(items.limit(0), docs).count() == 0
    assert [tuple(r) for r in lexical_search.rank_documents(items, docs).collect()] == brute_ranks([(1, "word")], [(1, "word")])


def brute_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(names, linked):
    group = dict.fromkeys(names)
    for start in sorted(names):
        if group[start] is None:
            queue, group[start] = [start], start
            while queue:
                here = queue.pop()
                for other in names:
                    if group[other] is None and linked(here, other):
                        group[other] = start
                        queue.append(other)
    return group


def test_fingerprint_groups_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "One", "oNE", "a b c", "A b\tc", "É é x y z"]
    for _ in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randint(60, 300))]
        for changes in (0, 0, 1, 1, 2, 4):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rows = [*enumerate(texts), (3, "One")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    found = fuzzy_fingerprints.fingerprint_groups(docs).collect()
    prints = {i: brute_fingerprint(t) for i, t in rows}
    groups = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == sorted((i, prints[i], groups[i]) for i, _ in rows)
    assert len(set(groups.values())) < len(texts) - 20
    assert fuzzy_fingerprints.fingerprint_groups(docs.limit(0)).count() == 0


def test_fingerprints_with_few_differences_share_a_key():
    rng = random.Random(7)
    first = [rng.getrandbits(64) for _ in range(4000)]
    second = [x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for x in first]
    keys = []
    for prints in (first, second):
        sets = [set() for _ in prints]
        for owner, key in zip(*fuzzy_fingerprints.keys_of(np.array(prints, dtype=np.uint64))):
            sets[owner].add(int(key))
        keys.append(sets)
    assert all(a & b for a, b in zip(*keys))


def test_chains_and_dense_groups_of_fingerprints(spark):
    rng = random.Random(8)
    signed = lambda x: x - 2**64 if x >> 63 else x
    prints = {rng.getrandbits(64) for _ in range(150)}
    centre = rng.getrandbits(64)
    prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(200)}
    step = centre
    for _ in range(30):
        step ^= sum(1 << b for b in rng.sample(range(64), 4))
        prints.add(step)
    linked = fuzzy_fingerprints.linked_fingerprints(spark.createDataFrame([(signed(x),) for x in prints], "fingerprint long"))
    names = [signed(x) for x in prints]
    expected = smallest_reachable(names, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4)
    assert {r.node: r.component for r in linked.collect()} == {a: b for a, b in expected.items() if a != b}


def test_fingerprint_keys_are_never_broadcast(spark):
    # A fingerprint has over a hundred keys, which Spark estimates to be as small as the fingerprint itself.
    distinct = stored(spark.range(20_000).select(F.xxhash64("id").alias("fingerprint")), "fingerprints")
    setting = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "8m")
    try:
        assert fuzzy_fingerprints.linked_fingerprints(distinct).count() == 0
    finally:
        spark.conf.set(setting, before)


def test_links_of_a_dense_group_grow_with_its_size(spark, monkeypatch):
    rng = random.Random(9)
    centre, counts = rng.getrandbits(63), []
    prints = {centre ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 3))) for _ in range(1500)}

    def counted(edges):
        counts.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(fuzzy_fingerprints, "connected_components", counted)
    linked = fuzzy_fingerprints.linked_fingerprints(spark.createDataFrame([(x,) for x in prints], "fingerprint long"))
    assert {(r.node, r.component) for r in linked.collect()} == {(x, min(prints)) for x in prints - {min(prints)}}
    assert counts[-1] < 2 * len(prints)


def test_keys_of_two_fingerprints_take_one_row(spark, monkeypatch):
    rng = random.Random(10)
    pairs = [(x, x ^ sum(1 << b for b in rng.sample(range(63), 3 + i % 4))) for i, x in enumerate(rng.getrandbits(63) for _ in range(200))]
    prints, rows = [x for pair in pairs for x in pair], []

    def counted(frame, purpose):
        table = stored(frame, purpose)
        rows.append(table.count())
        return table

    monkeypatch.setattr(fuzzy_fingerprints, "stored", counted)
    linked = fuzzy_fingerprints.linked_fingerprints(spark.createDataFrame([(x,) for x in prints], "fingerprint long"))
    assert {(r.node, r.component) for r in linked.collect()} == {(max(p), min(p)) for p in pairs if (p[0] ^ p[1]).bit_count() <= 4}
    keys = Counter(fuzzy_fingerprints.keys_of(np.array(prints, dtype=np.uint64))[1].tolist())
    assert sum(rows) == sum(n > 1 for n in keys.values())


def test_queries_over_the_sample_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(map(tuple, queries.ranked_documents(spark, folder).collect()), key=str) == brute_ranks(items, documents)
    found = queries.documents_by_fingerprint(spark, folder).collect()
    assert {(r.doc_id, r.fingerprint) for r in found} == {(i, f"{brute_fingerprint(t):016x}") for i, t in documents}
    vectors = queries.whole_vectors(spark, folder, "label")
    rows = [tuple(r) for r in vectors.select("vec_id", "label", "vector").collect()]
    expected = brute_negatives([r for r in rows if r[0] % 100 == 0], rows)
    assert sorted(map(tuple, queries.hard_negatives_of(vectors).collect())) == expected and expected
