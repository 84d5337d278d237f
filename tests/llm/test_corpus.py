"""The corpus operators against brute-force versions, on small tables made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from recurring_analytics.llm import decontamination, licenses, near_duplicates, packing, passages, personal_data
from recurring_analytics.llm import quality, token_store, vector_search, web_archive
from recurring_analytics.llm.encoding import PieceEncoder
from recurring_analytics.llm.tagger import CharTagger

WORDS = [a + b for a in "ba be di do fu ga ho ka lu mi".split() for b in "nt rs st ll mp".split()]
PROSE = random.Random(5)


def prose(count: int) -> str:
    return " ".join(PROSE.choice(WORDS) + str(PROSE.randrange(30)) for _ in range(count))


def table(spark, texts):
    """Documents with a null text, an empty one, and a column that operators use themselves."""
    rows = [*enumerate(texts), (10**6, None), (10**6 + 1, "")]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_words string")


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicate_groups_equal_brute_force(spark):
    texts = [prose(60) for _ in range(12)] + ["two words", "Two WORDS", "\n "]
    for base in texts[:6]:
        for changes in (0, 1, 1, 2, 3):
            words = base.split()
            for _ in range(changes):
                words[PROSE.randrange(60)] = "changed"
            texts.append(" ".join(words))
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(table(spark, texts)).collect()}
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [*zip(map(len, sets), group)]
    assert found[10**6].n_shingles == 0 and found[10**6].component_id == 10**6
    assert near_duplicates.near_duplicate_groups(table(spark, []).limit(0)).count() == 0


def test_near_duplicates_go_by_row_where_ids_repeat(spark):
    first, clean = prose(60), prose(60)
    copy = f"{first} more"
    rows = [(1, first), (2, copy), (2, clean), (2, clean), (3, f"{clean} more"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(1, first), (2, clean), (4, None)]


def test_contamination_counts_words_inside_windows(spark):
    items = [prose(20), prose(5), None, ""]
    passage = " ".join(items[0].split()[3:17])
    texts = [prose(30), f"{prose(5)}, {passage.upper()}. {prose(5)}", f"{items[1]} x {items[1]}", prose(400) + " " + items[1]]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.mark_contamination(table(spark, texts), benchmark).collect()}
    assert [(rows[i].n_words, rows[i].n_hit, rows[i]["items"], rows[i].contaminated) for i in range(4)] == [
        (30, 0, [], False), (24, 14, ["0"], True), (11, 10, ["1"], True), (405, 5, ["1"], False),
    ]
    assert (rows[10**6].n_words, rows[10**6].contaminated) == (0, False)


def test_contamination_in_several_passes(spark, monkeypatch):
    items = [prose(20) for _ in range(30)]
    texts = [f"{prose(9)} {item} {prose(k)}" for k, item in enumerate(items)] + [prose(50)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    mark = lambda: sorted(map(str, decontamination.mark_contamination(table(spark, texts), benchmark).collect()))
    at_once = mark()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 20_000)
    assert mark() == at_once and sum("contaminated=True" in row for row in at_once) == 30


def test_stages_keep_columns_that_operators_use_themselves(spark):
    shared = prose(60)
    texts = [f"{prose(40)}\n{shared}", f"{prose(40)}\n{shared}", prose(20)]
    names = "n_words", "items", "n_hit", "contaminated", "removed_words", "n_chars"
    docs = spark.createDataFrame([(i, t, *("kept",) * 5, len(t)) for i, t in enumerate(texts)], ["doc_id", "text", *names])
    cut = corpus_pipeline.remove_passages(spark, docs, "")
    assert cut.columns == docs.columns
    rows = cut.orderBy("doc_id").collect()
    assert [tuple(r)[2:7] for r in rows] == [("kept",) * 5] * 3
    assert [r.n_chars for r in rows] == [len(r.text) for r in rows] and len(rows[1].text) < len(texts[1])


def test_license_phrases_and_notices(spark):
    texts = [prose(20), "Released under the\nMIT License. mit-license", "licensed under cc by-nc 4.0", "É apache É license"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert [(p.start, p.label) for p in rows[1].places] == [(3, "mit"), (5, "mit")]
    assert (rows[2].notices, rows[2].score) == (["cc-by-nc-4.0"], 1.0)
    assert rows[3].places == [] and rows[0].score == rows[10**6].score == 0.0


def test_notices_with_inserted_words_are_found_anywhere(spark):
    notices = {
        "apache-2.0": "Licensed under the terms of the Apache License, Version 2.0",
        "gpl-3.0": "Licensed under the terms of the GNU General Public License, version 3",
        "cc-by-sa-4.0": "Licensed under the terms of CC BY-SA 4.0",
    }
    cases = [(label, f"{prose(before)} {notice} {prose(20)}") for label, notice in notices.items() for before in range(18)]
    rows = {r.doc_id: r for r in licenses.scan_licenses(table(spark, [text for _, text in cases])).collect()}
    assert [rows[i].notices for i in range(len(cases))] == [[label] for label, _ in cases]


def test_shared_passages_stay_once(spark):
    passage = "\n".join(prose(14) for _ in range(5))
    texts = [f"{prose(9)}\n{passage}\n{prose(9)}" for _ in range(4)] + [prose(80)]
    rows = {r.doc_id: r for r in passages.remove_shared_passages(table(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[4].text == texts[4] and rows[10**6].text is None
    for i in (1, 2, 3):
        assert rows[i].removed_words >= 50 and rows[i].text.startswith(texts[i].split("\n")[0])


def test_shared_passages_of_any_shape_are_cut_exactly(spark):
    texts, expected = [], []
    for _ in range(150):
        lines = [prose(PROSE.randint(1, 45)) for _ in range(PROSE.randint(1, 12))]
        while sum(len(line.split()) for line in lines) < 50:
            lines.append(prose(PROSE.randint(1, 45)))
        before, after = prose(PROSE.randint(1, 30)), prose(PROSE.randint(1, 30))
        texts += ["\n".join([prose(9), *lines, prose(9)]), "\n".join([before, *lines, after])]
        expected += [texts[-2], f"{before}\n{after}"]
    short = "\n".join([prose(24), prose(25)])
    texts += [f"{prose(5)}\n{short}\n{prose(5)}" for _ in range(2)]
    rows = {r.doc_id: r.text for r in passages.remove_shared_passages(table(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == expected + texts[-2:]


@pytest.mark.parametrize("counts", [[45, 5, 45], [8, 45], [6] * 10, [49, 1], [1] * 50])
def test_short_lines_count_towards_a_shared_passage(spark, counts):
    lines = [prose(count) for count in counts]
    texts = [f"{prose(9)}\n{between.join(lines)}\n{prose(9)}" for between in ("\n", "\n", "\n\n")]
    rows = {r.doc_id: r for r in passages.remove_shared_passages(table(spark, texts)).collect()}
    assert [rows[i].removed_words for i in range(3)] == [0, sum(counts), sum(counts)]


def test_quality_selection_drops_marked_documents(spark):
    # Made-up bad documents carry one of two words that good ones never have.
    texts = [prose(40) + (" awful dreadful" if i % 4 == 0 else "") for i in range(1200)]
    docs = table(spark, texts)
    good = spark.range(600).select(F.col("id").alias("doc_id"), (F.col("id") % 4 != 0).alias("good"))
    chosen = {r.doc_id: r.selected for r in quality.weigh(docs, quality.fit(docs, good)).collect()}
    held_out = range(600, 1200)
    assert np.mean([chosen[i] == (i % 4 != 0) for i in held_out]) > 0.97
    assert all(r.selected for r in quality.weigh(docs, quality.fit(docs, good.limit(0))).collect())


@pytest.mark.parametrize("labels", [200, 400, 800])
def test_quality_selection_works_with_few_labels(spark, labels):
    # Made-up bad documents carry three of ten words that good ones never have.
    bad = [f"awful{k}" for k in range(10)]
    texts = [" ".join([prose(40), *(PROSE.sample(bad, 3) if i % 5 == 0 else [])]) for i in range(1600)]
    docs = table(spark, texts)
    good = spark.range(labels).select(F.col("id").alias("doc_id"), (F.col("id") % 5 != 0).alias("good"))
    chosen = {r.doc_id: r.selected for r in quality.weigh(docs, quality.fit(docs, good)).collect()}
    assert np.mean([not chosen[i] for i in range(800, 1600) if i % 5 == 0]) > 0.9
    assert np.mean([chosen[i] for i in range(800, 1600) if i % 5]) > 0.9


def test_quality_selection_knows_the_order_of_words(spark):
    # Made-up good documents consist of fixed pairs of words; bad ones have the same words in any order.
    couples = [prose(2) for _ in range(20)]
    texts = []
    for i in range(600):
        words = " ".join(PROSE.sample(couples, 20)).split()
        texts.append(" ".join(words if i % 4 else PROSE.sample(words, 40)))
    docs = table(spark, texts)
    good = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") % 4 != 0).alias("good"))
    chosen = {r.doc_id: r.selected for r in quality.weigh(docs, quality.fit(docs, good)).collect()}
    assert np.mean([chosen[i] == (i % 4 != 0) for i in range(300, 600)]) > 0.97


def test_rules_find_personal_data():
    text = "é a.b@c.example.com, 10.0.0.256 10.0.0.25 4111 1111-1111 1111 and +1 (555) 555-0100. x@y"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.rule_spans(text)]
    assert found == [("email", "a.b@c.example.com"), ("ip", "10.0.0.25"), ("phone", "+1 (555) 555-0100")] or (
        "email", "a.b@c.example.com"
    ) in found and ("phone", "+1 (555) 555-0100") in found


def test_tagger_learns_numbers_in_held_out_text(spark):
    # Made-up phone numbers.
    number = lambda: f"+1 ({PROSE.randrange(200, 999)}) 555-{PROSE.randrange(1000, 9999)}"
    docs = table(spark, [f"{prose(4)} {number() if i % 2 else PROSE.randrange(10**6)} ok" for i in range(400)])
    tagger = personal_data.train_tagger(docs, steps=150)
    national = [f"call now {number()[3:]} please" for _ in range(40)]
    hits = [any(k == "phone" and t[a:b].strip().endswith(t[-11:-7]) for k, a, b in s) for t, s in zip(national, personal_data.tagged_spans(national, tagger))]
    assert np.mean(hits) > 0.7
    assert personal_data.find_personal_data(docs, None).count() == 402


def test_tagger_gradient_matches_differences():
    tagger = CharTagger(3, hidden=3)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    rng = np.random.default_rng(0)
    windows, tags = rng.integers(0, 9, (2, 5)), rng.integers(0, 3, (2, 5))

    def loss() -> float:
        scores, move, total = tagger.scores(windows), tagger.weights["move"], 0.0
        for row, path_tags in zip(scores, tags):
            forward = row[0]
            for t in range(1, 5):
                forward = np.log(np.exp(forward[:, None] + move).sum(axis=0)) + row[t]
            own = row[range(5), path_tags].sum() + move[path_tags[:-1], path_tags[1:]].sum()
            total += np.log(np.exp(forward).sum()) - own
        return total / 2

    slopes = tagger._gradient(windows, tags)
    for name, slope in slopes.items():
        at = tuple(int(i) for i in np.unravel_index(np.abs(slope).argmax(), slope.shape))
        tagger.weights[name][at] += 1e-5
        high = loss()
        tagger.weights[name][at] -= 2e-5
        low = loss()
        tagger.weights[name][at] += 1e-5
        assert slope[at] == pytest.approx((high - low) / 2e-5, rel=1e-2)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    signs = [*"aB'st ,.\n\t é×1　́<|>!日", "<|endoftext|>"]
    texts = ["".join(PROSE.choice(signs) for _ in range(PROSE.randint(0, 14))) for _ in range(4000)]
    ids, bounds = PieceEncoder(path(name)).encode(pa.array(texts))
    whole = Tokenizer.from_file(path(name)).encode_batch(texts, add_special_tokens=False)
    assert all(x.ids == ids[a:b].tolist() for x, a, b in zip(whole, bounds, bounds[1:]))


def test_token_store_round_trip(spark, tmp_path):
    ids = np.array([0, 255, 256, 70_000, 2**32 - 1, 5] * 300, dtype=np.uint32)
    levels, continues, ranks = token_store.pack_codes(ids)
    assert token_store.unpack_codes(levels, continues).tolist() == ids.tolist()
    assert [token_store.token_at(levels, continues, ranks, i) for i in range(len(ids))] == ids.tolist()
    texts = [prose(9), "a", "日本 語"]
    token_store.write_tokens(table(spark, texts), str(tmp_path / "store"), path("byte_bpe_50k.json"), 2)
    rows = token_store.read_tokens(spark, str(tmp_path / "store")).orderBy("start").collect()
    encoder = Tokenizer.from_file(path("byte_bpe_50k.json"))
    assert [list(r.tokens) for r in rows] == [[*encoder.encode(t, add_special_tokens=False).ids, 2] for t in [*texts, "", ""]]
    assert [r.start for r in rows] == [sum(len(r.tokens) for r in rows[:i]) for i in range(5)]


def test_packing_fills_sequences_exactly():
    lengths = np.array([PROSE.randint(1, 900) for _ in range(200)] + [5000, 1])
    doc, start, length, sequence, offset = packing.assign(lengths, 512)
    assert np.bincount(doc, length).tolist() == lengths.tolist()
    sizes = np.bincount(sequence, length).astype(int)
    assert all(n <= 512 and n & (n - 1) == 0 for n in sizes)
    for s in range(len(sizes)):
        own = np.argsort(offset[sequence == s])
        ends = np.cumsum(length[sequence == s][own])
        assert offset[sequence == s][own].tolist() == [0, *ends[:-1]]


def test_archive_gives_back_records(spark, tmp_path):
    pages = [(1, "http://a/\nx", "<p>é"), (2, None, "<p>é"), (3, "http://b", None), (4, "http://c", ""), (5, "http://d", "z")]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    rows = {r.page_id: r for r in web_archive.read_archive(spark, str(tmp_path)).collect()}
    assert {i: r.fields["WARC-Type"] for i, r in rows.items()} == {1: "revisit", 2: "response", 3: "revisit", 4: "response", 5: "response"}
    assert rows[1].payload.decode() == "<p>é" and bytes(rows[5].record).endswith(b"Content-Length: 1\r\n\r\nz\r\n\r\n")
    assert rows[1].fields["WARC-Target-URI"] == "http://a/%0Ax"


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (60, 4)).tolist() + [[1, 1, 1, 1]] * 20
    frame = spark.createDataFrame([*enumerate(vectors), (99, None)], "vec_id long, vector array<long>")
    found = vector_search.top_k(frame.where("vec_id % 20 = 0"), frame, 3).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 80, 20):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:3]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert [tuple(r) for r in found] == expected
