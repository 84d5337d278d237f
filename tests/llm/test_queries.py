"""The queries against plain Python, over small tables made up for the test, with odd rows among them."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from recurring_analytics.llm import queries

# All texts, addresses and numbers here are made up for the test.
PASSAGE = "one river carries seven small boats past the old mill before noon and returns them at night"
TEXTS = [
    "Released under the GNU General Public License. The MIT License, mit license; CC-BY 4.0 (Apache\n License)",
    "ÄMIT License mit LICENSEÄ cc by cc by gnu general public licence",
    f"Notes: {PASSAGE.upper()}! {PASSAGE} again",
    PASSAGE.replace("old", "new") + " filler" * 30,
    "Tiny item",
    "é write to a.b+c@mail.example.org or x@y, from 10.0.0.255, 10.0.0.256 and 1.2.3.4.5",
    "pay 4111 1111 1111 1111 or 4111-1111-1111-1112, call +49 (30) 1234-5678, not +1 23 or +1234567890123456",
    "same text in two rows",
    "same text in two rows",
    "",
    None,
    "\x00 .,; \n",
    "long " * 3000 + "tail",
]
ITEMS = [("b", PASSAGE), ("a", PASSAGE), ("c", "tiny ITEM"), ("d", None), ("e", "..."), (None, "filler filler")]
PAGES = [(1, "<p>é"), (2, "<p>é"), (3, None), (4, ""), (5, "z"), (9, "<p>é"), (7, "z" * 5000)]
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, words string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, "http://a.example", h) for i, h in PAGES], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_id(frame, name: str = "doc_id") -> dict:
    rows = frame.collect()
    found = {row[name]: row for row in rows}
    assert len(found) == len(rows)
    return found


def digest(parts: list[str]) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_license_places(spark, tables):
    found = by_id(queries.license_scan(spark, tables))
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        own, row = words(text), found[3 * i]
        places = [(k, label) for p, label in PHRASES.items() for k in range(len(own)) if own[k : k + len(p.split())] == p.split()]
        starts, labels = [k for k, _ in places], {label for _, label in places}
        assert (row.n_words, row.n_base) == (len(own), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(row.labels.split(",")) | {""}
        assert 0 <= row.score <= 1


def test_benchmark_contamination(spark, tables):
    found = by_id(queries.benchmark_contamination(spark, tables))
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        own, hit, items = words(text), set(), set()
        for item, item_text in ITEMS:
            whole = words(item_text)
            size = min(13, len(whole))
            for window in [whole[k : k + size] for k in range(len(whole) - size + 1)] if whole else []:
                for k in range(len(own) - size + 1):
                    if own[k : k + size] == window:
                        hit |= {*range(k, k + size)}
                        items |= {item} - {None}
        expected = (len(own), len(hit), len(items), digest(sorted(items)), bool(hit) and 20 * len(hit) >= len(own))
        row = found[3 * i]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == expected


def luhn(number: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_by_rules(spark, tables):
    digits = lambda text: re.sub("[^0-9]", "", text)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(part) <= 255 for part in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    }
    found = by_id(queries.personal_data_spans(spark, tables))
    assert len(found) == len(TEXTS)
    total = dict.fromkeys(kinds, 0)
    for i, text in enumerate(TEXTS):
        row, spans = found[3 * i], []
        for kind, (pattern, valid) in kinds.items():
            own = [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if valid(m[0])]
            assert row[f"n_{kind}"] == len(own)
            total[kind] += len(own)
            spans += own
        assert row.base_sha256 == digest(spans)
        assert {*spans} <= {*row.spans.split(",")}
    assert all(total.values())


def test_token_digests(spark, tables):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, start = by_id(queries.token_digests(spark, tables)), 0
    for i, text in enumerate(TEXTS):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 2]
        row = found[3 * i]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), checksum(ids))
        start += len(ids)


def test_packed_pieces_hold_every_id_once(spark, tables):
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = queries.packed_sequences(spark, tables).collect()
    for i, text in enumerate(TEXTS):
        ids, at = [*encoder.encode(text or "", add_special_tokens=False).ids, 1], 0
        for piece in sorted((p for p in pieces if p.doc_id == 3 * i), key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids)) and piece.length > 0
            assert piece.ids_crc32 == checksum(ids[at : at + piece.length])
            at += piece.length
        assert at == len(ids)
    filled: dict[int, int] = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert max(filled.values()) <= 2048


def test_archived_pages(spark, tables):
    found = by_id(queries.archived_pages(spark, tables), "page_id")
    assert len(found) == len(PAGES)
    for page, html in PAGES:
        payload = (html or "").encode()
        holder = max(i for i, other in PAGES if (other or "") == (html or ""))
        name = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected = (len(payload), name, *(("response", None) if holder == page else ("revisit", holder)))
        row = found[page]
        assert (row.payload_bytes, row.payload_digest, row.record_type, row.refers_to) == expected
