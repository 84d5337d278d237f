"""Find personal data in whole texts, by fixed rules and by a trained character tagger.

The rules state what certainly counts. The tagger learns from the spans that
they find in a sample of the corpus, and from the same values in notations that
the rules leave out, and adds what it finds elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_analytics.llm.storage import slices
from recurring_analytics.llm.tagger import CharTagger, char_classes

KINDS = ("email", "ip", "card", "phone")
#: Characters of a window, and how far one window lies from the next.
WINDOW, STRIDE = 64, 32

_SIGN = re.compile(r"[0-9@]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Spans that the rules find, by kind and start, in code points.

    Each kind's matches are the leftmost non-overlapping ones; a match that
    fails its check is dropped and not tried again from within.
    """
    if not _SIGN.search(text):
        return []
    spans: list[Span] = []
    done = 0
    # A local part ends at its @, so looking back from there costs no more than its length.
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < domain.start():
            spans.append(("email", start, domain.end()))
            done = domain.end()
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_small(part) for part in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def train_tagger(
    docs: DataFrame, most_windows: int = 3000, steps: int = 200, text_column: str = "text"
) -> CharTagger | None:
    """Train on at most ``most_windows`` windows of the corpus, those with the smallest hashes.

    Half of the phone numbers are rewritten in national notation, which the
    rules do not cover. Returns None where the corpus has no windows to learn from.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [text[max(0, at - 20) : at + 44] for text in batch.column("text").to_pylist() if text for at in _sample_places(text)]
            yield pa.record_batch({"window": pa.array(found, pa.string())})

    windows = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(run, "window string")
    sample = [r["window"] for r in windows.distinct().orderBy(F.xxhash64("window"), "window").limit(most_windows).collect()]
    if not sample:
        return None
    rng = np.random.default_rng(0)
    inputs, tags = np.zeros((len(sample), WINDOW), np.int64), np.zeros((len(sample), WINDOW), np.int64)
    for row, text in enumerate(sample):
        spans = rule_spans(text)
        phones = [s for s in spans if s[0] == "phone"]
        if phones and rng.random() < 0.5:
            _, start, end = phones[0]
            digits = _digits(text[start:end])[-10:]
            national = ("({}) {}-{}", "{}-{}-{}", "{} {} {}")[rng.integers(3)].format(digits[:-7], digits[-7:-4], digits[-4:])
            text = text[:start] + national + text[end:]
            spans = [("phone", start, start + len(national)), *(s for s in rule_spans(text) if s[0] != "phone" and (s[2] <= start or s[1] >= start + len(national)))]
        inputs[row, : len(text)] = char_classes(text)[:WINDOW]
        for kind, start, end in spans:
            tag = 1 + 2 * KINDS.index(kind)
            tags[row, start:end] = tag + 1
            tags[row, start] = tag
    tagger = CharTagger(1 + 2 * len(KINDS))
    tagger.train(inputs, tags, steps)
    return tagger


def _sample_places(text: str) -> list[int]:
    """The first sign of each stretch of text that may hold something."""
    places, last = [], -WINDOW
    for sign in _SIGN.finditer(text):
        if sign.start() >= last + WINDOW:
            places.append(last := sign.start())
    return places


def tagged_spans(texts: list[str | None], tagger: CharTagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    Every kind holds a digit or an @, so only windows around these are read.
    Windows overlap by half, and each character takes its tag from the window
    in which it stands nearest to the middle.
    """
    windows, origin = [], []
    for number, text in enumerate(texts):
        if text and (signs := [m.start() for m in _SIGN.finditer(text)]):
            middles = sorted({(s + d) // STRIDE for s in signs for d in (-STRIDE, 0, STRIDE)})
            for m in middles:
                if 0 <= m * STRIDE < len(text):
                    start = max(0, m * STRIDE - (WINDOW - STRIDE) // 2)
                    piece = char_classes(text[start : start + WINDOW])
                    windows.append(np.pad(piece, (0, WINDOW - len(piece))))
                    origin.append((number, m * STRIDE, start))
    found: list[list[Span]] = [[] for _ in texts]
    joined: dict[int, list[tuple[int, int]]] = {}
    for first in range(0, len(windows), 512):
        tags = tagger.decode(np.stack(windows[first : first + 512]))
        for row, place in zip(*np.nonzero(tags)):
            number, own, start = origin[first + row]
            if own <= start + place < own + STRIDE:
                joined.setdefault(number, []).append((start + int(place), (int(tags[row, place]) - 1) // 2))
    for number, marks in joined.items():
        begin, end, kind = marks[0][0], marks[0][0], marks[0][1]
        for place, tag in [*marks, (len(texts[number]) + 2, -1)]:
            if place > end + 1 or tag != kind:
                found[number].append((KINDS[kind], begin, end + 1))
                begin, kind = place, tag
            end = place
    return found


def _credible(text: str, span: Span) -> bool:
    """Whether a tagged span has the shape of its kind and does not cut through a longer word."""
    kind, start, end = span
    value = text[start:end]
    if text[start - 1 : start].isalnum() or text[end : end + 1].isalnum() or value != value.strip():
        return False
    if kind == "phone":
        return re.fullmatch(r"\(?[0-9][0-9 ().-]*[0-9]", value) is not None and 10 <= len(_digits(value)) <= 11 and re.search(r"[ ().-]", value) is not None
    return kind == "email" and re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@.]+", value) is not None


def find_personal_data(
    docs: DataFrame, tagger: CharTagger | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """All spans of each document: the id, ``rules`` and ``spans``, arrays of (kind, start, end).

    ``rules`` holds what the rules find; ``spans`` holds these and the tagger's
    further spans that overlap none of them. Both are ordered by kind as listed
    in ``KINDS``, then by start; places are in code points and ends exclusive.
    Null and empty texts have none. Repeated rows are all returned.
    """
    array = "array<struct<kind:string,start:long,end:long>>"
    struct = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            rules = [rule_spans(text or "") for text in texts]
            more = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
            for text, sure, added in zip(texts, rules, more):
                added[:] = [s for s in added if _credible(text, s) and all(s[2] <= r[1] or s[1] >= r[2] for r in sure)]
            order = lambda s: (KINDS.index(s[0]), s[1])
            rows = lambda lists: pa.array([[dict(zip(("kind", "start", "end"), s)) for s in sorted(x, key=order)] for x in lists], struct)
            yield pa.record_batch({"id": batch.column("id"), "rules": rows(rules), "spans": rows([a + b for a, b in zip(rules, more)])})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id long, rules {array}, spans {array}").withColumnRenamed("id", id_column)
