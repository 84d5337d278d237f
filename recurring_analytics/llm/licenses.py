"""Find license notices in documents by exact set containment."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurring_analytics.llm.words import split_words, words_of

#: Phrases whose words stand consecutively where a license is named, and the license's label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Customary notices by label. A passage holds a notice if it has most of its distinct words.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    " that the following conditions are met",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
    "gpl-3.0": "Licensed under the GNU General Public License, version 3",
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    " associated documentation files, to deal in the Software without restriction",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    containment: float = 0.9,
    text_column: str = "text",
) -> DataFrame:
    """The documents with the licenses that their whole texts name.

    Phrases must stand word for word. A notice is found where a block of text
    holds at least ``containment`` of its distinct words; blocks are twice as
    long as the notice, and one starts at each of its words in the text, so it
    does not matter where a notice stands. The notices' words are ordered by
    their frequency in all documents, rarest first: a document without any of
    the first few words (as many as may be missing, plus one) is passed over, as
    is one that has too few of them in all.

    Added columns (replacing any of the same name): ``n_words``; ``places``, a
    sorted array of (start, label) of all phrases, words counted from 0;
    ``notices``, the labels of notices found; ``score``, the highest
    containment of any notice that was found, and 1 with a phrase. Null and
    empty texts have no words, no places and a score of 0.

    ``phrases`` and ``notices`` are constants of a query plan, so they should
    stay within some hundred words each.
    """
    patterns = [(label, split_words(phrase)) for phrase, label in phrases.items()]
    templates = [(label, split_words(notice)) for label, notice in notices.items()]
    vocabulary = sorted({w for _, words in patterns + templates for w in words})
    words = words_of(F.col(text_column))
    counted = (
        docs.select(F.explode(F.array_intersect(words, _literal(vocabulary))).alias("word")).groupBy("word").count()
    )
    # One row per word of the constants at most.
    frequency = {row["word"]: row["count"] for row in counted.collect()}
    rank = lambda word: (frequency.get(word, 0), word)

    out = docs.withColumn("__words", words)
    places = [_phrase_places(label, phrase, min(phrase, key=rank)) for label, phrase in patterns]
    scores = []
    for label, notice in templates:
        tokens = sorted(set(notice), key=rank)
        score = _containment(tokens, 2 * len(notice), containment)
        scores.append(F.struct(F.lit(label).alias("label"), score.alias("score")))
    out = out.withColumn("places", F.array_sort(F.concat(*places))).withColumn(
        "__scores", F.filter(F.array(*scores), lambda s: s["score"] >= containment - 1e-9)
    )
    best = F.coalesce(F.array_max(F.transform("__scores", lambda s: s["score"])), F.lit(0.0))
    return (
        out.withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("notices", F.transform("__scores", lambda s: s["label"]))
        .withColumn("score", F.when(F.size("places") > 0, 1.0).otherwise(best))
        .drop("__words", "__scores")
    )


def _phrase_places(label: str, phrase: list[str], rarest: str) -> Column:
    """Places of a phrase; texts without its rarest word are passed over."""
    starts = F.filter(
        F.sequence(F.lit(0), F.size("__words") - 1),
        lambda i: (F.get("__words", i) == phrase[0]) & (F.slice("__words", i + 1, len(phrase)) == _literal(phrase)),
    )
    found = F.transform(starts, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))
    return F.when(F.array_contains("__words", rarest), found).otherwise(
        F.array().cast("array<struct<start:long,label:string>>")
    )


def _containment(tokens: list[str], length: int, least: float) -> Column:
    """Highest share of the tokens, ordered by rarity, in any block of that length; 0 for texts that cannot reach ``least``."""
    needed = math.ceil(least * len(tokens) - 1e-9)
    in_order = _literal(tokens)
    shared = lambda words: F.size(F.array_intersect(in_order, words))
    starts = F.filter(
        F.sequence(F.lit(0), F.size("__words") - 1), lambda i: F.array_contains(in_order, F.get("__words", i))
    )
    best = F.array_max(F.transform(starts, lambda i: shared(F.slice("__words", i + 1, length))))
    possible = F.arrays_overlap("__words", _literal(tokens[: len(tokens) - needed + 1])) & (shared(F.col("__words")) >= needed)
    return F.when(possible, best / float(len(tokens))).otherwise(0.0)


def _literal(words: list[str]) -> Column:
    return F.array(*(F.lit(w) for w in words))
