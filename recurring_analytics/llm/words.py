"""Words of a text as Spark expressions."""

from __future__ import annotations

import re
import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of ASCII letters and digits and of characters beyond ASCII; this stands between words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in order, with only A-Z lower-cased; none for null."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # General lower-casing would change letters beyond ASCII too; 26 plain replacements are much faster than translate().
    ascii_only = F.octet_length(text) == F.char_length(text)
    folded = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(c.lower())), string.ascii_uppercase, text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(folded)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def split_words(text: str) -> list[str]:
    """The same words of a Python string, for constants and parameters."""
    folded = text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return [word for word in re.split(BETWEEN_WORDS, folded) if word]
