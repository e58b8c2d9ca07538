"""Text helpers that stay inside Spark's JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An e-mail address: a local part of ASCII letters, digits or . _ % + -, then @,
# then two or more dot-joined labels of ASCII letters, digits or hyphens whose
# last label is at least two ASCII letters.  Java's regex engine returns the
# leftmost match and, with these greedy classes, the longest one at that start.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"

# White space in the Unicode sense (Java's \s with UNICODE_CHARACTER_CLASS).
_WS = r"(?U)\s"


def build_prompt(instruction: str, text: Column | str) -> Column:
    """The instruction immediately followed by the text.

    ``concat`` keeps null in, null out: a null text gives a null prompt, never
    the instruction alone.  No separator, trimming or normalisation is added.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.concat(F.lit(instruction), text)


def first_email(text: Column) -> Column:
    """The first e-mail address written in ``text``, or null when there is none."""
    found = F.regexp_extract(text, EMAIL_PATTERN, 0)
    return F.when(found != "", found)


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, rf"^{_WS}+|{_WS}+$", "")


def is_blank(text: Column) -> Column:
    """True when the text is empty or only white space (null stays null)."""
    return F.regexp_like(text, F.lit(rf"^{_WS}*$"))


def normalize_text(text: Column) -> Column:
    """Lower-case, trim and fold white-space runs to one space."""
    return F.regexp_replace(strip_ws(F.lower(text)), rf"{_WS}+", " ")


def word_tokens(text: Column) -> Column:
    """Distinct maximal runs of Unicode letters or digits in lower-cased text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0))
