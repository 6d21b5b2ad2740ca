"""Finds numbers written in text.

Dates and years are blanked first, so "2025-11-03", "3rd Nov" or "2026" never count as numbers. A number may carry a
sign, a currency sign, comma groups, a fraction and a unit: a percent sign, thousands (k) or millions (m). Only the
digits 0 to 9 are read; other scripts' digits count as letters around a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{N}_]"
_START, _END = rf"(?<!{_WORD})", rf"(?!{_WORD})"
_MONTH = rf"(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\p{{L}}*{_END}"
_DAY = r"[0-9]{1,2}(?i:st|nd|rd|th)?"
_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
# In this order, as a year inside a date must not be taken out of it first.
_DATES = [f"{_START}{_ISO_DATE}{_END}", rf"{_START}{_DAY}\s+{_MONTH}", rf"{_START}{_MONTH}\s+{_DAY}{_END}", f"{_START}(?:19|20)[0-9]{{2}}{_END}"]

_WHOLE, _FRACTION = r"[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+", r"\.[0-9]+"
_UNIT = f"%|[kKmM]{_END}"
NUMBER = rf"(?<![\p{{L}}\p{{N}}_.])[-+]?[$£€]?(?:{_WHOLE})(?:{_FRACTION})?(?:\s*(?:{_UNIT}))?"
CHARS_BEFORE, CHARS_AFTER = 40, 20


def clean_text(text: Column) -> Column:
    """Text as searched for numbers: long dashes and minus signs are hyphens, dates and years are one space each."""
    text = F.translate(text, "\u2212\u2013", "--")
    for date in _DATES:
        text = F.regexp_replace(text, date, " ")
    return text


def number_matches(text: Column) -> Column:
    """All numbers of a text as written, in order."""
    return F.regexp_extract_all(clean_text(text), F.lit(NUMBER), 0)


def number_contexts(text: Column) -> Column:
    """Each number of a text (``match``) with the text around it (``context``), in order.

    The context reaches from 40 characters before the number to 20 after it, without white space at its ends.
    """
    between, matches = F.split(clean_text(text), NUMBER, -1), number_matches(text)
    # Each number with the text before it; the last part has no number.
    parts = F.zip_with(between, matches, lambda b, m: F.concat(b, F.coalesce(m, F.lit(""))))
    found = F.struct(between.alias("between"), matches.alias("matches"), parts.alias("parts"))

    def with_contexts(found: Column) -> Column:
        def around(match: Column, i: Column) -> Column:
            # A part holds a character at least, so as many parts as characters always reach far enough.
            n = F.least(i, F.lit(CHARS_BEFORE))
            before = F.concat(F.array_join(F.slice(found["parts"], i - n + 1, n), ""), F.get(found["between"], i))
            after = F.array_join(F.slice(found["parts"], i + 2, CHARS_AFTER), "")
            near = F.concat(F.right(before, F.lit(CHARS_BEFORE)), match, F.left(after, F.lit(CHARS_AFTER)))
            return F.regexp_replace(near, r"^\s+|\s+$", "")

        return F.transform(found["matches"], lambda match, i: F.struct(match.alias("match"), around(match, i).alias("context")))

    # A list of one text, so that it is searched once and not again for each number.
    return F.flatten(F.transform(F.array(found), with_contexts))


def number_struct(match: Column) -> Column:
    """A written number's text, absolute value, decimals and unit, and the exact value as a decimal."""
    digits = F.regexp_replace(match, "[^0-9.]", "")
    fraction = F.coalesce(F.get(F.split(digits, r"\."), 1), F.lit(""))
    return F.struct(
        F.trim(match).alias("text"),
        digits.try_cast("double").alias("value"),
        F.length(fraction).alias("decimals"),
        F.lower(F.regexp_extract(match, "[%kKmM]$", 0)).alias("suffix"),
        digits.try_cast("decimal(38,9)").alias("exact"),
    )
