"""String expressions: Java-style trimming, field splitting, numeral tests and
hashtag tokens. Everything here stays inside Spark's generated code."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's String.trim removes every character from U+0000 to U+0020 at both ends.
_JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# A decimal numeral: optional sign, digits, optional fraction.
_DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def java_trim(col: Column) -> Column:
    """Remove every character up to U+0020 (space, tab, CR, controls) from both ends."""
    return F.btrim(col, F.lit(_JAVA_TRIM_CHARS))


def split_all(col: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty and trailing fields."""
    return F.split(col, re.escape(sep), -1)


def numeral_value(col: Column) -> Column:
    """The value of a text cell that, after trimming white space, is a decimal
    numeral; NULL for NULL, empty or non-numeric text."""
    trimmed = F.trim(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(trimmed.rlike(_DECIMAL_NUMERAL), trimmed.try_cast("double"))


def contains_any_keyword(col: Column, keywords: list[str] | tuple[str, ...]) -> Column:
    """True when the lower-cased text contains any lower-cased keyword.

    NULL text never matches; an empty keyword list keeps every row with text
    or without it."""
    if not keywords:
        return F.lit(True)
    lowered = F.lower(col)
    cond = None
    for k in keywords:
        c = F.coalesce(lowered.contains(k.lower()), F.lit(False))
        cond = c if cond is None else (cond | c)
    return cond


def space_tokens(col: Column) -> Column:
    """Tokens of the text split on the space character U+0020 only."""
    return F.split(col, " ", -1)


def hashtags(col: Column, prefix: str = "#") -> Column:
    """The tokens that start with ``prefix``, in order, repeats kept."""
    return F.filter(space_tokens(col), lambda t: t.startswith(prefix))


def utc_year(col: Column) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int")
    return F.year(F.date_from_unix_date(days))
