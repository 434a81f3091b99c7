"""Text column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_case(col: Column) -> Column:
    """Upper-case text (Unicode case rules)."""
    return F.upper(col)


def remove_chars(col: Column, chars: str) -> Column:
    """Delete every occurrence of each literal character in ``chars``."""
    return F.translate(col, chars, "")


def remove_digits(col: Column) -> Column:
    """Delete every Unicode decimal digit."""
    return F.regexp_replace(col, r"\p{Nd}", "")


def collapse_spaces(col: Column) -> Column:
    """Collapse runs of white space to one space and trim both ends."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def title_case(col: Column) -> Column:
    """Capitalise each maximal run of letters; other characters stay as they are.

    ``"VIT/MIN e.r. 3rd"`` becomes ``"Vit/Min E.R. 3Rd"``.  The text is split
    into letter runs and non-letter runs, each letter run is written with its
    first letter upper case and the rest lower case, and the pieces rejoined.
    """
    pieces = F.regexp_extract_all(col, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
        ).otherwise(p),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(fixed, ""))


def concat_text(*cols: Column, sep: str = " ") -> Column:
    """Join parts with ``sep``; a NULL part counts as empty text."""
    return F.concat_ws(sep, *[F.coalesce(c, F.lit("")) for c in cols])


def format_currency(col: Column, digits: int = 2) -> Column:
    """``$`` then the value with comma thousands separators and fixed decimals.

    The value is rounded half-up as a decimal first, so ``2379.765`` shows
    as ``$2,379.77`` regardless of its binary representation.
    """
    rounded = F.round(col.cast("decimal(38,10)"), digits)
    return F.concat(F.lit("$"), F.format_number(rounded, digits))


def normalize_title(col: Column, drop_chars: str = ".,'-/") -> Column:
    """Canonical job-title text: digits and listed punctuation removed,
    white space collapsed and trimmed, then upper-cased."""
    return F.upper(collapse_spaces(remove_chars(remove_digits(col), drop_chars)))


def phrase_pattern(phrase: str) -> str:
    """Case-insensitive regular expression matching ``phrase`` as whole words.

    The phrase's words must appear in order separated by white space, with no
    letter or digit directly before or after the match.
    """
    import re

    words = [re.escape(w) for w in phrase.split()]
    body = r"\s+".join(words)
    return r"(?iU)(?<![\p{L}\p{Nd}])" + body + r"(?![\p{L}\p{Nd}])"


def contains_phrase(col: Column, phrase: str) -> Column:
    """True where ``col`` contains ``phrase`` as whole words, ignoring case."""
    return col.rlike(phrase_pattern(phrase))
