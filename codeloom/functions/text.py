"""Docstring extraction and tokenisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First triple-quoted string that opens and closes on one line; ``.`` stops only at ``\n``.
ONE_LINE_DOCSTRING = r'(?d)"""(.*)"""'

# Value recorded for a file without a one-line docstring.
MISSING_DOCSTRING = "0"

# Tokens: maximal runs of two or more Unicode letters, digits or underscores.
TOKEN = r"[\p{L}\p{N}_]{2,}"


def one_line_docstring(content: Column, missing: str = MISSING_DOCSTRING) -> Column:
    """Group 1 of the first one-line docstring match, or ``missing`` (also for null content)."""
    return F.when(content.rlike(ONE_LINE_DOCSTRING), F.regexp_extract(content, ONE_LINE_DOCSTRING, 1)).otherwise(
        F.lit(missing)
    )


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)


def last_segment(path: Column, sep: str = "/") -> Column:
    """Text after the last ``sep``; the whole string when there is none."""
    return F.substring_index(path, sep, -1)
