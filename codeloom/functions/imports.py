"""Package names from import statements.

Two rules are offered. The anchored rule is the one the analyses use: per line, after removing leading
spaces (tabs are kept), ``from X... import`` gives the first dotted part of X, otherwise ``import X...``
gives the first dotted part of X. The loose rule is the prototype: every match of an unanchored pattern
anywhere in the file, including comments and strings.

Both rules run as ``regexp_extract_all`` over the whole file text, so no line table is materialised and
no shuffle is needed. ``(?m)`` anchors ``^`` at each line start and ``(?d)`` makes ``\\n`` the only line
terminator, matching a split on ``\\n``. Java's ``\\w`` is ASCII letters, digits and underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored rule. The look-ahead checks that a ``from`` line goes on to ``import``; the name follows either word,
# so one group holds it and one pass over the text finds both forms.
ANCHORED = r"(?md)^ *(?:from (?=\.*\w[\w.]* import)|import )\.*(\w+)"

# The anchored rule for names with a dot directly before them, which belong to the file's own project.
RELATIVE = ANCHORED.replace(r"\.*(\w+)", r"\.+(\w+)")

# Loose rule: group 1 is the name of the from-form, group 2 of the import-form.
LOOSE = r"from ([\w-]+) import [\w*-]+|import ([\w-]+)"


def anchored_packages(content: Column) -> Column:
    """Sorted distinct root packages of the anchored import lines in ``content`` (empty if none)."""
    return F.sort_array(F.array_distinct(F.regexp_extract_all(content, F.lit(ANCHORED), 1)))


def relative_packages(content: Column) -> Column:
    """Distinct names that anchored import lines take from the file's own project, as in ``from .x import y``."""
    return F.array_distinct(F.regexp_extract_all(content, F.lit(RELATIVE), 1))


def loose_from_names(content: Column) -> Column:
    """Names captured by the from-form of the loose rule, in match order."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(LOOSE), 1), "")


def loose_import_names(content: Column) -> Column:
    """Names captured by the import-form of the loose rule, in match order."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(LOOSE), 2), "")


def loose_packages(content: Column) -> Column:
    """Sorted distinct names of every loose match in ``content``."""
    return F.sort_array(F.array_union(loose_from_names(content), loose_import_names(content)))
