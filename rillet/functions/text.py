"""Splitting text the way the feeds' producers split it.

Lines are split at every single occurrence of a one-character separator,
after dropping trailing separators:

- ``""`` gives one empty field, ``[""]``;
- a line made only of separators gives no field, ``[]``;
- leading or doubled separators give empty fields (``" a"`` -> ``["", "a"]``);
- null gives null (exploding it yields no row).

Nothing else is normalised: tabs, CR, LF, case and non-ASCII text stay inside
the fields.  ``\\z`` anchors the trailing-separator pattern at the very end of
the text (``$`` would also match before a final line break).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column | str, sep: str) -> Column:
    """``array<string>`` of the fields of ``line`` split at ``sep``."""
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    col = F.col(line) if isinstance(line, str) else line
    quoted = re.escape(sep)
    stripped = F.regexp_replace(col, quoted + r"+\z", "")
    empty = F.array().cast("array<string>")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", empty)
        .otherwise(F.split(stripped, quoted, -1))
    )


def space_tokens(line: Column | str) -> Column:
    """Tokens of a text line: trailing spaces dropped, split at each single space."""
    return split_fields(line, " ")


def field(fields: Column, n: int) -> Column:
    """The n-th field (1-based) of a split array, or null when it is missing."""
    return F.get(fields, n - 1)
