"""Text normalisation for typed questions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of every kind, as Python's str.isspace() sees it: the Unicode
# separators (spaces including no-break and ideographic, line and paragraph
# separators) plus the control characters tab, line feed, vertical tab, form
# feed, carriage return, the four information separators and next line.
WHITESPACE_CLASS = r"[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]"

_EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_all_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space of every kind; inner space stays."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def normalise_question(col: Column | str) -> Column:
    """Lower-case (full Unicode) and strip surrounding white space."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_all_whitespace(F.lower(c))
