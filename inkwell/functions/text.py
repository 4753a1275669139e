"""Text normalisation shared by the headline and search-term jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's \s with Unicode classes switched on).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"
# A word is a maximal run of Unicode letters or decimal digits.
WORD = r"[\p{L}\p{Nd}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Removes surrounding Unicode white space (F.trim removes only blanks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_term(c: Column | str) -> Column:
    """Search term without surrounding white space, lower-cased."""
    return F.lower(strip_space(c))


def normalize_title(c: Column | str) -> Column:
    """Headline trimmed, inner white-space runs collapsed to one blank, lower-cased."""
    return F.lower(F.regexp_replace(strip_space(c), _INNER_SPACE, " "))


def words(c: Column | str) -> Column:
    """Array of lower-cased words of a text, in order, repeats kept."""
    found = F.regexp_extract_all(_col(c), F.lit(WORD), 0)
    return F.transform(found, lambda w: F.lower(w))
