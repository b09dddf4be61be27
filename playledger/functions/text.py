"""String expressions: trimming, digit parsing, titles and search patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: the Unicode
# White_Space property plus the ASCII separators U+001C to U+001F.
_WS = r"[\s\x1c-\x1f]"
_TRIM_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

# ASCII white space only (space, tab, newline, vertical tab, form feed, CR).
_ASCII_WS = r"[ \t\n\x0B\f\r]"


def trim_unicode(col: Column) -> Column:
    """Strip leading and trailing Unicode white space, tabs included.

    ``F.trim`` only removes spaces, so tabs and no-break spaces would stay.
    """
    return F.regexp_replace(col, _TRIM_PATTERN, "")


def blank_to_null(col: Column) -> Column:
    """NULL for a NULL or empty string, else the value."""
    return F.when(col.isNull() | (col == ""), F.lit(None).cast("string")).otherwise(col)


def base_title(name: Column) -> Column:
    """Reduce a track title to its base title for matching versions.

    Cut from the first closed parenthesised group, together with the ASCII
    white space before it, to the end; then cut from the first run of ASCII
    white space followed by '-' to the end; then trim spaces. Case is kept,
    and '[Live]' or an unclosed '(' stay.
    """
    no_group = F.regexp_replace(name, rf"(?s){_ASCII_WS}*\([^)]*\).*$", "")
    no_suffix = F.regexp_replace(no_group, rf"(?s){_ASCII_WS}+-.*$", "")
    return F.trim(no_suffix)


def like_contains_pattern(text: str) -> str:
    """A LIKE pattern matching values that contain ``text``.

    '%' and '_' in the text keep their wildcard meaning; a backslash is
    escaped so that every other character is literal.
    """
    return "%" + text.replace("\\", "\\\\") + "%"
