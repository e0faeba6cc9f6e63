"""Text clean-up: white space, whole numbers and namespaced keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, Ogham
# space mark, the spaces U+2000 to U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The characters Python's str.strip() removes: Unicode white space plus the
# information separators U+001C to U+001F.
PYTHON_STRIP_CHARS = UNICODE_WHITESPACE_CHARS + "\x1c\x1d\x1e\x1f"


def _strip(col, chars: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(chars))


def python_strip(col) -> Column:
    """Remove white space at both ends as Python's ``str.strip()`` does; null stays null.

    Spark's ``trim`` removes only the ASCII space, leaving tabs, newlines and
    no-break spaces in place.
    """
    return _strip(col, PYTHON_STRIP_CHARS)


def unicode_strip(col) -> Column:
    """Remove Unicode white space at both ends; inner runs are kept."""
    return _strip(col, UNICODE_WHITESPACE_CHARS)


WHOLE_NUMBER_SHAPE = r"^[+-]?[0-9]+$"


def whole_number(col, chars: str = UNICODE_WHITESPACE_CHARS) -> Column:
    """Integer value of text that, trimmed of white space, is a whole number; else null."""
    trimmed = _strip(col, chars)
    return F.when(trimmed.rlike(WHOLE_NUMBER_SHAPE), trimmed.try_cast("bigint"))


def namespaced_key(prefix: str, id_col) -> Column:
    """``<prefix>:<id>``, the key under which an entity is cached."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.concat(F.lit(prefix + ":"), c.cast("string"))
