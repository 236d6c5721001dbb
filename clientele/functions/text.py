"""Text normalisation used by the cleaning and search steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (general category Zs), in code point order:
# space, no-break space, ogham space mark, en quad through hair space (U+2000-U+200A),
# narrow no-break space, medium mathematical space, ideographic space.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing Unicode space separators; tabs and other control
    characters stay. Null stays null.

    Text with one byte for each character can only have plain spaces, which are removed
    much faster than a set of characters."""
    text = F.col(col) if isinstance(col, str) else col
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.trim(text)).otherwise(F.btrim(text, F.lit(SPACE_SEPARATORS)))


def norm(col: Column | str) -> Column:
    """Upper case of `strip_spaces`, with full Unicode case mapping ('ß' -> 'SS')."""
    return F.upper(strip_spaces(col))


def search_text(*cols: str) -> Column:
    """The searchable text of a row: the fields joined by single spaces, null fields
    skipped, lower-cased."""
    return F.lower(F.concat_ws(" ", *[F.col(c) for c in cols]))
