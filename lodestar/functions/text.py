"""Text helpers shared by the cleaning operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.spec import NULL_TOKENS

# Every Unicode white-space character plus the information separators
# U+001C-U+001F, which Python's str.strip also removes. Spark's trim() only
# removes the ASCII space, so the set is spelled out.
WHITE_SPACE = (
    "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; inner text stays."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_null_token(c) -> Column:
    """True when the text equals one of the missing-value tokens exactly."""
    return _col(c).isin(*NULL_TOKENS)


def null_if_token(c) -> Column:
    """Null out a text that equals a missing-value token; keep others verbatim."""
    c = _col(c)
    return F.when(~is_null_token(c), c)


def is_blank(c) -> Column:
    """True for a non-null text that is empty after white-space stripping."""
    c = _col(c)
    return c.isNotNull() & (strip_ws(c) == "")
