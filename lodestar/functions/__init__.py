"""Column expressions: text normalisation, type coercion and fingerprints.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none of them calls back into Python.
"""

from lodestar.functions.coerce import parse_date, parse_double, parse_year, year_is_fractional
from lodestar.functions.hashing import double_text, row_hash
from lodestar.functions.text import is_blank, is_null_token, null_if_token, strip_ws

__all__ = [
    "double_text",
    "is_blank",
    "is_null_token",
    "null_if_token",
    "parse_date",
    "parse_double",
    "parse_year",
    "row_hash",
    "strip_ws",
    "year_is_fractional",
]
