"""Change-detection fingerprint of a row's business values.

The fingerprint is the lower-case hex SHA-256 of the business fields joined
with '|', each rendered as text with null as the empty string. Doubles render
as their shortest round-trip decimal: plain with at least one fractional
digit when 0.001 <= |x| < 10^7, otherwise as d.dddE<exp>; zero is 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.functions.text import _col
from lodestar.spec import EntitySpec

# Java 17's Double.toString, which Spark's cast uses, sometimes prints 16 or 17
# digits where fewer round-trip (1e23 prints as 9.999999999999999E22). Those
# rare values are re-rendered from the shortest precision, up to 17 digits,
# that reads back as the same double.
_MAX_SHORT_PRECISION = 17
# Below this, doubles lose digits one by one, and Java prints at least two: 4.9E-324 for 5.0E-324.
_LEAST_NORMAL = 2.2250738585072014e-308


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a JVM-side let binding)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _render(digits: Column, exponent: Column, negative: Column, plain: Column) -> Column:
    """Render significant digits and a decimal exponent in Java's layout."""
    n = F.length(digits)
    tail = F.when(n > 1, digits.substr(F.lit(2), n)).otherwise(F.lit("0"))
    scientific = F.concat(F.substring(digits, 1, 1), F.lit("."), tail, F.lit("E"), exponent.cast("string"))
    int_len = F.greatest(exponent + 1, F.lit(1))
    whole = F.rpad(digits.substr(F.lit(1), int_len), int_len, "0")
    frac = F.when(n > exponent + 1, digits.substr(exponent + 2, n)).otherwise(F.lit("0"))
    plain_big = F.concat(whole, F.lit("."), frac)
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    body = F.when(~plain, scientific).when(exponent >= 0, plain_big).otherwise(plain_small)
    return F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body)


def _fix_long(x: Column) -> Column:
    precisions = F.sequence(F.lit(0), F.lit(_MAX_SHORT_PRECISION - 1))
    rendered = F.transform(precisions, lambda p: F.printf(F.concat(F.lit("%."), p.cast("string"), F.lit("e")), x))
    exact = F.filter(rendered, lambda s: s.cast("double") == x)

    def from_e(s: Column) -> Column:
        digits = F.regexp_replace(F.regexp_replace(F.regexp_extract(s, r"^-?([0-9.]+)e", 1), r"\.", ""), "0+$", "")
        exponent = F.regexp_extract(s, r"e([+-]\d+)$", 1).cast("int")
        plain = (F.abs(x) >= F.lit(1e-3)) & (F.abs(x) < F.lit(1e7))
        return _let(
            F.when(digits == "", F.lit("0")).otherwise(digits),
            lambda d: _render(d, exponent, x < 0, plain),
        )

    return F.when(F.size(exact) > 0, _let(F.try_element_at(exact, F.lit(1)), from_e))


def double_text(c) -> Column:
    """Shortest round-trip text of a double, in Java's plain/scientific layout.

    Java's text is kept unless it is at least 17 characters long, the only
    case where it can carry 16 or more significant digits; the rare long ones
    go through the shortest-precision search.
    """
    x = _col(c)
    java = x.cast("string")

    def pick(text: Column) -> Column:
        sig = F.regexp_replace(F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)", 1), r"\.", ""), "^0+", "")
        return F.when(F.length(sig) >= 16, F.coalesce(_fix_long(x), text)).otherwise(text)

    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x == 0, F.lit("0.0"))
        .when(F.abs(x) < F.lit(_LEAST_NORMAL), _fix_long(x))
        .when(F.length(java) >= 17, _let(java, pick))
        .otherwise(java)
    )


def field_text(c, dtype: str) -> Column:
    """Text of one business field as the fingerprint renders it; null is ''."""
    x = _col(c)
    if dtype == "double":
        t = double_text(x)
    elif dtype == "date":
        t = F.concat(x.cast("string"), F.lit(" 00:00:00"))
    else:
        t = x.cast("string")
    return F.coalesce(t, F.lit(""))


def row_hash(spec: EntitySpec, prefix: str = "") -> Column:
    """Fingerprint of the spec's business columns, in spec order."""
    parts = []
    for name in spec.business:
        dtype = spec.business_type(name).simpleString()
        parts.append(field_text(F.col(prefix + name), dtype))
    return F.sha2(F.concat_ws("|", *parts), 256)
