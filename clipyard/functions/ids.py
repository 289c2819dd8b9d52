"""Deterministic point ids: name-based UUIDs (version 5, SHA-1) of ``<video_id>:<seconds>``.

``seconds`` is written the way Python prints a float: the shortest text that reads back
as the same double, in fixed notation with at least one fractional digit between 1e-4 and
1e16, otherwise in exponent form such as ``1e-05`` or ``1.5e+16``. Spark's double-to-string
cast already gives that text inside [1e-3, 1e7); outside it :func:`float_text` rebuilds it.
Everything stays a native expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4122 namespace for URLs, 6ba7b811-9dad-11d1-80b4-00c04fd430c8, as 32 hex digits.
URL_NAMESPACE_HEX = "6ba7b8119dad11d180b400c04fd430c8"


def float_text(x: Column) -> Column:
    """Python's ``repr`` of a double, as a native expression.

    Spark's cast already gives Python's text inside [1e-3, 1e7). Elsewhere it prints Java's
    exponent form, whose digits are not always the shortest on older JVMs, so the digits
    come instead from the shortest correctly rounded ``%.Ne`` text that reads back as the
    same double (what ``repr`` prints), then placed in Python's fixed or exponent layout.
    Higher-order lambdas bind each intermediate value once; this branch runs only for
    values outside [1e-3, 1e7).
    """
    def shortest(v: Column) -> Column:
        texts = F.transform(F.sequence(F.lit(0), F.lit(16)), lambda p: F.call_function(
            "format_string", F.concat(F.lit("%."), p.cast("string"), F.lit("e")), v))
        return F.filter(texts, lambda t: t.cast("double") == v)[0]

    def parts(sci: Column) -> Column:
        digits = F.regexp_replace(F.regexp_replace(F.substring_index(sci, "e", 1), "[-.]", ""), "0+$", "")
        return F.struct(
            F.when(sci.startswith("-"), F.lit("-")).otherwise(F.lit("")).alias("sign"),
            F.substring_index(sci, "e", -1).cast("int").alias("e"),
            F.coalesce(F.nullif(digits, F.lit("")), F.lit("0")).alias("d"))

    text = x.cast("string")
    exponent_form = F.transform(F.array(shortest(x)), lambda sci: _python_form(parts(sci)))[0]
    return F.when(F.instr(text, "E") == 0, text).otherwise(exponent_form)


def _python_form(p: Column) -> Column:
    sign, e, d = p["sign"], p["e"], p["d"]
    one = F.lit(1)
    short = F.length(d) <= e + 1
    # 1e7 <= |x| < 1e16: integer digits padded with zeros and at least one fraction digit.
    large = F.concat(F.when(short, F.rpad(d, e + 1, "0")).otherwise(F.substr(d, one, e + 1)), F.lit("."),
                     F.when(short, F.lit("0")).otherwise(F.substr(d, e + 2)))
    # 1e-4 <= |x| < 1e-3: 0.000ddd
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), d)
    # Elsewhere: d[.ddd]e+XX or d[.ddd]e-XX.
    mantissa = F.when(F.length(d) == 1, d).otherwise(F.concat(F.substr(d, one, one), F.lit("."), F.substr(d, F.lit(2))))
    sci = F.concat(mantissa, F.lit("e"), F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.lpad(F.abs(e).cast("string"), 2, "0"))
    return F.concat(sign, F.when((e >= 0) & (e < 16), large).when((e < 0) & (e >= -4), small).otherwise(sci))


def point_id(video_id: Column, seconds: Column) -> Column:
    """UUID v5 in the URL namespace of ``<video_id>:<seconds>``, lower-case 8-4-4-4-12."""
    name = F.concat_ws(":", video_id, float_text(seconds))
    digest = F.sha1(F.concat(F.unhex(F.lit(URL_NAMESPACE_HEX)), F.encode(name, "UTF-8")))

    def uuid_text(d: Column) -> Column:
        # the variant keeps the low two bits of its hex digit: 0-f becomes 8, 9, a or b
        variant = F.translate(F.substring(d, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
        return F.concat(
            F.substring(d, 1, 8), F.lit("-"), F.substring(d, 9, 4), F.lit("-5"), F.substring(d, 14, 3), F.lit("-"),
            variant, F.substring(d, 18, 3), F.lit("-"), F.substring(d, 21, 12))

    # bound through a one-element array, the digest is computed once and not for every piece
    return F.when(video_id.isNotNull() & seconds.isNotNull(), F.transform(F.array(digest), uuid_text)[0])
