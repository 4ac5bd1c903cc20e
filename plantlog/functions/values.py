"""Rendering typed sample values as the text the live table stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _plain(text: Column) -> Column:
    """Plain notation of a positive number written as ``d.dddE±x``, ``d.ddde±x`` or plainly."""
    upper = F.upper(text)
    mantissa = F.substring_index(upper, "E", 1)
    exponent = F.substring_index(upper, "E", -1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"0+$", "")
    n = F.length(digits)
    point = exponent + 1
    scientific = (
        F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
    )
    plain = F.regexp_replace(F.regexp_replace(upper, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(F.instr(upper, "E") > 0, scientific).otherwise(plain)


# Java's Double.toString (before Java 19) writes the exact integer for doubles from 2^53 to 2^63, and
# can write one digit too many from 2^63 up and for subnormals; there the shortest digits are searched for.
_EXACT_INTEGERS = (9007199254740992.0, 9223372036854775808.0)
_SMALLEST_NORMAL = 2.2250738585072014e-308


def _shortest_integer(a: Column) -> Column:
    """Shortest decimal of an integral double in the exact-integer range.

    The exact value is rounded to 1, 2, ... significant digits; the first
    rounding that reads back as the same double wins (the exact value
    always does).
    """
    exact = a.cast("bigint").cast("decimal(20,0)")
    width = F.length(exact.cast("string"))

    def rounded(p: Column) -> Column:
        step = F.pow(F.lit(10), width - p).cast("decimal(20,0)")
        return (F.floor((exact + step / 2) / step) * step).cast("decimal(20,0)")

    candidates = F.transform(F.sequence(F.lit(1), width), rounded)
    return F.element_at(F.filter(candidates, lambda x: x.cast("double") == a), 1).cast("string")


def _shortest_formatted(a: Column) -> Column:
    """Shortest decimal of a double, trying 1 to 17 significant digits until one reads back."""
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda p: F.call_function("format_string", F.concat(F.lit("%."), p.cast("string"), F.lit("e")), a),
    )
    return F.coalesce(F.element_at(F.filter(candidates, lambda x: x.try_cast("double") == a), 1), a.cast("string"))


def _sixteen_digits(a: Column) -> Column:
    """Spark's digits, or one fewer where 16 read back too: next to a power of two the cast may give 17."""
    cast = a.cast("string")
    digits = F.length(F.regexp_replace(F.regexp_replace(cast, "E.*$", ""), r"^0?\.0*|\.", ""))
    shorter = F.call_function("format_string", F.lit("%.15e"), a)
    return F.when((digits >= 17) & (shorter.try_cast("double") == a), shorter).otherwise(cast)


def is_usual(a: Column) -> Column:
    """Whether Spark writes a positive number plainly and with at most 16 digits, as it does most sensor values."""
    return (a >= 1e-3) & (a < 1e7) & (F.length(a.cast("string")) <= 17)


def double_text(v: Column) -> Column:
    """The shortest decimal that reads back as the same double, in plain notation.

    Spark's cast gives the shortest digits except in the ranges above, but
    switches to ``1.5E10`` style outside [1e-3, 1e7).  The digits are
    shifted around the decimal point instead; a trailing ``.0`` is dropped,
    negative zero reads ``0`` and NaN ``NaN``.  Usual values only lose their trailing zeros, as
    searching digits by patterns takes most of the time of an ingest.
    """
    a = F.abs(v)
    magnitude = (
        F.when(is_usual(a), F.rtrim(F.rtrim(a.cast("string"), F.lit("0")), F.lit(".")))
        .when((a >= _EXACT_INTEGERS[0]) & (a < _EXACT_INTEGERS[1]), _shortest_integer(a))
        .when((a < _SMALLEST_NORMAL) | (a >= _EXACT_INTEGERS[1]), _plain(_shortest_formatted(a)))
        .otherwise(_plain(_sixteen_digits(a)))
    )
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return (
        F.when(F.isnan(v), F.lit("NaN"))
        .when(v == 0, F.lit("0"))
        .when(v == float("inf"), F.lit("Infinity"))
        .when(v == float("-inf"), F.lit("-Infinity"))
        .otherwise(F.concat(sign, magnitude))
    )


def value_text(v_double: Column, v_long: Column, v_bool: Column, v_text: Column) -> Column:
    """The stored text of a sample value; the text ``null`` when none is set."""
    return (
        F.when(v_double.isNotNull(), double_text(v_double))
        .when(v_long.isNotNull(), v_long.cast("string"))
        .when(v_bool.isNotNull(), F.when(v_bool, F.lit("True")).otherwise(F.lit("False")))
        .when(v_text.isNotNull(), v_text)
        .otherwise(F.lit("null"))
    )


def has_value(v_double: Column, v_long: Column, v_bool: Column, v_text: Column) -> Column:
    return v_double.isNotNull() | v_long.isNotNull() | v_bool.isNotNull() | v_text.isNotNull()


def number_in(text: Column) -> Column:
    """The finite number a text holds, spaces around it ignored; null for NaN, infinities and other texts."""
    trimmed = F.trim(text)
    number = F.when(trimmed.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), trimmed.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)
