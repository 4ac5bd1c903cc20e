"""Status codes: the quality gate and status names.

A status code is an unsigned 32-bit number whose top two bits give its
severity: 00 Good, 01 Uncertain, 10 or 11 Bad.  Good sub-codes such as
GoodClamped pass the gate and keep their own name; the name itself is never
compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNCERTAIN_BASE = 1 << 30  # 1073741824, first code with top bits 01
BAD_BASE = 1 << 31  # 2147483648, first code with the highest bit set

# Status codes that have a name; every other code is written as 0x plus eight hex digits.
STATUS_NAMES = {
    0: "Good",
    3145728: "GoodClamped",
    1073741824: "Uncertain",
    2147483648: "Bad",
}

BAD_CODE = 2147483648


def is_good(code: Column | str) -> Column:
    """True for Good and Good sub-codes; False for all else, a null code included."""
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce((c >= 0) & (c < UNCERTAIN_BASE), F.lit(False))


def is_uncertain(code: Column | str) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce((c >= UNCERTAIN_BASE) & (c < BAD_BASE), F.lit(False))


def is_bad(code: Column | str) -> Column:
    """Null codes and every code that is neither Good nor Uncertain."""
    return ~is_good(code) & ~is_uncertain(code)


def status_name(code: Column | str) -> Column:
    """The status name: a known name, else ``0x`` and upper-case hex; null for null."""
    c = F.col(code) if isinstance(code, str) else code
    names = F.create_map(*[x for k, v in STATUS_NAMES.items() for x in (F.lit(k).cast("bigint"), F.lit(v))])
    digits = F.upper(F.hex(c))
    hex_name = F.concat(F.lit("0x"), F.lpad(digits, F.greatest(F.lit(8), F.length(digits)), F.lit("0")))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(F.try_element_at(names, c), hex_name))
