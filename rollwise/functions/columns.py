"""Column expressions whose meaning differs from the nearest Spark built-in.

Everything here is a plain ``Column`` built from ``pyspark.sql.functions``, so it stays
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Count text accepted as a whole number: optional sign and digits, spaces around allowed.
WHOLE_NUMBER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text: ColumnOrName, dtype: str = "bigint") -> Column:
    """Whole number stored as text: NULL stays NULL, blank text counts as 0.

    Text that is not a whole number (or overflows ``dtype``) gives NULL rather than
    failing the job; ``is_whole_number_text`` tells such rows apart.
    """
    t = F.trim(_col(text))
    return F.when(t == "", F.lit(0).cast(dtype)).otherwise(t.try_cast(dtype))


def is_whole_number_text(text: ColumnOrName, dtype: str = "bigint") -> Column:
    """True when the text is NULL, empty, or a whole number that fits ``dtype``."""
    c = _col(text)
    t = F.trim(c)
    return (c.isNull() | (c == "")
            | (c.rlike(WHOLE_NUMBER_PATTERN) & t.try_cast(dtype).isNotNull()))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator * 100`` as a double; NULL for a NULL operand or a zero divisor.

    The division comes first and the scaling second, the order in which the reports
    state the formula, so doubles agree bit for bit with a SQL engine doing the same.
    """
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")) * F.lit(100.0)


def day_start(ts: ColumnOrName) -> Column:
    """Midnight of the timestamp's day, as a time-zone-free timestamp."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def month_start(ts: ColumnOrName) -> Column:
    """Midnight on the first of the timestamp's month, as a time-zone-free timestamp."""
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")


def month_number(ts: ColumnOrName) -> Column:
    """Months since year 0 (``year * 12 + month - 1``); consecutive months differ by one."""
    c = _col(ts)
    return F.year(c) * 12 + F.month(c) - 1


def add_days(ts: ColumnOrName, days: int | Column) -> Column:
    """The same wall-clock time ``days`` calendar days later (time of day is kept)."""
    n = days if isinstance(days, Column) else F.lit(days)
    return F.timestamp_add("DAY", n, _col(ts))


def text_equal_loose(text: ColumnOrName, value: str) -> Column:
    """Equality that ignores case and trailing spaces (leading spaces still matter)."""
    return F.lower(F.rtrim(_col(text))) == F.lit(value.lower().rstrip(" "))


def contains_ignore_case(text: ColumnOrName, pattern: str) -> Column:
    """Substring test that ignores case; the pattern is literal text, not a LIKE pattern."""
    return F.instr(F.lower(_col(text)), pattern.lower()) > 0


def split_at_first(text: ColumnOrName, sep: str = ",") -> tuple[Column, Column]:
    """Text before and after the first ``sep``, untrimmed.

    Without a separator the first part is NULL and the second is the whole text.
    """
    c = _col(text)
    pos = F.instr(c, sep)
    head = F.when(pos > 0, c.substr(F.lit(1), pos - 1))
    tail = F.when(pos > 0, c.substr(pos + len(sep), F.lit(2 ** 31 - 1))).otherwise(c)
    return head, tail


def name_part(parts: Column, n: int, max_parts: int = 4) -> Column:
    """Part ``n`` counted from the right of an already split name.

    Mirrors dotted object-name parsing: more than ``max_parts`` parts make every part
    NULL, and a missing or empty part is NULL.
    """
    return F.when(F.size(parts) <= max_parts,
                  F.nullif(F.try_element_at(parts, F.lit(-n)), F.lit("")))


def dotted_parts(text: ColumnOrName, separators: str = ",") -> Column:
    """Split text at dots after turning each of ``separators`` into a dot."""
    c = _col(text)
    for sep in separators:
        c = F.replace(c, F.lit(sep), F.lit("."))
    return F.split(c, r"\.", -1)
