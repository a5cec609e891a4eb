"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c: str | Column, width: int) -> Column:
    """Left-pad a code with zeros, but only when it is shorter than ``width``.

    ``lpad`` alone would truncate longer codes.
    """
    c = col(c)
    return F.when(F.char_length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def remap_prefix(c: str | Column, rules: Sequence[tuple[str, str]], keep_last: int = 2) -> Column:
    """Move codes with a retired prefix to its successor, keeping the last characters.

    Rules are tried in order and the first match wins, so a remapped code is
    never remapped again.
    """
    c = col(c)
    out = None
    for old, new in rules:
        branch = F.concat(F.lit(new), F.substring(c, -keep_last, keep_last))
        cond = c.startswith(old)
        out = F.when(cond, branch) if out is None else out.when(cond, branch)
    return c if out is None else out.otherwise(c)


def normalize_pack(c: str | Column, rules: Sequence[tuple[str, str]], width: int = 7) -> Column:
    """Pad a raw pack code to its width, then apply the prefix rules."""
    return remap_prefix(pad_code(c, width), rules)


def strip_markers(c: str | Column, markers: str) -> Column:
    """Remove every occurrence of each marker character (a character map, no regex)."""
    return F.translate(col(c), markers, "")


def clean_province(c: str | Column, markers: str) -> Column:
    return strip_markers(c, markers)


def clean_city(c: str | Column, markers: str, aliases: Iterable[tuple[str, str]]) -> Column:
    """Strip markers from a city, then apply exact-match aliases."""
    stripped = strip_markers(c, markers)
    out = None
    for raw, alias in aliases:
        out = (F.when(stripped == raw, F.lit(alias)) if out is None
               else out.when(stripped == raw, F.lit(alias)))
    return stripped if out is None else out.otherwise(stripped)


def clean_name(c: str | Column) -> Column:
    return F.trim(col(c))


def strip_decimal_suffix(c: str | Column) -> Column:
    """Periods that went through a spreadsheet may end in ``.0``."""
    c = col(c)
    return F.when(c.endswith(".0"), F.left(c, F.length(c) - 2)).otherwise(c)


def period_year(p: Column) -> Column:
    return F.substring(p, 1, 4)


def period_month(p: Column) -> Column:
    return F.substring(p, 1, 6)


def period_quarter(p: Column) -> Column:
    """``yyyyQn`` from a ``yyyyMM...`` text; a month outside 01-12 gives the bare year."""
    mm = F.substring(p, 5, 2)
    valid = mm.isin([f"{m:02d}" for m in range(1, 13)])
    q = ((mm.cast("int") + 2) / 3).cast("int").cast("string")
    return F.when(valid, F.concat(period_year(p), F.lit("Q"), q)).otherwise(period_year(p))


def period_parts(raw: str | Column) -> tuple[Column, Column, Column]:
    """Year, month and quarter labels of a raw period text."""
    p = strip_decimal_suffix(raw)
    return period_year(p), period_month(p), period_quarter(p)


def shift_month(month: str | Column, years: int) -> Column:
    """Move a ``yyyyMM`` label ``years`` years on, keeping the month text."""
    month = col(month)
    return F.concat((F.substring(month, 1, 4).cast("int") + years).cast("string"),
                    F.substring(month, 5, 2))


def derive_units(volume: str | Column, value: str | Column, price: str | Column) -> Column:
    """Volume, or value over price when the volume is missing (null for a zero price)."""
    return F.coalesce(col(volume), F.try_divide(col(value), col(price)))


def in_window(c: str | Column, window: tuple[str, str]) -> Column:
    c = col(c)
    return (c >= window[0]) & (c <= window[1])


def not_in(c: str | Column, values: Sequence[str]) -> Column:
    """Membership negation that keeps rows whose value is null."""
    return ~F.coalesce(col(c).isin(list(values)), F.lit(False))


def in_report_window(year: str | Column, quarter: str | Column, years: Sequence[str],
                     excluded_quarters: Sequence[str]) -> Column:
    return col(year).isin(list(years)) & not_in(quarter, excluded_quarters)


def classify(c: str | Column, groups: Iterable[tuple[str, Sequence[str]]]) -> Column:
    """The label of the first group that lists the code; null for other codes and for null."""
    return F.coalesce(*[F.when(col(c).isin(list(codes)), F.lit(label)) for label, codes in groups],
                      F.lit(None).cast("string"))


def month_number(c: str | Column) -> Column:
    """A ``yyyyMM`` label as a count of months, so that neighbouring months differ by one."""
    c = col(c)
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 5, 2).cast("int") - 1


def month_label(n: Column) -> Column:
    """The ``yyyyMM`` label of a count of months."""
    return ((n / 12).cast("int") * 100 + n % 12 + 1).cast("string")


def clamp_upper(c: Column, hi) -> Column:
    """Cap at ``hi``, keeping nulls (``least`` would skip them)."""
    return F.when(c > hi, F.lit(hi)).otherwise(c)
