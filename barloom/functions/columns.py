"""Column expressions used across the library.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import EXCHANGE_TZ


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NULL for NaN, the value otherwise (Spark orders NaN above every number)."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def clean_symbol(c: str | Column) -> Column:
    """Ticker text with surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(col_of(c), r"^\s+|\s+$", ""))


def exchange_date(c: str | Column, tz: str = EXCHANGE_TZ) -> Column:
    """Calendar date of an instant in the exchange's zone, whatever the session zone."""
    local = F.convert_timezone(None, F.lit(tz), col_of(c).cast("timestamp_ntz"))
    return F.to_date(local)


def clip(c: str | Column, lo: float | None, hi: float | None) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (a bare least/greatest would return a bound)."""
    x = col_of(c)
    out = x
    if lo is not None:
        out = F.when(x < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(x > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(x.isNotNull(), out)


def clip_to(c: str | Column, lo: Column, hi: Column) -> Column:
    """Clamp to column bounds; NULL stays NULL."""
    x = col_of(c)
    return (F.when(x.isNull(), F.lit(None))
            .when(x < lo, lo).when(x > hi, hi).otherwise(x))


def unit_interval(c: str | Column) -> Column:
    """Clamp a correlation-like value to [-1, 1] against rounding, keeping NULL."""
    return clip(c, -1.0, 1.0)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(col_of(num), col_of(den))


def log1p_safe(c: str | Column) -> Column:
    """log(1 + x); NULL at or below -1 and for NULL."""
    x = col_of(c).cast("double")
    return F.when(x > -1.0, F.log1p(x))


def weekday_monday0(c: str | Column) -> Column:
    """Day of week with Monday 0 through Sunday 6."""
    return F.weekday(col_of(c))


def format_day(c: str | Column) -> Column:
    """yyyy-MM-dd text of a date."""
    return F.date_format(col_of(c), "yyyy-MM-dd")


def parse_weight_pct(c: str | Column) -> Column:
    """Index weight text such as ``6.05%`` or `` 0.41 %`` as a number of percent.

    All white space is removed and one trailing percent sign dropped; text that
    is NULL, empty or not a number gives NULL.
    """
    compact = F.regexp_replace(col_of(c), r"\s+", "")
    body = F.regexp_replace(compact, r"%$", "")
    numeric = body.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    return F.when(numeric, body.try_cast("double"))
