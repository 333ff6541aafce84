"""Null- and NaN-aware arithmetic on Columns.

Spark 4 runs in ANSI mode, where ``x / 0`` raises.  The profile data has zero
minutes and zero days, and the project's rule is that such ratios are missing,
so every division here goes through ``try_divide``.  "Missing" means NULL or
NaN throughout the project.

Profiles are about ninety columns wide and most steps touch all of them, so the
per-column expressions are written as SQL expression text: each becomes one
parsed Catalyst expression instead of a dozen driver-to-JVM calls, which keeps
plan construction fast.  Column names are quoted with backticks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(name: str) -> str:
    """A column name quoted for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def num(x: float) -> str:
    """A double literal for SQL expression text."""
    return f"CAST({float(x)!r} AS DOUBLE)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the value is NULL or NaN."""
    if isinstance(c, str):
        return F.expr(f"({q(c)} IS NULL OR isnan({q(c)}))")
    return c.isNull() | F.isnan(c)


def present(c: str | Column) -> Column:
    """The value itself, or NULL when it is NaN; aggregates then skip it."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN NOT isnan({q(c)}) THEN {q(c)} END")
    return F.when(~F.isnan(c), c)


def ratio(num_col: str, den_col: str) -> Column:
    """num / den; NULL when either is NULL or den is 0; NaN propagates."""
    return F.expr(f"try_divide(CAST({q(num_col)} AS DOUBLE), CAST({q(den_col)} AS DOUBLE))")


def share(part: str, total: str, scale: float = 100.0) -> Column:
    """scale * part / total, with the rules of :func:`ratio`."""
    return F.expr(f"try_divide({num(scale)} * CAST({q(part)} AS DOUBLE), CAST({q(total)} AS DOUBLE))")


def ln_offset(c: str, offset: float = 0.001) -> Column:
    """ln(x + offset); NULL when x is NULL or x + offset <= 0; NaN propagates."""
    shifted = f"(CAST({q(c)} AS DOUBLE) + {num(offset)})"
    return F.expr(f"CASE WHEN {shifted} > 0 THEN ln({shifted}) WHEN isnan({shifted}) THEN {shifted} END")


def fill_missing(c: str, value: str | float) -> Column:
    """The value, or ``value`` (a number or a column name) when it is NULL or NaN."""
    fill = num(value) if isinstance(value, (int, float)) else q(value)
    return F.expr(f"CASE WHEN {q(c)} IS NULL OR isnan({q(c)}) THEN {fill} ELSE {q(c)} END")


def rescale(c: str, lo: str, hi: str, low: float = 0.0, high: float = 100.0) -> Column:
    """Min-max rescale: (x - hi) / (hi - lo) * (high - low) + high.

    ``lo`` and ``hi`` name the fitted minimum and maximum columns.  A constant
    range maps every present value to ``high``; missing values stay missing,
    and values outside the fitted range fall outside [low, high] (no clipping).
    """
    x = f"CAST({q(c)} AS DOUBLE)"
    span = num(float(high) - float(low))
    return F.expr(
        f"CASE WHEN {x} IS NULL OR isnan({x}) THEN {x} "
        f"WHEN {q(hi)} = {q(lo)} THEN {num(high)} "
        f"ELSE ({x} - {q(hi)}) / ({q(hi)} - {q(lo)}) * {span} + {num(high)} END"
    )


def any_missing(columns, types: dict[str, str]) -> Column:
    """True when any listed column is NULL, or NaN for floating columns."""
    terms = []
    for name in columns:
        if types.get(name) in ("double", "float"):
            terms.append(f"{q(name)} IS NULL OR isnan({q(name)})")
        else:
            terms.append(f"{q(name)} IS NULL")
    return F.expr("(" + " OR ".join(terms or ["false"]) + ")")


def trimmed_upper(c: str | Column) -> Column:
    """Country codes arrive in mixed case with blanks; this is their canonical form."""
    return F.upper(F.trim(col(c)))
