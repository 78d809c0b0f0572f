"""Exact rounding, shares, hashing and small numeric helpers.

Ratios of counts often land exactly on a rounding tie (1/32 at four decimals).
Rounding a double gives a result that depends on its binary form, so ratios are
rounded here in integer arithmetic: ``round_half_up(n / d, s)`` is
``sign · ((2·|n|·10^s + |d|) div (2·|d|)) / 10^s``. Everything stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _idiv(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def ratio_rounded(numer: Column | str, denom: Column | str, scale: int, zero: float | int | None = 0,
                  signed: bool = True) -> Column:
    """``numer / denom`` rounded half away from zero to ``scale`` decimals, as ``decimal(38, scale)``.

    Both inputs are integral (counts, sums of cents). A zero or null denominator
    gives ``zero`` (``None`` keeps it null). With ``signed=False`` the inputs are
    known to be non-negative (counts), which keeps the generated code smaller.
    """
    n = _col(numer).cast(_WIDE)
    d = _col(denom).cast(_WIDE)
    if signed:
        q = _idiv(F.abs(n) * F.lit(2 * 10**scale) + F.abs(d), F.abs(d) * F.lit(2))
        q = F.when((n < 0) != (d < 0), -q).otherwise(q)
    else:
        q = _idiv(n * F.lit(2 * 10**scale) + d, d * F.lit(2))
    value = (q.cast(_WIDE) / F.lit(10**scale)).cast(f"decimal(38,{scale})")
    fallback = F.lit(None).cast(f"decimal(38,{scale})") if zero is None else F.lit(zero).cast(f"decimal(38,{scale})")
    return F.when(d.isNull() | (d == 0), fallback).otherwise(value)


def round_decimal(value: Column | str, scale: int) -> Column:
    """Half-up rounding of an exact decimal (Spark's decimal ``round`` is HALF_UP)."""
    return F.round(_col(value), scale)


def mean_rounded(value: Column | str, value_scale: int, scale: int) -> Column:
    """Aggregate: mean of a decimal or integer column, rounded half up exactly, as a double.

    ``value_scale`` is the number of decimals the column carries (0 for integers),
    so its sum is an exact integer after scaling. Null when there is no value.
    """
    v = _col(value)
    unscaled = F.sum((v * F.lit(10**value_scale)).cast(_WIDE)) if value_scale else F.sum(v.cast(_WIDE))
    denom = F.count(v) * F.lit(10**value_scale)
    return ratio_rounded(unscaled, denom, scale, zero=None).cast("double")


def pct_of(part: Column | str, whole: Column | str, scale: int = 1) -> Column:
    """``100 · part / whole`` rounded half up to ``scale`` decimals, as a double."""
    return ratio_rounded(_col(part).cast(_WIDE) * F.lit(100), whole, scale, zero=None).cast("double")


def clamp01(value: Column | str) -> Column:
    """Clamp to [0, 1], with null becoming 0 (coalesce first, then clamp)."""
    v = F.coalesce(_col(value), F.lit(0))
    return F.least(F.greatest(v, F.lit(0)), F.lit(1))


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the key columns, salted by ``seed``; stable across partitioning."""
    return F.xxhash64(F.lit(seed), *[_col(c) for c in cols])


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) derived from the key columns and ``seed``."""
    mantissa = F.shiftright(seeded_hash(seed, *cols), 11).bitwiseAND(F.lit((1 << 53) - 1))
    return mantissa.cast("double") / F.lit(float(1 << 53))


def sigmoid(x: Column) -> Column:
    """Logistic function ``1 / (1 + e^(−x))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def typed_null(sql_type: str) -> Column:
    """A null literal of the given SQL type."""
    return F.lit(None).cast(sql_type)
