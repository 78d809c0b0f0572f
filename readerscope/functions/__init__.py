"""Column expressions shared by the operators. All are Spark built-ins."""

from readerscope.functions.columns import (
    clamp01,
    mean_rounded,
    pct_of,
    ratio_rounded,
    round_decimal,
    seeded_hash,
    seeded_uniform,
    sigmoid,
    typed_null,
)

__all__ = [
    "clamp01",
    "mean_rounded",
    "pct_of",
    "ratio_rounded",
    "round_decimal",
    "seeded_hash",
    "seeded_uniform",
    "sigmoid",
    "typed_null",
]
