"""SQL expressions for comparing ratios of counts without rounding errors."""

from __future__ import annotations

from fractions import Fraction


def ratio_at_least(count: str, total: str, threshold: Fraction) -> str:
    """Build a predicate for ``count / total >= threshold`` using exact cross-multiplication."""
    return f"({count}) * {threshold.denominator} >= ({total}) * {threshold.numerator}"
