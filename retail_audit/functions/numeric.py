"""Exact percentages of counts, rounded half up in integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for a >= 0, b > 0 on DECIMAL(38,0)."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def ratio_half_up(num: Column, den: Column, scale: int = 2, out_type: str = "decimal(18,2)") -> Column:
    """num / den rounded half up to `scale` decimals, for num >= 0 and den > 0.

    Computed as (2 * num * 10^scale + den) div (2 * den), so no floating point
    or intermediate rounding is involved.
    """
    factor = 10**scale
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    scaled = _floor_div(n * F.lit(2 * factor) + d, d * F.lit(2))
    return (scaled / F.lit(factor)).cast(out_type)


def pct_half_up(num: Column, den: Column, out_type: str = "decimal(5,2)") -> Column:
    """100 * num / den rounded half up to 2 decimals; 0.00 when den is 0."""
    return F.when(den == 0, F.lit(0).cast(out_type)).otherwise(ratio_half_up(num * F.lit(100), den, 2, out_type))
