"""Thresholds of the fraud detectors, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import asdict, dataclass


@dataclass(frozen=True)
class AuditSettings:
    # return_volume_outliers: flag above `volume_medium_factor` x mean, HIGH above `volume_high_factor` x mean
    volume_medium_factor: int = 3
    volume_high_factor: int = 5
    # adjustment_return_overlap and rapid_movements: times at most this many hours apart are near
    near_hours: int = 24
    # 'last': pair a return only with its SKU's last-loaded adjustment; 'all': with every adjustment
    adjustment_choice: str = "last"
    # store_exchange_rate: flag above limit percent, HIGH above high percent
    exchange_limit_pct: int = 15
    exchange_high_pct: int = 25
    # store_cancellation_rate
    cancellation_limit_pct: int = 10
    cancellation_high_pct: int = 15
    # repeat_customers / repeat_products: flag at or above the minimum, HIGH above the high mark
    min_occurrences: int = 3
    customer_high_occurrences: int = 10
    product_high_occurrences: int = 15
    # date cells without a year take this one
    default_year: int = 2025

    def as_dict(self) -> dict:
        return asdict(self)


DEFAULT_SETTINGS = AuditSettings()
