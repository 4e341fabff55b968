"""The sales job's business rules, as arguments of its plans."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BusinessRules:
    """Which sales count.

    ``payment_status``: exact text of the status whose orders count.
    ``exclude_inactive_customers``: when off, orders of every customer count: once per listing of
    the customer, and once (without a city) when the customer is not listed.
    ``exclude_negative_prices``: when off, lines priced below zero are valid and none is rejected.
    Missing prices never count."""

    payment_status: str = "paid"
    exclude_inactive_customers: bool = True
    exclude_negative_prices: bool = True


DEFAULT_RULES = BusinessRules()
