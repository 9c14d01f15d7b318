"""Exact value rules for event types.

Values are compared exactly as written: case, spaces and full-width forms
matter, so ``'PV'`` or ``' pv'`` are not page views.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Behaviours a shop client sends: page view, add to cart, favourite, purchase.
BEHAVIORS = ("pv", "cart", "fav", "buy")
VIEW = "pv"

# Login attempt outcomes.
LOGIN_TYPES = ("fail", "success")
FAIL = "fail"
SUCCESS = "success"

# Order lifecycle steps.
ORDER_TYPES = ("create", "pay", "modify", "cancel")
CREATE = "create"
PAY = "pay"


def is_view(col: Column | str = "behavior") -> Column:
    """True for a page view: behaviour exactly 'pv'."""
    return F.col(col) == F.lit(VIEW) if isinstance(col, str) else col == F.lit(VIEW)


def is_value(col: str, value: str) -> Column:
    """Exact match that is false, never null, for a null value."""
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


def one_of(col: str, values) -> Column:
    """Exact membership in ``values`` that is false, never null, for a null value."""
    return F.coalesce(F.col(col).isin(list(values)), F.lit(False))
