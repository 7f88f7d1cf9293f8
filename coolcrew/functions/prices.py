"""Variant price rules: list price less a discount, plus the installation fee.

Arithmetic is exact decimal; each price is rounded once to cents with halves
away from zero (Spark's ``round`` on decimals is HALF_UP, i.e. away from zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(10,2)"


def _discounted(srp: Column, pct: Column) -> Column:
    return srp * (F.lit(1) - pct / F.lit(100))


def price_free_install(srp: str = "var_srp_price", pct: str = "var_discount_free_install_pct") -> Column:
    return F.round(_discounted(F.col(srp), F.col(pct)), 2).try_cast(CENTS)


def price_with_install(
    srp: str = "var_srp_price",
    pct: str = "var_discount_with_install_pct",
    fee: str = "var_installation_fee",
) -> Column:
    return F.round(_discounted(F.col(srp), F.col(pct)) + F.col(fee), 2).try_cast(CENTS)


def order_total(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit price, null when it does not fit decimal(10,2)."""
    return (quantity.cast("decimal(10,0)") * unit_price).try_cast(CENTS)
