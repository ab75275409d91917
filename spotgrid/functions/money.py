"""Exact money arithmetic: EUR/MWh to cents/kWh, VAT, rounding to cents.

Prices stay decimals until output. A price of 30 EUR/MWh is 3 cents/kWh and 3.765 with
25.5 % VAT, which rounds to 3.77 (halves away from zero); a double would give 3.76.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# VAT rate applied on read, in percent.
DEFAULT_VAT_PERCENTAGE = 25.5

PRICE_TYPE = "decimal(18,6)"
CENT_TYPE = "decimal(21,7)"
VAT_CENT_TYPE = "decimal(28,13)"
ROUNDED_TYPE = "decimal(18,2)"


def vat_multiplier(vat_percentage: float | str | Decimal = DEFAULT_VAT_PERCENTAGE) -> Decimal:
    """``1 + vat / 100`` computed in decimal, so that 14 % is exactly 1.14."""
    rate = Decimal(str(vat_percentage))
    return (Decimal(1) + rate / Decimal(100)).quantize(Decimal("0.000001"))


def cents(price_eur_mwh: Column) -> Column:
    """EUR/MWh to cents/kWh, exactly: a division by ten."""
    return (price_eur_mwh * F.lit(Decimal("0.1"))).cast(CENT_TYPE)


def vat_cents(price_eur_mwh: Column, vat_percentage: float = DEFAULT_VAT_PERCENTAGE) -> Column:
    """Cents/kWh with VAT, exactly; applied to zero and negative prices alike."""
    return (cents(price_eur_mwh) * F.lit(vat_multiplier(vat_percentage))).cast(VAT_CENT_TYPE)


def round_cents(value: Column) -> Column:
    """Round to two places, halves away from zero (``round`` on a decimal, not ``bround``)."""
    return F.round(value, 2).cast(ROUNDED_TYPE)
