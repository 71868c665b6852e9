"""Exact fixed-point money arithmetic.

Money is ``decimal(18,2)`` and rates ``decimal(18,8)``; every rounding is
half up (away from zero), which is what Spark's decimal casts do.  Literals
are ``Decimal`` so no product ever passes through a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 8)


def zero_money() -> Column:
    """The money literal 0.00."""
    return F.lit(Decimal("0.00")).cast(MONEY)


def as_money(c: Column) -> Column:
    """Text or number to money, rounded half up to cents; unparseable or overflowing gives NULL."""
    return c.try_cast(MONEY)


def as_rate(c: Column) -> Column:
    """Text or number to a rate, rounded half up to 8 places; unparseable gives NULL."""
    return c.try_cast(RATE)


def amount_positive(c: Column) -> Column:
    """Strictly above zero (NULL stays NULL)."""
    return c > 0


def to_quote(amount: Column, rate: Column) -> Column:
    """``amount * rate`` exactly (decimal(37,10)), then half up to cents."""
    return (amount * rate).try_cast(MONEY)


def to_usd(amount: Column, currency: Column, rate: Column, usd: str = "USD") -> Column:
    """USD amounts pass through; others are converted at ``rate``; NULL without a rate."""
    return F.when(currency == F.lit(usd), amount).otherwise(to_quote(amount, rate))


def fee_usd(transaction_type: Column, status: Column, amount_usd: Column, fee_rate: Decimal = Decimal("0.01")) -> Column:
    """Platform fee: ``fee_rate`` of a settled purchase, half up to cents, else 0.00; NULL amount gives NULL."""
    fee = (amount_usd * F.lit(fee_rate)).try_cast(MONEY)
    charged = (status == "SETTLED") & (transaction_type == "PURCHASE")
    return F.when(amount_usd.isNull(), F.lit(None).cast(MONEY)).when(charged, fee).otherwise(zero_money())


def cross_currency(currency: Column, account_currency: Column) -> Column:
    """NULL without an account currency; else whether the codes differ (false for a NULL currency)."""
    return (
        F.when(account_currency.isNull(), F.lit(None).cast("boolean"))
        .when(currency.isNull(), F.lit(False))
        .otherwise(currency != account_currency)
    )


def sum_money(c: Column) -> Column:
    """Exact sum of money, cast back to money."""
    return F.sum(c).cast(MONEY)


def sum_where(flag: Column, c: Column) -> Column:
    """Sum of ``c`` over rows where ``flag`` is true; 0.00 when none are."""
    return F.sum(F.when(flag, c).otherwise(zero_money())).cast(MONEY)


def mean_money(c: Column) -> Column:
    """Exact mean rounded half up to 6 places (Spark's decimal avg), then half up to cents."""
    return F.avg(c).cast(MONEY)
