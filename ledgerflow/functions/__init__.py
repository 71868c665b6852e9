"""Column expressions: parsing, codes, time and money arithmetic.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
codegen on the JVM.
"""

from ledgerflow.functions.codes import fold_lower, fold_upper, normalize_code, status_allowed, currency_supported
from ledgerflow.functions.money import (
    MONEY,
    RATE,
    amount_positive,
    as_money,
    as_rate,
    cross_currency,
    fee_usd,
    zero_money,
    mean_money,
    sum_money,
    sum_where,
    to_quote,
    to_usd,
)
from ledgerflow.functions.timeparse import (
    after_clock,
    after_record_time,
    epoch_seconds,
    month_start,
    parse_date,
    parse_instant,
    utc_date,
)

__all__ = [
    "MONEY",
    "RATE",
    "after_clock",
    "after_record_time",
    "amount_positive",
    "as_money",
    "as_rate",
    "cross_currency",
    "currency_supported",
    "epoch_seconds",
    "fee_usd",
    "fold_lower",
    "fold_upper",
    "mean_money",
    "month_start",
    "normalize_code",
    "parse_date",
    "parse_instant",
    "status_allowed",
    "sum_money",
    "sum_where",
    "to_quote",
    "to_usd",
    "zero_money",
    "utc_date",
]
