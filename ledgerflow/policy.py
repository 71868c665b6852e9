"""Business parameters of the rules, held in one frozen value."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Transaction statuses a valid transaction may carry.
TRANSACTION_STATUSES = ("PENDING", "SETTLED", "FAILED", "REVERSED")
# Customer statuses a conformed customer may carry.
CUSTOMER_STATUSES = ("ACTIVE", "DORMANT", "SUSPENDED")
# Account statuses, transaction types and channels of the wallet.
ACCOUNT_STATUSES = ("ACTIVE", "FROZEN", "CLOSED")
TRANSACTION_TYPES = ("PURCHASE", "ATM_WITHDRAWAL", "TRANSFER")
CHANNELS = ("CARD", "APP", "ATM")
# Currencies the wallet supports.
SUPPORTED_CURRENCIES = ("USD", "EUR", "GBP", "ARS", "BRL")

# Signal types and their risk levels.
LARGE_SETTLED_PURCHASE = "LARGE_SETTLED_PURCHASE"
INTERNATIONAL_PURCHASE = "INTERNATIONAL_PURCHASE"
MULTI_CHANNEL_24H = "MULTI_CHANNEL_24H"
SIGNAL_TYPES = (LARGE_SETTLED_PURCHASE, INTERNATIONAL_PURCHASE, MULTI_CHANNEL_24H)
RISK_LEVELS = ("HIGH", "MEDIUM")

# Rejection reasons, in the priority order the rules are tried.
INVALID_ACCOUNT = "INVALID_ACCOUNT"
INVALID_STATUS = "INVALID_STATUS"
FUTURE_TIMESTAMP = "FUTURE_TIMESTAMP"
NON_POSITIVE_PURCHASE_AMOUNT = "NON_POSITIVE_PURCHASE_AMOUNT"
MISSING_FX_RATE = "MISSING_FX_RATE"
REJECTION_REASONS = (
    INVALID_ACCOUNT,
    INVALID_STATUS,
    FUTURE_TIMESTAMP,
    NON_POSITIVE_PURCHASE_AMOUNT,
    MISSING_FX_RATE,
)

# The floor used when a table has no high-water mark yet.
EMPTY_MARK = "1900-01-01 00:00:00"


@dataclass(frozen=True)
class Policy:
    """Parameters of validation, fees and risk signals."""

    allowed_statuses: tuple[str, ...] = TRANSACTION_STATUSES
    fee_rate: Decimal = Decimal("0.01")
    large_purchase_usd: Decimal = Decimal("100")
    band_seconds: int = 86_400
    reporting_currency: str = "USD"


DEFAULT_POLICY = Policy()
