"""String expressions for codes, statuses and emails."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.policy import SUPPORTED_CURRENCIES


def fold_upper(c: Column) -> Column:
    """Upper-case with Unicode rules, without trimming."""
    return F.upper(c)


def fold_lower(c: Column) -> Column:
    """Lower-case with Unicode rules, without trimming."""
    return F.lower(c)


def normalize_code(c: Column) -> Column:
    """Strip outer white space (tabs, newlines and Unicode spaces too) and upper-case; NULL becomes ''."""
    stripped = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.upper(F.coalesce(stripped, F.lit("")))


def status_allowed(c: Column, allowed: Iterable[str]) -> Column:
    """Case-sensitive membership in ``allowed`` (NULL stays NULL)."""
    return c.isin(list(allowed))


def currency_supported(c: Column, supported: Iterable[str] = SUPPORTED_CURRENCIES) -> Column:
    """Membership of the normalised code; NULL is not supported."""
    return normalize_code(c).isin(list(supported))
