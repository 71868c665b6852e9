"""Full rebuild of silver and gold from every landed line.

``Layers`` wires the operators lazily: each property is a DataFrame, and
little runs until a caller writes or collects one; only the accounts, customers
and rates that transactions are joined with are stored first.  Within one job the
classified transactions are shared by the accepted, quarantine and
unaccounted outputs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.feeds import ACCOUNTS, CUSTOMERS, FX_RATES, TRANSACTIONS, Feed
from ledgerflow.operators import classify as cl
from ledgerflow.operators import conform, gold, signals
from ledgerflow.policy import DEFAULT_POLICY, Policy
from ledgerflow.session import prepare, stored
from ledgerflow.sources.bronze import to_bronze
from ledgerflow.sources.landed import read_landed, up_to_batch


@dataclass
class Layers:
    """Bronze, silver and gold DataFrames over a set of landed feeds.

    ``landed`` maps feed name to its landed lines (feed fields as text plus
    batch_id, source_file, ingested_at).  Use :func:`from_root` to read the
    landed tables of a folder, optionally up to a given load.
    """

    landed: dict[str, DataFrame]
    policy: Policy = DEFAULT_POLICY

    def bronze(self, feed: Feed) -> DataFrame:
        """Bronze rows of one feed (lineage, load date and payload added)."""
        return to_bronze(self.landed[feed.name], feed)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return conform.conform_customers(self.bronze(CUSTOMERS))

    @cached_property
    def silver_accounts(self) -> DataFrame:
        return conform.conform_accounts(self.bronze(ACCOUNTS))

    @cached_property
    def silver_fx_rates(self) -> DataFrame:
        return conform.conform_fx_rates(self.bronze(FX_RATES))

    @cached_property
    def stored_customers(self) -> DataFrame:
        """``silver_customers``, written once and read back, to join transactions with."""
        return stored(self.silver_customers, "silver_customers")

    @cached_property
    def stored_accounts(self) -> DataFrame:
        """``silver_accounts``, written once and read back, to join transactions with."""
        return stored(self.silver_accounts, "silver_accounts")

    @cached_property
    def stored_fx_rates(self) -> DataFrame:
        """``silver_fx_rates``, written once and read back, to convert transactions with."""
        return stored(self.silver_fx_rates, "silver_fx_rates")

    @cached_property
    def latest_transactions(self) -> DataFrame:
        return conform.latest_transactions(self.bronze(TRANSACTIONS))

    @cached_property
    def classified(self) -> DataFrame:
        return cl.classify_lines(conform.latest_transaction_lines(self.bronze(TRANSACTIONS)), self.stored_accounts, self.stored_fx_rates, self.policy)

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return cl.accepted(self.classified)

    @cached_property
    def silver_transactions_rejected(self) -> DataFrame:
        return cl.rejected(self.classified)

    @cached_property
    def unaccounted_transactions(self) -> DataFrame:
        return cl.unaccounted(self.classified)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return gold.transaction_fact(self.silver_transactions, self.policy)

    @cached_property
    def daily_customer_spend(self) -> DataFrame:
        return gold.daily_customer_spend(self.fact_transactions)

    @cached_property
    def monthly_revenue(self) -> DataFrame:
        return gold.monthly_revenue(self.fact_transactions)

    @cached_property
    def suspicious_activity_signals(self) -> DataFrame:
        return signals.risk_signals(self.fact_transactions, self.policy)


def read_feeds(spark: SparkSession, root: str, batch_id: str | None = None, feeds: tuple[Feed, ...] | None = None) -> dict[str, DataFrame]:
    """Landed lines of each feed under ``root``, optionally only loads up to ``batch_id``."""
    out = {}
    for feed in feeds or (CUSTOMERS, ACCOUNTS, FX_RATES, TRANSACTIONS):
        df = read_landed(spark, root, feed)
        out[feed.name] = df if batch_id is None else up_to_batch(df, batch_id)
    return out


def from_root(spark: SparkSession, root: str, batch_id: str | None = None, policy: Policy = DEFAULT_POLICY) -> Layers:
    """Layers over the landed tables of ``root`` (all loads, or up to ``batch_id``)."""
    prepare(spark)
    return Layers(read_feeds(spark, root, batch_id), policy)
