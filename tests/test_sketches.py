"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

import pytest

from ledgerflow import jobs
from ledgerflow.plans.rebuild import from_root
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_active_customers(spark, folder):
    root = data_dir(folder)
    fact = from_root(spark, root).fact_transactions
    exact = defaultdict(set)
    for r in fact.select("transaction_date", "customer_id").collect():
        if r.customer_id is not None:
            exact[r.transaction_date].add(r.customer_id)
    got = {r.transaction_date: r.active_customers_estimate for r in jobs.daily_active_customers_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        n = len(ids)
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_amount_quantiles(spark, folder):
    root = data_dir(folder)
    amounts = defaultdict(list)
    for r in from_root(spark, root).silver_transactions.select("currency", "amount").collect():
        if r.amount is not None:
            amounts[r.currency].append(r.amount)
    rows = {r.currency: r for r in jobs.amount_quantiles_by_currency(spark, root).collect()}
    assert set(rows) == set(amounts)
    for currency, values in amounts.items():
        values.sort()
        n = len(values)
        assert rows[currency].transactions == n
        for q, got in ((0.5, rows[currency].p50), (0.9, rows[currency].p90), (0.99, rows[currency].p99)):
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            assert hi > lo, "the estimate must be an amount of the group"
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitter_accounts(spark, folder):
    root = data_dir(folder)
    landed = from_root(spark, root).landed["transactions"]
    counts = Counter(r.account_id for r in landed.select("account_id").collect())
    n = sum(counts.values())
    got = {r.account_id: r.rows_estimate for r in jobs.heavy_hitter_accounts_approx(spark, root).collect()}
    must = {a for a, c in counts.items() if c >= 0.01 * n}
    assert must <= set(got)
    for account, estimate in got.items():
        assert counts[account] >= 0.009 * n
        assert abs(estimate - counts[account]) <= 0.001 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_settlement_lag(spark, folder):
    root = data_dir(folder)
    fact = from_root(spark, root).fact_transactions
    lags = defaultdict(list)
    for r in fact.collect():
        if r.status == "SETTLED" and r.transaction_type == "PURCHASE" and r.record_updated_at and r.transaction_timestamp:
            lags[r.transaction_date].append((r.record_updated_at - r.transaction_timestamp).total_seconds())
    rows = {r.transaction_date: r for r in jobs.settlement_lag_daily(spark, root).collect()}
    assert set(rows) == set(lags)
    for day, values in lags.items():
        values.sort()
        n = len(values)
        row = rows[day]
        assert row.settled_purchases == n and row.max_lag_seconds == pytest.approx(values[-1])
        assert row.mean_lag_seconds == pytest.approx(sum(values) / n)
        for q, got in ((0.5, row.p50_lag_seconds), (0.9, row.p90_lag_seconds)):
            lo, hi = bisect.bisect_left(values, got - 1e-6), bisect.bisect_right(values, got + 1e-6)
            assert hi > lo and lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
