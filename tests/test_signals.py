"""The 24-hour multi-channel band equals the plain pairwise definition."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.operators.signals import multi_channel_flag

EPOCH = dt.datetime(2026, 1, 1)
SCHEMA = "transaction_id string, customer_id string, channel string, transaction_timestamp timestamp"


def brute_force(rows, band=86_400):
    flagged = set()
    for a in rows:
        for b in rows:
            if a is b or None in (a[1], b[1], a[2], b[2], a[3], b[3]):
                continue
            if a[1] == b[1] and a[2] != b[2]:
                gap = abs(int(a[3].timestamp()) - int(b[3].timestamp()))
                if gap <= band:
                    flagged.add(a[0])
    return flagged


def flags(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.transaction_id for r in multi_channel_flag(df).collect() if r.multi_channel}


def test_band_edges(spark):
    rows = [
        ("a1", "C1", "CARD", EPOCH),
        ("a2", "C1", "APP", EPOCH + dt.timedelta(seconds=86_400)),
        ("b1", "C2", "CARD", EPOCH),
        ("b2", "C2", "APP", EPOCH + dt.timedelta(seconds=86_401)),
        ("c1", "C3", "CARD", EPOCH),
        ("c2", "C3", None, EPOCH + dt.timedelta(seconds=10)),
        ("d1", "C4", "CARD", EPOCH + dt.timedelta(microseconds=900_000)),
        ("d2", "C4", "APP", EPOCH + dt.timedelta(seconds=86_400, microseconds=100_000)),
        ("e1", None, "CARD", EPOCH),
        ("e2", None, "APP", EPOCH),
        ("f1", "C5", "CARD", None),
    ]
    assert flags(spark, rows) == {"a1", "a2", "d1", "d2"}
    assert flags(spark, rows) == brute_force(rows)


row = st.tuples(
    st.sampled_from(["C1", "C2", None]),
    st.sampled_from(["CARD", "APP", "ATM", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=5 * 86_400)),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=30))
def test_band_matches_pairs(spark, drawn):
    rows = [
        (f"t{i}", c, ch, None if s is None else EPOCH + dt.timedelta(seconds=s))
        for i, (c, ch, s) in enumerate(drawn)
    ]
    assert flags(spark, rows) == brute_force(rows)


def test_hot_customer_spread_over_days(spark):
    # One customer with many purchases over 30 days still gives exact flags.
    rows = [
        (f"h{i}", "HOT", ["CARD", "APP", "CARD", "CARD"][i % 4], EPOCH + dt.timedelta(seconds=i * 7_919))
        for i in range(400)
    ]
    assert flags(spark, rows) == brute_force(rows)


def test_single_rules_union_to_all_signals(spark):
    from ledgerflow.operators.signals import international_purchases, large_purchases, multi_channel_purchases, risk_signals
    from ledgerflow.plans.rebuild import Layers
    from tests import wallet_loads

    fact = Layers(wallet_loads.landed(spark)).fact_transactions
    parts = large_purchases(fact).unionByName(international_purchases(fact)).unionByName(multi_channel_purchases(fact))
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, risk_signals(fact).collect()))
