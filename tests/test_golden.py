"""Hand-built cases with known answers: boundaries, NULLs, repeats and ties.

All rows here are made up for the tests.
"""

from __future__ import annotations

import itertools
from decimal import Decimal

from pyspark.sql import functions as F

from buyerscope.functions.labels import rfm_segment
from buyerscope.functions.text import fold_name
from buyerscope.plans import categories, profile, quality, retention, spend, value
from shop_cases import account, make_tables, order, pay, review, rows_of, ts

D = Decimal


def test_delivery_bands_edges(spark):
    t = make_tables(
        spark,
        shop_orders=[
            order("o1", "c1", bought=ts("2018-01-01"), estimated=ts("2018-01-10", 0), delivered=ts("2018-01-10", 23)),
            order("o2", "c1", bought=ts("2018-01-01"), estimated=ts("2018-01-10", 0), delivered=ts("2018-01-17", 1)),
            order("o3", "c1", bought=ts("2018-01-01"), estimated=ts("2018-01-10", 0), delivered=ts("2018-01-18", 1)),
            order("o4", "c1", bought=ts("2018-01-01"), estimated=None, delivered=ts("2018-01-02")),
            order("o5", "c1", status="canceled", bought=ts("2018-01-01"), estimated=ts("2018-01-10", 0), delivered=ts("2018-01-12")),
            order("o6", "c1", bought=ts("2018-01-01"), estimated=ts("2018-01-10", 0), delivered=None),
        ],
        order_reviews=[
            review("r1", "o1", 5), review("r2", "o2", 4), review("r2b", "o2", None), review("r3", "o3", 1),
            review("r4", "o4", 2), review("r5", "o5", 3), review("r6", "o6", 5),
        ],
    )
    got = {r["delivery_status"]: (r["orders"], r["avg_review_score"]) for r in value.delivery_delay_reviews(t).collect()}
    assert got == {
        "On Time / Early": (1, 5.0),
        "Late (4–7 days)": (2, 4.0),  # exactly 7 days late; the NULL score counts as a row only
        "Very Late (7+ days)": (2, 1.5),  # 8 days late, and the NULL estimate
        "Slightly Late (1–3 days)": (1, 3.0),  # a canceled order that was delivered anyway
    }


def test_spend_band_uses_unrounded_mean(spark):
    t = make_tables(
        spark,
        customers=[account("c1", "p1", state="XX"), account("c2", "p2", state="YY")],
        shop_orders=[order("o1", "c1", bought=ts("2018-01-01")), order("o2", "c2", bought=ts("2018-01-01"))],
        order_payments=[pay("o1", 1, "299.99"), pay("o1", 2, "300.00"), pay("o2", 1, "300.00")],
    )
    got = {r["customer_state"]: (r["spend_segment"], r["avg_spend"]) for r in spend.state_spend_bands(t).collect()}
    assert got == {"XX": ("Mid Value", 300.0), "YY": ("High Value", 300.0)}


def test_repeated_account_row_multiplies_spend(spark):
    t = make_tables(
        spark,
        customers=[account("c1", "p1"), account("c1", "p1"), account("c2", None)],
        shop_orders=[
            order("o1", "c1", bought=ts("2018-01-01")),
            order("o2", "c2", bought=ts("2018-01-02")),
            order("o3", "c9", bought=ts("2018-01-03")),
            order("o4", None, bought=ts("2018-01-04")),
            order("o5", "c1", status="shipped", bought=ts("2018-01-05")),
        ],
        order_payments=[pay("o1", 1, "10.00"), pay("o1", 2, "5.00"), pay("o2", 1, "7.50"), pay("o3", 1, "1.00"),
                        pay("o5", 1, "99.00")],
    )
    got = rows_of(spend.top_spenders_all(t))
    assert got == [("p1", 1, 30.0, 7.5), (None, 1, 7.5, 7.5)]
    history = rows_of(retention.customer_order_history(t))
    assert history == [("p1", 2, ts("2018-01-01"), ts("2018-01-01")), (None, 1, ts("2018-01-02"), ts("2018-01-02"))]


def test_revenue_concentration_ties_share_a_value(spark):
    t = make_tables(
        spark,
        customers=[account(f"c{i}", f"p{i}") for i in range(4)],
        shop_orders=[order(f"o{i}", f"c{i}", bought=ts("2018-01-01")) for i in range(4)],
        order_payments=[pay("o0", 1, "50.00"), pay("o1", 1, "20.00"), pay("o2", 1, "20.00"), pay("o3", 1, "10.00")],
    )
    got = rows_of(value.revenue_concentration_all(t))
    assert got == [
        ("p0", 50.0, 50.0, "Mid Tier"),
        ("p1", 20.0, 90.0, "Long Tail"),
        ("p2", 20.0, 90.0, "Long Tail"),
        ("p3", 10.0, 100.0, "Long Tail"),
    ]
    top = value.revenue_concentration(t, limit=2).collect()
    assert [r["customer_unique_id"] for r in top] == ["p0", "p1"]


def test_review_summary_on_empty_table(spark):
    t = make_tables(spark)
    assert [tuple(r) for r in profile.review_summary(t).collect()] == [(None, 0, None, None)]


def test_rfm_segments_cover_every_triple(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    labelled = df.select(rfm_segment(F.col("r"), F.col("f"), F.col("m")).alias("s")).groupBy("s").count()
    assert {r["s"]: r["count"] for r in labelled.collect()} == {
        "Champions": 8,
        "Loyal Customers": 19,
        "New Customers": 20,
        "Potential Loyalists": 3,
        "At Risk": 18,
        "Lost / Hibernating": 8,
        "Needs Attention": 49,
    }


def test_key_violations_find_planted_problems(spark):
    t = make_tables(
        spark,
        customers=[account("c1", "p1"), account("c1", "p1"), account(None, "p2"), account("c2", "p3"),
                   account("c2", "p3", city="SAO PAULO")],
        order_items=[("o1", 1, "x", "s", ts("2018-01-01"), D("1.00"), D("0.00")),
                     ("o1", None, "x", "s", ts("2018-01-01"), D("1.00"), D("0.00"))],
    )
    got = {r["table_name"]: (r["null_keys"], r["duplicate_keys"]) for r in quality.key_violations(t).collect()}
    assert got["customers"] == (1, 2)
    assert got["order_items"] == (1, 0)
    assert got["products"] == (0, 0)
    assert len(got) == 6
    report = {(r["table_name"], r["key_text"]): r["reason"] for r in quality.key_quarantine_report(t).collect()}
    assert report == {
        ("customers", "c1"): "repeated_rows",
        ("customers", ""): "null_key",
        ("customers", "c2"): "conflicting_rows",
        ("order_items", "o1|"): "null_key",
    }


def test_quarantine_accounts_for_every_row(spark, tmp_path):
    rows = [account("c1", "p1"), account("c1", "p1"), account(None, "p2"), account("c2", "p3"),
            account("c2", "p3", city="SAO PAULO"), account("c3", "p4")]
    t = make_tables(spark, customers=rows)
    target = str(tmp_path / "q")
    quality.quarantine_key_violations(t, target)
    clean = spark.read.parquet(f"{target}/clean/customers")
    quarantined = spark.read.parquet(f"{target}/quarantine/customers")
    assert sorted(r["customer_id"] for r in clean.collect()) == ["c1", "c3"]
    assert quarantined.count() == 3
    # clean (2) + quarantined (3) + the collapsed copy of c1 (1) = 6 input rows
    assert clean.count() + quarantined.count() + 1 == len(rows)


def test_fold_name(spark):
    samples = ["sao paulo", "São Paulo", "  SAO   PAULO ", "são\tpaulo", "São Paulo", "\u3000s\u1ea3o\u2003paul\u1ecd\u0085", None]
    df = spark.createDataFrame([(s,) for s in samples], "c string")
    assert [r[0] for r in df.select(fold_name(F.col("c"))).collect()] == ["sao paulo"] * 6 + [None]


def test_first_orders_keep_ties(spark):
    t = make_tables(
        spark,
        shop_orders=[
            order("o1", "c1", status="canceled", bought=ts("2018-01-01")),
            order("o2", "c1", bought=ts("2018-01-01")),
            order("o3", "c1", bought=ts("2018-02-01")),
            order("o4", "c2", bought=None),
            order("o5", None, bought=ts("2017-01-01")),
        ],
        customers=[account("c1", "p1")],
    )
    assert sorted(r["order_id"] for r in retention.first_orders(t).collect()) == ["o1", "o2"]
    assert [tuple(r) for r in retention.monthly_new_customers(t).collect()] == [("2018-01", 1)]


def test_cohort_retention_counts_people_per_calendar_month(spark):
    t = make_tables(
        spark,
        customers=[account("c1", "p1"), account("c2", "p1"), account("c3", "p2"), account("c4", None)],
        shop_orders=[
            # p1 starts in December through one account and returns in January and March through another.
            order("o1", "c1", bought=ts("2017-12-31", 23)),
            order("o2", "c2", bought=ts("2018-01-01", 0)),
            order("o3", "c2", bought=ts("2018-01-20")),
            order("o4", "c1", bought=ts("2018-03-05")),
            # Not delivered, no purchase time, or no person: left out.
            order("o5", "c3", status="canceled", bought=ts("2017-11-01")),
            order("o6", "c3", bought=None),
            order("o7", "c4", bought=ts("2017-12-01")),
            order("o8", "c3", bought=ts("2017-12-02")),
        ],
    )
    got = [tuple(r) for r in retention.cohort_retention(t).collect()]
    assert got == [
        ("2017-12", 0, 2, 2, 100.0),
        ("2017-12", 1, 2, 1, 50.0),
        ("2017-12", 3, 2, 1, 50.0),
    ]


def test_lifetime_value_spreads_spend_over_active_months(spark):
    t = make_tables(
        spark,
        customers=[account("c1", "p1"), account("c2", "p1")],
        shop_orders=[
            order("o1", "c1", bought=ts("2018-01-05")),
            order("o2", "c2", bought=ts("2018-01-25")),
            order("o3", "c1", bought=ts("2018-03-01")),
            order("o4", "c1", status="shipped", bought=ts("2018-04-01")),
        ],
        order_payments=[pay("o1", 1, "10.00"), pay("o1", 2, "0.01"), pay("o2", 1, "20.00"), pay("o3", 1, "5.00"), pay("o4", 1, "99.00")],
    )
    (row,) = value.customer_lifetime_value(t).collect()
    assert row["total_orders"] == 3
    assert row["total_spend"] == 35.01
    assert row["avg_order_value"] == 11.67
    assert row["active_months"] == 2
    assert row["avg_monthly_spend"] == 17.51
    assert row["lifetime_days"] == 55


def test_churn_risk_multiplies_payments_and_reviews(spark):
    t = make_tables(
        spark,
        customers=[account("c1", "p1"), account("c2", "p2"), account("c3", "p3")],
        shop_orders=[order("o1", "c1"), order("o2", "c2"), order("o3", "c3")],
        # p1 paid 300, which two reviews double; p2's mean score is too high; p3 has no review.
        order_payments=[pay("o1", 1, "200.00"), pay("o1", 2, "100.00"), pay("o2", 1, "900.00"), pay("o3", 1, "900.00")],
        order_reviews=[review("r1", "o1", 1), review("r2", "o1", 4), review("r3", "o2", 3)],
    )
    assert [tuple(r) for r in value.churn_risk(t).collect()] == [("p1", 600.0, 2.5, 1)]


def line(oid, number, product, price):
    return (oid, number, product, "s1", None, D(price), D("1.00"))


def product(pid, category):
    return (pid, category, *[None] * 7)


def test_category_scores_and_states_count_lines(spark):
    t = make_tables(
        spark,
        customers=[account("c1", "p1"), account("c2", "p2", state="sp")],
        shop_orders=[order("o1", "c1"), order("o2", "c2"), order("o3", "c1", status="canceled")],
        order_items=[line("o1", 1, "x", "10.00"), line("o1", 2, "x", "5.50"), line("o2", 1, "y", "7.00"), line("o3", 1, "x", "9.00")],
        order_reviews=[review("r1", "o1", 5), review("r2", "o3", 1), review("r3", "o2", 4)],
        products=[product("x", "toys"), product("y", "books")],
    )
    # toys: score 5 on two lines and score 1 on one line, so 11 / 3.
    assert sorted(tuple(r) for r in categories.category_reviews_all(t).collect()) == [("books", 4.0, 1), ("toys", 3.67, 3)]
    # A lower-case state is another state, and canceled orders don't count.
    assert [tuple(r) for r in categories.category_by_state(t).collect()] == [("SP", "toys", 2, 15.5)]


def test_tiers_are_per_account_and_intervals_per_person(spark):
    t = make_tables(
        spark,
        customers=[account("c1", "p1"), account("c2", "p1"), account("c3", "p2")],
        shop_orders=[
            order("o1", "c1", bought=ts("2018-01-01", 23)),
            order("o2", "c2", bought=ts("2018-01-06", 1)),
            order("o3", "c1", bought=ts("2018-01-10")),
            order("o4", "c3", bought=ts("2018-01-10")),
        ],
        order_payments=[pay("o1", 1, "100.00"), pay("o3", 1, "400.00"), pay("o2", 1, "199.99"), pay("o4", 1, "1000.00")],
    )
    tiers = [(r["customer_unique_id"], r["total_orders"], r["loyalty_tier"]) for r in value.loyalty_tiers(t).collect()]
    assert tiers == [("p2", 1, "Platinum"), ("p1", 2, "Gold"), ("p1", 1, "Bronze")]
    (gap,) = retention.purchase_intervals(t).collect()
    assert (gap["total_orders"], gap["days_active"], gap["avg_days_between_orders"]) == (3, 9, 4.5)


def test_referential_gaps_tell_missing_from_unknown_parents(spark):
    t = make_tables(spark, customers=[account("c1", "p1")], shop_orders=[order("o1", "c1"), order("o2", None), order("o3", "gone")])
    gaps = {r["link"]: (r["child_rows"], r["null_refs"], r["orphan_rows"]) for r in quality.referential_gaps(t).collect()}
    assert gaps["shop_orders.customer_id"] == (3, 1, 1)
