"""Orders, sellers, deliveries, addresses and predictions: hand-built cases with known answers.

All rows here are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from buyerscope.operators.ordered import group_percentiles
from buyerscope.plans import addresses, campaigns, categories, deliveries, orders, prediction, recommendations, retention, reviews, spend
from buyerscope.sources.schemas import SCHEMAS
from shop_cases import account, duck_for, make_tables, order, pay, review, rows_of, ts

PLAIN = (1, 1, 1, 1, 1, 1, 1)


def line(oid, nr, product, price="10.00", seller="s1", limit="2018-01-05", freight="1.00"):
    return (oid, nr, product, seller, ts(limit), Decimal(price), Decimal(freight))


def test_cube_keeps_missing_values_and_totals_apart(spark):
    t = make_tables(
        spark,
        customers=[account("c1", "p1", state="SP"), account("c2", "p1", state=None), account("c3", None, state="SP")],
        shop_orders=[order("o1", "c1", bought=ts("2018-01-31")), order("o2", "c2", bought=ts("2018-02-01")), order("o3", "c3", bought=ts("2018-01-02")),
                     order("o4", "c1", status="shipped", bought=ts("2018-01-02"))],
        order_items=[line("o1", 1, "a", "5.00"), line("o1", 1, "a", "5.00"), line("o1", 2, "b", "1.00"), line("o2", 1, "a", "2.00"), line("o3", 1, "a"), line("o4", 1, "a"), line("o1", 3, "zz")],
        products=[("a", "toys", *PLAIN), ("b", None, *PLAIN)],
    )
    got = {tuple(r)[:6]: tuple(r)[6:] for r in categories.sales_cube(t).collect()}
    assert got[None, None, None, True, True, True] == (3, 1, Decimal("23.00"))
    assert got[None, None, None, True, True, False] == (1, 1, Decimal("1.00"))  # the product without a category
    assert got[None, None, None, True, False, True] == (1, 1, Decimal("2.00"))  # the account without a state
    assert got["2018-01", "SP", "toys", False, False, False] == (2, 1, Decimal("20.00"))  # the NULL person is nobody
    for level in {k[3:] for k in got}:
        assert sum(v[2] for k, v in got.items() if k[3:] == level) == Decimal("23.00")
    assert len({k[3:] for k in got}) == 8


def test_cube_counts_repeated_ids_once_in_each_total(spark):
    t = make_tables(
        spark,
        customers=[account("c1", "p1", state="SP"), account("c1", "p1", state="RJ"), account("c1", "p2", state="RJ"), account("c2", "p1", state="SP")],
        shop_orders=[order("o1", "c1", bought=ts("2018-01-31")), order("o1", "c2", bought=ts("2018-02-01")), order("o2", "c2", bought=None)],
        order_items=[line("o1", 1, "a", "5.00"), line("o1", 2, "b", "1.00"), line("o2", 1, "a", "2.00"), line("o2", 1, "a", "2.00")],
        products=[("a", "toys", *PLAIN), ("b", "books", *PLAIN)],
    )
    cube = categories.sales_cube(t)
    rows = [tuple(r) for r in cube.collect()]
    with duck_for(t) as duck:
        assert Counter(rows) == Counter(duck.execute(categories.SALES_CUBE_SQL).fetchall())
    totals = {r[:6]: r[6:] for r in rows}
    assert totals[None, None, None, True, True, True] == (2, 2, Decimal("28.00"))
    assert totals[None, "RJ", None, True, False, True] == (1, 2, Decimal("12.00"))
    # No order or person is repeated for the totals.
    expanded = [step for step in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in step]
    assert len(expanded) == 1 and "order_id" not in expanded[0] and "customer_unique_id" not in expanded[0]
    assert categories.sales_cube(t)._jdf.queryExecution().executedPlan().toString().count("Sort [kind#") == 3


def test_returning_to_an_address_starts_a_new_period(spark):
    t = make_tables(
        spark,
        customers=[account("a", "p", "São Paulo ", "SP"), account("a", "p", "SAO PAULO", "sp"), account("b", "p", "rio", "RJ"), account("c", "p", None, "RJ"),
                   account("b", "q", "rio", "RJ"), account("b", "q", "ubatuba", "AA"), account("a", None)],
        shop_orders=[order("o1", "a", bought=ts("2018-01-01")), order("o0", "a", "canceled", ts("2018-01-01")), order("o3", "b", bought=ts("2018-01-03")),
                     order("o4", "c", bought=ts("2018-01-04")), order("o5", "a", bought=ts("2018-01-05")), order("o6", "a")],
    )
    assert rows_of(addresses.address_history(t)) == [
        ("p", 1, "sao paulo", "SP", ts("2018-01-01"), ts("2018-01-03"), 2),
        ("p", 2, "rio", "RJ", ts("2018-01-03"), ts("2018-01-05"), 1),
        ("p", 3, "sao paulo", "SP", ts("2018-01-05"), None, 1),
        ("q", 1, "ubatuba", "AA", ts("2018-01-03"), None, 1),
    ]
    assert addresses.address_history(make_tables(spark)).count() == 0


def test_affinity_counts_each_person_once(spark):
    people = {"p1": "ab", "p2": "ab", "p3": "a", "p4": "c", "p5": "abc"}
    t = make_tables(
        spark,
        customers=[account(p, p) for p in people] + [account("p1", "p1")],
        shop_orders=[order(f"{p}{c}", p, bought=ts("2018-01-01")) for p, bought in people.items() for c in bought],
        order_items=[line(f"{p}{c}", n, c) for p, bought in people.items() for c in bought for n in (1, 1, 2)],
        products=[(c, f"cat {c}", *PLAIN) for c in "abc"],
    )
    got = {tuple(r)[:2]: tuple(r)[2:] for r in categories.category_affinity(t).collect()}
    assert got == {("cat a", "cat b"): (3, 4, 3, 3 * 5 / 12), ("cat a", "cat c"): (1, 4, 2, 5 / 8), ("cat b", "cat c"): (1, 3, 2, 5 / 6)}


def test_order_rows_are_free_of_fan_out(spark):
    once = dict(
        customers=[account("c1", "p2", state=None), account("c1", "p1", state="SP")],
        shop_orders=[order("o1", "c1", bought=ts("2018-01-01"), delivered=ts("2018-01-12", 1), estimated=ts("2018-01-10", 23)), order("o2", None, "created")],
        order_items=[line("o1", 1, "a"), line("o1", 2, "a"), line("o1", 2, "a", "3.00")],
        order_payments=[pay("o1", 1, "20.00"), pay("o1", 2, "6.00")],
        order_reviews=[review("r1", "o1", 5), review("r2", "o1", 4), review("r3", "o1", None)],
    )
    expected = [("o1", "c1", "p1", "SP", "delivered", ts("2018-01-01"), 3, 23.0, 3.0, 2, 26.0, 3, 4.5, 2), ("o2", None, None, None, "created", None, 0, 0.0, 0.0, 0, 0.0, 0, None, None)]
    assert rows_of(orders.order_mart(make_tables(spark, **once))) == expected
    twice = {name: rows if name == "shop_orders" else rows * 2 for name, rows in once.items()}
    assert rows_of(orders.order_mart(make_tables(spark, **twice))) == expected


def test_words_of_both_written_forms_and_scripts(spark):
    said = lambda i, score, title, text: (f"r{i}", "o", score, title, text, ts("2018-01-01"), ts("2018-01-02"))
    composed, decomposed = "péssimo", "péssimo"
    t = make_tables(
        spark,
        order_reviews=[said(1, 1, "Ruim", f"RUIM, ruim!\r\nnão{composed}2vezes \U0001f600ok"), said(1, 1, "Ruim", f"RUIM, ruim!\r\nnão{composed}2vezes \U0001f600ok"),
                       said(2, 5, "ok", "ok"), said(3, 4, None, decomposed), said(4, 3, "ruim", None), said(5, None, "ruim", None), said(6, 2, "ru", "im"), said(7, 2, None, None)],
    )
    got = {r["word"]: tuple(r)[1:] for r in reviews.review_words(t).collect()}
    assert got == {"ruim": (1, 0, 100.0), f"não{composed}": (1, 0, 100.0), "vezes": (1, 0, 100.0), "ok": (1, 1, 50.0), decomposed: (0, 1, 0.0), "ru": (1, 0, 100.0), "im": (1, 0, 100.0)}


def test_an_order_of_several_sellers_counts_for_each(spark):
    sent = ("o1", "c1", "delivered", None, None, ts("2018-01-05", 13), None, None)
    t = make_tables(
        spark,
        shop_orders=[sent, order("o2", "c1")],
        order_items=[line("o1", 1, "a"), line("o1", 1, "a"), line("o1", 2, "a"), line("o1", 3, "b", "1.00", "s2", "2018-01-06"), line("o2", 1, "a"), line("o9", 1, "a", seller="s3")],
        order_reviews=[review("r1", "o1", 5), review("r1", "o1", 5), review("r2", "o1", 2), review("r3", "o2", None)],
    )
    assert rows_of(orders.seller_scorecard(t)) == [("s1", 2, 3, 30.0, 100.0, 3, 3.5), ("s2", 1, 1, 1.0, 0.0, 2, 3.5), ("s3", 1, 1, 10.0, None, 0, None)]


def test_every_difference_gets_its_reason(spark):
    t = make_tables(
        spark,
        shop_orders=[order(o, "c", "canceled") for o in ("even", "more", "less", "unpaid")],
        order_items=[line(o, 1, "a") for o in ("even", "more", "less", "less", "unpaid")],
        order_payments=[pay("even", 1, "11.00"), pay("even", 1, "11.00"), pay("more", 1, "11.01"), pay("less", 1, "5.00"), pay("less", 2, "5.00"), pay("gone", 1, "0.00")],
    )
    assert rows_of(orders.payment_reconciliation(t)) == [
        ("gone", None, None, 0.0, 0.0, "no_items"),
        ("less", "canceled", 11.0, 10.0, -1.0, "underpaid"),
        ("more", "canceled", 11.0, 11.01, 0.01, "overpaid"),
        ("unpaid", "canceled", 11.0, None, -11.0, "no_payment"),
    ]


def test_percentiles_of_groups(spark):
    values = [("a", i) for i in range(1, 11)] + [("b", 7), (None, 1), (None, 3), (None, 3)]
    found = group_percentiles(spark.createDataFrame(values, "k string, v int").repartition(3), ["k"], "v", {"half": 50, "most": 90, "all": 100})
    assert {r["k"]: tuple(r[c] for c in ("n", "half", "most", "all")) for r in found.collect()} == {"a": (10, 5, 9, 10), "b": (1, 7, 7, 7), None: (3, 3, 3, 3)}


def test_stages_of_a_delivery(spark):
    t = make_tables(
        spark,
        customers=[account("c1", "p1"), account("c1", "p1", city="other"), account("c1", "p1", state="RJ")],
        shop_orders=[("o1", "c1", "canceled", ts("2018-01-01", 10), ts("2018-01-01", 9), ts("2018-01-02", 9), ts("2018-01-03", 15), ts("2018-01-03", 0)),
                     ("o2", "c1", "delivered", ts("2018-01-01", 10), None, ts("2018-01-02", 9), ts("2018-01-02", 10), ts("2018-01-03", 0))],
    )
    stages = [("On Time / Early", "approval", 1, -1.0, -1.0), ("On Time / Early", "hand-over", 1, 24.0, 24.0), ("On Time / Early", "transport", 2, 1.0, 30.0)]
    assert rows_of(deliveries.delivery_stages(t)) == [(state, *stage) for state in ("RJ", "SP") for stage in stages]


def test_buyers_are_watched_until_they_return(spark):
    first = lambda o, c, day: order(o, c, bought=ts(day), delivered=ts("2018-02-01"), estimated=ts("2018-02-02"))
    t = make_tables(
        spark,
        customers=[account(f"c{i}", f"p{i}") for i in range(5)] + [account("c0", "p0")],
        shop_orders=[first("o0", "c0", "2018-10-07"), order("o0b", "c0", bought=ts("2018-10-07", 13)), order("o0c", "c0", bought=ts("2018-10-09")),
                     first("o1", "c1", "2018-10-07"), order("o1b", "c1", bought=ts("2018-10-12")), first("o2", "c2", "2018-10-12"), first("o3", "c3", "2018-10-13"),
                     order("o4", "c4", bought=ts("2018-10-01")), order("o4b", "c4", bought=ts("2018-10-02")), order("o3b", "c3", bought=ts("2018-10-18"))],
    )
    got = [tuple(r) for r in retention.repeat_purchase_curves(t).orderBy("day").collect()]
    # p3 is watched for four days only; p4's first order was never delivered.
    assert [r[:4] for r in got] == [("On Time / Early", 0, 1, 4), ("On Time / Early", 5, 1, 2)]
    assert [r[4] for r in got] == pytest.approx([1 / 4, 1 - 3 / 4 * 1 / 2])


def test_movements_add_up_to_the_change_in_revenue(spark):
    spent = {("a", "2018-01"): "5.00", ("a", "2018-02"): "7.00", ("a", "2018-03"): "7.00", (None, "2018-01"): "1.00", ("b", "2018-03"): "2.00", ("a", "2018-05"): "6.00", ("b", "2018-05"): "2.50"}
    t = make_tables(
        spark,
        customers=[account("a", "a"), account("b", "b"), account("none", None)],
        shop_orders=[order(f"{p}{m}", p or "none", bought=ts(f"{m}-11")) for p, m in spent],
        order_payments=[pay(f"{p}{m}", 1, value) for (p, m), value in spent.items()],
    )
    assert rows_of(spend.revenue_movements(t)) == [
        ("2018-01", "new", 2, 6.0), ("2018-02", "away", 1, -1.0), ("2018-02", "more", 1, 2.0), ("2018-03", "new", 1, 2.0), ("2018-03", "same", 1, 0.0),
        ("2018-04", "away", 2, -9.0), ("2018-05", "returned", 2, 8.5),
    ]


# ---------------------------------------------------------------- learnt from the past


def _until(t, day: str):
    """The tables as they would be without any order bought after ``day``."""
    kept = t.shop_orders.where(F.to_date("order_purchase_timestamp") <= F.lit(day).cast("date"))
    ids, accounts = kept.select("order_id"), kept.select("customer_id")
    return t.replace(shop_orders=kept, customers=t.customers.join(accounts, "customer_id", "left_semi").select(*SCHEMAS["customers"].fieldNames()),
                     **{n: t.table(n).join(ids, "order_id", "left_semi").select(*SCHEMAS[n].fieldNames()) for n in ("order_items", "order_payments", "order_reviews")})


def test_later_orders_change_no_score(small_tables):
    scores = lambda t: {r["customer_unique_id"]: r["score"] for r in prediction.repeat_purchase_scores(t).collect()}
    full, cut = scores(small_tables), scores(_until(small_tables, prediction.CUT))
    assert full.keys() == cut.keys() and full
    assert all(full[p] == pytest.approx(cut[p], abs=1e-6) for p in full)


def test_scores_tell_loyal_people_from_others(spark):
    rng = random.Random(3)
    people = {f"p{i}": i % 4 == 0 for i in range(1200)}
    days = ["2017-03-01", "2017-08-01", "2018-01-01", "2018-06-01"]
    bought = [(p, d) for p, loyal in people.items() for n, d in enumerate(days) if n == 1 or rng.random() < (0.8 if loyal else 0.05)]
    t = make_tables(spark, customers=[account(p, p) for p in people], shop_orders=[order(f"{p}{d}", p, bought=ts(d)) for p, d in bought])
    rows = prediction.repeat_purchase_scores(t).toPandas()
    hit = rows.bought_again.astype(float)
    assert len(rows) == 1200 and rows.score.between(0, 1).all()
    assert ((rows.score - hit) ** 2).mean() < 0.8 * hit.mean() * (1 - hit.mean())


def test_scores_without_anything_to_learn_from(spark):
    t = make_tables(spark, customers=[account("c1", "p1")], shop_orders=[order("o1", "c1", bought=ts("2018-04-17")), order("o2", "c1", bought=ts("2018-04-18"))])
    assert rows_of(prediction.repeat_purchase_scores(t)) == [("p1", 0.5, True)]


def test_control_groups_have_their_exact_share(odd_tables):
    rows = campaigns.campaign_groups(odd_tables).collect()
    cells = Counter(r["rfm_cell"] for r in rows)
    controls = Counter(r["rfm_cell"] for r in rows if r["campaign_group"] == "control")
    assert all(controls[cell] == (10 * n + 50) // 100 for cell, n in cells.items()) and sum(controls.values()) > 10
    again = campaigns.campaign_groups(odd_tables.replace(customers=odd_tables.customers.repartition(7)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    assert sorted(map(tuple, campaigns.campaign_groups(odd_tables, seed="other").collect())) != sorted(map(tuple, rows))


def test_promises_follow_past_deliveries_to_the_state(spark):
    states = {"far": ("AM", 30), "near": ("SP", 5)}
    past = [order(f"{c}{i}", c, bought=ts("2017-05-01"), delivered=ts(f"2017-05-{1 + (days if i % 20 else 3):02}")) for c, (_, days) in states.items() for i in range(100)]
    new = [order("n1", "far", bought=ts("2018-05-01"), delivered=ts("2018-05-04")), order("n2", "near", bought=ts("2018-05-01")), order("n3", "lost", bought=ts("2018-05-01"))]
    slow = [order(f"late{i}", "near", bought=ts("2018-04-10"), delivered=ts("2018-06-10")) for i in range(300)]  # not known by the cut
    t = make_tables(spark, customers=[account(c, c, state=s) for c, (s, _) in states.items()], shop_orders=past + new + slow)
    assert rows_of(deliveries.delivery_promises(t, least_deliveries=50)) == [("n1", 30, 3), ("n2", 5, None), ("n3", 30, None)]
    assert rows_of(deliveries.delivery_promises(t.replace(shop_orders=t.shop_orders.where("order_id = 'n1'")))) == [("n1", 30, 3)]


def test_offers_are_products_that_the_person_lacks(spark):
    # Buyers of a1 also buy a2; most others buy the best-seller.
    bought = {f"p{i}": ["a1", "a2", "best"][: 2 + i % 2] for i in range(30)} | {f"q{i}": ["best", f"b{i % 3}"] for i in range(60)} | {"x": ["a1"], "y": ["best", "b0", "b1", "b2", "a1", "a2"]}
    category = lambda p: "" if p == "best" else p[0]
    t = make_tables(
        spark,
        customers=[account(p, p) for p in bought],
        shop_orders=[order(f"{p}-{c}", p, bought=ts("2018-01-01")) for p, cs in bought.items() for c in cs] + [order("new", "x", bought=ts("2018-05-01"))],
        order_items=[line(f"{p}-{c}", 1, c) for p, cs in bought.items() for c in cs] + [line("new", 1, "a2")],
        products=[(c, category(c) or None, *PLAIN) for c in ("a1", "a2", "b0", "b1", "b2", "best", "unsold")],
    )
    rows = recommendations.product_recommendations(t, k=3, weight=5).collect()
    offers: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        offers.setdefault(r["customer_unique_id"], []).append((r["rank"], r["product_id"], r["bought_later"]))
    assert offers["x"][:2] == [(1, "a2", True), (2, "best", False)]
    assert all(not {p for _, p, _ in found} & set(bought[person]) for person, found in offers.items())
    assert "y" not in offers and all([n for n, _, _ in found] == [1, 2, 3][: len(found)] for found in offers.values())
