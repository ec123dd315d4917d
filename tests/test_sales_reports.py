"""Cohorts, shared buyers, forecasts and the star with integer keys, on small made-up logs with odd rows."""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from helpers import message, sale, write_log

from starloom.operators.keyed import load_keyed_star
from starloom.plans import insights, star
from starloom.session import new_work_dir

DAY = 86400


def bought(customer, product=None, date="3/5/2026", quantity=1, price=None):
    return sale(sale_customer_id=customer, sale_product_id=product, sale_date=date, sale_quantity=quantity, sale_total_price=price)


def test_cohorts_keep_months_without_a_purchase(spark, tmp_tables):
    sales = [bought(5, date="11/30/2025", price=2.5), bought(5, date="1/1/2026"), bought(6, date="1/31/2026", price=4),
             bought(6, date="1/2/2026", price=1), bought(1, date="2/1/2027"), bought(None), bought(7, date="13/1/2026"),
             bought(8, quantity=0), bought(8, quantity=-2), bought(8, quantity=None)]
    rows = [message(i, s) for i, s in enumerate(sales)] + [message(90, b"no json"), message(91, None)]
    write_log(spark, tmp_tables, rows + rows[:3])
    found = sorted(tuple(r) for r in insights.customer_cohorts(spark, tmp_tables).collect())
    november, january = dt.date(2025, 11, 1), dt.date(2026, 1, 1)
    assert found == [(november, 0, 1, 1, Decimal("2.50")), (november, 1, 1, 0, Decimal(0)), (november, 2, 1, 1, Decimal(0)),
                     (january, 0, 1, 1, Decimal("5.00"))]


def test_shared_buyers_equal_a_comparison_of_all_products(spark, tmp_tables):
    rng = random.Random(3)
    sales = [bought(rng.choice([None, 1, 2, 2, 2, *range(3, 20)]), rng.choice([None, *range(30)]), quantity=rng.choice([None, 0, 1, 2])) for _ in range(500)]
    write_log(spark, tmp_tables, [message(i, s) for i, s in enumerate(sales)])
    buyers = defaultdict(set)
    for s in sales:
        if s["sale_customer_id"] not in (None, 1) and s["sale_product_id"] is not None and (s["sale_quantity"] or 0) > 0:
            buyers[s["sale_product_id"]].add(s["sale_customer_id"])
    want = []
    for p, mine in buyers.items():
        others = sorted((-len(mine & b) / len(mine | b), -len(mine & b), q) for q, b in buyers.items() if q != p and mine & b)
        want += [(p, i + 1, q, -n, -share) for i, (share, n, q) in enumerate(others[:10])]
    assert sorted(tuple(r) for r in insights.bought_together(spark, tmp_tables).collect()) == sorted(want)


def test_recent_units_end_with_the_log(spark, tmp_tables):
    rows = [message(0, bought(2, 7, quantity=5), seconds=0), message(1, bought(2, 7, quantity=3), seconds=1),
            message(2, bought(2, 8, quantity=-4), seconds=9), message(3, bought(2, None, quantity=4), seconds=9),
            message(4, b"no json", seconds=28 * DAY)]  # the last message counts, though it is no sale
    write_log(spark, tmp_tables, [*rows, rows[1]])
    found = {r.product_id: r for r in insights.demand_forecast(spark, tmp_tables).collect()}
    assert {p: r.recent_units for p, r in found.items()} == {7: 3, 8: 0}
    assert found[8].forecast_units == 0 and 3 <= found[7].forecast_units <= 8


def test_forecast_misses_the_next_weeks_by_less_than_repetition(spark, tmp_tables):
    """Forecasts from all but the last 28 days, held against those days."""
    rng, sales = random.Random(5), []
    for i in range(3000):
        sales.append((i, rng.randrange(140 * DAY), min(int(rng.expovariate(0.05)), 80), rng.randint(1, 9)))
    cut = max(s[1] for s in sales) - 28 * DAY
    write_log(spark, tmp_tables, [message(i, bought(2, p, quantity=q), seconds=t) for i, t, p, q in sales if t <= cut])
    true = defaultdict(int)
    for _, t, p, q in sales:
        true[p] += q * (t > cut)
    found = {r.product_id: r for r in insights.demand_forecast(spark, tmp_tables).collect()}
    missed = lambda column: sum(abs(n - (found[p][column] if p in found else 0)) for p, n in true.items())
    assert missed("forecast_units") < missed("recent_units")


def test_later_messages_change_no_key(spark, tmp_path):
    rng = random.Random(7)
    names = [None, "A", "a", "A ", "", "B", "x" * 201]
    rows = [message(i // 3, sale(sale_customer_id=rng.choice([None, *range(9)]), sale_product_id=rng.randint(1, 5), store_name=rng.choice(names),
                                 supplier_name=rng.choice(names), customer_pet_type=rng.choice(["cat", "c" * 51])), partition=i % 3, seconds=i // 5)
            for i in range(150)]
    stars = []
    for name, part in (("early", rows[:60]), ("all", rows + rows[::7])):
        folder = write_log(spark, f"{tmp_path}/{name}", part)
        stars.append(load_keyed_star(star.sale_events(spark, folder), new_work_dir(spark, "keyed-test")))
    early, late = stars
    for dim, key in (("dim_customer", "customer_id"), ("dim_store", "store_name"), ("dim_supplier", "supplier_name")):
        number = f"{dim.removeprefix('dim_')}_key"
        before, after = ({r[key]: r[number] for r in t[dim].collect()} for t in (early, late))
        assert sorted(after.values()) == list(range(1, len(after) + 1))
        assert before.items() <= after.items() and before
    facts = late["fact_sales"].collect()
    assert len(facts) == len({(r.partition, r.offset) for r in facts}) == len(rows)
    stores = {r.store_key: r.store_name for r in late["dim_store"].collect()}
    sold = {(m[1], m[0]): m for m in rows}
    for r in facts:
        named = json.loads(sold[r.partition, r.offset][6])["store_name"]
        assert stores.get(r.store_key) == (None if named and len(named) > 200 else named)


@pytest.mark.parametrize("query", [insights.customer_cohorts, insights.bought_together, insights.demand_forecast])
def test_an_empty_log_gives_no_rows(spark, tmp_tables, query):
    write_log(spark, tmp_tables, [])
    assert query(spark, tmp_tables).collect() == []
