"""The star tables: latest row per key, constraints, facts, and their checks."""

import brute
from helpers import message, sale, write_log
from pyspark.sql import functions as F

from starloom.model import DIMENSIONS
from starloom.plans import messages, star


def _by_key(df):
    return {r[0]: r for r in df.collect()}


def test_latest_event_replaces_whole_row(spark, tmp_tables):
    # Made-up sales for the whole-row and arrival-order rules.
    rows = [
        message(0, sale(sale_customer_id=1, customer_email="a", customer_age=30, sale_date="1/1/2026")),
        message(1, sale(sale_customer_id=1, customer_email="b", customer_age=None, sale_date="1/1/2020")),
        message(2, sale(sale_customer_id=2, customer_email="x")),
        message(3, sale(sale_customer_id=2, customer_email=None)),
        message(4, sale(sale_customer_id=3, customer_email="keep")),
        message(5, sale(sale_customer_id=3, customer_postal_code="1" * 21, customer_email="rejected")),
        message(6, sale(sale_customer_id=None, customer_email="no key")),
        message(7, sale(store_name="Acme"), partition=1, seconds=1),
        message(8, sale(store_name="acme"), partition=1, seconds=1),
        message(9, sale(store_name="Acme ", store_city="later"), partition=0, seconds=50),
    ]
    write_log(spark, tmp_tables, rows)
    cust = _by_key(star.dim_customer(spark, tmp_tables))
    assert set(cust) == {1, 2, 3}
    assert cust[1].customer_email == "b" and cust[1].customer_age is None
    assert cust[2].customer_email is None
    assert cust[3].customer_email == "keep"
    stores = _by_key(star.dim_store(spark, tmp_tables))
    assert set(stores) == {"Acme", "acme", "Acme "}
    facts = star.fact_sales(spark, tmp_tables).collect()
    assert len(facts) == len(rows)
    rejects = {(r.table_name, r.offset, r.column_name, r.reason) for r in star.constraint_rejects(spark, tmp_tables).collect()}
    assert ("dim_customer", 5, "customer_postal_code", "too long") in rejects
    assert ("dim_customer", 6, "customer_id", "null key") in rejects


def test_arrival_order_uses_time_then_partition_then_offset(spark, tmp_tables):
    rows = [
        message(100, sale(sale_seller_id=7, seller_email="early"), partition=1, seconds=10),
        message(1, sale(sale_seller_id=7, seller_email="late"), partition=0, seconds=20),
        message(2, sale(sale_seller_id=8, seller_email="p0"), partition=0, seconds=30),
        message(3, sale(sale_seller_id=8, seller_email="p1"), partition=1, seconds=30),
    ]
    write_log(spark, tmp_tables, rows)
    sellers = _by_key(star.dim_seller(spark, tmp_tables))
    assert sellers[7].seller_email == "late" and sellers[8].seller_email == "p1"
    src = {(r.table_name, r.key_value): (r.partition, r.offset) for r in star.latest_by_key(spark, tmp_tables).collect()}
    assert src[("dim_seller", "7")] == (0, 1) and src[("dim_seller", "8")] == (1, 3)


def test_identical_payloads_are_two_facts_copies_are_one(spark, tmp_tables):
    s = sale(sale_customer_id=4, sale_total_price=10.5, sale_date="05/04/2021")
    copy = message(1, s)
    write_log(spark, tmp_tables, [copy, copy, message(2, s)])
    facts = star.fact_sales(spark, tmp_tables).collect()
    assert len(facts) == 2
    assert {str(f.sale_date) for f in facts} == {"2021-05-04"}
    dup = {(r.first_partition, r.first_offset, r.messages) for r in
           messages.duplicate_payloads(spark, tmp_tables).collect()}
    assert dup == {(0, 1, 2)}


def test_dimensions_match_plain_python(spark, sf001):
    import pyarrow.parquet as pq
    msgs = brute.load(pq.read_table(f"{sf001}/sales_topic.parquet").to_pylist())
    for dim in DIMENSIONS:
        want = brute.dimension(dim, msgs)
        got = {r[0]: tuple(r) for r in getattr(star, dim.name)(spark, sf001).collect()}
        assert got == want, dim.name


def test_reports_hold_their_invariants(spark, sf001):
    rec = star.fact_event_reconcile(spark, sf001).collect()
    assert all(r.messages == r.malformed + r.facts and r.copies >= r.messages for r in rec)
    assert sum(r.facts for r in rec) == star.fact_sales(spark, sf001).count()
    cov = star.dimension_key_coverage(spark, sf001).collect()
    assert len(cov) == 5 and all(r.dimension_rows == r.event_keys - r.rejected_only_keys for r in cov)
    exact = {r.table_name: r.dimension_rows for r in cov}
    for r in star.approx_dimension_cardinality(spark, sf001).collect():
        assert abs(r.approx_rows - exact[r.table_name]) <= 0.05 * exact[r.table_name]
    orphans = star.orphan_fact_keys(spark, sf001).collect()
    cust = {r.customer_id for r in star.dim_customer(spark, sf001).collect()}
    assert all(r.key_value not in cust for r in orphans if r.key_column == "customer_id")
    summary = {(r.table_name, r.reason): r.rejected for r in star.reject_summary(spark, sf001).collect()}
    malformed = sum(r.malformed for r in rec)
    assert sum(v for (t, reason), v in summary.items() if t == "fact_sales") == malformed


def test_fact_totals_are_preserved_and_every_fact_id_is_accounted_for(spark, sf001):
    facts = star.fact_sales(spark, sf001)
    total = facts.agg(F.sum("total_price")).first()[0]
    assert total == sum(r.total_price for r in star.fact_event_reconcile(spark, sf001).collect() if r.total_price)
    orphans = {(r.key_column, r.key_value) for r in star.orphan_fact_keys(spark, sf001).collect()}
    dims = {"customer_id": star.dim_customer, "product_id": star.dim_product, "seller_id": star.dim_seller}
    for col, build in dims.items():
        keys = {r[0] for r in build(spark, sf001).collect()}
        ids = {r[0] for r in facts.select(col).where(F.col(col).isNotNull()).distinct().collect()}
        assert all(i in keys or (col, i) in orphans for i in ids), col
        assert not any((col, k) in orphans for k in keys), col
