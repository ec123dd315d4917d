"""DuckDB SQL for what the log and star queries return, over the input tables as views.

The SQL is built from the star description so that it states the same rules
as the Spark code in another engine: one common table expression decodes the
distinct messages of ``sales_topic``; each query selects from it.
"""

from __future__ import annotations

from starloom.model import DECIMAL_FIELDS, DIMENSIONS, FIELD_ORDER, INT_FIELDS, STAR_TABLES, Dimension


def _duck_type(field: str) -> str:
    if field in INT_FIELDS:
        return "INTEGER"
    if field in DECIMAL_FIELDS:
        return "DECIMAL({},{})".format(*DECIMAL_FIELDS[field])
    return "VARCHAR"


def _typed(f: str) -> str:
    path = f"'$.{f}'"
    if f in INT_FIELDS:
        return f"CASE WHEN k_{f} IN ('BIGINT', 'UBIGINT') THEN try_cast(t ->> {path} AS INTEGER) END"
    if f in DECIMAL_FIELDS:
        p, s = DECIMAL_FIELDS[f]
        return f"CASE WHEN k_{f} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(t ->> {path} AS DECIMAL({p},{s})) END"
    return f"CASE WHEN k_{f} = 'VARCHAR' THEN t ->> {path} END"


def _decoded_cte() -> str:
    kinds = ",\n    ".join(f"CASE WHEN jt = 'OBJECT' THEN json_type(t, '$.{f}') END AS k_{f}" for f in FIELD_ORDER)
    values = ",\n    ".join(f"{_typed(f)} AS v_{f}" for f in FIELD_ORDER)
    bad = " OR ".join(f"(k_{f} IS NOT NULL AND k_{f} <> 'NULL' AND v_{f} IS NULL)" for f in FIELD_ORDER)
    fields = ", ".join(f"v_{f} AS {f}" for f in FIELD_ORDER)
    return f"""
msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM sales_topic
),
texts AS (
  SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS t FROM msgs
),
shapes AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN json_type(t) END AS jt FROM texts
),
kinds AS (
  SELECT *,
    {kinds}
  FROM shapes
),
valued AS (
  SELECT *,
    {values}
  FROM kinds
),
decoded AS MATERIALIZED (
  SELECT topic, "partition", "offset", "timestamp", value,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
         WHEN jt IS NULL OR jt <> 'OBJECT' THEN 'not an object'
         WHEN {bad} THEN 'bad field' END AS reason,
    {fields}
  FROM valued
),
events AS (SELECT * FROM decoded WHERE reason IS NULL)"""


DECODED = _decoded_cte()

_SALE_DATE = ("CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
              "THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END")

_FIELDS = ", ".join(FIELD_ORDER)


def _accepted(dim: Dimension) -> str:
    conds = [f"{dim.key.source} IS NOT NULL"]
    conds += [f"coalesce(length(rtrim({c.source}, ' ')) <= {c.width}, true)" for c in dim.columns if c.width]
    return " AND ".join(conds)


def _dimension_sql(dim: Dimension, with_position: bool = False) -> str:
    cols = ", ".join(f"{c.source} AS {c.name}" for c in dim.columns)
    pos = ', "timestamp" AS applied_ts, "partition" AS applied_partition, "offset" AS applied_offset' if with_position else ""
    return f"""
SELECT {cols}{pos} FROM (
  SELECT *, row_number() OVER (PARTITION BY {dim.key.source}
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM events WHERE {_accepted(dim)}
) WHERE rn = 1"""


def _with(body: str) -> str:
    return f"WITH {DECODED}{body if body.startswith(',') else chr(10) + body}"


JSON_DECODE_MESSAGES = _with(f'SELECT "partition", "offset", "timestamp", {_FIELDS} FROM events')

QUARANTINE_BAD_MESSAGES = _with('SELECT "partition", "offset", "timestamp", value, reason FROM decoded WHERE reason IS NOT NULL')

PARSE_SALE_DATE = _with(f'SELECT "partition", "offset", sale_date AS sale_date_text, {_SALE_DATE} AS sale_date FROM events')

FACT_SALES = _with(f"""SELECT {_SALE_DATE} AS sale_date, sale_customer_id AS customer_id, sale_product_id AS product_id,
  sale_seller_id AS seller_id, sale_quantity AS quantity, sale_total_price AS total_price FROM events""")

DIMENSION_SQL = {dim.name: _with(_dimension_sql(dim)) for dim in DIMENSIONS}


def _latest_by_key() -> str:
    parts = []
    for dim in DIMENSIONS:
        parts.append(f"""SELECT '{dim.name}' AS table_name, CAST({dim.key.source} AS VARCHAR) AS key_value,
  "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY {dim.key.source}
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM events WHERE {_accepted(dim)}) WHERE rn = 1""")
    return _with("\nUNION ALL\n".join(parts))


LATEST_BY_KEY = _latest_by_key()


def _violations() -> str:
    parts = []
    for dim in DIMENSIONS:
        parts.append(f"""SELECT '{dim.name}' AS table_name, "partition", "offset", '{dim.key.name}' AS column_name,
  'null key' AS reason FROM events WHERE {dim.key.source} IS NULL""")
        for c in dim.columns:
            if c.width:
                parts.append(f"""SELECT '{dim.name}', "partition", "offset", '{c.name}', 'too long'
  FROM events WHERE length(rtrim({c.source}, ' ')) > {c.width}""")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_REJECTS = _with(_violations())

_BAD_PER_TABLE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, reason FROM decoded WHERE reason IS NOT NULL" for t in STAR_TABLES)

REJECT_SUMMARY = _with(f"""SELECT table_name, reason, count(*) AS rejected FROM (
{_BAD_PER_TABLE}
UNION ALL
SELECT table_name, CASE WHEN bool_or(reason = 'null key') THEN 'null key' ELSE 'too long' END AS reason
FROM ({_violations()}) GROUP BY table_name, "partition", "offset"
) GROUP BY table_name, reason""")

FACT_EVENT_RECONCILE = _with("""SELECT c."partition", c.copies, d.messages, d.malformed, d.facts, d.total_price FROM
  (SELECT "partition", count(*) AS copies FROM sales_topic GROUP BY "partition") c
  JOIN (SELECT "partition", count(*) AS messages, count(*) FILTER (WHERE reason IS NOT NULL) AS malformed,
               count(*) FILTER (WHERE reason IS NULL) AS facts,
               CAST(sum(sale_total_price) FILTER (WHERE reason IS NULL) AS DECIMAL(22,2)) AS total_price
        FROM decoded GROUP BY "partition") d ON c."partition" = d."partition\"""")

REDELIVERED_MESSAGES = """SELECT "partition", "offset", count(*) AS copies FROM sales_topic
GROUP BY topic, "partition", "offset" HAVING count(*) > 1"""

MESSAGE_ARRIVAL_ORDER = """SELECT "partition", "offset", "timestamp",
  row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS arrival_rank
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM sales_topic)"""

DUPLICATE_PAYLOADS = _with("""SELECT first_partition, first_offset, messages FROM (
  SELECT arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
         arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
         count(*) AS messages
  FROM events GROUP BY value HAVING count(*) > 1)""")


def _orphans() -> str:
    parts = []
    for dim, col in ((DIMENSIONS[0], "customer_id"), (DIMENSIONS[2], "product_id"), (DIMENSIONS[1], "seller_id")):
        parts.append(f"""SELECT '{col}' AS key_column, {dim.key.source} AS key_value, count(*) AS fact_rows
  FROM events WHERE {dim.key.source} IS NOT NULL GROUP BY {dim.key.source}
  HAVING NOT bool_or({_accepted(dim)})""")
    return _with("\nUNION ALL\n".join(parts))


ORPHAN_FACT_KEYS = _orphans()


def _coverage() -> str:
    parts = []
    for dim in DIMENSIONS:
        parts.append(f"""SELECT '{dim.name}' AS table_name, count(*) AS event_keys,
  count(*) FILTER (WHERE NOT kept) AS rejected_only_keys, count(*) FILTER (WHERE kept) AS dimension_rows
  FROM (SELECT {dim.key.source} AS k, bool_or({_accepted(dim)}) AS kept FROM events
        WHERE {dim.key.source} IS NOT NULL GROUP BY 1)""")
    return _with("\nUNION ALL\n".join(parts))


DIMENSION_KEY_COVERAGE = _coverage()


def _load_report() -> str:
    parts = ["SELECT 'fact_sales' AS table_name, count(*) AS row_count FROM events"]
    for name in STAR_TABLES[1:]:
        dim = next(d for d in DIMENSIONS if d.name == name)
        parts.append(f"SELECT '{name}', count(DISTINCT {dim.key.source}) FROM events WHERE {_accepted(dim)}")
    return _with("\nUNION ALL\n".join(parts))


LOAD_REPORT = _load_report()


def _snapshot_merge(dim: Dimension, table: str) -> str:
    cols = ", ".join(c.name for c in dim.columns)
    from_events = ", ".join(f"{c.source} AS {c.name}" for c in dim.columns)
    return _with(f"""SELECT {cols}, applied_ts, applied_partition, applied_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY {dim.key.name}
      ORDER BY applied_ts DESC, applied_partition DESC, applied_offset DESC, priority DESC) AS rn
  FROM (
    SELECT {", ".join(f"CAST({c.name} AS {_duck_type(c.source)}) AS {c.name}" for c in dim.columns)},
           applied_ts, applied_partition, applied_offset, 1 AS priority FROM {table}
    UNION ALL
    SELECT {from_events}, "timestamp", "partition", "offset", 0 FROM events WHERE {_accepted(dim)}
  )
) WHERE rn = 1""")


UPSERT_CUSTOMER_SNAPSHOT = _snapshot_merge(DIMENSIONS[0], "customer_snapshot")
UPSERT_STORE_SNAPSHOT = _snapshot_merge(DIMENSIONS[3], "store_snapshot")


def _incremental_report() -> str:
    cust, store = DIMENSIONS[0], DIMENSIONS[3]
    parts = ["SELECT 'fact_sales' AS table_name, count(*) AS row_count FROM events"]
    for name in STAR_TABLES[1:]:
        dim = next(d for d in DIMENSIONS if d.name == name)
        if dim is cust:
            parts.append(f"""SELECT 'dim_customer', count(*) FROM (SELECT CAST(customer_id AS INTEGER) FROM customer_snapshot
  UNION SELECT sale_customer_id FROM events WHERE {_accepted(cust)})""")
        elif dim is store:
            parts.append(f"""SELECT 'dim_store', count(*) FROM (SELECT store_name FROM store_snapshot
  UNION SELECT store_name FROM events WHERE {_accepted(store)})""")
        else:
            parts.append(f"SELECT '{name}', count(DISTINCT {dim.key.source}) FROM events WHERE {_accepted(dim)}")
    return _with("\nUNION ALL\n".join(parts))


INCREMENTAL_STAR_MERGE = _incremental_report()

DAILY_SALES_SUMMARY = _with(f"""SELECT {_SALE_DATE} AS sale_date, count(*) AS facts,
  CAST(coalesce(sum(CASE WHEN sale_quantity > 0 THEN sale_quantity ELSE 0 END), 0) AS BIGINT) AS units_sold,
  CAST(coalesce(sum(CASE WHEN sale_quantity < 0 THEN -sale_quantity ELSE 0 END), 0) AS BIGINT) AS units_returned,
  CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS revenue
FROM events GROUP BY 1""")

LATE_SALE_REPORT = _with(f"""SELECT CAST(date_trunc('month', s) AS DATE) AS sale_month, count(*) AS facts,
  count(*) FILTER (WHERE datediff('day', s, a) > 30) AS late_facts,
  CAST(max(datediff('day', s, a)) AS INTEGER) AS max_lag_days,
  CAST(sum(sale_total_price) FILTER (WHERE datediff('day', s, a) > 30) AS DECIMAL(22,2)) AS late_revenue
FROM (SELECT {_SALE_DATE} AS s, CAST(timezone('UTC', "timestamp") AS DATE) AS a, sale_total_price FROM events)
GROUP BY 1""")

_FACTS = f"""facts AS (SELECT {_SALE_DATE} AS sale_date, sale_customer_id AS customer_id, sale_product_id AS product_id,
  sale_quantity AS quantity, sale_total_price AS total_price FROM events)"""

CUSTOMER_HISTORY = _with(f"""SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, {", ".join(c.name for c in DIMENSIONS[0].attributes)},
  ts AS valid_from, lead(ts) OVER w AS valid_to
FROM (
  SELECT *, lag(attributes) OVER (PARTITION BY customer_id ORDER BY ts, p, o) AS before FROM (
    SELECT {", ".join(f"{c.source} AS {c.name}" for c in DIMENSIONS[0].columns)}, "timestamp" AS ts, "partition" AS p, "offset" AS o,
      row({", ".join(c.source for c in DIMENSIONS[0].attributes)}) AS attributes
    FROM events WHERE {_accepted(DIMENSIONS[0])})
) WHERE before IS NULL OR attributes IS DISTINCT FROM before
WINDOW w AS (PARTITION BY customer_id ORDER BY ts, p, o)""")

CUSTOMER_VALUE_SCORES = _with(f""", {_FACTS}, bought AS (
  SELECT customer_id, max(sale_date) FILTER (WHERE quantity > 0) AS last_purchase,
    count(*) FILTER (WHERE quantity > 0 AND sale_date IS NOT NULL) AS purchases,
    CAST(coalesce(sum(total_price), 0) AS DECIMAL(22,2)) AS revenue
  FROM facts WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING purchases > 0)
SELECT b.customer_id, customer_email, last_purchase, purchases, revenue,
  CAST(ceil(5 * cume_dist() OVER (ORDER BY last_purchase) - 1e-9) AS INTEGER) AS recency_score,
  CAST(ceil(5 * cume_dist() OVER (ORDER BY purchases) - 1e-9) AS INTEGER) AS frequency_score,
  CAST(ceil(5 * cume_dist() OVER (ORDER BY revenue) - 1e-9) AS INTEGER) AS revenue_score
FROM bought b LEFT JOIN ({_dimension_sql(DIMENSIONS[0])}) d ON b.customer_id = d.customer_id""".lstrip())

PRODUCT_PERFORMANCE = _with(f""", {_FACTS}, sold AS (
  SELECT product_id, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue,
    count(DISTINCT customer_id) AS buyers FROM facts GROUP BY product_id)
SELECT s.product_id, product_name, product_category, sales, quantity, revenue, buyers,
  rank() OVER (PARTITION BY product_category ORDER BY revenue DESC NULLS LAST) AS category_rank
FROM sold s LEFT JOIN ({_dimension_sql(DIMENSIONS[2])}) d ON s.product_id = d.product_id""")

STORE_SALES_ROLLUP = _with(f"""SELECT CASE grouping(d.store_country, d.store_state, d.store_city, d.store_name)
    WHEN 15 THEN 'total' WHEN 7 THEN 'country' WHEN 3 THEN 'state' WHEN 1 THEN 'city' ELSE 'store' END AS level,
  d.store_country, d.store_state, d.store_city, d.store_name, count(*) AS sales,
  CAST(sum(sale_quantity) AS BIGINT) AS quantity, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS revenue
FROM events e LEFT JOIN ({_dimension_sql(DIMENSIONS[3])}) d ON e.store_name = d.store_name
GROUP BY ROLLUP (d.store_country, d.store_state, d.store_city, d.store_name)""")

_PURCHASES = f"""{_FACTS}, purchases AS (SELECT * FROM facts WHERE customer_id <> 1 AND quantity > 0)"""

CUSTOMER_COHORTS = _with(f""", {_PURCHASES}, dated AS (
  SELECT *, date_trunc('month', sale_date) AS m, min(date_trunc('month', sale_date)) OVER (PARTITION BY customer_id) AS won
  FROM purchases WHERE sale_date IS NOT NULL),
months AS (
  SELECT won, customers, unnest(range(datediff('month', won, latest) + 1)) AS month_no
  FROM (SELECT won, count(DISTINCT customer_id) AS customers FROM dated GROUP BY won), (SELECT max(m) AS latest FROM dated))
SELECT CAST(months.won AS DATE) AS cohort_month, CAST(month_no AS INTEGER) AS month_no, any_value(customers) AS customers,
  count(DISTINCT customer_id) AS active, CAST(coalesce(sum(total_price), 0) AS DECIMAL(22,2)) AS revenue
FROM months LEFT JOIN dated ON dated.won = months.won AND datediff('month', dated.won, m) = month_no
GROUP BY months.won, month_no""")

BOUGHT_TOGETHER = _with(f""", {_PURCHASES}, bought AS (SELECT DISTINCT customer_id, product_id FROM purchases WHERE product_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
shared AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT s.product_id, CAST(row_number() OVER (PARTITION BY s.product_id ORDER BY similarity DESC, shared_buyers DESC, other_product_id) AS INTEGER) AS rank,
  other_product_id, shared_buyers, similarity
FROM (SELECT s.*, shared_buyers / (x.n + y.n - shared_buyers) AS similarity
      FROM shared s JOIN buyers x ON x.product_id = s.product_id JOIN buyers y ON y.product_id = other_product_id) s
QUALIFY rank <= 10""")


def _keyed_star_load() -> str:
    ctes = joins = ""
    for dim in DIMENSIONS:
        name, source = dim.name.removeprefix("dim_"), dim.key.source
        ctes += f""", {name}_keys AS (
  SELECT id, row_number() OVER (ORDER BY arrival) AS {name}_key
  FROM (SELECT {source} AS id, min(("timestamp", "partition", "offset")) AS arrival FROM events WHERE {_accepted(dim)} GROUP BY 1))"""
        joins += f"\nLEFT JOIN {name}_keys ON {name}_keys.id = events.{source}"
    return _with(f"""{ctes}
SELECT "partition", "offset", {_SALE_DATE} AS sale_date, customer_key, product_key, seller_key, store_key, supplier_key,
  sale_quantity AS quantity, sale_total_price AS total_price FROM events{joins}""")


KEYED_STAR_LOAD = _keyed_star_load()

_PERSONAL = [c.source for c in DIMENSIONS[0].attributes]

ERASE_INACTIVE_CUSTOMERS = _with(f""", log_end AS (SELECT max("timestamp") - INTERVAL 60 DAY AS deadline FROM sales_topic),
active AS (SELECT DISTINCT sale_customer_id FROM events, log_end WHERE "timestamp" >= deadline AND sale_customer_id <> 1),
judged AS (
  SELECT decoded.*, "timestamp" < deadline AND (reason IS NOT NULL OR active.sale_customer_id IS NULL) AS expired
  FROM decoded CROSS JOIN log_end LEFT JOIN active ON active.sale_customer_id = decoded.sale_customer_id)
SELECT "partition", "offset", "timestamp", expired, CASE WHEN reason IS NULL THEN sale_customer_id END AS sale_customer_id,
  {", ".join(f"CASE WHEN reason IS NULL AND NOT expired THEN {f} END AS {f}" for f in _PERSONAL)}
FROM judged""")

CSV_FILE_SELECTION = r"""SELECT path, file_name, rank, CAST(row_number() OVER (ORDER BY rank, lower(file_name), file_name) AS INTEGER) AS file_order
FROM (
  SELECT path, file_name,
    CAST(CASE WHEN lower(file_name) = 'mock_data.csv' THEN 0
              WHEN regexp_matches(file_name, '\(([0-9]+)\)') THEN CAST(regexp_extract(file_name, '\(([0-9]+)\)', 1) AS INTEGER)
              ELSE 999 END AS INTEGER) AS rank
  FROM (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM landing_files
        WHERE starts_with(path, 'file:/data/drop/') AND strpos(substr(path, 17), '/') = 0)
  WHERE lower(file_name) LIKE '%.csv' AND contains(lower(file_name), 'mock_data')
)"""


def all_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for the queries whose result SQL can state."""
    out = {
        "json_decode_messages": JSON_DECODE_MESSAGES,
        "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES,
        "parse_sale_date": PARSE_SALE_DATE,
        "fact_sales": FACT_SALES,
        "latest_by_key": LATEST_BY_KEY,
        "constraint_rejects": CONSTRAINT_REJECTS,
        "reject_summary": REJECT_SUMMARY,
        "fact_event_reconcile": FACT_EVENT_RECONCILE,
        "redelivered_messages": REDELIVERED_MESSAGES,
        "message_arrival_order": MESSAGE_ARRIVAL_ORDER,
        "duplicate_payloads": DUPLICATE_PAYLOADS,
        "orphan_fact_keys": ORPHAN_FACT_KEYS,
        "dimension_key_coverage": DIMENSION_KEY_COVERAGE,
        "csv_file_selection": CSV_FILE_SELECTION,
        "daily_sales_summary": DAILY_SALES_SUMMARY,
        "late_sale_report": LATE_SALE_REPORT,
        "customer_history": CUSTOMER_HISTORY,
        "customer_value_scores": CUSTOMER_VALUE_SCORES,
        "product_performance": PRODUCT_PERFORMANCE,
        "store_sales_rollup": STORE_SALES_ROLLUP,
        "customer_cohorts": CUSTOMER_COHORTS,
        "bought_together": BOUGHT_TOGETHER,
    }
    out.update(DIMENSION_SQL)
    return out
