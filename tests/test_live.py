"""The star follows a drop folder while both streams are running."""

import datetime as dt

from starloom.model import DIM_CUSTOMER
from starloom.sinks.store import StarStore
from starloom.streaming.live import LiveLoad

FOLDER = "file:/drop"
FILES = "path string, modification_time timestamp, length long, content binary"
HEADER = "sale_customer_id,customer_email,sale_quantity\n"


def file(number, minute, body):
    """A made-up export of a few sales."""
    content = (HEADER + body).encode()
    return f"{FOLDER}/mock_data ({number}).csv", dt.datetime(2026, 3, 1, 0, minute), len(content), content


def test_files_that_arrive_later_reach_the_star_once(spark, tmp_path):
    add = lambda *files: spark.createDataFrame(list(files), FILES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/drop")
    store = lambda: StarStore(spark, f"{tmp_path}/star")
    stream = lambda: spark.readStream.schema(FILES).parquet(f"{tmp_path}/drop")
    add(file(5, 10, "1,five,1\n2,two,1\n2,two again,bad\n"))
    live = LiveLoad(store(), f"{tmp_path}/log", FOLDER).start(stream())
    for query in live.queries:
        query.processAllAvailable()
    assert store().read_facts().count() == 2
    # An older file that comes late, and two of one minute, the second in reading order first.
    add(file(1, 5, "1,one,1\n3,three,1\n3,three again,1\n"))
    add(file(9, 20, "4,nine,1\n"))
    for query in live.queries:
        query.processAllAvailable()
    add(file(7, 20, "4,seven,1\n"), (f"{FOLDER}/other.csv", dt.datetime(2026, 3, 2), 0, b""))
    live.drain()
    assert {r.customer_id: r.customer_email for r in store().read_dimension(DIM_CUSTOMER).collect()} == {
        1: "five", 2: "two", 3: "three again", 4: "nine"}
    assert live.withheld().select("record_no", "field", "text").collect() == [(3, "sale_quantity", "bad")]
    found = {tuple(r) for r in live.sources().where("table_name = 'dim_customer'").collect()}
    assert found == {("dim_customer", who, f"{FOLDER}/mock_data ({n}).csv", no) for who, n, no in (("1", 5, 1), ("2", 5, 2), ("3", 1, 3), ("4", 9, 1))}
    assert live.sources().where("table_name = 'fact_sales'").count() == 7
    again = LiveLoad(store(), f"{tmp_path}/log", FOLDER).start(stream())
    again.drain()
    assert store().read_facts().count() == 7
