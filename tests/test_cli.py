"""The command line publishes a real drop folder and loads the result."""

from starloom.__main__ import main
from starloom.sinks.store import StarStore


def test_publish_then_load(spark, tmp_path, capsys):
    drop = tmp_path / "drop"
    (drop / "sub").mkdir(parents=True)
    # Made-up export rows for the test.
    (drop / "MOCK_DATA.csv").write_text("id,sale_customer_id,store_name,sale_quantity\n1,7,S1,2\n2,8,S2,abc\n")
    (drop / "mock_data (1).csv").write_text("sale_customer_id,id\n9,3\n")
    (drop / "sub" / "mock_data (2).csv").write_text("id\n4\n")
    (drop / "other.csv").write_text("id\n5\n")
    main(["publish", str(drop), str(tmp_path / "log")])
    assert "published 2 messages" in capsys.readouterr().out
    main(["load", str(tmp_path / "log"), str(tmp_path / "star")])
    counts = {r.table_name: r.row_count for r in StarStore(spark, str(tmp_path / "star")).report().collect()}
    assert counts["fact_sales"] == 2 and counts["dim_customer"] == 2 and counts["dim_store"] == 1
