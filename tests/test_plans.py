"""Plan shape: no Python in the plans, pruned scans, partial aggregation, bounded broadcasts."""

from helpers import message, write_log
from pyspark.sql import functions as F

from starloom.plans import csv, messages, star
from starloom.plans.messages import log_path
from starloom.sources.topic import read_log


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, sf001):
    for df in (star.dim_customer(spark, sf001), star.fact_sales(spark, sf001), messages.json_decode_messages(spark, sf001),
               csv.publish_messages(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(messages.redelivered_messages(spark, sf001))
    assert "ReadSchema: struct<offset:bigint,partition:int,topic:string>" in plan


def test_latest_row_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(star.dim_customer(spark, sf001))
    assert "partial_max_by" in plan


def test_arrival_ranks_are_dense_and_ordered(spark, sf001):
    rows = messages.message_arrival_order(spark, sf001).collect()
    ranks = sorted(r.arrival_rank for r in rows)
    assert ranks == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset))
    assert [r.arrival_rank for r in ordered] == ranks


def test_core_queries_never_gather_data_into_one_partition(spark, sf001):
    for df in (star.dim_customer(spark, sf001), star.fact_sales(spark, sf001), star.latest_by_key(spark, sf001),
               messages.json_decode_messages(spark, sf001), star.constraint_rejects(spark, sf001)):
        assert "SinglePartition" not in _plan(df)


def test_a_log_of_one_row_group_is_spread_although_it_has_many_splits(spark, tmp_tables):
    write_log(spark, tmp_tables, [message(i, b"x", seconds=i) for i in range(400)])
    whole = spark.read.parquet(log_path(tmp_tables)).coalesce(1)
    whole.write.parquet(f"{tmp_tables}/one-file")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        rows = [r["count"] for r in read_log(spark, f"{tmp_tables}/one-file").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sum(rows) == 400 and max(rows) <= 200
