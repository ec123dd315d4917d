"""The Parquet star store: change sets, compaction, reloads and merges."""
from starloom.operators.star import dimension_rows
from starloom.plans import csv, star
from starloom.plans.star import sale_events
from starloom.session import new_work_dir
from starloom.sinks import fs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_half_written_publish_run_is_not_the_topic(spark, sf001):
    root = new_work_dir(spark, "test-half-run")
    csv.publish_run(spark, sf001, root)
    published = csv.read_published_log(spark, root).count()
    files, place = fs._fs(spark, f"{root}/run=1/log/_temporary")
    files.mkdirs(place)
    assert published and csv.read_published_log(spark, root).count() == published
