"""The CSV reader binds cells like Python's csv module on generated files."""

import csv as pycsv
import datetime as dt
import io

import brute_csv
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.model import FIELD_ORDER
from starloom.plans import csv

CELL = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\t;É1')), max_size=6)
HEADERS = st.lists(st.sampled_from(FIELD_ORDER[:6] + ["other"]), min_size=1, max_size=5)


@st.composite
def csv_files(draw):
    header = draw(HEADERS)
    rows = draw(st.lists(st.lists(CELL, min_size=0, max_size=len(header) + 1), max_size=6))
    out = io.StringIO(newline="")
    pycsv.writer(out, lineterminator=draw(st.sampled_from(["\n", "\r\n"])),
                 quoting=draw(st.sampled_from([pycsv.QUOTE_MINIMAL, pycsv.QUOTE_ALL]))).writerows([header] + rows)
    return out.getvalue().encode("utf-8")


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(csv_files(), min_size=5, max_size=12))
def test_records_match_python_csv(spark, tmp_path_factory, bodies):
    folder = str(tmp_path_factory.mktemp("gen"))
    files = {f"file:/data/drop/mock_data ({i}).csv": b for i, b in enumerate(bodies)}
    rows = [(p, dt.datetime(2026, 1, 1), len(b), bytearray(b)) for p, b in files.items()]
    spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary") \
        .coalesce(1).write.parquet(f"{folder}/landing_files.parquet")
    got = {(r.path, r.record_no): {f: r[f] for f in FIELD_ORDER} for r in csv.csv_records(spark, folder).collect()}
    want = {}
    for path, body in files.items():
        for i, rec in enumerate(brute_csv.records(body)[1]):
            want[(path, i + 1)] = rec
    assert got == want
