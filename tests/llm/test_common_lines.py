"""Removal of common lines against a plain count, on small made-up texts."""

import collections
import hashlib
import random

import pytest

from starloom.llm import common_lines

SPACE = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain(rows, least=10):
    counts = collections.Counter(k for _, text in rows for k in {key(line) for line in (text or "").split("\n")} - {""})
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if counts[key(line)] < least]
        out.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out)


@pytest.fixture()
def rows():
    rng = random.Random(5)
    shared = ["Menu", "  menu\t", "MENU\r", "© Größe", "© größe", "", "   ", "\x0b", "a" * 5000, *(f"shared {i}" for i in range(30))]
    texts = ["\n".join(rng.choice(shared) if rng.random() < 0.7 else f"own {rng.random()}" for _ in range(rng.randint(1, 12))) for _ in range(150)]
    texts += [None, "", "\n", "menu", "menu\nmenu", "menu\nlast", "first\nmenu", "\n\nmenu\n\n"] + ["all copies\nof this"] * 40
    return list(enumerate(texts))


@pytest.mark.parametrize(("files", "frequent"), [(1, 1000), (9, 5), (5, 1)])
def test_what_stays_equals_a_plain_count(spark, tmp_path, monkeypatch, rows, files, frequent):
    monkeypatch.setattr(common_lines, "FREQUENT", frequent)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(files).write.parquet(f"{tmp_path}/documents.parquet")
    found = common_lines.documents_without_common_lines(spark, str(tmp_path), batches=9)
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_runs_are_compacted_read_again_and_added_once(spark, tmp_path, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    parts = [docs.where(f"doc_id % 18 = {i}") for i in range(18)]
    for batch, part in enumerate(parts):
        common_lines.LineRuns(spark, f"{tmp_path}/runs", buckets=3).add(part, batch)
    runs = common_lines.LineRuns(spark, f"{tmp_path}/runs", buckets=3)
    assert runs.runs() == [(0, 15), (16, 16), (17, 17)]
    runs.add(parts[3], 3)
    assert runs.runs() == [(0, 15), (16, 16), (17, 17)]
    clashing = docs.selectExpr("doc_id", "'x' as N_Lines", "text", "cast(null as string) as line")
    found = common_lines.without_lines(clashing, runs.common())
    assert found.columns == ["doc_id", "text", "line", "n_lines", "n_dropped"]
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in found.collect()) == plain(rows)
    assert found.where("text is null").count() == 1


def test_an_empty_table_stays_empty(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert common_lines.documents_without_common_lines(spark, str(tmp_path)).count() == 0
