"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import new_work_dir


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to the shared working folder and read back, which cuts the lineage."""
    place = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(place)
    return rows.sparkSession.read.schema(rows.schema).parquet(place)


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (``node``, ``root``) for every node of ``links`` (``a``, ``b``); the root is the component's least node.

    Alternates the two star operations of Kiveris et al. (2014): every node hands its
    greater, then its smaller neighbours to the least node it knows.
    A long chain halves each time.  Self links only list their node.
    """
    def star(rows: DataFrame, greater: bool) -> DataFrame:
        low, high = F.least("a", "b"), F.greatest("a", "b")
        ends = rows.select(high.alias("u"), low.alias("v"))
        if greater:
            ends = ends.unionByName(ends.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = ends.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        joined = ends.join(least, "u")
        moved = joined.where(F.col("v") > F.col("u")) if greater else joined
        moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b"))
        if not greater:
            moved = moved.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return moved.where(F.col("a") != F.col("b")).distinct()

    nodes = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    rows, before = stored(links.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "links"), None
    while True:
        rows = stored(star(star(rows, True), False), "links")
        state = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = rows.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
