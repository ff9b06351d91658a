"""Global positions equal those of a plain sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowcase.operators.ranking import with_positions


def test_positions_of_a_distributed_sort(spark):
    rows = spark.range(5000).select("id", F.pmod(F.xxhash64("id"), F.lit(50)).alias("score")).repartition(7)
    got = {r.id: r.place for r in with_positions(rows, [F.desc("score"), F.asc("id")], "place").collect()}
    want = sorted(rows.collect(), key=lambda r: (-r.score, r.id))
    assert got == {r.id: place for place, r in enumerate(want, 1)}


def test_positions_of_no_rows_and_of_nulls(spark):
    assert with_positions(spark.createDataFrame([], "a int"), ["a"]).columns == ["a", "position"]
    some = spark.createDataFrame([(None,), (2,), (1,)], "a int")
    assert sorted(with_positions(some, [F.asc_nulls_last("a")]).collect(), key=lambda r: r.position) == [(1, 1), (2, 2), (None, 3)]
