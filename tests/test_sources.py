"""Sources: sequences, JDBC reads (embedded in-memory Derby) and the loop operator."""

from __future__ import annotations

from pyspark.sql import functions as F

from brook.operators.iterate import iterate_until, subtract_until_nonpositive
from brook.plans import activity as ac
from brook.sources.jdbc import read_table_jdbc, write_table_jdbc
from brook.sources.sequence import sequence
from tests.oracle import assert_same


def test_sequence_includes_both_ends(spark):
    rows = [r.value for r in sequence(spark, -2, 5, partitions=3).collect()]
    assert sorted(rows) == list(range(-2, 6))


def test_profile_lookup_through_jdbc(spark, sf001):
    # An in-memory Derby database, visible only inside this test process.
    url = "jdbc:derby:memory:profiles;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    profiles = spark.read.parquet(f"{sf001}/user_info.parquet")
    write_table_jdbc(profiles, url, "user_info", props)
    table = read_table_jdbc(spark, url, "user_info", props, "updated_ms",
                            lower=1_765_000_000_000, upper=1_773_000_000_000, partitions=4)
    assert_same(ac.id_info_db_lookup(spark, sf001, profiles=table), ac.ID_INFO_DB_LOOKUP_SQL, sf001)


def test_loop_matches_closed_form(spark):
    values = [10, 3, 0, -2, 1, 2, 7, 29, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")

    def step(d):
        return d.withColumn("v", F.col("v") - 3)

    looped = iterate_until(df.where("v IS NOT NULL"), step, F.col("v") <= 0, max_rounds=20)
    got = {r.id: (r.v, r.rounds) for r in looped.collect()}
    closed = {r.id: (r.result, r.rounds) for r in subtract_until_nonpositive(
        df.where("v IS NOT NULL"), "v", 3).collect()}
    assert got == closed
    assert got[0] == (-2, 4) and got[1] == (0, 1) and got[2] == (-3, 1) and got[3] == (-5, 1)


def test_union_all_checks_types(spark):
    import pytest

    from brook.operators.union import union_all

    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "s string, n int")
    assert sorted(tuple(r) for r in union_all(a, b).collect()) == [(1, "x"), (2, "y"), (2, "y")]
    with pytest.raises(ValueError):
        union_all(a, spark.createDataFrame([(1.5, "z")], "n double, s string"))
