"""Settings that jobs give a session."""

from __future__ import annotations

from brook.session import prepare

SHUFFLE, FILES = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"


def test_partition_sizes_bound_a_task_unless_the_session_sets_them(spark):
    fresh = spark.newSession()
    for key in (SHUFFLE, FILES):
        fresh.conf.unset(key)
    fresh.conf.set(SHUFFLE, "48m")
    prepare(fresh)
    assert (fresh.conf.get(SHUFFLE), fresh.conf.get(FILES)) == ("48m", "32m")
    fresh.conf.unset(SHUFFLE)
    assert prepare(fresh).conf.get(SHUFFLE) == "16m"
