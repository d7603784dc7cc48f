"""Tests that salted and tiled joins match a regular join and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from groundswell.operators.skew import lookup_join, tiled_join
from tests.support import rows


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with auto-broadcast and AQE disabled, so only salting can mitigate skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="module")
def facts(session):
    key_expr = (
        "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN id WHEN 2 THEN id ELSE 7 END AS key"
    )
    return session.range(6000).selectExpr("id", key_expr)


def largest_task_share(joined_df) -> float:
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(session, facts, how):
    lookup_df = session.range(4000).selectExpr("id div 2 AS key", "id AS detail")
    assert rows(lookup_join(facts, lookup_df, ["key"], ["id"], how)) == rows(
        facts.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_tasks(session, facts):
    lookup_df = session.range(6000).toDF("key")
    assert largest_task_share(facts.join(lookup_df, "key", "left")) > 0.5
    assert (
        largest_task_share(lookup_join(facts, lookup_df, ["key"], ["id"], "left"))
        < 0.25
    )


def test_rejects_mismatched_join_key_types_that_hash_differently(session, facts):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            facts, session.range(9).selectExpr("int(id) AS key"), ["key"], ["id"]
        )


def test_tiled_join_distributes_key_skewed_on_both_sides(session):
    left_df = session.range(3000).selectExpr("if(id < 300, -1, id) AS key", "id AS a")
    right_df = session.range(3000).selectExpr("if(id < 200, -1, id) AS key", "id AS b")
    tiled_df = tiled_join(left_df, right_df, "key", "a", "b")
    assert rows(tiled_df) == rows(left_df.join(right_df, "key"))
    assert largest_task_share(tiled_df) < 0.3
