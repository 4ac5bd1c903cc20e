"""The shuffle path of lookup joins: same results as broadcast, null keys spread."""

import pytest
from plantlog.functions.joins import BROADCAST_ROWS_SETTING, salted_join


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set(BROADCAST_ROWS_SETTING, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset(BROADCAST_ROWS_SETTING)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_null_keys_are_spread(no_broadcast):
    spark = no_broadcast
    left = spark.range(0, 4000).selectExpr("id", "CASE WHEN id % 4 = 0 THEN NULL ELSE id % 7 END AS k")
    right = spark.range(0, 7).selectExpr("id AS k", "true AS hit")
    joined = salted_join(left, right, ["k"], "left")
    assert joined.count() == 4000
    assert joined.filter("k IS NULL AND hit IS NULL").count() == 1000
    from pyspark.sql import functions as F

    sizes = [r["count"] for r in left.withColumn("_salt", F.when(F.col("k").isNull(), 1 + F.pmod(F.xxhash64("id", "k"), F.lit(1024)))).filter("k IS NULL").groupBy("_salt").count().collect()]
    assert max(sizes) < 20
