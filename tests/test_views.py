import random

import pytest

from conftest import assert_matches_sql, sf_dir
from plantlog.operators import fleet
from plantlog.plans import views


def test_quartiles_are_exact_with_a_coarse_sketch(spark, monkeypatch):
    monkeypatch.setattr(fleet, "ACCURACY", 20)
    rng = random.Random(1)
    numbers = {"hot": [round(rng.gauss(0, 50)) for _ in range(5000)], "one": [3], "flat": [1] * 40 + [9], "few": list(range(11))}
    rows = spark.createDataFrame([(n, float(x)) for n, xs in numbers.items() for x in xs], "node_id string, number double")
    want = {n: tuple(sorted(xs)[-(-len(xs) * q // 4) - 1] for q in (1, 3)) for n, xs in numbers.items()}
    assert {r.node_id: (r.lower, r.upper) for r in fleet.quartiles(rows).collect()} == want


def test_views_answer_sql(spark):
    from plantlog.operators import alarms as alarm_ops
    from plantlog.operators import latest

    db = sf_dir("odd")
    names = views.register_views(spark, db)
    assert {"readings", "latest_values", "open_alarms"} <= set(names)
    assert_matches_sql(spark.sql("SELECT * FROM latest_values"), latest.LATEST_PER_NODE_SQL, db)
    assert_matches_sql(spark.sql("SELECT * FROM open_alarms"), alarm_ops.ACTIVE_ALARMS_UNRANKED_SQL, db)
