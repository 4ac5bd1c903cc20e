import pytest

from conftest import assert_matches_sql, sf_dir
from plantlog.operators import latest, samples
from plantlog.plans import views


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (views.quality_gate, samples.QUALITY_GATE_SQL),
        (views.rejected_samples, samples.REJECTED_SAMPLES_SQL),
        (views.normalize_readings, samples.NORMALIZE_READINGS_SQL),
        (views.current_good_values, latest.CURRENT_GOOD_VALUES_SQL),
        (views.latest_per_server_node, latest.LATEST_PER_SERVER_NODE_SQL),
        (views.latest_per_node, latest.LATEST_PER_NODE_SQL),
        (views.latest_with_history, latest.LATEST_WITH_HISTORY_SQL),
        (views.values_as_of, latest.VALUES_AS_OF_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_sql(spark, scale, job, sql):
    db = sf_dir(scale)
    assert_matches_sql(job(spark, db), sql, db)
