from datetime import datetime

import pytest

from conftest import assert_matches_sql, sf_dir
from plantlog import schemas
from plantlog.operators import registry as ops
from plantlog.plans import registry
from plantlog.sources.tables import read_table

AS_OF = datetime(2024, 1, 31)


def _server(i, name, url, active=True):
    return (i, name, url, None, None, None, None, active, None, None)


def test_update_stamps_even_without_change(spark):
    created = datetime(2024, 1, 1)
    node = (7, 1, "ns=2;s=T", "Temp", None, "Variable", None, None, None, 2, None, "d", False, 1000, created, created)
    other = (8, 1, "ns=2;s=U", "U", None, "Variable", None, None, None, 2, None, None, False, 1000, created, created)
    nodes = spark.createDataFrame([node, other], schemas.NODES)
    changes = spark.createDataFrame(
        [
            (2, 1, "ns=2;s=T", "Temp", None, None, None, datetime(2030, 1, 1)),
            (1, 1, "ns=2;s=T", "Old", "first", True, 500, None),
            (3, 1, "ns=2;s=T", None, None, None, None, None),
            (4, None, "ns=2;s=U", "ignored", None, None, None, None),
            (5, 9, "ns=2;s=missing", "x", None, None, None, None),
        ],
        schemas.NODE_CHANGES,
    )
    result = ops.update_nodes(nodes, changes, AS_OF)
    out = {r.id: r for r in result.nodes.collect()}
    t = out[7]
    assert (t.display_name, t.description, t.is_monitored, t.sampling_interval) == ("Temp", "first", True, 500)
    assert t.updated_at == AS_OF and t.created_at == created
    assert out[8].updated_at == created and out[8].display_name == "U"
    assert sorted(r.change_seq for r in result.unmatched.collect()) == [4, 5]
