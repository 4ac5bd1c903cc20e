"""Hand-built cases for the rules that dirty data alone rarely exercises."""

from datetime import datetime

from plantlog import schemas
from plantlog.operators import alarms, samples

AS_OF = datetime(2024, 1, 31)


def _sample(seq, node, name, vtype, vd=None, vl=None, vb=None, vt=None, code=0, ts=None):
    return (seq, 1, node, name, vtype, vd, vl, vb, vt, code, ts, ts)


def test_typed_samples_render_as_the_collector_writes_them(spark):
    t = datetime(2024, 1, 30, 12)
    rows = [
        _sample(1, "ns=3;i=1001", "Counter", "Int32", vl=100, ts=t),
        _sample(2, "ns=3;i=1002", "Temperature", "Double", vd=25.5, ts=t),
        _sample(3, "ns=3;i=1003", "Pressure", "Double", vd=1.2, ts=t),
        _sample(4, "ns=3;i=1004", None, "Double", ts=t),
        _sample(5, "ns=3;i=1005", "Flag", "Boolean", vb=True, ts=t),
        _sample(6, "ns=3;i=1006", "Whole", "Double", vd=100.0, ts=t),
        _sample(7, "ns=3;i=1007", "Note", "String", vt="  spaced  ", ts=t),
        _sample(8, "ns=3;i=1008", "Odd", "Double", vd=float("nan"), code=9830400, ts=t),
    ]
    out = {r.seq: r for r in samples.normalize_readings(spark.createDataFrame(rows, schemas.RAW_SAMPLES)).collect()}
    assert (out[1].value, out[1].data_type, out[1].quality) == ("100", "Int32", "Good")
    assert (out[2].value, out[3].value) == ("25.5", "1.2")
    assert (out[4].value, out[4].data_type, out[4].display_name) == ("null", "Unknown", "Unknown")
    assert (out[5].value, out[6].value, out[7].value) == ("True", "100", "  spaced  ")
    assert (out[8].value, out[8].quality) == ("NaN", "0x00960000")


def test_gate_keeps_good_sub_codes_only(spark):
    codes = [0, 3145728, 1073741823, 1073741824, 2147483648, None]
    rows = [_sample(i, f"n{i}", "x", "Double", vd=1.0, code=c) for i, c in enumerate(codes)]
    df = spark.createDataFrame(rows, schemas.RAW_SAMPLES)
    assert sorted(r.seq for r in samples.quality_gate(df).collect()) == [0, 1, 2]
    names = {r.seq: r.quality for r in samples.rejected_samples(df).collect()}
    assert names == {3: "Uncertain", 4: "Bad", 5: None}


def _boundary_readings(spark):
    def r(i, node, name, ts):
        return (i, node, name, "1", "Double", ts, "Good", None, None, None, None, None, None)

    return spark.createDataFrame(
        [
            r(1, "A", "Temp", datetime(2023, 12, 31, 23, 59, 59)),
            r(2, "A", "Temp", datetime(2024, 1, 1)),
            r(3, "A", "Temp", datetime(2024, 1, 24)),
            r(4, "B", "Temp", datetime(2024, 1, 30, 23)),
            r(5, "B", "Temp", datetime(2024, 1, 30, 23, 30)),
            r(6, "C", None, datetime(2024, 1, 30, 23, 45)),
            r(7, "C", None, None),
            r(8, "A", "Temp", datetime(2024, 1, 31, 0, 10)),
        ],
        schemas.READINGS,
    )


def test_alarm_ranking_and_orphans(spark):
    def at(h):
        return datetime(2024, 1, 30, h)

    rows = [
        (1, 1, 500, True, False, at(10)),
        (2, 2, 900, True, False, at(9)),
        (3, 1, None, True, False, at(8)),
        (4, 1, 500, True, False, at(11)),
        (5, 1, 900, True, True, at(12)),
        (6, 1, 900, True, None, at(12)),
        (7, None, 900, True, False, at(12)),
        (8, 1, 900, False, False, at(12)),
        (9, 99, 900, True, False, at(12)),
    ]
    events = spark.createDataFrame(
        [(i, s, None, None, sev, None, None, a, k, t, None, None) for i, s, sev, a, k, t in rows], schemas.ALARMS
    )
    # Made-up registry for the test: server 1 active, server 2 inactive.
    servers = spark.createDataFrame(
        [(1, "Line 1", "opc.tcp://one.example:4840", None, None, None, None, True, None, None),
         (2, "Line 2", "opc.tcp://two.example:4840", None, None, None, None, False, None, None)],
        schemas.SERVERS,
    )
    ranked = alarms.active_alarms(events, servers).orderBy("rank").collect()
    assert [r.id for r in ranked] == [3, 2, 4, 1]
    assert [r.id for r in alarms.orphan_alarms(events, servers).collect()] == [9]
    counts = {r.server_id: (r.alarm_count, r.top_severity) for r in alarms.active_alarm_counts(events, servers).collect()}
    assert counts == {1: (3, 500), 2: (1, 900)}


def test_defaults_fill_omitted_columns_only(spark):
    from plantlog.operators.defaults import apply_defaults

    omitted = spark.createDataFrame([(1, 1)], "id BIGINT, server_id BIGINT")
    given_null = spark.createDataFrame([(2, 1, None)], "id BIGINT, server_id BIGINT, acknowledged BOOLEAN")
    a = apply_defaults(omitted, "alarms", AS_OF).first()
    b = apply_defaults(given_null, "alarms", AS_OF).first()
    assert (a.acknowledged, a.retain, a.receive_time) == (False, False, AS_OF)
    assert b.acknowledged is None and b.retain is False
    servers = apply_defaults(spark.createDataFrame([("S", "opc.tcp://s.example:4840")], "server_name STRING, endpoint_url STRING"), "servers", AS_OF).first()
    assert (servers.is_active, servers.connection_status, servers.last_connected) == (True, "Unknown", AS_OF)
