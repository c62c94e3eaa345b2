"""Hand-made cases for the exact rules behind each operator."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from bascule.constants import APPROACH_POLYGON, BRIDGE_LAT, BRIDGE_LON
from bascule.functions.geo import distance_m, heads_towards, strictly_inside
from bascule.functions.time import local_to_utc, parse_ais_time
from bascule.operators import buckets, merge, messages, tracks
from bascule.plans.features import lag_depth, prediction_frames_of

T0 = dt.datetime(2025, 3, 3, 10, 0)


def at(minute: int, second: int = 0) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minute, seconds=second)


def positions(spark, rows):
    """Made-up positions of one ship: (minute, lat, lon)."""
    data = [(1, lat, lon, f"2025-03-03 {10 + m // 60:02d}:{m % 60:02d}:00 +0000 UTC", 10, 5, 2, 2, 15, 4, 70, 90,
             5.0) for m, lat, lon in rows]
    df = spark.createDataFrame(data, "ship_id bigint, latitude double, longitude double, time string, dim_a int, "
                                     "dim_b int, dim_c int, dim_d int, length int, width int, ship_type int, "
                                     "ship_heading int, ship_speed double")
    return tracks.parsed_positions(df)


INSIDE = (BRIDGE_LAT, BRIDGE_LON)
OUTSIDE = (60.5, 17.0)


def grid(df):
    return {r["grid_time"]: r["source_time"] for r in df.collect()}


def test_resample_takes_the_next_report(spark):
    pos = positions(spark, [(7, *INSIDE), (12, *INSIDE), (50, *INSIDE), (55, *INSIDE)])
    got = grid(tracks.resample(pos))
    assert got == {at(0): at(7), at(15): at(50), at(30): at(50), at(45): at(50)}


def test_resample_outside_report_lends_nothing(spark):
    pos = positions(spark, [(7, *INSIDE), (12, *INSIDE), (50, *OUTSIDE), (55, *INSIDE)])
    got = grid(tracks.resample(pos, keep=tracks.inside_approach()))
    assert got == {at(0): at(7)}


def test_resample_previous_fill(spark):
    pos = positions(spark, [(7, *INSIDE), (12, *INSIDE), (50, *INSIDE), (60, *INSIDE)])
    got = grid(tracks.resample(pos, fill="previous"))
    assert got == {at(15): at(12), at(30): at(12), at(45): at(12), at(60): at(60)}


def test_resample_is_the_same_across_slice_sizes(spark):
    rows = [(m, *INSIDE) for m in (3, 40, 41, 200, 900, 905, 2000, 2881)]
    pos = positions(spark, rows)
    for fill in ("next", "previous"):
        base = grid(tracks.resample(pos, fill=fill, slice_minutes=1440))
        assert grid(tracks.resample(pos, fill=fill, slice_minutes=15)) == base
        assert grid(tracks.resample(pos, fill=fill, slice_minutes=60)) == base


def test_polygon_boundary_is_outside(spark):
    pts = [(BRIDGE_LON, BRIDGE_LAT), APPROACH_POLYGON[0], APPROACH_POLYGON[2],
           ((APPROACH_POLYGON[0][0] + APPROACH_POLYGON[1][0]) / 2, (APPROACH_POLYGON[0][1] + APPROACH_POLYGON[1][1]) / 2),
           (None, None)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    got = [r[0] for r in df.select(strictly_inside("lon", "lat", APPROACH_POLYGON)).collect()]
    assert got[0] is True and got[1] is False and got[2] is False and got[4] is False


def test_larger_ship_types(spark):
    df = spark.createDataFrame([(t,) for t in (36, 69, 70, 88, 89, None)], "ship_type int") \
              .withColumn("ship_speed", F.lit(1.0)).withColumn("ship_heading", F.lit(0)) \
              .withColumn("latitude", F.lit(BRIDGE_LAT)).withColumn("longitude", F.lit(BRIDGE_LON))
    got = [r["larger_ship_type"] for r in tracks.bridge_geometry(df).collect()]
    assert got == [True, False, True, True, False, False]


def test_distances_standard_and_legacy(spark):
    df = spark.createDataFrame([(BRIDGE_LAT + 0.01, BRIDGE_LON), (BRIDGE_LAT, BRIDGE_LON + 0.01)],
                               "lat double, lon double")
    std = [r[0] for r in df.select(distance_m("lat", "lon", BRIDGE_LAT, BRIDGE_LON)).collect()]
    leg = [r[0] for r in df.select(distance_m("lat", "lon", BRIDGE_LAT, BRIDGE_LON, legacy=True)).collect()]
    assert std[0] == pytest.approx(1112, abs=2) and std[1] == pytest.approx(569, abs=2)
    assert leg[0] == pytest.approx(777, abs=3) and leg[1] == pytest.approx(1112, abs=2)


def test_heading_wraps_and_ignores_unknown(spark):
    df = spark.createDataFrame([(270, -90.0), (511, 151.0), (355, 3.0), (None, 0.0)], "h int, b double")
    std = [r[0] for r in df.select(heads_towards("h", "b")).collect()]
    leg = [r[0] for r in df.select(heads_towards("h", "b", legacy=True)).collect()]
    assert std == [True, False, True, False]
    assert leg == [False, False, False, False]


def test_ais_time_parsing(spark):
    texts = ["2024-01-04 14:06:40.206825682 +0000 UTC", "2024-01-04 14:06:40 +0000 UTC",
             "2024-01-04 14:06:40.5 +0100", "2024-01-04T14:06:40.5 +0000 UTC", "0001-01-01 00:00:00 +0000 UTC",
             "2024-01-04 14:06:40.206825682", "2024-02-30 10:00:00 +0000 UTC", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_ais_time("t")).collect()]
    assert got[0] == dt.datetime(2024, 1, 4, 14, 6, 40, 206825)
    assert got[1] == dt.datetime(2024, 1, 4, 14, 6, 40)
    assert got[2] == dt.datetime(2024, 1, 4, 13, 6, 40, 500000)
    assert got[3:] == [None] * 5


def test_local_time_zones(spark):
    df = spark.createDataFrame([("2024-01-04 12:00:00",), ("2025-03-30 02:25:00",), ("junk",)], "t string")
    sthlm = [r[0] for r in df.select(local_to_utc("t", "Europe/Stockholm")).collect()]
    legacy = [r[0] for r in df.select(local_to_utc("t", "Etc/GMT+1")).collect()]
    assert sthlm == [dt.datetime(2024, 1, 4, 11), dt.datetime(2025, 3, 30, 1, 25), None]
    assert legacy == [dt.datetime(2024, 1, 4, 13), dt.datetime(2025, 3, 30, 3, 25), None]


def test_horizon_label_is_a_closed_range(spark):
    for opening, labelled in (((30, 0), {at(0), at(15), at(30)}), ((30, 1), {at(15), at(30)})):
        ev = spark.createDataFrame([(at(*opening),)], "event_time timestamp")
        got = {r["time"] for r in buckets.labelled_times(ev).collect()}
        assert got == labelled


def test_dense_lags_and_drop(spark):
    rows = [(T0 + dt.timedelta(minutes=15 * i), 1, 1, 0, 2.0, 3.0, 0, 0) for i in range(20) if i != 8]
    m = spark.createDataFrame(rows, "time timestamp, moving_boats_count bigint, unique_boats_count bigint, "
                                    "boats_moving_towards_bridge_count bigint, average_width double, "
                                    "average_length double, boats_closer_than_1km bigint, larger_ship_count bigint")
    lagged = buckets.lag_features(buckets.dense_buckets(m)).dropna(how="any")
    kept = sorted(int((r["time"] - T0).total_seconds() // 900) for r in lagged.collect())
    assert kept == [5, 6, 7, 14, 15, 16, 17, 18, 19]


def test_prediction_frames(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 12), 1, 2)], "time timestamp, a_lag5 int, a_lag2 int")
    r = prediction_frames_of(df).first()
    assert lag_depth(df.columns) == 5
    assert r["history_from"] == dt.datetime(2025, 1, 1, 10, 45)
    assert r["forecast_to"] == dt.datetime(2025, 1, 1, 12, 30)


def message(seq, minute, kind=None, payload=None, name="ALFA", mmsi=1, meta=True):
    """A made-up AIS message line."""
    body = {"MessageType": kind or "PositionReport", "Message": {kind or "PositionReport": payload or {}}}
    if meta:
        body["MetaData"] = {"MMSI": mmsi, "ShipName": name, "latitude": 59.2, "longitude": 17.6,
                            "time_utc": f"2025-03-03 10:{minute:02d}:00 +0000 UTC"}
    return (seq, at(minute), json.dumps(body))


def landing(spark, rows):
    return spark.createDataFrame(rows, "msg_seq bigint, received_at timestamp, line string")


def test_metadata_without_a_key_nulls_all_five(spark):
    line = json.dumps({"MessageType": "PositionReport", "Message": {"PositionReport": {"Sog": 1.0}},
                       "MetaData": {"MMSI": 5, "latitude": 1.0, "longitude": 2.0, "time_utc": "x"}})
    r = messages.decode_messages(landing(spark, [(1, at(0), line)])).first()
    assert (r["ship_id"], r["latitude"], r["time"], r["ship_speed"]) == (None, None, None, 1.0)
    q = messages.quarantine_messages(landing(spark, [(1, at(0), line)])).first()
    assert q["reason"] == "no_metadata"


def test_payload_dispatch(spark):
    rows = [message(1, 0, "ExtendedClassBPositionReport", {"Sog": 7.5, "TrueHeading": 10, "Type": 70,
                                                           "Dimension": {"A": 1, "B": 2, "C": 3, "D": 4}})]
    both = {"MessageType": "ShipStaticData", "MetaData": json.loads(message(2, 0)[2])["MetaData"],
            "Message": {"PositionReport": {"Sog": 3.0}, "ShipStaticData": {"Type": 60, "Destination": "X"}}}
    rows.append((2, at(0), json.dumps(both)))
    got = {r["msg_seq"]: r for r in messages.decode_messages(landing(spark, rows)).collect()}
    assert got[1]["ship_speed"] is None and got[1]["ship_heading"] == 10 and got[1]["length"] == 3
    assert got[2]["ship_type"] == 60 and got[2]["ship_speed"] is None and got[2]["destination"] == "X"


def _merged(spark, rows, guarded=True):
    valid = messages.valid_messages(landing(spark, rows))
    return merge.merge_windows(valid, guarded=guarded).first()


def test_guards(spark):
    assert _merged(spark, [message(1, 0, name="ALFA"), message(2, 1, name="AL@A"),
                           message(3, 2, name="  ")])["ship_name"] == "ALFA"
    assert _merged(spark, [message(1, 0, name="@@@"), message(2, 1, name=" ")])["ship_name"] == "@@@"
    static = "ShipStaticData"
    assert _merged(spark, [message(1, 0, static, {"Type": 70}), message(2, 1, static, {"Type": 0})])["ship_type"] == 70
    assert _merged(spark, [message(1, 0, static, {"Type": 0}), message(2, 1, static, {"Type": 70})])["ship_type"] == 70
    lone = _merged(spark, [message(1, 0, static, {"Type": 0})])
    assert lone["ship_type"] == 0 and lone["is_complete"] is False
    dims = _merged(spark, [message(1, 0, static, {"Dimension": {"A": 10, "B": 20, "C": 1, "D": 1}}),
                           message(2, 1, static, {"Dimension": {"A": 0, "B": 25, "C": 1, "D": 1}})])
    assert (dims["dim_a"], dims["dim_b"], dims["length"]) == (10, 25, 25)
    speed = _merged(spark, [message(1, 0, payload={"Sog": 5.5}), message(2, 1, payload={"Sog": 0.0}),
                            message(3, 2, payload={})])
    assert speed["ship_speed"] == 0.0


def test_unguarded_merge_takes_the_last_value(spark):
    r = _merged(spark, [message(1, 0, name="ALFA"), message(2, 1, name="AL@A")], guarded=False)
    assert r["ship_name"] == "AL@A"


def test_attribute_changes_report_rejections(spark):
    rows = [message(1, 0, name="ALFA"), message(2, 1, name="AL@A"), message(3, 2, name="BETA")]
    out = merge.attribute_changes(messages.valid_messages(landing(spark, rows)))
    got = sorted((r["msg_seq"], r["old_value"], r["new_value"], r["rejected"]) for r in out.collect())
    assert got == [(2, "ALFA", "AL@A", True), (3, "ALFA", "BETA", False)]


def test_static_and_position_in_different_windows_give_no_complete_snapshot(spark):
    rows = [message(1, 1, "ShipStaticData", {"Type": 70, "Dimension": {"A": 1, "B": 2, "C": 3, "D": 4}}),
            message(2, 12, payload={"Sog": 3.0, "TrueHeading": 5})]
    valid = messages.valid_messages(landing(spark, rows))
    assert merge.merge_windows(valid).where("is_complete").count() == 0


def test_bridge_events_from_json_in_a_date_range(spark, tmp_path):
    path = tmp_path / "events.jsonl"
    path.write_text("\n".join(json.dumps(r) for r in [
        {"event_id": 1, "formatted_time": "2024-01-02 10:00:00", "state": 1},
        {"event_id": 2, "formatted_time": "2024-01-03 10:00:00", "state": 1, "extra": "x"},
        {"event_id": 3, "formatted_time": "2025-12-31 23:59:59", "state": 0},
        {"event_id": 4, "formatted_time": "2026-01-01 00:00:00", "state": 1}]))
    from bascule.sources.tables import read_bridge_events
    got = sorted(r["event_id"] for r in read_bridge_events(spark, str(path), "2024-01-03", "2025-12-31").collect())
    assert got == [2, 3]


def test_project_columns_ignores_absent_drops(spark):
    from bascule.sources.tables import project_columns
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = project_columns(df, drop=["b", "zz"], rename={"c": "d"})
    assert out.columns == ["a", "d"]
    assert project_columns(df, keep=["c", "a"]).columns == ["c", "a"]


def test_complete_vessels_requires_size_type_heading_and_speed(spark):
    rows = [(1, 10, 2, 70, 5, 1.0), (2, 0, 2, 70, 5, 1.0), (3, 10, 2, 70, None, 1.0), (None, 10, 2, 70, 5, 1.0)]
    df = spark.createDataFrame(rows, "ship_id bigint, length int, width int, ship_type int, ship_heading int, "
                                     "ship_speed double")
    assert [r["ship_id"] for r in merge.complete_vessels(df).collect()] == [1]


def test_track_lines_null_for_one_point_and_ordered_by_time(spark):
    from bascule.operators.archive import track_lines
    rows = [(1, at(30), "b", 2.0, 20.0), (1, at(0), "a", 1.0, 10.0), (1, at(60 * 30), "c", 3.0, 30.0),
            (2, at(5), "x", 9.0, 9.0)]
    df = spark.createDataFrame(rows, "ship_id bigint, event_time timestamp, time string, longitude double, "
                                     "latitude double")
    got = {r["ship_id"]: r for r in track_lines(df).collect()}
    assert got[2]["n_points"] == 1 and got[2]["path"] is None
    assert [(p["lon"], p["lat"]) for p in got[1]["path"]] == [(1.0, 10.0), (2.0, 20.0), (3.0, 30.0)]


def test_feature_table_does_not_depend_on_partitioning(spark, sf_dir):
    from bascule.plans.features import build_bridge_features
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in build_bridge_features(spark, sf_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(tuple(r) for r in build_bridge_features(spark, sf_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and len(a) > 0
