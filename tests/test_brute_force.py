"""Queries without a short SQL form, against plain Python restatements on deliberately dirty tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F

from bascule.functions.time import parse_ais_time
from bascule.operators import merge, summaries
from bascule.operators.archive import NUMERIC_COLUMNS, clean_archive
from bascule.operators.buckets import horizon_labels
from bascule.operators.events import localize_bridge_events
from bascule.operators.features import build_features, live_features
from bascule.operators.messages import valid_messages
from bascule.operators.monitoring import reconciled_outcomes
from bascule.operators.recovery import STATIC_COLUMNS
from bascule.operators.simplify import kept_points
from bascule.operators.tracks import bridge_geometry, parsed_positions
from bascule.plans import archive, ingest, monitoring, traffic
from bascule.schemas import VESSEL_COLUMNS
from bascule.sources.partitioned import prediction_log, vessel_store
from bascule.sources.tables import read_table

STEP, HORIZON = dt.timedelta(minutes=15), dt.timedelta(minutes=30)


def floor(t: dt.datetime, minutes: int) -> dt.datetime:
    whole = t.replace(second=0, microsecond=0)
    return whole - dt.timedelta(minutes=(whole.hour * 60 + whole.minute) % minutes)


def test_arrivals_due(spark, odd_dir):
    rows = bridge_geometry(parsed_positions(read_table(spark, odd_dir, "vessel"))).where(
        "latitude is not null and longitude is not null").collect()
    ships = defaultdict(dict)
    for r in sorted(rows, key=lambda r: r["time"]):
        ships[r["ship_id"]][r["event_time"]] = r
    due = defaultdict(list)
    first, last = (floor(f(r["event_time"] for r in rows), 15) for f in (min, max))
    for ship, reports in ships.items():
        times = sorted(reports)
        for at, following in zip(times, [*times[1:], None]):
            r = reports[at]
            if r["is_moving"] and r["heads_to_bridge"] and r["ship_speed"] != 102.3:
                arrival = (at + dt.timedelta(seconds=r["distance_m"] / (r["ship_speed"] * 1852 / 3600))).replace(microsecond=0)
                t = floor(at, 15)
                while t <= min(arrival, last):
                    if t >= at and (following is None or t < following) and t <= arrival <= t + HORIZON:
                        due[t].append((arrival, ship, r["larger_ship_type"]))
                    t += STEP
    events = localize_bridge_events(read_table(spark, odd_dir, "bridge_events"))
    opened = {r["time"] for r in horizon_labels(events.where("state = 1 and event_time is not null")).where("bridge_status = 1").collect()}
    got = traffic.arrivals_due(spark, odd_dir).collect()
    assert sorted(r["time"] for r in got) == [first + k * STEP for k in range((last - first) // STEP + 1)]
    assert sum(map(len, due.values())) > 20
    for r in got:
        here = due[r["time"]]
        assert tuple(r)[1:] == (len(here), sum(d[2] for d in here), *(min(here)[:2] if here else (None, None)),
                                int(r["time"] in opened))


def test_recovered_snapshots(spark, odd_dir, tmp_path):
    merged = merge.merge_windows(valid_messages(read_table(spark, odd_dir, "ais_messages")), with_type_counts=False).collect()
    dated = read_table(spark, odd_dir, "position_archive").withColumn("at", parse_ais_time("time")).where("at is not null")
    known = defaultdict(lambda: defaultdict(list))
    for r, window in [(r, r["window_start"]) for r in merged] + [(r, floor(r["at"], 10)) for r in dated.collect()]:
        for c in STATIC_COLUMNS:
            if r[c]:
                known[r["ship_id"], c][window].append(r[c])
    want = set()
    for r in merged:
        if not r["is_complete"] and r["ship_heading"] is not None and r["ship_speed"] is not None:
            row = r.asDict()
            for c in STATIC_COLUMNS:
                earlier = [w for w in known[r["ship_id"], c] if w < r["window_start"]]
                if not row[c] and earlier:
                    row[c] = max(known[r["ship_id"], c][max(earlier)])
            if row["length"] and row["width"] and row["ship_type"]:
                want.add((r["window_start"], *[row[c] for c in VESSEL_COLUMNS]))
    got = [tuple(r) for r in ingest.recover_incomplete_snapshots(spark, odd_dir, str(tmp_path / "vessel")).collect()]
    assert len(got) == len(want) > 100 and set(got) == want
    assert vessel_store(spark, str(tmp_path / "vessel")).read().count() == len({(r[1], r[4]) for r in got})


def test_reconciled_outcomes(spark, odd_dir, tmp_path):
    events = localize_bridge_events(read_table(spark, odd_dir, "bridge_events"))
    feed = [(r["event_time"], r["state"]) for r in events.where("event_time is not null").collect()]
    text = "%Y-%m-%d %H:%M:%S.%f +0000"
    end = max(t for t, _ in feed)
    # made-up log rows: frames at the edges of openings, one that is not over, long, reversed and unreadable ones
    openings = sorted(t for t, s in feed if s == 1)[:40]
    frames = [(t + dt.timedelta(minutes=m), t + dt.timedelta(minutes=m + 30)) for t in openings for m in (-31, -30, 0, 1)]
    frames += [(end, end + HORIZON), (end - HORIZON, end), (openings[0], openings[-1]), (openings[3], openings[0])]
    rows = [("open", "closed", a.strftime(text), b.strftime(text)) for a, b in frames]
    rows += [("open", "open", "soon", rows[0][3]), ("closed", "open", rows[0][2], "later")]
    log = read_table(spark, odd_dir, "bridge_predictions").union(spark.createDataFrame(rows, "a string, b string, c string, d string"))

    def outcome(r):
        try:
            a, b = (dt.datetime.strptime(r[c], "%Y-%m-%d %H:%M:%S.%f %z").replace(tzinfo=None) for c in ("datetime_from", "datetime_to"))
        except ValueError:
            return r["outcome"], False
        return ("open" if any(a <= t <= b and s == 1 for t, s in feed) else "closed", True) if end >= b else (r["outcome"], False)

    want = {(r["datetime_from"], r["datetime_to"], r["prediction"], r["outcome"], *outcome(r)) for r in log.collect()}
    found = reconciled_outcomes(log, events)
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    again = reconciled_outcomes(found.select("prediction", "outcome", "datetime_from", "datetime_to"), events)
    assert again.where("logged_outcome <> outcome").count() == 0
    monitoring.reconcile_prediction_outcomes(spark, odd_dir, str(tmp_path / "log"))
    assert prediction_log(spark, str(tmp_path / "log")).read().count() > 0


def test_rolling_profile_from_kept_summaries(spark, odd_dir, tmp_path):
    table = read_table(spark, odd_dir, "position_archive")
    rows = clean_archive(table).withColumn("day", F.to_date("event_time")).toPandas()
    got = archive.rolling_archive_profile(spark, odd_dir, summaries=str(tmp_path / "kept")).collect()
    days = sorted(set(rows["day"]))
    assert {(r["day"], r["column"]) for r in got} == {(d, c) for d in days for c in NUMERIC_COLUMNS}
    for r in got:
        inside = rows[(rows["day"] <= r["day"]) & (rows["day"] > r["day"] - dt.timedelta(days=7))]
        values = np.sort(inside[r["column"]].dropna().to_numpy(float))
        n = len(values)
        assert r["count"] == n and abs(r["distinct_approx"] - len(set(values))) <= 0.05 * len(set(values))
        for q in (0.25, 0.5, 0.75, 0.9):
            value = r[f"p{round(q * 100)}"]
            if n:
                low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
                assert low <= high and low - (0.01 * n + 1) <= q * n <= high + (0.01 * n + 1)
            else:
                assert value is None


def test_only_days_with_new_rows_are_summarised_again(spark, odd_dir, tmp_path):
    table = read_table(spark, odd_dir, "position_archive").where("time like '2025-03-0%'")
    old, new = table.where("time < '2025-03-07 12'"), table.where("time >= '2025-03-07 12'")
    store = summaries.summary_store(spark, str(tmp_path / "kept"))
    summaries.renew_summaries(store, old)
    before = {(r["day"], r["column"]): r["ranks"] for r in store.read().collect()}
    summaries.renew_summaries(store, table, new)
    after = {(r["day"], r["column"]): r for r in store.read().collect()}
    counts = {(r["day"], r["column"]): r["count"] for r in summaries.daily_summaries(table).collect()}
    assert {k: r["count"] for k, r in after.items()} == counts
    assert all(after[k]["ranks"] == v for k, v in before.items() if k[0] < dt.date(2025, 3, 7))


def away(p, a, b):
    """Distance of a point from a segment by a fine search along it."""
    return min(np.hypot(a[0] + k * (b[0] - a[0]) - p[0], a[1] + k * (b[1] - a[1]) - p[1]) for k in np.linspace(0, 1, 2001))


def test_dropped_points_lie_near_the_path():
    rng = random.Random(9)
    for n in (1, 2, 3, 40, 120):
        path = np.cumsum([[rng.gauss(0, 1), rng.gauss(0, 1)] for _ in range(n)], axis=0)
        kept = kept_points(path[:, 0], path[:, 1], 1.5)
        assert kept[0] == 0 and kept[-1] == n - 1
        for a, b in zip(kept, kept[1:]):
            assert all(away(path[i], path[a], path[b]) <= 1.5 + 1e-3 for i in range(a + 1, b))
    still = np.zeros(5)
    assert kept_points(still, still, 0.1) == [0, 4]
    assert kept_points(np.array([0, 1, 2, 3, 0.0]), np.array([0, 5, 0, 5, 0.0]), 1.0) == [0, 1, 2, 3, 4]


def test_simplified_tracks_of_an_archive(spark, odd_dir):
    points = defaultdict(list)
    for r in clean_archive(read_table(spark, odd_dir, "position_archive")).collect():
        if r["latitude"] is not None and r["longitude"] is not None and np.isfinite([r["latitude"], r["longitude"]]).all():
            points[r["ship_id"], r["event_time"].date()].append((r["event_time"], r["time"], r["longitude"], r["latitude"]))
    got = archive.simplified_tracks(spark, odd_dir).collect()
    assert {(r["ship_id"], r["day"]): r["n_points"] for r in got} == {k: len(v) for k, v in points.items()}
    for r in got:
        line = [p[2:] for p in sorted(points[r["ship_id"], r["day"]])]
        assert (r["path"] is None) == (len(line) == 1)
        if r["path"]:
            kept = [tuple(p) for p in r["path"]]
            x, y = (np.array(c) for c in zip(*line))
            assert kept == [line[i] for i in kept_points(x, y, 0.001)]


def test_ship_register(spark, odd_dir):
    merged = merge.merge_windows(valid_messages(read_table(spark, odd_dir, "ais_messages")), with_type_counts=False)
    both = [df.select("ship_id", "time", "ship_name", "ship_type", "length", "width") for df in (merged, read_table(spark, odd_dir, "position_archive"))]
    seen = defaultdict(lambda: defaultdict(list))
    for r in both[0].union(both[1]).withColumn("at", parse_ais_time("time")).where("at is not null").collect():
        if r["ship_name"] is not None and "@" not in r["ship_name"] and r["ship_name"].strip():
            seen[r["ship_id"], "ship_name"][r["at"]].append(r["ship_name"].strip())
        for c in ("ship_type", "length", "width"):
            if r[c]:
                seen[r["ship_id"], c][r["at"]].append(r[c])
    want = set()
    for (ship, attribute), values in seen.items():
        runs = []
        for at in sorted(values):
            value = str(max(values[at]))
            if runs and runs[-1][0] == value:
                runs[-1][2:] = [at, runs[-1][3] + 1]
            else:
                runs.append([value, at, at, 1])
        for (value, start, end, n), following in zip(runs, [*runs[1:], None]):
            want.add((ship, attribute, value, start, end, following and following[1], n))
    got = [tuple(r) for r in ingest.ship_register(spark, odd_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_road_blocked_hours(spark, odd_dir):
    events = localize_bridge_events(read_table(spark, odd_dir, "bridge_events")).where("event_time is not null and state in (0, 1)")
    moves = sorted((r["event_time"], r["event_id"], r["state"]) for r in events.collect())
    local = lambda t: t.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("Europe/Stockholm"))
    cell = lambda t: (local(t).isoweekday(), local(t).hour)
    openings, blocked, observed = Counter(), Counter(), Counter()

    def spend(a, b, into):
        while a < b:
            end = min(b, floor(a, 60) + dt.timedelta(hours=1))
            into[cell(a)] += int((end - a).total_seconds())
            a = end

    for (t, _, state), following in zip(moves, [*moves[1:], None]):
        openings[cell(t)] += state
        if state and following and not following[2]:
            spend(t, following[0], blocked)
    spend(moves[0][0], moves[-1][0], observed)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in traffic.road_blocked_hours(spark, odd_dir).collect()}
    assert len(got) == 168 and sum(blocked.values()) > 0
    for k, (n, b, o, share) in got.items():
        assert (n, b, o) == (openings[k], blocked[k], observed[k]) and share == (pytest.approx(b / o) if o else None)


def test_live_features_equal_a_table_built_at_the_time(spark, odd_dir):
    vessel, events = (read_table(spark, odd_dir, t) for t in ("vessel", "bridge_events"))
    live = {r["time"]: r for r in live_features(vessel, events).collect()}
    full = sorted(r["time"] for r in build_features(vessel, events).select("time").collect())
    assert len(live) > 100 and set(live) <= set(full)
    rng = random.Random(3)
    for t in [*rng.sample(sorted(live), 3), *rng.sample(sorted(set(full) - set(live)), 1)]:
        known = vessel.where(parse_ais_time("time") < F.lit(t + STEP))
        row = build_features(known, events).where(F.col("time") == F.lit(t)).collect()
        assert (row[0] if row else None) == live.get(t)
