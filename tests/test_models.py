"""Classifier training, registry round trip and hold-out metrics."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bascule.constants import LABEL, MODEL_NAME
from bascule.ml import model as ML
from bascule.ml.backtest import backtest
from bascule.ml.registry import ModelRegistry
from bascule.operators import evaluation as E
from bascule.operators.features import FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS, build_features
from bascule.plans import models as P
from bascule.sources.partitioned import feature_store, prediction_log
from bascule.sources.tables import merge_by_key, read_table
from bascule.streaming.collector import collected_snapshots_batch


@pytest.fixture(scope="module")
def planted(spark):
    """A made-up feature table whose label is 1 exactly when moving_boats_count >= 3."""
    rng = random.Random(7)
    rows = []
    start = dt.datetime(2025, 3, 1)
    for i in range(600):
        values = {c: rng.randint(0, 5) for c in FEATURE_COLUMNS}
        for c in FEATURE_COLUMNS:
            if c.startswith("average_"):
                values[c] = float(rng.randint(5, 200))
        label = 1 if values["moving_boats_count"] >= 3 else 0
        rows.append((start + dt.timedelta(minutes=15 * i), *[values[c] for c in FEATURE_COLUMNS[:7]], label,
                     *[values[c] for c in FEATURE_COLUMNS[7:]]))
    schema = ", ".join(f"{c} {'timestamp' if c == 'time' else 'double' if 'average' in c else 'int' if c == LABEL else 'bigint'}"
                       for c in FEATURE_TABLE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_learns_a_planted_signal_and_survives_save_and_load(spark, planted, tmp_path):
    model = ML.fit(planted, rounds=10, max_depth=3, pos_weight=1.0)
    scored = ML.score(model, planted)
    acc = E.accuracy_report(scored.select(F.col(LABEL).alias("actual"),
                                          F.col("prediction").alias("predicted"))).first()
    assert acc["accuracy"] > 0.95
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    row = registry.register("m", model, acc["accuracy"], 0.0, 600, 0, list(FEATURE_COLUMNS), LABEL).first()
    assert row["version"] == 1
    loaded, version = registry.load("m")
    assert version == 1
    again = ML.score(loaded, planted).select("time", "prediction", "probability")
    before = {r["time"]: (r["prediction"], r["probability"]) for r in scored.collect()}
    for r in again.collect():
        assert before[r["time"]][0] == r["prediction"]
        assert before[r["time"]][1] == pytest.approx(r["probability"], abs=1e-12)
    assert all((p == 1) == (prob > 0.5) for p, prob in before.values())
    imp = ML.importances(loaded)
    assert [p for p, _, _ in imp] == list(range(1, 43))
    assert sum(v for _, _, v in imp) == pytest.approx(1.0)
    assert max(imp, key=lambda x: x[2])[1] == "moving_boats_count"
    model2 = ML.fit(planted, rounds=5, max_depth=2, pos_weight=1.0)
    assert registry.register("m", model2, 0.0, 0.0, 600, 0, list(FEATURE_COLUMNS), LABEL).first()["version"] == 2


def test_stratified_folds_cover_every_row_once_and_balance_classes(planted):
    folds = ML.stratified_folds(planted, 5)
    counts = {(r[LABEL], r["fold"]): r["count"] for r in folds.groupBy(LABEL, "fold").count().collect()}
    for label in (0, 1):
        sizes = [counts.get((label, f), 0) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    assert folds.count() == planted.count()


def test_registered_metrics_equal_those_recomputed_from_the_saved_model(spark, sf_dir):
    registry = ModelRegistry(spark)
    table = P.feature_table(spark, sf_dir)
    row, scored = P.train_classifier(spark, table, registry, rounds=10)
    r = row.first()
    model, _ = registry.load(r["name"], r["version"])
    test = P.with_split(table).where(F.col("split") == "test")
    again = ML.score(model, test).select(F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"))
    acc = E.accuracy_report(again).first()
    f1w = E.classification_report(again).where("label = 'weighted avg'").first()["f1"]
    assert r["accuracy"] == pytest.approx(acc["accuracy"])
    assert r["f1_weighted"] == pytest.approx(f1w)
    assert r["n_test"] == test.count() and r["n_train"] + r["n_test"] == table.count()
    assert r["features"] == list(FEATURE_COLUMNS)


def test_registry_lists_every_registered_version(spark, planted, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "versions"))
    assert registry.versions(MODEL_NAME).collect() == [] and registry.latest_version(MODEL_NAME) is None
    for _ in range(2):
        P.train_classifier(spark, planted, registry, rounds=2)
    assert sorted(r["version"] for r in registry.versions(MODEL_NAME).collect()) == [1, 2]


def test_tuning_ranks_a_small_grid_and_registers_the_best_with_holdout_metrics(spark, planted, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "tuned"))
    ranked = P.tune_classifier(spark, planted, registry, rounds=2, learning_rates=[0.1], depths=[1, 2],
                               pos_weights=[1.0], folds=2).collect()
    assert [r["rank"] for r in ranked] == [1, 2] and ranked[0]["mean_f1"] >= ranked[1]["mean_f1"]
    version = registry.versions().first()
    assert f"depth={ranked[0]['max_depth']}" in version["description"]
    assert 0 < version["accuracy"] <= 1 and version["n_test"] > 0


def test_scoring_queries_share_one_registered_model(spark, sf_dir):
    scored = P.batch_score_features(spark, sf_dir)
    assert scored.count() == P.feature_table(spark, sf_dir).count()
    assert P.feature_importance(spark, sf_dir).count() == 42
    assert P.holdout_evaluation(spark, sf_dir).where("label = 'weighted avg'").count() == 1
    assert P.score_latest_bridge_state(spark, sf_dir).count() == 4


def test_backtest_learns_from_the_past_only(spark, planted):
    found, last = backtest(planted.cache(), rounds=8, max_depth=3, pos_weight=1.0)
    rows = sorted(planted.select("time", LABEL).collect())
    got = {r["block"]: r for r in found.collect()}
    assert sorted(got) == [2, 3, 4, 5] and last is not None
    for block, r in got.items():
        test = [x for i, x in enumerate(rows) if 5 * i // len(rows) + 1 == block]
        known = [x for x in rows if x["time"] + dt.timedelta(minutes=30) < test[0]["time"]]
        assert (r["test_from"], r["test_to"], r["n_test"], r["n_train"]) == (test[0]["time"], test[-1]["time"], len(test), len(known))
        assert r["positives"] == sum(x[LABEL] for x in test) and r["accuracy"] > 0.95
        p, q = r["true_positives"] / r["predicted_positives"], r["true_positives"] / r["positives"]
        assert (r["precision"], r["recall"], r["f1"]) == pytest.approx((p, q, 2 * p * q / (p + q)))


def test_backtest_with_one_class_or_without_rows(spark, planted):
    one = planted.withColumn(LABEL, F.lit(0)).cache()
    found, last = backtest(one, rounds=2)
    assert last is None and all(r["accuracy"] == 1 and r["f1"] == 0 for r in found.collect())
    assert backtest(one.limit(0))[0].collect() == []


def test_forecasts_from_a_landing_equal_a_full_rebuild(spark, sf_dir, tmp_path):
    vessel, events = (read_table(spark, sf_dir, t) for t in ("vessel", "bridge_events"))
    snapshots = collected_snapshots_batch(read_table(spark, sf_dir, "ais_messages")).cache()
    store = merge_by_key(vessel, snapshots.select(*vessel.columns).dropDuplicates(["ship_id", "time"]), ["ship_id", "time"])
    whole = build_features(store, events).cache()
    model = ML.fit(whole, rounds=3, max_depth=3)
    got = P.forecast_since(spark, snapshots, vessel, events, model, str(tmp_path))
    start = snapshots.agg(F.min("window_start")).first()[0]
    start -= dt.timedelta(minutes=start.minute % 15)
    later = whole.where(F.col("time") >= F.lit(start))
    want = {r["time"]: r for r in ML.score(model, later).collect()}
    rows = got.collect()
    assert len(rows) == len(want) > 0
    for r in rows:
        w = want[r["time"]]
        assert (r[LABEL], r["prediction"]) == (w[LABEL], w["prediction"]) and r["probability"] == pytest.approx(w["probability"])
    assert sorted(map(str, feature_store(spark, f"{tmp_path}/vessel_processed").read().collect())) == sorted(map(str, later.collect()))
    assert prediction_log(spark, f"{tmp_path}/bridge_predictions").read().count() == len(want)
    none = P.forecast_since(spark, snapshots.limit(0), vessel, events, model, f"{tmp_path}/none")
    assert none.collect() == []
