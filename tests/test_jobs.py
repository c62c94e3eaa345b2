"""End-to-end jobs: keyed writes, idempotent re-runs, registry and monitoring log."""

from __future__ import annotations

from pyspark.sql import functions as F

from bascule.plans import jobs
from bascule.sources.partitioned import feature_store, prediction_log, vessel_store
from bascule.sources.tables import read_table


def test_backfill_then_features_then_train_then_score(spark, sf_dir, tmp_path):
    root = str(tmp_path)
    archive = read_table(spark, sf_dir, "position_archive")
    archive.write.option("header", True).option("ignoreLeadingWhiteSpace", False) \
           .option("ignoreTrailingWhiteSpace", False).csv(f"{root}/archive_csv")
    store = f"{root}/vessel"
    seed = read_table(spark, sf_dir, "vessel")
    vessel_store(spark, store).upsert(seed)

    first = jobs.backfill_job(spark, f"{root}/archive_csv", store)
    assert first["written"] and first["missing_keys"] > 0
    assert first["stored_keys"] + first["missing_keys"] == first["archive_keys"]
    second = jobs.backfill_job(spark, f"{root}/archive_csv", store)
    assert not second["written"] and second["missing_keys"] == 0
    after = vessel_store(spark, store).read()
    assert after.count() == seed.count() + first["missing_keys"]
    padded = after.join(archive.select("ship_id", "time"), ["ship_id", "time"]).count()
    assert padded >= first["archive_keys"] - 0

    events = f"{root}/bridge_events"
    read_table(spark, sf_dir, "bridge_events").write.parquet(events)
    feats = f"{root}/vessel_processed"
    r1 = jobs.feature_job(spark, store, events, feats)
    r2 = jobs.feature_job(spark, store, events, feats)
    assert r1["feature_rows"] == r2["feature_rows"] > 0
    table = feature_store(spark, feats).read()
    assert table.count() == r1["feature_rows"]
    assert table.select("time").distinct().count() == table.count()

    registry = f"{root}/registry"
    t = jobs.train_job(spark, feats, registry, rounds=5)
    assert t["version"] == 1 and len(t["confusion_matrix"]) == 4
    log = f"{root}/bridge_predictions"
    prediction_log(spark, log).upsert(read_table(spark, sf_dir, "bridge_predictions"))
    s1 = jobs.inference_job(spark, feats, log, registry)
    s2 = jobs.inference_job(spark, feats, log, registry)
    assert s1["new_row"]["datetime_from"] == s2["new_row"]["datetime_from"]
    history = prediction_log(spark, log).read()
    assert history.where(F.col("datetime_from") == s1["new_row"]["datetime_from"]).count() == 1
    assert s2["recent"][0]["datetime_from"] >= s1["new_row"]["datetime_from"]
    rep = jobs.monitoring_report(spark, log)
    assert rep["accuracy"]["rows"] == history.count()
