"""Each command of ``python -m bascule`` on small tables."""

from __future__ import annotations

import json

import pytest

from bascule import __main__ as command
from bascule.sources.partitioned import vessel_store
from bascule.sources.tables import read_table, table_path


def run(capsys, *args) -> dict:
    command.main([str(a) for a in args])
    return json.loads(capsys.readouterr().out.strip().splitlines()[-1])


def test_every_command_runs_on_the_results_of_the_one_before(spark, sf_dir, tmp_path, capsys):
    store, features, registry = tmp_path / "vessel", tmp_path / "features", tmp_path / "registry"
    vessel_store(spark, str(store)).upsert(read_table(spark, sf_dir, "vessel"))
    collected = run(capsys, "collect", "--landing", table_path(sf_dir, "ais_messages"), "--out", tmp_path / "collected",
                    "--store", store, "--timeout", 40)
    assert collected == {"failed_store_batches": []}
    archive = table_path(sf_dir, "position_archive")
    assert run(capsys, "backfill", "--archive", archive, "--store", store)["written"]
    assert run(capsys, "features", "--vessel", store, "--events", table_path(sf_dir, "bridge_events"), "--out", features)["feature_rows"] > 0
    assert run(capsys, "train", "--features", features, "--registry", registry, "--rounds", 3)["version"] == 1
    scored = run(capsys, "score", "--features", features, "--log", tmp_path / "log", "--registry", registry)
    assert scored["new_row"]["prediction"] in ("open", "closed")


def test_unknown_commands_are_refused():
    with pytest.raises(SystemExit):
        command.main(["sail"])
