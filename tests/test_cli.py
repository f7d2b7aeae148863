"""Tests for the CLI and settings file parsing."""

from __future__ import annotations

import json
from datetime import date

import pytest

from cartferry import Settings
from cartferry.cli import main
from cartferry.jobs import JOBS
from tests.tiny_shop import make_tiny_tables


def test_settings_are_read_from_json():
    overrides = {
        "run_date": "2030-05-01",
        "attribute_ids": {"handle": 970},
        "product_types": {"4": "Bar"},
        "product_metafields": [{"attribute_id": 1, "namespace": "n", "key": "k"}],
    }
    settings = Settings.from_json(json.dumps(overrides))
    assert (settings.run_date, settings.product_types) == (date(2030, 5, 1), {4: "Bar"})
    assert (settings.attribute_ids["handle"], settings.attribute_ids["title"]) == (
        970,
        71,
    )
    assert settings.product_metafields[0].key == "k"


@pytest.mark.parametrize("text", ['{"vendr": "x"}', '{"run_date": "2025-02-30"}'])
def test_settings_reject_unknown_keys_and_invalid_values(text):
    with pytest.raises((TypeError, ValueError)):
        Settings.from_json(text)


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_migrate_stages_and_delivers_in_separate_runs(shop_with, workspace, capsys):
    base_args = [
        "migrate",
        "--source",
        shop_with(**make_tiny_tables()),
        "--workspace",
        workspace,
    ]
    with pytest.raises(SystemExit, match="--dry-run"):
        main(base_args)
    main([*base_args, "--entities", "product", "--mode", "stage"])
    assert "|product|1|0|" in capsys.readouterr().out.replace(" ", "")
    main([*base_args, "--entities", "product", "--mode", "deliver", "--dry-run"])
    assert "|product|1|1|" in capsys.readouterr().out.replace(" ", "")
