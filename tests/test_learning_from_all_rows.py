"""Tests for forest jobs as they run on large tables: no sampling, with shared passes over the data."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tablewood import cli
from tablewood.plans.passengers import models as passengers
from tests.support import weighted_f1

SURVIVAL_SETTINGS = replace(passengers.SURVIVAL_FOREST, trees=4, grove_rows=0)


def test_download_command_disables_sampling(spark, monkeypatch):
    captured_kwargs = {}
    monkeypatch.setattr(
        cli,
        "predict_from_downloads",
        lambda _, **kwargs: captured_kwargs.update(kwargs),
    )
    cli.main(["categories-from-downloads", *"abcdef"], spark)
    assert [settings.max_rows for settings in captured_kwargs["grid"]] == [None, None]
