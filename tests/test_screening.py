"""End-to-end pipeline runs from a CSV folder, their persisted outputs, and reruns."""

import shutil

import numpy as np
import pytest

from tests.raw_data import write_raw_csv_folder
from wattscreen import cli
from wattscreen.operators.features import build_forecast_features
from wattscreen.operators.linking import link_england
from wattscreen.sources.warehouse import Warehouse

MULTILINE_OPTIONS = {"multiLine": "true"}


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return write_raw_csv_folder(tmp_path_factory.mktemp("raw"))


@pytest.fixture(scope="module")
def finished(spark, raw_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("run"))
    assert cli.main(["screen", raw_dir, output_dir, "--csv", "multiLine", "true"]) == 0
    return Warehouse(spark, output_dir)


def test_cli_writes_output_or_reports_missing_inputs(
    spark, odd_dir, warehouse, tmp_path, capsys
):
    assert cli.main(["job", "cleaning_audit", odd_dir, warehouse.root.path]) == 0
    assert warehouse.table("cleaning_audit").read().count() == 6
    assert cli.main(["screen", str(tmp_path / "nowhere"), warehouse.root.path]) == 1
    assert "onspd" in capsys.readouterr().err
