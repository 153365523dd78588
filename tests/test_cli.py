"""Tests for the command-line interface."""

import json
import shutil

import pytest
from scoreloom.cli import main


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_rejects_incomplete_request_arguments(command, tmp_path):
    with pytest.raises(SystemExit):
        command("run", "--output", tmp_path, "--start", "P01")
