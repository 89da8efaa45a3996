"""End-to-end tests for the study (CSV inputs, small models) and the CLI."""

from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from wagescope.cli import main


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["study", "--source", "a=/no/such.csv"],
            "Stage 'clean' failed: The input /no/such.csv does not exist.",
        ),
        (["study", "--stages", "model"], "run the stage 'clean' first"),
    ],
)
def test_missing_input_exits_with_error_message(tmp_path, capsys, arguments, message):
    assert main([*arguments, "--output", str(tmp_path)]) == 1
    assert message in capsys.readouterr().err
