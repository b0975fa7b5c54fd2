"""Test the command-line interface."""

import pytest

from barcast import cli
from barcast.models.store import load_model


def test_help_prints_usage_for_every_job(capsys):
    for args in [[], *([job.__name__.replace("_", "-")] for job in cli.JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
        assert "usage: barcast" in capsys.readouterr().out
