"""Tests for the command-line interface."""

import json

import pytest

from newsgauge.cli import build_parser, discover_commands
from newsgauge.models.grids import ForestGrid


def test_every_command_prints_help(capsys):
    parser = build_parser()
    assert "run_event_branch" in parser.format_help()
    for name in discover_commands():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out


def test_grid_option_is_parsed_from_json():
    args = build_parser().parse_args(
        ["forest_grid_search", "--data-dir", "x", "--grid", '{"trees": [5]}']
    )
    assert args.grid == ForestGrid(trees=(5,))
