"""Tests for the command-line interface."""

import json

import pytest

from careloom import cli


def test_parser_exits_when_required_option_is_missing():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["diff_tables", "old", "--newer", "new"])
