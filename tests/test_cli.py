"""Test the command-line interface."""

import pytest

from millrace.cli import main
from millrace.plans.claims.sql import ENRICH_CLAIMS


@pytest.mark.parametrize(
    "arguments",
    [["run", "typo"], ["run", "table_profile"], ["run", "table_profile", "/data"]],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "usage" in capsys.readouterr().err
