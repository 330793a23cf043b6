import pytest

from tallyhouse import cli
from tallyhouse.jobs import JOBS
from tests.support import rows


def test_missing_input_returns_exit_code_one(spark, tmp_path, caplog):
    assert cli.main(["ledger_clean", str(tmp_path)]) == 1
    assert "lancamentos is missing" in caplog.text


@pytest.mark.parametrize(
    "arguments",
    [
        ["stream_ledger_load", "tables", "--warehouse", "warehouse"],
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(arguments)


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--warehouse" in capsys.readouterr().out
