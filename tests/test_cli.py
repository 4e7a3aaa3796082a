import pytest

from stratus.__main__ import parse_args


def test_method_is_checked_before_any_work():
    with pytest.raises(SystemExit):
        parse_args(["train", "/nowhere", "--method", "decision-tree"])
    assert parse_args(["train", "/t", "--method", "mlp"]).method == "mlp"


def test_prepare_arguments():
    args = parse_args(["prepare", "/t", "--seed", "7"])
    assert (args.command, args.tables, args.seed, args.station) == ("prepare", "/t", 7, None)
    assert parse_args(["prepare", "/t", "--station", "a", "--station", "b"]).station == ["a", "b"]
