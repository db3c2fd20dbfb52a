"""Tests for the CLI commands, run against the test SparkSession."""

import pytest

from cellweave import cli, read_text
from tests import brute_force
from tests.support import collect_cells, read_output_lines, write_lines


def read_matrices(spark, directory, *names):
    return [collect_cells(read_text(spark, f"{directory}/{name}")) for name in names]


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    """Return a function that runs a CLI command, replacing ``@`` with ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda line: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in line.split()]
    )


@pytest.mark.parametrize(
    "line",
    [
        "",
        "multiply a b",
        "multiply a b c d",
        "multiply a b c --strategy fastest",
        "multiply a b c --blocks 8",
        "generate-square 0 0.5 out",
        "generate-square 5 1.5 out",
        "generate-square five 0.5 out",
        "generate-tagged 5 5 0.5 out",
        "cross-check",
        "cross-check --size 5",
        "cross-check --operands a b --size 5 --density 0.5",
        "chain a --store s --output o",
        "follow cells a b --right r",
        "query no_such_query data",
        "query pagerank data --store s",
    ],
)
def test_invalid_arguments_are_rejected(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == 2


def test_generated_operands_are_multiplied(spark, run, tmp_path, capsys):
    assert run("generate-tagged 20 15 10 0.3 @") == 0
    assert run("multiply @/left @/right @/product") == 0
    left, right, product = read_matrices(spark, tmp_path, "left", "right", "product")
    assert product == brute_force.product(left, right) != {}
    assert {line[:3] for line in read_output_lines(tmp_path / "right")} == {"(R,"}
    assert run("generate-tagged 20 15 10 0.3 @") == 1
    assert "already exists" in capsys.readouterr().err


def test_missing_operand_is_reported(run, capsys):
    assert run("multiply @/missing @/missing @/product") == 1
    assert "does not exist" in capsys.readouterr().err


def test_square_operands_are_overwritten_and_chain_multiplied(spark, run, tmp_path):
    assert run("generate-square 30 0.5 @") == run("generate-square 4 1 @") == 0
    assert run("chain @/a @/b @/a --store @/steps --output @/product") == 0
    a, b, product = read_matrices(spark, tmp_path, "a", "b", "product")
    assert len(a) == 16
    assert product == brute_force.product(a, b, a)


@pytest.mark.parametrize("operands", ["--size 30 --density 0.1", "--operands @ @"])
def test_cross_check_prints_report(run, tmp_path, capsys, operands):
    write_lines(tmp_path, "(0,0,2)")
    assert run(f"cross-check {operands}") == 0
    assert "row_block_pruned" in capsys.readouterr().out


def test_text_is_imported_and_exported(run, tmp_path):
    write_lines(tmp_path / "in/a", "(1,2,3)", "[L,1,2,4]")
    assert run("import-text @/in @/table") == 0
    assert run("export-text @/table/entries/folder=a @/out --tag R --single-file") == 0
    assert read_output_lines(tmp_path / "out") == ["(R,1,2,7)"]


def test_follow_lines_ingests_text_files(spark, run, tmp_path):
    write_lines(tmp_path / "in/a", "(1,2,3)")
    assert run("follow lines @/in @/store") == 0
    assert collect_cells(cli.LineIngest(spark, f"{tmp_path}/store").cells()) == {
        (1, 2): 3
    }


def test_query_retains_store_and_saves_result(spark, run, tmp_path, awkward):
    assert (
        run(f"query split_row_blocks {awkward.folder} --store @/blocks --save @/result")
        == 0
    )
    assert collect_cells(spark.read.parquet(f"{tmp_path}/result")) == awkward.matrix(
        "left"
    )
    assert (tmp_path / "blocks/block=3").is_dir()
