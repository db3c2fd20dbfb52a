"""Tests for the text readers and writers and the jobs that use them."""

import pytest

from cellweave import STRATEGIES, read_text, write_text, write_text_file
from cellweave.jobs.text import export_pair, multiply_folders, multiply_square_folders
from cellweave.sources.text import parse_lines, read_folder_lines
from tests.support import (
    LONG_MAX,
    collect_cells,
    create_matrix_df,
    collect_by_key,
    read_output_lines,
    table,
    write_lines,
)

ACCEPTED = {
    "(0,2,3)": (0, 2, 3),
    "(L,0,2,3)": (0, 2, 3),
    "[Ä,1,1,-4]": (1, 1, -4),
    "𝄞,1,1,1𝄞": (1, 1, 1),
    "(9,0,2,3)": (0, 2, 3),
    "(L,0,2,3,99,,x)": (0, 2, 3),
    "(L, 0,+2 , 3 )": (0, 2, 3),
    f"(-0,{'0' * 30}7,{-LONG_MAX - 1})": (0, 7, -LONG_MAX - 1),
    f"({LONG_MAX},0,0)": (LONG_MAX, 0, 0),
}
# Synthetic malformed lines, keyed by expected rejection reason.
REJECTED = {
    "ends in a digit": ["L,0,2,35", "(0,2,3"],
    "fewer than three fields": ["", "(", "()", "(1,2)", None],
    "negative index": ["(-1,0,1)", "(L,0,-1,1)"],
    "not a 64-bit integer": [
        "(L,0,2)",
        "(0,2,3,)",
        "(0,,3)",
        "(0,2,3) ",
        "(0,2,1.0)",
        "(0,2,1e3)",
        "(0,2,1 1)",
        "(0,2,+)",
        "(0,2,\t3)",
        "(0,2,3\n)",
        "(0,2,３)",
        "(0,2,null)",
        f"(0,2,{LONG_MAX + 1})",
    ],
}


def test_every_line_is_parsed_or_rejected_with_reason(spark):
    expected = {line: (*entry, None) for line, entry in ACCEPTED.items()}
    expected |= {
        line: (None, None, None, reason)
        for reason, lines in REJECTED.items()
        for line in lines
    }
    lines_df = table(spark, [(line,) for line in expected], "line string")
    assert collect_by_key(parse_lines(lines_df)) == expected


@pytest.mark.parametrize(("tag", "line"), [(None, "(1,2,0)"), ("L", "(L,1,2,0)")])
def test_text_round_trip(spark, tmp_path, tag, line):
    matrix = {(1, 2): 0, (LONG_MAX, 0): -LONG_MAX - 1}
    write_text(create_matrix_df(spark, matrix), f"{tmp_path}/out", tag)
    assert line in read_output_lines(tmp_path / "out")
    assert collect_cells(read_text(spark, f"{tmp_path}/out")) == matrix
    with pytest.raises(FileExistsError):
        write_text(create_matrix_df(spark, matrix), f"{tmp_path}/out", tag)


def test_write_rejects_tag_containing_delimiter(spark, tmp_path):
    with pytest.raises(ValueError, match="comma"):
        write_text(create_matrix_df(spark, {}), f"{tmp_path}/out", tag="L,R")


def test_read_error_includes_malformed_line(spark, tmp_path):
    # The non-integer value is deliberately invalid test data.
    folder = write_lines(tmp_path / "in", "(0,0,1)", "(0,0,1.5)")
    with pytest.raises(Exception, match=r"cannot read line '\(0,0,1.5\)'"):
        read_text(spark, folder).collect()


def test_subfolder_names_are_preserved(spark, tmp_path):
    names = ["left", "Left", "a b+c%20"]
    for name in names:
        write_lines(tmp_path / name, name)
    assert collect_by_key(read_folder_lines(spark.read, str(tmp_path))) == {
        name: name for name in names
    }


def test_single_file_write_overwrites_previous_output(spark, tmp_path):
    for matrix in ({(n, n): n for n in range(50)}, {}, {(1, 1): 2}):
        write_text_file(create_matrix_df(spark, matrix), str(tmp_path))
        assert collect_cells(read_text(spark, str(tmp_path))) == matrix
        assert [path.name for path in tmp_path.glob("[!.]*")] == ["part-00000"]


def test_failed_write_preserves_previous_output(spark, tmp_path):
    write_text_file(create_matrix_df(spark, {(1, 1): 2}), str(tmp_path))
    overflow_df = spark.range(3).selectExpr(
        "id as i", "id as j", f"id * {LONG_MAX} as v"
    )
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        write_text_file(overflow_df, str(tmp_path))
    assert read_output_lines(tmp_path) == ["(1,1,2)"]


def test_single_file_write_does_not_overwrite_unrelated_data(spark, tmp_path):
    folder = write_lines(tmp_path, "(5,5,5)")
    with pytest.raises(FileExistsError):
        write_text_file(create_matrix_df(spark, {}), folder)
    assert read_output_lines(tmp_path) == ["(5,5,5)"]


def test_export_pair_leaves_no_partial_output(spark, tmp_path):
    (tmp_path / "right").mkdir()
    with pytest.raises(FileExistsError):
        export_pair(
            create_matrix_df(spark, {}), create_matrix_df(spark, {}), str(tmp_path)
        )
    assert not (tmp_path / "left").exists()


@pytest.fixture
def operands(tmp_path):
    # The last line is deliberately truncated test data.
    left_path = write_lines(
        tmp_path / "left", "(L,0,0,2)", "(L,0,0,2)", "(0,1,1)", "(L,1,1,3)"
    )
    return left_path, write_lines(
        tmp_path / "right", "(R,0,5,1)", "(R,1,5,-4)", "(R,1,6,1"
    )


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_job_writes_product_and_quarantines_malformed_lines(
    spark, tmp_path, operands, strategy
):
    assert multiply_folders(spark, *operands, f"{tmp_path}/out", strategy) == 1
    assert read_output_lines(tmp_path / "out") == ["(0,5,0)", "(1,5,-12)"]
    rejected = spark.read.parquet(f"{tmp_path}/out-rejected").collect()
    assert rejected == [("right", "(R,1,6,1", "ends in a digit")]


def test_strict_mode_reports_malformed_line_and_writes_nothing(
    spark, tmp_path, operands
):
    with pytest.raises(ValueError, match=r"'\(R,1,6,1' of the right operand"):
        multiply_folders(spark, *operands, f"{tmp_path}/out", strict=True)
    assert not list(tmp_path.glob("out*"))


def test_job_raises_if_output_exists(spark, operands):
    with pytest.raises(FileExistsError):
        multiply_folders(spark, *operands, operands[0])


def test_failed_job_leaves_no_output_and_can_be_rerun(spark, tmp_path, operands):
    overflow_path = write_lines(tmp_path / "huge", f"(0,1,{LONG_MAX})")
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        multiply_folders(spark, overflow_path, operands[1], f"{tmp_path}/out")
    assert not (tmp_path / "out").exists() and not (tmp_path / "out-rejected").exists()
    multiply_folders(spark, *operands, f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == ["(0,5,0)", "(1,5,-12)"]
    with pytest.raises(FileExistsError):
        multiply_folders(spark, *operands, f"{tmp_path}/out")


def test_out_of_bounds_cells_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    left_path = write_lines(
        tmp_path / "left", "(0,5999,2)", "(6000,5999,1)", "(6000,5999,3)"
    )
    right_path = write_lines(tmp_path / "right", "(5999,1,5)")
    with pytest.raises(ValueError, match=r"cell \(6000,5999\) of the left operand"):
        multiply_square_folders(
            spark, left_path, right_path, f"{tmp_path}/out", strict=True
        )
    assert multiply_square_folders(spark, left_path, right_path, f"{tmp_path}/out") == 1
    assert read_output_lines(tmp_path / "out") == ["(0,1,10)"]
    assert collect_cells(spark.read.parquet(f"{tmp_path}/out-rejected")) == {
        (6000, 5999): 4
    }
    assert (
        multiply_folders(
            spark, left_path, right_path, f"{tmp_path}/tall", shape=(6001, 6000, 2)
        )
        == 0
    )
