"""Command-line interface.

Invalid arguments exit with status 2 before Spark starts. A rejected job exits with status 1.
"""

import inspect
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cellweave.jobs.cross_check import StrategyMismatchError, cross_check
from cellweave.jobs.generate import (
    generate_square_matrices,
    write_square_pair,
    write_tagged_pair,
)
from cellweave.jobs.resumable import multiply_chain
from cellweave.jobs.text import DEFAULT_SIZE, import_lines, multiply_folders
from cellweave.operators.cells import to_cells
from cellweave.operators.multiply import STRATEGIES, validate_strategy
from cellweave.queries.catalog import QUERIES
from cellweave.session import build_session
from cellweave.sources.tables import UPDATE_SCHEMA, stream_reader
from cellweave.sources.text import (
    read_folder_lines,
    read_text,
    write_text,
    write_text_file,
)
from cellweave.streaming.activity import BlockActivity
from cellweave.streaming.cells import LineIngest, StreamingOperands
from cellweave.streaming.products import FixedRightProduct, TwoSidedProduct

FEED_FOLLOWERS = {
    "cells": StreamingOperands,
    "product": TwoSidedProduct,
    "activity": BlockActivity,
}


def _multiply(spark: SparkSession, args: Namespace) -> None:
    """Multiply two text matrices into a new text folder."""
    shape = (args.size,) * 3 if args.size else args.shape
    options = (args.strategy, args.blocks, args.strict, args.quarantine, shape)
    multiply_folders(spark, args.left, args.right, args.output, *options)


def _generate_square(spark: SparkSession, args: Namespace) -> None:
    """Write two random square matrices, one text file each, replacing earlier ones."""
    write_square_pair(spark, args.size, args.density, args.output, args.seed)


def _generate_tagged(spark: SparkSession, args: Namespace) -> None:
    """Write a conformable pair of random matrices as new tagged text folders."""
    write_tagged_pair(
        spark, args.rows, args.inner, args.cols, args.fill, args.output, args.seed
    )


def _cross_check(spark: SparkSession, args: Namespace) -> None:
    """Check that all strategies agree, on stored operands or on random square ones."""
    if args.operands:
        left, right = (_read_matrix(spark, path, args.format) for path in args.operands)
    else:
        left, right = generate_square_matrices(
            spark, args.size, args.density, args.seed
        ).values()
    cross_check(left, right, args.blocks).show()


def _import_text(spark: SparkSession, args: Namespace) -> None:
    """Load the text matrices in the subfolders of a folder into a Parquet table."""
    import_lines(read_folder_lines(spark.read, args.source), args.output)


def _export_text(spark: SparkSession, args: Namespace) -> None:
    """Write a Parquet table of entries as a text matrix."""
    write = write_text_file if args.single_file else write_text
    write(_read_matrix(spark, args.source, "parquet"), args.output, args.tag)


def _chain(spark: SparkSession, args: Namespace) -> None:
    """Multiply several matrices into a new text folder, resuming from the steps in a store."""
    chain = [_read_matrix(spark, path, args.format) for path in args.matrices]
    write_text(
        multiply_chain(chain, args.store, from_right=not args.from_left), args.output
    )


def _stream_updates(spark: SparkSession, args: Namespace) -> None:
    """Keep stored tables current from arriving text files or Parquet files of updates."""
    if args.table == "lines":
        lines = read_folder_lines(stream_reader(spark), args.source)
        query = LineIngest(spark, args.store).follow(lines, args.interval)
    else:
        updates = stream_reader(spark).schema(UPDATE_SCHEMA).parquet(args.source)
        if args.right:
            right = _read_matrix(spark, args.right, args.format)
            query = FixedRightProduct(spark, args.store).follow(
                updates, right, args.interval
            )
        else:
            query = FEED_FOLLOWERS[args.table](spark, args.store).follow(
                updates, args.interval
            )
    query.awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder, and show or save its result."""
    options = {"output": args.store} if args.store else {}
    result = QUERIES[args.name](spark, args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _read_matrix(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    return to_cells(
        read_text(spark, path) if file_format == "text" else spark.read.parquet(path)
    )


def positive_integer(text: str) -> int:
    """Parse an argument as a positive integer."""
    if int(text) < 1:
        raise ArgumentTypeError(f"must be at least 1, not {text}")
    return int(text)


def probability(text: str) -> float:
    """Parse an argument as a float between 0 and 1, inclusive."""
    if not 0 <= float(text) <= 1:
        raise ArgumentTypeError(f"must lie between 0 and 1, not {text}")
    return float(text)


SHARED_OPTIONS = {
    "--blocks": {
        "type": positive_integer,
        "default": 16,
        "help": "a square number for grids",
    },
    "--format": {
        "choices": ["text", "parquet"],
        "default": "text",
        "help": "of stored matrices",
    },
    "--seed": {"type": int, "default": 42},
}


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = ArgumentParser(
        prog="cellweave", description="Exact sparse matrix algebra on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., None], *shared_options: str
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in shared_options:
            subparser.add_argument(option, **SHARED_OPTIONS[option])
        return subparser.add_argument

    add_arg = add_command("multiply", _multiply, "--blocks")
    add_arg("left")
    add_arg("right")
    add_arg("output")
    add_arg("--strategy", choices=["auto", *STRATEGIES], default="grid")
    add_arg(
        "--shape", type=positive_integer, nargs=3, metavar=("ROWS", "INNER", "COLS")
    )
    add_arg(
        "--size",
        type=positive_integer,
        nargs="?",
        const=DEFAULT_SIZE,
        help="all three alike",
    )
    add_arg(
        "--strict",
        action="store_true",
        help="fail on a bad line or a cell beyond the shape",
    )
    add_arg(
        "--quarantine", help="folder for those otherwise (default: OUTPUT-rejected)"
    )

    add_arg = add_command("generate-square", _generate_square, "--seed")
    add_arg("size", type=positive_integer)
    add_arg("density", type=probability)
    add_arg("output")

    add_arg = add_command("generate-tagged", _generate_tagged, "--seed")
    for dimension in ("rows", "inner", "cols"):
        add_arg(dimension, type=positive_integer)
    add_arg("fill", type=probability)
    add_arg("output")

    add_arg = add_command("cross-check", _cross_check, "--blocks", "--format", "--seed")
    add_arg("--operands", nargs=2, metavar=("LEFT", "RIGHT"))
    add_arg("--size", type=positive_integer)
    add_arg("--density", type=probability)

    add_arg = add_command("import-text", _import_text)
    add_arg("source")
    add_arg("output")

    add_arg = add_command("export-text", _export_text)
    add_arg("source")
    add_arg("output")
    add_arg("--tag")
    add_arg(
        "--single-file",
        action="store_true",
        help="write one file, replacing an earlier one",
    )

    add_arg = add_command("chain", _chain, "--format")
    add_arg("matrices", nargs="+")
    add_arg("--store", required=True, help="folder for the intermediate products")
    add_arg("--output", required=True)
    add_arg("--from-left", action="store_true")

    add_arg = add_command("follow", _stream_updates, "--format")
    add_arg("table", choices=["lines", *FEED_FOLLOWERS])
    add_arg("source")
    add_arg("store")
    add_arg(
        "--right",
        help="for a product: a fixed right operand instead of the streamed one",
    )
    add_arg("--interval", help="such as '1 minute'; without it, stop after catching up")

    add_arg = add_command("query", _run_query)
    add_arg("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    add_arg("data_dir")
    add_arg("--store", help="folder for what the query stores, to keep it or to resume")
    add_arg("--save", help="new Parquet folder for the result")
    return parser


def _validate_args(args: Namespace) -> None:
    """Raise ``ValueError`` for invalid combinations of individually valid arguments."""
    match args.command:
        case "multiply":
            validate_strategy(args.strategy, args.blocks)
        case "cross-check":
            validate_strategy("grid", args.blocks)
            provided = [
                value is not None for value in (args.operands, args.size, args.density)
            ]
            if provided not in ([True, False, False], [False, True, True]):
                raise ValueError("give either --operands, or --size and --density")
        case "chain" if len(args.matrices) < 2:
            raise ValueError("a chain needs at least two matrices")
        case "follow" if args.right and args.table != "product":
            raise ValueError("--right applies only to a product")
        case "query" if args.store:
            if "output" not in inspect.signature(QUERIES[args.name]).parameters:
                raise ValueError(f"{args.name} stores nothing, so it takes no --store")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        _validate_args(args)
    except ValueError as exc:
        parser.error(str(exc))
    try:
        args.run(build_session(f"cellweave {args.command}"), args)
    except (
        AnalysisException,
        FileExistsError,
        StrategyMismatchError,
        ValueError,
    ) as exc:
        print(f"cellweave: {exc}", file=sys.stderr)
        return 1
    return 0
