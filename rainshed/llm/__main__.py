"""Apply a corpus operator to a Parquet table, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rainshed.llm import (
    main_text,
    neighbours,
    packing,
    personal_data,
    quality,
    sentence_pieces,
    simhash,
    substrings,
)
from rainshed.llm.token_counts import count_tokens
from rainshed.llm.urls import Rule, judge_urls
from rainshed.session import build_session, scratch_scope

COMMANDS = {
    "judge-urls": judge_urls,
    "extract-text": main_text.extract_main_text,
    "judge-quality": quality.judge_documents,
    "keep-good": quality.keep_good,
    "find-near-duplicates": simhash.near_duplicates,
    "drop-near-duplicates": simhash.drop_near_duplicates,
    "drop-repeats": substrings.without_repeats,
    "find-personal-data": personal_data.find_personal_data,
    "mask-personal-data": personal_data.mask_personal_data,
    "count-tokens": count_tokens,
    "encode": sentence_pieces.encode,
    "decode": sentence_pieces.decode,
    "pack": packing.pack,
    "neighbours": neighbours.nearest_neighbours,
}


def rule(text: str) -> Rule:
    """Parse a URL rule of the form VERDICT:HOST/PATH."""
    verdict, _, host_and_path = text.partition(":")
    host, slash, path = host_and_path.partition("/")
    return Rule(verdict, host, slash + path)


# Each command exposes only the options that match its function's parameters.
OPTIONS = {
    "url_rules": {
        "type": rule,
        "nargs": "+",
        "metavar": "VERDICT:HOST/PATH",
        "help": "such as block:example.com/de/",
    },
    "host": {"metavar": "COLUMN", "help": "the column that names a document's host"},
    "shingle_words": {"type": int, "help": "the words of a shingle"},
    "max_distance": {
        "type": int,
        "help": "the most bits in which linked fingerprints differ",
    },
    "min_words": {"type": int, "help": "the words of the shortest repeat"},
    "tokenizer_file": {
        "required": True,
        "metavar": "FILE",
        "help": "a tokenizer in JSON form",
    },
    "model_file": {
        "required": True,
        "metavar": "FILE",
        "help": "a SentencePiece model",
    },
    "cache_folder": {
        "required": True,
        "metavar": "FOLDER",
        "help": "where counts are kept from run to run",
    },
    "max_length": {"type": int, "help": "the tokens of the longest sequence"},
    "end_id": {"type": int, "help": "the id that ends a document"},
    "queries": {
        "required": True,
        "metavar": "TABLE",
        "help": "the vectors to search for",
    },
    "k": {"type": int, "help": "the neighbours per query"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per operator."""
    parser = argparse.ArgumentParser(prog="python -m rainshed.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("table", help="the input")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.add_argument(
            "--master", help="a Spark master URL; by default that of spark-submit"
        )
        for parameter in filter(
            OPTIONS.__contains__, inspect.signature(function).parameters
        ):
            subparser.add_argument(
                f"--{parameter.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **OPTIONS[parameter],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its intermediate results."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    options = {name: value for name, value in vars(args).items() if name in OPTIONS}
    if "queries" in options:
        options["queries"] = spark.read.parquet(options["queries"])
    with scratch_scope(spark):
        result = COMMANDS[args.command](spark.read.parquet(args.table), **options)
        result.write.parquet(
            args.output, partitionBy="length" if args.command == "pack" else None
        )


if __name__ == "__main__":
    main()
