"""Command-line interface. Run with ``python -m lendscope <command>`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from lendscope.plans.generate import generate_book
from lendscope.plans.loan_store import LoanStore
from lendscope.plans.process import Gate, ValidationError, process_loans, validate_input
from lendscope.queries.catalog import all_queries
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.session import get_session
from lendscope.sources.csv_files import CsvOptions
from lendscope.sources.csv_lines import restore_files
from lendscope.sources.files import PARQUET, load_table, save_table
from lendscope.sources.paths import require_disjoint_paths
from lendscope.sources.rule_files import load_rules
from lendscope.sources.synthetic import DEFAULT_SEED
from lendscope.streaming.inbox import CsvInbox
from lendscope.streaming.runtime import StreamSettings

logger = logging.getLogger(__name__)

SUCCESS, VALIDATION_FAILED = 0, 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(arguments.log_file)] if arguments.log_file else []),
    ]
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger("lendscope").setLevel(logging.INFO)
    return arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendscope", description="Validate, score and report on loan books."
    )
    parser.add_argument("--log-file", help="also write the log to this local file")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    rules_parser = argparse.ArgumentParser(add_help=False)
    rules_parser.add_argument(
        "--rules", help="a JSON or YAML rules file; by default the standard rules"
    )

    input_parser = argparse.ArgumentParser(add_help=False, parents=[rules_parser])
    input_parser.add_argument("input", help="a .csv or .parquet file or folder")
    input_parser.add_argument(
        "--infer-types",
        action="store_true",
        help="infer CSV column types from the values",
    )
    input_parser.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks in quoted CSV cells",
    )

    process = subparsers.add_parser(
        "process", parents=[input_parser], help="validate, score, save and report"
    )
    process.add_argument("output", help="a .csv or .parquet path, which is replaced")
    process.add_argument(
        "--gate", choices=[gate.value for gate in Gate], default=Gate.WARN.value
    )
    process.add_argument(
        "--reports", help="the folder for the reports; by default OUTPUT.reports"
    )
    process.set_defaults(run=_process)

    subparsers.add_parser(
        "validate", parents=[input_parser], help="only validate"
    ).set_defaults(run=_validate)

    generate = subparsers.add_parser("generate", help="write a synthetic loan book")
    generate.add_argument("output", help="a .csv or .parquet path, which is replaced")
    generate.add_argument("--loans", type=int, default=1_000)
    generate.add_argument("--seed", type=int, default=DEFAULT_SEED)
    generate.set_defaults(run=_generate)

    merge = subparsers.add_parser(
        "merge",
        parents=[rules_parser],
        help="merge a batch of changes into the stored book",
    )
    merge.add_argument("changes", help="a .parquet file or folder of changes")
    merge.add_argument("store", help="the folder of the stored book")
    merge.add_argument("--book", help="the opening book, needed only the first time")
    merge.add_argument(
        "--compact",
        action="store_true",
        help="then rewrite the store without its replaced rows",
    )
    merge.add_argument(
        "--export", help="then save the current book at this .csv or .parquet path"
    )
    merge.set_defaults(run=_merge)

    watch = subparsers.add_parser(
        "watch", parents=[rules_parser], help="score each new CSV file of a folder once"
    )
    watch.add_argument("inbox", help="the folder in which deliveries appear")
    watch.add_argument("table", help="the folder that collects their scored records")
    watch.add_argument(
        "checkpoint", help="the folder in which the job notes its progress"
    )
    watch.add_argument(
        "--interval",
        help="keep looking this often, such as '1 minute'; by default end when done",
    )
    watch.add_argument(
        "--multi-line", action="store_true", help="allow line breaks in quoted cells"
    )
    watch.set_defaults(run=_watch)

    restore = subparsers.add_parser(
        "restore", help="write archived deliveries back out, to process them again"
    )
    restore.add_argument(
        "archive", help="a .parquet table of file_name, line_no and line_text"
    )
    restore.add_argument("output", help="a new .csv folder")
    restore.set_defaults(run=_restore)

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir", help="the folder that holds the tables")
    query.add_argument(
        "--output",
        help="save the result at this .csv or .parquet path instead of showing its start",
    )
    query.set_defaults(run=_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list
    )
    return parser


def _process(arguments: argparse.Namespace) -> int:
    spark = get_session()
    options = {
        "gate": arguments.gate,
        "report_folder": arguments.reports,
        "csv": _build_csv_options(arguments),
    }
    try:
        book = process_loans(
            spark,
            arguments.input,
            arguments.output,
            _resolve_rules(spark, arguments),
            **options,
        )
    except ValidationError as error:
        logger.error("Nothing was written. %s", error)
        return VALIDATION_FAILED
    print(json.dumps(book.summary.first().asDict(), indent=2))
    return SUCCESS


def _validate(arguments: argparse.Namespace) -> int:
    spark = get_session()
    validation = validate_input(
        spark,
        arguments.input,
        _resolve_rules(spark, arguments),
        csv=_build_csv_options(arguments),
    )
    print(
        json.dumps(
            {**asdict(validation), "validation_status": validation.passed}, indent=2
        )
    )
    return SUCCESS if validation.passed else VALIDATION_FAILED


def _generate(arguments: argparse.Namespace) -> int:
    generate_book(get_session(), arguments.output, arguments.loans, arguments.seed)
    logger.info("Wrote %d loans to %s", arguments.loans, arguments.output)
    return SUCCESS


def _merge(arguments: argparse.Namespace) -> int:
    spark = get_session()
    require_disjoint_paths(
        spark,
        *filter(
            None, [arguments.changes, arguments.store, arguments.book, arguments.export]
        ),
    )
    store = LoanStore(spark, arguments.store, _resolve_rules(spark, arguments))
    if arguments.book:
        store.create(load_table(spark, arguments.book))
    store.merge(load_table(spark, arguments.changes, file_format=PARQUET))
    if arguments.compact:
        store.compact()
    if arguments.export:
        save_table(store.read(), arguments.export)
    logger.info("The book at %s is at version %d", arguments.store, store.version())
    return SUCCESS


def _watch(arguments: argparse.Namespace) -> int:
    spark = get_session()
    require_disjoint_paths(
        spark, arguments.inbox, arguments.table, arguments.checkpoint
    )
    inbox = CsvInbox(
        spark,
        arguments.inbox,
        arguments.table,
        _resolve_rules(spark, arguments),
        arguments.multi_line,
    )
    inbox.start(
        StreamSettings(arguments.checkpoint, arguments.interval)
    ).awaitTermination()
    return SUCCESS


def _restore(arguments: argparse.Namespace) -> int:
    restore_files(
        load_table(get_session(), arguments.archive, file_format=PARQUET),
        arguments.output,
    )
    return SUCCESS


def _query(arguments: argparse.Namespace) -> int:
    spark = get_session()
    query = all_queries()[arguments.name]
    if arguments.output:
        require_disjoint_paths(spark, arguments.data_dir, arguments.output)
        save_table(query(spark, arguments.data_dir), arguments.output)
    else:
        query(spark, arguments.data_dir).show()
    return SUCCESS


def _list(_arguments: argparse.Namespace) -> int:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")
    return SUCCESS


def _resolve_rules(spark: SparkSession, arguments: argparse.Namespace) -> Rules:
    return load_rules(spark, arguments.rules) if arguments.rules else DEFAULT_RULES


def _build_csv_options(arguments: argparse.Namespace) -> CsvOptions:
    return CsvOptions(
        infer_types=arguments.infer_types, multi_line=arguments.multi_line
    )
