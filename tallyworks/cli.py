"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on invalid arguments."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyworks.cells.sequences import run_schema_evolution, run_lifecycle
from tallyworks.errors import TallyworksError
from tallyworks.index.postings import term_frequencies
from tallyworks.index.rendering import index_folder
from tallyworks.index.saved import SearchIndex
from tallyworks.index.search import rank_documents
from tallyworks.index.tokens import tokenize_files
from tallyworks.plans.cells import jobs as cell_jobs
from tallyworks.plans.cells import steps as cell_steps
from tallyworks.plans.index import jobs as index_jobs
from tallyworks.plans.index import steps as index_steps
from tallyworks.plans.ratings import jobs as rating_jobs
from tallyworks.plans.ratings import steps as rating_steps
from tallyworks.plans.traffic import jobs as traffic_jobs
from tallyworks.plans.traffic import steps as traffic_steps
from tallyworks.ratings.questions import answer_questions
from tallyworks.ratings.tables import RatingDatabase
from tallyworks.session import build_session
from tallyworks.sources.catalog import ensure_database
from tallyworks.sources.text import read_lines
from tallyworks.sources.tree import read_file_lines
from tallyworks.streaming.ratings import TrendingStream
from tallyworks.streaming.traffic import (
    CleanLogStream,
    PhoneTotalsStream,
    StationHoursStream,
)
from tallyworks.traffic.log import validate_log
from tallyworks.traffic.tables import DailyTotalsTable, RecordTable
from tallyworks.traffic.totals import aggregate_log_folder

Command = Callable[[SparkSession, argparse.Namespace], None]

STREAMS = {
    "phone-totals": PhoneTotalsStream,
    "station-hours": StationHoursStream,
    "clean-log": CleanLogStream,
    "trending-movies": TrendingStream,
}
ROWS_SHOWN = 300
QUARANTINE_HELP = (
    "folder for the input that is refused; without it, such input fails the job"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    try:
        arguments.command(build_session(f"tallyworks {arguments.name}"), arguments)
    except (TallyworksError, OSError, PySparkException, Py4JJavaError) as error:
        print(f"tallyworks {arguments.name}: {error}", file=sys.stderr)
        return 1
    return 0


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public job and step functions in :mod:`tallyworks.plans`, keyed by name."""
    modules = [traffic_jobs, rating_jobs, cell_jobs, index_jobs]
    modules += [traffic_steps, rating_steps, cell_steps, index_steps]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _traffic_totals(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Aggregate a folder of traffic logs by phone and write the totals to a new folder as TSV."""
    aggregate_log_folder(spark, arguments.input, arguments.output, arguments.quarantine)


def _validate_log(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Check a folder of traffic logs for lines that would fail the aggregation job."""
    validate_log(read_lines(spark, arguments.input), arguments.quarantine)


def _load_records(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load new lines from a Parquet traffic log into a typed table partitioned by day."""
    lines = spark.read.parquet(arguments.log)
    RecordTable(spark, arguments.table).load(lines, arguments.quarantine)


def _merge_deliveries(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge new deliveries from a Parquet traffic log into a table of daily totals per phone."""
    n_merged = DailyTotalsTable(spark, arguments.table).merge(
        spark.read.parquet(arguments.log)
    )
    print(f"Merged {n_merged} deliveries")


def _rating_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create tables over three folders of '::'-delimited text and run the three rating queries."""
    folders = (arguments.users, arguments.movies, arguments.ratings)
    database = RatingDatabase.over_text(spark, arguments.database, *folders)
    _show_or_write(answer_questions(database), arguments.output)


def _index(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Index a directory tree, file or glob pattern, writing one line per word to a new folder."""
    index_folder(
        spark,
        arguments.input,
        arguments.output,
        whole_files=arguments.whole_files,
        frequencies=not arguments.documents_only,
        drop_empty=arguments.drop_empty,
        path_ids=arguments.path_ids,
        paged=arguments.paged,
    )


def _save_index(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Index a directory tree of text files and save the result as a new searchable table."""
    lines = read_file_lines(spark, arguments.input).withColumnRenamed("line", "content")
    SearchIndex.save(term_frequencies(tokenize_files(lines)), arguments.index)


def _search(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show the top ten documents in a saved index for the given search terms."""
    queries = spark.sql(
        "SELECT 1 AS search_id, :terms AS terms", {"terms": arguments.terms}
    )
    top_documents = rank_documents(SearchIndex(spark, arguments.index), queries)
    _show_or_write(top_documents.drop("search_id").orderBy("place"), arguments.output)


def _cells_lifecycle(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create a student table, apply operations read from Parquet, and drop the table."""
    ensure_database(spark, arguments.database)
    table_name = f"{arguments.database}.{arguments.table}"
    operations = spark.read.parquet(arguments.calls)
    _show_or_write(
        run_lifecycle(table_name, operations, arguments.quarantine), arguments.output
    )


def _cells_evolution(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create a student table from Parquet cells and operations, alter its families, and drop it."""
    ensure_database(spark, arguments.database)
    table_name = f"{arguments.database}.{arguments.table}"
    cells = spark.read.parquet(arguments.cells)
    operations = spark.read.parquet(arguments.calls)
    _show_or_write(
        run_schema_evolution(table_name, cells, operations), arguments.output
    )


def _catch_up(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Update a stream's state with the files added to its inbox since the last run."""
    job = STREAMS[arguments.stream](spark, arguments.inbox, arguments.state)
    job.catch_up()
    _show_or_write(job.result(), arguments.output)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a built-in job on a folder of input tables."""
    _show_or_write(arguments.job(spark, arguments.data_dir), arguments.output)


def _show_or_write(result: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        result.show(ROWS_SHOWN, truncate=80)
    else:
        result.write.mode("errorifexists").parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks")
    commands = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")
    optional_output = argparse.ArgumentParser(add_help=False)
    optional_output.add_argument(
        "--output", help="new folder to save the whole result in, as Parquet"
    )
    # These commands drop their table, so results would be lost unless written to an output path.
    required_output = argparse.ArgumentParser(add_help=False)
    required_output.add_argument(
        "--output", required=True, help="new folder for every stage's cells"
    )
    optional_quarantine = argparse.ArgumentParser(add_help=False)
    optional_quarantine.add_argument("--quarantine", help=QUARANTINE_HELP)

    def add_command(
        name: str,
        command: Command,
        positionals: str,
        *parent_parsers: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        help_text = command.__doc__
        subparser = commands.add_parser(
            name, help=help_text, description=help_text, parents=parent_parsers
        )
        subparser.set_defaults(command=command)
        for positional in positionals.split():
            subparser.add_argument(
                positional, choices=STREAMS if positional == "stream" else None
            )
        return subparser

    add_command("traffic-totals", _traffic_totals, "input output", optional_quarantine)
    add_command("validate-log", _validate_log, "input", optional_quarantine)
    add_command("load-records", _load_records, "log table", optional_quarantine)
    add_command("merge-deliveries", _merge_deliveries, "log table")
    add_command(
        "rating-report",
        _rating_report,
        "database users movies ratings",
        optional_output,
    )
    add_command(
        "cells-lifecycle",
        _cells_lifecycle,
        "database table calls",
        optional_quarantine,
        required_output,
    )
    add_command(
        "cells-evolution",
        _cells_evolution,
        "database table cells calls",
        required_output,
    )
    add_command("catch-up", _catch_up, "stream inbox state", optional_output)

    index_parser = add_command("index", _index, "input output")
    for flag, help_text in {
        "--whole-files": "read each file as one record, which suits many small files",
        "--documents-only": "list each word's documents without frequencies",
        "--drop-empty": "leave out the empty word that doubled spaces and blank lines give",
        "--path-ids": "name documents by their whole path instead of the start of the file name",
        "--paged": "give very common words several lines instead of one huge one",
    }.items():
        index_parser.add_argument(flag, action="store_true", help=help_text)

    add_command("save-index", _save_index, "input index")
    add_command("search", _search, "index terms", optional_output)

    jobs = add_command("run", _run, "").add_subparsers(required=True, metavar="JOB")
    for name, job in get_builtin_jobs().items():
        help_text = job.__doc__
        subparser = jobs.add_parser(
            name, help=help_text, description=help_text, parents=[optional_output]
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.set_defaults(job=job)
    return parser
