"""Command-line interface. Run with ``python -m vacantia COMMAND ...`` or through ``spark-submit``."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from vacantia.errors import JobError
from vacantia.operators import advice, forecasts, merging, scopes
from vacantia.operators.enrichment import as_tagged_postings
from vacantia.plans import (
    dashboard,
    exports,
    feeds,
    incremental,
    market,
    modelling,
    refresh,
)
from vacantia.session import build_session, tune_shuffle_partitions
from vacantia.sources import schemas
from vacantia.sources.files import export_csv, read_input, read_pages
from vacantia.sources.filesystem import Location
from vacantia.sources.stored import create_literal_table, store
from vacantia.streaming.demand import MonthlyRoleDemand, MonthlySkillDemand
from vacantia.streaming.live_ads import LiveAds
from vacantia.streaming.role_answers import RoleScoringStream

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 20
_STREAMS = {
    "live-ads": LiveAds,
    "role-demand": MonthlyRoleDemand,
    "skill-demand": MonthlySkillDemand,
}


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise ArgumentTypeError(f"{text} is not a positive whole number")
    return int(text)


def _ready_made_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"vacantia.queries.{module_name}"), function_name)
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(f"vacantia.queries has no {name}") from error


# Option definitions for all commands. An option without a default is required by every command that uses it.
_OPTIONS = {
    "input": {
        "help": "a CSV or Parquet file or folder, or a table that another command wrote"
    },
    "inputs": {"nargs": "+", "help": "several inputs, earliest first"},
    "output": {"help": "the folder to write to"},
    "name": {
        "type": _ready_made_query,
        "help": "a function of vacantia.queries, such as reports.top_skills",
    },
    "data": {"help": "a folder of input tables, each as NAME.parquet"},
    "base": {"help": "the base file of raw postings"},
    "external": {
        "nargs": "*",
        "default": [],
        "help": "further posting files; absent ones are skipped",
    },
    "postings": {"help": "the processed postings"},
    "candidates": {"help": "candidate profiles"},
    "skills": {"help": "the skill taxonomy"},
    "occupations": {"help": "the occupation taxonomy"},
    "term-lists": {
        "default": None,
        "help": "keyword lists, stop words and short forms to replace the built-in ones",
    },
    "dump": {"help": "the whole-market dump"},
    "board": {"help": "the job board's export"},
    "pages": {"help": "landed search pages"},
    "as-of": {
        "type": date.fromisoformat,
        "help": "the day on which the feed was taken, yyyy-mm-dd",
    },
    "reports": {"help": "the output folder of analyse, report or refresh"},
    "models": {"help": "the model folder"},
    "landing": {"help": "the folder in which Parquet files land"},
    "every": {
        "default": None,
        "help": "keep running and take a batch this often, such as '1 minute'",
    },
    "batch-bytes": {
        "type": _positive,
        "default": None,
        "help": "work off a backlog in batches of about this size",
    },
    "first-stage": {
        "choices": refresh.STAGES,
        "default": refresh.STAGES[0],
        "help": "resume a stopped run from here",
    },
    "forecast-periods": {
        "type": _positive,
        "default": forecasts.FORECAST_MONTHS,
        "help": "months to forecast",
    },
    "static-rows": {
        "type": int,
        "default": merging.WORKING_SET_ROWS,
        "help": "static ads to draw",
    },
    "description-length": {
        "type": int,
        "default": merging.WORKING_SET_DESCRIPTION_CHARS,
        "help": "characters to keep",
    },
    "seed": {
        "type": int,
        "default": merging.WORKING_SET_SEED,
        "help": "the seed of the draw",
    },
    "skills-per-role": {
        "type": _positive,
        "default": advice.MAX_RECOMMENDED_SKILLS,
        "help": "skills to advise on",
    },
    "scope": {
        "default": scopes.ALL_SOURCES,
        "help": f"one of {', '.join(scopes.SCOPES)}",
    },
    "phrase": {"default": "", "help": "text that a posting must contain"},
    "where": {
        "nargs": "*",
        "default": [],
        "metavar": "COLUMN=VALUE",
        "help": "allowed values of columns",
    },
    "columns": {
        "nargs": "*",
        "default": [],
        "help": "the columns to show and export; by default all",
    },
    "page-rows": {
        "type": _positive,
        "default": _PREVIEW_ROWS,
        "help": "matching postings to show",
    },
}

_TAXONOMY_OPTIONS = ("skills", "occupations", "term-lists")

# Options that point to large inputs, whose total size is used to tune shuffle partitions.
_INPUT_PATH_OPTIONS = (
    "input",
    "inputs",
    "data",
    "base",
    "external",
    "postings",
    "candidates",
    "dump",
    "board",
    "pages",
)

_Job = Callable[[SparkSession, Namespace], DataFrame]
_COMMANDS: dict[str, tuple[_Job, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[_Job], _Job]:
    def register(job: _Job) -> _Job:
        _COMMANDS[name] = (job, options)
        return job

    return register


def _taxonomy_paths(args: Namespace) -> market.TaxonomyPaths:
    return market.TaxonomyPaths(args.skills, args.occupations, args.term_lists)


@_command(
    "analyse", "base", "external", *_TAXONOMY_OPTIONS, "output", "forecast-periods"
)
def _analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean and enrich postings, write all reports, and train both models."""
    paths = _taxonomy_paths(args)
    return market.run_market_batch(
        spark, args.base, args.external, paths, args.output, args.forecast_periods
    )


@_command("report", "postings", "output", "forecast-periods")
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write all reports from postings already tagged with skills and roles."""
    postings_df = as_tagged_postings(read_input(spark, args.postings, schemas.POSTINGS))
    market.write_reports(postings_df, args.output, args.forecast_periods)
    return market.summarize_output_sizes(spark, args.output)


@_command(
    "refresh",
    "dump",
    "board",
    "pages",
    "as-of",
    "base",
    *_TAXONOMY_OPTIONS,
    "output",
    "first-stage",
)
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Combine the three feeds, sample the working set, and analyse it together with the base file."""
    feed_paths = refresh.FeedPaths(args.dump, args.board, args.pages, args.as_of)
    return refresh.refresh_all(
        spark,
        feed_paths,
        args.base,
        _taxonomy_paths(args),
        args.output,
        args.first_stage,
    )


@_command("load-uploads", "input", "output")
def _load_uploads(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of CSV files with differing headers."""
    return feeds.load_uploads(spark, args.input, args.output).table


@_command("ingest-pages", "pages", "output")
def _ingest_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Normalize landed search pages."""
    return feeds.ingest_live_feed(spark, args.pages, args.output).table


@_command("normalize-board", "board", "as-of", "output")
def _normalize_board(spark: SparkSession, args: Namespace) -> DataFrame:
    """Normalize a job board's export."""
    return feeds.normalize_board_export(
        spark, args.board, args.as_of, args.output
    ).table


@_command("normalize-dump", "dump", "term-lists", "as-of", "output")
def _normalize_dump(spark: SparkSession, args: Namespace) -> DataFrame:
    """Normalize the relevant ads in a whole-market dump."""
    return feeds.normalize_market_dump(
        spark, args.dump, args.term_lists, args.as_of, args.output
    ).table


@_command("combine", "inputs", "output")
def _combine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Combine normalized feeds into one table, deduplicated by job ID."""
    return feeds.combine_sources(spark, args.inputs, args.output).table


@_command(
    "sample",
    "input",
    "term-lists",
    "output",
    "static-rows",
    "description-length",
    "seed",
)
def _sample(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a working set from all live ads and a sample of relevant static ads."""
    sampling_args = (args.static_rows, args.description_length, args.seed)
    return feeds.sample_working_set(
        spark, args.input, args.term_lists, args.output, *sampling_args
    ).table


@_command("merge-postings", "inputs", "output")
def _merge_postings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge raw posting loads into the cleaned ads table, skipping loads that are already merged."""
    loads = [
        read_input(spark, path, schemas.RAW_POSTINGS, ordered=False)
        for path in args.inputs
    ]
    return incremental.merge_posting_loads(spark, loads, args.output)


@_command("merge-pages", "inputs", "output")
def _merge_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge search page loads into the table of latest results, skipping loads that are already merged."""
    return incremental.merge_page_loads(
        spark, [read_pages(spark, path) for path in args.inputs], args.output
    )


@_command("publish-views", "postings", "output")
def _publish_views(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the dashboard views for every source scope."""
    return dashboard.publish_views(spark, args.postings, args.output)


@_command(
    "explore", "postings", "output", "where", "phrase", "scope", "columns", "page-rows"
)
def _explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Filter and search postings, and export all matches as CSV."""
    facets: dict[str, list[str]] = {}
    for column, _, value in (condition.partition("=") for condition in args.where):
        facets.setdefault(column, []).append(value)
    view_args = (args.phrase, args.scope, args.page_rows, args.columns)
    return dashboard.export_matches(
        spark, args.postings, facets, args.output, *view_args
    )


@_command(
    "advise",
    "candidates",
    "postings",
    "skills",
    "term-lists",
    "output",
    "skills-per-role",
)
def _advise(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write skill-gap advice for all candidates."""
    input_paths = (args.candidates, args.postings, args.skills, args.term_lists)
    return dashboard.write_skill_gap_advice(
        spark, *input_paths, args.output, args.skills_per_role
    )


@_command("train", "postings", "term-lists", "models")
def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save the role classifier and the salary model."""
    return modelling.train_models(spark, args.postings, args.term_lists, args.models)


@_command("check-models", "models")
def _check_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report which saved models are ready for scoring."""
    return modelling.check_model_readiness(spark, args.models)


@_command("score-roles", "input", "models", "output")
def _score_roles(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score role requests with the saved classifier."""
    return modelling.score_roles(spark, args.input, args.models, args.output)


@_command("score-salaries", "input", "models", "output")
def _score_salaries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score salary requests with the saved salary model."""
    return modelling.score_salaries(spark, args.input, args.models, args.output)


@_command("stream-live-ads", "landing", "output", "every", "batch-bytes")
@_command("stream-role-demand", "landing", "output", "every", "batch-bytes")
@_command("stream-skill-demand", "landing", "output", "every", "batch-bytes")
def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update the target table from new files in the landing folder."""
    stream = _STREAMS[args.command.removeprefix("stream-")](
        spark, args.landing, args.output
    )
    stream.start(args.every, args.batch_bytes).awaitTermination()
    return stream.read()


@_command("stream-role-answers", "landing", "models", "output", "every", "batch-bytes")
def _stream_role_answers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score each role request in the landing folder exactly once."""
    stream = RoleScoringStream(spark, args.landing, args.output, args.models)
    stream.start(args.every, args.batch_bytes).awaitTermination()
    return stream.read()


@_command("query", "name", "data", "output")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a data folder and write its result."""
    return store(args.name(spark, args.data), f"{args.output}/{args.name.__name__}")


@_command("to-csv", "input", "output")
def _to_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export any stored table as CSV."""
    df = read_input(spark, args.input, ordered=False)
    log.info("wrote %s", export_csv(df, args.output))
    return df


@_command("export-reports", "reports", "output")
def _export_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export all current reports as CSV and the model metrics as JSON to fixed paths."""
    return create_literal_table(
        spark,
        "exported string",
        zip(exports.export_reports(spark, args.reports, args.output)),
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="vacantia", description="Labour-market analytics over job postings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options:
            subparser.add_argument(
                f"--{option}",
                required="default" not in _OPTIONS[option],
                **_OPTIONS[option],
            )
    return parser


def _input_bytes(spark: SparkSession, args: Namespace) -> int:
    path_args = (getattr(args, option, []) for option in _INPUT_PATH_OPTIONS)
    locations = [
        Location(spark, path)
        for paths in path_args
        for path in ([paths] if isinstance(paths, str) else paths)
    ]
    return sum(location.size() for location in locations if location.exists())


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vacantia").setLevel(logging.INFO)
    job, _ = _COMMANDS[args.command]
    spark = build_session()
    tune_shuffle_partitions(spark, _input_bytes(spark, args))
    try:
        job(spark, args).show(getattr(args, "page_rows", _PREVIEW_ROWS), truncate=40)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0
