"""Command-line interface. Run ``python -m granary --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from granary.ingest.pins import PinMismatchError
from granary.plans.build import STAGES, BuildPipeline
from granary.plans.configuration import write_standard_configuration
from granary.plans.report import answer_all_questions
from granary.plans.sql_catalog import publish_catalog, register_catalog
from granary.questions.catalogue import QUESTIONS
from granary.session import local_session, start_session

log = logging.getLogger("granary")


def _init(spark: SparkSession, args: argparse.Namespace) -> int:
    log.info(
        "Wrote: %s",
        ", ".join(write_standard_configuration(spark, args.data_dir)) or "nothing",
    )
    return 0


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    stages = [
        stage
        for stage in args.only or STAGES
        if not (args.skip_extract and stage == "extract")
    ]
    pipeline = BuildPipeline(
        spark,
        args.data_dir,
        args.out_dir,
        args.accept_new_releases,
        args.landing,
        args.geography,
    )
    try:
        results_df = pipeline.run(stages, resume=not (args.fresh or args.only))
    except (PinMismatchError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    results_df.show()
    return 0 if results_df.filter("status != 'done'").isEmpty() else 1


def _answer(spark: SparkSession, args: argparse.Namespace) -> int:
    answer_all_questions(spark, args.warehouse, args.out_dir, args.only).show(
        len(QUESTIONS)
    )
    return 0


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    register_catalog(spark, args.warehouse, args.quality)
    spark.sql(args.statement).show(args.rows, truncate=False)
    return 0


def _catalog(spark: SparkSession, args: argparse.Namespace) -> int:
    names = publish_catalog(
        spark, args.warehouse, args.out_dir, args.quality, args.database
    )
    log.info("Published: %s", ", ".join(names))
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    args.job(spark, args.data_dir, **_folders(args)).show(args.rows, truncate=False)
    return 0


def _folders(args: argparse.Namespace) -> dict[str, str]:
    return {
        name: path
        for name in ("out_dir", "models_dir")
        if (path := getattr(args, name))
    }


def _job(path: str) -> Callable[..., DataFrame]:
    try:
        job = pkgutil.resolve_name(f"granary.{path}")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no {path}") from error
    if not callable(job) or list(inspect.signature(job).parameters)[:2] != [
        "spark",
        "data_dir",
    ]:
        raise argparse.ArgumentTypeError(f"{path} is not a job")
    return job


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="granary", description="Food and agriculture statistics on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CPUS",
        help="run on this machine, not on spark-submit's master",
    )
    subparsers = parser.add_subparsers(required=True)

    init = subparsers.add_parser(
        "init", help="write the standard configuration tables that a data folder lacks"
    )
    init.add_argument("data_dir", help="folder of the input tables")
    init.set_defaults(command=_init)

    build = subparsers.add_parser(
        "build",
        help="build everything from landed archives, resuming an unfinished build",
    )
    build.add_argument("data_dir", help="folder of the input tables")
    build.add_argument("out_dir", help="folder for all outputs")
    build.add_argument(
        "--only",
        nargs="+",
        choices=STAGES,
        help="run these stages, even if they have finished before",
    )
    build.add_argument(
        "--skip-extract",
        action="store_true",
        help="leave the manifest and the pins as they are",
    )
    build.add_argument("--fresh", action="store_true", help="run finished stages again")
    build.add_argument(
        "--accept-new-releases",
        action="store_true",
        help="pin archives that differ from their pins",
    )
    build.add_argument(
        "--landing",
        metavar="DIR",
        help="read zip files from this folder, not the landed_archives table",
    )
    build.add_argument(
        "--geography", metavar="CSV", help="read this file, not the geo_lookup table"
    )
    build.set_defaults(command=_build)

    answer = subparsers.add_parser(
        "answer", help="answer questions and merge them into a report"
    )
    answer.add_argument("warehouse", help="folder of a warehouse's tables")
    answer.add_argument("out_dir", help="folder of the report")
    answer.add_argument(
        "--only",
        nargs="+",
        choices=QUESTIONS,
        metavar="ID",
        help="questions to answer, such as q02",
    )
    answer.set_defaults(command=_answer)

    sql = subparsers.add_parser(
        "sql",
        help="run a Spark SQL statement on a warehouse's tables and subject views",
    )
    sql.add_argument("warehouse", help="folder of a warehouse's tables")
    sql.add_argument("statement")
    sql.add_argument(
        "--quality",
        metavar="DIR",
        help="folder of the check history, whose last run becomes dq_check",
    )
    sql.add_argument("--rows", type=int, default=50, help="how many rows to print")
    sql.set_defaults(command=_sql)

    catalog = subparsers.add_parser(
        "catalog",
        help="keep a warehouse's tables and views in the catalog for SQL users",
    )
    catalog.add_argument("warehouse", help="folder of a warehouse's tables")
    catalog.add_argument("out_dir", help="folder for the definitions, as an SQL script")
    catalog.add_argument(
        "--quality",
        metavar="DIR",
        help="folder of the check history, whose last run is dq_check",
    )
    catalog.add_argument(
        "--database", help="where the names go; by default the current database"
    )
    catalog.set_defaults(command=_catalog)

    run = subparsers.add_parser(
        "run", help="run any single job, and print the first rows of its result"
    )
    run.add_argument(
        "job",
        type=_job,
        help="module and name, such as ingest.releases.release_revisions",
    )
    run.add_argument("data_dir", help="folder of the input tables")
    run.add_argument(
        "--out-dir",
        help="folder for the outputs and saved progress of a job that writes",
    )
    run.add_argument(
        "--models-dir",
        help="folder in which a job that fits models saves them, and finds them again",
    )
    run.add_argument("--rows", type=int, default=50, help="how many rows to print")
    run.set_defaults(command=_run)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a build did not complete."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is _run:
        for name in (
            _folders(args).keys() - inspect.signature(args.job).parameters.keys()
        ):
            parser.error(f"{args.job.__name__} takes no --{name.replace('_', '-')}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    return args.command(
        local_session(args.local) if args.local else start_session(), args
    )
