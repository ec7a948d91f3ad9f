"""Enrich tables and train random forests on them."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tablewood.catalog import get_table_jobs
from tablewood.operators.calendar import DateRange
from tablewood.plans.incidents.category_job import predict_categories
from tablewood.plans.incidents.download_job import predict_from_downloads
from tablewood.plans.incidents.models import CATEGORY_GRID, SEARCH_FOREST
from tablewood.plans.lookups.sun import build_sun_lookup
from tablewood.plans.lookups.weather import build_weather_lookup
from tablewood.plans.passengers.models import score_raw_lines
from tablewood.plans.passengers.survival_job import predict_survival
from tablewood.session import create_cluster_session, create_local_session
from tablewood.sources import schemas


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``, in a new session unless one is given."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    command, cores, memory = (
        arguments.pop(name) for name in ("command", "local", "memory")
    )
    if command is _list:
        return _list()
    if command is _run and arguments["output"] and not _writes_output(arguments["job"]):
        parser.error(
            f"{arguments['job']} stores nothing; use --save to keep its result"
        )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tablewood").setLevel(logging.INFO)
    spark = spark or (
        create_local_session(cores, memory) if cores else create_cluster_session()
    )
    command(spark, **arguments)


def _list() -> None:
    """Name and describe the jobs that the command run takes."""
    for name, job in get_table_jobs().items():
        print(f"{name}\n    {_get_docstring_summary(job)}")


def _run(
    spark: SparkSession, job: str, data_dir: str, output: str | None, save: str | None
) -> None:
    """Run one job on a folder of Parquet tables and show or save its result."""
    result = get_table_jobs()[job](
        spark, data_dir, **({"output": output} if output else {})
    )
    if save:
        result.write.parquet(save)
    else:
        result.show(truncate=60)


def _survival(
    spark: SparkSession, csv_option: list[list[str]], **arguments: str | bool
) -> None:
    """Tune a survival forest on passenger CSVs and write its predictions."""
    predict_survival(spark, csv_options=dict(csv_option), **arguments)


def _categories(spark: SparkSession, **arguments) -> None:
    """Enrich incident CSVs, tune a category forest and write its one-hot predictions."""
    predict_categories(spark, **_build_category_options(**arguments))


def _categories_from_downloads(spark: SparkSession, **arguments) -> None:
    """Build the lookups from Parquet tables of stored downloads, then do as categories does."""
    predict_from_downloads(spark, **_build_category_options(**arguments))


def _build_category_options(
    csv_option: list[list[str]], search_rows: int, **arguments
) -> dict:
    grid = [
        replace(settings, max_rows=search_rows or None) for settings in CATEGORY_GRID
    ]
    return {"csv_options": dict(csv_option), "grid": grid, **arguments}


def _weather_lookup(
    spark: SparkSession, pages: str, first: date, last: date, output: str
) -> None:
    """Build daily weather lookups from a Parquet table of stored pages."""
    build_weather_lookup(
        _read(spark, pages, schemas.WEATHER_PAGE), DateRange(first, last), output
    )


def _sun_lookup(
    spark: SparkSession, replies: str, first: date, last: date, output: str
) -> None:
    """Build daily sun-time lookups from a Parquet table of stored replies."""
    build_sun_lookup(
        _read(spark, replies, schemas.SUN_RESPONSE), DateRange(first, last), output
    )


def _score_passengers(spark: SparkSession, model: str, lines: str, output: str) -> None:
    """Score a Parquet table of delivered passenger lines with a saved model."""
    score_raw_lines(model, _read(spark, lines, schemas.RAW_LINE), output)


def _read(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def _writes_output(job: str) -> bool:
    return "output" in inspect.signature(get_table_jobs()[job]).parameters


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewood", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--memory", default="8g", help="memory for --local (default: 8g)"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *positional: str) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        summary = _get_docstring_summary(command)
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(command=command)
        for argument in positional:
            is_day = argument in ("first", "last")
            added.add_argument(argument, type=date.fromisoformat if is_day else str)
        return added

    category_jobs = (
        add(_categories, "train", "test", "sun", "weather", "polygons", "output"),
        add(
            _categories_from_downloads,
            "pages",
            "replies",
            "train",
            "test",
            "polygons",
            "output",
        ),
    )
    for category_job in category_jobs:
        category_job.add_argument(
            "--search-rows",
            type=int,
            default=SEARCH_FOREST.max_rows,
            help="rows per forest of the search; 0 for all (default: %(default)s)",
        )
    for whole_job in (add(_survival, "train", "test", "output"), *category_jobs):
        whole_job.add_argument(
            "--single-file", action="store_true", help="write one CSV file"
        )
        whole_job.add_argument(
            "--csv-option",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
            help="an option of Spark's CSV reader, such as: multiLine true",
        )
    add(_weather_lookup, "pages", "first", "last", "output")
    add(_sun_lookup, "replies", "first", "last", "output")
    add(_score_passengers, "model", "lines", "output")
    add(_list)
    run = add(_run)
    run.add_argument("job", choices=get_table_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="where the job keeps its tables, models and progress"
    )
    run.add_argument("--save", help="write the returned rows here as Parquet")
    return parser
