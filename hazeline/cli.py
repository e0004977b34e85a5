"""Command-line interface. Run with ``python -m hazeline <command>`` or via ``spark-submit``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hazeline.jobs import downloads, incremental, load, study, training
from hazeline.models.examples import DEFAULT_SEED
from hazeline.operators.views import AQI_VIEW, DEFAULT_ROW_LIMIT, WEATHER_VIEW, Views
from hazeline.plans.catalog import get_named_queries
from hazeline.schema import CORRELATION_COLUMNS
from hazeline.session import build_session
from hazeline.sources.store import Store
from hazeline.sources.text import read_lines_stream
from hazeline.streaming.weather import WeatherIngest


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If required arguments are missing, print usage without starting Spark."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    options.run(build_session(), options)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hazeline", description="Weather and air-quality analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    feed_args = ArgumentParser(add_help=False)
    feed_args.add_argument(
        "weather", help="raw weather reports: paths, comma-separated"
    )
    feed_args.add_argument("aqi", help="raw AQI readings: paths, comma-separated")
    feed_args.add_argument(
        "--weather-zone", default="UTC", help="time zone of the reports' clock"
    )
    feed_args.add_argument(
        "--aqi-zone", default="UTC", help="time zone of the readings' clock"
    )
    feed_args.add_argument(
        "--weather-name", default=WEATHER_VIEW, help="name of the weather view"
    )
    feed_args.add_argument("--aqi-name", default=AQI_VIEW, help="name of the AQI view")

    seed_args = ArgumentParser(add_help=False)
    seed_args.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="for split and forest"
    )

    path_args = ArgumentParser(add_help=False)
    path_args.add_argument("sources", nargs="+", help="folders to read")
    path_args.add_argument("target", help="new folder for the Parquet result")

    landing_args = ArgumentParser(add_help=False)
    landing_args.add_argument(
        "landing", help="folder in which raw weather files appear"
    )
    landing_args.add_argument(
        "folder", help="the job's own folder, the same for every run"
    )

    zone_args = ArgumentParser(add_help=False)
    zone_args.add_argument(
        "--zone", default="UTC", help="time zone of the feed's clock"
    )

    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    output_args.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    add_command("study", _cmd_study, feed_args, seed_args)
    add_command("train", _cmd_train, feed_args, seed_args)

    lags_parser = add_command("lags", _cmd_lags, feed_args)
    lags_parser.add_argument(
        "--start", type=int, default=0, help="first offset in hours"
    )
    lags_parser.add_argument(
        "--end", type=int, default=1, help="offset at which to stop, excluded"
    )
    lags_parser.add_argument(
        "--step", type=int, default=1, help="hours between offsets"
    )
    lags_parser.add_argument(
        "--sql", help="query to correlate instead of the join on time"
    )
    lags_parser.add_argument(
        "--target", default="aqi", help="column to correlate the others with"
    )
    lags_parser.add_argument(
        "--columns", nargs="+", default=CORRELATION_COLUMNS, help="columns to correlate"
    )
    lags_parser.add_argument(
        "--factor", type=int, default=100, help="what a correlation of 1 prints as"
    )

    sql_parser = add_command("sql", _cmd_sql, feed_args, output_args)
    sql_parser.add_argument("text", help="the query")
    sql_parser.add_argument(
        "--shift", type=int, default=0, help="hours by which to move the weather"
    )
    sql_parser.add_argument(
        "--cap", type=int, default=DEFAULT_ROW_LIMIT, help="most rows; 0 for all"
    )

    add_command("load-weather", _cmd_load_weather, path_args, zone_args)
    add_command("load-aqi", _cmd_load_aqi, path_args, zone_args)
    add_command("unpack", _cmd_unpack, path_args)
    add_command("folder-reports", _cmd_folder_reports, path_args)

    add_command("refresh", _cmd_refresh, landing_args, zone_args)
    ingest_parser = add_command("ingest", _cmd_ingest, landing_args)
    ingest_parser.add_argument(
        "--once", action="store_true", help="stop when no files are waiting"
    )

    query_parser = add_command("query", _cmd_query, output_args)
    query_parser.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument("data_dir", help="folder that holds the Parquet tables")
    return parser


def _cmd_study(spark: SparkSession, options: Namespace) -> None:
    """Print the correlation report, then train the forest and print its test error."""
    study.run_study(_load_views(spark, options), options.seed)


def _cmd_train(spark: SparkSession, options: Namespace) -> None:
    """Train the forest on a random part of the pairs and print its error on the rest."""
    pairs = study.train_and_test(_load_views(spark, options), options.seed)
    training.print_test_error(pairs.filter("split = 'test'"))


def _cmd_lags(spark: SparkSession, options: Namespace) -> None:
    """Print how strongly each measure tracks AQI at each hour offset."""
    study.run_lag_report(
        _load_views(spark, options),
        options.start,
        options.end,
        options.step,
        options.sql,
        options.target,
        options.columns,
        options.factor,
    )


def _cmd_sql(spark: SparkSession, options: Namespace) -> None:
    """Load both feeds and run SQL over them."""
    views = _load_views(spark, options)
    views.weather.shift(options.shift)
    _write_or_show(views.run_sql(options.text, options.cap), options)


def _cmd_load_weather(spark: SparkSession, options: Namespace) -> None:
    """Parse, validate and fill raw weather reports into a table."""
    load.load_weather(spark, options.sources, options.target, zone=options.zone)


def _cmd_load_aqi(spark: SparkSession, options: Namespace) -> None:
    """Parse, validate and fill raw AQI readings into a table."""
    load.load_aqi(spark, options.sources, options.target, zone=options.zone)


def _cmd_unpack(spark: SparkSession, options: Namespace) -> None:
    """Unpack downloaded folder trees into one table of lines."""
    downloads.unpack_archives(spark, options.sources, options.target)


def _cmd_folder_reports(spark: SparkSession, options: Namespace) -> None:
    """Run the correlation study for every city folder of a download."""
    downloads.write_city_folder_reports(spark, options.sources, options.target)


def _cmd_refresh(spark: SparkSession, options: Namespace) -> None:
    """Add newly landed weather files to a filled table, correcting the fills that they change."""
    incremental.load_landed_files(
        Store(spark, options.folder), options.landing, options.zone
    )


def _cmd_ingest(spark: SparkSession, options: Namespace) -> None:
    """Watch a folder for raw weather files and append their reports to a table."""
    job = WeatherIngest(spark, options.folder)
    lines = read_lines_stream(spark, options.landing)
    if options.once:
        job.catch_up(lines)
    else:
        job.writer(lines).start().awaitTermination()


def _cmd_query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over a data folder."""
    _write_or_show(get_named_queries()[options.name](spark, options.data_dir), options)


def _load_views(spark: SparkSession, options: Namespace) -> Views:
    return study.load_study(
        spark,
        options.weather,
        options.aqi,
        weather_name=options.weather_name,
        aqi_name=options.aqi_name,
        weather_zone=options.weather_zone,
        aqi_zone=options.aqi_zone,
    )


def _write_or_show(result_df: DataFrame, options: Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)
