"""Build, refresh, audit, clean and export the municipality-by-month feature table."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from munipanel.functions.periods import ALL_MONTHS
from munipanel.jobs import clean, refresh
from munipanel.jobs import payments as payment_jobs
from munipanel.jobs.deliveries import Delivery, DeliveryLedger
from munipanel.jobs.export import export_features
from munipanel.operators import audit
from munipanel.plans import features, source_quality, validation
from munipanel.queries import named_queries
from munipanel.queries.inputs import feature_sources, payment_sources
from munipanel.session import start_session
from munipanel.sources.catalog import Catalog, CatalogError
from munipanel.sources.csv import export_csv, list_superseded_exports
from munipanel.sources.files import Location
from munipanel.sources.named import open_table, read_table
from munipanel.sources.schemas import PROGRAMMES
from munipanel.sources.tables import (
    IncompatibleTargetError,
    MissingTableError,
    StoredTable,
)
from munipanel.streaming import employment as employment_streams
from munipanel.streaming import features as feature_streams
from munipanel.streaming import payments as payment_streams
from munipanel.streaming.runner import StreamSettings, await_all

Options = argparse.Namespace

# Options of the ``query`` command that are forwarded to the queries that accept them.
QUERY_OPTIONS = ("loaded_at", "as_of", "lookback_months", "month", "source")

STREAMING_JOBS = {
    "payments": payment_streams.ingest,
    "benefits": payment_streams.monthly_benefits,
    "register": payment_streams.register,
    "employment": employment_streams.adjusted_jobs,
    "employment-audit": employment_streams.running_audit,
    "features": feature_streams.maintain,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. A missing table or source exits with a message instead of a traceback."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("munipanel").setLevel(logging.INFO)
    try:
        options.run(start_session(), options)
    except (CatalogError, IncompatibleTargetError, MissingTableError) as error:
        raise SystemExit(f"munipanel: {error}") from error


def _refresh(spark: SparkSession, options: Options) -> None:
    """Refresh the feature table, then preview, count and export it."""
    refresh.refresh(
        feature_sources(spark, options.sources),
        refresh.feature_table(spark, options.target),
        options.mode,
        lookback_months=options.lookback_months,
        as_of=options.as_of,
        months=options.months,
        loaded_at=options.loaded_at,
        export_csv=options.export_csv,
        csv_path=options.csv_path,
        max_rows=options.max_rows,
    )


def _backfill(spark: SparkSession, options: Options) -> None:
    """Rebuild a date range in the feature table."""
    refresh.backfill(
        feature_sources(spark, options.sources),
        refresh.feature_table(spark, options.target),
        options.first,
        options.last,
        months=options.months,
        loaded_at=options.loaded_at,
    )


def _list_stale_rows(spark: SparkSession, options: Options) -> None:
    """List feature rows that are stale or missing because of late-arriving payments."""
    stale_df = refresh.find_stale_rows(
        feature_sources(spark, options.sources),
        read_table(spark, options.table),
        options.months,
    )
    _write_or_show(stale_df, options)


def _export(spark: SparkSession, options: Options) -> None:
    """Export a feature table's columns, or all columns of any table, as CSV."""
    df = read_table(spark, options.table)
    if options.all_columns:
        export_csv(df, options.csv_path)
    else:
        export_features(df, options.csv_path, options.max_rows)


def _audit(spark: SparkSession, options: Options) -> None:
    """Report a table's null, blank or missing values, most affected column first."""
    if options.sources:
        df = Catalog(spark, options.sources).read(options.table)
    else:
        df = read_table(spark, options.table)
    audit.MISSING_VALUE_CHECKS[options.gap].report(df, options.top_n).show(
        options.top_n, truncate=False
    )


def _validate(spark: SparkSession, options: Options) -> None:
    """Count the feature table rows that violate each key, consistency and range rule."""
    validation.count_violations(read_table(spark, options.table)).show(truncate=False)


def _clean(spark: SparkSession, options: Options) -> None:
    """Publish a copy of a feature table with null measures imputed with their medians."""
    source_df = read_table(spark, options.source_table)
    target = refresh.feature_table(spark, options.target_table)
    target_dir = urlparse(Location(spark, target.path).absolute()).path
    if any(
        unquote(urlparse(file).path).startswith(f"{target_dir}/")
        for file in source_df.inputFiles()
    ):
        raise SystemExit(
            "munipanel: the clean table can't take the place of its source"
        )
    clean.publish_clean(source_df, target)


def _build_audit_clean(spark: SparkSession, options: Options) -> None:
    """Rebuild the feature table, audit it, publish the clean table and compare the two."""
    missing_counts_df = clean.build_audit_clean(
        feature_sources(spark, options.sources),
        refresh.feature_table(spark, options.target),
        refresh.feature_table(spark, options.clean_target),
    )
    missing_counts_df.orderBy("coluna").show(truncate=False)


def _scan_sources(spark: SparkSession, options: Options) -> None:
    """Read and profile every source in the catalog."""
    catalog = Catalog(spark, options.sources)
    source_quality.build_inventory(catalog, options.category).show(
        len(catalog.names()), truncate=False
    )


def _ingest_csv(spark: SparkSession, options: Options) -> None:
    """Load a CSV payment delivery into a ledger, quarantining rows with unparseable numbers."""
    ledger = DeliveryLedger(spark, options.ledger)
    name = options.name
    version = options.version
    ledger.load(
        [Delivery(options.programme, name, options.delivery, version, options.line_end)]
    )
    _write_or_show(ledger.report().orderBy("programa", "entrega"), options)


def _partition_source(spark: SparkSession, options: Options) -> None:
    """Copy a payment source, partitioned by month, so that a refresh scans only recent files."""
    source_df = Catalog(spark, options.sources).read(options.programme)
    payment_jobs.write_partitioned_by_period(source_df, options.copy)


def _quarantine_rejects(spark: SparkSession, options: Options) -> None:
    """Quarantine payments that fail key validation, and reconcile all payments."""
    sources = payment_sources(spark, options.sources)
    totals_df = payment_jobs.quarantine_rejects(spark, sources, options.target)
    totals_df.orderBy("programa", "motivo").show(truncate=False)


def _update_benefits(spark: SparkSession, options: Options) -> None:
    """Write the monthly benefits table, or update the months affected by a new payment batch."""
    table = payment_jobs.monthly_table(spark, options.target)
    sources = payment_sources(spark, options.sources)
    if options.batch is None:
        payment_jobs.write_monthly_benefits(sources, table, options.loaded_at)
    else:
        payment_jobs.apply_batch(sources, options.batch, table, options.loaded_at)


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a named query, and show or write its result."""
    query = named_queries()[options.name]
    now = datetime.now(UTC)
    query_params = inspect.signature(query).parameters
    overrides = {
        name: value
        for name in QUERY_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    if unsupported := [
        name.replace("_", "-") for name in overrides if name not in query_params
    ]:
        raise SystemExit(
            f"munipanel: {options.name} takes no --{' or --'.join(unsupported)}"
        )
    settings = {"loaded_at": now, "as_of": now.date()} | overrides
    query_kwargs = {
        name: value for name, value in settings.items() if name in query_params
    }
    _write_or_show(query(spark, options.sources, **query_kwargs), options)


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Start or resume a streaming job."""
    settings = StreamSettings(
        options.checkpoint, options.files_per_batch, options.interval
    )
    await_all(
        STREAMING_JOBS[options.name](
            Catalog(spark, options.sources), options.target, settings
        )
    )


def _list_unused_folders(spark: SparkSession, options: Options) -> None:
    """List superseded table or export folders for a retention job to remove."""
    table = StoredTable(spark, options.path)
    unused = (
        table.unused_folders()
        if table.exists()
        else list_superseded_exports(spark, options.path)
    )
    for folder in unused:
        print(folder)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        open_table(df.sparkSession, options.output).replace(df)
    else:
        df.show(options.show, truncate=False)


def _parse_count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number of 0 or more")
    return int(text)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parent_parser(name: str, **kwargs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(name, **kwargs)
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="munipanel", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    sources = _build_parent_parser(
        "--sources", required=True, help="catalog file or Parquet folder"
    )
    target = _build_parent_parser(
        "--target", required=True, help="path, with a slash, or catalog name"
    )
    table = _build_parent_parser(
        "--table", required=True, help="path or Spark catalog name of a table"
    )
    loaded_at = _build_parent_parser(
        "--loaded-at", type=_parse_timestamp, help="load time in UTC (default: now)"
    )
    months = _build_parent_parser(
        "--all-months",
        dest="months",
        action="store_const",
        const=ALL_MONTHS,
        default=features.YEAR_END,
        help="the table holds every month, not only Decembers",
    )
    output = _build_parent_parser(
        "--output", help="store the whole result at this path or name"
    )
    output.add_argument(
        "--show", type=_parse_count, default=20, help="rows to print without --output"
    )

    add_arg = add_command(
        "refresh", _refresh, sources, target, months, loaded_at
    ).add_argument
    add_arg("--mode", choices=refresh.MODES, default=refresh.AUTO)
    add_arg(
        "--lookback-months", type=_parse_count, default=refresh.DEFAULT_LOOKBACK_MONTHS
    )
    add_arg(
        "--as-of",
        type=date.fromisoformat,
        help="day the lookback counts from (default: today)",
    )
    add_arg("--export-csv", action=argparse.BooleanOptionalAction, default=True)
    add_arg("--csv-path", help="folder of the export (default: TARGET_csv)")
    add_arg(
        "--max-rows",
        type=_parse_count,
        default=0,
        help="cap on exported rows; 0 means all",
    )

    add_arg = add_command(
        "backfill", _backfill, sources, target, months, loaded_at
    ).add_argument
    add_arg(
        "--first", type=date.fromisoformat, required=True, help="first date to rebuild"
    )
    add_arg(
        "--last", type=date.fromisoformat, required=True, help="last date to rebuild"
    )

    add_command("stale", _list_stale_rows, sources, table, months, output)

    export = add_command("export", _export, table)
    export.add_argument("--csv-path", required=True, help="folder of the export")
    add_arg = export.add_mutually_exclusive_group().add_argument
    add_arg(
        "--max-rows",
        type=_parse_count,
        default=0,
        help="cap on exported rows; 0 means all",
    )
    add_arg("--all-columns", action="store_true", help="export any table whole")

    add_arg = add_command("audit", _audit, table).add_argument
    add_arg("gap", choices=audit.MISSING_VALUE_CHECKS)
    add_arg(
        "--sources",
        help="catalog file or Parquet folder in which TABLE is a source's name",
    )
    add_arg(
        "--top-n",
        type=_parse_count,
        default=audit.DEFAULT_TOP_N,
        help="columns to report",
    )

    add_command("check", _validate, table)

    add_arg = add_command("clean", _clean).add_argument
    add_arg(
        "--source-table",
        required=True,
        help="path or Spark catalog name of a feature table",
    )
    add_arg(
        "--target-table", required=True, help="path or catalog name of the clean table"
    )

    add_arg = add_command(
        "build-audit-clean", _build_audit_clean, sources, target
    ).add_argument
    add_arg(
        "--clean-target", required=True, help="path or catalog name of the clean table"
    )

    add_command("scan", _scan_sources, sources).add_argument(
        "--category", help="only this category"
    )

    programme = _build_parent_parser("--programme", required=True, choices=PROGRAMMES)
    add_arg = add_command(
        "partition-source", _partition_source, sources, programme
    ).add_argument
    add_arg("--copy", required=True, help="new folder for the copy")

    add_arg = add_command("ingest-csv", _ingest_csv, programme, output).add_argument
    add_arg(
        "--ledger", required=True, help="folder of the accepted and quarantined rows"
    )
    add_arg("--delivery", required=True, help="CSV file or folder")
    add_arg(
        "--name",
        required=True,
        help="what tells this delivery from the programme's others",
    )
    add_arg(
        "--version",
        type=_parse_count,
        default=1,
        help="a higher version replaces the stored one",
    )
    add_arg("--crlf", dest="line_end", action="store_const", const="\r\n", default="\n")

    add_command("rejects", _quarantine_rejects, sources, target)

    add_arg = add_command(
        "benefits", _update_benefits, sources, target, loaded_at
    ).add_argument
    add_arg(
        "--batch",
        type=_parse_count,
        help="SOURCES holds only new payments: the batch of this number",
    )

    add_arg = add_command("query", _run_query, sources, output, loaded_at).add_argument
    add_arg(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add_arg(
        "--as-of",
        type=date.fromisoformat,
        help="day a lookback counts from (default: today)",
    )
    add_arg("--lookback-months", type=_parse_count)
    add_arg(
        "--month",
        type=_parse_month,
        help="month to forecast from or to score, as YYYY-MM",
    )
    add_arg("--source", help="logical name of the source to audit")

    add_arg = add_command("stream", _run_stream, sources, target).add_argument
    add_arg("name", choices=STREAMING_JOBS)
    add_arg(
        "--checkpoint",
        required=True,
        help="shared folder for the stream's progress and state",
    )
    add_arg(
        "--files-per-batch", type=_parse_count, default=StreamSettings.files_per_batch
    )
    add_arg(
        "--interval",
        help="keep running, and look for files this often, such as '10 minutes'",
    )

    add_command("unused", _list_unused_folders).add_argument(
        "path", help="a stored table, or a folder for exports"
    )
    return parser
