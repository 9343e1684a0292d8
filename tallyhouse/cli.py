"""Load, settle and report on a sales warehouse. Every command reads raw inputs and writes to a table store."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import EMPLOYEE, GEOGRAPHY, PRODUCT, TABLES
from tallyhouse.plans.loads import (
    calendar,
    clients,
    employees,
    geography,
    history,
    products,
    refresh,
    retries,
    sales,
    staging,
    stock,
)
from tallyhouse.plans.models import anomalies, baskets, demand, recommendations, uplift
from tallyhouse.plans.models import clients as client_models
from tallyhouse.plans.quality import checks, reconciliation
from tallyhouse.plans.reports import discounts, estimates, prices, revenue
from tallyhouse.plans.reports import products as product_reports
from tallyhouse.plans.reports import stock as stock_reports
from tallyhouse.plans.settlement import (
    audits,
    incremental,
    previews,
    pricing,
    restatement,
    rule_changes,
    settle,
    steps,
    views,
)
from tallyhouse.plans.stored import SALES_TABLES
from tallyhouse.plans.warehouse import (
    archive,
    build,
    exports,
    integrity,
    maintenance,
    periods,
    updates,
)
from tallyhouse.plans.warehouse.catalog import Warehouse, get_database_name
from tallyhouse.session import build_session
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.tables import RANGE_BYTES, TableStore
from tallyhouse.streaming import invoices as invoice_streams
from tallyhouse.streaming import matching
from tallyhouse.streaming import products as product_streams

Arguments = argparse.Namespace

# Any function in these modules whose first parameters are `spark` and `data_dir` is registered as a report.
_REPORT_MODULES = (
    *(pricing, views, previews, audits, staging, history, checks, reconciliation),
    *(revenue, product_reports, prices, discounts, stock_reports, estimates),
    *(baskets, client_models, demand, recommendations, anomalies, uplift),
)
REPORTS = {
    name: function
    for module in _REPORT_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

STREAMS = {
    "settlement": invoice_streams.settlement_job,
    "intake": invoice_streams.intake_job,
    "matching": matching.matching_job,
    "daily-sales": product_streams.daily_sales_job,
    "latest-prices": product_streams.latest_prices_job,
    "weekly-stock": product_streams.weekly_stock_job,
}


def _create_warehouse(store: TableStore, args: Arguments) -> Warehouse:
    return Warehouse(store, args.database or get_database_name(store) or "warehouse")


def _build(inputs: Inputs, store: TableStore, args: Arguments) -> DataFrame:
    """Load all ten tables and settle the invoices, or resume an interrupted build."""
    return build.run_build(inputs, _create_warehouse(store, args))


def _load(inputs: Inputs, store: TableStore, args: Arguments) -> DataFrame:
    """Fully refresh one table, checking referential integrity against its stored parent and child tables."""
    with store.commit() as commit:
        match args.table:
            case "calendar":
                calendar.refresh_calendar(commit, inputs, args.strict)
            case "geography":
                geography.refresh_geography(commit, inputs, args.strict)
            case "product":
                products.refresh_products(commit, inputs, args.strict)
            case "employee":
                employees.refresh_employees(
                    commit, inputs, args.strict, args.swap_dates
                )
            case "client":
                clients.refresh_clients(
                    commit, inputs, commit.read(GEOGRAPHY.name), args.strict
                )
            case "stock":
                stock.refresh_stock(
                    commit, inputs, commit.read(PRODUCT.name), args.strict
                )
            case "sales":
                calendar.add_missing_years(commit, inputs.read("invoices"))
                sales.refresh_sales(
                    commit, inputs, sales.read_dimensions(commit), args.strict
                )
        refreshed_tables = SALES_TABLES if args.table == "sales" else [args.table]
        integrity.require_no_orphans(commit, refreshed_tables)
    return refresh.summarize_load(store.snapshot(), refreshed_tables)


def _append(inputs: Inputs, store: TableStore, args: Arguments) -> DataFrame:
    """Append sales extracts, employee files or stock files to their tables, or merge client exports."""
    if args.table == "sales":
        updates.run_sales_append(inputs, _create_warehouse(store, args))
        return refresh.summarize_load(
            store.snapshot(), [table.name for table in inputs.extracts()]
        )
    with store.commit() as commit:
        if args.table == "employee":
            return employees.append_employees(commit, inputs)
        if args.table == "stock":
            return stock.append_stock(commit, inputs, commit.read(PRODUCT.name))
        merge_fn = (
            clients.merge_clients if args.table == "client" else history.merge_history
        )
        return merge_fn(
            commit, inputs.read("customer_xml"), commit.read(GEOGRAPHY.name)
        )


def _change_holidays(inputs: Inputs, store: TableStore, args: Arguments) -> DataFrame:
    """Update the stored calendar from a new holiday file, preserving its dates and keys."""
    with store.commit() as commit:
        return calendar.refresh_holidays(
            commit, inputs, args.since, args.strict
        ).orderBy("calendar_date")


def _retry_quarantined(_: Inputs, store: TableStore, args: Arguments) -> DataFrame:
    """Reprocess quarantined sales rows whose parent rows have since arrived."""
    previous_snapshot = store.snapshot()
    with store.commit() as commit:
        retries.retry_orphans(commit)
    return (
        retries.quarantine_changes(previous_snapshot, commit)
        .groupBy("table_name", "outcome", "error_column")
        .count()
    )


def _merge_clients(_: Inputs, store: TableStore, args: Arguments) -> DataFrame:
    """Merge duplicate clients under one id and remap their invoices, including in future loads."""
    pairs_df = (
        store.spark.createDataFrame(args.pair, "a bigint, b bigint")
        if args.pair
        else None
    )
    return updates.run_client_merge(_create_warehouse(store, args), pairs_df)


def _archive(_: Inputs, store: TableStore, args: Arguments) -> DataFrame:
    """Archive sales before the cutoff date to another store, along with prices and rules that no later sale needs."""
    archive_store = archive.run_archive(
        _create_warehouse(store, args), args.cutoff, args.target
    )
    return (
        archive.get_row_locations(store.snapshot(), archive_store.snapshot())
        .groupBy("table_name", "place")
        .count()
    )


def _restore(_: Inputs, store: TableStore, args: Arguments) -> DataFrame:
    """Restore archived sales from the given date onward, along with the prices and rules they need."""
    archive_store = archive.run_restore(
        _create_warehouse(store, args), args.since, args.source
    )
    return (
        archive.get_row_locations(store.snapshot(), archive_store.snapshot())
        .groupBy("table_name", "place")
        .count()
    )


def _close_period(inputs: Inputs, store: TableStore, args: Arguments) -> DataFrame:
    """Post sales and corrections for every open month up to the given month, and lock those periods."""
    return periods.run_close(
        inputs, _create_warehouse(store, args), args.month
    ).orderBy("posting_month", ascending=False)


def _settle(inputs: Inputs, store: TableStore, args: Arguments) -> DataFrame:
    """Settle invoices from warehouse tables, or from extracts for other stores. Increment mode appends extracts first."""
    if args.mode == "stepwise":
        return steps.run_stepwise_settlement(inputs, store, args.stop_after)
    if args.mode == "increment":
        return incremental.run_increment(inputs, store)
    return settle.run_settlement(inputs, store)


def _close_books(inputs: Inputs, store: TableStore, args: Arguments) -> None:
    """Store the amounts of invoices before the given date, using prices known as of that date."""
    restatement.close_books(inputs, store, args.day)


def _restate(inputs: Inputs, store: TableStore, _: Arguments) -> DataFrame:
    """Restate closed invoice amounts to reflect backdated price changes."""
    return restatement.run_restatement(inputs, store)


def _change_rules(inputs: Inputs, store: TableStore, _: Arguments) -> DataFrame:
    """Merge late-arriving discount rule changes and restate the affected invoices."""
    return rule_changes.run_rule_changes(inputs, store)


def _clear(_: Inputs, store: TableStore, args: Arguments) -> DataFrame:
    """Truncate warehouse tables, unless that would leave orphaned rows."""
    log_df = maintenance.run_clear(_create_warehouse(store, args), args.tables)
    if blocking_tables := [
        row.table_name for row in log_df.where("blocking_rows > 0").collect()
    ]:
        raise SystemExit(
            f"refused: rows of {', '.join(blocking_tables)} would become orphans"
        )
    return log_df


def _verify(_: Inputs, store: TableStore, args: Arguments) -> None:
    """Validate all warehouse constraints and store the violations."""
    with _create_warehouse(store, args).store.commit() as commit:
        violations_df = commit.replace(
            "violation", integrity.find_constraint_violations(commit)
        )
    if count := violations_df.count():
        raise SystemExit(f"{count} rows break a constraint; see the table violation")


def _compact(_: Inputs, store: TableStore, args: Arguments) -> None:
    """Compact tables fragmented by repeated appends, and list directories that are no longer referenced."""
    with store.commit() as commit:
        for table_name in args.tables:
            commit.compact(table_name)
    print("\n".join(store.snapshot().superseded_locations()))


def _export(inputs: Inputs, store: TableStore, args: Arguments) -> DataFrame:
    """Export denormalized sales lines, partitioned by month."""
    return exports.run_export(inputs, args.target, args.month)


def _create_database(spark: SparkSession, args: Arguments) -> Database:
    credentials = {
        name: value
        for name in ("user", "password")
        if (value := os.environ.get(f"JDBC_{name.upper()}"))
    }
    return Database(
        spark, args.url, credentials, args.batch_size, args.timeout, args.connections
    )


def _write_to_database(inputs: Inputs, store: TableStore, args: Arguments) -> DataFrame:
    """Append settled invoices to a database table, authenticating with $JDBC_USER and $JDBC_PASSWORD."""
    totals_df = exports.run_database_append(
        inputs, _create_database(inputs.spark, args), args.table, args.resume
    )
    with store.commit() as commit:
        return commit.replace("database_totals", totals_df)


def _refresh_database(inputs: Inputs, store: TableStore, args: Arguments) -> DataFrame:
    """Reload a database's employees or postal codes from source files, using the same credentials as to-database."""
    return exports.run_database_refresh(
        inputs, store, _create_database(inputs.spark, args), TABLES[args.table]
    )


def _run_stream(inputs: Inputs, store: TableStore, args: Arguments) -> None:
    """Ingest files that have arrived since the streaming job's last run."""
    STREAMS[args.job](inputs).start(
        inputs, store, args.interval, args.files_per_batch
    ).awaitTermination()


def _close_matching(_: Inputs, store: TableStore, args: Arguments) -> DataFrame:
    """Report streamed invoice lines and headers that can no longer be matched."""
    return matching.finalize_matching(store, args.complete_through)


def _run_report(inputs: Inputs, store: TableStore, args: Arguments) -> DataFrame:
    """Run a report, check or model and save the result under its name. Reads the stored warehouse without --inputs."""
    if args.input:
        raise SystemExit("a report takes all its inputs from one folder")
    with store.commit() as commit:
        return commit.replace(
            args.name, REPORTS[args.name](inputs.spark, args.inputs or args.store)
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--store", required=True, help="the folder of the table store"
        )
        subparser.add_argument(
            "--inputs",
            metavar="FOLDER",
            help="a folder that holds each input as NAME.parquet",
        )
        subparser.add_argument(
            "--input",
            action="append",
            default=[],
            metavar="NAME=LOCATION",
            help="one input's place",
        )
        subparser.add_argument(
            "--database", help="the store's name for SQL users; remembered once given"
        )
        subparser.add_argument(
            "--range-bytes",
            type=int,
            default=RANGE_BYTES,
            help="for a new store: size of a range",
        )
        return subparser.add_argument

    def add_database_command(name: str, handler: Callable) -> Callable:
        add_argument = add_command(name, handler)
        add_argument("url")
        add_argument("--batch-size", type=int, default=Database.batch_size)
        add_argument(
            "--timeout",
            type=int,
            default=Database.timeout,
            help="seconds allowed for each command",
        )
        add_argument("--connections", type=int, default=Database.connections)
        return add_argument

    add_command("build", _build)
    add_argument = add_command("load", _load)
    add_argument(
        "table",
        choices=[
            "calendar",
            "geography",
            "product",
            "employee",
            "client",
            "stock",
            "sales",
        ],
    )
    add_argument(
        "--strict",
        action="store_true",
        help="fail on any bad row instead of quarantining it",
    )
    add_argument(
        "--swap-dates",
        action="store_true",
        help="swap day and month in the staff lists' dates",
    )
    add_command("append", _append)(
        "table", choices=["sales", "employee", "stock", "client", "client_history"]
    )
    add_argument = add_command("change-holidays", _change_holidays)
    add_argument("--since", metavar="YYYY-MM-DD", help="leave earlier days as they are")
    add_argument(
        "--strict",
        action="store_true",
        help="fail on any bad line instead of quarantining it",
    )
    add_command("retry", _retry_quarantined)
    add_argument = add_command("merge-clients", _merge_clients)
    add_argument(
        "--pair",
        type=int,
        nargs=2,
        action="append",
        metavar="ID",
        help="merge these, not those that match",
    )
    add_argument = add_command("archive", _archive)
    add_argument("cutoff", metavar="YYYY-MM-DD")
    add_argument("target", help="the folder of the archive")
    add_argument = add_command("restore", _restore)
    add_argument("since", metavar="YYYY-MM-DD")
    add_argument("source", help="the folder of the archive")
    add_command("close-period", _close_period)("month", metavar="YYYY-MM")
    add_argument = add_command("settle", _settle)
    add_argument("--mode", choices=["whole", "stepwise", "increment"], default="whole")
    add_argument(
        "--stop-after",
        type=int,
        default=len(steps.STEPS),
        metavar="STEP",
        help="in stepwise mode",
    )
    add_command("close-books", _close_books)("day", metavar="YYYY-MM-DD")
    add_command("restate", _restate)
    add_command("change-rules", _change_rules)
    add_command("clear", _clear)("tables", nargs="+", choices=list(TABLES))
    add_command("verify", _verify)
    add_command("compact", _compact)("tables", nargs="*")
    add_argument = add_command("export", _export)
    add_argument("target", help="the folder that holds the monthly folders")
    add_argument("--month", metavar="YYYY-MM", help="replace only this month")
    add_argument = add_database_command("to-database", _write_to_database)
    add_argument("table")
    add_argument(
        "--resume",
        action="store_true",
        help="skip the rows that the table holds already",
    )
    add_database_command("refresh-database", _refresh_database)(
        "table", choices=[EMPLOYEE.name, GEOGRAPHY.name]
    )
    add_argument = add_command("stream", _run_stream)
    add_argument("job", choices=list(STREAMS))
    add_argument("--interval", help="keep polling at this interval, such as '1 minute'")
    add_argument("--files-per-batch", type=int)
    add_command("close-matching", _close_matching)("--complete-through", metavar="TIME")
    add_command("report", _run_report)(
        "name", choices=sorted(REPORTS), metavar="NAME", help=", ".join(sorted(REPORTS))
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    inputs = Inputs(
        spark, args.inputs, **dict(item.split("=", 1) for item in args.input)
    )
    store = TableStore(spark, args.store, args.range_bytes)
    result_df = args.run(inputs, store, args)
    if args.database or get_database_name(store):
        # Opening the warehouse syncs its catalog tables with the data the command wrote.
        _create_warehouse(store, args)
    if result_df is not None:
        result_df.show(truncate=False)
