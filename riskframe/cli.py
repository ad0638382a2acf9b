"""Command-line interface with one subcommand per job, each printing the job's report."""

import argparse
import datetime as dt
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.statistics import RISK_FREE_RATE
from riskframe.models.training import DEFAULT_SEED
from riskframe.operators import scenarios
from riskframe.operators.returns import ALIGNMENTS, PER_SYMBOL, STRICT
from riskframe.plans import (
    database,
    exports,
    ingest,
    portfolios,
    refresh,
    tables,
    volatility,
)
from riskframe.queries.catalog import discover_queries
from riskframe.schemas import (
    CORE_TABLES,
    DAILY_PRICES,
    DEFAULT_PORTFOLIO,
    PRICE_FEED,
    REJECTED_DELIVERIES,
    REJECTED_LINES,
    VOLATILITY_FORECASTS,
    VOLATILITY_MODELS,
    WATCHLIST,
    Table,
)
from riskframe.session import build_session, get_parallelism
from riskframe.sources.csv_exports import ROWS_PER_FILE
from riskframe.sources.database import Database
from riskframe.sources.fixed_folder import IncompleteSetError, finish_switch
from riskframe.sources.raw_folder import read_raw_files
from riskframe.sources.store import MissingTableError, Store
from riskframe.sources.tables import read_with_file_schema
from riskframe.streaming import forecasts, monitoring, prices, risk
from riskframe.streaming.runner import read_stream

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_DATE = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}

OPTIONS = {
    "store": {"help": "folder of the store"},
    "data-dir": {"help": "folder with one <table>.parquet per table, or a store"},
    "feed": {"help": "Parquet deliveries of the vendor"},
    "watchlist": {"help": "Parquet table of the symbols to fetch"},
    "bars": {"help": "folder in which Parquet files of stored bars arrive"},
    "forecasts": {"help": "folder in which Parquet files of forecasts arrive"},
    "models": {"help": "Parquet table of saved models"},
    "weights": {"help": "Parquet table of portfolio_id, symbol and weight"},
    "raw-dir": {"help": "folder of SYMBOL.csv files"},
    "training-dir": {"help": "folder of the training set"},
    "model-dir": {"help": "folder of the model store (default: the store)"},
    "export-dir": {"help": "folder of the CSV exports"},
    "rows-per-file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "most rows in one CSV file",
    },
    "only-changed": {
        "action": "store_true",
        "help": "keep the price files of unchanged quarters",
    },
    "start": {**_DATE, "help": "first date to fetch"},
    "end": {**_DATE, "help": "first date not to fetch"},
    "overlap-days": {
        "type": int,
        "help": "fetch a symbol from so many days before its last bar",
    },
    "run-date": {
        **_DATE,
        "help": "date to record the run under (default: today in UTC)",
    },
    "fresh-from": {**_DATE, "help": "models saved before this date are retrained"},
    "run-id": {"help": "the id of a stopped run to resume, or a name for a new one"},
    "all-tickers": {
        "action": "store_true",
        "help": "keep one portfolio of all tickers instead",
    },
    "train": {"action": "store_true", "help": "train new models before forecasting"},
    "align": {
        "choices": ALIGNMENTS,
        "help": "what a missing close does to other tickers",
    },
    "risk-free-rate": {
        "type": float,
        "default": RISK_FREE_RATE,
        "help": "a year, as a fraction",
    },
    "gap": {
        "type": int,
        "default": 1,
        "help": "rows between inputs and the row before the target",
    },
    "seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of the random numbers",
    },
    "horizon": {
        "type": int,
        "default": scenarios.HORIZON_DAYS,
        "help": "trading days to hold",
    },
    "outcomes": {
        "type": int,
        "default": scenarios.N_OUTCOMES,
        "help": "outcomes per portfolio",
    },
    "symbols": {
        "nargs": "+",
        "metavar": "SYMBOL",
        "help": "the symbols to give a column each",
    },
    "portfolio": {
        "type": int,
        "default": DEFAULT_PORTFOLIO,
        "help": "id of the portfolio",
    },
    "url": {"help": "JDBC URL of the database"},
    "properties": {
        "type": Path,
        "help": "JSON file of connection properties, such as the user",
    },
    "every": {
        "help": "keep running at an interval such as '1 minute' (default: catch up and end)"
    },
    "files-per-batch": {
        "type": int,
        "default": 1_000,
        "help": "most files in one batch",
    },
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
}

_RUN_METADATA_TABLES = (refresh.RUN_FIGURES, refresh.FINISHED_RUNS)
_INCREMENTAL_TABLES = (
    *CORE_TABLES,
    REJECTED_DELIVERIES,
    REJECTED_LINES,
    *_RUN_METADATA_TABLES,
)

_HANDLED_ERRORS = (
    MissingTableError,
    IncompleteSetError,
    tables.ConstraintError,
    tables.SchemaError,
)

_COMMANDS: list[tuple[Command, Sequence[str], Sequence[str]]] = []


def command(
    *required: str, optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with the given ``OPTIONS`` keys."""

    def register(func: Command) -> Command:
        _COMMANDS.append((func, required, optional))
        return func

    return register


@command("store", optional=["data-dir", "models"])
def init(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the core tables, and import existing rows and models if given."""
    store = _open_store(spark, args)
    with store.transaction() as txn:
        tables.create_store(txn)
        txn.create(VOLATILITY_MODELS)
        if args.data_dir:
            sources = {
                table: read_with_file_schema(spark, args.data_dir, table)
                for table in CORE_TABLES
            }
            tables.import_tables(txn, sources)
        if args.models:
            txn.upsert(
                VOLATILITY_MODELS, _read_parquet(spark, VOLATILITY_MODELS, args.models)
            )
    return tables.profile_store(store)


@command("store")
def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the rows that violate each constraint on the core tables."""
    return tables.check_constraints(_open_store(spark, args))


@command("store")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact all appended folders now, without waiting for a partition to reach the threshold."""
    with _open_store(spark, args).transaction() as txn:
        for table in _INCREMENTAL_TABLES:
            if txn.has(table):
                txn.compact(table)


@command("store")
def bucket(spark: SparkSession, args: Namespace) -> None:
    """Bucket prices by ticker, using the session's shuffle parallelism, to avoid later shuffles."""
    _open_store(spark, args).bucket(DAILY_PRICES, get_parallelism(spark))


@command("store")
def unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that can be expired once no job is reading or writing the store."""
    for folder in _open_store(spark, args).unused_folders():
        print(folder)


@command("feed", "watchlist", "start", "end", "raw-dir")
def fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save the watchlist's adjusted bars as one raw file per symbol."""
    watchlist_df = _read_parquet(spark, WATCHLIST, args.watchlist)
    return ingest.fetch_prices(
        _read_feed(spark, args), watchlist_df, args.start, args.end, args.raw_dir
    )


@command("store", "raw-dir")
def check_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report what a load of the raw folder would accept and reject."""
    return ingest.check_raw_files(
        _open_store(spark, args), read_raw_files(spark, args.raw_dir)
    )


@command("store", "raw-dir")
def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the raw folder into the price table."""
    return ingest.load_raw_prices(_open_store(spark, args), args.raw_dir)


@command("store", "feed")
def merge_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert feed records into the price table, and report the latest dates first."""
    report_df = ingest.merge_feed_by_date(
        _open_store(spark, args), _read_feed(spark, args)
    )
    return report_df.orderBy("price_date", ascending=False)


@command("store", "feed")
def restate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite all measures of stored bars with their latest feed records."""
    return ingest.restate_from_feed(_open_store(spark, args), _read_feed(spark, args))


@command("store", "feed")
def back_adjust(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restate the bars in the feed, and back-adjust earlier bars for splits and dividends."""
    return ingest.back_adjust_prices(_open_store(spark, args), _read_feed(spark, args))


@command("store", optional=["portfolio"])
def equal_weights(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set one portfolio to equal weights across all tickers."""
    return portfolios.set_equal_weights(_open_store(spark, args), args.portfolio)


@command("store", "weights")
def set_weights(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the holdings of the portfolios in a weights table, leaving the others unchanged."""
    return portfolios.set_weights(
        _open_store(spark, args), spark.read.parquet(args.weights)
    )


@command("store")
def net_holdings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Net duplicate holdings into one row per portfolio and ticker."""
    return portfolios.net_repeated_holdings(_open_store(spark, args))


@command("store")
def rebalance(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reset every portfolio to equal weights over its own tickers."""
    return portfolios.rebalance_portfolios(_open_store(spark, args))


@command("store", optional=["run-date", "align", "risk-free-rate"])
def snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append every portfolio's Value-at-Risk and Sharpe ratio to the risk history."""
    store = _open_store(spark, args)
    align = args.align or STRICT
    return portfolios.take_risk_snapshot(
        store, _resolve_run_date(args), align, args.risk_free_rate
    )


@command("store", optional=["horizon", "outcomes", "seed"])
def simulate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate every portfolio's multi-day Value-at-Risk by simulation."""
    return portfolios.simulate_risk(
        _open_store(spark, args), args.horizon, args.outcomes, args.seed
    )


@command("store")
def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the month-end risk history."""
    return portfolios.backfill_risk_history(_open_store(spark, args))


@command("store", "training-dir", optional=["align", "gap"])
def prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the training set from the stored prices."""
    store = _open_store(spark, args)
    align = args.align or PER_SYMBOL
    return volatility.prepare_training_set(store, args.training_dir, align, args.gap)


@command("store", "training-dir", optional=["model-dir", "seed"])
def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save a network for every symbol in the training set."""
    run = volatility.train_models(
        args.training_dir, _open_model_store(spark, args), args.seed
    )
    _show_skipped(volatility.SKIPPED_SAMPLES, run.skipped, args)
    return run.results


@command("store", "fresh-from", optional=["model-dir", "run-date", "seed"])
def retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain only the tickers whose model is missing, invalid or stale."""
    stores = _open_store(spark, args), _open_model_store(spark, args)
    return volatility.retrain_stale_models(
        *stores, _resolve_run_date(args), args.fresh_from, args.seed
    )


@command("store", optional=["seed"])
def walk_forward(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a walk-forward evaluation, refitting and scoring the networks for each year."""
    return volatility.evaluate_walk_forward(_open_store(spark, args), args.seed)


@command("store", optional=["model-dir"])
def train_pooled(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save one model for all tickers."""
    return volatility.train_pooled_model(
        _open_store(spark, args), _open_model_store(spark, args)
    )


@command("store", optional=["model-dir", "align"])
def forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append every eligible ticker's next-day volatility to the forecast history."""
    stores = _open_store(spark, args), _open_model_store(spark, args)
    run = volatility.append_forecasts(*stores, args.align or PER_SYMBOL)
    _show_skipped(volatility.SKIPPED_FORECASTS, run.skipped, args)
    return run.forecasts


@command("store", optional=["model-dir"])
def backfill_forecasts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill forecasts for past dates missing from the forecast history."""
    run = volatility.backfill_forecasts(
        _open_store(spark, args), _open_model_store(spark, args)
    )
    _show_skipped(volatility.SKIPPED_BACKFILLS, run.skipped, args)
    return run.forecasts


@command("store", "export-dir", optional=["rows-per-file", "only-changed"])
def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the dashboard's four CSV datasets, each at EXPORT_DIR/NAME/*.csv."""
    options = {"rows_per_file": args.rows_per_file, "only_changed": args.only_changed}
    exports.write_exports(_open_store(spark, args), args.export_dir, **options)
    return exports.audit_exports(spark, args.export_dir)


@command("export-dir")
def finish_export(spark: SparkSession, args: Namespace) -> None:
    """Complete an export that was interrupted during the file swap. Does not need the store."""
    print(
        "Finished the switch."
        if finish_switch(spark, args.export_dir)
        else "Nothing to finish."
    )


@command("store", "export-dir")
def export_matrices(spark: SparkSession, args: Namespace) -> None:
    """Write closes and volumes as wide CSV tables with a column per symbol."""
    exports.write_matrices(_open_store(spark, args), args.export_dir)


@command("store", "symbols")
def matrix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show closes and volumes by date for the given symbols, pivoted by symbol."""
    return exports.named_symbol_matrix(_open_store(spark, args), args.symbols)


_RUN_REQUIRED_OPTIONS = (
    "store",
    "feed",
    "watchlist",
    "start",
    "end",
    "raw-dir",
    "training-dir",
)
_RUN_OPTIONAL_OPTIONS = (
    "model-dir",
    "export-dir",
    "run-date",
    "run-id",
    "align",
    "seed",
    "overlap-days",
)


@command(*_RUN_REQUIRED_OPTIONS, optional=_RUN_OPTIONAL_OPTIONS)
def first_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bootstrap a store: fetch, load, set weights, compute risk, train, forecast and export."""
    return refresh.first_run(
        _open_store(spark, args), _build_refresh(spark, args), args.run_id
    )


@command(
    *_RUN_REQUIRED_OPTIONS, optional=[*_RUN_OPTIONAL_OPTIONS, "all-tickers", "train"]
)
def daily_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch, load, rebalance, compute risk, prepare samples and forecast."""
    run_args = _open_store(spark, args), _build_refresh(spark, args), args.run_id
    return refresh.daily_refresh(
        *run_args, all_tickers=args.all_tickers, train=args.train
    )


@command("store", "url", optional=["properties"])
def pull(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import the core tables from a relational database."""
    database.pull_from_database(_open_store(spark, args), _database(spark, args))
    return tables.profile_store(_open_store(spark, args))


@command("store", "url", optional=["properties"])
def push(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write new and changed tickers, prices, snapshots and forecasts to a relational database."""
    return database.push_to_database(_open_store(spark, args), _database(spark, args))


_STREAM_OPTIONS = ("every", "files-per-batch")


@command("store", "feed", optional=_STREAM_OPTIONS)
def stream_prices(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming feed files and upsert them into the price table."""
    feed_df = read_stream(spark, args.feed, PRICE_FEED, args.files_per_batch)
    prices.start_price_upsert(
        _open_store(spark, args), feed_df, args.every
    ).awaitTermination()


@command("store", "raw-dir", optional=_STREAM_OPTIONS)
def stream_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load each raw file once, as it arrives."""
    store = _open_store(spark, args)
    ingest_query = prices.start_file_ingest(
        store, args.raw_dir, args.files_per_batch, args.every
    )
    ingest_query.awaitTermination()
    return prices.build_ingest_report(store)


@command("store", "bars", optional=_STREAM_OPTIONS)
def stream_ticker_risk(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain the live ticker risk table."""
    bars_df = read_stream(spark, args.bars, DAILY_PRICES, args.files_per_batch)
    risk.start_ticker_risk(
        _open_store(spark, args), bars_df, args.every
    ).awaitTermination()
    return risk.read_ticker_board(_open_store(spark, args))


@command("store", "bars", optional=_STREAM_OPTIONS)
def stream_portfolio_risk(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain the live portfolio risk table."""
    bars_df = read_stream(spark, args.bars, DAILY_PRICES, args.files_per_batch)
    risk.start_portfolio_risk(
        _open_store(spark, args), bars_df, args.every
    ).awaitTermination()
    return _open_store(spark, args).read(risk.PORTFOLIO_BOARD)


@command("store", "feed", optional=["model-dir", *_STREAM_OPTIONS])
def stream_forecasts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain the live table of next-day forecasts."""
    store = _open_store(spark, args)
    model_store = _open_model_store(spark, args)
    feed_df = read_stream(spark, args.feed, PRICE_FEED, args.files_per_batch)
    forecasts.start_forecast_board(
        store, feed_df, model_store, args.every
    ).awaitTermination()
    return store.read(forecasts.FORECAST_BOARD)


@command("store", "forecasts", "bars", optional=_STREAM_OPTIONS)
def stream_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain breach alerts for price moves that far exceed their forecast volatility."""
    store = _open_store(spark, args)
    forecasts_df = read_stream(
        spark, args.forecasts, VOLATILITY_FORECASTS, args.files_per_batch
    )
    bars_df = read_stream(spark, args.bars, DAILY_PRICES, args.files_per_batch)
    forecasts.start_breach_alerts(
        store, forecasts_df, bars_df, args.every
    ).awaitTermination()
    return store.read(forecasts.BREACH_ALERTS)


@command("store", "feed", optional=_STREAM_OPTIONS)
def stream_freshness(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain hourly feed health metrics."""
    feed_df = read_stream(spark, args.feed, PRICE_FEED, args.files_per_batch)
    monitoring.start_feed_freshness(
        _open_store(spark, args), feed_df, args.every
    ).awaitTermination()
    return _open_store(spark, args).read(monitoring.FEED_HOURS)


@command("name", "data-dir")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined, read-only query on a data folder or a store."""
    return discover_queries()[args.name](spark, args.data_dir)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskframe", description="Portfolio risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, required, optional in _COMMANDS:
        name = func.__name__.replace("_", "-")
        summary = func.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=func)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )
        subparser.add_argument(
            "--show", type=int, default=20, help="report rows to print"
        )
        subparser.add_argument(
            "--output", help="new folder for the whole report, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand and return the process exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        report_df = args.run(spark, args)
    except refresh.StepFailed as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    except _HANDLED_ERRORS as error:
        log.error("%s", error)
        return 1
    if report_df is not None:
        if args.output:
            report_df.write.parquet(args.output)
            report_df = spark.read.parquet(args.output)
        _show("Report", report_df, args)
    return 0


def _show(title: str, df: DataFrame, args: Namespace) -> None:
    print(title)
    df.show(args.show, truncate=40)


def _show_skipped(table: Table, df: DataFrame, args: Namespace) -> None:
    _show(
        f"All {df.count()} rows of this list are stored in the table {table.name}",
        df,
        args,
    )


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.store)


def _open_model_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.model_dir or args.store)


def _read_parquet(spark: SparkSession, table: Table, path: str) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(path)


def _read_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return _read_parquet(spark, PRICE_FEED, args.feed)


def _resolve_run_date(args: Namespace) -> dt.date:
    return args.run_date or dt.datetime.now(dt.UTC).date()


def _database(spark: SparkSession, args: Namespace) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(spark, args.url, properties)


def _build_refresh(spark: SparkSession, args: Namespace) -> refresh.Refresh:
    return refresh.Refresh(
        feed=_read_feed(spark, args),
        watchlist=_read_parquet(spark, WATCHLIST, args.watchlist),
        fetch_start=args.start,
        fetch_end=args.end,
        run_date=_resolve_run_date(args),
        raw_dir=args.raw_dir,
        training_dir=args.training_dir,
        model_dir=args.model_dir,
        export_dir=args.export_dir,
        align=args.align or PER_SYMBOL,
        seed=args.seed,
        overlap_days=args.overlap_days,
    )
