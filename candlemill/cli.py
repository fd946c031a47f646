"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from candlemill import config, plans
from candlemill.config import Period
from candlemill.jobs import maintenance
from candlemill.jobs.backtest import run_backtest
from candlemill.jobs.daily import raise_failures, run_daily
from candlemill.jobs.home import Home
from candlemill.jobs.publish import publish_feed
from candlemill.jobs.scoring import ScoringSettings, train_and_score
from candlemill.jobs.sync import sync_database
from candlemill.operators import serving
from candlemill.operators.buckets import Shares
from candlemill.operators.ranking import first_per_key
from candlemill.plans.inputs import read_documents, read_feeds
from candlemill.scratch import materialize
from candlemill.session import build_session
from candlemill.sources.csv_files import (
    current_export,
    parse_signal_lines,
    read_lines,
    write_csv,
)
from candlemill.sources.quotes import DOCUMENTS, HISTORY, history_feed
from candlemill.sources.relational import RelationalStore
from candlemill.sources.tables import read_table
from candlemill.sources.topic import MAX_BATCH_MESSAGES, KafkaTopic, Topic
from candlemill.streaming import monitors, signals
from candlemill.streaming.derived import (
    CurrentIndicators,
    DerivedTable,
    FeatureTable,
    LiveScores,
    SettledLabels,
)

DERIVED_TABLES = {
    "features": FeatureTable,
    "current_indicators": CurrentIndicators,
    "labels": SettledLabels,
    "live_scores": LiveScores,
}
STREAM_MONITORS = {
    "latest_closes": signals.track_latest_closes,
    "feed_runs": monitors.track_runs,
    "feed_lateness": monitors.track_lateness,
}

OPTIONS = {
    "table": dict(choices=[*STREAM_MONITORS, "live_signals"]),
    "derived": dict(choices=DERIVED_TABLES),
    "--rebuild": dict(action="store_true", help="compute the whole table anew"),
    "name": dict(
        choices=plans.catalog(),
        metavar="NAME",
        help="a plan, as listed by the plans command",
    ),
    "--home": dict(
        required=True, help="the folder in which the jobs keep their tables and exports"
    ),
    "--data": dict(required=True, help="the folder with the input tables"),
    "--out": dict(
        help="write the result as Parquet to this new folder instead of showing its first rows"
    ),
    "--kafka": dict(
        metavar="SERVERS",
        help="use these brokers instead of the topic folder in the home",
    ),
    "--max-batch": dict(
        type=int,
        default=MAX_BATCH_MESSAGES,
        help="the most messages per batch; 0 for no limit",
    ),
    "--feed": dict(choices=[HISTORY, DOCUMENTS], default=HISTORY),
    "--start": dict(
        type=date.fromisoformat,
        default=config.FIRST_QUOTE_DATE,
        help="first day of the downloads",
    ),
    "--end": dict(
        type=date.fromisoformat, help="first day of the downloads to leave out"
    ),
    "--follow": dict(
        nargs="*",
        choices=DERIVED_TABLES,
        default=[],
        help="tables to refresh after every batch",
    ),
    "--no-publish": dict(action="store_true"),
    "--no-ingest": dict(action="store_true"),
    "--train-from": dict(type=date.fromisoformat, default=config.TRAINING_PERIOD.first),
    "--train-to": dict(type=date.fromisoformat, default=config.TRAINING_PERIOD.last),
    "--clean-labels": dict(
        action="store_true",
        help="train only on outcomes known within the training period",
    ),
    "--benchmark": dict(default=config.BENCHMARK),
    "--threshold": dict(type=float, default=config.BUY_THRESHOLD),
    "--year": dict(type=int, default=config.BACKTEST_YEAR),
    "--buy-share": dict(type=float, default=config.BUY_FRACTION),
    "--sell-share": dict(type=float, default=config.SELL_FRACTION),
    "day": dict(type=date.fromisoformat),
    "horizon": dict(choices=serving.HORIZON_NAMES),
    "--day": dict(type=date.fromisoformat),
    "--symbol": dict(),
    "--url": dict(required=True, help="the database's JDBC URL"),
    "--properties": dict(
        type=Path, help="a JSON file of JDBC properties, such as user and password"
    ),
}
_STREAMING_OPTIONS = ("--kafka", "--max-batch")
_SCORING_OPTIONS = (
    "--train-from",
    "--train-to",
    "--clean-labels",
    "--benchmark",
    "--threshold",
)


def _create_streaming_workspace(spark: SparkSession, args: argparse.Namespace) -> Home:
    return Home(spark, args.home, args.max_batch or None)


def _create_derived_table(
    workspace: Home, name: str, args: argparse.Namespace
) -> DerivedTable:
    return DERIVED_TABLES[name](
        workspace.store, f"{workspace.path}/{name}", args.benchmark
    )


def _resolve_topic(workspace: Home, args: argparse.Namespace) -> Topic:
    return (
        KafkaTopic(args.kafka, max_messages_per_batch=workspace.max_batch_messages)
        if args.kafka
        else workspace.topic
    )


def _build_scoring_settings(args: argparse.Namespace) -> ScoringSettings:
    return ScoringSettings(
        Period(args.train_from, args.train_to),
        args.benchmark,
        args.threshold,
        args.clean_labels,
    )


def _deliver(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(50, truncate=False)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize the workspace's store from an existing stock_data table."""
    store = Home(spark, args.home).store
    if store.exists():
        raise SystemExit(f"{args.home} already has a store")
    store.load(read_table(spark, args.data, "stock_data"))


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish one provider's landed quotes to the topic and the archive."""
    workspace = _create_streaming_workspace(spark, args)
    if args.feed == HISTORY:
        feed = history_feed(
            read_table(spark, args.data, "quote_history"), args.start, args.end
        )
    else:
        feed = read_documents(spark, args.data)
    print(
        publish_feed(
            feed,
            _resolve_topic(workspace, args),
            workspace.archive,
            workspace.feed_problems,
        )
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest all available messages from the topic into the store."""
    workspace = _create_streaming_workspace(spark, args)
    tables = [_create_derived_table(workspace, name, args) for name in args.follow]
    print(
        workspace.ingest.drain(
            _resolve_topic(workspace, args).stream(spark),
            *(table.after_batch for table in tables),
        )
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh a derived table from the store's new and corrected bars, and show it."""
    table = _create_derived_table(Home(spark, args.home), args.derived, args)
    if args.rebuild:
        table.rebuild()
    else:
        table.refresh()
    _deliver(table.read(), args)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain, score the pending rows and write the exports."""
    workspace = Home(spark, args.home)
    print(
        train_and_score(
            workspace.store, workspace.exports, _build_scoring_settings(args)
        )
    )


def daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the publish, ingest and score steps in order."""
    workspace = _create_streaming_workspace(spark, args)
    outcomes = run_daily(
        workspace,
        args.data,
        _resolve_topic(workspace, args),
        not args.no_publish,
        not args.no_ingest,
        _build_scoring_settings(args),
    )
    print(*outcomes, sep="\n")
    raise_failures(outcomes)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missing bars from the landed quotes, bypassing the topic."""
    print(
        f"Added {maintenance.backfill(Home(spark, args.home).store, read_feeds(spark, args.data)).count()} bars"
    )


def writeback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update pending rows with probabilities from an external scorer."""
    scored_df = Home(spark, args.home).store.write_scores(
        read_table(spark, args.data, "score_updates")
    )
    print(f"Scored {scored_df.count()} bars")


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a live table from the topic, and show it."""
    workspace = _create_streaming_workspace(spark, args)
    messages_df = _resolve_topic(workspace, args).stream(spark)
    path = f"{workspace.path}/{args.table}"
    if args.table in STREAM_MONITORS:
        _deliver(STREAM_MONITORS[args.table](messages_df, path), args)
    else:
        _deliver(
            signals.join_bars_with_scores(messages_df, workspace.score_stream(), path),
            args,
        )


def alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Emit buy alerts for new score updates, and show all alerts to date."""
    workspace = _create_streaming_workspace(spark, args)
    domains_df = read_table(spark, args.data, "symbol_domains")
    _deliver(
        signals.emit_buy_alerts(
            workspace.score_stream(),
            domains_df,
            f"{workspace.path}/buy_alerts",
            args.threshold,
        ),
        args,
    )


def backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export return curves for the stored signals and the benchmark."""
    workspace = Home(spark, args.home)
    shares = Shares(args.buy_share, args.sell_share)
    run_backtest(
        workspace.store.read(),
        f"{workspace.exports}/backtest",
        args.year,
        shares,
        args.benchmark,
    )


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the dashboard's recommendations and chart series from the signal export."""
    exports_path = Home(spark, args.home).exports
    signals_df = materialize(
        parse_signal_lines(read_lines(spark, current_export(f"{exports_path}/signals")))
    )
    domains_df = read_table(spark, args.data, "symbol_domains")
    write_csv(
        serving.build_recommendations(signals_df, domains_df, args.symbol, args.day),
        f"{exports_path}/recommendations",
    )
    write_csv(
        serving.build_performance_chart(signals_df, args.symbol),
        f"{exports_path}/performance",
    )


def lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Look up the stored signals for a given date."""
    bars_df = Home(spark, args.home).store.read(Period(args.day, args.day))
    _deliver(serving.lookup_signals(bars_df, args.day, args.horizon, args.symbol), args)


def sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync missing bars and scores from the store to a database's stock_data table."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    stored_df = Home(spark, args.home).store.read()
    bars_df = first_per_key(stored_df, config.BAR_KEY, ["id"])
    scores_df = stored_df.withColumn("update_id", stored_df["id"])
    print(
        sync_database(
            RelationalStore(spark, args.url, properties=properties),
            bars_df,
            scores_df,
            args.threshold,
        )
    )


def plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query against a data directory."""
    _deliver(plans.catalog()[args.name](spark, args.data), args)


COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], None], Sequence[str]] = {
    load: ("--home", "--data"),
    publish: ("--home", "--data", "--feed", "--start", "--end", *_STREAMING_OPTIONS),
    ingest: ("--home", *_STREAMING_OPTIONS, "--follow", "--benchmark"),
    refresh: ("derived", "--home", "--rebuild", "--benchmark", "--out"),
    score: ("--home", *_SCORING_OPTIONS),
    daily: (
        "--home",
        "--data",
        *_STREAMING_OPTIONS,
        "--no-publish",
        "--no-ingest",
        *_SCORING_OPTIONS,
    ),
    backfill: ("--home", "--data"),
    writeback: ("--home", "--data"),
    watch: ("table", "--home", *_STREAMING_OPTIONS, "--out"),
    alerts: ("--home", "--data", "--max-batch", "--threshold", "--out"),
    backtest: ("--home", "--year", "--buy-share", "--sell-share", "--benchmark"),
    dashboard: ("--home", "--data", "--symbol", "--day"),
    lookup: ("day", "horizon", "--home", "--symbol", "--out"),
    sync: ("--home", "--url", "--properties", "--threshold"),
    plan: ("name", "--data", "--out"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, which stores the selected subcommand's handler in ``command``."""
    parser = argparse.ArgumentParser(
        prog="candlemill", description="Price bars to buy signals, on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("plans", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, plan_fn in plans.catalog().items():
            print(f"{name:30} {inspect.getdoc(plan_fn).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    with build_session(args.master) as spark:
        args.command(spark, args)
