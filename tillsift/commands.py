"""CLI commands. Each runs one of the library's jobs on the given input and output paths.

A function's docstring is its help text. Parameters after `spark` become positional arguments, and
keyword-only parameters become options.
"""

import inspect
import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsift.catalogue import get_table_queries
from tillsift.models import classifiers
from tillsift.plans.history import OrderHistory
from tillsift.plans.incremental import IncrementalReport, LatestPayments
from tillsift.plans.ingestion import (
    IngestedOrderLines,
    IngestedPayments,
    ingested_feeds,
    write_tolerant_report,
)
from tillsift.plans.publishing import PublishedReport, YearlyReports
from tillsift.plans.star import SalesStarSchema
from tillsift.schemas import DEFAULT_REPORT_YEAR
from tillsift.sources.feeds import read_order_lines, stream_order_lines, stream_payments
from tillsift.sources.filesystem import Location
from tillsift.sources.screening import screen_order_files, screen_payment_files
from tillsift.sources.tables import load_table, read_feeds, read_table
from tillsift.streaming.bursts import DeclineBursts
from tillsift.streaming.payments import OrderPaymentState, PaymentIngest
from tillsift.streaming.rates import DeclineRateMonitor
from tillsift.streaming.reports import BothFeedsReport, NewPaymentsReport
from tillsift.streaming.timeouts import PaymentTimeouts

_log = logging.getLogger(__name__)

FILE_VALIDATORS = {"orders": screen_order_files, "payments": screen_payment_files}
INGESTED_FEEDS = {"orders": IngestedOrderLines, "payments": IngestedPayments}
STREAM_JOBS = {
    "payment-ingest": PaymentIngest,
    "order-state": OrderPaymentState,
    "decline-rates": DeclineRateMonitor,
    "decline-bursts": DeclineBursts,
    "payment-timeouts": PaymentTimeouts,
    "new-payments-report": NewPaymentsReport,
    "both-feeds-report": BothFeedsReport,
}
# Stores that `export` can read, keyed by the command or streaming job that writes them.
STORES = {
    "ingest-orders": IngestedOrderLines,
    "ingest-payments": IngestedPayments,
    "publish": PublishedReport,
    "merge": IncrementalReport,
    "latest": LatestPayments,
    "star": SalesStarSchema,
    **STREAM_JOBS,
}

_ORDER_READERS = {
    PaymentTimeouts: stream_order_lines,
    NewPaymentsReport: read_order_lines,
    BothFeedsReport: stream_order_lines,
}


class UsageError(ValueError):
    """Raised when a command's arguments are invalid or incompatible."""


def query(
    spark: SparkSession,
    name: str,
    tables: str,
    *,
    year: int | None = None,
    output: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Run one query over the loaded tables. Without --output, show its first rows."""
    query_fn = get_table_queries().get(name)
    if query_fn is None:
        raise UsageError(f"No query is called {name}; see `tillsift list`")
    if year is not None and not _accepts_year(query_fn):
        raise UsageError(f"{name} takes no year")
    result = query_fn(spark, tables) if year is None else query_fn(spark, tables, year)
    _write_or_show(result, output, mode)


def load(spark: SparkSession, table: str, files: str, tables: str) -> None:
    """Load complete delivery days into a table. Reloading a day overwrites it."""
    load_table(spark, tables, table, files)


def screen(
    spark: SparkSession, feed: str, files: str, output: str, rejects: str
) -> None:
    """Write the records of valid files, and list every file rejected for a malformed record."""
    FILE_VALIDATORS[feed](spark, files, rejects).write.parquet(output)


def ingest(spark: SparkSession, feed: str, files: str, store: str) -> None:
    """Ingest each file once into a typed table, quarantining invalid records."""
    feed_store = INGESTED_FEEDS[feed](spark, store)
    feed_store.load(feed_store.unread_lines(files))
    _log.info(
        "%d records are in quarantine at %s", feed_store.quarantine().count(), store
    )


def tolerant_report(
    spark: SparkSession,
    orders: str,
    payments: str,
    store: str,
    output: str,
    *,
    year: int = DEFAULT_REPORT_YEAR,
) -> None:
    """Write the report, quarantining malformed lines that would fail the strict job."""
    unread_lines = [
        feed.unread_lines(files)
        for feed, files in zip(ingested_feeds(spark, store), (orders, payments))
    ]
    write_tolerant_report(*unread_lines, store, output, year)


def publish(
    spark: SparkSession,
    tables: str,
    store: str,
    *,
    year: int = DEFAULT_REPORT_YEAR,
    from_history: str | None = None,
) -> None:
    """Atomically replace the published report, so readers never see a partial version."""
    if from_history:
        lines = OrderHistory(spark, _require_existing_store(spark, from_history)).read(
            year
        )
    else:
        lines = read_table(spark, tables, "pedidos")
    PublishedReport(spark, store).publish(
        lines, read_table(spark, tables, "pagamentos"), year
    )


def backfill(
    spark: SparkSession, tables: str, store: str, *, year: int | None = None
) -> None:
    """Backfill the reports for all years. With --year, rebuild only that year."""
    reports = YearlyReports(spark, store)
    if year is None:
        reports.backfill(*read_feeds(spark, tables))
    else:
        reports.rebuild(*read_feeds(spark, tables), year)


def merge(
    spark: SparkSession,
    tables: str,
    store: str,
    last_day: date,
    *,
    year: int = DEFAULT_REPORT_YEAR,
) -> None:
    """Incrementally merge unprocessed delivery days into a stored report.

    Use one store per year. Each day is merged only once, so it must be fully loaded first.
    """
    IncrementalReport(spark, store, year).catch_up(*read_feeds(spark, tables), last_day)


def history(
    spark: SparkSession, tables: str, store: str, first_day: date, last_day: date
) -> None:
    """Load delivery days into the compacted order line history, partitioned by creation month."""
    lines = read_table(spark, tables, "pedidos")
    OrderHistory(spark, store).load(
        lines.filter(col("data_arquivo").between(first_day, last_day))
    )


def latest(
    spark: SparkSession, tables: str, store: str, first_day: date, last_day: date
) -> None:
    """Upsert delivery days into the table of each order's latest payment."""
    payments = read_table(spark, tables, "pagamentos")
    LatestPayments(spark, store).upsert(
        payments.filter(col("data_arquivo").between(first_day, last_day))
    )


def star(spark: SparkSession, tables: str, store: str, last_day: date) -> None:
    """Load unprocessed delivery days into the reporting star schema's fact and dimension tables."""
    SalesStarSchema(spark, store).catch_up(
        *read_feeds(spark, tables), read_table(spark, tables, "estados"), last_day
    )


def stream(
    spark: SparkSession,
    job: str,
    payments: str,
    store: str,
    *,
    orders: str | None = None,
    every: str | None = None,
    batch_bytes: int | None = None,
    year: int = DEFAULT_REPORT_YEAR,
) -> None:
    """Run a streaming job over incoming files, resuming from its store's checkpoint."""
    job_class = STREAM_JOBS[job]
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    feeds = [stream_payments(spark, payments, dated=True, **options)]
    if job_class in _ORDER_READERS:
        if orders is None:
            raise UsageError(f"{job} needs --orders")
        feeds.insert(0, _ORDER_READERS[job_class](spark, orders, **options))
    job_class(spark, store, every=every, **_get_year_kwargs(job_class, year)).run(
        *feeds
    )


def export(
    spark: SparkSession,
    kept_by: str,
    store: str,
    *,
    output: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write a store's current rows as a plain Parquet folder. Without --output, show the first rows."""
    store_class = STORES[kept_by]
    # The year only affects writes to the store, not reads.
    source = store_class(
        spark,
        _require_existing_store(spark, store),
        **_get_year_kwargs(store_class, DEFAULT_REPORT_YEAR),
    )
    _write_or_show(source.read(), output, mode)


def train(
    spark: SparkSession, task: str, tables: str, model: str, last_day: date
) -> None:
    """Train and save a classifier on orders created up to the given date."""
    lines, payments = read_feeds(spark, tables)
    classifiers.train_classifier(
        lines, classifiers.LABELS[task](payments), last_day
    ).save(model)


def score(
    spark: SparkSession, tables: str, model: str, first_day: date, output: str
) -> None:
    """Predict probabilities for orders created since the given date using a saved classifier."""
    classifier = classifiers.OrderClassifier.load(model)
    classifiers.score_orders(
        classifier, *read_feeds(spark, tables), first_day
    ).write.parquet(output)


COMMANDS = [
    query,
    load,
    screen,
    ingest,
    tolerant_report,
    publish,
    backfill,
    merge,
    history,
    latest,
    star,
    stream,
    export,
    train,
    score,
]


def _require_existing_store(spark: SparkSession, store: str) -> str:
    """Validate that the store exists, since a mistyped path would otherwise read as an empty store."""
    if not Location(spark, store).exists():
        raise UsageError(f"There is no store at {store}")
    return store


def _accepts_year(function: Callable) -> bool:
    return "year" in inspect.signature(function).parameters


def _get_year_kwargs(function: Callable, year: int) -> dict[str, int]:
    return {"year": year} if _accepts_year(function) else {}


def _write_or_show(result: DataFrame, output: str | None, mode: str) -> None:
    if output:
        result.write.parquet(output, mode=mode)
    else:
        result.show(truncate=40)
