"""The file-to-file report job and the settings a scheduler uses to launch it."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillsift.plans.manifest import (
    build_run_manifest,
    feeds_from_aggregates,
    aggregate_lines_by_file,
    aggregate_payments_by_file,
)
from tillsift.plans.report import declined_legitimate_report, report_rows, sort_report
from tillsift.schemas import DEFAULT_REPORT_YEAR
from tillsift.sources.feeds import Paths, list_files, read_order_lines, read_payments
from tillsift.sources.filesystem import file_count
from tillsift.sources.scratch import temporary_table
from tillsift.sources.sinks import check_save_mode, write_report

_log = logging.getLogger(__name__)

# Required settings with no default.
_PATH_SETTINGS = ("PEDIDOS_INPUT_PATH", "PAGAMENTOS_INPUT_PATH", "OUTPUT_PATH")

_EXCLUDED_RULES = "spark.sql.adaptive.optimizer.excludedRules"
_EMPTY_SIDE_RULE = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"


@dataclass(frozen=True)
class ReportJob:
    """Read both feeds strictly and write one year's sorted report as Parquet.

    If `manifest` is set, the run manifest is written to that folder afterwards; see `build_run_manifest`.
    """

    orders: Paths
    payments: Paths
    output: str
    year: int = DEFAULT_REPORT_YEAR
    mode: str = "overwrite"
    manifest: str | None = None

    def __post_init__(self) -> None:
        check_save_mode(self.mode)

    @classmethod
    def from_settings(cls, settings: Mapping[str, str]) -> "ReportJob":
        """Build a job from environment settings. Raises ValueError for a missing or invalid setting.

        `PEDIDOS_INPUT_PATH`, `PAGAMENTOS_INPUT_PATH` and `OUTPUT_PATH` are required, so that changing only
        the year cannot overwrite another year's report. `REPORT_YEAR`, `WRITE_MODE` and `MANIFEST_PATH` are optional.
        """
        if missing := [name for name in _PATH_SETTINGS if not settings.get(name)]:
            raise ValueError(f"Set {', '.join(missing)}")
        year = settings.get("REPORT_YEAR", cls.year)
        try:
            year = int(year)
        except ValueError:
            raise ValueError(f"REPORT_YEAR must be an integer, not {year!r}") from None
        paths = [settings[name] for name in _PATH_SETTINGS]
        return cls(
            *paths,
            year,
            settings.get("WRITE_MODE", cls.mode),
            settings.get("MANIFEST_PATH"),
        )

    def run(self, spark: SparkSession) -> None:
        """Run the job on the caller's session.

        A malformed record or a path that matches no files raises an error before the output is modified.
        """
        traced = bool(self.manifest)
        lines = read_order_lines(spark, self.orders, traced=traced)
        payments = read_payments(spark, self.payments, traced=traced)
        for paths, feed in ((self.orders, lines), (self.payments, payments)):
            _log.info("%s matches %d files", paths, file_count(feed))
        observations = Observation(), Observation()
        feeds = [
            feed.observe(obs, count("*").alias("rows"))
            for feed, obs in zip((lines, payments), observations)
        ]
        with _disable_empty_relation_propagation(spark):
            if self.manifest:
                self._write_with_manifest(spark, *feeds)
            else:
                write_report(
                    declined_legitimate_report(*feeds, self.year),
                    self.output,
                    self.mode,
                )
        _log.info(
            "Read %d order lines and %d payments for %s",
            *(obs.get["rows"] for obs in observations),
            self,
        )

    def _write_with_manifest(
        self, spark: SparkSession, lines: DataFrame, payments: DataFrame
    ) -> None:
        """Write the report and manifest from materialized per-file aggregates, so the input is parsed once."""
        files = list_files(spark, self.orders), list_files(spark, self.payments)
        with (
            temporary_table(
                spark, aggregate_lines_by_file(lines, self.year)
            ) as subtotals,
            temporary_table(spark, aggregate_payments_by_file(payments)) as declines,
        ):
            report = report_rows(*feeds_from_aggregates(subtotals, declines), self.year)
            observation = Observation()
            with temporary_table(
                spark, report.observe(observation, count("*").alias("rows"))
            ) as staged_report:
                write_report(sort_report(staged_report), self.output, self.mode)
                manifest = build_run_manifest(
                    (subtotals, declines), files, staged_report, observation.get["rows"]
                )
                manifest.write.parquet(self.manifest, mode=self.mode)


@contextmanager
def _disable_empty_relation_propagation(spark: SparkSession) -> Iterator[None]:
    """Prevent AQE from skipping one feed, and its validation, when the other side of the join is empty."""
    previous_rules = spark.conf.get(_EXCLUDED_RULES, None) or ""
    spark.conf.set(_EXCLUDED_RULES, f"{previous_rules},{_EMPTY_SIDE_RULE}")
    try:
        yield
    finally:
        spark.conf.set(_EXCLUDED_RULES, previous_rules)
