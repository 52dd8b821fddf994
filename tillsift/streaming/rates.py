"""Monitor the rate of legitimate declines in the payment stream to detect gateway outages early."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillsift.functions.binding import evaluate_once
from tillsift.functions.times import utc_date
from tillsift.functions.verdicts import is_legitimate_decline
from tillsift.operators.payments import processing_time
from tillsift.schemas import (
    DELIVERED_PAYMENT_SCHEMA,
    INSTANT,
    INTEGER,
    NUMBER,
    TEXT,
    build_schema,
)
from tillsift.sources.stored import KeyedTable
from tillsift.streaming.jobs import StreamJob


class DeclineRateMonitor(StreamJob):
    """Compute the legitimate decline rate per payment method over one-hour windows sliding every 30 minutes.

    Payments with no timestamp, or delivered more than `late_days` after their processing date, go to a side output.
    Lateness is evaluated per row: with a watermark, one future-dated payment could cause all others to be dropped.
    State holds one row per window and method, so it grows with the time range rather than with payment volume.
    """

    SCHEMA = build_schema(
        window_start=INSTANT,
        forma_pagamento=TEXT,
        payment_count=INTEGER,
        legit_declines=INTEGER,
        decline_rate=NUMBER,
    )
    SET_ASIDE = build_schema(DELIVERED_PAYMENT_SCHEMA, reason=TEXT)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        every: str | None = None,
        late_days: int = 7,
    ) -> None:
        super().__init__(spark, root, every)
        self._late_days = late_days
        self._windows = KeyedTable(
            spark, f"{root}/windows", self.SCHEMA, ["window_start", "forma_pagamento"]
        )

    def start(self, payments: DataFrame) -> list[StreamingQuery]:
        """Start the queries. `payments` must include `data_arquivo`; see `dated` in `stream_payments`."""
        lag_days = datediff("data_arquivo", utc_date(col("processed_at")))
        reason = when(lag_days.isNull(), "untimed").when(
            lag_days > self._late_days, "late"
        )
        classified = payments.withColumn(
            "processed_at", evaluate_once(processing_time())
        ).withColumn("reason", reason)
        windowed_rates = (
            classified.filter(isnull("reason"))
            .groupBy(window("processed_at", "1 hour", "30 minutes"), "forma_pagamento")
            .agg(
                count("*").alias("payment_count"),
                count_if(is_legitimate_decline()).alias("legit_declines"),
            )
            .withColumn("window_start", col("window.start"))
            .withColumn("decline_rate", col("legit_declines") / col("payment_count"))
        )
        excluded = classified.filter(isnotnull("reason")).select(self.SET_ASIDE.names)
        return [
            self._store(windowed_rates, self._windows, "windows"),
            self._append(excluded, "set_aside"),
        ]

    def read(self) -> DataFrame:
        return self._windows.read()

    def set_aside(self) -> DataFrame:
        """Read the payments excluded from the rates, each with a `reason` of `late` or `untimed`."""
        return self._spark.read.schema(self.SET_ASIDE).parquet(
            f"{self._root}/set_aside"
        )
