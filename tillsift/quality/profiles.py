"""Data profiling for both feeds: column statistics, rule violations and delivery timeliness."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    grouping,
    isnotnull,
    isnull,
    length,
    lit,
    trunc,
    when,
)

from tillsift.functions.amounts import finite_or_null, is_positive
from tillsift.functions.times import utc_date
from tillsift.functions.verdicts import fraud_score, is_fraud
from tillsift.operators.days import fill_missing_days
from tillsift.operators.orders import creation_time, with_region
from tillsift.operators.payments import flatten_payments, processing_time
from tillsift.schemas import ORDER_LINE_SCHEMA, PAYMENT_METHODS

_UUID = r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"


def column_profile(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Profile each input column: row, null and exact distinct counts, finite min/max and max string length."""
    lines_profile = _profile_table(lines.select(ORDER_LINE_SCHEMA.names), "pedidos")
    return lines_profile.union(_profile_table(flatten_payments(payments), "pagamentos"))


def _profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Compute value counts for every column in one pass and derive all metrics from them.

    Partial aggregation combines frequent values before the shuffle. Each grouping set covers one column,
    so the other input columns are null in its rows.
    """
    columns = df.columns
    grouped_col_name = coalesce(*[when(grouping(name) == 0, name) for name in columns])
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        grouped_col_name.alias("column_name"), count("*").alias("rows")
    )
    # Zero-count rows keep every column in the profile even when the table is empty.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(columns)).alias("column_name"), lit(0).alias("rows")
    )

    string_value = coalesce(*[name for name, dtype in df.dtypes if dtype == "string"])
    numeric_value = finite_or_null(
        coalesce(*[name for name, dtype in df.dtypes if dtype in ("double", "bigint")])
    )
    has_value = greatest(*map(isnotnull, columns))
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(lit(table_name).alias("table_name"), "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(has_value, 0).otherwise(col("rows"))).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            F.max(length(string_value)).alias("max_length"),
        )
    )


def input_rule_violations(
    lines: DataFrame, payments: DataFrame, states: DataFrame
) -> DataFrame:
    """Count violations of each data contract rule per delivery month. Nulls always count as violations."""
    line_rules = {
        "order_id": col("id_pedido").rlike(_UUID),
        "order_time": creation_time(lines).isNotNull(),
        "state": isnotnull("regiao"),
        "price": is_positive(col("valor_unitario")),
        "quantity": col("quantidade") > 0,
    }
    payment_rules = {
        "payment_id": col("id_pedido").rlike(_UUID),
        "payment_time": processing_time().isNotNull(),
        "method": col("forma_pagamento").isin(*PAYMENT_METHODS),
        "status": isnotnull("status"),
        "fraud_flag": is_fraud().isNotNull(),
        "score": fraud_score().between(0, 1),
    }
    line_violations = _count_violations(with_region(lines, states), line_rules)
    return line_violations.union(_count_violations(payments, payment_rules))


def _count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    monthly = df.groupBy(trunc("data_arquivo", "month").alias("delivery_month")).agg(
        count("*").alias("row_count"),
        *[
            (count("*") - count_if(is_valid)).alias(name)
            for name, is_valid in rules.items()
        ],
    )
    by_rule = monthly.unpivot(
        ["delivery_month", "row_count"], list(rules), "rule_name", "violations"
    )
    return by_rule.select("rule_name", "delivery_month", "row_count", "violations")


def delivery_calendar(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Summarize deliveries per feed and calendar day, including days with no delivery.

    Reports total rows, late-arriving rows, rows without a valid timestamp and the maximum lag in days.
    """

    def compute_lags(df: DataFrame, feed: str, event_time: Column) -> DataFrame:
        lag_days = datediff("data_arquivo", utc_date(event_time))
        return df.select(lit(feed).alias("feed"), "data_arquivo", lag_days.alias("lag"))

    lags = compute_lags(lines, "pedidos", creation_time(lines)).union(
        compute_lags(payments, "pagamentos", processing_time())
    )
    daily = lags.groupBy("feed", "data_arquivo").agg(
        count("*").alias("row_count"),
        count_if(col("lag") > 0).alias("late_count"),
        count_if(isnull("lag")).alias("untimed_count"),
        F.max("lag").alias("max_lag_days"),
    )
    return fill_missing_days(
        daily, "data_arquivo", ["row_count", "late_count", "untimed_count"], ["feed"]
    )
