"""Normalize and deduplicate the feeds for analyses that need clean input.

The results keep the feed schemas, so any analysis can use them in place of the raw rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, when

from tillsift.functions.spellings import (
    normalize_payment_method,
    normalize_order_id,
    normalize_state_code,
)
from tillsift.plans.report import declined_legitimate_report
from tillsift.schemas import ORDER_LINE_SCHEMA, PAYMENT_SCHEMA

_STANDARD_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_BARE_UUID = r"\A([0-9a-f]{8})([0-9a-f]{4})([0-9a-f]{4})([0-9a-f]{4})([0-9a-f]{12})\z"


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Normalize order ids and state codes, then deduplicate, keeping the earliest delivery date."""
    normalized = lines.withColumns(
        {"id_pedido": _normalize_order_id(), "uf": normalize_state_code(col("uf"))}
    )
    return normalized.groupBy(ORDER_LINE_SCHEMA.names).agg(
        F.min("data_arquivo").alias("data_arquivo")
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """Normalize order ids and payment methods, then deduplicate, keeping the earliest delivery date."""
    method = normalize_payment_method(col("forma_pagamento"))
    normalized = payments.withColumns(
        {"id_pedido": _normalize_order_id(), "forma_pagamento": method}
    )
    return normalized.groupBy(PAYMENT_SCHEMA.names).agg(
        F.min("data_arquivo").alias("data_arquivo")
    )


def cleaned_report(lines: DataFrame, payments: DataFrame, year: int) -> DataFrame:
    """Build the report from cleaned feeds, so duplicates do not inflate it and id formatting does not drop rows."""
    return declined_legitimate_report(
        clean_order_lines(lines), clean_payments(payments), year
    )


def _normalize_order_id() -> Column:
    """Normalize UUIDs to the canonical lowercase, hyphenated form. Other ids are left unchanged."""
    raw_id = col("id_pedido")
    hyphenated = regexp_replace(
        normalize_order_id(raw_id), _BARE_UUID, "$1-$2-$3-$4-$5"
    )
    return when(
        ~raw_id.rlike(_STANDARD_UUID) & hyphenated.contains("-"), hyphenated
    ).otherwise(raw_id)
