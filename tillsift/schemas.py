"""Schemas for the two feeds and the report.

Column names are in Portuguese to match the shop's file format: *pedido* is an order, *pagamento* a
payment, *uf* a state code and *data_arquivo* the delivery date of a row's source file. The feeds
enforce no constraints, so every field is nullable.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
INTEGER = LongType()
FLAG = BooleanType()
DAY = DateType()
INSTANT = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Source file and report schemas, with fields in file order.
ORDER_LINE_SCHEMA = build_schema(
    id_pedido=TEXT,
    produto=TEXT,
    valor_unitario=NUMBER,
    quantidade=INTEGER,
    data_criacao=TEXT,
    uf=TEXT,
    id_cliente=INTEGER,
)
_ATTEMPT_SCHEMA = build_schema(
    id_pedido=TEXT,
    forma_pagamento=TEXT,
    valor_pagamento=NUMBER,
    status=FLAG,
    data_processamento=TEXT,
)
FRAUD_CHECK_SCHEMA = build_schema(fraude=FLAG, score=NUMBER)
PAYMENT_SCHEMA = build_schema(_ATTEMPT_SCHEMA, avaliacao_fraude=FRAUD_CHECK_SCHEMA)
REPORT_SCHEMA = build_schema(
    id_pedido=TEXT,
    uf=TEXT,
    forma_pagamento=TEXT,
    valor_total_pedido=NUMBER,
    data_pedido=INSTANT,
)

# Variants for analytics: a parsed creation timestamp and flattened fraud fields.
TYPED_ORDER_LINE_SCHEMA = build_schema(
    **{field.name: field.dataType for field in ORDER_LINE_SCHEMA}
    | {"data_criacao": INSTANT}
)
FLAT_PAYMENT_SCHEMA = build_schema(_ATTEMPT_SCHEMA, FRAUD_CHECK_SCHEMA)

# Schemas of ingested tables.
DELIVERED_ORDER_LINE_SCHEMA = build_schema(ORDER_LINE_SCHEMA, data_arquivo=DAY)
DELIVERED_PAYMENT_SCHEMA = build_schema(PAYMENT_SCHEMA, data_arquivo=DAY)
RAW_LINE_SCHEMA = build_schema(arquivo=TEXT, linha=INTEGER, texto=TEXT)
STATE_SCHEMA = build_schema(uf=TEXT, regiao=TEXT)
CHARGEBACK_NOTICE_SCHEMA = build_schema(
    id_chargeback=INTEGER,
    id_pedido=TEXT,
    data_abertura=TEXT,
    valor_estornado=NUMBER,
    motivo=TEXT,
    data_arquivo=DAY,
)

# The payment methods that the payment feed declares.
PAYMENT_METHODS = ("PIX", "BOLETO", "CARTAO_CREDITO")

DEFAULT_REPORT_YEAR = 2025
