"""Payment line parsing and validation, shared by the strict readers, file screening and ingestion."""

from functools import reduce
from operator import or_
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from tillsift.functions.binding import let
from tillsift.schemas import (
    FLAT_PAYMENT_SCHEMA,
    FRAUD_CHECK_SCHEMA,
    PAYMENT_SCHEMA,
    TEXT,
    build_schema,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_ANY_OBJECT_SCHEMA = build_schema(id_pedido=TEXT)
_TEXT_KEYS = [
    rf'"{field.name}"\s*+:\s*+' for field in PAYMENT_SCHEMA if field.dataType == TEXT
]
_NUMBER_IN_TEXT_FIELD = rf"({'|'.join(_TEXT_KEYS)})(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,}}])"


def parse_json_objects(
    text: Column,
    element_type: DataType,
    opens_like: Column | None = None,
    **options: str,
) -> Column:
    """Parse exactly one JSON object or array of objects into an array of `element_type`, or null if invalid.

    Spark stops after the first JSON value and ignores trailing content. To detect it, the line is wrapped in an
    envelope and followed by a random sentinel, which is parsed in the expected position only if the line is
    exactly one value. If `text` is expensive to compute, pass a cheaper column with the same prefix as `opens_like`.
    """
    sentinel = token_hex(8)
    is_array = (text if opens_like is None else opens_like).rlike(r"\A\s*\[")
    array_json = when(is_array, text).otherwise(concat(lit("["), text, lit("]")))
    envelope_json = concat(
        lit(f'{{"{sentinel}":['), array_json, lit(f',[{{"id_pedido":"{sentinel}"}}]]}}')
    )
    envelope_schema = build_schema(
        **{sentinel: ArrayType(ArrayType(element_type))}, unparsed=TEXT
    )

    def unwrap(parsed: Column) -> Column:
        objects = get(parsed[sentinel], 0)
        trailer = get(parsed[sentinel], 1)
        is_fully_parsed = parsed["unparsed"].isNull() & (
            get(trailer, 0)["id_pedido"] == sentinel
        )
        all_non_null = forall(objects, lambda obj: obj.isNotNull())
        return when(
            is_fully_parsed & all_non_null & (is_array | (size(objects) == 1)), objects
        )

    return let(
        from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS | options),
        unwrap,
    )


def parse_payment_line(text: Column, non_finite: bool = False) -> Column:
    """Parse a line into an array of payments, or null if it is malformed.

    Numbers in string fields are quoted first, since Spark would turn an id such as `1.50` into `1.5`.
    `non_finite` allows NaN and infinite values, which standard JSON lacks, in the format Spark writes them.
    """
    # Checking one key at a time is several times faster than the regex replacement, which few lines need.
    has_number = reduce(or_, (text.rlike(rf"{key}[-\d]") for key in _TEXT_KEYS))
    quoted = when(
        has_number, regexp_replace(text, _NUMBER_IN_TEXT_FIELD, '$1"$2"')
    ).otherwise(text)
    return parse_json_objects(
        quoted, PAYMENT_SCHEMA, opens_like=text, allowNonNumericNumbers=str(non_finite)
    )


def classify_line_error(text: Column) -> Column:
    """Classify a malformed line as a `syntax` error or a `type` mismatch."""
    return when(
        parse_json_objects(text, _ANY_OBJECT_SCHEMA).isNull(), "syntax"
    ).otherwise("type")


def parse_payment_records(lines: DataFrame) -> DataFrame:
    """Explode non-blank `texto` lines into one row per payment, adding `record_no`, `fault` and flattened fields.

    A malformed line yields a single row with null fields. Its `fault` is `syntax` if the line is not a JSON
    object or array of objects, or `type` if a value has the wrong type.
    """
    text = col("texto")
    records = lines.select(
        "*", posexplode(_payments_or_null_record(text)).alias("_index", "_payment")
    )
    fields = [
        col(
            f"_payment.avaliacao_fraude.{name}"
            if name in FRAUD_CHECK_SCHEMA.names
            else f"_payment.{name}"
        )
        for name in FLAT_PAYMENT_SCHEMA.names
    ]
    return records.select(
        *lines.columns,
        (col("_index") + 1).alias("record_no"),
        when(isnull("_payment"), classify_line_error(text)).alias("fault"),
        *fields,
    )


def require_order_id(records: DataFrame) -> DataFrame:
    """Set `fault` to `missing` for parsed payments without an order id, and null out their fields."""
    is_missing_id = isnull("id_pedido")
    validated_cols = {
        name: when(~is_missing_id, col(name)) for name in FLAT_PAYMENT_SCHEMA.names
    }
    return records.withColumns(
        {"fault": coalesce("fault", when(is_missing_id, "missing")), **validated_cols}
    )


def _payments_or_null_record(text: Column) -> Column:
    return coalesce(parse_payment_line(text), array(lit(None).cast(PAYMENT_SCHEMA)))
