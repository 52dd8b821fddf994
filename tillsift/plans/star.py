"""Star schema of sales and payment outcomes for reporting tools."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from tillsift.functions.amounts import finite_or_null, line_amount
from tillsift.functions.times import utc_date
from tillsift.functions.verdicts import is_approved, is_legitimate_decline
from tillsift.operators.hot_keys import find_hot_keys
from tillsift.operators.joins import skew_join
from tillsift.operators.orders import creation_time, with_region
from tillsift.operators.payments import order_outcomes
from tillsift.plans.incremental import pending_deliveries
from tillsift.schemas import DAY, FLAG, INTEGER, NUMBER, TEXT, build_schema
from tillsift.sources.scratch import empty_dataframe, temporary_table
from tillsift.sources.stored import KeyedTable, LoadId, StoredTable

# Each dimension lists its surrogate key, its natural key from the order lines, then any attributes.
DIMENSIONS = {
    "customer": build_schema(customer_key=INTEGER, id_cliente=INTEGER),
    "product": build_schema(product_key=INTEGER, produto=TEXT),
    "state": build_schema(state_key=INTEGER, uf=TEXT, regiao=TEXT),
}
_KEYS, _VALUES = (
    [schema.names[index] for schema in DIMENSIONS.values()] for index in (0, 1)
)
_GRAIN_SCHEMA = build_schema(
    id_pedido=TEXT, **dict.fromkeys(_KEYS, INTEGER), order_day=DAY
)
FACT_SCHEMA = build_schema(
    _GRAIN_SCHEMA, line_count=INTEGER, ordered_value=NUMBER, outcome=TEXT
)
_OUTCOME_SCHEMA = build_schema(id_pedido=TEXT, paid=FLAG, declined=FLAG)


class SalesStarSchema:
    """Three dimensions and a fact table with one row per order, customer, product, state and day.

    Surrogate key 0 represents null. Keys are stable, and values added by later loads get larger keys.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._dimensions = {
            name: StoredTable(spark, f"{root}/{name}", schema)
            for name, schema in DIMENSIONS.items()
        }
        self._outcomes = KeyedTable(
            spark, f"{root}/outcomes", _OUTCOME_SCHEMA, ["id_pedido"]
        )
        self._facts = KeyedTable(spark, f"{root}/facts", FACT_SCHEMA, ["id_pedido"])

    def load(
        self, lines: DataFrame, payments: DataFrame, states: DataFrame, load_id: LoadId
    ) -> None:
        """Load a batch of new rows, rewriting facts only for the affected orders.

        Dimensions are committed before facts, so readers never see a dangling foreign key. Loads are
        idempotent: a committed load is skipped and an interrupted one is resumed. `payments` is read once.
        `lines` is not materialized and is scanned several times with column pruning, so it must not change
        during the load.
        """
        if self._facts.holds(load_id):
            return
        for name in DIMENSIONS:
            self._add_new_values(name, lines, states, load_id)
        relevant_payments = payments.filter(
            isnotnull("id_pedido") & (is_approved() | is_legitimate_decline())
        )
        new_outcomes = order_outcomes(relevant_payments).select(_OUTCOME_SCHEMA.names)
        if self._outcomes.live_folders():
            self._update_orders(lines, new_outcomes, load_id)
        else:
            self._add_first_orders(lines, new_outcomes, load_id)

    def catch_up(
        self,
        lines: DataFrame,
        payments: DataFrame,
        states: DataFrame,
        cutoff_date: date,
    ) -> None:
        """Load the rows of both full source tables delivered since the last call, through `cutoff_date`."""
        is_new, load_id = pending_deliveries(self._facts, cutoff_date)
        self.load(lines.filter(is_new), payments.filter(is_new), states, load_id)

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension table by its name in `DIMENSIONS`."""
        return self._dimensions[name].read()

    def facts(self) -> DataFrame:
        """Read the fact table. `outcome` is `paid`, `lost` (legitimate payment declined) or `other`."""
        return self._facts.read()

    def read(self) -> DataFrame:
        """Return the facts joined to their dimensions."""
        joined = self.facts()
        for name, surrogate_key in zip(DIMENSIONS, _KEYS):
            joined = skew_join(joined, self.dimension(name), surrogate_key)
        measures = ["line_count", "ordered_value", "outcome"]
        return joined.select(
            "id_pedido", *_VALUES, "order_day", "regiao", *measures, *_KEYS
        )

    def _add_new_values(
        self, name: str, lines: DataFrame, states: DataFrame, load_id: LoadId
    ) -> None:
        surrogate_key, natural_key, *attributes = DIMENSIONS[name].names
        existing = self.dimension(name)
        combined = existing.select(natural_key, surrogate_key).union(
            lines.select(natural_key, lit(None))
        )
        new_values = (
            combined.groupBy(natural_key)
            .agg(F.max(surrogate_key).alias(surrogate_key))
            .filter(isnull(surrogate_key))
        )
        new_key = (
            monotonically_increasing_id()
            + (existing.agg(F.max(surrogate_key)).first()[0] or 0)
            + 1
        )
        new_rows = new_values.withColumn(
            surrogate_key, when(isnull(natural_key), 0).otherwise(new_key)
        )
        self._dimensions[name].add(
            with_region(new_rows, states) if attributes else new_rows, load_id
        )

    def _add_first_orders(
        self, lines: DataFrame, new_outcomes: DataFrame, load_id: LoadId
    ) -> None:
        """Run the initial load. Outcomes are committed before facts, so there are no existing facts to look up."""
        self._outcomes.add(new_outcomes, load_id)
        existing_facts = empty_dataframe(self._spark, FACT_SCHEMA).drop("outcome")
        self._facts.add(
            self._current_facts(lines, existing_facts, self._outcomes.versions()),
            load_id,
        )

    def _update_orders(
        self, lines: DataFrame, new_outcomes: DataFrame, load_id: LoadId
    ) -> None:
        """Upsert the affected orders, materializing their ids first because lookups scan them several times."""
        incoming = _merge_outcomes(new_outcomes, lines.select("id_pedido"))
        with (
            temporary_table(self._spark, incoming) as affected_orders,
            temporary_table(
                self._spark, self._current_outcomes(affected_orders)
            ) as outcomes,
            temporary_table(
                self._spark, self._facts.read_keys(affected_orders).drop("outcome")
            ) as existing_facts,
        ):
            self._outcomes.add(outcomes.filter("has_news"), load_id)
            self._facts.add(
                self._current_facts(lines, existing_facts, outcomes.drop("has_news")),
                load_id,
            )

    def _current_outcomes(self, affected_orders: DataFrame) -> DataFrame:
        """Merge the affected orders' flags across all loads. `has_news` marks orders with flags in this load."""
        incoming = affected_orders.withColumn("has_news", isnotnull("paid"))
        return _merge_outcomes(
            incoming, self._outcomes.versions(affected_orders)
        ).filter(isnotnull("has_news"))

    def _current_facts(
        self, lines: DataFrame, existing_facts: DataFrame, outcomes: DataFrame
    ) -> DataFrame:
        """Merge the order lines into the existing facts and join each fact to its order's outcome.

        Both steps share one shuffle on order id, with null ids partitioned by day. Only if that would cause
        skew, a second pass pre-aggregates the null-id and hot-key rows and joins them separately.
        """
        facts = self._line_facts(lines).unionByName(existing_facts)
        orders = lines.select("id_pedido", _order_day(lines)).union(
            existing_facts.select("id_pedido", "order_day")
        )
        is_hot = find_hot_keys(
            _fill_missing_id_with_day(orders), "id_pedido", lit(None).cast("timestamp")
        ).overall
        is_skewed = lit(False) if is_hot is None else isnull("id_pedido") | is_hot
        non_skewed = _aggregate_with_outcomes(facts.filter(~is_skewed), outcomes)
        skewed = skew_join(
            _aggregate_facts(facts.filter(is_skewed)),
            outcomes.filter(is_skewed),
            "id_pedido",
            "left",
        )
        outcome = (
            when(col("paid"), "paid").when(col("declined"), "lost").otherwise("other")
        )
        return non_skewed.unionByName(skewed).withColumn("outcome", outcome)

    def _line_facts(self, lines: DataFrame) -> DataFrame:
        """Build one fact row per order line.

        Customers are joined last to avoid shuffling names if that dimension is too large to broadcast.
        """
        amount = coalesce(finite_or_null(line_amount()), lit(0.0)).alias(
            "ordered_value"
        )
        facts = lines.select("id_pedido", *_VALUES, _order_day(lines), amount)
        for name, natural_key in reversed(list(zip(DIMENSIONS, _VALUES))):
            facts = skew_join(
                facts, self.dimension(name), natural_key, nulls_match=True
            )
        return facts.select(
            *_GRAIN_SCHEMA.names,
            lit(1).cast(INTEGER).alias("line_count"),
            "ordered_value",
        )


def _order_day(lines: DataFrame) -> Column:
    return utc_date(creation_time(lines)).alias("order_day")


def _fill_missing_id_with_day(df: DataFrame) -> DataFrame:
    """Fill null order ids with the order day. `has_id` distinguishes real ids from identical placeholders."""
    order_id = coalesce("id_pedido", col("order_day").cast(TEXT), lit(""))
    return df.withColumns({"has_id": isnotnull("id_pedido"), "id_pedido": order_id})


def _aggregate_with_outcomes(facts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Aggregate facts and join outcomes in one shuffle. Rows with a placeholder id get a null id and null flags."""
    aggregated = _aggregate_facts(
        _fill_missing_id_with_day(facts).repartition("id_pedido"), "has_id"
    )
    joined = aggregated.join(outcomes, "id_pedido", "left")
    return joined.withColumns(
        {name: when(col("has_id"), col(name)) for name in _OUTCOME_SCHEMA.names}
    ).drop("has_id")


def _aggregate_facts(facts: DataFrame, *extra_group_cols: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("line_count", "ordered_value")]
    return facts.groupBy(*_GRAIN_SCHEMA.names, *extra_group_cols).agg(*sums)


def _merge_outcomes(outcomes: DataFrame, other: DataFrame) -> DataFrame:
    """Merge into one row per order. Flags are combined with OR, so superseded rows do not affect the result."""
    flags = [bool_or(flag).alias(flag) for flag in outcomes.drop("id_pedido").columns]
    return (
        outcomes.unionByName(other, allowMissingColumns=True)
        .groupBy("id_pedido")
        .agg(*flags)
    )
