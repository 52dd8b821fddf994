"""Graph analyses that link customers to fraud through the products they order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, greatest, lit

from tillsift.functions.times import SECONDS_PER_HOUR, period_number
from tillsift.functions.verdicts import any_true, is_fraud
from tillsift.operators.components import connected_components
from tillsift.operators.joins import skew_join
from tillsift.operators.orders import timestamped_lines
from tillsift.operators.payments import filter_by_payment
from tillsift.sources.scratch import materialize


def fraud_ring_components(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Find rings of customers connected by fraudulent orders for the same product, state and hour.

    Each customer in such a group is linked to the group's minimum customer ID. This gives the same connected
    components as pairwise edges with only one edge per group member.
    """
    group_keys = ["produto", "uf", "hour"]
    fraud_purchases = materialize(
        timestamped_lines(filter_by_payment(lines, payments, is_fraud()))
        .withColumn("hour", period_number(col("created_at"), SECONDS_PER_HOUR))
        .select(*group_keys, col("id_cliente").alias("a"))
        .dropna()
        .distinct()
    )
    hubs = fraud_purchases.groupBy(*group_keys).agg(
        F.min("a").alias("b"), count("*").alias("customers")
    )
    edges = skew_join(fraud_purchases, hubs.filter(col("customers") > 1), group_keys)

    members = materialize(connected_components(edges))
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"), count("*").alias("ring_size")
    )
    ring_members = skew_join(members, rings, "component")
    return ring_members.select(col("node").alias("id_cliente"), "ring_id", "ring_size")


def fraud_risk_propagation(
    lines: DataFrame, payments: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run personalised PageRank on the customer-product graph, seeded from customers with known fraud.

    The graph is bipartite, so a customer's value depends only on customer values two steps earlier, and
    each step updates just one side. Degrees are computed in the same aggregation as the sums. All steps form
    one query plan over the materialized edges, so edges are shuffled once per side rather than once per
    step. Flagged customers start at 1, and values are normalized by their count at the end.
    """
    if steps % 2:
        raise ValueError(
            "Risk returns to the customers only after an even number of steps"
        )
    fraud_orders = (
        payments.filter(is_fraud())
        .select("id_pedido")
        .distinct()
        .withColumn("fraud", lit(True))
    )
    edges = materialize(
        skew_join(
            lines.dropna(subset=["id_cliente", "produto"]),
            fraud_orders,
            "id_pedido",
            "left",
        )
        .groupBy("id_cliente", "produto")
        .agg(any_true(col("fraud")).alias("fraud"))
    )
    is_flagged = bool_or("fraud")
    initial_rank = is_flagged.cast("double")
    incoming_rank = damping * F.sum("share")
    node_aggs = [is_flagged.alias("flagged"), count("*").alias("degree")]

    def compute_contributions(nodes: DataFrame, key: str) -> DataFrame:
        return skew_join(
            edges, nodes.select(key, (col("value") / col("degree")).alias("share")), key
        )

    customers = edges.groupBy("id_cliente").agg(initial_rank.alias("value"), *node_aggs)
    for _ in range(steps // 2):
        products = (
            compute_contributions(customers, "id_cliente")
            .groupBy("produto")
            .agg(incoming_rank.alias("value"), *node_aggs)
        )
        customers = (
            compute_contributions(products, "produto")
            .groupBy("id_cliente")
            .agg(
                ((1 - damping) * initial_rank + incoming_rank).alias("value"),
                *node_aggs
            )
        )
    flagged_count = (
        edges.filter("fraud")
        .agg(greatest(count_distinct("id_cliente"), lit(1)))
        .scalar()
    )
    return customers.select(
        "id_cliente", "flagged", (col("value") / flagged_count).alias("risk")
    )
