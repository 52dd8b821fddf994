"""Recommend products that a customer has not purchased yet.

Uses a mixture model in which each cluster (the `taste` column) is a distribution over all products. Each
cluster is initialized from all purchases by the buyers of one best seller. Customers are then assigned to the
cluster that maximizes the likelihood of their purchases, and the clusters are re-estimated from all customers.
Recommendations are the most likely unpurchased products in the customer's cluster. No step needs a
customer-product or product-product cross join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    exp,
    explode,
    lit,
    log,
    sequence,
    struct,
    when,
)

from tillsift.functions.binding import alias_columns
from tillsift.functions.times import utc_date
from tillsift.operators.joins import skew_join
from tillsift.operators.ordered import magnitude_bucket, cumulative_scan
from tillsift.operators.orders import creation_time
from tillsift.operators.ranking import top_n_per_group
from tillsift.sources.scratch import materialize

# Purchases by customers with many products are less informative. At this product count, each has weight 0.5.
_HALF_WEIGHT_PRODUCTS = 20
# Smooth each cluster with this many pseudo-purchases, distributed by overall popularity, so it ranks all products.
_PRIOR_PURCHASES = 50


def product_recommendations(
    lines: DataFrame, cutoff: date, top_n: int = 5, num_clusters: int = 24
) -> DataFrame:
    """Recommend `top_n` products per customer from the lines created before `cutoff`; `place` 1 is the best.

    A customer gets fewer only if they have already ordered every other product.
    """
    history = lines.filter(utc_date(creation_time(lines)) < cutoff)
    purchases = materialize(history.select("id_cliente", "produto").dropna().distinct())
    best_sellers = (
        purchases.groupBy("produto")
        .count()
        .orderBy(desc("count"), "produto")
        .take(num_clusters)
    )
    seeds = {f"taste_{index}": row["produto"] for index, row in enumerate(best_sellers)}
    if not seeds:
        return purchases.select("id_cliente", lit(1).alias("place"), "produto")

    clusters = list(seeds)
    weight = _quantize(
        _HALF_WEIGHT_PRODUCTS / (count("*") + _HALF_WEIGHT_PRODUCTS)
    ).alias("weight")
    seed_cluster = coalesce(
        *[
            when(col("produto") == product, cluster)
            for cluster, product in seeds.items()
        ]
    )
    buyers = purchases.groupBy("id_cliente").agg(
        weight, collect_set(seed_cluster).alias("tastes")
    )
    assigned = buyers.join(
        _assign_clusters(
            purchases, _product_surprisals(purchases, buyers, clusters), clusters
        ),
        "id_cliente",
    )
    memberships = assigned.withColumn("tastes", array_append("tastes", col("taste")))

    surprisals = _product_surprisals(purchases, memberships, clusters)
    customers = _assign_clusters(purchases, surprisals, clusters)
    # For a customer with n purchased products, the cluster's first n + top_n include enough unpurchased ones.
    candidate_ranks = customers.withColumn(
        "rank", explode(sequence(lit(0), col("owned") + top_n - 1))
    )
    candidates = skew_join(
        candidate_ranks, _rank_products(surprisals, clusters), ["taste", "rank"]
    )
    unpurchased = candidates.join(purchases, ["id_cliente", "produto"], "anti")
    return top_n_per_group(unpurchased, ["id_cliente"], ["rank"], top_n).select(
        "id_cliente", "place", "produto"
    )


def _product_surprisals(
    purchases: DataFrame, buyers: DataFrame, clusters: list[str]
) -> DataFrame:
    """Compute each product's surprisal (negative log probability), with one column per cluster."""

    def sum_weights(condition: Column) -> Column:
        return F.sum(when(condition, col("weight")).otherwise(0.0))

    weighted_counts = materialize(
        skew_join(purchases, buyers, "id_cliente")
        .groupBy("produto")
        .agg(
            F.sum("weight").alias("overall"),
            *[
                sum_weights(array_contains("tastes", cluster)).alias(cluster)
                for cluster in clusters
            ],
        )
    )
    totals = weighted_counts.agg(
        *[F.sum(name).alias(name) for name in ["overall", *clusters]]
    ).first()
    prior = col("overall") * (_PRIOR_PURCHASES / totals["overall"])
    probabilities = {
        cluster: (col(cluster) + prior) / (totals[cluster] + _PRIOR_PURCHASES)
        for cluster in clusters
    }
    surprisals = {
        cluster: _quantize(-log(probability))
        for cluster, probability in probabilities.items()
    }
    return weighted_counts.select("produto", *alias_columns(surprisals))


def _quantize(value: Column) -> Column:
    """Round up to a multiple of 2**-20, so that sums are exact and ties break deterministically."""
    return ceil(value * 2**20) / 2**20


def _assign_clusters(
    purchases: DataFrame, surprisals: DataFrame, clusters: list[str]
) -> DataFrame:
    cluster_costs = [
        struct(F.sum(cluster).alias("surprise"), lit(cluster).alias("taste"))
        for cluster in clusters
    ]
    return (
        skew_join(purchases, surprisals, "produto")
        .groupBy("id_cliente")
        .agg(
            array_min(array(*cluster_costs))["taste"].alias("taste"),
            count("*").alias("owned"),
        )
    )


def _rank_products(surprisals: DataFrame, clusters: list[str]) -> DataFrame:
    """Return each product's zero-based rank within each cluster."""
    scores = surprisals.unpivot("produto", clusters, "taste", "surprise")
    slices = [magnitude_bucket(exp("surprise"))]
    ranked = cumulative_scan(
        scores, ["taste"], ["surprise", "produto"], slices, totals={"rank": lit(1)}
    )
    return ranked.drop("surprise")
