"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    datediff,
    lit,
    stddev_pop,
)

from tillsift.functions.amounts import finite_sum, line_amount, safe_log1p
from tillsift.functions.times import utc_date
from tillsift.operators.orders import timestamped_lines
from tillsift.sources.scratch import materialize

_MEASURES = ("recency_days", "order_count", "spend")
_ZERO_TOLERANCE = 1e-12


def customer_segments(
    lines: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return one row per customer with their RFM metrics and a zero-based k-means `segment`.

    The metrics are log-transformed and standardized before clustering, so that a few very large customers
    do not each form their own segment.
    """
    activity = materialize(
        timestamped_lines(lines.dropna(subset=["id_cliente", "id_pedido"]))
        .groupBy("id_cliente")
        .agg(
            utc_date(F.max("created_at")).alias("last_day"),
            count_distinct("id_pedido").alias("order_count"),
            finite_sum(line_amount()).alias("spend"),
        )
    )
    as_of_date = activity.agg(F.max("last_day")).first()[0]
    recency = datediff(lit(as_of_date).cast("date"), "last_day")
    customers = activity.withColumn("recency_days", recency).select(
        "id_cliente", *_MEASURES
    )
    if as_of_date is None:
        return customers.withColumn("segment", lit(0))

    log_features = [safe_log1p(col(name)) for name in _MEASURES]
    feature_stats = customers.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev > _ZERO_TOLERANCE else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, feature_stats)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(array(scaled_features))
    )
    # The block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
