"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop, struct

from orderlake.sources.scratch import materialize

RFM_COLUMNS = ("recency_days", "order_count", "revenue")


def segment(
    customer_value: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Assign a zero-based `segment` to each customer in the Gold customer table.

    Features are clipped at 0, transformed with ln(1 + x) and standardized to zero mean and unit
    variance, so that neither high spenders nor differences in scale dominate the distances.
    """
    customers = materialize(customer_value.select("customer_id", *RFM_COLUMNS))
    log_features = [log1p(greatest(name, lit(0))) for name in RFM_COLUMNS]
    stats = customers.select(
        *[
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        ]
    ).first()
    scaled = [
        (col - mean) / std
        for col, (mean, std, varies) in zip(log_features, stats)
        if varies
    ]
    if not scaled:
        return customers.withColumn("segment", lit(0))
    features = customers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        features
    )
    return model.transform(features).drop("features")
