"""Plans for training models on historical orders, with later orders held out for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs import gold
from orderlake.learning import cancellations, forecast, recommendations, segments
from orderlake.sources.dataset import read_sales, read_table

TRAINING_CUTOFF = date(2022, 11, 1)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer based on purchases before the training cutoff."""
    purchases_df = recommendations.purchases(
        *read_sales(spark, data_dir), before=TRAINING_CUTOFF
    )
    return recommendations.recommend(purchases_df)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment(
        gold.customer_value(gold.order_totals(*read_sales(spark, data_dir)))
    )


def predict_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation probability of each order on or after the training cutoff."""
    order_totals_df = gold.order_totals(*read_sales(spark, data_dir))
    return cancellations.predict_cancellation_risk(order_totals_df, TRAINING_CUTOFF)


def forecast_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily order forecast against actual counts for the last four weeks."""
    return forecast.backtest(read_table(spark, data_dir, "retail_orders"))
