"""Queries that fit models to the order history. Predictions use only lines exported before the cutoff."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadbay.models import anomalies, demand, rates, reorders, segments, zones
from loadbay.sources import tables

DEFAULT_CUTOFF = date(2024, 6, 3)


def learn_case_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's case weight from total order weights."""
    return rates.learn_case_weights(tables.order_lines(spark, data_dir))


def predict_cod_amounts(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each order's cash-on-delivery amount from its contents and return it with the stated amount."""
    return rates.predict_cod_amounts(tables.order_lines(spark, data_dir), cutoff)


def forecast_product_demand(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast weekly demand per product, in cases, for the next four weeks."""
    return demand.forecast_demand(tables.order_lines(spark, data_dir), cutoff)


def predict_reorders(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability that each recipient reorders within four weeks."""
    return reorders.predict_reorders(tables.order_lines(spark, data_dir), cutoff)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend five products each recipient has not ordered, based on the orders of similar recipients."""
    return segments.recommend_products(tables.order_lines(spark, data_dir), cutoff)


def segment_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster recipients into eight segments by product mix."""
    return segments.segment_recipients(tables.order_lines(spark, data_dir))


def assign_pick_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to warehouse zones so that orders span few zones and the workload stays balanced."""
    return zones.assign_zones(tables.order_lines(spark, data_dir))


def flag_unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders whose size, products, weight or amount are anomalous for the recipient."""
    return anomalies.detect_anomalous_orders(tables.order_lines(spark, data_dir))
