"""Models trained on the stored requests. Each logs its holdout score and a baseline score."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.models import anomalies, classifiers, forecast, resolution_time, topics
from wardbook.sources.dataset import Dataset


def predict_resolution_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the resolution time of every request, including open ones."""
    return resolution_time.predict_resolution_hours(
        Dataset(spark, sf_dir).requests()
    ).rows


def classify_complaint_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each request's complaint type from its descriptor."""
    return classifiers.classify_complaint_type(Dataset(spark, sf_dir).requests()).rows


def impute_borough(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each geolocated request's borough from its coordinates."""
    return classifiers.impute_borough(Dataset(spark, sf_dir).requests()).rows


def forecast_daily_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each borough's daily volume for the latest four weeks from the preceding days."""
    return forecast.forecast_daily_volume(Dataset(spark, sf_dir).requests()).rows


def unusual_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how anomalous each valid request's location, hour and resolution time are for its type."""
    return anomalies.score_request_anomalies(Dataset(spark, sf_dir).requests())


def descriptor_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract recurring descriptor phrases that span complaint types."""
    return topics.extract_descriptor_topics(Dataset(spark, sf_dir).requests())
