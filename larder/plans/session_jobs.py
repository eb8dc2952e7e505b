"""Chat-session jobs: history since reset, running preferences and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import sessions
from larder.plans.matching_jobs import catalogue_rows
from larder.sources.tables import read_table


def session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_history(read_table(spark, data_dir, "chat_messages"))


def session_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_preferences(read_table(spark, data_dir, "chat_messages"), catalogue_rows(spark, data_dir))


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    catalogue = catalogue_rows(spark, data_dir)
    prefs = sessions.session_preferences(read_table(spark, data_dir, "chat_messages"), catalogue)
    return sessions.recommend(prefs, catalogue)
