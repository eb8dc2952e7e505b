"""File sink jobs: the flattened catalogue exported as CSV and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans.report_jobs import product_index
from larder.runtime import job_folder
from larder.sources import files


def export_catalogue_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the product-name index as a header CSV folder and return the rows read back."""
    return files.export_catalogue_csv(product_index(spark, data_dir), folder or job_folder(spark, "catalogue_csv"))
