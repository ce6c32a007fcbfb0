"""Evaluation metric reporting for model jobs."""

import logging

from pyspark.sql import DataFrame

from seektrail.sources.files import write_table

_logger = logging.getLogger(__name__)


def report(model_name: str, metrics: DataFrame, output_dir: str) -> None:
    """Write a single row of metrics to the job's ``report`` table and log it."""
    report_df = write_table(metrics, f"{output_dir}/report")
    _logger.info("%s: %s", model_name, report_df.first().asDict())
