"""Logging helpers for job reports. Reports too long to log are saved in full as tables."""

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame

from fairlot.operators.quality import RULES
from fairlot.sources.table import Table
from fairlot.workspace import get_checkpoint_dir

MAX_LOGGED_ROWS = 50
# Spark config key for the directory where long reports are saved. Defaults to the checkpoint directory.
REPORTS_SETTING = "spark.fairlot.reports.dir"


def log_report(
    logger: logging.Logger, title: str, report_df: DataFrame, level: int = logging.INFO
) -> None:
    """Log up to ``MAX_LOGGED_ROWS`` rows. If there are more, save the full report and log its row count and path."""
    head = report_df.take(MAX_LOGGED_ROWS + 1)
    for row in head[:MAX_LOGGED_ROWS]:
        logger.log(level, "%s: %s", title, row.asDict())
    if len(head) > MAX_LOGGED_ROWS:
        spark = report_df.sparkSession
        reports_dir = spark.conf.get(REPORTS_SETTING, None) or get_checkpoint_dir(spark)
        table = Table(spark, f"{reports_dir}/report-{uuid.uuid4().hex}")
        logger.log(
            level,
            "%s: all %d rows are in the table %s",
            title,
            table.replace(report_df, source=title),
            table.path,
        )


def log_violations(
    logger: logging.Logger, counts: Mapping[str, int], n_rows: int
) -> None:
    """Log how many of the ``n_rows`` ads violate each data quality rule."""
    for name, rule in RULES.items():
        level = logging.WARNING if counts[name] else logging.INFO
        logger.log(
            level,
            "rule %s (%s): broken by %d of %d ads",
            name,
            rule.description,
            counts[name],
            n_rows,
        )
