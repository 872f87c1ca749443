"""Export and compaction jobs for pipeline output tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import AtomicType

from fairlot.sources.csv_files import export_csv
from fairlot.sources.inputs import read_input
from fairlot.sources.table import Table

log = logging.getLogger(__name__)


def export_table(spark: SparkSession, table: str, export: str) -> DataFrame:
    """Export any table (e.g. curated listings or the feature matrix) as CSV, serializing nested columns as JSON."""
    df = read_input(spark, table)
    nested_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    serialized_df = df.withColumns({name: to_json(name) for name in nested_columns})
    log.info("%s exported to %s", table, export_csv(serialized_df, export))
    return df


def compact_table(spark: SparkSession, table: str) -> DataFrame:
    """Compact a table's incremental writes into one directory and log the directories still in use."""
    target_table = Table(spark, table)
    target_table.compact()
    log.info("%s now needs only %s", table, ", ".join(target_table.folders_in_use()))
    return target_table.read()
