"""Read and process Parquet files from a landing zone as a stream."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fairlot.operators.keys import Lookup
from fairlot.sources import files
from fairlot.sources.table import Table
from fairlot.workspace import is_underpartitioned


@dataclass(frozen=True)
class LandingSource:
    """A Parquet streaming source (file, directory or feed) and the checkpoint that tracks its processed files.

    Files are processed in order of modification time, at most ``files_per_batch`` per micro-batch.
    """

    source: str
    checkpoint: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the source as a stream with a fixed schema."""
        files.require_exists(spark, self.source)
        if Table(spark, self.source).begun:
            raise ValueError(
                f"{self.source} is a versioned table, not a folder of landed files; follow its feed"
            )
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self._pattern(spark))

    def _pattern(self, spark: SparkSession) -> str:
        """Return a directory or glob, as the file source requires.

        A glob is used to match a single file or the completed directories of a feed.
        """
        if files.is_file(spark, self.source):
            directory, separator, filename = self.source.rpartition("/")
            return f"{directory}{separator}{{{filename}}}"
        return (
            f"{self.source}/{files.SEQUENCE_GLOB}"
            if files.get_max_sequence_number(spark, self.source)
            else self.source
        )

    def read_spread(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Like ``read``, but repartition across all cores if the source has only a few small files."""
        stream_df = self.read(spark, schema)
        if is_underpartitioned(spark.read.schema(schema).parquet(self._pattern(spark))):
            return stream_df.repartition(spark.sparkContext.defaultParallelism)
        return stream_df

    def drain(self, writer: DataStreamWriter) -> None:
        """Run a stream from its checkpoint until all currently available files are processed."""
        writer.option("checkpointLocation", self.checkpoint).trigger(
            availableNow=True
        ).start().awaitTermination()

    def for_each_batch(
        self,
        spark: SparkSession,
        schema: StructType,
        handler: Callable[[DataFrame], object],
    ) -> None:
        """Call ``handler`` on each available micro-batch. It must be idempotent: an interrupted batch is replayed."""
        self.drain(
            self.read(spark, schema).writeStream.foreachBatch(
                lambda batch_df, _: handler(batch_df)
            )
        )


def read_affected_groups(
    table: Table, incoming: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Read the stored rows of the groups in ``incoming`` from a table partitioned by one of ``group_keys``."""
    affected = Lookup.measured(
        incoming.select(*group_keys).distinct().withColumn("touched", lit(True))
    )
    return (
        affected.attach(table.read_near(affected.entries), group_keys)
        .filter("touched")
        .drop("touched")
    )
