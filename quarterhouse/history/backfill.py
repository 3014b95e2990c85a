"""A silver table partitioned by year, so that individual years can be backfilled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from quarterhouse.layers import silver
from quarterhouse.sinks.storage import Folder, escape_glob


class ObservationsByYear:
    """Cleaned observations with their ``landed_at`` timestamp, partitioned by year."""

    SCHEMA = "series_id string, period string, value double, footnote_codes string, landed_at timestamp_ntz, year int"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.location = f"{folder}/silver_observations_by_year"

    def load(self, raw_df: DataFrame, years: Sequence[int] | None = None) -> None:
        """Overwrite only the year partitions present in the cleaned input, optionally restricted to ``years``."""
        if years is not None:
            raw_df = raw_df.where(col("year").try_cast("int").isin(*years))
        clean_df = silver.observations(raw_df, "landed_at")
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        writer = clean_df.hint("rebalance", "year").write.partitionBy("year")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.location
        )

    def is_empty(self) -> bool:
        """Return whether the table has no partitions yet."""
        return not Folder(self.spark, self.location).subfolders("year=*")

    def read(self) -> DataFrame:
        """Read the stored observations."""
        return self.spark.read.schema(self.SCHEMA).parquet(escape_glob(self.location))

    def summary(self) -> DataFrame:
        """Return the row count, distinct series count and latest arrival time for each year."""
        by_year = self.read().groupBy("year")
        return by_year.agg(
            count("*").alias("row_count"),
            count_distinct("series_id").alias("series_count"),
            F.max("landed_at").alias("last_landed_at"),
        )
