"""Readers for files that share one layout, keeping all source columns.

These readers suit a single publication whose schema is not known in advance. For many files that each have
their own header, see :mod:`~quarterhouse.sources.flat_files`.
"""

from pyspark.sql import DataFrame, SparkSession

from quarterhouse.operators.columns import sanitize_column_names


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV with a header as string columns with sanitized names. Spark splits a large file across tasks.

    Short rows are padded with nulls and extra fields are dropped.
    """
    return sanitize_column_names(spark.read.csv(path, sep="\t", header=True))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one ``body``. No schema is inferred, since one bad record could change the types of all."""
    return spark.read.text(path, wholetext=True).toDF("body")
