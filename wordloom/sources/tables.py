"""Reading the stored tables of a data set folder.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reading
goes through ``spark.read.parquet`` so filters and column selections of the
jobs reach the scan (``PushedFilters`` and a pruned ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "corpus",
    "questions",
    "extractions",
    "concept_responses",
    "kg_facts",
    "kg_types",
    "kg_axioms",
    "stop_list",
    "lexicon",
    "gazetteer",
    "senses",
    "hypernyms",
    "embeddings",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry long texts: per-row work is heavy, so a scan that
# yields fewer tasks than the cluster has cores is spread out first.
TEXT_TABLES = ("corpus",)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of a data set folder."""
    df = spark.read.parquet(table_path(data_dir, name))
    if name in TEXT_TABLES:
        df = spread(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over all cores when it has fewer input splits.

    A large table has many files and row groups and is left as it is; a
    small file of long texts would otherwise be worked by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
