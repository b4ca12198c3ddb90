"""Read the raw feeds using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmart.sources import files
from cohortmart.sources.csv_files import read_export_files
from cohortmart.sources.schemas import RAW_TABLES, conform_to_schema


class RawTables:
    """Lazily loaded input tables for a run, accessed by name: `raw["roster"]`.

    Each table is read on first access from `<data_dir>/<name>.parquet`, a file or a directory.
    The expert export may instead be a directory of CSV files at `<data_dir>/expert_export`.
    Pass tables from other sources, such as a catalog or JDBC, as DataFrames.

    Args:
        verify_layout: Fail if a table's files lack a declared column, which would otherwise be read
            as null. This triggers one small Spark job per table.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        verify_layout: bool = False,
        **tables: DataFrame,
    ):
        self.spark = spark
        self._folder = data_dir
        self._verify_layout = verify_layout
        self._tables = {
            name: conform_to_schema(df, RAW_TABLES[name]) for name, df in tables.items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._scan(name)
        return self._tables[name]

    def _scan(self, name: str) -> DataFrame:
        if self._folder is None:
            raise KeyError(
                f"neither a DataFrame nor a folder was given for the table {name}"
            )
        path = f"{self._folder}/{name}"
        if name == "expert_export" and files.exists(self.spark, path):
            return read_export_files(self.spark, path)
        if self._verify_layout:
            return conform_to_schema(
                self.spark.read.parquet(f"{path}.parquet"), RAW_TABLES[name]
            )
        return self.spark.read.schema(RAW_TABLES[name]).parquet(f"{path}.parquet")
