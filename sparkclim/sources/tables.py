"""Reading the archive tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "grid_values",
    "archive_files",
    "model_runs",
    "grid_cells",
    "archive_rules",
    "indicator_catalog",
    "climate_periods",
    "season_months",
    "grid_slabs",
    "atlas_catalog",
    "function_names",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Archive:
    """The archive tables, read lazily from one folder.

    ``grid_values`` is the large fact table (one decoded value per file, cell and
    time step); the others are small listings and configuration tables.
    """

    spark: SparkSession
    folder: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    _read: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        """The table as a DataFrame; each table is listed and its schema read
        once per archive object, however often a plan uses it."""
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.folder, name)
        return self._read[name]

    def with_tables(self, **tables: DataFrame) -> "Archive":
        """The same archive with some tables replaced by DataFrames."""
        return Archive(self.spark, self.folder, {**self.overrides, **tables})

    @property
    def grid_values(self) -> DataFrame:
        return self.table("grid_values")

    @property
    def archive_files(self) -> DataFrame:
        return self.table("archive_files")

    @property
    def model_runs(self) -> DataFrame:
        return self.table("model_runs")

    @property
    def grid_cells(self) -> DataFrame:
        return self.table("grid_cells")

    @property
    def archive_rules(self) -> DataFrame:
        return self.table("archive_rules")

    @property
    def indicator_catalog(self) -> DataFrame:
        return self.table("indicator_catalog")

    @property
    def climate_periods(self) -> DataFrame:
        return self.table("climate_periods")

    @property
    def season_months(self) -> DataFrame:
        return self.table("season_months")

    @property
    def grid_slabs(self) -> DataFrame:
        return self.table("grid_slabs")

    @property
    def atlas_catalog(self) -> DataFrame:
        return self.table("atlas_catalog")

    @property
    def function_names(self) -> DataFrame:
        return self.table("function_names")
