"""The input tables a job reads, by name, from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.session import prepare_session
from orderflow.sources.catalog import raw_file_catalog
from orderflow.sources.tables import read_table


class Inputs:
    """Lazy handles on the delivered tables under ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = prepare_session(spark)
        self.tables_dir = tables_dir
        self._catalog = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def tape(self) -> DataFrame:
        """Trade prints as delivered."""
        return self.table("tape_trades")

    @property
    def second_bars(self) -> DataFrame:
        """One-second bars as delivered."""
        return self.table("second_bars")

    @property
    def listing(self) -> DataFrame:
        """Listing of delivered raw files."""
        return self.table("raw_files")

    @property
    def refs(self) -> DataFrame:
        """Instrument settings."""
        return self.table("instrument_refs")

    @property
    def catalog(self) -> DataFrame:
        """Non-empty delivered files with their file dates."""
        if self._catalog is None:
            self._catalog = raw_file_catalog(self.listing)
        return self._catalog
