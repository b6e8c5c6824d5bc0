"""Readers for the input tables in a data folder and the base DataFrames that most jobs use."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.feed.responses import union_responses
from touchline.models import current
from touchline.schemas import INPUT_TABLES, RAW_TABLES, RESPONSE_TABLES, to_ddl


@dataclass(frozen=True)
class Dataset:
    """A folder that stores each input table as ``<name>.parquet``, either a single file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
            self.path(name)
        )

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the three raw tables, keyed by name."""
        return {name: self.read(name) for name in RAW_TABLES}

    def responses(self, *endpoints: str) -> DataFrame:
        """Union the stored responses for the given endpoints, or for all three by default."""
        return union_responses(
            {
                name: self.read(RESPONSE_TABLES[name])
                for name in endpoints or RESPONSE_TABLES
            }
        )

    def teams(self) -> DataFrame:
        """Return the current row for each team and season."""
        return current.teams(self.read("raw_teams"))

    def squads(self) -> DataFrame:
        """Return the rows of the latest squad for each team and season."""
        return current.squads(self.read("raw_players"))

    def matches(self) -> DataFrame:
        """Return the current row for each match."""
        return current.matches(self.read("raw_matches"))

    def results(self) -> DataFrame:
        """Return the current matches that have a valid final score."""
        return current.results(self.matches())
