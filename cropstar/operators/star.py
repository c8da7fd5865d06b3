"""Container for the tables of the star schema."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cropstar.schema import (
    DIM_CROP,
    DIMENSIONS,
    DIM_PLACE,
    STAR_TABLES,
    DIM_YEAR,
    Table,
)


@dataclass(frozen=True)
class Star:
    """The fact table and its three dimensions, either typed or staged as strings."""

    places: DataFrame
    crops: DataFrame
    years: DataFrame
    facts: DataFrame

    @classmethod
    def of(cls, load_table: Callable[[Table], DataFrame]) -> "Star":
        """Build a star schema by calling ``load_table`` for each table."""
        return cls(*map(load_table, STAR_TABLES))

    def __getitem__(self, table: Table) -> DataFrame:
        return (self.places, self.crops, self.years, self.facts)[
            STAR_TABLES.index(table)
        ]

    @property
    def spark(self) -> SparkSession:
        return self.facts.sparkSession

    def flat(self, *dimensions: Table) -> DataFrame:
        """Inner join the facts to the given dimensions (all three by default), dropping orphan facts.

        Spark broadcasts a dimension if its files are small. The place dimension grows with the data and may
        need a shuffle, so it is joined last, after crop and year filters have reduced the number of facts.
        """
        dimensions = dimensions or DIMENSIONS
        joined = self.facts
        for table in (DIM_YEAR, DIM_CROP, DIM_PLACE):
            if table in dimensions:
                joined = joined.join(self[table], list(table.key))
        attributes = [
            name
            for table in dimensions
            for name in table.columns
            if name not in table.key
        ]
        return joined.select(*self.facts.columns, *attributes)

    def row_counts(self) -> DataFrame:
        """Return the row count (``linhas``) of each table (``tabela``)."""
        counts = (
            self[table].agg(lit(table.name).alias("tabela"), count("*").alias("linhas"))
            for table in STAR_TABLES
        )
        return reduce(DataFrame.unionByName, counts)
