"""Typed scans of the four raw feeds."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bullpen.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read raw feed ``name`` (a Parquet table under ``location``) with its declared schema.

    The declared schema is applied at the scan, so Parquet columns are read
    by name and never inferred; filters and projections applied later are
    pushed down into the scan by Catalyst.
    """
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{location.rstrip('/')}/{name}.parquet")


def trim_text(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Strip leading and trailing spaces (U+0020 only) from every text column."""
    cols: list[Column] = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType) and field.name not in keep:
            cols.append(F.trim(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


@dataclass(frozen=True)
class RawSources:
    """The four raw feeds as DataFrames (``loaded_at`` included)."""

    players: DataFrame
    teams: DataFrame
    salaries: DataFrame
    games: DataFrame

    def loaded_until(self, watermark) -> "RawSources":
        """Only the contract and game rows loaded at or before ``watermark``."""
        limit = F.lit(watermark).cast("timestamp")
        return replace(
            self,
            salaries=self.salaries.where(F.col("loaded_at") <= limit),
            games=self.games.where(F.col("loaded_at") <= limit),
        )


def load_sources(spark: SparkSession, location: str) -> RawSources:
    """Typed scans of raw_players, raw_teams, raw_salaries and raw_game_stats."""
    return RawSources(
        players=read_source(spark, location, "raw_players"),
        teams=read_source(spark, location, "raw_teams"),
        salaries=read_source(spark, location, "raw_salaries"),
        games=read_source(spark, location, "raw_game_stats"),
    )
