"""The indicator catalog: which series exist, their aliases, frequencies and roles.

The catalog is configuration, a handful of rows. It is read once per plan to
name the feature columns and broadcast to joins; its size is checked so a
mistaken input can never be pulled whole to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CATALOG_ROWS = 10_000


@dataclass(frozen=True)
class Series:
    series_id: str
    alias: str
    frequency: str
    position: int
    in_index: bool
    in_snapshot: bool
    origin: str
    week_end: str | None

    @property
    def feature(self) -> str:
        """Column name of the series in a wide panel: its id in lower case."""
        return self.series_id.lower()


class Catalog:
    """Catalog rows in position order, plus the DataFrame for broadcast joins."""

    def __init__(self, df: DataFrame):
        self.df = df
        rows = df.limit(MAX_CATALOG_ROWS + 1).collect()
        if len(rows) > MAX_CATALOG_ROWS:
            raise ValueError(f"catalog has more than {MAX_CATALOG_ROWS} rows")
        rows = sorted(rows, key=lambda r: r["position"])
        self.series = [
            Series(r["series_id"], r["alias"], r["frequency"], int(r["position"]),
                   bool(r["in_index"]), bool(r["in_snapshot"]), r["origin"], r["week_end"])
            for r in rows
        ]

    @property
    def index_series(self) -> list[Series]:
        """Features of the index, in catalog order."""
        return [s for s in self.series if s.in_index]

    @property
    def index_features(self) -> list[str]:
        return [s.feature for s in self.index_series]

    @property
    def feed_index_series(self) -> list[Series]:
        """Index features that are fetched from the feed (not built from news)."""
        return [s for s in self.index_series if s.origin == "feed"]

    @property
    def snapshot_series(self) -> list[Series]:
        return [s for s in self.series if s.in_snapshot]

    @property
    def feed_series(self) -> list[Series]:
        return [s for s in self.series if s.origin == "feed"]

    @property
    def tone_series_id(self) -> str:
        """Series id under which the daily news tone joins the panel."""
        tone = [s for s in self.series if s.origin == "tone"]
        if len(tone) != 1:
            raise ValueError("the catalog must name exactly one series of origin 'tone'")
        return tone[0].series_id

    def broadcast(self) -> DataFrame:
        """The catalog for a broadcast join; its size was checked above."""
        return F.broadcast(self.df)
