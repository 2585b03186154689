"""The fitted feature spec: vocabulary, year range, encoder and block widths.

It is stored as one record per metadata type (``metadata_type``, JSON
``data``, ``created_at``, ``updated_at``); a type may be stored more than
once and the record with the latest ``updated_at`` is current.  The spec is
a handful of records that never grows with the catalog, so queries resolve
it once and use it as constants in their plans.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED_TYPES = ("genre_classes", "year_stats", "text_metadata", "layout")


class MissingSpecError(ValueError):
    """Raised when a stored spec lacks a metadata type that queries need."""


@dataclass(frozen=True)
class FeatureSpec:
    genre_classes: tuple[str, ...]
    year_min: int
    year_max: int
    model_name: str
    text_dim: int
    director_dim: int = 16
    actor_dim: int = 16
    total_movies: int | None = None
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def genre_width(self) -> int:
        return len(self.genre_classes)

    @property
    def total_dim(self) -> int:
        return self.genre_width + 1 + self.director_dim + self.actor_dim + self.text_dim

    def records(self, at: dt.datetime) -> list[tuple]:
        """The spec as stored records, one per metadata type."""
        layout = {"total_dim": self.total_dim, "feature_breakdown": {
            "genres": self.genre_width, "year": 1, "directors": self.director_dim,
            "actors": self.actor_dim, "text": self.text_dim}}
        data = {
            "genre_classes": list(self.genre_classes),
            "year_stats": {"year_min": self.year_min, "year_max": self.year_max},
            "text_metadata": {"model_name": self.model_name, "embedding_dim": self.text_dim},
            "person_metadata": {"director_dim": self.director_dim, "actor_dim": self.actor_dim,
                                "mean_pooled": True},
            "layout": layout,
        }
        if self.total_movies is not None:
            data["corpus"] = {"total_movies": self.total_movies}
        return [(k, json.dumps(v), at, at) for k, v in data.items()]


SPEC_RECORD_SCHEMA = ("metadata_type string, data string, created_at timestamp_ntz, "
                      "updated_at timestamp_ntz")


def current_records(spec_table: DataFrame) -> DataFrame:
    """The current record of each metadata type (latest ``updated_at``)."""
    return (spec_table.groupBy("metadata_type")
            .agg(F.max_by("data", "updated_at").alias("data"),
                 F.max("updated_at").alias("updated_at")))


def current_spec_frame(spec_table: DataFrame) -> DataFrame:
    """The current spec as one typed row (a plan, still distributed)."""
    cur = current_records(spec_table)
    wide = cur.groupBy().pivot("metadata_type", list(REQUIRED_TYPES)).agg(F.first("data"))
    year = F.from_json("year_stats", "year_min bigint, year_max bigint")
    text = F.from_json("text_metadata", "model_name string, embedding_dim int")
    layout = F.from_json("layout", "total_dim int")
    return wide.select(
        F.from_json("genre_classes", "array<string>").alias("genre_classes"),
        year["year_min"].alias("year_min"),
        year["year_max"].alias("year_max"),
        text["model_name"].alias("model_name"),
        text["embedding_dim"].alias("text_dim"),
        layout["total_dim"].alias("total_dim"),
    )


def load_spec(spec_table: DataFrame) -> FeatureSpec:
    """Resolve the current spec to driver-side constants; fails if a required type is missing.

    The input is the spec table itself, a few records that never grow, so
    collecting its current records is bounded.
    """
    rows = {r["metadata_type"]: json.loads(r["data"])
            for r in current_records(spec_table).collect()}
    missing = [t for t in REQUIRED_TYPES if t not in rows]
    if missing:
        raise MissingSpecError(f"feature spec lacks metadata types: {', '.join(missing)}")
    layout = rows["layout"]
    breakdown = layout.get("feature_breakdown", {})
    person = rows.get("person_metadata", {})
    spec = FeatureSpec(
        genre_classes=tuple(rows["genre_classes"]),
        year_min=int(rows["year_stats"]["year_min"]),
        year_max=int(rows["year_stats"]["year_max"]),
        model_name=str(rows["text_metadata"]["model_name"]),
        text_dim=int(rows["text_metadata"]["embedding_dim"]),
        director_dim=int(breakdown.get("directors", person.get("director_dim", 16))),
        actor_dim=int(breakdown.get("actors", person.get("actor_dim", 16))),
    )
    if "total_dim" in layout and int(layout["total_dim"]) != spec.total_dim:
        raise MissingSpecError(
            f"layout width {layout['total_dim']} disagrees with its blocks ({spec.total_dim})")
    return spec


def spec_records_frame(spark: SparkSession, spec: FeatureSpec, at: dt.datetime | None = None) -> DataFrame:
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return spark.createDataFrame(spec.records(at), SPEC_RECORD_SCHEMA)
