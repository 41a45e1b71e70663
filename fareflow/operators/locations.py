"""Location dimension: resolving place names to coordinates with joins.

Geocoding is expressed as joins against a gazetteer table instead of per-row
service calls.  The distinct location texts are found first (a partial
aggregate over the trips), resolved once each, and only then attached back to
the trips with size-checked broadcast joins, so a hot pickup zone never
concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.operators.joins import broadcastable, lookup_join


def distinct_locations(df: DataFrame, cols: list[str], name: str = "location") -> DataFrame:
    """UNION DISTINCT of the non-null values of ``cols``, in one scan."""
    return (df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(name))
            .where(F.col(name).isNotNull()).distinct())


def unique_places(gazetteer: DataFrame, key: str = "location",
                  order: list[str] | None = None) -> DataFrame:
    """One row per place name: the least ``order`` values win (defaults to the coordinates)."""
    order = order or ["latitude", "longitude"]
    best = F.min(F.struct(*[F.col(c) for c in order], F.col("latitude").alias("__lat"),
                          F.col("longitude").alias("__lon"))).alias("__best")
    return (gazetteer.groupBy(key).agg(best)
            .select(F.col(key).alias("location"), F.col("__best.__lat").alias("latitude"),
                    F.col("__best.__lon").alias("longitude")))


def _coords(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.col("location").alias(f"__{name}_key"),
                     F.struct("latitude", "longitude").alias(f"__{name}"))


def resolve_locations(locations: DataFrame, gazetteer: DataFrame, fallback: bool = True) -> DataFrame:
    """``(location, latitude, longitude)`` for each location text.

    Exact name first; with ``fallback`` the text before the first comma (the
    whole text without a comma) next; else nulls.  Both coordinates come from
    the same gazetteer row.
    """
    places = unique_places(gazetteer, order=["location_id"] if "location_id" in gazetteer.columns else None)
    small = broadcastable(places)
    out = lookup_join(locations, _coords(places, "exact"), "location", "__exact_key", small=small)
    match = F.col("__exact")
    if fallback:
        out = out.withColumn("__borough", F.substring_index(F.col("location"), ",", 1))
        out = lookup_join(out, _coords(places, "prefix"), "__borough", "__prefix_key", small=small)
        match = F.coalesce(F.col("__exact"), F.col("__prefix"))
    return out.select("location", match.latitude.alias("latitude"),
                      match.longitude.alias("longitude"))


def cache_coordinates(cache: DataFrame) -> DataFrame:
    """The cache row in use per location: earliest ``cached_at``, then least latitude, longitude."""
    return unique_places(cache, order=["cached_at", "latitude", "longitude"])


def refresh_location_cache(cache: DataFrame, locations: DataFrame, gazetteer: DataFrame,
                           now: Column | None = None) -> DataFrame:
    """Every cache row unchanged, plus one row per location missing from the cache that the
    gazetteer names exactly (no borough fallback), stamped ``now``.

    Running it again on its own output adds nothing.
    """
    now = now if now is not None else F.localtimestamp()
    misses = lookup_join(locations.select("location"), cache.select(F.col("location").alias("__c")),
                         "location", "__c", how="left_anti")
    places = unique_places(gazetteer, order=["location_id"] if "location_id" in gazetteer.columns else None)
    found = lookup_join(misses, places, "location", how="inner")
    fresh = found.select("location", "latitude", "longitude", now.cast("timestamp_ntz").alias("cached_at"))
    return cache.select("location", "latitude", "longitude", "cached_at").unionByName(fresh)


def cache_then_gazetteer(locations: DataFrame, cache: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates from the cache row in use, else the exact gazetteer name, else null."""
    cached = cache_coordinates(cache)
    small = broadcastable(cached)
    out = lookup_join(locations.select("location"), _coords(cached, "cache"), "location",
                      "__cache_key", small=small)
    places = unique_places(gazetteer, order=["location_id"] if "location_id" in gazetteer.columns else None)
    out = lookup_join(out, _coords(places, "exact"), "location", "__exact_key")
    match = F.coalesce(F.col("__cache"), F.col("__exact"))
    return out.select("location", match.latitude.alias("latitude"), match.longitude.alias("longitude"))


def attach_coordinates(df: DataFrame, dimension: DataFrame,
                       targets: list[tuple[str, str]], small: bool | None = None) -> DataFrame:
    """Add ``<prefix>_latitude`` and ``<prefix>_longitude`` for each ``(location column, prefix)``.

    ``dimension`` is ``(location, latitude, longitude)``, unique on location.
    Left joins: the row count is unchanged and unmatched names give nulls.
    """
    if small is None:
        small = broadcastable(dimension)
    out = df
    for col, prefix in targets:
        dim = dimension.select(F.col("location").alias(f"__{prefix}_loc"),
                               F.col("latitude").alias(f"{prefix}_latitude"),
                               F.col("longitude").alias(f"{prefix}_longitude"))
        out = lookup_join(out, dim, col, f"__{prefix}_loc", how="left", small=small)
    return out
