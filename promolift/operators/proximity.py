"""Geospatial neighbour counts within a great-circle radius of each point.

Points are bucketed into a 3D grid, which avoids special cases at the poles and the antimeridian. The cell width equals
the radius, so a point's neighbours all lie in the surrounding 27 cells. Each cell's points and candidate sites are
split into tiles and shuffled across tasks. A task compares a tile's points with its sites and returns only counts, so
the sites are never broadcast and point-site pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolift.operators.joins import lookup
from promolift.operators.shaping import explode_literals
from promolift.sources.storage import frees_scratch, materialize

EARTH_RADIUS_KM = 6371.0
COORDINATE_COLUMNS = ["latitude", "longitude"]
GRID_AXES = ["x", "y", "z"]
TILE_KEYS = ["cube", "point_part", "site_part"]
# Approximate maximum number of points, and of sites, per tile. Dense cells are split into more tiles.
TILE_SIDE = 8_192
# Number of point-site pairs a task compares per batch.
PAIRS_AT_ONCE = 1 << 19
# Rounding error can misclassify a pair whose cosine is this close to the threshold.
COSINE_MARGIN = 1e-14


@frees_scratch
def count_within(points: DataFrame, sites: DataFrame, key: str, km: float) -> DataFrame:
    """For each distinct location in ``points``, count the distinct keys with a site within ``km``, as ``nearby``."""
    points_df = materialize(
        points.select(*COORDINATE_COLUMNS)
        .distinct()
        .withColumn("cube", F.xxhash64(*_grid_cell_columns(km).values()))
    )
    valid_sites_df = sites.select(F.col(key).alias("key"), *COORDINATE_COLUMNS).dropna()
    site_cells_df = materialize(
        valid_sites_df.distinct().withColumns(_grid_cell_columns(km))
    )
    for axis in GRID_AXES:
        site_cells_df = site_cells_df.withColumn(
            "step", explode_literals([-1, 0, 1])
        ).withColumn(axis, F.col(axis) + F.col("step"))
    tiled_points_df, tiled_sites_df = _assign_tiles(
        points_df,
        site_cells_df.select(
            "key", *COORDINATE_COLUMNS, F.xxhash64(*GRID_AXES).alias("cube")
        ),
    )

    zero_counts_df = points_df.select(
        *COORDINATE_COLUMNS, F.lit(0).cast("long").alias("nearby")
    )
    tiles = tiled_points_df.groupBy(*TILE_KEYS).cogroup(
        tiled_sites_df.groupBy(*TILE_KEYS)
    )
    counts_df = tiles.applyInArrow(
        _make_tile_counter(km), zero_counts_df.schema.toNullable()
    )
    return materialize(
        counts_df.unionByName(zero_counts_df)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.sum("nearby").alias("nearby"))
    )


def _grid_cell_columns(km: float) -> dict[str, Column]:
    latitude, longitude = map(F.radians, COORDINATE_COLUMNS)
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    return {
        axis: F.floor(component * (EARTH_RADIUS_KM / km))
        for axis, component in zip(GRID_AXES, unit_vector)
    }


def _assign_tiles(points: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add tile keys to both DataFrames so that a point and a site in the same ``cube`` share exactly one tile.

    Sites are bucketed by key, so a point's distinct key counts can be summed across its tiles.
    """
    num_buckets = F.ceil(F.count("*") / TILE_SIDE)
    point_buckets_df = points.groupBy("cube").agg(num_buckets.alias("point_parts"))
    site_buckets_df = sites.groupBy("cube").agg(num_buckets.alias("site_parts"))
    # Force a sort-merge join: Spark estimates the sites at their pre-explode size and would otherwise broadcast them.
    buckets_df = materialize(
        point_buckets_df.join(site_buckets_df.hint("merge"), "cube")
    )
    points, sites = (
        lookup(df, buckets_df, "cube", how="inner", prefer_shuffle=True)
        for df in (points, sites)
    )
    hash_expr = "pmod(xxhash64({1}), {0}_parts) AS {0}_part"
    explode_expr = "explode(sequence(0L, {0}_parts - 1)) AS {0}_part"
    return (
        points.selectExpr(
            "cube",
            hash_expr.format("point", ", ".join(COORDINATE_COLUMNS)),
            explode_expr.format("site"),
            *COORDINATE_COLUMNS,
        ),
        sites.selectExpr(
            "cube",
            explode_expr.format("point"),
            hash_expr.format("site", "key"),
            *COORDINATE_COLUMNS,
            "key",
        ),
    )


def _make_tile_counter(km: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that counts the keys near each point in a tile. Executors can run it without this package."""
    min_cosine = math.cos(min(km / EARTH_RADIUS_KM, math.pi))

    def to_unit_vectors(coords: np.ndarray) -> np.ndarray:
        latitude, longitude = np.radians(coords)
        return np.array(
            [
                np.cos(latitude) * np.cos(longitude),
                np.cos(latitude) * np.sin(longitude),
                np.sin(latitude),
            ]
        )

    def great_circle_km(origin: np.ndarray, destination: np.ndarray) -> np.ndarray:
        hav_lat, hav_lon = np.sin(np.radians(destination - origin) / 2) ** 2
        haversine = (
            hav_lat
            + np.cos(np.radians(origin[0]))
            * np.cos(np.radians(destination[0]))
            * hav_lon
        )
        return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))

    def count_nearby_keys(points: pa.Table, sites: pa.Table) -> pa.Table:
        counts = np.zeros(len(points), np.int64)
        if len(sites):
            keys = sites["key"].combine_chunks().dictionary_encode().indices.to_numpy()
            order = np.argsort(keys)
            key_offsets = np.flatnonzero(np.diff(keys[order], prepend=-1))
            point_coords, site_coords = (
                np.array([table[name].to_numpy() for name in COORDINATE_COLUMNS], float)
                for table in (points, sites.take(order))
            )
            site_vectors = to_unit_vectors(site_coords).T
            batch_size = max(1, PAIRS_AT_ONCE // len(sites))
            for start in range(0, len(points), batch_size):
                batch = point_coords[:, start : start + batch_size]
                cosines = site_vectors @ to_unit_vectors(batch)
                in_range = cosines >= min_cosine - COSINE_MARGIN
                site_idx, point_idx = np.divmod(
                    np.flatnonzero(in_range & (cosines <= min_cosine + COSINE_MARGIN)),
                    in_range.shape[1],
                )
                in_range[site_idx, point_idx] = (
                    great_circle_km(batch[:, point_idx], site_coords[:, site_idx]) <= km
                )
                key_bitmasks = np.bitwise_or.reduceat(
                    np.packbits(in_range, axis=1), key_offsets
                )
                counts[start : start + batch_size] = np.unpackbits(
                    key_bitmasks, axis=1, count=in_range.shape[1]
                ).sum(axis=0)
        return points.select(COORDINATE_COLUMNS).append_column(
            "nearby", pa.array(counts)
        )

    return count_nearby_keys
