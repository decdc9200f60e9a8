"""Test nearby-site counts against a brute-force pairwise comparison. All coordinates are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

from promolift.operators import proximity
from promolift.operators.proximity import count_within
from tests.frames import (
    collect_multiset,
    get_broadcast_columns,
    create_df,
    noting_broadcasts,
)

POINTS = "latitude double, longitude double"
SITES = "key string, latitude double, longitude double"


def haversine_km(origin, destination):
    hav_lat, hav_lon = (
        math.sin(math.radians(b - a) / 2) ** 2 for a, b in zip(origin, destination)
    )
    cos_lat_product = math.cos(math.radians(origin[0])) * math.cos(
        math.radians(destination[0])
    )
    return 2 * 6371 * math.asin(math.sqrt(hav_lat + cos_lat_product * hav_lon))


def generate_coordinates(seed, size):
    rng = random.Random(seed)
    return [(rng.gauss(-23.5, 0.03), rng.gauss(-46.6, 0.03)) for _ in range(size)]


def test_neither_sites_nor_points_are_broadcast(spark):
    points_df = create_df(spark, POINTS, [(0, 0)])
    sites_df = create_df(spark, SITES, [("a", 0, 0.01)])
    with noting_broadcasts() as broadcast_columns:
        counts_df = count_within(points_df, sites_df, "key", 3)
    assert not broadcast_columns | get_broadcast_columns(counts_df)
    assert collect_multiset(counts_df) == {(0, 0, 1): 1}


def test_counts_distinct_keys_across_tiles(any_size, monkeypatch):
    monkeypatch.setattr(proximity, "TILE_SIDE", 20)
    monkeypatch.setattr(proximity, "PAIRS_AT_ONCE", 150)
    keys = [*["chain"] * 100, *(f"m{n % 150}" for n in range(200)), *[None] * 10]
    points = [*generate_coordinates(1, 300), (10, 10)]
    sites = list(zip(keys, generate_coordinates(2, len(keys))))
    expected = [
        (
            *point,
            len({k for k, coords in sites if k and haversine_km(point, coords) <= 3}),
        )
        for point in points
    ]
    counts_df = count_within(
        create_df(any_size, POINTS, [*points, *points[:9], (None, None)]),
        create_df(
            any_size,
            SITES,
            [*((key, *coords) for key, coords in sites * 2), ("nowhere", None, None)],
        ),
        "key",
        3,
    )
    assert collect_multiset(counts_df) == Counter([*expected, (None, None, 0)])


def test_skewed_grid_cell_is_tiled_on_both_join_sides(spark, monkeypatch):
    monkeypatch.setattr(proximity, "TILE_SIDE", 100)
    df = create_df(
        spark, f"cube long, {SITES}", [(7, f"m{n}", n / 1e6, 0) for n in range(1_000)]
    )
    for tiled_df in proximity._assign_tiles(df.drop("key"), df):
        tile_sizes = collect_multiset(tiled_df, *proximity.TILE_KEYS)
        assert len(tile_sizes) == 100 and max(tile_sizes.values()) < 150


def test_radius_boundary_is_accurate_to_a_tenth_of_a_micrometre(spark):
    sites = [
        (f"m{n}", math.degrees((3 + n * 1e-10) / 6371), 0) for n in (-3, -2, -1, 1, 2)
    ]
    assert collect_multiset(
        count_within(
            create_df(spark, POINTS, [(0, 0)]), create_df(spark, SITES, sites), "key", 3
        )
    ) == {(0, 0, 3): 1}
