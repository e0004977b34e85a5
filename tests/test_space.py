"""Tests for spatial joins and connected components, against brute force on synthetic coordinates."""

import random

import pytest

from hazeline.operators.components import connected_components
from hazeline.plans import cities
from hazeline.session import create_small_df
from tests.comparing import assert_same_table, to_sorted_rows, run_reference_sql
from tests.made_up import DAY, clock, write_tables


def make_station_row(station_id, latitude, longitude):
    return f"{station_id:06d}", "SITE", "Alpha", "100km", latitude, longitude, None


def test_nearest_stations_are_exact_for_dense_sparse_and_antipodal_locations(
    spark, tmp_path
):
    rng = random.Random(5)
    dense_cluster = [(rng.gauss(40, 0.002), rng.gauss(-3, 0.002)) for _ in range(1500)]
    polar_ring = [(89.0, float(longitude)) for longitude in range(-180, 180, 10)]
    station_coords = [*dense_cluster, *polar_ring, *[(0.0, 180.0), (0.0, -180.0)] * 40]
    rng.shuffle(station_coords)
    city_coords = [
        (40.0, -3.0),
        (-40.0, 177.0),
        (90.0, 0.0),
        (-90.0, 0.0),
        (0.0, 180.0),
        (35.0, 0.0),
    ]
    data_dir = write_tables(
        tmp_path,
        stations=[
            make_station_row(station_id, *coords)
            for station_id, coords in enumerate(station_coords)
        ],
        cities=[(str(coords), *coords) for coords in city_coords + dense_cluster[:20]],
    )
    for query in (cities.nearest_stations, cities.stations_by_distance):
        assert_same_table(
            query(spark, data_dir), run_reference_sql(query.__name__, data_dir)
        )


def test_returns_all_stations_at_any_distance_when_fewer_than_requested(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        stations=[make_station_row(1, 0.0, 180.0), make_station_row(2, 0.0, 90.0)],
        cities=[("Alpha", 0.0, 0.0)],
    )
    assert to_sorted_rows(cities.nearest_stations(spark, data_dir)) == [
        ("Alpha", 1, "000002", pytest.approx(10007.543)),
        ("Alpha", 2, "000001", pytest.approx(20015.087)),
    ]


def test_haze_events_link_cities_transitively_across_antimeridian(
    spark, tmp_path, tiny_pieces
):
    rng = random.Random(6)
    city_rows = [
        (
            f"city {city_index}",
            rng.uniform(58, 64),
            rng.uniform(174, 186) - 360 * (city_index % 2),
        )
        for city_index in range(90)
    ]
    hazy_days = [
        (name, day) for name, *_ in city_rows for day in range(14) if rng.random() < 0.2
    ]
    aqi_rows = [
        (n, name, day * DAY, 200, clock(0)) for n, (name, day) in enumerate(hazy_days)
    ]
    data_dir = write_tables(tmp_path, cities=city_rows, aqi_obs=aqi_rows)
    expected = run_reference_sql("regional_haze_events", data_dir)
    assert max(expected["n_cities"].to_pylist()) > 10
    assert_same_table(cities.regional_haze_events(spark, data_dir), expected)


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain_edges = [(node, node + 1) for node in range(500)]
    star_edges = [(node, 1000) for node in range(1001, 1500)]
    edges_df = create_small_df(
        spark, [*chain_edges, *star_edges, (2000, 2000)], "a BIGINT, b BIGINT"
    )
    nodes_by_component = {}
    for node, component in to_sorted_rows(connected_components(edges_df)):
        nodes_by_component.setdefault(component, []).append(node)
    assert list(nodes_by_component.values()) == [
        list(range(501)),
        list(range(1000, 1500)),
        [2000],
    ]
