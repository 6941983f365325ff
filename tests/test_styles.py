from statistics import median

import numpy as np
import pytest

from slatewright.operators import kmeans
from slatewright.operators.neighbors import MAX_CELL_SIZE, find_nearest_neighbors
from slatewright.plans import styles
from slatewright.sources.warehouse import Warehouse
from slatewright.statements import get_job_sql
from tests import plain
from tests.support import (
    assert_same_rows,
    day,
    create_df,
    rows_of,
    run_sql,
    settings,
    write_inputs,
)


def get_player_profiles(data, predicate="true"):
    """Return sorted (league_id, player_name) keys and their normalized profile vectors."""
    sql = f"WITH box_scores AS (FROM box_scores WHERE {predicate}) FROM ({get_job_sql('player_profiles')})"
    rows = rows_of(run_sql(data, sql), "league_id", "player_name", "unit_profile")
    return [row[:2] for row in rows], np.array([row[2] for row in rows])


def get_pca_points(data):
    player_keys, vectors = get_player_profiles(data)
    mean, axes = plain.compute_principal_axes(vectors)
    return player_keys, (vectors - mean) @ axes.T


def assert_good_archetypes(points, labels):
    assert list(dict.fromkeys(labels)) == list(range(7))
    assert plain.within_ss(points, labels) <= 1.05 * plain.estimate_min_inertia(
        points, 7
    )
    centroids = [points[labels == k].mean(0) for k in range(7)]
    assert (plain.find_nearest_center(points, centroids) == labels).mean() >= 0.95


def assert_nearest_neighbors(result, player_keys, vectors, n_neighbors):
    """Assert that (group, name, rank, neighbor, distance) rows are the exact nearest neighbors."""
    vector_by_key = dict(zip(player_keys, vectors))
    neighbors = {player: {} for player in player_keys}
    for group, name, rank, neighbor, distance in rows_of(result):
        expected_distance = np.linalg.norm(
            vector_by_key[group, name] - vector_by_key[group, neighbor]
        )
        neighbors[group, name][neighbor] = distance
        assert name != neighbor and rank == len(neighbors[group, name])
        assert abs(distance - expected_distance) < 1e-12
    groups = np.array([group for group, _ in player_keys])
    for player in player_keys:
        distances = np.linalg.norm(
            vectors[groups == player[0]] - vector_by_key[player], axis=1
        )
        assert list(neighbors[player].values()) == pytest.approx(
            sorted(distances)[1 : n_neighbors + 1]
        )


def test_pca_projection_matches_svd(spark, rough_data):
    expected = [(*player, *point) for player, point in zip(*get_pca_points(rough_data))]
    assert_same_rows(styles.pca_project(spark, rough_data), expected)


def test_archetypes_have_low_inertia_and_matchups_use_their_labels(
    spark, medium_data, root
):
    result = rows_of(styles.player_archetypes(spark, medium_data, warehouse=root))
    archetypes = {row[:2]: row[3] for row in result}
    player_keys, points = get_pca_points(medium_data)
    assert [row[:2] for row in result if row[2]] == player_keys
    assert [player for player in archetypes if archetypes[player] >= 0] == player_keys
    assert_good_archetypes(
        points, np.array([archetypes[player] for player in player_keys])
    )
    assert len(styles.load_model(Warehouse(spark, root)).centers) == 7

    groups, expected = {}, []
    zscores = run_sql(medium_data, get_job_sql("group_zscore"))
    for league, name, opp, z in rows_of(
        zscores, "league_id", "player_name", "opp", "perf"
    ):
        groups.setdefault((league, opp, archetypes[league, name]), []).append((name, z))
    for key, rows in groups.items():
        names = sorted({name for name, _ in rows})
        scores = [z for _, z in rows if z is not None]
        expected.append((*key, names, len(rows), median(scores) if scores else None))
    assert_same_rows(styles.archetype_matchups(spark, medium_data), expected)


def test_later_period_is_classified_by_previously_fitted_model(spark, medium_data):
    result = rows_of(styles.archetype_model_reuse(spark, medium_data))
    periods = {"fit": "game_date <= '2021-01-15'", "later": "game_date > '2021-01-15'"}
    mean, axes = plain.compute_principal_axes(
        get_player_profiles(medium_data, periods["fit"])[1]
    )
    centers = np.array(
        [center for _, center in sorted({(r[4], tuple(r[5])) for r in result})]
    )
    assert len(centers) == 7
    for period, predicate in periods.items():
        player_keys, vectors = get_player_profiles(medium_data, predicate)
        rows = [row for row in result if row[0] == period]
        points, labels = np.array([row[3] for row in rows]), np.array(
            [row[4] for row in rows]
        )
        assert [row[1:3] for row in rows] == player_keys
        assert np.allclose(points, (vectors - mean) @ axes.T)
        assert (plain.find_nearest_center(points, centers) == labels).all()
        if period == "fit":
            assert_good_archetypes(points, labels)
            centroids = [points[labels == k].mean(0) for k in range(7)]
            assert np.linalg.norm(centers - centroids, axis=1).max() <= 0.01


def test_sweep_inertia_is_near_optimal_for_every_k(spark, rough_data):
    _, points = get_pca_points(rough_data)
    result = rows_of(styles.archetype_count_sweep(spark, rough_data))
    assert [row[0] for row in result] == list(range(2, 13))
    for k, n_players, total_ss, within_ss, sizes in result:
        assert n_players == sum(sizes) == len(points)
        assert (
            len(sizes) == k and sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
        )
        assert total_ss == pytest.approx((points**2).sum())
        assert within_ss <= 1.15 * plain.estimate_min_inertia(points, k)


def test_kmeans_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(4)
    sizes = [9_000, 3_000, 500, 60, 3]
    points = np.vstack(
        [rng.normal(center, 0.004, (n, 5)) for center, n in zip(np.eye(5), sizes)]
    )
    points_df = create_df(
        spark, "tag bigint, point array<double>", list(enumerate(points.tolist()))
    )
    first_fit, second_fit = (
        kmeans.fit(points_df.repartition(n), [5, 8]) for n in (2, 7)
    )
    assert sorted(first_fit[5].sizes, reverse=True) == sizes
    assert np.allclose(first_fit[8].centers, second_fit[8].centers)


def test_archetypes_are_independent_of_shuffle_partition_count(spark, rough_data):
    results = []
    for n_partitions in ("1", "11"):
        conf = {
            "spark.sql.shuffle.partitions": n_partitions,
            "spark.sql.adaptive.enabled": "false",
        }
        with settings(spark, conf):
            results.append(rows_of(styles.player_archetypes(spark, rough_data)))
    assert results[0] == results[1]
    assert_good_archetypes(
        get_pca_points(rough_data)[1], np.array([r[3] for r in results[0] if r[2]])
    )


def test_kmeans_raises_when_not_converged(spark):
    points_df = create_df(
        spark, "tag bigint, point array<double>", [(n, [n / 2]) for n in range(9)]
    )
    with pytest.raises(RuntimeError, match="not settled"):
        kmeans.fit(points_df, [2], max_passes=1)


@pytest.mark.parametrize("n_players, n_styles", [(5, 5), (12, 1), (12, 6)])
def test_too_few_distinct_players_are_not_clustered(
    spark, tmp_path, n_players, n_styles
):
    game = {"league_id": 1, "game_date": day(1), "opp": "BOS"}
    records = [
        {
            **game,
            "player_name": f"P{n}",
            "pts": 20 * (n + 1),
            "ast": (n % n_styles) * (n + 1),
        }
        for n in range(n_players)
    ]
    data = write_inputs(tmp_path, box_scores=records)
    result = styles.player_archetypes(spark, data)
    assert rows_of(result, "clustered", "archetype") == [(False, -1)] * n_players
    k_values = [k for k, *_ in rows_of(styles.archetype_count_sweep(spark, data))]
    assert k_values == (list(range(2, n_styles + 1)) if n_players > 5 else [])


@pytest.mark.parametrize(
    "cell_size", [MAX_CELL_SIZE, 90], ids=["in_one_task", "in_cells"]
)
def test_neighbors_are_exact_in_groups_of_any_size(spark, cell_size):
    rng = np.random.default_rng(8)
    samples = [*rng.normal(0, 1, (400, 4)), *[np.full(4, 0.1)] * 150, np.full(4, 900.0)]
    groups = {1: samples, 2: samples[:3], 3: samples[:1], 4: [np.zeros(4)] * 100}
    player_keys = [
        (group, f"P{n}")
        for group, members in groups.items()
        for n in range(len(members))
    ]
    vectors = np.vstack(list(groups.values()))
    rows = [(*player, vector) for player, vector in zip(player_keys, vectors.tolist())]
    points_df = create_df(
        spark, "league bigint, name string, vector array<double>", rows
    )
    assert_nearest_neighbors(
        find_nearest_neighbors(points_df, ["league"], 5, cell_size),
        player_keys,
        vectors,
        5,
    )


def test_similar_players_are_nearest_neighbors_within_league(spark, rough_data):
    assert_nearest_neighbors(
        styles.similar_players(spark, rough_data), *get_player_profiles(rough_data), 5
    )
