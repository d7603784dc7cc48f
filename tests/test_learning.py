"""Tests for the ML models, evaluated on held-out data."""

from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest

from groundswell.plans import learning
from groundswell.queries import learning as queries
from groundswell.queries.context import DEFAULT_PARAMETERS
from tests.support import (
    artist,
    make_chart_row,
    read_records,
    rows,
    run_sql_statement,
    week,
    make_weekly_snapshots,
    write_tables,
)


@pytest.fixture(scope="module")
def history(sample_tables):
    listeners = defaultdict(dict)
    for row in read_records(sample_tables, "artist_snapshots"):
        listeners[row["artist_id"]][row["snapshot_date"]] = row["listeners"]
    return listeners


@pytest.fixture(scope="module")
def well_tracked(history):
    """Return listener counts at the cutoff for artists with at least six in-series snapshots by then."""
    return {
        artist_id: counts[DEFAULT_PARAMETERS.learning_cutoff]
        for artist_id, counts in history.items()
        if DEFAULT_PARAMETERS.learning_cutoff in counts
        and sum(week(0) <= day <= DEFAULT_PARAMETERS.learning_cutoff for day in counts)
        >= 6
    }


@pytest.fixture(scope="module")
def past_only(sample_tables, tmp_path_factory):
    snapshots = read_records(sample_tables, "artist_snapshots")
    past_snapshots = [
        row
        for row in snapshots
        if row["snapshot_date"] <= DEFAULT_PARAMETERS.learning_cutoff
    ]
    return write_tables(
        tmp_path_factory.mktemp("past"), artist_snapshots=past_snapshots
    )


def test_forecast_beats_naive_baseline_with_and_without_refit(
    sample_tables, warehouse_of, history, well_tracked
):
    warehouse = warehouse_of(sample_tables)
    forecast = rows(
        learning.publish_forecast(
            warehouse, DEFAULT_PARAMETERS.settings, DEFAULT_PARAMETERS.learning_cutoff
        )
    )
    assert {row[0]: row[2] for row in forecast} == well_tracked
    labelled = [
        (history[n][day], naive, predicted)
        for n, day, naive, predicted in forecast
        if history[n].get(day)
    ]
    error = median(
        abs(predicted - actual) / actual for actual, _, predicted in labelled
    )
    baseline_error = median(
        abs(naive - actual) / actual for actual, naive, _ in labelled
    )
    assert error <= 0.25 * baseline_error
    metrics = dict(
        rows(warehouse.read("listener_forecast_quality"), "method", "median_error")
    )
    assert metrics == pytest.approx({"forecast": error, "no_change": baseline_error})

    learning.publish_forecast(
        warehouse, DEFAULT_PARAMETERS.settings, week(12), refit=False
    )
    later_metrics = dict(
        rows(warehouse.read("listener_forecast_quality"), "method", "median_error")
    )
    assert later_metrics["forecast"] <= 0.25 * later_metrics["no_change"]


def test_breakout_classifier_meets_auc_threshold(
    sample_tables, warehouse_of, history, well_tracked
):
    warehouse = warehouse_of(sample_tables)
    predictions = rows(
        learning.publish_breakouts(
            warehouse, DEFAULT_PARAMETERS.settings, DEFAULT_PARAMETERS.learning_cutoff
        )
    )
    final_counts = {
        n: history[n].get(DEFAULT_PARAMETERS.last_full_week) for n in well_tracked
    }
    assert {n: outcome for n, _, outcome in predictions} == {
        n: None if final_counts[n] is None else 100 * final_counts[n] >= 103 * count
        for n, count in well_tracked.items()
        if 1000 <= count < 250_000
    }
    positive_scores, negative_scores = (
        np.array([p for _, p, outcome in predictions if outcome is label])
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.9
    assert rows(warehouse.read("breakout_chances_quality"), "auc") == [
        (pytest.approx(auc),)
    ]


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.listener_forecast, "forecast_listeners"),
        (queries.breakout_classifier, "probability"),
    ],
)
def test_snapshots_after_cutoff_do_not_leak_into_predictions(
    spark, sample_tables, past_only, query, column
):
    full_data_predictions = dict(rows(query(spark, sample_tables), "artist_id", column))
    assert dict(rows(query(spark, past_only), "artist_id", column)) == pytest.approx(
        full_data_predictions, rel=1e-9
    )


def test_models_predict_without_training_data(spark, tmp_path):
    series = make_weekly_snapshots(
        1, *range(1000, 1060, 10), first_week=6
    ) + make_weekly_snapshots(2, 9, 7, 5, 3, 1, 0, first_week=6)
    folder = write_tables(tmp_path, artist_snapshots=series)
    forecast = dict(
        rows(
            queries.listener_forecast(spark, folder), "artist_id", "forecast_listeners"
        )
    )
    assert forecast == {1: pytest.approx(1090, abs=3), 2: 0}
    assert rows(queries.breakout_classifier(spark, folder)) == [
        (1, pytest.approx(0.5), None)
    ]


def test_shape_clusters_are_compact_and_ordered_by_centroid(
    sample_tables, warehouse_of, history
):
    counts = {
        n: [by_date.get(week(w)) for w in range(16)]
        for n, by_date in sorted(history.items())
    }
    growing_series = {
        n: np.array(c) for n, c in counts.items() if None not in c and c[-1] > c[0]
    }
    curves = np.array([(c - c.min()) / np.ptp(c) for c in growing_series.values()])
    warehouse = warehouse_of(sample_tables)
    assignments = rows(
        learning.publish_growth_shapes(
            warehouse, DEFAULT_PARAMETERS.settings, DEFAULT_PARAMETERS.last_full_week
        )
    )
    ids, clusters, distances = map(np.array, zip(*assignments, strict=True))
    centroids = np.array(
        [curves[clusters == cluster_id].mean(axis=0) for cluster_id in range(1, 5)]
    )
    centroid_distances = np.linalg.norm(curves[:, None] - centroids, axis=2)

    assert ids.tolist() == list(growing_series)
    assert (np.diff(centroids.sum(axis=1)) > 0).all()
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(ids)), clusters - 1]
    )
    assert (centroid_distances.argmin(axis=1) + 1 == clusters).mean() >= 0.95
    assert (distances**2).sum() <= 0.6 * ((curves - curves.mean(axis=0)) ** 2).sum()
    centroid_rows = rows(
        warehouse.read("growth_shape_centres"), "cluster", "artists", "centre"
    )
    assert [row[1] for row in centroid_rows] == np.bincount(clusters)[1:].tolist()
    assert np.array([row[2] for row in centroid_rows]) == pytest.approx(centroids)


@pytest.mark.parametrize("shapes", [0, 1, 4])
def test_cluster_count_matches_distinct_shape_count(spark, tmp_path, shapes):
    second_week_counts = [1, 2, 3, 10**6][:shapes] * 20
    series = [
        row
        for n, count in enumerate(second_week_counts)
        for row in make_weekly_snapshots(n, 0, count, *[10**6] * 14)
    ]
    clusters_df = queries.growth_shape_clusters(
        spark, write_tables(tmp_path, artist_snapshots=series)
    )
    assert Counter(rows(clusters_df, "cluster")) == {
        (cluster_id,): 20 for cluster_id in range(1, shapes + 1)
    }


def test_regression_matches_least_squares_on_full_design_matrix(spark, sample_tables):
    neighbour_counts = dict(
        rows(run_sql_statement("larger_neighbour_counts", sample_tables))
    )
    feature_rows, targets = [], []
    for row in run_sql_statement("artist_profile", sample_tables).to_pylist():
        if (
            (row["weeks_tracked"] or 0) >= 6
            and row["starting_listeners"]
            and row["latest_listeners"]
        ):
            days = (row["series_end_date"] - row["series_start_date"]).days
            targets.append(
                700 * np.log(row["latest_listeners"] / row["starting_listeners"]) / days
            )
            feature_rows.append(
                {
                    "log_listeners": np.log(row["starting_listeners"]),
                    "charted": row["min_page"] is not None,
                    "log_larger_neighbours": np.log1p(
                        neighbour_counts[row["artist_id"]]
                    ),
                    (
                        f"genre:{row['primary_genre']}"
                        if row["primary_genre"]
                        else "no_genre"
                    ): 1,
                }
            )
    terms = sorted(set().union(*feature_rows))
    design_matrix = np.array(
        [[features.get(term, 0) for term in terms] for features in feature_rows], float
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, targets)
    r_squared = pytest.approx(1 - rss / (np.var(targets) * len(targets)))
    assert rows(queries.growth_factor_regression(spark, sample_tables)) == [
        (term, pytest.approx(coefficient), len(targets), r_squared)
        for term, coefficient in zip(terms, coefficients, strict=True)
    ]


def test_regression_returns_nulls_when_feature_is_constant(spark, tmp_path):
    series = [
        row
        for n in range(1, 9)
        for row in make_weekly_snapshots(n, *range(10 * n, 10 * n + 6))
    ]
    folder = write_tables(
        tmp_path, artists=map(artist, range(1, 9)), artist_snapshots=series
    )
    regression_df = queries.growth_factor_regression(spark, folder)
    assert rows(regression_df.drop("term")) == [(None, 8, None)] * 4


def test_similar_artist_predictions_beat_popularity_baseline(spark, sample_tables):
    pending_ids = [
        n
        for (n,) in rows(
            run_sql_statement("similarity_worklist", sample_tables), "artist_id"
        )
    ]
    ground_truth = set(
        rows(
            run_sql_statement("seed_similar_artists", sample_tables),
            "artist_id",
            "stored_target_id",
        )
    )
    edges = read_records(sample_tables, "artist_similarities")
    in_degrees = Counter(
        t for _, t in {(e["artist_id"], e["similar_artist_id"]) for e in edges} if t
    )
    popular_ids = sorted(in_degrees, key=lambda target: (-in_degrees[target], target))[
        :21
    ]
    baseline_hits = sum(
        (n, t) in ground_truth
        for n in pending_ids
        for t in [p for p in popular_ids if p != n][:20]
    )

    predictions = rows(queries.predict_similar_artists(spark, sample_tables))
    assert [row[:2] for row in predictions] == [
        (n, rank) for n in pending_ids for rank in range(1, 21)
    ]
    assert predictions == sorted(predictions, key=lambda row: (row[0], -row[3], row[2]))
    pairs = {(n, target) for n, _, target, _ in predictions if n != target}
    assert len(pairs) == len(predictions)
    assert len(pairs & ground_truth) >= 2 * baseline_hits


def test_artists_without_edges_get_predictions(spark, tmp_path):
    folder = write_tables(
        tmp_path, artists=map(artist, (1, 2, 3)), weekly_charts=[make_chart_row(2)]
    )
    assert rows(queries.predict_similar_artists(spark, folder)) == [
        (2, 1, 1, 0.0),
        (2, 2, 3, 0.0),
    ]
