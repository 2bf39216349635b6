"""Tests for regression, clustering and recommendation models, using brute-force references and holdout accuracy."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_sql, collect_tuples
from turnout.functions.geometry import EARTH_RADIUS_KM
from turnout.operators import centres as centre_search
from turnout.operators.addresses import household_events, traceable_rows
from turnout.operators.centres import geometric_medians
from turnout.operators.clusters import k_means
from turnout.plans import models, venues
from turnout.plans.maps import project_mainland_points
from turnout.plans.recommendations import event_recommendations, recommend_events
from turnout.plans.shared_sql import (
    DAILY_DONATIONS,
    HOUSEHOLD_KEY,
    HOUSEHOLDS,
    METRICS,
    TRACEABLE_ROWS,
)
from turnout.plans.viewing import since
from turnout.sources.tables import SCHEMAS, read_table
from turnout.workspace import create_small_dataframe

CUTOFF = models.PREDICTION_CUTOFF


def test_donation_fit_matches_least_squares(spark, any_dir):
    sql = f"""WITH {METRICS}, {DAILY_DONATIONS}
        SELECT 1, sum(coalesce(zoom, 0)), sum(coalesce(youtube, 0)), sum(coalesce(facebook, 0)), any_value(donations)
        FROM metrics JOIN daily_gifts USING (event_date) GROUP BY event_date"""
    daily_totals = np.array(collect_tuples(run_sql(any_dir, sql)), dtype=float)
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        daily_totals[:, :4], daily_totals[:, 4]
    )
    r_squared = 1 - residual_sum_squares / daily_totals[:, 4].var() / len(daily_totals)
    terms = zip(["intercept", "zoom", "youtube", "facebook"], coefficients)
    assert_same_rows(
        models.donation_drivers_fit(spark, any_dir),
        [(*term, len(daily_totals), r_squared) for term in terms],
    )


def test_donation_fit_handles_collinear_features_and_constant_target(spark):
    days = [date(2020, 5, day) for day in range(1, 9)]
    donations_df = create_small_dataframe(
        spark, [(1, day, Decimal(5), None) for day in days], SCHEMAS["donations"]
    )

    def fit(facebook_views_func) -> list[tuple]:
        rows = [
            (day, "A", 1, day.day, day.day**2, facebook_views_func(day.day))
            for day in days
        ]
        metrics_df = create_small_dataframe(spark, rows, SCHEMAS["event_metrics"])
        return collect_tuples(
            models.fit_donations_to_views(metrics_df, donations_df).drop("term")
        )

    assert fit(lambda n: 3 * n + n**2 + 1) == [(None, 8, None)] * 4
    assert fit(lambda n: n**3) == [(5.0, 8, None)] + [(0.0, 8, None)] * 3


def test_live_viewer_predictions_beat_baseline_without_target_leakage(
    spark, sample_dir
):
    sql = f"""WITH {METRICS}
        SELECT DISTINCT event_date, name, registered, zoom FROM metrics WHERE registered + zoom IS NOT NULL"""
    events = collect_tuples(run_sql(sample_dir, sql))
    registered, viewers = np.sum(
        [event[2:] for event in events if event[0] < CUTOFF], axis=0
    )
    predictions_df = models.live_viewers_model(spark, sample_dir)
    assert_same_rows(
        predictions_df.drop("predicted"),
        [event for event in events if event[0] >= CUTOFF],
    )
    pdf = predictions_df.toPandas()
    assert (pdf.predicted >= 0).all()
    assert (pdf.predicted - pdf.zoom).abs().mean() < (
        pdf.registered * viewers / registered - pdf.zoom
    ).abs().mean()

    metrics_df = since(read_table(spark, sample_dir, "event_metrics")).repartition(5)
    perturbed_df = metrics_df.withColumn(
        "zoom", F.expr(f"IF(event_date < '{CUTOFF}', zoom, zoom + 99)")
    )
    rerun_df = models.predict_live_viewers(perturbed_df, CUTOFF)
    assert Counter(collect_tuples(rerun_df.drop("zoom"))) == Counter(
        collect_tuples(predictions_df.drop("zoom"))
    )


def test_live_viewer_predictions_default_to_registered_without_training_data(
    spark, world_dir
):
    predictions_df = models.live_viewers_model(
        spark, world_dir, cutoff=date(2020, 1, 1)
    )
    assert_same_rows(
        predictions_df.select("registered"), predictions_df.select("predicted")
    )


def test_live_viewer_predictions_are_stable_across_training_set_sizes(spark):
    def predict_viewers(num_events: int) -> float:
        train_rows = [
            (CUTOFF - timedelta(age), "A", 100, 30 + age + age % 3, 0, 0)
            for age in range(1, num_events + 1)
        ]
        metrics_df = create_small_dataframe(
            spark,
            [*train_rows, (CUTOFF + timedelta(10), "B", 100, 0, 0, 0)],
            SCHEMAS["event_metrics"],
        )
        return models.predict_live_viewers(metrics_df, CUTOFF).first().predicted

    assert [
        predict_viewers(num_events) for num_events in (20, 49, 50)
    ] == pytest.approx([21] * 3, abs=1)


def create_visits_df(spark, histories: dict[str, list[tuple]]):
    rows = [
        (street, None, None, "00501", *event)
        for street, events in histories.items()
        for event in events
    ]
    schema = "street string, city string, state string, zip string, event string, event_date date"
    return create_small_dataframe(spark, rows, schema)


def test_old_visits_contribute_to_return_probability(spark):
    def build_visits(*weeks_ago: int) -> list[tuple]:
        return [("A", CUTOFF - timedelta(weeks=offset)) for offset in weeks_ago]

    histories = {
        f"keen {n}": build_visits(*range(70 + n, 200, 10), 30 + n, 5) for n in range(9)
    }
    histories |= {f"rare {n}": build_visits(190 + n, 30 + n) for n in range(9)}
    histories |= {
        "often": build_visits(190, 150, 120, 90, 5),
        "seldom": build_visits(190, 5),
    }
    scores = dict(
        collect_tuples(
            models.predict_household_returns(
                create_visits_df(spark, histories), CUTOFF
            ).select("street", "probability")
        )
    )
    assert scores["often"] > scores["seldom"]


@pytest.mark.parametrize("steps_back", [4, 9])
def test_early_event_influences_household_recommendations(spark, steps_back):
    def build_event(day_offset: int, name: str) -> tuple:
        return name, CUTOFF + timedelta(day_offset)

    shared_events = [
        build_event(day, f"shared {day}") for day in range(1, steps_back + 1)
    ]
    histories = {
        "potter": [build_event(0, "pots"), *shared_events],
        "weaver": [build_event(0, "looms"), *shared_events],
    }
    histories |= {
        "one": [build_event(0, "pots"), build_event(50, "kilns")],
        "another": [build_event(0, "looms"), build_event(50, "dyes")],
    }
    recommendations_df = recommend_events(
        create_visits_df(spark, histories), places=2
    ).select("street", "event")
    assert_same_rows(
        recommendations_df.where("event IN ('kilns', 'dyes')"),
        [("potter", "kilns"), ("weaver", "dyes")],
    )


def load_dated_events(data_dir: str) -> dict[tuple, list[tuple]]:
    sql = f"""WITH {TRACEABLE_ROWS}
        SELECT DISTINCT {HOUSEHOLD_KEY}, event_date, event FROM traceable_rows WHERE event_date IS NOT NULL"""
    events_by_household = defaultdict(list)
    for row in collect_tuples(run_sql(data_dir, sql)):
        events_by_household[row[:4]].append(row[4:])
    return events_by_household


def area_under_curve(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_return_scores_meet_baseline_auc_without_target_leakage(spark, sample_dir):
    histories = load_dated_events(sample_dir)
    day_offsets = {
        household: [(day - CUTOFF).days for day, _ in events]
        for household, events in histories.items()
    }
    rows = collect_tuples(models.household_return_model(spark, sample_dir))
    assert_same_rows(
        [row[:5] for row in rows],
        [
            (*household, any(0 <= offset < 180 for offset in offsets))
            for household, offsets in day_offsets.items()
            if min(offsets) < 0
        ],
    )
    labels, probabilities = zip(*(row[4:] for row in rows))
    recency = [
        max(offset for offset in day_offsets[row[:4]] if offset < 0) for row in rows
    ]
    assert (
        area_under_curve(probabilities, labels)
        > area_under_curve(recency, labels) - 0.01
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)

    pre_cutoff_df = traceable_rows(
        read_table(spark, sample_dir, "registrations")
    ).where(f"event_date < '{CUTOFF}'")
    rerun_df = models.predict_household_returns(pre_cutoff_df.repartition(3), CUTOFF)
    assert set(collect_tuples(rerun_df.drop("returned"))) == {
        (*row[:4], row[5]) for row in rows
    }


@pytest.mark.parametrize("cutoff, highest", [(date(2020, 4, 5), 0.5), (CUTOFF, 0.01)])
def test_return_scores_are_bounded_without_training_data_or_positive_labels(
    spark, world_dir, cutoff, highest
):
    scores = [
        row.probability
        for row in models.household_return_model(
            spark, world_dir, cutoff=cutoff
        ).collect()
    ]
    assert scores and all(0 <= score <= highest for score in scores)


def test_recommendations_beat_popularity_baseline_on_held_out_events(spark, any_dir):
    histories = {
        household: sorted((day, name) for day, name in events if name is not None)
        for household, events in load_dated_events(any_dir).items()
    }
    held_out = {
        household: events.pop()
        for household, events in histories.items()
        if len(events) >= 3
    }
    popular_events = [
        event
        for event, _ in Counter(
            event for events in histories.values() for event in events
        ).most_common()
    ]
    recommendations = defaultdict(dict)
    for row in collect_tuples(event_recommendations(spark, any_dir)):
        recommendations[row[:4]][row[4]] = (row[6], row[5])
    assert recommendations.keys() == {
        household
        for household in held_out
        if len(histories[household]) < len(popular_events)
    }

    model_hits = baseline_hits = 0
    for household, events_by_rank in recommendations.items():
        candidates = [
            event for event in popular_events if event not in histories[household]
        ]
        assert sorted(events_by_rank) == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(events_by_rank.values()) & set(candidates)) == len(
            events_by_rank
        )
        model_hits += held_out[household] in events_by_rank.values()
        baseline_hits += held_out[household] in candidates[:10]
    assert len(recommendations) < 500 or model_hits > 3 * baseline_hits


def test_recommendation_ranking_is_independent_of_execution_strategy_and_top_k(
    spark, messy_dir, request
):
    visits_df = household_events(read_table(spark, messy_dir, "registrations"))
    expected = collect_tuples(
        recommend_events(visits_df, places=1000).where("place <= 2")
    )
    request.getfixturevalue("as_if_huge")
    assert_same_rows(recommend_events(visits_df, places=2), expected)


def mean_km(lon, lat, weighted_points: np.ndarray) -> np.ndarray:
    lon = np.radians(lon)[..., None]
    lat = np.radians(lat)[..., None]
    lons, lats = np.radians(weighted_points[:, :2].T)
    haversine = (
        np.sin((lat - lats) / 2) ** 2
        + np.cos(lat) * np.cos(lats) * np.sin((lon - lons) / 2) ** 2
    )
    return np.average(
        2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine.clip(0, 1))),
        axis=-1,
        weights=weighted_points[:, 2],
    )


def assert_optimal_meeting_places(result_df, weighted_points: list[tuple]) -> None:
    """Assert that each median minimises weighted mean distance, compared with every input point and a coarse-to-fine grid search."""
    rows = collect_tuples(result_df)
    assert sorted(row[0] for row in rows) == sorted({row[0] for row in weighted_points})
    for state, households, lon, lat, actual_km in rows:
        points = np.array([row[1:] for row in weighted_points if row[0] == state])
        centre, best_km = (0, 0), mean_km(*points[:, :2].T, points).min()
        for span in 180 / 5.0 ** np.arange(8):
            grid = np.meshgrid(
                *(
                    np.linspace(midpoint - span, midpoint + span, 31)
                    for midpoint in centre
                )
            )
            lons, lats = (axis.ravel() for axis in grid)
            mean_distances = mean_km(lons, lats, points)
            centre, best_km = (
                lons[mean_distances.argmin()],
                lats[mean_distances.argmin()],
            ), min(best_km, mean_distances.min())
        assert households == points[:, 2].sum()
        assert actual_km == pytest.approx(mean_km(lon, lat, points), abs=1e-6)
        assert actual_km <= best_km * 1.00001 + 0.001


def test_audience_centres_minimise_mean_distance(spark, any_dir):
    sql = f"""WITH {HOUSEHOLDS}
        SELECT zip_state, lon, lat, count(*) FROM households JOIN zip_lookup USING (zip)
        WHERE zip_state IS NOT NULL AND lon + lat IS NOT NULL GROUP BY ALL"""
    assert_optimal_meeting_places(
        venues.audience_centre_by_state(spark, any_dir),
        collect_tuples(run_sql(any_dir, sql)),
    )


def test_geometric_medians_handle_edge_cases(spark):
    rng = np.random.default_rng(1)
    points_by_case = {
        "alone": [(10, 20, 3)],
        "stacked": [(10, 20, 1), (10, 20, 1), (11, 20, 1)],
        "balanced": [(10, 20, 1), (12, 20, 1)],
        "dominated": [(10, 20, 1001), (11, 21, 500), (11, 21.01, 500)],
        "antimeridian": [(179, 51, 1), (-179, 51, 1), (180, 53, 1)],
        "polar": [(0, 89, 1), (120, 89, 1), (-120, 89, 1)],
        "antipodes": [(0, 0, 2), (180, 0, 1), (90, 10, 2)],
    }
    for i in range(10):
        points_by_case[f"global {i}"] = [
            (*rng.uniform([-180, -80], [180, 80]), int(rng.integers(1, 9)))
            for _ in range(12)
        ]
    weighted_points = [
        (name, *point) for name, points in points_by_case.items() for point in points
    ]
    points_df = create_small_dataframe(
        spark, weighted_points, "name string, lon double, lat double, weight bigint"
    )
    assert_optimal_meeting_places(geometric_medians(points_df, "name"), weighted_points)


def test_median_search_cost_stays_low_with_single_outlier():
    lon, lat = np.radians(
        np.vstack(
            [
                np.random.default_rng(0).uniform([-109, 37], [-102, 41], (2000, 2)),
                [0, 0],
            ]
        )
    ).T
    points = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    with patch.object(
        centre_search, "_bounds", wraps=centre_search._bounds
    ) as bounds_spy:
        centre_search._spherical_median(points, np.full(len(points), 1 / len(points)))
    assert sum(len(call.args[2]) for call in bounds_spy.call_args_list) < 1000


def test_k_means_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not settle"):
        k_means(
            spark.range(100).selectExpr("double(id * id) AS x", "0D AS y"),
            4,
            seed=0,
            tolerance=1,
            max_steps=2,
        )


def test_k_means_separates_nearly_identical_points(spark):
    points_df = spark.range(4).selectExpr("1e6 + id * 1e-7 AS x", "0D AS y")
    assert (
        collect_tuples(k_means(points_df, 4, seed=0, tolerance=10_000).select("points"))
        == [(1,)] * 4
    )


def test_hubs_converge_and_are_deterministic(spark, sample_dir):
    points_df = read_table(spark, sample_dir, "address_points")
    coords = project_mainland_points(points_df).toPandas().to_numpy()
    hubs_pdf = venues.audience_hubs(spark, sample_dir).toPandas()
    centroids = hubs_pdf[["x", "y"]].to_numpy()
    squared_km = ((coords[:, None] - centroids) ** 2).sum(axis=2) / 1e6
    assignments = squared_km.argmin(axis=1)
    assert (
        list(hubs_pdf.hub) == list(range(1, 13)) and hubs_pdf.x.is_monotonic_increasing
    )
    assert list(hubs_pdf.addresses) == list(np.bincount(assignments))
    assert list(hubs_pdf.squared_km) == pytest.approx(
        np.bincount(assignments, squared_km.min(axis=1))
    )
    assert (
        max(
            np.hypot(*(coords[assignments == hub].mean(axis=0) - centroids[hub]))
            for hub in range(12)
        )
        <= 10_000
    )
    assert (
        hubs_pdf.squared_km.sum() < 0.1 * coords.var(axis=0).sum() * len(coords) / 1e6
    )
    assert_same_rows(
        venues.find_hubs(points_df.repartition(5), 12, seed=0),
        hubs_pdf.itertuples(index=False),
    )


@pytest.mark.parametrize(
    "distinct_points, hubs", [(0, 0), (1, 1), (5, 5), (12, 12), (30, 12)]
)
def test_hub_count_is_capped_by_distinct_point_count(spark, distinct_points, hubs):
    points = [
        (str(duplicate_index), -100 + i / 10_000, 40.0)
        for i in range(distinct_points)
        for duplicate_index in range(3)
    ]
    hub_rows = venues.find_hubs(
        create_small_dataframe(spark, points, SCHEMAS["address_points"]), 12, seed=0
    ).collect()
    assert len(hub_rows) == hubs and sum(row.addresses for row in hub_rows) == len(
        points
    )
