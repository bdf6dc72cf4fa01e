import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from skyledger.learning import queries
from skyledger.learning.diurnal import fit_diurnal_cycles
from skyledger.learning.forecast import predict_temperatures
from skyledger.learning.rain import fit_rain_tails
from skyledger.learning.regimes import (
    REGIME_FEATURES,
    classify_zones,
    cluster_locations,
)
from skyledger.learning.wind import fit_wind_distributions
from skyledger.models.derived import Models
from skyledger.models.dimensions import build_location_dimension
from skyledger.session import materialize
from tests.brute_force import max_pareto_log_likelihood, pareto_log_likelihood
from tests.builders import (
    BASELINE_TEMPERATURES,
    at,
    cities,
    city,
    day,
    make_noon_series,
    make_reading,
    collect_sorted,
    stage_records,
)


def hourly(measure: str, series: dict):
    """Build staged hourly rows, setting the raw `measure` column from each city's series."""
    return stage_records(
        make_reading(name, at(0, hour), **{measure: float(value)})
        for name, values in series.items()
        for hour, value in enumerate(values)
    )


@pytest.fixture(scope="module")
def many_cities(spark, large_data_dir):
    models = Models.read(spark, large_data_dir)
    return materialize(models.hours, "hours"), models.cities


def test_diurnal_fit_matches_least_squares():
    hours = np.arange(500)
    angle = np.radians(15 * hours)
    design_matrix = np.column_stack(
        [np.ones(500), hours / 24, np.cos(angle), np.sin(angle)]
    )
    exact = design_matrix @ [12, -0.1, 3, -4]
    noisy = exact + np.random.default_rng(8).normal(size=500)
    noisy[::7] = -999
    no_midnights = np.where(hours % 24, exact, math.nan)
    series = {
        "exact": exact,
        "noisy": noisy,
        "short": exact[:335],
        "no midnights": no_midnights,
    }
    fits = {
        row[0]: row[1:]
        for row in fit_diurnal_cycles(hourly("temperature_2m", series)).collect()
    }

    valid_mask = noisy > -999
    coefs, (rss,), *_ = np.linalg.lstsq(design_matrix[valid_mask], noisy[valid_mask])
    rmse = math.sqrt(rss / valid_mask.sum())
    assert fits == {
        "exact": pytest.approx((500, 12, -0.1, 3, -4, 5, 0), rel=1e-9, abs=0),
        "noisy": pytest.approx(
            (valid_mask.sum(), *coefs, math.hypot(*coefs[2:]), rmse), rel=1e-9
        ),
    }


def test_weibull_wind_fit_maximizes_likelihood():
    rng = np.random.default_rng(9)
    series = {
        "usual": np.round(15 * rng.weibull(2, 3000), 1),
        "gusty": 5 * rng.weibull(0.7, 500),
        "steady": 290 + rng.random(400),
    }
    ineligible_series = {"stuck": [5.0, 6.0] * 200, "short": series["steady"][:335]}
    hourly_df = hourly("wind_speed_10m", series | ineligible_series)
    fits = {row.location_id: row for row in fit_wind_distributions(hourly_df).collect()}
    assert fits.keys() == series.keys()
    assert (fits["usual"].shape, fits["usual"].scale_kmh) == pytest.approx(
        (2, 15), rel=0.05
    )
    for name, fit in fits.items():
        scaled = (
            series[name][(series[name] > 0) & (series[name] <= 300)] / fit.scale_kmh
        )
        powers = scaled**fit.shape
        assert fit.hours_used == len(scaled)
        assert powers.mean() == pytest.approx(1, rel=1e-9)
        assert ((powers - 1) * np.log(scaled)).mean() == pytest.approx(
            1 / fit.shape, rel=1e-9
        )
        assert math.exp(
            -((fit.threshold_kmh / fit.scale_kmh) ** fit.shape)
        ) == pytest.approx(0.001)


def test_pareto_rain_tail_fit_maximizes_likelihood():
    rng = np.random.default_rng(10)
    series = {
        "exponential": np.round(rng.exponential(2, 2000), 1),
        "heavy": rng.pareto(3, 1500),
        "too heavy": rng.pareto(0.5, 1000),
        "too light": rng.random(1000),
        "one amount": np.array([1.0] * 360 + [2.0] * 40),
    }
    series |= {"too few": rng.random(290)}
    locations_df = build_location_dimension(
        cities(*(city(name, climate_zone=name) for name in series))
    )
    fits = fit_rain_tails(hourly("precipitation", series), locations_df).collect()
    assert {fit.climate_zone for fit in fits} == series.keys() - {"too few"}
    for fit in fits:
        wet_amounts = np.sort(series[fit.climate_zone][series[fit.climate_zone] > 0])
        threshold = wet_amounts[math.ceil(9 * len(wet_amounts) / 10) - 1]
        excesses = wet_amounts[wet_amounts > threshold] - threshold
        assert fit[1:4] == (len(wet_amounts), threshold, len(excesses))
        assert -0.5 <= fit.shape <= 1
        log_likelihood = pareto_log_likelihood(excesses, fit.shape, fit.scale_mm)
        assert log_likelihood >= max_pareto_log_likelihood(excesses) - 1e-9
        tail_prob = (1 + fit.shape * (fit.extreme_mm - threshold) / fit.scale_mm) ** (
            -1 / fit.shape
        )
        assert tail_prob * len(excesses) / len(wet_amounts) == pytest.approx(0.001)


def test_few_distinct_climates_get_one_cluster_each():
    series = {
        "ash": [1, 2],
        "twin": [1, 2],
        "elm": [5, 9],
        "one hour": [3],
        "faulty": [99, 99],
    }
    hourly_df = hourly("temperature_2m", series)
    actual = collect_sorted(cluster_locations(hourly_df), "location_id", "cluster_id")
    assert actual == [("ash", 0), ("elm", 1), ("twin", 0)]


@pytest.mark.sample_data
def test_clusters_are_compact_and_deterministic(many_cities):
    hourly_df, _ = many_cities
    clusters_pdf = cluster_locations(hourly_df).sort("location_id").toPandas()
    features = clusters_pdf[REGIME_FEATURES]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clusters_pdf.cluster_id).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == clusters_pdf.cluster_id).mean() >= 0.95
    assert (
        distances[clusters_pdf.index, clusters_pdf.cluster_id].sum()
        <= (features**2).sum().sum() / 2
    )
    repartitioned_pdf = (
        cluster_locations(hourly_df.repartition(3)).sort("location_id").toPandas()
    )
    assert repartitioned_pdf.cluster_id.equals(clusters_pdf.cluster_id)


@pytest.mark.sample_data
def test_classifier_predicts_held_out_zones_without_label_leakage(many_cities):
    hourly_df, cities_df = many_cities
    predictions_df = classify_zones(hourly_df, cities_df)
    held_out = predictions_df.where("split = 'test'").collect()
    assert len(held_out) >= 50
    assert np.mean([row.predicted_zone == row.climate_zone for row in held_out]) >= 0.65
    masked_zone = when(col("list_position") % 5 == 0, "masked").otherwise(
        col("climate_zone")
    )
    masked_predictions_df = classify_zones(
        hourly_df, cities_df.withColumn("climate_zone", masked_zone)
    )
    columns = ("location_id", "predicted_zone")
    assert collect_sorted(masked_predictions_df, *columns) == collect_sorted(
        predictions_df, *columns
    )


@pytest.mark.parametrize("known", [[], ["arid"], ["arid", "tundra"]])
def test_classifier_covers_every_city_with_few_or_no_training_labels(known):
    series = {"arid": [30, 40], "tundra": [0, 1], "blank": [math.nan]}
    cities_df = cities(
        *(city(name, climate_zone=name if name in known else None) for name in series)
    )
    predicted = collect_sorted(
        classify_zones(hourly("temperature_2m", series), cities_df), "predicted_zone"
    )
    assert len(predicted) == 3
    assert {zone for (zone,) in predicted} == set(known or [None])


@pytest.mark.sample_data
def test_forecast_outperforms_trailing_mean_on_held_out_days(spark, data_dir):
    forecast_pdf = queries.learned_temperature_baseline(spark, data_dir).toPandas()
    errors = (
        forecast_pdf[["predicted_c", "baseline_mean"]]
        .sub(forecast_pdf.temperature_c, axis=0)
        .abs()
    )
    assert len(forecast_pdf) >= 5000 and np.isfinite(forecast_pdf.predicted_c).all()
    assert errors.predicted_c.mean() <= 0.97 * errors.baseline_mean.mean()


def test_forecast_does_not_use_preceding_23_hours():
    temperatures = 10 + np.random.default_rng(11).normal(size=25 * 24).cumsum() / 5
    perturbed = np.where(
        np.arange(len(temperatures)) >= 22 * 24, temperatures + 9, temperatures
    )

    def predict(series) -> list[float]:
        forecast_df = predict_temperatures(
            hourly("temperature_2m", {"ash": series}), cutoff=day(22)
        )
        return [
            value
            for _, value in collect_sorted(forecast_df, "hour_ts_utc", "predicted_c")
        ]

    is_unchanged = np.isclose(predict(temperatures), predict(perturbed), rtol=1e-9)
    assert is_unchanged.tolist() == [True] * 24 + [False] * 48


@pytest.mark.parametrize("history", [BASELINE_TEMPERATURES, [10.0] * 15])
@pytest.mark.parametrize("cutoff", [day(0), day(15)])
def test_forecast_is_finite_with_minimal_training_data(history, cutoff):
    forecast_df = predict_temperatures(
        stage_records(make_noon_series("ash", [*history, 20.0])), cutoff
    )
    assert collect_sorted(forecast_df.where("temperature_c = 20"), "predicted_c") == [
        pytest.approx((10.0,))
    ]


def test_classifier_warns_when_fit_does_not_converge():
    series = {"arid": [30, 40], "tundra": [0, 1]}
    cities_df = cities(*(city(name, climate_zone=name) for name in series))
    with pytest.warns(RuntimeWarning, match="did not converge in 2 iterations"):
        classify_zones(hourly("temperature_2m", series), cities_df, max_iterations=2)
