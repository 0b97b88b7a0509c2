"""Models must perform at least as well as their baselines on held-out rows, without leakage."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, when

from tests.samples import held, requests_of, utc, values
from wardbook.functions.geo import has_valid_location
from wardbook.models.anomalies import score_request_anomalies
from wardbook.models.classifiers import classify_complaint_type, impute_borough
from wardbook.models.forecast import forecast_daily_volume
from wardbook.models.resolution_time import predict_resolution_hours
from wardbook.models.topics import extract_descriptor_topics
from wardbook.queries import learning
from wardbook.sources.dataset import Dataset


@pytest.fixture(params=["small", "odd"])
def requests(request, spark, folders):
    return Dataset(spark, folders[request.param]).requests()


@pytest.fixture
def medium(spark, folders):
    return Dataset(spark, folders["medium"]).requests()


def corrupt_held_out(requests_df, column: str, value):
    corrupted_col = when(col("unique_key") % 5 == 0, value).otherwise(col(column))
    return requests_df.withColumn(column, corrupted_col)


def index_by_key(predictions):
    return (
        predictions.rows.toPandas()
        .set_index("unique_key", verify_integrity=True)
        .sort_index()
    )


def test_resolution_model_beats_per_type_mean_baseline(medium):
    predictions = predict_resolution_hours(medium)
    pdf = (
        predictions.rows.join(medium, "unique_key")
        .toPandas()
        .dropna(subset="actual_hours")
    )
    pdf["target"] = np.log1p(pdf.actual_hours)
    train = pdf[~pdf.held_out]
    test = pdf[pdf.held_out]
    type_means = train.groupby("complaint_type").target.mean()
    baseline_pred = test.complaint_type.map(type_means).fillna(train.target.mean())
    log_preds = np.log1p(test.predicted_hours), baseline_pred
    model_rmse, baseline_rmse = (
        np.sqrt(((pred - test.target) ** 2).mean()) for pred in log_preds
    )
    assert model_rmse < baseline_rmse
    assert (predictions.model_score, predictions.baseline_score) == pytest.approx(
        (model_rmse, baseline_rmse)
    )


def test_predicts_finite_hours_for_all_requests_without_leakage(requests):
    hours = index_by_key(predict_resolution_hours(requests)).predicted_hours
    assert len(hours) == requests.count() and (np.isfinite(hours) & (hours >= 0)).all()
    corrupted = predict_resolution_hours(
        corrupt_held_out(requests, "closed_at", utc("2099-01-01"))
    )
    assert np.allclose(index_by_key(corrupted).predicted_hours, hours)


@pytest.mark.parametrize(
    ("classify", "label", "inputs"),
    [
        (classify_complaint_type, "complaint_type", ["descriptor"]),
        (impute_borough, "borough", ["latitude", "longitude"]),
    ],
)
def test_classifiers_match_baselines_without_leakage(requests, classify, label, inputs):
    predictions = classify(requests)
    pdf = index_by_key(predictions)
    predicted = pdf.iloc[:, -1]
    is_labelled = pdf[label].fillna("") != ""
    eligible_df = requests.where(
        has_valid_location() if label == "borough" else col("descriptor") != ""
    )
    features = (
        eligible_df.select("unique_key", *inputs)
        .toPandas()
        .set_index("unique_key")
        .sort_index()
    )
    assert list(pdf.index) == list(features.index)
    assert (features.assign(guess=predicted).groupby(inputs).guess.nunique() == 1).all()
    assert set(predicted) <= set(pdf[label][~pdf.held_out & is_labelled])

    accuracy = (predicted == pdf[label])[pdf.held_out & is_labelled].mean()
    assert predictions.model_score == pytest.approx(accuracy)
    assert predictions.test_cases < 200 or accuracy >= predictions.baseline_score - 0.01
    assert (
        index_by_key(classify(corrupt_held_out(requests, label, "spoilt")))
        .iloc[:, -1]
        .equals(predicted)
    )


def test_frequent_descriptor_takes_precedence_over_its_tokens(spark):
    cases = (
        [("leak", "Roof")] * 200
        + [("gas leak", "Gas")] * 20
        + [("gas leak", "Odour")] * 15
    )
    rows = (
        held(5 * n + 1, descriptor=d, complaint_type=t)
        for n, (d, t) in enumerate(cases)
    )
    predictions_df = classify_complaint_type(requests_of(spark, *rows)).rows
    assert values(predictions_df, "predicted_type") == ["Gas"] * 35 + ["Roof"] * 200


@pytest.mark.parametrize("classify", [classify_complaint_type, impute_borough])
def test_prediction_is_null_without_training_rows(spark, classify):
    held_out_df = requests_of(
        spark, held(5, descriptor="cold", latitude=40.7, longitude=-73.9)
    )
    assert [row[-1] for row in classify(held_out_df).rows.collect()] == [None]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(medium):
    predictions = forecast_daily_volume(medium)
    pdf = predictions.rows.orderBy("borough", "complaint_date").toPandas()
    last_day = medium.agg(to_date(F.max("created_at"))).first()[0]
    assert sorted({(last_day - day).days for day in pdf.complaint_date}) == list(
        range(1, 29)
    )
    counts = Counter(
        map(tuple, medium.select("borough", to_date("created_at")).collect())
    )
    assert all(
        r.actual_count == counts[r.borough, r.complaint_date] for r in pdf.itertuples()
    )
    mae = (pdf.forecast_count - pdf.actual_count).abs().mean()
    assert len(pdf) == 5 * 28 and predictions.model_score == pytest.approx(mae)
    assert mae < predictions.baseline_score

    held_out_df = medium.where(to_date("created_at") >= pdf.complaint_date.min())
    refit_df = forecast_daily_volume(medium.union(held_out_df)).rows
    assert values(refit_df, "forecast_count") == pytest.approx(
        sorted(pdf.forecast_count)
    )


def test_forecast_is_robust_to_single_day_spike(medium):
    spike_df = medium.union(medium.withColumn("created_at", lit(utc("2024-09-10"))))
    without_spike = forecast_daily_volume(medium)
    with_spike = forecast_daily_volume(spike_df)
    assert with_spike.model_score < 1.05 * without_spike.model_score


def test_forecast_is_zero_without_history(spark):
    forecast_df = forecast_daily_volume(requests_of(spark, held(1))).rows
    assert values(forecast_df, "forecast_count") == [0.0] * 28


def test_injected_anomalies_score_highest_on_expected_feature(spark):
    def make_request(key, created="08:00", closed="10:00", latitude=40.7):
        location = {"latitude": latitude, "longitude": -73.9}
        return held(
            key,
            f"2024-03-04 {created}",
            closed_at=utc(f"2024-03-04 {closed}"),
            **location,
        )

    anomalies = [
        make_request(1, "03:00", "03:01", latitude=41.1),
        make_request(2, latitude=40.5),
        make_request(3, "20:00", "22:00"),
        make_request(4, closed="08:10"),
    ]
    other_rows = [*map(make_request, range(10, 400)), held(5), held(6, borough="?")]
    scored = (
        score_request_anomalies(requests_of(spark, *anomalies, *other_rows))
        .orderBy("unique_key")
        .collect()
    )
    assert len(scored) == 395
    assert [row.oddest_aspect for row in scored[1:4]] == ["place", "hour", "duration"]
    assert [row.unique_key for row in scored if row.score > 1] == [1, 2, 3, 4]
    assert [row.unique_key for row in scored if row.is_unusual] == [1]


def test_finds_topic_across_complaint_types_at_end_of_long_text(spark):
    complaint_types = ["gully", "cellar", "roof", "tunnel"]
    rows = [
        held(
            key,
            complaint_type=type_name,
            descriptor=f"{type_name} " * 3000 + "after heavy rain",
        )
        for key, type_name in enumerate(complaint_types * 3)
    ]
    topics = extract_descriptor_topics(requests_of(spark, *rows)).collect()
    phrase = "after heavy rain"
    assert list(map(tuple, topics)) == [(phrase, 12, 4, 4.0, "cellar", 0.25, phrase)]


@pytest.mark.parametrize("unrelated_rows", [0, 12_000])
def test_long_phrase_yields_one_complete_topic_despite_unrelated_rows(
    spark, unrelated_rows
):
    phrase = "water rises through the floor whenever the nearby river floods"
    cases = enumerate(
        product(["Cellar", "Shop", "Garage", "School"], ["again", "still", "now"])
    )
    rows = [
        held(n, complaint_type=t, descriptor=f"{t} {phrase}, {word}")
        for n, (t, word) in cases
    ]
    rows += [
        held(100 + n, descriptor=f"no heat in flat {n}") for n in range(unrelated_rows)
    ]
    topics_df = extract_descriptor_topics(requests_of(spark, *rows))
    assert list(map(tuple, topics_df["phrases", "request_count"].collect())) == [
        (phrase, 12)
    ]


def test_topics_group_related_phrases_and_exclude_addresses(spark):
    texts = [
        "left open",
        "left open; left unattended",
        "left unattended",
        "left open",
        "urgent",
    ]
    texts += [
        "next to the caf\u00e9",
        "next to the cafe\u0301",
        "at stair 5",
        "at stair 71",
    ]
    cases = product(texts * 2, ["Door", "Gate", "Van"])
    rows = (
        held(key, descriptor=d, complaint_type=t) for key, (d, t) in enumerate(cases)
    )
    topics_df = extract_descriptor_topics(requests_of(spark, *rows))[
        "phrases", "request_count"
    ]
    assert list(map(tuple, topics_df.collect())) == [
        ("left open; left unattended", 24),
        ("next to the caf\u00e9", 12),
        ("urgent", 6),
    ]


def test_groups_related_phrases_when_more_frequent_phrases_share_tokens(spark):
    frequent_phrases = [
        "water meter reading looks wrong",
        "gas leak smells very strong",
    ]
    cases = product(
        frequent_phrases * 3 + ["water leak", "slow water leak"] * 2,
        ["Door", "Gate", "Van"],
    )
    rows = (
        held(key, descriptor=d, complaint_type=t) for key, (d, t) in enumerate(cases)
    )
    topics_df = extract_descriptor_topics(requests_of(spark, *rows))
    assert set(values(topics_df, "phrases")) == {
        *frequent_phrases,
        "slow water leak; water leak",
    }


def test_top_topic_counts_match_regex_search(spark, folders):
    requests_df = Dataset(spark, folders["medium"]).requests()
    texts = [
        text.lower()
        for text in values(requests_df.dropna(subset="descriptor"), "descriptor")
    ]
    topics = learning.descriptor_topics(spark, folders["medium"]).collect()
    single_phrase_topics = [
        row for row in topics if row.phrases == row.theme and row.theme.isascii()
    ]
    assert len(single_phrase_topics) > 5
    for phrase, request_count, *_ in single_phrase_topics[:5]:
        whole_word_pattern = re.compile(rf"(?<!\w){phrase}(?!\w)")
        assert request_count == sum(
            bool(whole_word_pattern.search(text)) for text in texts
        ), phrase


@pytest.mark.parametrize(
    "query",
    [
        learning.predict_resolution_hours,
        learning.classify_complaint_type,
        learning.impute_borough,
        learning.forecast_daily_volume,
        learning.unusual_requests,
        learning.descriptor_topics,
    ],
)
def test_empty_table_returns_no_rows(spark, folders, query):
    assert query(spark, folders["empty"]).isEmpty()
