"""Holdout accuracy and target leakage tests for each model."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from offerhouse.definitions import expand_sql
from offerhouse.inputs import read_source_and_postal
from offerhouse.learning import occupations, queries
from offerhouse.learning.forecast import regional_forecast
from offerhouse.learning.occupations import occupation_imputation
from offerhouse.learning.offer_models import hard_to_fill_scores, salary_estimates
from offerhouse.learning.queries import TRAINING_CUTOFF
from offerhouse.models.staging import staged_postal_codes
from tests.building import (
    offer,
    make_raw_offers_df,
    make_skills,
    table,
    make_postal_row,
)
from tests.comparing import assert_rows_equal, connect_duckdb, collect_rows

BEFORE_CUTOFF_SQL = "(created_at < '2024-12-01')"


def run_reference_query(export, statement) -> pd.DataFrame:
    with connect_duckdb(export) as connection:
        return connection.execute(expand_sql(statement)).df()


def select_offer_ids(export, condition):
    from_clause = "{{current_offers}} LEFT JOIN {{offer_salaries}} USING (job_offer_id)"
    return sorted(
        run_reference_query(
            export, f"SELECT * FROM {from_clause} WHERE {condition}"
        ).job_offer_id
    )


def test_hard_to_fill_scores_meet_auc_threshold(spark, sample_export):
    scores_pdf = queries.hard_to_fill_scores(spark, sample_export).dropna().toPandas()
    ranks = scores_pdf.probability.rank()
    is_positive = scores_pdf.is_hard_to_fill
    area_under_curve = (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()
    assert area_under_curve >= 0.72


def test_scores_all_holdout_offers_without_target_leakage(spark, awkward_export):
    history_df, postal_df = read_source_and_postal(spark, awkward_export)
    flipped_label = expr("offresManqueCandidats != (dateCreation >= '2024-12')")
    scores, flipped_label_scores = (
        dict(
            collect_rows(
                hard_to_fill_scores(df, postal_df, TRAINING_CUTOFF),
                "job_offer_id",
                "probability",
            )
        )
        for df in (
            history_df,
            history_df.withColumn("offresManqueCandidats", flipped_label),
        )
    )
    assert sorted(scores) == select_offer_ids(
        awkward_export, f"NOT {BEFORE_CUTOFF_SQL}"
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert flipped_label_scores == pytest.approx(scores)


def test_salary_estimates_outperform_median_baseline(spark, sample_export):
    statement = f"""
        SELECT median(annual_mid) AS pay
        FROM {{{{offer_salaries}}}} JOIN {{{{current_offers}}}} USING (job_offer_id)
        WHERE plausible AND {BEFORE_CUTOFF_SQL}
    """
    holdout_pdf = queries.salary_estimates(spark, sample_export).dropna().toPandas()

    def median_relative_error(estimate):
        return (estimate / holdout_pdf.stated_annual - 1).abs().median()

    assert median_relative_error(
        holdout_pdf.estimated_annual
    ) <= 0.45 * median_relative_error(
        run_reference_query(sample_export, statement).pay[0]
    )


def test_estimates_salary_for_all_non_training_offers_without_target_leakage(
    spark, awkward_export
):
    history_df, postal_df = read_source_and_postal(spark, awkward_export)
    masked_salary = expr("if(dateCreation >= '2024-12', NULL, salaire)")
    estimates, masked_salary_estimates = (
        dict(
            collect_rows(
                salary_estimates(df, postal_df, TRAINING_CUTOFF),
                "job_offer_id",
                "estimated_annual",
            )
        )
        for df in (history_df, history_df.withColumn("salaire", masked_salary))
    )
    assert sorted(estimates) == select_offer_ids(
        awkward_export, f"({BEFORE_CUTOFF_SQL} AND plausible) IS NOT TRUE"
    )
    assert all(10_000 <= estimate <= 250_000 for estimate in estimates.values())
    assert masked_salary_estimates == pytest.approx(estimates)


def test_models_predict_from_single_training_example(spark):
    postal_df = staged_postal_codes(table(spark, "postal_codes", []))
    salary = {"libelle": "Annuel de 30000 Euros"}
    example = offer("past", salaire=salary, offresManqueCandidats=True)
    history_df = make_raw_offers_df(
        spark, example, {"id": "new", "dateCreation": "2025-01-01T00:00:00Z"}
    )
    assert_rows_equal(
        salary_estimates(history_df, postal_df, TRAINING_CUTOFF),
        [("new", None, 30000.0)],
    )
    assert_rows_equal(
        hard_to_fill_scores(history_df, postal_df, TRAINING_CUTOFF),
        [("new", 2 / 3, None)],
    )
    assert_rows_equal(
        occupation_imputation(history_df, TRAINING_CUTOFF),
        [("new", None, "M1805", 1.0)],
    )


def test_occupation_imputation_meets_accuracy_threshold(spark, sample_export):
    labelled_pdf = (
        queries.occupation_imputation(spark, sample_export).dropna().toPandas()
    )
    is_correct = labelled_pdf.rome_code == labelled_pdf.predicted_rome_code
    assert is_correct.mean() >= 0.85
    assert (
        labelled_pdf.confidence[is_correct].mean()
        > labelled_pdf.confidence[~is_correct].mean()
    )


def test_imputes_known_codes_for_holdout_and_unlabelled_offers_without_target_leakage(
    spark, awkward_export
):
    history_df, _ = read_source_and_postal(spark, awkward_export)
    masked_code = expr("if(dateCreation >= '2024-12', 'Z9', romeCode)")
    result_df = occupation_imputation(history_df, TRAINING_CUTOFF).drop("rome_code")
    masked_result_df = occupation_imputation(
        history_df.withColumn("romeCode", masked_code), TRAINING_CUTOFF
    )
    ids, codes, confidences = zip(*collect_rows(result_df))
    assert sorted(ids) == select_offer_ids(
        awkward_export, f"NOT {BEFORE_CUTOFF_SQL} OR rome_code IS NULL"
    )
    assert set(codes) <= {"A1", "a1", "B2", "C3", ""}
    assert 0 <= min(confidences) and max(confidences) <= 1
    assert set(
        collect_rows(masked_result_df, "job_offer_id", "predicted_rome_code")
    ) <= set(zip(ids, codes))


def test_occupation_imputation_distinguishes_thousands_of_classes(spark):
    def make_labelled_offers(created):
        return (
            offer(
                f"{created}/{n}",
                created,
                romeCode=f"R{n}",
                competences=make_skills(str(n), "shared"),
            )
            for n in range(0, 2000, 1 if created < "2024-12" else 7)
        )

    history_df = make_raw_offers_df(
        spark, *make_labelled_offers("2024-01-02"), *make_labelled_offers("2025-01-02")
    )
    predictions = collect_rows(occupation_imputation(history_df, TRAINING_CUTOFF))
    assert len(predictions) == 286 and all(
        actual == predicted for _, actual, predicted, _ in predictions
    )


def test_offers_are_not_shuffled_per_occupation(spark, awkward_export, capsys):
    queries.occupation_imputation(spark, awkward_export).explain()
    exchanges = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert exchanges and not any(
        "job_offer_id" in exchange and "rome_code" in exchange for exchange in exchanges
    )


@pytest.mark.parametrize("offers_per_block", [1, 100])
def test_occupation_scores_are_independent_of_block_size(
    spark, monkeypatch, offers_per_block
):
    def make_offer_with_skills(offer_id, created, rome_code, *skill_codes):
        skills = [{"code": skill_code} for skill_code in skill_codes]
        return offer(
            offer_id, created, romeCode=rome_code, intitule=None, competences=skills
        )

    monkeypatch.setattr(occupations, "OFFERS_PER_BLOCK", offers_per_block)
    training_examples = [("B", "x"), ("A", "x"), ("C", "y"), ("C", "y"), ("D", "y")]
    holdout_skills = {"tie": ["x"], "unequal": ["y", "z"], "unknown": ["z"], "bare": []}
    history_df = make_raw_offers_df(
        spark,
        *(
            make_offer_with_skills(str(n), "2024-01-02", *example)
            for n, example in enumerate(training_examples)
        ),
        *(
            make_offer_with_skills(offer_id, "2025-01-02", None, *skill_codes)
            for offer_id, skill_codes in holdout_skills.items()
        ),
    )
    score_c, score_d = (
        n * (1 + n / 0.0005) ** 0.5**0.5 / (n + 0.001) ** 2**0.5 for n in (2, 1)
    )
    assert collect_rows(
        occupation_imputation(history_df, TRAINING_CUTOFF).drop("rome_code")
    ) == [
        ("bare", "C", 0.4),
        ("tie", "A", 0.5),
        ("unequal", "C", pytest.approx(score_c / (score_c + score_d))),
        ("unknown", "C", 0.4),
    ]


def test_forecast_outperforms_regional_mean_baseline(spark, sample_export):
    daily_counts_pdf = run_reference_query(
        sample_export, "FROM {{regional_daily_counts}}"
    )
    regional_means = (
        daily_counts_pdf[daily_counts_pdf.offer_date <= "2025-01-12"]
        .groupby("region_name")
        .n_offers.mean()
    )
    result_pdf = queries.regional_forecast(spark, sample_export).toPandas()
    assert len(result_pdf) == 28 * len(regional_means)
    assert (
        result_pdf.actual_offers.sum()
        == daily_counts_pdf[daily_counts_pdf.offer_date > "2025-01-12"].n_offers.sum()
    )

    def squared_error(forecast):
        return ((forecast - result_pdf.actual_offers) ** 2).sum()

    assert squared_error(result_pdf.forecast_offers) < squared_error(
        result_pdf.region_name.map(regional_means)
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    postal_rows = [
        make_postal_row("75001", "75", "Paris", "busy"),
        make_postal_row("20000", "2A", "Ajaccio", "quiet"),
    ]
    postal_df = staged_postal_codes(table(spark, "postal_codes", postal_rows))
    monday_counts = [4, 4, 4, 40, 4, 0, 4, 4, 99]
    offers = (
        offer(f"{week}-{n}", str(date(2024, 1, 1) + timedelta(weeks=week)))
        for week, count in enumerate(monday_counts)
        for n in range(count)
    )
    history_df = make_raw_offers_df(
        spark, *offers, offer("later", "2024-02-26", postal="20000")
    )
    result_df = regional_forecast(
        history_df, postal_df, date(2024, 1, 1), date(2024, 2, 25), horizon_days=2
    )
    monday = date(2024, 2, 26)
    tuesday = date(2024, 2, 27)
    assert_rows_equal(
        result_df,
        [
            ("busy", monday, 4.0, 99),
            ("busy", tuesday, 0.0, 0),
            ("quiet", monday, 0.0, 1),
            ("quiet", tuesday, 0.0, 0),
        ],
    )


@pytest.mark.parametrize("export", ["sample_export", "awkward_export"])
def test_each_department_is_assigned_to_nearest_centroid(spark, request, export):
    export = request.getfixturevalue(export)
    offers_pdf = run_reference_query(
        export, "SELECT department_code, activity_sector_code FROM {{placed_offers}}"
    )
    counts = pd.crosstab(offers_pdf.department_code, offers_pdf.activity_sector_code)
    counts = counts[counts.sum(axis=1) >= 10]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result_pdf = (
        queries.department_segments(spark, export)
        .toPandas()
        .set_index("department_code")
    )
    assert result_pdf.n_offers.to_dict() == counts.sum(axis=1).to_dict()
    assert (
        set(result_pdf.segment)
        == set(range(result_pdf.segment.nunique()))
        <= set(range(6))
    )
    centroids = profiles.groupby(result_pdf.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert result_pdf.centre_distance[profiles.index].to_numpy() == pytest.approx(
        distances.min(axis=1)
    )
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (result_pdf.centre_distance**2).sum() <= 0.9 * total_sum_of_squares
