"""Check each estimate against exact counts to verify its error bound."""

from collections import Counter

import pytest

from offerhouse.definitions import expand_sql
from offerhouse.inputs import read_history
from offerhouse.sketches import estimates, queries
from offerhouse.sources.schemas import STORED_OFFER
from tests.building import offer, make_raw_offers_df, make_skills
from tests.comparing import connect_duckdb, collect_rows


@pytest.fixture(params=["sample_export", "awkward_export"])
def export(request):
    return request.getfixturevalue(request.param)


def run_reference_query(export, sql):
    with connect_duckdb(export) as connection:
        return connection.execute(expand_sql(sql)).fetchall()


def assert_labels_within_one_percent(result, exact_counts):
    assert {row[0] for row in result} == set(exact_counts)
    for code, label, estimate, n_uses in result:
        label_counts = exact_counts[code]
        assert n_uses == label_counts.total() and label in label_counts
        assert max(label_counts.values()) - label_counts[label] <= 0.01 * n_uses
        assert abs(estimate - label_counts[label]) <= 0.01 * n_uses


def test_skill_labels_exceeding_sketch_capacity(spark):
    noise = [f"variant {i}" for i in range(5000)]
    labels = {
        "flat": noise,
        "led": [*noise, *["usual"] * 120],
        "unnamed": [*noise, *[None] * 120],
    }
    offers = (
        offer(c, competences=make_skills(*((c, x) for x in xs)))
        for c, xs in labels.items()
    )
    result = collect_rows(
        estimates.skill_labels_approx(make_raw_offers_df(spark, *offers))
    )
    assert_labels_within_one_percent(
        result, {code: Counter(xs) for code, xs in labels.items()}
    )


def assert_titles_within_bounds(result, exact_counts, total):
    estimated_counts = {title: estimate for title, estimate, _ in result}
    assert {n_total for _, _, n_total in result} == {total}
    assert {title for title, n in exact_counts.items() if n >= 0.002 * total} <= set(
        estimated_counts
    )
    for title, estimate in estimated_counts.items():
        assert (
            exact_counts[title] >= 0.001 * total
            and abs(estimate - exact_counts[title]) <= 0.001 * total
        )


def test_frequent_titles(spark, export):
    title_expr = "lower(trim(regexp_replace(job_title, ' +', ' ', 'g'), ' ')) AS title"
    sql = f"SELECT {title_expr} FROM {{{{current_offers}}}} WHERE title <> ''"
    exact_counts = Counter(title for (title,) in run_reference_query(export, sql))
    result = collect_rows(queries.frequent_titles_approx(spark, export))
    assert_titles_within_bounds(result, exact_counts, exact_counts.total())


def test_frequent_titles_exceeding_sketch_capacity(spark):
    title_expr = (
        "CASE WHEN id < 200 THEN 'often' WHEN id < 299 THEN 'rare' ELSE string(id) END"
    )
    history_df = spark.range(100_000).selectExpr(
        "string(id) AS id", f"{title_expr} AS intitule"
    )
    result = collect_rows(estimates.frequent_titles_approx(history_df.to(STORED_OFFER)))
    assert_titles_within_bounds(result, Counter(often=200, rare=99), 100_000)


def test_salary_quartiles(spark, export):
    sql = """
        SELECT rome_code, list(annual_mid)
        FROM {{offer_salaries}} JOIN {{current_offers}} USING (job_offer_id)
        WHERE plausible AND rome_code IS NOT NULL GROUP BY ALL
    """
    salaries = dict(run_reference_query(export, sql))
    result = collect_rows(queries.salary_quantiles_approx(spark, export))
    assert {row[0]: row[1] for row in result} == {
        code: len(salaries[code]) for code in salaries
    }
    for code, n, *quartiles in result:
        for q, value in zip((0.25, 0.5, 0.75), quartiles):
            assert value in salaries[code]
            assert sum(salary < value for salary in salaries[code]) <= (q + 0.01) * n
            assert sum(salary <= value for salary in salaries[code]) >= (q - 0.01) * n


def test_distinct_counts_at_every_grain(spark, export):
    sql = """
        SELECT strftime(date_creation, '%Y-%m') AS month, departement_recherche, count(*),
            count(DISTINCT id), count(DISTINCT entreprise.nom)
        FROM offer_history WHERE date_creation IS NOT NULL
        GROUP BY CUBE (month, departement_recherche)
    """
    exact_counts = {row[:2]: row[2:] for row in run_reference_query(export, sql)}
    result = collect_rows(queries.distinct_offers_approx(spark, export))
    assert len(result) == len(exact_counts)
    for grain, month, department, n_rows, *distinct_counts in result:
        dimensions = ["month"] * bool(month) + ["department"] * bool(department)
        assert grain == ("_".join(dimensions) or "total")
        assert n_rows == exact_counts[month, department][0]
        assert distinct_counts == pytest.approx(
            exact_counts[month, department][1:], rel=0.05, abs=2
        )


def test_sketches_of_overlapping_loads_count_each_offer_once(spark, awkward_export):
    sketches_df = estimates.build_distinct_sketches(read_history(spark, awkward_export))
    baseline_df, duplicated_df = map(
        estimates.distinct_estimates, (sketches_df, sketches_df.union(sketches_df))
    )
    assert collect_rows(duplicated_df.drop("n_rows")) == collect_rows(
        baseline_df.drop("n_rows")
    )
