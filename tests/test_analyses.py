"""Boundary cases for reports and geospatial analyses, using hand-built offers."""

from datetime import date, timedelta

import pytest

from offerhouse.geo.analyses import hiring_zones, region_from_coordinates
from offerhouse.models.staging import staged_postal_codes
from offerhouse.quality.monitors import daily_volume_anomalies, source_freshness
from offerhouse.reports.skills import occupation_families
from offerhouse.reports.trends import offer_age_profile
from tests.building import (
    parse_timestamp,
    offer,
    make_raw_offers_df,
    make_skills,
    table,
    make_postal_row,
)
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture
def postal(spark):
    return staged_postal_codes(
        table(spark, "postal_codes", [make_postal_row("75001", "75", "Paris", "IDF")])
    )


def make_located_offer(offer_id, latitude, longitude, code=None):
    location = {"codePostal": code, "latitude": latitude, "longitude": longitude}
    return offer(offer_id, lieuTravail=location)


def test_occupation_families_span_long_chains_and_count_each_edge_once(spark):
    chain = {f"chain {n:02d}": range(100 + 4 * n, 108 + 4 * n) for n in range(25)}
    clique = {f"clique {size:02d}": range(size) for size in range(4, 11)}
    core_skills = chain | clique | {"three shared": range(3), "no skills": ()}
    offers = (
        offer(code, romeCode=code, competences=make_skills(*map(str, skill_ids)))
        for code, skill_ids in core_skills.items()
    )
    endpoints = ("chain 00", "chain 24")
    assert_rows_equal(
        occupation_families(make_raw_offers_df(spark, *offers)),
        [
            *(
                (code, "chain 00", 1 if code in endpoints else 2, 25, 25)
                for code in chain
            ),
            *((code, "clique 04", 6, 7, 7) for code in clique),
            *((code, code, 0, 1, 1) for code in ("three shared", "no skills")),
        ],
    )


def test_hiring_zones_connect_diagonally_but_not_through_sparse_cells(spark):
    v_shape_cells = [(abs(x) - 5, x) for x in range(-8, 9)]
    dense_cells = [*v_shape_cells, (3, 10), (0, 3599), (0, -3600)]
    offers = (
        make_located_offer(str(index), (y + 0.5) / 20, (x + 0.5) / 20)
        for index, (y, x) in enumerate([*dense_cells, *dense_cells, (3, 9)])
    )
    assert_rows_equal(
        hiring_zones(make_raw_offers_df(spark, *offers)),
        [
            (
                (*cell, 2, -5, 0, 17, 34)
                if cell in v_shape_cells
                else (*cell, 2, *cell, 1, 2)
            )
            for cell in dense_cells
        ],
    )


def test_postal_code_centre_is_lower_median_and_matches_within_thirty_km(spark, postal):
    known_points = [(48.0, 2.3), (48.1, 2.2), (48.2, 2.1), (80.0, 2.0)]
    history_df = make_raw_offers_df(
        spark,
        *(
            make_located_offer(str(point), *point, code="75001")
            for point in known_points
        ),
        make_located_offer("at the centre", 48.1, 2.1),
        make_located_offer("just within", 48.369, 2.1, code="75001 "),
        make_located_offer("just beyond", 48.371, 2.1),
        make_located_offer("no point", 0.0, 0.0),
    )
    result_df = region_from_coordinates(history_df, postal)
    assert collect_rows(
        result_df.selectExpr("job_offer_id", "region_name", "round(distance_km, 1)")
    ) == [
        ("at the centre", "IDF", 0.0),
        ("just beyond", None, None),
        ("just within", "IDF", 29.9),
    ]


def test_score_of_exactly_three_is_not_an_anomaly(spark, postal):
    monday = date(2024, 1, 29)
    tuesday = date(2024, 1, 30)
    counts = {
        day - timedelta(weeks=n): 3 for day in (monday, tuesday) for n in range(1, 5)
    }
    counts |= {monday: 9, tuesday: 10}
    offers = (
        offer(f"{day} {n}", str(day))
        for day, count in counts.items()
        for n in range(count)
    )
    anomalies_df = daily_volume_anomalies(
        make_raw_offers_df(spark, *offers), postal, monday, tuesday
    )
    assert_rows_equal(anomalies_df, [("IDF", tuesday, 10, 3.0, 3.5, "spike")])


def test_age_quantiles_are_not_interpolated(spark, postal):
    as_of = parse_timestamp("2024-03-01")
    ages = [-1, 0, 1, 2, 3, 4, 20, 21, 22, 30, 31]
    listing_df = make_raw_offers_df(
        spark, *(offer(str(n), str(as_of - timedelta(days=n))) for n in ages)
    )
    assert_rows_equal(
        offer_age_profile(listing_df, postal, as_of), [("IDF", 10, 4, 30, 31, 1)]
    )


def test_freshness_status_changes_only_above_thresholds(spark):
    latest_timestamps = {
        "01": "2024-01-02",
        "02": "2024-01-01",
        "03": "2023-12-31 23:59:59",
    }
    latest_timestamps["not expected"] = "2024-01-04"
    offers = (
        offer(None, timestamp, departement_recherche=code)
        for code, timestamp in latest_timestamps.items()
    )
    expected_departments_df = spark.createDataFrame(
        zip(["01", "02", "03", "04"]), "departement_recherche string"
    )
    freshness_df = source_freshness(
        make_raw_offers_df(spark, *offers),
        expected_departments_df,
        parse_timestamp("2024-01-03"),
    )
    assert collect_rows(freshness_df, "scope", "age_seconds", "status") == [
        ("01", 86_400, "pass"),
        ("02", 172_800, "warn"),
        ("03", 172_801, "error"),
        ("04", None, "error"),
        ("all", -86_400, "pass"),
    ]
