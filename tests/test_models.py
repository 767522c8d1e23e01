"""Star schema tests on a small set of offers with hand-computed expected results."""

from datetime import date
from random import Random

import pytest
from offerhouse.models import staging
from offerhouse.models.dimensions import dim_dates
from offerhouse.models.metric import compute_daily_offers_from_source
from offerhouse.models.star import MART, METRIC, build_all_models
from offerhouse.quality.checks import run_checks
from offerhouse.quality.suite import WAREHOUSE_CHECKS
from tests.awkward import make_edge_case_tables
from tests.building import (
    parse_timestamp,
    offer,
    make_raw_offers_df,
    make_skills,
    table,
    make_postal_row,
)
from tests.comparing import assert_rows_equal, collect_rows

AS_OF = parse_timestamp("2024-01-03 08:00")

POSTAL_ROWS = [
    make_postal_row("75001", "75", "Paris", "Ile-de-France"),
    make_postal_row("75001", "75", "Paris", "Ile-de-France"),
    make_postal_row("1000", "01", "Saint-Denis", "Auvergne"),
    make_postal_row("1000", "01", "Bourg", "Auvergne"),
    make_postal_row("37160", "86", "Buxeuil", "Nouvelle-Aquitaine"),
    make_postal_row("37160", "37", "Descartes", "Centre"),
    make_postal_row("20000", "2A", "Ajaccio", "Corse"),
    make_postal_row("98000", "99", "Monaco", None),
]


def _make_sector(naf_code, sector_code):
    return {"codeNAF": naf_code, "secteurActivite": sector_code}


def _make_training(code, level):
    return {"codeFormation": code, "domaineLibelle": "Info", "niveauLibelle": level}


_OFFER_B = offer(
    "B", "2024-01-02 23:59:59", postal="01000", **_make_sector("56.10A", "56")
) | {
    "competences": make_skills(("S1", "SQL"), ("S2", None)),
    "formations": [_make_training("F1", "Bac+2"), _make_training(None, None)],
}
OFFERS = [
    offer(
        "A",
        "2024-01-01 09:00",
        competences=make_skills("S9"),
        **_make_sector("62.01Z", "62"),
    ),
    offer("A", "2024-01-01 09:00", "2024-01-02 09:00", **_make_sector("62.01Z", "62"))
    | {
        "competences": make_skills(("S1", "SQL"), (None, "x")),
        "formations": [_make_training("F1", "Bac+5")],
    },
    _OFFER_B,
    _OFFER_B,
    offer("C", "2024-01-03 00:00", postal="37160", **_make_sector("56.10A", "55"))
    | {"competences": make_skills(("S1", "Sql"), ("S2", None), ("S3", "b"))},
    offer("D", "2024-01-02 08:00", postal="98000")
    | {"competences": make_skills(("S2", "Vente"), ("S3", "a"))},
    offer("E", "2023-12-31 12:00", romeCode=None, **_make_sector("62.01Z", "62")),
    offer("F", "2024-01-01 00:00", postal=None),
    offer("G", "2024-01-01 00:00", postal="1000"),
]


@pytest.fixture(scope="module")
def models(spark):
    postal_df = staging.staged_postal_codes(table(spark, "postal_codes", POSTAL_ROWS))
    return build_all_models(make_raw_offers_df(spark, *OFFERS), postal_df, AS_OF)


def test_staging_keeps_first_location_per_postal_code(models):
    assert_rows_equal(
        models["staged_postal_codes"].select("postal_code", "city_name"),
        [
            ("01000", "Bourg"),
            ("20000", "Ajaccio"),
            ("37160", "Descartes"),
            ("75001", "Paris"),
        ],
    )


def test_dimensions_use_only_latest_offer_versions(models):
    assert_rows_equal(models["dim_skills"], [("S1", "SQL"), ("S2", None), ("S3", "a")])
    assert_rows_equal(models["dim_trainings"], [("F1", "Info", "Bac+2")])
    assert collect_rows(models["dim_locations"], "postal_code") == [
        ("01000",),
        ("37160",),
        ("75001",),
    ]


def test_activity_with_two_sectors_fans_out_offers_in_mart(models):
    assert_rows_equal(
        models[MART].select(
            "job_offer_id", "sector_code", "days_since_creation", "is_idf"
        ),
        [
            ("A", "62", 1, True),
            *(
                (offer_id, sector, 0, False)
                for offer_id in "BC"
                for sector in ("55", "56")
            ),
            ("D", None, 1, False),
            ("E", "62", 2, True),
            ("F", None, 2, False),
            ("G", None, 2, False),
        ],
    )


def test_metric_covers_every_day_and_region(models):
    assert models[METRIC].count() == 3 * 4
    assert_rows_equal(
        models[METRIC]
        .filter("nb_offers > 0")
        .select("day", "region_name", "nb_offers"),
        [(1, "Ile-de-France", 1), (2, "Auvergne", 2), (3, "Centre", 2)],
    )


def test_metric_from_source_matches_metric_from_mart(spark, models):
    history_df = make_raw_offers_df(spark, *OFFERS)
    postal_df = models["staged_postal_codes"]
    assert_rows_equal(
        compute_daily_offers_from_source(history_df, postal_df, AS_OF),
        collect_rows(models[METRIC]),
    )
    assert compute_daily_offers_from_source(
        history_df, postal_df, parse_timestamp("2023-12-31")
    ).isEmpty()
    assert (
        compute_daily_offers_from_source(
            history_df, postal_df, parse_timestamp("2035-01-01")
        ).count()
        == 2192 * 4
    )


def test_quality_checks_detect_injected_violations(models):
    report_df = run_checks(models, WAREHOUSE_CHECKS)
    outcomes = collect_rows(
        report_df, "model", "column_name", "check_name", "failures", "status"
    )
    assert len(outcomes) == 36
    assert [outcome[:4] for outcome in outcomes if outcome[4] != "pass"] == [
        ("fact_offers", "rome_code", "not_null", 1),
        ("offers_mart", "job_offer_id", "unique", 2),
        ("offers_mart", "postal_code", "relationships", 2),
        ("staged_offers", "rome_code", "not_null", 1),
    ]


def test_update_times_are_compared_as_timestamps_not_strings(spark):
    update_times = [
        "2024-01-02T09:00:00Z",
        "2024-01-02T09:00:00.500Z",
        "inconnue",
        None,
    ]
    history_df = make_raw_offers_df(
        spark, *(offer("A", dateActualisation=t, intitule=t) for t in update_times)
    )
    assert_rows_equal(
        staging.get_latest_offers(history_df, "job_title"), [("A", update_times[1])]
    )


@pytest.mark.parametrize("limit_bytes", [0, 1_000_000])
def test_incremental_upsert_matches_full_refresh(spark, limit_bytes):
    all_offers = make_edge_case_tables()["offer_history"]
    existing_df, batch_df = (
        make_raw_offers_df(spark, *offers)
        for offers in (all_offers[:450], all_offers[450:])
    )
    previous_latest_df = staging.get_latest_offers(existing_df, *staging.ALL_FIELDS)
    history_df = existing_df.union(batch_df)
    upserted_df = staging.upsert_latest_offers(
        previous_latest_df, history_df, batch_df, limit_bytes
    )
    assert_rows_equal(
        staging.staged_offers(upserted_df),
        collect_rows(staging.staged_offers(history_df)),
    )


def test_tie_break_tiers_cover_each_field_exactly_once():
    tie_break_fields = [name for tier in staging.TIE_BREAK_TIERS for name in tier]
    assert sorted([*tie_break_fields, "job_offer_id", "updated_at"]) == sorted(
        staging.RAW_FIELDS
    )


def test_tie_break_is_independent_of_selected_columns_and_row_order(spark):
    rng = Random(1)
    base_rows = make_edge_case_tables()["offer_history"][:40]
    tied_rows = [
        row | {null_field: None, "id": str(index), "dateActualisation": None}
        for index, row in enumerate(base_rows)
        for null_field in rng.sample(sorted(row), 4)
    ]
    staged_df = staging.staged_offers(make_raw_offers_df(spark, *tied_rows))
    duplicated_df = make_raw_offers_df(
        spark, *rng.sample(tied_rows * 2, 2 * len(tied_rows))
    ).repartition(5)
    for tier in staging.TIE_BREAK_TIERS:
        fields = [name for name in tier if name in staged_df.columns]
        projected_df = staging.get_latest_offers(duplicated_df, *fields)
        assert_rows_equal(projected_df, collect_rows(staged_df, *projected_df.columns))
