"""Check queries against hand-computed results for an export of five synthetic offers."""

import pytest
from offerhouse.inputs import read_source_and_postal
from offerhouse.reports.market import top_sectors
from offerhouse.reports.tension import tight_occupations, tight_sectors_by_region
from tests.building import (
    POSTAL_HEADER,
    parse_timestamp,
    make_response_body,
    offer,
    make_page,
    report,
    make_skills,
    make_postal_row,
    write_export,
)
from tests.comparing import assert_rows_equal, collect_rows

IDF, AIN = "Ile-de-France", "Ain"


def _make_coded_offer(offer_id, sector, occupation, company, **fields):
    sector_fields = zip(
        ("codeNAF", "secteurActivite", "secteurActiviteLibelle"), sector
    )
    occupation_fields = zip(("romeCode", "romeLibelle"), occupation)
    return offer(
        offer_id,
        **dict(sector_fields),
        **dict(occupation_fields),
        entreprise={"nom": company},
        **fields,
    )


# NAF code N2 maps to two sectors, so offers c and d are duplicated in the mart.
HISTORICAL_OFFERS = [
    offer("a", updated="2024-01-01", postal="01000", typeContrat="superseded"),
    *[
        _make_coded_offer(
            "a",
            ("N1", "1", "Un"),
            ("A1", "Cook"),
            "Acme",
            competences=make_skills("s1", "s1", "s2"),
        )
        | {"nombrePostes": 2, "offresManqueCandidats": True, "alternance": True}
    ]
    * 2,
    _make_coded_offer(
        "b", ("N1", "1", "Un"), ("A1", "cook"), " ACME", competences=make_skills("s1")
    )
    | {"typeContrat": "CDD", "offresManqueCandidats": False},
    _make_coded_offer("c", ("N2", "2", "Deux"), ("A1", "Cook"), "Bis", competences=[])
    | {"typeContrat": "XXX", "nombrePostes": 0},
    _make_coded_offer(
        "d", ("N2", "3", "Trois"), ("B2", None), None, nombrePostes=1, accessibleTH=True
    )
    | {
        "offresManqueCandidats": True,
        "lieuTravail": {"codePostal": "01000", "latitude": 91.0},
    }
    | {
        "formations": [{"codeFormation": "f", "niveauLibelle": "Bac"}],
        "permis": [None],
    },
    offer("e", "2023-12-31", "2023-12-30", "99999", romeCode=None, typeContrat=None)
    | {"experienceExige": "Z"},
    offer(None, romeCode="A1"),
]
ONLINE_OFFERS = [
    offer("a"),
    offer("b", updated="2024-02-01"),
    offer("at the overlap", "2024-01-02 03:00"),
    offer("before it", "2024-01-02 02:59"),
]
DEEPLY_NESTED_RECORD = {"a": [[{"b": {"c": [{"d": "1", "e": None}]}}]]}
PAGES = [
    make_page(
        1,
        make_response_body(
            {"id": 7, "prime": 1.0, "télé": [True, False]}, {"id": "y", "vide": [{}]}
        ),
    ),
    make_page(
        2,
        make_response_body({"id": '{"x\\', "prime": 10**20} | DEEPLY_NESTED_RECORD),
        run=2,
        department="976",
    ),
    make_page(3, make_response_body({"id": "cut off"})[:-1]),
]


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    lines = [
        POSTAL_HEADER,
        f"75001;75;Paris 1er;Paris;{IDF};1",
        "99999;99;Ailleurs;;Outre-mer;1",
    ]
    return write_export(
        tmp_path_factory.mktemp("worked"),
        offer_history=HISTORICAL_OFFERS,
        online_offers=ONLINE_OFFERS,
        search_pages=PAGES,
        search_departments=[{"departement_recherche": code} for code in ("01", "2A")],
        fetch_runs=[{"run_id": run_id} for run_id in (1, 2)],
        fetch_manifest=[
            *[report(1, "01")] * 2,
            report(1, "2A"),
            report(1, "2A", ok=False, minute=5) | {"error_text": "timeout"},
            report(2, "2A", ok=None, minute=9),
            report(3, "01", ok=False),
        ],
        postal_codes=[
            make_postal_row("75001", "75", "Paris", IDF),
            make_postal_row("1000", "01", "Bourg", AIN),
            *(
                make_postal_row("01000", "38", name, "Isère")
                for name in ("Amont", "Aval", "Aval")
            ),
        ],
        postal_file=[
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines)
        ],
    )


def test_top_sectors_breaks_ties_by_code(spark, export):
    result_df = top_sectors(read_source_and_postal(spark, export)[0], k=2)
    assert collect_rows(result_df, "sector_rank", "sector_label", "nb_offers") == [
        (1, "Un", 2),
        (2, "Deux", 2),
    ]


@pytest.mark.parametrize(
    ("min_offers", "expected"),
    [
        (1, [(1, "B2", None, 1.0), (2, "A1", "Cook", 1 / 3)]),
        (3, [(1, "A1", "Cook", 1 / 3)]),
        (4, []),
    ],
)
def test_occupations_below_min_offers_are_not_ranked(
    spark, export, min_offers, expected
):
    result_df = tight_occupations(
        read_source_and_postal(spark, export)[0], min_offers=min_offers
    )
    assert_rows_equal(
        result_df.select("occupation_rank", "rome_code", "rome_label", "hard_share"),
        expected,
    )


def test_sectors_below_min_offers_are_not_ranked_but_count_in_region_totals(
    spark, export
):
    result_df = tight_sectors_by_region(
        *read_source_and_postal(spark, export), min_offers=2
    )
    assert_rows_equal(result_df, [(IDF, 1, "1", 2, 0.5, 1 / 3)])
