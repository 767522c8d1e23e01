from collections import defaultdict

import pytest

from offerhouse.definitions import load_definition
from offerhouse.enrichment.employers import resolve_employers
from offerhouse.enrichment.pay import offer_salaries
from offerhouse.enrichment.reposts import reposted_offers
from offerhouse.inputs import read_history
from offerhouse.quality.labels import label_encoding_repair
from tests.building import offer, make_raw_offers_df, make_skills
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows


def test_salaries_are_converted_to_annual_amounts(spark):
    cases = {
        "Mensuel de 2100,50 Euros à 1900 Euros": (
            "Mensuel",
            22800.0,
            25206.0,
            24003.0,
            True,
        ),
        "Horaire de 12.00 Euros à convenir": (
            "Horaire",
            21840.0,
            21840.0,
            21840.0,
            True,
        ),
        "Annuel de 1900 Euros": ("Annuel", 1900.0, 1900.0, 1900.0, False),
        "Selon profil": (None, None, None, None, False),
    }
    offers = [offer(label, salaire={"libelle": label}) for label in cases]
    result_df = offer_salaries(
        make_raw_offers_df(spark, *offers, offer("says nothing"))
    )
    assert_rows_equal(
        result_df, [(label, *amounts) for label, amounts in cases.items()]
    )


def test_repost_chain_breaks_only_when_gap_exceeds_thirty_days(spark):
    def make_posting(offer_id, created, title="Soudeur"):
        return offer(offer_id, created, intitule=title, entreprise={"nom": "Orvex"})

    history_df = make_raw_offers_df(
        spark,
        make_posting("b", "2024-01-01"),
        make_posting("a", "2024-01-01", " SOUDEUR "),
        make_posting("c", "2024-01-31"),
        make_posting("alone", "2024-03-01 00:00:00.001"),
        make_posting("e", "2024-06-01"),
        make_posting("d", "2024-06-02"),
        make_posting("other vacancy", "2024-01-02", "Soudeuse"),
    )
    assert_rows_equal(
        reposted_offers(history_df).drop("created_at"),
        [
            ("a", "a", 0, 3),
            ("b", "a", 1, 3),
            ("c", "a", 2, 3),
            ("e", "e", 0, 2),
            ("d", "e", 1, 2),
        ],
    )


def test_long_repost_chains_are_numbered_correctly_across_partitions(
    spark, sample_export
):
    chains_df = reposted_offers(read_history(spark, sample_export), heavy_rows=2)
    assert_matches_sql(chains_df, sample_export, load_definition("reposted_offers"))


def test_mojibake_labels_are_repaired_and_counted(spark):
    # The mojibake in these synthetic labels is intentional.
    history_df = make_raw_offers_df(
        spark,
        offer(
            "a",
            romeLibelle="MaÃ§on",
            competences=make_skills((None, "Ã©"), ("s", "Ã©"), "é", "e"),
        ),
        offer("b", qualificationLibelle="ÃƒÂ©", romeLibelle="Maçon"),
        offer(None, romeLibelle="MaÃ§on"),
    )
    assert_rows_equal(
        label_encoding_repair(history_df),
        [
            ("occupation", "MaÃ§on", "Maçon", 1),
            ("qualification", "ÃƒÂ©", "Ã©", 1),
            ("skill", "Ã©", "é", 2),
        ],
    )


# Fictional companies: one list per employer, of (name variant, activity code, postal code).
EMPLOYERS = [
    [
        ("Orvexia Intérim", "78.20Z", "75001"),
        ("Orvexia Intérim", "78.20Z", "69001"),
        ("  ORVEXIA   INTERIM", None, None),
        ("S.A.R.L. Orvexia-Intérim", "70.10Z", "13001"),
        ("Orvexia IntÃ©rim", "78.20Z", "75001"),
        ("Orvexia Intérim - Agence de Lyon", "78.20Z", "69001"),
        ("Orvexia Intérim (Nord)", "78.20Z", "59000"),
        ("Groupe Orvexia Intérim France", "78.20Z", "92000"),
        ("Orvexia Intérim SAS", "78.20Z", "75001"),
        ("Orvxeia Intérim", "78.20Z", "75001"),
    ],
    [("Orvexio Intérim", "78.20Z", "33000")],
    [("Orvexia Intérin", "56.10A", "75001")],
    [("Dulac & Fils", "43.21A", "01000"), ("Dulac et fils", "43.21A", "01000")],
    [("Dumac Conseil", "70.22Z", "01000")],
    [("Dumec Conseil", "70.22Z", "01000")],
    [("Dumac Services", "81.21Z", "01000")],
    [("Ambulances 2000", "86.90A", "01000")],
    [("Ambulances 3000", "86.90A", "01000")],
    [("SAS", None, None)],
]


@pytest.fixture(scope="module")
def employers(spark):
    records = [
        *(record for variants in EMPLOYERS for record in variants),
        (" - ", "1", "1"),
        (None, "1", "1"),
    ]
    offers = (
        offer(
            str(index), postal=postal_code, entreprise={"nom": name}, codeNAF=naf_code
        )
        for index, (name, naf_code, postal_code) in enumerate(records)
    )
    return resolve_employers(make_raw_offers_df(spark, *offers))


def test_merges_name_variants_but_not_distinct_employers_with_similar_names(employers):
    names_by_employer = defaultdict(set)
    for employer_id, name in collect_rows(employers, "employer_id", "company_name"):
        names_by_employer[employer_id].add(name)
    expected = ({name for name, _, _ in variants} for variants in EMPLOYERS)
    assert sorted(map(sorted, names_by_employer.values())) == sorted(
        map(sorted, expected)
    )


def test_employer_uses_most_frequent_name_and_activity(employers):
    variant_df = employers.filter("company_name LIKE 'S.A.R.L.%'").drop(
        "company_name", "employer_id"
    )
    assert_rows_equal(variant_df, [("Orvexia Intérim", "78.20Z", 1, 9, 10)])
