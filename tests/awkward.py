"""A small export in which nearly every value is an edge case.

All data is synthetic, including the mis-encoded labels and malformed pages.
"""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta
from random import Random

from tests.building import (
    parse_timestamp,
    make_response_body,
    format_timestamp,
    make_page,
    report,
    make_postal_row,
)

_DEPARTMENTS = ["01", "2A", "971"]
_DAYS = [
    "2023-12-31",
    "2024-01-01",
    "2024-02-05",
    "2024-12-30",
    "2025-02-09",
    "2025-02-10",
]
_COORDINATES = [
    (48.85, 2.35),
    (48.85, 2.35),
    (48.9, 2.41),
    (48.81, 2.3),
    (48.0, -0.0005),
    (-0.01, 179.99),
    (-0.01, -179.99),
    (89.99, 10.0),
    (89.99, -170.0),
    (0.0, 0.0),
    (-0.0, 100.0),
    (488.5, 2.35),
    (math.nan, 2.35),
    (48.85, math.inf),
    (48.85, None),
]
_SALARY_LABELS = [
    "Mensuel de 1900,00 Euros à 2100,50 Euros sur 12 mois",
    "Mensuel de 2500 Euros à 2000 Euros",
    "Annuel de 10000 Euros",
    "Annuel de 250000.01 Euros",
    "Horaire de 11.65 Euros à convenir",
    "Horaire de 1900 Euros",
    "mensuel de 1900 Euros",
    "Mensuel de  1900 Euros",
    "Mensuel de 1.900,00 Euros",
    "Selon profil\nAnnuel de 30000 Euros",
    "",
    None,
]
_COMPANIES = [
    "Orvex",
    " ORVEX ",
    "Orvex  SARL",
    "Éclair Net",
    "ÉCLAIR NET",
    "  ",
    "",
    None,
]
_LABELS = ["Électricité", "Ã‰lectricitÃ©", "électricité", "Électricité", "", None]
_VALUE_POOLS = {
    "intitule": ["Soudeur (H/F)", " SOUDEUR  (h/f)", "Pâtissier 🍰", " ", None],
    "romeCode": ["A1", "A1", "A1", "a1", "B2", "C3", "", None],
    "romeLibelle": _LABELS,
    "typeContrat": ["CDI", "CDD", "cdi", "CDI ", "", None],
    "experienceExige": ["D", "E", "X", None],
    "deplacementCode": ["1", "01", None],
    "qualificationCode": ["1", "2", "", None],
    "qualificationLibelle": ["Cadre", "cadre", None],
    "codeNAF": ["62.01Z", "56.10A", "", None],
    "secteurActivite": ["62", "56", "Ａ", "😀", None],
    "secteurActiviteLibelle": ["Conseil", None],
    "alternance": [True, False, None],
    "accessibleTH": [True, False, None],
    "offresManqueCandidats": [True, False, None],
    "nombrePostes": [1, 3, 0, -1, 10**12, None],
}


def _make_random_list(rng: Random, **pools: list) -> list | None:
    def make_element() -> dict | None:
        return {key: rng.choice(pool) for key, pool in pools.items()}

    length = rng.choice([None, 0, 1, 3, 8])
    if length is None:
        return None
    return [make_element() if rng.random() > 0.1 else None for _ in range(length)]


def _make_offer(rng: Random, seq_no: int, n_ids: int, days: list[str]) -> dict:
    """Build a random offer. Update timestamps are unique, so deduplication is deterministic."""
    created = parse_timestamp(rng.choice(days)) + timedelta(
        hours=rng.choice([0, 0, 7, 12, 23.9999])
    )
    updated = parse_timestamp("2024-06-01") + timedelta(
        days=rng.randrange(300), milliseconds=seq_no
    )
    latitude, longitude = rng.choice(_COORDINATES)
    postal_codes = [
        "75001",
        "75001",
        "01000",
        "1000",
        "37160",
        "75001 ",
        "99999",
        "",
        None,
    ]
    structs = {
        "lieuTravail": {
            "codePostal": rng.choice(postal_codes),
            "latitude": latitude,
            "longitude": longitude,
        },
        "entreprise": {"nom": rng.choice(_COMPANIES)},
        "salaire": {"libelle": rng.choice(_SALARY_LABELS)},
    }
    return {
        "id": rng.choice(
            [*[f"o{rng.randrange(n_ids)}"] * 12, "hot", "hot", "HOT", "", None]
        ),
        "dateCreation": rng.choice(
            [
                *[format_timestamp(created)] * 8,
                format_timestamp(created)[:19] + "Z",
                None,
            ]
        ),
        "dateActualisation": format_timestamp(updated),
        **{name: rng.choice(pool) for name, pool in _VALUE_POOLS.items()},
        **{
            name: value if rng.random() > 0.05 else None
            for name, value in structs.items()
        },
        "competences": _make_random_list(
            rng, code=[*"abcdefghijkA", "", None], libelle=_LABELS
        ),
        "formations": _make_random_list(
            rng,
            codeFormation=["f", "F", None],
            domaineLibelle=_LABELS,
            niveauLibelle=["Bac", None],
        ),
        "langues": _make_random_list(rng, libelle=["Anglais", None]),
        "permis": _make_random_list(rng, libelle=["B"]),
    }


def _make_raw_rows(
    rng: Random, seq_nos: range, n_ids: int, days: list[str]
) -> list[dict]:
    rows = [_make_offer(rng, seq_no, n_ids, days) for seq_no in seq_nos]
    for i, invalid_ts in enumerate([None, "", "inconnue", "2024-02-30T08:00:00.000Z"]):
        rows[i] |= {"id": f"undated{i}", "dateActualisation": invalid_ts}
        rows[i + 4] |= {
            "id": f"o{i}",
            "dateActualisation": invalid_ts,
            "dateCreation": invalid_ts,
        }
    rows += rng.choices(rows, k=len(rows) // 5)
    return [
        row | {"departement_recherche": rng.choice(["01", "2A", "976"])} for row in rows
    ]


def _make_pages(rng: Random) -> list[dict]:
    def make_body(page_no: int, **overrides: object) -> str:
        seq_nos = range(10_000 + 10 * page_no, 10_005 + 10 * page_no)
        offers = [
            _make_offer(rng, seq_no, 900, ["2025-02-11"]) | overrides
            for seq_no in seq_nos
        ]
        return (
            make_response_body(*offers).replace("NaN", "48").replace("Infinity", "2e0")
        )

    valid_bodies = [
        make_body(0),
        make_body(
            1,
            teletravail="partiel",
            primes=[{"montant": 1}, {"montant": 2.5}],
            vide={"a": []},
        ),
        make_body(2, qualificationCode=7, alternance=None, typeContrat=True),
        json.dumps(
            json.loads(make_body(3)) | {"filtres": [1]}, indent=1, ensure_ascii=False
        ),
        *(
            None,
            "",
            " \n",
            "{}",
            '{"resultats": null}',
            '{"resultats": []}',
            '{"Resultats": [{}]}',
        ),
    ]
    invalid_bodies = [
        make_body(4)[:-9],
        make_body(5) + "]",
        *("<html>Service en pause</html>", "[]", "null", "{}{}", "{}, {}"),
        *('{"resultats": {}}', '{"resultats": [1]}', '{"resultats": [{}, null]}'),
        make_body(6, nombrePostes="2"),
        make_body(7, nombrePostes=2.0),
        make_body(8, competences="aucune"),
        make_body(9, competences=[{"code": ["a"]}]),
        make_body(10, lieuTravail={"latitude": "48.85"}),
        make_body(11, alternance=1, dateCreation="hier"),
        make_body(12, dateCreation="hier"),
    ]
    page_specs = [(body, 1 + i % 2, "01") for i, body in enumerate(valid_bodies)]
    page_specs += [
        (body, 3, _DEPARTMENTS[i % 2]) for i, body in enumerate(invalid_bodies)
    ]
    page_specs += [
        (make_body(13), 3, "971"),
        (make_body(14), 1, "976"),
        ("<p>", 1, "976"),
        (make_body(15), 99, "01"),
    ]
    pages = [make_page(page_id, *spec) for page_id, spec in enumerate(page_specs)]
    return [*pages, pages[0] | {"page_id": 500}]


def _make_postal_lines() -> list[str]:
    header = 'libelle;"code_postal";nom_region;code_departement;population;remarque'
    return [
        header,
        "Paris;75001;Ile-de-France;75;16000;",
        '"Bourg ; centre";1000;"Rhône";01;+12;x',
        '"Dit ""le Haut""";"37160";Centre;"";12.5;',
        'L"Isle; 20000;Corse;2A; 7;',
        ";;;;;",
        "",
        header,
        "Court;75002",
        "Long;75003;Ile-de-France;75;1;;",
        '"Ouvert;75004;Ile-de-France;75;1;',
        '"Suite"x;75005;Ile-de-France;75;1;',
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    history = _make_raw_rows(rng, range(600), 400, _DAYS)
    for row in history:
        day = (row["dateCreation"] or "")[:10]
        row["date_creation"] = parse_timestamp(day).date() if day in _DAYS else None
    manifest = [
        report(run, code, minute=run) for run in range(1, 8) for code in _DEPARTMENTS
    ]
    return {
        "offer_history": history,
        "online_offers": _make_raw_rows(
            rng, range(600, 800), 600, [*_DAYS, "2025-03-03"]
        ),
        "search_pages": _make_pages(rng),
        "late_pages": [
            make_page(page_id, body, run, landed_at=datetime(2025, 3, day, tzinfo=UTC))
            for page_id, body, run, day in (
                (40, make_response_body({"id": "late", "prime": 1}), 1, 1),
                (
                    41,
                    make_response_body(*[{"id": "later", "prime": "une"}] * 3000),
                    1,
                    3,
                ),
                (42, '{"resultats": [', 2, 3),
                (43, make_response_body({}), 4, 3),
            )
        ],
        "fetch_runs": [
            {"run_id": run, "started_at": datetime(2025, 2, 20 + run, tzinfo=UTC)}
            for run in range(1, 9)
        ],
        "fetch_manifest": [
            *manifest[:-1],
            report(1, "01"),
            report(1, "976", ok=False),
            report(5, "2A", ok=False),
            report(6, "01", ok=None),
        ],
        "search_departments": [
            {"departement_recherche": code} for code in _DEPARTMENTS
        ],
        "postal_codes": [
            make_postal_row("75001", "75", "Paris", "Ile-de-France"),
            make_postal_row("75001 CEDEX", "75", None, "Ile-de-France"),
            make_postal_row("1000", "01", "Bourg", "Auvergne"),
            make_postal_row("01000", None, "Amont", "Auvergne"),
            make_postal_row("37160", "86", "Buxeuil", "Évrie"),
            make_postal_row("37160", "37", "Descartes", "Zélande"),
            make_postal_row("", "00", "Vide", "Sans code"),
            make_postal_row(None, None, "Nulle part", "Sans offre"),
            make_postal_row("99999", "99", "Ailleurs", None),
        ],
        "postal_file": [
            {"line_no": 10 + 3 * i, "line_text": text}
            for i, text in reversed(list(enumerate(_make_postal_lines())))
        ],
    }
