import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from offerhouse.functions.geo import distance_km, geolocation, is_valid_point
from offerhouse.functions.text import (
    normalize_name,
    pad_code,
    repair_encoding,
    strip_accents,
)
from offerhouse.functions.times import age, day_series, parse_iso_timestamp
from tests.building import parse_timestamp
from tests.comparing import collect_records


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over columns a and b for each input case."""

    def evaluate_cases(expression, schema, cases):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        rows = collect_records(
            spark.createDataFrame(inputs, schema).select(expression.alias("value"))
        )
        return {case: row["value"] for case, row in zip(cases, rows)}

    return evaluate_cases


def test_parses_only_iso_timestamps(evaluate):
    cases = {
        "2024-01-31T09:00:00.500Z": parse_timestamp("2024-01-31 09:00:00.5"),
        "2024-01-31T09:00:00Z": parse_timestamp("2024-01-31 09:00"),
        "2024-01-31T00:30:00+02:00": parse_timestamp("2024-01-30 22:30"),
        "2025-02-11T09:00Z": parse_timestamp("2025-02-11 09:00"),
        "2025-02-11T09:00+01:00": parse_timestamp("2025-02-11 08:00"),
        "2025-02-11T09:00:00,5Z": parse_timestamp("2025-02-11 09:00:00.5"),
        "20250211T090000Z": parse_timestamp("2025-02-11 09:00"),
        "20250211T09-0130": parse_timestamp("2025-02-11 10:30"),
        "2025-02-11": parse_timestamp("2025-02-11 00:00"),
        "2025-02-11 09:00:00.123456789": parse_timestamp("2025-02-11 09:00:00.123456"),
        **dict.fromkeys(
            ["2025-02-11T09:00.5Z", "2025-02-11#00", "2025-02-11\n", "2025-02-11Z"]
        ),
        **dict.fromkeys(["2025-02-11T25:00Z", "2025-02-11T9:00Z", "2025-02"]),
        **dict.fromkeys(["2024-02-30T09:00:00Z", "2024", "09:00:00", "now", "", None]),
    }
    assert evaluate(parse_iso_timestamp("a"), "a string", cases) == cases


def test_age_truncates_toward_zero(evaluate):
    cases = {
        "2024-01-01T23:00:00Z": 0,
        "2024-01-01T01:00:00Z": 1,
        "2024-01-03T12:00:00Z": -1,
    }
    age_days = age("DAY", parse_iso_timestamp("a"), datetime(2024, 1, 2, 1, tzinfo=UTC))
    assert evaluate(age_days, "a string", cases) == cases


def test_day_series_is_empty_when_start_is_after_end(spark):
    series = day_series(date(2024, 1, 2), date(2024, 1, 1))
    assert spark.range(1).select(series).first()[0] == []


def test_geolocation_is_plain_decimal_text(evaluate):
    cases = {
        (48.0, -0.0005): "48,-0.0005",
        (100.0, 1.2345678): "100,1.234568",
        (-0.0, -1e-9): "0,0",
        (1e21, 10.5): "1000000000000000000000,10.5",
        **dict.fromkeys([(1.0, None), (math.nan, 1.0), (1.0, -math.inf)]),
    }
    assert evaluate(geolocation("a", "b"), "a double, b double", cases) == cases


def test_geolocation_rounds_half_up_at_any_magnitude(evaluate):
    cases = {
        (5e-7, -4.9e-7): "0.000001,0",
        (48.1234565, -99.9999995): "48.123457,-100",
        (999999.9999996, -1e20): "1000000,-100000000000000000000",
    }
    assert evaluate(geolocation("a", "b"), "a double, b double", cases) == cases


def test_point_validation_accepts_bounds_and_rejects_origin_and_nan(evaluate):
    cases = {
        (90.0, -180.0): True,
        (0.0, 1.0): True,
        (0.0, -0.0): False,
        (math.nan, 1.0): False,
    }
    assert evaluate(is_valid_point("a", "b"), "a double, b double", cases) == cases


def test_computes_great_circle_distance(evaluate):
    cases = {
        (0.0, 179.0): 0.0,
        (0.0, -179.0): 222.39,
        (90.0, 5.0): 10007.54,
        (0.0, -1.0): 20015.09,
    }
    distance = distance_km(lit(0.0), lit(179.0), "a", "b")
    assert evaluate(distance, "a double, b double", cases) == pytest.approx(
        cases, abs=0.01
    )
    assert evaluate(distance, "a double, b double", [(None, 1.0)]) == {
        (None, 1.0): None
    }


def test_codes_and_names_are_normalized(evaluate):
    padding_cases = {"1000": "01000", "75001 CEDEX": "75001", None: None}
    assert evaluate(pad_code("a"), "a string", padding_cases) == padding_cases
    name_cases = {"  CHEF   D'ÉQUIPE ": "chef d'équipe", "a\tb": "a\tb", "  ": None}
    assert evaluate(normalize_name("a"), "a string", name_cases) == name_cases
    accent_cases = {
        "Pâtissière": "Patissiere",
        "E\N{COMBINING ACUTE ACCENT}cole": "Ecole",
    }
    assert evaluate(strip_accents("a"), "a string", accent_cases) == accent_cases


def test_encoding_repair_matches_python_codecs(evaluate):
    def repair_with_codecs(text):
        try:
            decoded = text.encode("cp1252").decode()
        except UnicodeError:
            return None
        return decoded if decoded != text else None

    # The mojibake in these synthetic strings is intentional.
    valid_texts = [*map(chr, range(0x7E, 0x180)), "€", "l’œuvre", "🍰", "plain", ""]
    codecs = ("cp1252", "latin-1")
    mojibake_texts = [
        text.encode().decode(codec, "replace")
        for text in valid_texts
        for codec in codecs
    ]
    texts = [*valid_texts, *mojibake_texts, "ÃƒÂ©", "Ã© et é", "À€", "í\xa0€", "Ã©\n"]
    assert evaluate(repair_encoding("a"), "a string", texts) == {
        t: repair_with_codecs(t) for t in texts
    }
