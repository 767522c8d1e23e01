"""End-to-end tests for the daily refresh, publishing and the CLI."""

import json

import pyarrow.parquet as pq
import pytest
from offerhouse.cli import main
from offerhouse.models.metric import compute_daily_offers_from_source
from offerhouse.models.staging import staged_postal_codes
from offerhouse.models.star import MART
from offerhouse.quality.checks import ERROR, NotNull
from tests.building import (
    parse_timestamp,
    make_response_body,
    offer,
    table,
    make_postal_row,
)

AS_OF = parse_timestamp("2024-01-03 08:00")
ROME_CODE_NOT_NULL = NotNull(MART, "rome_code")
ROME_CODE_NOT_NULL_ERROR = NotNull(MART, "rome_code", severity=ERROR)


@pytest.fixture
def lookup(spark):
    postal_rows = [
        make_postal_row("75001", "75", "Paris", "Ile-de-France"),
        make_postal_row("1000", "01", "Bourg", "Ain"),
    ]
    return table(spark, "postal_codes", postal_rows)


def read_prod_model(root, model):
    """Read a model from the latest prod release without using Spark or offerhouse."""
    manifest = json.loads(max(root.glob("prod/published/*.json")).read_text())
    return pq.read_table(root / "prod" / manifest["models"][model], partitioning=None)


def test_cli_passes_parameters_to_queries(spark, awkward_export, capsys):
    base_args = ["query", "offer_calendar", "--data", awkward_export, "--set"]
    assert main([*base_args, "as_of=2024-01-02"]) == 0
    output = capsys.readouterr().out
    assert "2024-01-02" in output and "2024-01-03" not in output
    with pytest.raises(SystemExit):
        main([*base_args, "unknown=1"])
