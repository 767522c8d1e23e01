"""Build all eleven models, keyed by name, from a consistent version of each offer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from offerhouse.models import dimensions, mart, metric, staging
from offerhouse.operators.reuse import materialize

Models = dict[str, DataFrame]

LATEST_OFFERS = "latest_offers"
STAGED_OFFERS = "staged_offers"
STAGED_POSTAL_CODES = "staged_postal_codes"
MART = "offers_mart"
METRIC = "daily_offers_by_region"


def build_view_models(
    staged_offers: DataFrame, postal_codes: DataFrame, as_of: datetime
) -> Models:
    """Build the nine models that are cheap enough to recompute on every read."""
    return {
        STAGED_OFFERS: staged_offers,
        STAGED_POSTAL_CODES: postal_codes,
        "dim_dates": dimensions.dim_dates(staged_offers.sparkSession, as_of),
        "dim_trainings": dimensions.dim_trainings(staged_offers),
        "dim_locations": dimensions.dim_locations(staged_offers, postal_codes),
        "dim_qualifications": dimensions.dim_qualifications(staged_offers),
        "dim_sectors": dimensions.dim_sectors(staged_offers),
        "dim_skills": dimensions.dim_skills(staged_offers),
        "fact_offers": mart.fact_offers(staged_offers),
    }


def build_all_models(
    source: DataFrame,
    postal_codes: DataFrame,
    as_of: datetime,
    fields: Sequence[str] = (),
) -> Models:
    """Build all models without a warehouse. Staging and mart are materialized; the rest are lazy.

    If ``fields`` is given, only those are staged, so the models have the same rows but fewer columns.
    """
    latest = (
        staging.get_latest_offers(source, *fields)
        if fields
        else staging.staged_offers(source)
    )
    staged_offers = materialize(latest)
    postal_codes = materialize(postal_codes)
    offers_mart = materialize(mart.offers_mart(staged_offers, postal_codes, as_of))
    return build_view_models(staged_offers, postal_codes, as_of) | {
        MART: offers_mart,
        METRIC: metric.daily_offers_by_region(offers_mart, postal_codes, as_of),
    }
