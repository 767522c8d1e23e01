"""Build checks from user-supplied settings, such as this JSON file::

    {
        "severity": "warn",
        "checks": [
            {"check": "unique", "model": "offers_mart", "column": "job_offer_id",
             "severity": "error"},
            {"check": "relationships", "model": "staged_offers", "column": "naf_code",
             "parent": "dim_sectors", "parent_field": "naf_id"}
        ]
    }

An ``accepted_values`` check also takes ``values``, and ``expression_is_true`` an ``expression``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from offerhouse.quality.checks import (
    WARN,
    AcceptedValues,
    Check,
    ExpressionIsTrue,
    NotNull,
    Relationship,
    Unique,
    with_severity,
)
from offerhouse.quality.suite import WAREHOUSE_CHECKS

_CHECK_TYPES = {
    cls.name: cls
    for cls in (NotNull, Unique, Relationship, AcceptedValues, ExpressionIsTrue)
}

# Block publication on duplicate or null offer IDs in the mart, or on unknown NAF activity codes.
STRICT_KEY_SETTINGS = {
    "checks": [
        *(
            {
                "check": check_name,
                "model": "offers_mart",
                "column": "job_offer_id",
                "severity": "error",
            }
            for check_name in ("unique", "not_null")
        ),
        {
            "check": "relationships",
            "model": "staged_offers",
            "column": "workplace_postal_code",
            "parent": "staged_postal_codes",
            "parent_field": "postal_code",
        },
        {
            "check": "relationships",
            "model": "staged_offers",
            "column": "naf_code",
            "parent": "dim_sectors",
            "parent_field": "naf_id",
            "severity": "error",
        },
    ]
}


class InvalidSettingsError(ValueError):
    """Raised when the settings cannot be parsed into valid checks."""


def build_checks_from_settings(
    settings: Mapping, base_checks: Iterable[Check] = WAREHOUSE_CHECKS
) -> list[Check]:
    """Merge ``base_checks`` with the checks in ``settings`` and resolve their severities.

    An entry overrides the base check with the same model, column and type. The top-level
    ``severity`` (default ``warn``) applies to all base checks and to entries that do not set one.
    """
    if unknown_keys := settings.keys() - {"severity", "checks"}:
        raise InvalidSettingsError(f"unknown settings: {sorted(unknown_keys)}")
    default_severity = settings.get("severity", WARN)
    user_checks = [
        _parse_check({"severity": default_severity, **entry})
        for entry in settings.get("checks", ())
    ]
    checks = [*with_severity(base_checks, default_severity), *user_checks]
    return list(
        {(check.model, check.column, check.name): check for check in checks}.values()
    )


def _parse_check(entry: dict) -> Check:
    options = {name: value for name, value in entry.items() if name != "check"}
    try:
        return _CHECK_TYPES[entry["check"]](**options)
    except (KeyError, TypeError, ValueError) as error:
        raise InvalidSettingsError(
            f"{entry} is no check of {list(_CHECK_TYPES)}: {error}"
        ) from error
