"""Parse free-text salaries into comparable annual amounts in euros."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from offerhouse.functions import pushdown_barrier
from offerhouse.models.staging import OFFER_ID, get_current_offers

# Pay periods per full-time year, assuming a 35-hour week.
PERIODS_PER_YEAR = {"Annuel": 1, "Mensuel": 12, "Horaire": 1820}

# Annual pay outside these bounds is nearly always an amount entered under the wrong period.
LOWEST_PAY, HIGHEST_PAY = 10_000.0, 250_000.0

_AMOUNT_PATTERN = "([0-9]+(?:[.][0-9]+)?)"
_SALARY_LABEL_PATTERN = f"^({'|'.join(PERIODS_PER_YEAR)}) de {_AMOUNT_PATTERN} Euros(?: à {_AMOUNT_PATTERN} Euros)?"


def with_annual_pay(offers: DataFrame) -> DataFrame:
    """Parse a ``salary_label`` that begins like ``Mensuel de 1900,00 Euros à 2100,00 Euros``.

    Adds ``pay_period``, ``annual_min``, ``annual_max`` and ``annual_mid``, which are null for any
    other format, and a ``plausible`` flag indicating whether the midpoint is within bounds.
    """

    def extract_group(group: int) -> str:
        return f"regexp_extract(replace(salary_label, ',', '.'), '{_SALARY_LABEL_PATTERN}', {group})"

    pay_struct = (
        f"struct(nullif({extract_group(1)}, '') AS period,"
        f" try_cast({extract_group(2)} AS double) AS a, try_cast({extract_group(3)} AS double) AS b)"
    )
    when_clauses = " ".join(
        f"WHEN '{period}' THEN {n}" for period, n in PERIODS_PER_YEAR.items()
    )
    annual_factor = f"CASE pay.period {when_clauses} END"
    is_plausible = col("annual_mid").between(LOWEST_PAY, HIGHEST_PAY).eqNullSafe(True)
    return (
        offers.withColumn("pay", pushdown_barrier(expr(pay_struct)))
        .selectExpr(
            *offers.columns,
            "pay.period AS pay_period",
            f"least(pay.a, pay.b) * {annual_factor} AS annual_min",
            f"greatest(pay.a, pay.b) * {annual_factor} AS annual_max",
        )
        .withColumn("annual_mid", expr("(annual_min + annual_max) / 2"))
        .withColumn("plausible", is_plausible)
    )


def with_stated_pay(offers: DataFrame) -> DataFrame:
    """Add only ``stated_annual``: the annual midpoint if it is plausible, otherwise null."""
    stated_annual = "if(plausible, annual_mid, NULL) AS stated_annual"
    return with_annual_pay(offers).selectExpr(*offers.columns, stated_annual)


def offer_salaries(source: DataFrame) -> DataFrame:
    """Return the annual pay of each current offer with a non-null salary label."""
    offers = get_current_offers(source, "salary_label").filter(
        "salary_label IS NOT NULL"
    )
    return with_annual_pay(offers).select(
        OFFER_ID, "pay_period", "annual_min", "annual_max", "annual_mid", "plausible"
    )
