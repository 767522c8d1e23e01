"""Model and column descriptions. A column name has the same meaning across all models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

MODEL_DESCRIPTIONS = {
    "staged_offers": "The latest version of each offer, flattened and with parsed times.",
    "staged_postal_codes": "One town, department and region for each postal code.",
    "dim_dates": "One row for each calendar day from 2024 to 2029.",
    "dim_trainings": "A domain and a level for each training code that offers ask for.",
    "dim_locations": "The postal codes that offers use and the lookup knows.",
    "dim_qualifications": "The pairs of qualification code and label in use.",
    "dim_sectors": "The combinations of activity code, sector code and sector label in use.",
    "dim_skills": "Each skill code with its commonest label.",
    "fact_offers": "One row for each offer, with its dimension keys, terms, flags and times.",
    "offers_mart": "Offers with their labels and place. A key with two labels repeats its offers.",
    "daily_offers_by_region": "Mart rows by creation day and region, zeros included.",
}

COLUMN_DESCRIPTIONS = {
    "job_offer_id": "The source's identifier of the offer, the same in all its versions.",
    "job_title": "The title as the advertiser wrote it.",
    "rome_code": "The occupation, as a code of the national ROME list.",
    "rome_label": "The name of the occupation.",
    "job_appellation": "The standard job name within the occupation.",
    "contract_type_code": "The kind of contract, such as CDI (permanent) or CDD (fixed term).",
    "contract_type_label": "The kind of contract in words.",
    "contract_nature": "The legal nature of the contract.",
    "experience_required": "D if beginners are accepted, S if experience is wished, E if required.",
    "experience_label": "The experience asked for, in words.",
    "experience_comment": "The advertiser's remark on experience.",
    "qualification_id": "The code of the qualification level.",
    "qualification_label": "The name of the qualification level.",
    "workplace_postal_code": "The workplace's postal code as sent: not padded, and maybe unknown.",
    "workplace_geolocation": "Latitude and longitude as text; null unless both are known.",
    "company_name": "The employer's name as typed.",
    "is_adapted_company": "Whether the employer is an enterprise adapted for disabled workers.",
    "salary_label": "Pay as free text.",
    "salary_complement": "Benefits on top of the pay, as free text.",
    **dict.fromkeys(("naf_code", "naf_id"), "The employer's activity, as a NAF code."),
    **dict.fromkeys(
        ("activity_sector_code", "sector_code"), "The code of the sector of activity."
    ),
    **dict.fromkeys(
        ("activity_sector_label", "sector_label"), "The name of the sector."
    ),
    "work_duration_label": "Working hours as free text.",
    "work_duration_converted": "Full time or part time.",
    "travel_requirement_code": "How often the job involves travel, from 1 to 4.",
    "travel_requirement_label": "How often the job involves travel, in words.",
    "is_apprenticeship": "Whether work alternates with study.",
    "is_disabled_accessible": "Whether the job is open to disabled workers.",
    "number_of_positions": "How many people the offer seeks.",
    "is_hard_to_fill": "Whether the source flags the offer as lacking candidates.",
    "competences": "The skills asked for, each with its code and label.",
    "formations": "The trainings asked for, each with its code, domain and level.",
    "langues": "The languages asked for.",
    "permis": "The driving licences asked for.",
    "qualitesProfessionnelles": "The personal qualities asked for.",
    "created_at": "When the offer was created; null if the source's time is unreadable.",
    "updated_at": "When the offer last changed; null if the source's time is unreadable.",
    "postal_code": "A postal code: padded to five characters in lookups, as sent in offers.",
    "department_code": "The department's code as text, such as 01 or 2A.",
    "city_name": "The first by name of the towns that share the postal code.",
    "department_name": "The name of the department.",
    "region_name": "The name of the region.",
    "formation_id": "The code of the training.",
    "domain_label": "The field of study.",
    "level_label": "The level of the diploma.",
    "skill_id": "The code of the skill.",
    "skill_label": "The label that offers most often give the skill.",
    "days_since_creation": "Whole periods of 24 hours from the offer's creation to the build.",
    "is_idf": "Whether the workplace is known to lie in the capital's region.",
    "nb_offers": "The number of mart rows created on that day in that region.",
    "timestamp_date": "The start of the day in UTC.",
    "day": "The day of the month.",
    "month": "The month, from 1 to 12.",
    "year": "The calendar year, which around New Year may not be that of the ISO week.",
    "quarter": "The quarter, from 1 to 4.",
    "iso_week": "The ISO week number.",
    "day_of_week": "The weekday, with Sunday as 1.",
    "day_of_year": "The day of the year, from 1.",
    "date": "The day as text, such as 2024-01-31.",
    "year_month": "The month as text, such as 2024-01.",
    "_dbt_updated_at": "The time of the build.",
}


def with_column_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Add column comments, which are shown by ``DESCRIBE`` and preserved in Parquet files."""
    columns = [
        (
            col(name).alias(name, metadata={"comment": comments[name]})
            if name in comments
            else name
        )
        for name in df.columns
    ]
    return df.select(columns)
