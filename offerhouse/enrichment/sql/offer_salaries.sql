WITH parts AS (
    SELECT job_offer_id,
        unnest(regexp_extract(salary_label,
            '^(Annuel|Mensuel|Horaire) de (\d+(?:[.,]\d+)?) Euros(?: à (\d+(?:[.,]\d+)?) Euros)?',
            ['period', 'a', 'b']))
    FROM {{current_offers}}
    WHERE salary_label IS NOT NULL
), yearly AS (
    SELECT *, MAP {'Annuel': 1, 'Mensuel': 12, 'Horaire': 1820}[period] AS factor,
        [try_cast(replace(x, ',', '.') AS DOUBLE) FOR x IN [a, b]] AS amounts
    FROM parts
)
SELECT job_offer_id, nullif(period, '') AS pay_period,
    list_min(amounts) * factor AS annual_min, list_max(amounts) * factor AS annual_max,
    (annual_min + annual_max) / 2 AS annual_mid,
    (annual_mid BETWEEN 10000 AND 250000) IS TRUE AS plausible
FROM yearly
