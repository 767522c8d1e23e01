WITH shares AS (
    SELECT region_name, rome_code,
        lower(trim(regexp_replace(company_name, ' +', ' ', 'g'), ' ')) AS employer,
        count(*) AS n, n / sum(n) OVER (PARTITION BY region_name, rome_code) AS share
    FROM {{placed_offers}}
    WHERE region_name IS NOT NULL AND rome_code IS NOT NULL AND employer <> ''
    GROUP BY region_name, rome_code, employer
)
SELECT region_name, rome_code, sum(n)::BIGINT AS n_offers, count(*) AS n_employers,
    sum(share * share) AS hhi, first(employer ORDER BY n DESC, employer) AS top_employer,
    max(share) AS top_share
FROM shares
GROUP BY ALL
