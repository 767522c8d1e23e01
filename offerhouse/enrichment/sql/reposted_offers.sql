WITH described AS (
    SELECT job_offer_id, created_at, workplace_postal_code AS place,
        lower(trim(regexp_replace(company_name, ' +', ' ', 'g'), ' ')) AS employer,
        lower(trim(regexp_replace(job_title, ' +', ' ', 'g'), ' ')) AS title
    FROM {{current_offers}}
    WHERE place <> '' AND employer <> '' AND title <> '' AND created_at IS NOT NULL
), marked AS (
    SELECT *, created_at > lag(created_at) OVER vacancy + INTERVAL 720 HOURS AS after_a_gap
    FROM described
    WINDOW vacancy AS (PARTITION BY place, employer, title ORDER BY created_at, job_offer_id)
), chained AS (
    SELECT *, count(*) FILTER (after_a_gap) OVER vacancy AS chain_no
    FROM marked
    WINDOW vacancy AS (PARTITION BY place, employer, title ORDER BY created_at, job_offer_id)
)
SELECT job_offer_id,
    first(job_offer_id) OVER (chain ORDER BY created_at, job_offer_id) AS first_offer_id,
    row_number() OVER (chain ORDER BY created_at, job_offer_id) - 1 AS repost_no,
    count(*) OVER chain AS chain_size, created_at
FROM chained
WINDOW chain AS (PARTITION BY place, employer, title, chain_no)
QUALIFY chain_size >= 2
