WITH offers AS (
    SELECT *, count(rome_label) OVER (PARTITION BY rome_code, rome_label) AS label_uses
    FROM {{current_offers}}
    WHERE rome_code IS NOT NULL
), occupations AS (
    SELECT rome_code, first(rome_label ORDER BY label_uses DESC, rome_label) AS rome_label,
        count(*) AS n_offers, count(*) FILTER (is_hard_to_fill) AS n_hard,
        n_hard / n_offers AS hard_share
    FROM offers
    GROUP BY rome_code
    HAVING n_offers >= 10
)
SELECT row_number() OVER (ORDER BY hard_share DESC, n_offers DESC, rome_code) AS occupation_rank, *
FROM occupations
QUALIFY occupation_rank <= 20
