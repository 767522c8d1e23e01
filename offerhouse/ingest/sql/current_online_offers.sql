WITH offer_history AS (FROM online_offers) FROM {{current_offers}}
