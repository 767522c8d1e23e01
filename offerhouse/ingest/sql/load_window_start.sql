SELECT date_trunc('second', timezone('UTC', max(try_cast(dateCreation AS TIMESTAMPTZ))))
    - INTERVAL 6 HOURS
FROM offer_history
