"""DuckDB reference SQL for the deal queries with their default parameters."""

from farehouse.plans.common_sql import (
    DATED_QUOTES,
    LANDED_QUOTES,
    ROUTE_KEYS,
    STORED_AND_LANDED,
    deals,
    mean,
    score,
    top_three_per_origin,
)

COMPUTE_DEALS = deals("2024-02-28")

UPDATE_QUOTES_AND_DEALS = f"""
    SELECT deal.*, coalesce(n, 0) AS fresh_quotes
    FROM ({deals("2024-02-29")}) AS deal
    LEFT JOIN (
        SELECT {ROUTE_KEYS}, count(*) AS n FROM ({LANDED_QUOTES}) WHERE date_of_api_pull_key = '2024-02-29' GROUP BY ALL
    ) USING ({ROUTE_KEYS})
"""

DAILY_DEAL_RUN = f"""
    WITH history AS MATERIALIZED (
        FROM ({STORED_AND_LANDED}) WHERE landed = (date_of_api_pull_key IN ('2024-02-29', '2024-03-01'))
    ), served AS (
        ({top_three_per_origin(deals("2024-02-29", "history"))}) UNION ALL ({top_three_per_origin(deals("2024-03-01", "history"))})
    ), links AS (
        SELECT {ROUTE_KEYS}, date_of_api_pull_key AS deal_date, count(*) AS n FROM history GROUP BY ALL
    )
    SELECT deal_date, user_id, deal_rank, destination_airport_cd, quote_price, average_price, deal_value,
           coalesce(n, 0) AS n_links
    FROM served LEFT JOIN links USING ({ROUTE_KEYS}, deal_date)
    JOIN subscribed_users ON home_airport_id = origin_airport_cd
"""

DEALS_FROM_AIRPORT = f"""
    SELECT *, row_number() OVER (ORDER BY deal_value DESC NULLS FIRST, destination_airport_cd)::INT AS deal_rank
    FROM ({deals("2024-02-15")}) WHERE origin_airport_cd = 'ZQV'
"""

QUOTE_ROUTE_STATS = f"""
    SELECT * EXCLUDE (recency_no), {score()} AS deal_value, recency_no
    FROM (
        SELECT quote_id, {ROUTE_KEYS}, date_of_api_pull_key, quote_price,
               {mean("quote_price", "OVER route")} AS average_price,
               min(quote_price) OVER route AS min_price, max(quote_price) OVER route AS max_price,
               row_number() OVER (route ORDER BY date_of_api_pull_key DESC, quote_price, quote_id) AS recency_no
        FROM quote_fact WHERE date_of_api_pull_key < '2024-02-28'
        WINDOW route AS (PARTITION BY {ROUTE_KEYS})
    )
"""

BACKFILL_DEALS = f"""
    WITH runs AS (
        SELECT unnest(generate_series(min(date_of_api_pull_key), max(date_of_api_pull_key), INTERVAL 1 DAY))::DATE + 1
            AS deal_date
        FROM quote_fact
    )
    SELECT {ROUTE_KEYS}, latest AS quote_price, average_price, deal_date, {score("latest")} AS deal_value,
           min_price, max_price
    FROM (
        SELECT {ROUTE_KEYS}, deal_date, first(quote_price ORDER BY date_of_api_pull_key DESC, quote_price) AS latest,
               {mean("quote_price")} AS average_price, min(quote_price) AS min_price, max(quote_price) AS max_price
        FROM runs JOIN quote_fact ON date_of_api_pull_key < deal_date
        GROUP BY {ROUTE_KEYS}, deal_date
    )
"""

TOP_DEAL_CHANGES = f"""
    WITH earlier AS ({top_three_per_origin(deals("2024-02-27"))}), later AS ({top_three_per_origin(deals("2024-02-28"))})
    SELECT {ROUTE_KEYS}, earlier.deal_rank AS old_rank, earlier.quote_price AS old_price,
           later.deal_rank AS new_rank, later.quote_price AS new_price,
           CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
                WHEN old_rank = new_rank AND old_price = new_price THEN 'same' ELSE 'changed' END AS change_type
    FROM earlier FULL JOIN later USING ({ROUTE_KEYS})
"""

SCORE_OFFERS_AS_OF = f"""
    SELECT *, {score("price")} AS deal_value
    FROM (
        SELECT offer_id, price, count(quote_id) AS n_quotes, {mean("quote_price")} AS average_price
        FROM (SELECT DISTINCT * FROM fare_offers WHERE price IS NOT NULL)
        LEFT JOIN quote_fact ON origin_airport_cd = home_airport AND destination_airport_cd = destination_airport
            AND quote_datetime <= seen_at
        GROUP BY offer_id, price
    )
"""

BOOKABLE_WEEKEND_DEALS = f"""
    WITH quotes AS ({DATED_QUOTES})
    SELECT {ROUTE_KEYS}, weekend_no, quote_id, quote_price, deep_link, average_price, {score()} AS deal_value
    FROM (
        FROM quotes WHERE pull_date = '2024-02-28' AND weekend_no BETWEEN 1 AND 4
        QUALIFY row_number() OVER (PARTITION BY {ROUTE_KEYS}, weekend_no ORDER BY quote_price, quote_id) = 1
    ) LEFT JOIN (
        SELECT {ROUTE_KEYS}, weekend_no, {mean("quote_price")} AS average_price
        FROM quotes WHERE pull_date < '2024-02-28' GROUP BY {ROUTE_KEYS}, weekend_no
    ) USING ({ROUTE_KEYS}, weekend_no)
"""

DEAL_BACKTEST = f"""
    SELECT (floor(deal_value * 10) * 0.1)::DECIMAL(12,1) AS score_band, count(*) AS n_deals,
           count(*) FILTER (served <= quote_price) AS n_held, count(*) FILTER (served > quote_price) AS n_dearer,
           count(*) FILTER (served IS NULL) AS n_gone
    FROM ({BACKFILL_DEALS})
    LEFT JOIN (
        SELECT {ROUTE_KEYS}, date_of_api_pull_key AS deal_date, min(quote_price) AS served FROM quote_fact GROUP BY ALL
    ) USING ({ROUTE_KEYS}, deal_date)
    WHERE deal_value IS NOT NULL AND deal_date IN (SELECT date_of_api_pull_key FROM quote_fact)
    GROUP BY ALL
"""
