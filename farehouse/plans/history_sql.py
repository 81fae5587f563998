"""DuckDB reference SQL for the quote history queries."""

from farehouse.plans.common_sql import (
    DATED_QUOTES,
    ROUTE_KEYS,
    STORED_AND_LANDED,
    friday_on_or_before,
    mean,
    score,
    to_utc,
)

_DEDUPE_KEYS = f"{ROUTE_KEYS}, date_departure_key, date_return_key, quote_price, direct_flight, date_of_api_pull_key, deep_link"

EXTEND_HISTORY = f"""
    SELECT {ROUTE_KEYS}, date_of_api_pull_key, count(*) AS n_quotes, count(*) FILTER (landed) AS n_new,
           sum(quote_price)::DECIMAL(22,2) AS total_price
    FROM ({STORED_AND_LANDED}) GROUP BY ALL
"""

RELOAD_QUOTE_DAYS = f"""
    SELECT date_of_api_pull_key, origin_airport_cd, count(*) AS n_quotes,
           count(DISTINCT destination_airport_cd) AS n_destinations, sum(quote_price)::DECIMAL(22,2) AS total_price,
           landed AS reloaded
    FROM (FROM ({STORED_AND_LANDED}) QUALIFY landed = bool_or(landed) OVER (PARTITION BY date_of_api_pull_key))
    GROUP BY ALL
"""

DEDUPE_QUOTES = f"""
    SELECT * REPLACE ({to_utc("quote_datetime")} AS quote_datetime), count(*) OVER copies AS n_copies
    FROM quote_fact
    WINDOW copies AS (PARTITION BY {_DEDUPE_KEYS})
    QUALIFY row_number() OVER (copies ORDER BY quote_datetime, quote_id) = 1
"""

AUDIT_QUOTE_LOADS = f"""
    SELECT pull_date, count(quote_id) AS n_quotes, count(DISTINCT ({ROUTE_KEYS})) FILTER (quote_id IS NOT NULL) AS n_routes,
           count(*) - count(DISTINCT ({_DEDUPE_KEYS})) AS n_repeats,
           count(*) FILTER ({to_utc("quote_datetime")}::DATE > pull_date) AS n_late,
           count(*) FILTER (quote_price <= 0) AS n_bad_price, count(*) FILTER (deep_link = '') AS n_no_link
    FROM (
        SELECT unnest(generate_series(min(date_of_api_pull_key), max(date_of_api_pull_key), INTERVAL 1 DAY))::DATE
            AS pull_date
        FROM quote_fact
    ) LEFT JOIN quote_fact ON date_of_api_pull_key = pull_date
    GROUP BY pull_date
"""

PULL_GAPS = f"""
    WITH lows AS (SELECT {ROUTE_KEYS}, date_of_api_pull_key AS day, min(quote_price) AS low FROM quote_fact GROUP BY ALL)
    SELECT {ROUTE_KEYS}, earlier.day + 1 AS gap_start, min(later.day) - 1 AS gap_end,
           (min(later.day) - earlier.day - 1)::INT AS n_days, earlier.low AS price_before,
           arg_min(later.low, later.day) AS price_after
    FROM lows AS earlier JOIN lows AS later USING ({ROUTE_KEYS})
    WHERE later.day > earlier.day
    GROUP BY {ROUTE_KEYS}, earlier.day, earlier.low
    HAVING n_days > 0
"""

FARE_PRICE_PERIODS = f"""
    WITH lows AS (
        SELECT {ROUTE_KEYS}, weekend_start, pull_date, min(quote_price) AS quote_price FROM ({DATED_QUOTES}) GROUP BY ALL
    ), runs AS (
        SELECT *, row_number() OVER (PARTITION BY {ROUTE_KEYS}, weekend_start ORDER BY pull_date)
            - row_number() OVER (PARTITION BY {ROUTE_KEYS}, weekend_start, quote_price ORDER BY pull_date) AS run
        FROM lows
    )
    SELECT {ROUTE_KEYS}, weekend_start, min(pull_date) AS valid_from,
           lead(min(pull_date)) OVER (PARTITION BY {ROUTE_KEYS}, weekend_start ORDER BY min(pull_date)) AS valid_to,
           quote_price, count(*) AS n_pulls
    FROM runs GROUP BY {ROUTE_KEYS}, weekend_start, quote_price, run
"""

UPSERT_CURRENT_FARES = f"""
    SELECT {ROUTE_KEYS}, weekend_start, date_of_api_pull_key AS pull_date, quote_price, deep_link,
           CASE WHEN bool_and(landed) OVER fare THEN 'inserted' WHEN landed THEN 'updated' ELSE 'kept' END AS action
    FROM (
        SELECT *, {friday_on_or_before("strptime(date_departure_key::VARCHAR, '%Y%m%d')::DATE")} AS weekend_start
        FROM ({STORED_AND_LANDED})
    )
    WINDOW fare AS (PARTITION BY {ROUTE_KEYS}, weekend_start)
    QUALIFY row_number() OVER (fare ORDER BY date_of_api_pull_key DESC, landed DESC, quote_price, deep_link) = 1
"""

MERGE_ROUTE_TOTALS = f"""
    SELECT *, {score()} AS deal_value
    FROM (
        SELECT {ROUTE_KEYS}, count(*) AS n_quotes, sum(price)::DECIMAL(22,2) AS total_price, min(price) AS min_price,
               max(price) AS max_price, max(date_of_api_pull_key) AS last_pull_date,
               first(price ORDER BY date_of_api_pull_key DESC, price) AS quote_price, {mean("price")} AS average_price
        FROM (SELECT * RENAME (quote_price AS price) FROM quote_fact) GROUP BY {ROUTE_KEYS}
    )
"""
