"""DuckDB reference SQL that computes each streaming job's final output as a batch query."""

from farehouse.plans.common_sql import (
    RESPONSES,
    ROUTE_KEYS,
    SEARCH_ROUTE_KEYS,
    STORED_AND_LANDED,
    deals,
    to_utc,
)
from farehouse.plans.offers_sql import MATCH_OFFERS
from farehouse.plans.ratings_sql import TYPED_RATINGS

STREAM_REFRESH_DEALS = deals("2024-03-02", f"({STORED_AND_LANDED})")

STREAM_RESPONSE_HEALTH = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, {to_utc("landed_at")}) - to_minutes(back) AS period_start, count(*) AS n_files,
           count(*) FILTER (healthy) AS n_healthy, count(*) FILTER (status = 'ok') AS n_ok,
           count(*) FILTER (status = 'api_error') AS n_api_error
    FROM ({RESPONSES}), unnest([0, 15, 30, 45]) AS shifts(back)
    GROUP BY ALL
"""

STREAM_COLLECTION_RUNS = f"""
    WITH files AS (
        SELECT name.home AS home_airport, {to_utc("landed_at")} AS landed, healthy,
               landed - lag(landed) OVER (PARTITION BY home_airport ORDER BY landed) > INTERVAL 5 MINUTE AS after_pause
        FROM ({RESPONSES}) WHERE name.weekend <> ''
    )
    SELECT home_airport, min(landed) AS started_at, max(landed) AS ended_at, count(*) AS n_files,
           count(*) FILTER (NOT healthy) AS n_unhealthy
    FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY home_airport ORDER BY landed) AS run FROM files)
    GROUP BY home_airport, run
"""

STREAM_DEDUPE_OFFERS = f"""
    SELECT DISTINCT offer_id, {SEARCH_ROUTE_KEYS}, local_date, price, len(legs) <= 1 AS direct_flight,
           {to_utc("seen_at")} AS seen_at
    FROM fare_offers
"""

STREAM_CHEAPEST_OFFERS = f"""
    SELECT home_airport, weekend_no, offer_id, destination_airport, price, count(*) OVER choices AS n_offers
    FROM ({MATCH_OFFERS})
    WINDOW choices AS (PARTITION BY home_airport, weekend_no)
    QUALIFY row_number() OVER (choices ORDER BY price, offer_id) = 1
"""

STREAM_RECORD_LOWS = f"""
    SELECT *, (SELECT count(*) FROM subscribed_users WHERE home_airport_id = origin_airport_cd) AS n_subscribers
    FROM (
        SELECT quote_id, {ROUTE_KEYS}, {to_utc("quote_datetime")} AS quote_datetime, quote_price,
               min(quote_price) OVER (
                   PARTITION BY {ROUTE_KEYS} ORDER BY quote_datetime, quote_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low
        FROM quote_fact WHERE quote_price > 0
    )
    WHERE quote_price < previous_low
"""

STREAM_TITLE_RATINGS = f"""
    SELECT nullif(title, '') AS title, count("timestamp") AS qty_ratings, avg(rating) AS avg_rating
    FROM ({TYPED_RATINGS}) JOIN movies USING (movie_id) GROUP BY ALL
"""
