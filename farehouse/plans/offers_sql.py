"""DuckDB reference SQL for the offer queries with default parameters, using brute-force pairwise joins."""

from farehouse.plans.common_sql import SEARCH_ROUTE_KEYS, search_requests_sql

_INPUT_CTES = f"""
    plan AS (SELECT DISTINCT * FROM ({search_requests_sql("2024-02-29")})),
    offers AS (SELECT DISTINCT * FROM fare_offers WHERE price IS NOT NULL)
"""

MATCH_OFFERS = f"""
    WITH {_INPUT_CTES}
    SELECT {SEARCH_ROUTE_KEYS}, weekend_no, offer_id, local_date, price,
           row_number() OVER (PARTITION BY {SEARCH_ROUTE_KEYS}, weekend_no ORDER BY price, offer_id)::INT AS price_rank
    FROM plan JOIN offers USING ({SEARCH_ROUTE_KEYS})
    WHERE local_date BETWEEN date_from AND date_to
"""

WEEKEND_ROUND_TRIPS = f"""
    WITH {_INPUT_CTES}
    SELECT plan.home_airport, plan.destination_airport, weekend_no, there.offer_id AS outbound_offer_id,
           back.offer_id AS return_offer_id, there.price + back.price AS total_price,
           (epoch_us(back.departs_at) - epoch_us(there.arrives_at)) // 1000000 AS stay_seconds
    FROM plan
    JOIN offers AS there ON there.home_airport = plan.home_airport
        AND there.destination_airport = plan.destination_airport AND there.local_date = date_from
    JOIN offers AS back ON back.home_airport = plan.destination_airport
        AND back.destination_airport = plan.home_airport AND back.local_date = date_to
    WHERE back.departs_at > there.arrives_at
    QUALIFY row_number() OVER (
        PARTITION BY plan.home_airport, plan.destination_airport, weekend_no
        ORDER BY total_price, outbound_offer_id, return_offer_id) = 1
"""

SELF_TRANSFER_TRIPS = f"""
    WITH {_INPUT_CTES}, trips AS (
        SELECT plan.home_airport, plan.destination_airport, weekend_no, one.destination_airport AS via_airport,
               one.offer_id AS first_offer_id, two.offer_id AS second_offer_id, one.price + two.price AS total_price
        FROM plan
        JOIN offers AS one ON one.home_airport = plan.home_airport AND one.local_date BETWEEN date_from AND date_to
        JOIN offers AS two ON two.home_airport = one.destination_airport
            AND two.destination_airport = plan.destination_airport
        WHERE plan.home_airport <> plan.destination_airport
            AND one.destination_airport NOT IN (plan.home_airport, plan.destination_airport)
            AND two.departs_at BETWEEN one.arrives_at + INTERVAL 1 HOUR AND one.arrives_at + INTERVAL 6 HOUR
        QUALIFY row_number() OVER (
            PARTITION BY plan.home_airport, plan.destination_airport, weekend_no
            ORDER BY total_price, first_offer_id, second_offer_id) = 1
    )
    SELECT trips.*, price AS single_price
    FROM trips LEFT JOIN (FROM ({MATCH_OFFERS}) WHERE price_rank = 1) USING ({SEARCH_ROUTE_KEYS}, weekend_no)
"""

AIRLINE_FARE_SHARE = f"""
    SELECT home_airport, CASE coalesce(len(airlines), 0) WHEN 0 THEN 'unknown' WHEN 1 THEN airlines[1] ELSE 'mixed' END
               AS carrier,
           count(*) AS n_offers, count(*) / any_value(n_at_home) AS offer_share, min(price) AS min_price,
           count(*) FILTER (price = lowest) AS n_cheapest
    FROM (
        SELECT *, list_distinct([leg.airline FOR leg IN legs]) AS airlines,
               min(price) OVER (PARTITION BY {SEARCH_ROUTE_KEYS}, local_date) AS lowest,
               count(*) OVER (PARTITION BY home_airport) AS n_at_home
        FROM (SELECT DISTINCT * FROM fare_offers WHERE price IS NOT NULL AND local_date IS NOT NULL)
    )
    GROUP BY home_airport, carrier
"""
