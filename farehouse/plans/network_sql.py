"""DuckDB reference SQL for the graph queries that can be expressed as recursive CTEs."""

from farehouse.plans.common_sql import ROUTE_KEYS, to_utc

EARLIEST_ARRIVALS = f"""
    WITH RECURSIVE flights AS MATERIALIZED (
        SELECT DISTINCT home_airport, destination_airport, {to_utc("departs_at")} AS leaves, {to_utc("arrives_at")} AS lands
        FROM fare_offers WHERE arrives_at > departs_at
    ), journeys(airport_cd, arrives_at, needs_transfer) AS (
        SELECT destination_airport, lands, false
        FROM flights WHERE home_airport = 'ZQV' AND leaves >= '2024-03-01 12:00'
        UNION
        SELECT destination_airport, lands, true
        FROM journeys JOIN flights ON home_airport = airport_cd AND leaves >= arrives_at + INTERVAL 1 HOUR
    )
    FROM journeys WHERE airport_cd <> 'ZQV'
    QUALIFY row_number() OVER (PARTITION BY airport_cd ORDER BY arrives_at, needs_transfer) = 1
"""

ROUTE_NETWORK_COMPONENTS = f"""
    WITH RECURSIVE ties(one, other) AS MATERIALIZED (
        SELECT {ROUTE_KEYS} FROM quote_fact UNION SELECT destination_airport_cd, origin_airport_cd FROM quote_fact
    ), reach(airport_cd, reached) AS (
        SELECT one, one FROM ties UNION SELECT airport_cd, other FROM reach JOIN ties ON one = reached
    )
    SELECT airport_cd, min(reached) AS network_id, count(*) AS n_airports FROM reach GROUP BY ALL
"""
