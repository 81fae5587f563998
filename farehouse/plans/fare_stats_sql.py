"""DuckDB reference SQL for the fare reports."""

from farehouse.plans.common_sql import DATED_QUOTES, ROUTE_KEYS, mean

PRICE_DROPS = f"""
    SELECT *, (previous_price - quote_price)::DECIMAL(12,2) AS saving
    FROM (
        SELECT *, lag(pull_date) OVER pulls AS previous_date, lag(quote_price) OVER pulls AS previous_price
        FROM (
            SELECT {ROUTE_KEYS}, weekend_start, pull_date, min(quote_price) AS quote_price
            FROM ({DATED_QUOTES}) WHERE quote_price > 0 GROUP BY ALL
        )
        WINDOW pulls AS (PARTITION BY {ROUTE_KEYS}, weekend_start ORDER BY pull_date)
    )
    WHERE quote_price * 5 <= previous_price * 4
"""

ROLLING_ROUTE_FARES = f"""
    SELECT DISTINCT {ROUTE_KEYS}, pull_date, min(quote_price) OVER (PARTITION BY {ROUTE_KEYS}, pull_date) AS day_low,
           count(*) OVER recent AS n_quotes, {mean("quote_price", "OVER recent")} AS week_average,
           min(quote_price) OVER recent AS week_low, max(quote_price) OVER recent AS week_high
    FROM ({DATED_QUOTES})
    WINDOW recent AS (PARTITION BY {ROUTE_KEYS} ORDER BY pull_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

BOOKING_CURVE = f"""
    SELECT origin_airport_cd, (departure - pull_date)::INT AS lead_days, count(*) AS n_quotes,
           avg(quote_price) AS mean_price, avg(quote_price / route_mean) AS mean_relative_price
    FROM (
        SELECT *, avg(quote_price) OVER (PARTITION BY {ROUTE_KEYS}) AS route_mean
        FROM ({DATED_QUOTES}) WHERE quote_price > 0
    )
    GROUP BY ALL
"""

ROUTE_PRICE_PERCENTILES = f"""
    SELECT {ROUTE_KEYS}, count(*) AS n_quotes, quantile_cont(quote_price::DECIMAL(18,4), 0.25)::DOUBLE AS p25,
           quantile_cont(quote_price::DECIMAL(18,4), 0.5)::DOUBLE AS p50,
           quantile_cont(quote_price::DECIMAL(18,4), 0.75)::DOUBLE AS p75,
           latest_price, count(*) FILTER (quote_price > latest_price) / count(*) AS share_dearer
    FROM (
        SELECT *, first(quote_price) OVER (PARTITION BY {ROUTE_KEYS} ORDER BY date_of_api_pull_key DESC, quote_price)
            AS latest_price
        FROM quote_fact
    )
    GROUP BY {ROUTE_KEYS}, latest_price
"""

FARE_OUTLIERS = f"""
    SELECT *, if(quote_price < median_price, 'low', 'high') AS side
    FROM (
        SELECT quote_id, {ROUTE_KEYS}, quote_price,
               median(quote_price::DECIMAL(13,3)) OVER (PARTITION BY {ROUTE_KEYS}) AS median_price
        FROM quote_fact
    )
    WHERE median_price > 0 AND (quote_price * 4 < median_price OR quote_price > median_price * 4)
"""

FARE_ROLLUP = f"""
    SELECT CASE grouping({ROUTE_KEYS}, departure_month) WHEN 0 THEN 'month' WHEN 1 THEN 'route' WHEN 3 THEN 'origin'
               ELSE 'all' END AS grain,
           {ROUTE_KEYS}, departure_month, count(*) AS n_quotes, count(*) FILTER (direct_flight) AS n_direct,
           count(DISTINCT date_of_api_pull_key) AS n_pull_days, min(quote_price) AS min_price,
           max(quote_price) AS max_price, {mean("quote_price")} AS average_price
    FROM (SELECT *, date_departure_key // 100 AS departure_month FROM quote_fact)
    GROUP BY ROLLUP ({ROUTE_KEYS}, departure_month)
    HAVING n_quotes > 0
"""

WEEKEND_FARE_MATRIX = f"""
    SELECT {ROUTE_KEYS}, pull_date,
           min(quote_price) FILTER (weekend_no = 1) AS price_1, min(quote_price) FILTER (weekend_no = 2) AS price_2,
           min(quote_price) FILTER (weekend_no = 3) AS price_3, min(quote_price) FILTER (weekend_no = 4) AS price_4,
           first(weekend_no ORDER BY quote_price, weekend_no) AS best_weekend_no
    FROM ({DATED_QUOTES}) WHERE weekend_no BETWEEN 1 AND 4 GROUP BY ALL
"""

DIRECT_FLIGHT_PREMIUM = f"""
    SELECT {ROUTE_KEYS}, count(*) AS n_weekends, {mean("direct")} AS direct_price, {mean("connecting")} AS connecting_price,
           (direct_price - connecting_price)::DECIMAL(12,2) AS premium
    FROM (
        SELECT {ROUTE_KEYS}, weekend_start, min(quote_price) FILTER (direct_flight) AS direct,
               min(quote_price) FILTER (NOT direct_flight) AS connecting
        FROM ({DATED_QUOTES}) WHERE quote_price > 0 GROUP BY ALL
    )
    WHERE direct IS NOT NULL AND connecting IS NOT NULL
    GROUP BY {ROUTE_KEYS}
"""

ROUTE_PRICE_TRENDS = f"""
    SELECT {ROUTE_KEYS}, count(*) AS n_days, if(abs(regr_slope(y, x)) <= 1e-9, 0, regr_slope(y, x)) AS slope,
           if(abs(regr_intercept(y, x)) <= 1e-9, 0, regr_intercept(y, x)) AS intercept
    FROM (
        SELECT {ROUTE_KEYS}, date_of_api_pull_key - min(date_of_api_pull_key) OVER (PARTITION BY {ROUTE_KEYS}) AS x,
               min(quote_price) AS y
        FROM quote_fact WHERE quote_price > 0 GROUP BY {ROUTE_KEYS}, date_of_api_pull_key
    )
    GROUP BY {ROUTE_KEYS} HAVING n_days >= 2
"""
