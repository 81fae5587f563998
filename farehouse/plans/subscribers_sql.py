"""DuckDB reference SQL for the subscriber queries with default parameters."""

from farehouse.plans.common_sql import (
    RESPONSES,
    ROUTE_KEYS,
    deals,
    mean,
    score,
    json_string,
    top_three_per_origin,
)

SUBSCRIBER_DIGEST = f"""
    SELECT user_id, email, deal_rank, {ROUTE_KEYS}, quote_price, average_price, deal_date, deal_value, min_price,
           max_price, deep_link
    FROM ({top_three_per_origin(deals("2024-02-28"))})
    LEFT JOIN (SELECT {ROUTE_KEYS}, date_of_api_pull_key AS deal_date, deep_link FROM quote_fact) USING ({ROUTE_KEYS}, deal_date)
    JOIN subscribed_users ON home_airport_id = origin_airport_cd
"""

CITY_DIGEST = f"""
    WITH scored AS (FROM ({deals("2024-02-28")}) WHERE deal_value IS NOT NULL), homes AS (
        SELECT origin_airport_cd, origin_airport_cd AS home FROM scored
        UNION
        SELECT {json_string("doc", "$.data[0].flyFrom")}, {json_string("doc", "$.data[0].cityCodeFrom")}
        FROM ({RESPONSES}) WHERE status = 'ok'
    )
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY deal_value DESC, {ROUTE_KEYS})::INT AS deal_rank,
           {ROUTE_KEYS}, quote_price, deal_value
    FROM scored JOIN homes USING (origin_airport_cd)
    JOIN subscribed_users ON upper(trim(home_airport_id, ' ')) = home
    QUALIFY deal_rank <= 3
"""

_WEEKLY_PICKS = f"""
    SELECT *, {score()} AS deal_value
    FROM (
        FROM quote_fact
        WHERE date_of_api_pull_key BETWEEN '2024-02-19' AND '2024-02-25' AND date_departure_key > 20240225
        QUALIFY row_number() OVER (PARTITION BY {ROUTE_KEYS} ORDER BY quote_price, quote_id) = 1
    ) JOIN (
        SELECT {ROUTE_KEYS}, {mean("quote_price")} AS average_price
        FROM quote_fact WHERE date_of_api_pull_key < '2024-02-19' GROUP BY {ROUTE_KEYS}
    ) USING ({ROUTE_KEYS})
"""

WEEKLY_NEWSLETTER = f"""
    SELECT user_id, deal_rank, destination_airport_cd, date_departure_key, quote_price, average_price, deal_value,
           deep_link
    FROM ({top_three_per_origin(_WEEKLY_PICKS)}) JOIN subscribed_users ON home_airport_id = origin_airport_cd
"""

CLEAN_MAILING_LIST = """
    SELECT address AS email, user_id, home_airport_id, count(*) OVER same AS n_signups
    FROM (SELECT *, lower(trim(email, ' ')) AS address FROM subscribed_users)
    WHERE address LIKE '_%@_%' AND address NOT LIKE '%@%@%' AND address NOT LIKE '% %'
    WINDOW same AS (PARTITION BY address)
    QUALIFY row_number() OVER (same ORDER BY subscribed_at DESC NULLS LAST, user_id DESC) = 1
"""

SUBSCRIBER_COVERAGE = f"""
    SELECT home AS home_airport_id, n_subscribers, coalesce(n, 0) AS n_deals,
           CASE WHEN home = '' THEN 'no_home' WHEN n > 0 THEN 'served'
                WHEN home IN (SELECT home_airport FROM route_lists) THEN 'searched_no_deals'
                ELSE 'not_searched' END AS status
    FROM (SELECT coalesce(home_airport_id, '') AS home, count(*) AS n_subscribers FROM subscribed_users GROUP BY ALL)
    LEFT JOIN (
        SELECT origin_airport_cd AS home, count(deal_value) AS n FROM ({deals("2024-02-28")}) GROUP BY ALL
    ) USING (home)
"""
