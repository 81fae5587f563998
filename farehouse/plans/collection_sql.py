"""DuckDB reference SQL for the collection queries with their default parameters."""

from farehouse.plans.common_sql import (
    DATED_QUOTES,
    LANDED_QUOTES,
    RESPONSES,
    SEARCH_ROUTE_KEYS,
    friday_on_or_before,
    json_number,
    search_requests_sql,
)
from farehouse.plans.offers_sql import MATCH_OFFERS

COLLECT_QUOTES = f"""
    SELECT {SEARCH_ROUTE_KEYS}, weekend_no, object_key, if(offer_id IS NULL, 'empty', 'ok') AS status,
           offer_id, price, local_date
    FROM (SELECT DISTINCT * FROM ({search_requests_sql("2024-02-29")}))
    LEFT JOIN (FROM ({MATCH_OFFERS}) WHERE price_rank = 1) USING ({SEARCH_ROUTE_KEYS}, weekend_no)
"""

PENDING_REQUESTS = f"""
    SELECT DISTINCT * FROM ({search_requests_sql("2024-03-01")})
    WHERE object_key NOT IN (SELECT file_path FROM raw_responses WHERE body <> '')
"""

WEEKEND_CALENDAR = f"""
    SELECT pull_date, n AS weekend_no, friday AS date_from, friday + 2 AS date_to,
           strftime(pull_date, '%d-%m-%Y') AS folder_label,
           count(*) FILTER (departure BETWEEN friday AND friday + 3) AS n_quotes
    FROM (
        SELECT *, {friday_on_or_before("pull_date")} + 7 * n AS friday FROM ({DATED_QUOTES}), unnest([1, 2, 3, 4]) AS weekends(n)
    )
    GROUP BY ALL
"""

COLLECTION_COVERAGE = f"""
    WITH files AS MATERIALIZED ({RESPONSES}), plan AS (
        SELECT DISTINCT day, {SEARCH_ROUTE_KEYS}, strftime(day, '%d-%m-%Y') || object_key[11:] AS file_path
        FROM ({search_requests_sql("2024-02-29")}), (SELECT DISTINCT pull_date AS day FROM files)
    )
    SELECT day AS pull_date, home_airport, count(*) AS n_planned, count(*) FILTER (status = 'ok') AS n_ok,
           count(*) FILTER (status = 'empty') AS n_empty, count(*) FILTER (status = 'api_error') AS n_api_error,
           count(*) FILTER (status = 'incomplete') AS n_incomplete,
           count(*) FILTER (status = 'malformed') AS n_malformed, count(*) FILTER (status IS NULL) AS n_missing
    FROM plan LEFT JOIN files USING (file_path)
    GROUP BY day, home_airport
"""

AUDIT_ROUTE_LISTS = f"""
    SELECT {SEARCH_ROUTE_KEYS}, times_listed, count(status) AS n_files, count(*) FILTER (status = 'ok') AS n_ok,
           CASE WHEN destination_airport = '' THEN 'blank'
                WHEN destination_airport = upper(home_airport) THEN 'same_place'
                WHEN times_listed > 1 THEN 'repeated' WHEN n_files = 0 THEN 'unsearched'
                WHEN bool_and(status = 'api_error') THEN 'refused' WHEN n_ok = 0 THEN 'no_fares'
                ELSE 'fine' END AS verdict
    FROM (
        SELECT {SEARCH_ROUTE_KEYS}, object_key[12:] AS file, count(*) AS times_listed
        FROM ({search_requests_sql("2024-02-29")}) GROUP BY ALL
    )
    LEFT JOIN ({RESPONSES}) ON file_path[12:] = file
    GROUP BY {SEARCH_ROUTE_KEYS}, times_listed
"""

_LOCAL, _LEAVES, _LANDS = (
    json_number("doc", f"$.data[0].{field}", "BIGINT")
    for field in ("dTime", "dTimeUTC", "aTimeUTC")
)

SEARCHED_CODE_AIRPORTS = f"""
    SELECT name.home AS home_airport, origin_airport_cd, count(*) AS n_quotes, min(quote_price) AS min_price,
           count(*) FILTER (floor((({_LANDS})::HUGEINT - {_LEAVES} + {_LOCAL}) / 86400) > floor({_LOCAL} / 86400))
               AS n_overnight
    FROM ({LANDED_QUOTES}) JOIN ({RESPONSES}) USING (file_path)
    WHERE name.weekend <> ''
    GROUP BY ALL
"""
