"""DuckDB SQL fragments shared by the reference queries.

DuckDB divides decimals as doubles, which rounds exact halves incorrectly, so monetary arithmetic uses integer cents.
"""

ROUTE_KEYS = "origin_airport_cd, destination_airport_cd"
SEARCH_ROUTE_KEYS = "home_airport, destination_airport"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for the ratio rounded to an integer, half away from zero; null if ``denominator`` is zero."""
    return f"(sign({numerator}) * sign({denominator}) * ((2 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)))"


def cents_to_amount(cents: str) -> str:
    """Return SQL that converts integer cents to a decimal amount."""
    return f"(({cents})::BIGINT * 0.01)::DECIMAL(12,2)"


def mean(price_col: str, over_clause: str = "") -> str:
    """Return SQL for the mean price rounded to the cent, as an aggregate or with an ``OVER`` clause."""
    return cents_to_amount(
        rounded_ratio(
            f"sum(({price_col} * 100)::BIGINT) {over_clause}",
            f"count({price_col}) {over_clause}",
        )
    )


def score(price_col: str = "quote_price") -> str:
    """Return SQL for the deal score: the discount as a fraction of ``average_price``."""
    return cents_to_amount(
        rounded_ratio(
            f"((average_price - {price_col}) * 10000)::BIGINT",
            "(average_price * 100)::BIGINT",
        )
    )


def friday_on_or_before(date_expr: str) -> str:
    """Return SQL for the last Friday on or before a date."""
    return f"({date_expr} - ((isodow({date_expr}) + 2) % 7)::INT)"


def to_utc(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def json_string(json_expr: str, path: str) -> str:
    """Return SQL that extracts the JSON string at ``path``, or null if there is none."""
    return f"CASE WHEN json_type({json_expr}, '{path}') = 'VARCHAR' THEN json_extract_string({json_expr}, '{path}') END"


def json_number(json_expr: str, path: str, sql_type: str) -> str:
    """Return SQL that extracts the JSON number at ``path``, or null. Integer types accept only JSON integers."""
    allowed_types = (
        "'BIGINT', 'UBIGINT'"
        if sql_type.endswith("INT")
        else "'BIGINT', 'UBIGINT', 'DOUBLE'"
    )
    extracted = f"json_extract_string({json_expr}, '{path}')"
    return f"CASE WHEN json_type({json_expr}, '{path}') IN ({allowed_types}) THEN TRY_CAST({extracted} AS {sql_type}) END"


def json_timestamp(json_expr: str, path: str) -> str:
    """Return SQL that parses the epoch seconds at ``path`` as a timestamp, or null if there are none."""
    return f"make_timestamp(({json_number(json_expr, path, 'BIGINT')}) * 1000000)"


def deals(run_date: str, quotes_table: str = "quote_fact") -> str:
    """Return SQL that computes the deals for ``run_date`` using window functions over all earlier quotes."""
    return f"""
        SELECT {ROUTE_KEYS}, quote_price, average_price, DATE '{run_date}' AS deal_date, {score()} AS deal_value,
               min_price, max_price
        FROM (
            SELECT {ROUTE_KEYS}, quote_price, {mean("quote_price", "OVER route")} AS average_price,
                   min(quote_price) OVER route AS min_price, max(quote_price) OVER route AS max_price
            FROM {quotes_table}
            WHERE date_of_api_pull_key < DATE '{run_date}'
            WINDOW route AS (PARTITION BY {ROUTE_KEYS})
            QUALIFY row_number() OVER (route ORDER BY date_of_api_pull_key DESC, quote_price) = 1
        )
    """


def top_three_per_origin(scored_query: str) -> str:
    """Return SQL for the three highest-scoring rows per origin, with ``deal_rank``."""
    return f"""
        SELECT *, row_number() OVER (
            PARTITION BY origin_airport_cd ORDER BY deal_value DESC, destination_airport_cd)::INT AS deal_rank
        FROM ({scored_query}) WHERE deal_value IS NOT NULL QUALIFY deal_rank <= 3
    """


def search_requests_sql(run_date: str) -> str:
    """Return SQL for the search requests on ``run_date``, including duplicates."""
    return f"""
        SELECT DATE '{run_date}' AS pull_date, {SEARCH_ROUTE_KEYS}, weekend_no,
               {friday_on_or_before(f"DATE '{run_date}'")} + 7 * weekend_no AS date_from, date_from + 2 AS date_to,
               concat(strftime(DATE '{run_date}', '%d-%m-%Y/'), home_airport, '_', destination_airport, '_',
                      weekend_no, '.json') AS object_key
        FROM ({LISTED_ROUTES}), unnest([1, 2, 3, 4]) AS weekends(weekend_no)
    """


LISTED_ROUTES = """
    SELECT home_airport, unnest(string_split(upper(destination_airport), ' ')) AS destination_airport
    FROM route_lists WHERE home_airport <> '' AND route_lists.destination_airport <> ''
"""

DATED_QUOTES = f"""
    SELECT *, {friday_on_or_before("departure")} AS weekend_start,
           ((weekend_start - {friday_on_or_before("pull_date")}) // 7)::INT AS weekend_no
    FROM (
        SELECT *, date_of_api_pull_key AS pull_date, strptime(date_departure_key::VARCHAR, '%Y%m%d')::DATE AS departure
        FROM quote_fact
    )
"""

RESPONSES = rf"""
    SELECT *, contains(body, 'search_id') AS healthy,
           regexp_extract(file_path, '^.{{11}}([^_]*)_([^_]*)_([1-4])\.json$', ['home', 'destination', 'weekend'])
               AS name,
           CASE WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'malformed'
                WHEN coalesce(json_type(doc, '$.data'), 'NULL') = 'NULL' AND json_type(doc, '$.message') <> 'NULL'
                    THEN 'api_error'
                WHEN json_type(doc, '$.data') = 'ARRAY' AND json_array_length(doc, '$.data') = 0 THEN 'empty'
                WHEN json_type(doc, '$.data[0].flyFrom') = 'VARCHAR'
                    AND json_type(doc, '$.data[0].flyTo') = 'VARCHAR'
                    AND json_type(doc, '$.data[0].deep_link') = 'VARCHAR'
                    AND json_type(doc, '$.data[0].dTimeUTC') IN ('BIGINT', 'UBIGINT')
                    AND json_type(doc, '$.data[0].aTimeUTC') IN ('BIGINT', 'UBIGINT')
                    AND json_type(doc, '$.data[0].price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    AND json_type(doc, '$.data[0].route') = 'ARRAY' THEN 'ok'
                ELSE 'incomplete' END AS status
    FROM (
        SELECT *, try_strptime(file_path[:10], '%d-%m-%Y')::DATE AS pull_date,
               CASE WHEN json_valid(body) THEN body::JSON END AS doc
        FROM raw_responses
        WHERE body <> '' AND regexp_full_match(file_path, '\d\d-\d\d-\d{{4}}/[^/]*\.json')
    )
    WHERE pull_date IS NOT NULL
"""

LANDED_QUOTES = f"""
    SELECT file_path, {json_string("doc", "$.data[0].flyFrom")} AS origin_airport_cd,
           {json_string("doc", "$.data[0].flyTo")} AS destination_airport_cd,
           strftime({json_timestamp("doc", "$.data[0].dTimeUTC")}, '%Y%m%d')::INT AS date_departure_key,
           date_departure_key AS date_return_key,
           {json_number("doc", "$.data[0].price", "DECIMAL(12,2)")} AS quote_price,
           json_array_length(doc, '$.data[0].route') <= 1 AS direct_flight,
           pull_date + INTERVAL 6 HOUR AS quote_datetime, pull_date AS date_of_api_pull_key,
           {json_string("doc", "$.data[0].deep_link")} AS deep_link
    FROM ({RESPONSES}) WHERE status = 'ok'
"""

STORED_AND_LANDED = f"""
    SELECT {ROUTE_KEYS}, date_departure_key, date_of_api_pull_key, quote_price, deep_link, false AS landed FROM quote_fact
    UNION ALL
    SELECT {ROUTE_KEYS}, date_departure_key, date_of_api_pull_key, quote_price, deep_link, true FROM ({LANDED_QUOTES})
"""
