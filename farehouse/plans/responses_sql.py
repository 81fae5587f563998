"""DuckDB reference SQL for the API response queries."""

from farehouse.plans.common_sql import (
    RESPONSES,
    json_number,
    json_string,
    json_timestamp,
    to_utc,
)

_ITINERARIES = f"""
    SELECT file_path, pull_date, generate_subscripts(items, 1)::INT AS itinerary_no, unnest(items) AS item
    FROM (SELECT *, json_extract(doc, '$.data[*]') AS items FROM ({RESPONSES}))
"""

_LEGS = f"""
    SELECT file_path, itinerary_no, generate_subscripts(legs, 1)::INT AS leg_no, unnest(legs) AS leg
    FROM (SELECT *, json_extract(item, '$.route[*]') AS legs FROM ({_ITINERARIES}))
"""

CLASSIFY_RESPONSES = f"SELECT file_path, pull_date, status, healthy FROM ({RESPONSES})"

LAND_RESPONSES = f"""
    SELECT file_path, pull_date, if(name.weekend <> '', name.home, NULL) AS home_airport,
           if(name.weekend <> '', name.destination, NULL) AS destination_airport,
           TRY_CAST(name.weekend AS INT) AS weekend_no, {to_utc("landed_at")}::DATE > pull_date AS late, body
    FROM ({RESPONSES})
"""

FLATTEN_ITINERARIES = f"""
    SELECT file_path, itinerary_no, {json_string("item", "$.flyFrom")} AS fly_from, {json_string("item", "$.flyTo")} AS fly_to,
           {json_timestamp("item", "$.dTimeUTC")} AS departs_at, {json_timestamp("item", "$.aTimeUTC")} AS arrives_at,
           {json_timestamp("item", "$.dTime")}::DATE AS local_date, {json_number("item", "$.price", "DECIMAL(12,2)")} AS price,
           {json_number("item", "$.duration.total", "BIGINT")} AS duration_seconds,
           {json_number("item", "$.availability.seats", "INT")} AS seats,
           if(json_type(item, '$.route') = 'ARRAY', json_array_length(item, '$.route')::INT, NULL) AS n_legs
    FROM ({_ITINERARIES})
"""

FLATTEN_LEGS = f"""
    SELECT *, date_diff('second', lag(arrives_at) OVER trip, departs_at) AS layover_seconds
    FROM (
        SELECT file_path, itinerary_no, leg_no, {json_string("leg", "$.flyFrom")} AS fly_from,
               {json_string("leg", "$.flyTo")} AS fly_to, {json_string("leg", "$.airline")} AS airline,
               {json_number("leg", "$.flight_no", "INT")} AS flight_no,
               {json_timestamp("leg", "$.dTimeUTC")} AS departs_at, {json_timestamp("leg", "$.aTimeUTC")} AS arrives_at
        FROM ({_LEGS})
    )
    WINDOW trip AS (PARTITION BY file_path, itinerary_no ORDER BY leg_no)
"""

_AIRPORT_OCCURRENCES = " UNION ALL ".join(f"""
    SELECT {json_string("leg", f"$.fly{suffix}")} AS airport_cd, {json_string("leg", f"$.cityCode{suffix}")} AS city_code,
           {json_string("leg", f"$.city{suffix}")} AS city, {json_number("leg", f"$.lat{suffix}", "DOUBLE")} AS latitude,
           {json_number("leg", f"$.lng{suffix}", "DOUBLE")} AS longitude
    FROM ({_LEGS})
    """ for suffix in ("From", "To"))

_MAJORITY_VOTE_JOINS = "".join(f"""
    LEFT JOIN (
        SELECT airport_cd, {", ".join(columns)} FROM mentions
        WHERE {columns[0]} IS NOT NULL AND {columns[-1]} IS NOT NULL
        GROUP BY airport_cd, {", ".join(columns)}
        QUALIFY row_number() OVER (PARTITION BY airport_cd ORDER BY count(*) DESC, {", ".join(columns)}) = 1
    ) USING (airport_cd)
    """ for columns in (["city_code"], ["city"], ["latitude", "longitude"]))

AIRPORT_DIRECTORY = f"""
    WITH mentions AS MATERIALIZED ({_AIRPORT_OCCURRENCES})
    SELECT airport_cd, city_code, city, latitude, longitude, n_mentions
    FROM (SELECT airport_cd, count(*) AS n_mentions FROM mentions WHERE airport_cd IS NOT NULL GROUP BY ALL)
    {_MAJORITY_VOTE_JOINS}
"""

FARES_WITH_BAG = f"""
    SELECT pull_date, fly_from, fly_to, count(*) AS n_itineraries, min(price)::DECIMAL(12,2) AS bare_price,
           min(price + fee)::DECIMAL(12,2) AS price_with_bag
    FROM (
        SELECT pull_date, {json_string("item", "$.flyFrom")} AS fly_from, {json_string("item", "$.flyTo")} AS fly_to,
               {json_number("item", "$.price", "DECIMAL(20,8)")} AS price,
               {json_number("item", "$.bags_price.1", "DECIMAL(20,8)")} AS fee
        FROM ({_ITINERARIES})
    )
    WHERE fly_from IS NOT NULL AND fly_to IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
"""

API_ERROR_SUMMARY = f"""
    WITH refusals AS MATERIALIZED (FROM ({RESPONSES}) WHERE status = 'api_error'), errors AS (
        SELECT pull_date, file_path, '' AS param, json_extract(doc, '$.message') AS reason FROM refusals
        UNION ALL
        SELECT pull_date, file_path, coalesce({json_string("part", "$.param")}, ''),
               unnest(json_extract(part, '$.errors[*]'))
        FROM (SELECT pull_date, file_path, unnest(json_extract(doc, '$.message[*]')) AS part FROM refusals)
    )
    SELECT pull_date, param, json_extract_string(reason, '$') AS error_text, count(*) AS n_errors,
           count(DISTINCT file_path) AS n_files, min(file_path) AS first_file
    FROM errors WHERE json_type(reason) = 'VARCHAR'
    GROUP BY ALL
"""

RESPONSE_FIELD_DRIFT = f"""
    WITH objects AS (
        SELECT pull_date, 'response' AS scope, doc AS item FROM ({RESPONSES})
        UNION ALL
        SELECT pull_date, 'itinerary', item FROM ({_ITINERARIES})
    ), members AS (
        SELECT pull_date, scope, unnest(json_keys(item)) AS field_name, unnest(json_type(item, '$.*')) AS kind
        FROM objects WHERE json_type(item) = 'OBJECT'
    )
    SELECT *, min(pull_date) OVER days AS first_seen, max(pull_date) OVER days AS last_seen
    FROM (
        SELECT pull_date, scope, field_name,
               CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE lower(kind) END AS json_type,
               count(*) AS n_values
        FROM members GROUP BY ALL
    )
    WINDOW days AS (PARTITION BY scope, field_name, json_type)
"""
