"""Table schemas as Spark DDL strings, and their key columns.

A *route* is the origin and destination airport pair actually flown. A *search route* is the pair of codes in a
search request; either may be a city code covering several airports. A *pull* is one day's collection of fares.
"""

ORIGIN = "origin_airport_cd"
DESTINATION = "destination_airport_cd"
PULL_DATE = "date_of_api_pull_key"

ROUTE_KEYS = [ORIGIN, DESTINATION]
ROUTE_WEEKEND_KEYS = [*ROUTE_KEYS, "weekend_start"]
SEARCH_ROUTE_KEYS = ["home_airport", "destination_airport"]
REQUEST_KEYS = [*SEARCH_ROUTE_KEYS, "weekend_no"]

PRICE_TYPE = "decimal(12,2)"
PRICE_TOTAL_TYPE = "decimal(22,2)"

ROUTE_LISTS = "home_airport string, destination_airport string"

LANDED_FILES = "file_path string, landed_at timestamp, body string"

RAW_RESPONSES = """
    file_path string, pull_date date, home_airport string, destination_airport string, weekend_no int,
    landed_at timestamp, late boolean, body string
"""

STATUSES = "file_path string, pull_date date, status string, healthy boolean"

# Repeated pulls reuse file names, so a delivery is keyed by its path and landing timestamp in microseconds.
DELIVERY_KEYS = ["file_path", "landed_micros"]

REJECTS = f"{STATUSES}, body string, landed_micros bigint"

QUOTES = f"""
    quote_id bigint, {ORIGIN} string, {DESTINATION} string, date_departure_key int, date_return_key int,
    quote_price {PRICE_TYPE}, direct_flight boolean, quote_datetime timestamp, {PULL_DATE} date, deep_link string
"""

# Stored quotes add lineage columns for the source delivery and load; imported quotes have neither.
STORED_QUOTES = f"{QUOTES}, file_path string, landed_micros bigint, load_id string"

DEALS = f"""
    {ORIGIN} string, {DESTINATION} string, quote_price {PRICE_TYPE}, average_price {PRICE_TYPE}, deal_date date,
    deal_value {PRICE_TYPE}, min_price {PRICE_TYPE}, max_price {PRICE_TYPE}
"""

ROUTE_TOTALS = f"""
    {ORIGIN} string, {DESTINATION} string, n_quotes bigint, total_price {PRICE_TOTAL_TYPE}, min_price {PRICE_TYPE},
    max_price {PRICE_TYPE}, last_pull_date date, quote_price {PRICE_TYPE}
"""

CURRENT_FARES = f"""
    {ORIGIN} string, {DESTINATION} string, weekend_start date, pull_date date, quote_price {PRICE_TYPE},
    deep_link string, action string
"""

COVERAGE_SKETCHES = "pull_date date, n_quotes bigint, routes binary, flight_days binary"

PAYLOADS = f"""
    deal_date date, user_id bigint, email string,
    deals array<struct<deal_rank int, {DEALS}, n_links bigint, links array<string>>>
"""

OFFERS = f"""
    offer_id bigint, home_airport string, destination_airport string, local_date date, departs_at timestamp,
    arrives_at timestamp, price {PRICE_TYPE}, legs array<struct<fly_from string, fly_to string, airline string>>,
    seen_at timestamp
"""

RESELLER_QUOTES = f"""
    quote_id bigint, {ORIGIN} string, {DESTINATION} string, date_departure_key int, quote_price {PRICE_TYPE},
    direct_flight boolean, {PULL_DATE} date
"""

PRICE_CHECKS = f"quote_id bigint, checked_at timestamp, checkout_price {PRICE_TYPE}"

SUBSCRIBERS = (
    "user_id bigint, email string, home_airport_id string, subscribed_at timestamp"
)

MOVIES = "movie_id string, title string, genres string"

RATINGS_TEXT = "rater_id string, movie_id string, rating string, timestamp_epoch string"
