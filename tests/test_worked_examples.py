"""Test named queries on small inputs against hand-computed results. Most cases cover boundary conditions."""

from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest

from farehouse.plans.catalog import discover_queries
from tests.awkward_tables import write_tables
from tests.support import (
    answer,
    parse_utc,
    itinerary,
    make_landed_file,
    offer,
    make_quote,
    collect_sorted_rows,
)

BOS_MIA = [{"home_airport": "BOS", "destination_airport": "mia"}]
API_ERROR_BODY = '{"message": "no such place"}'


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on the given tables and return the selected columns, with dates as MM-DD and decimals as floats."""

    def normalize(value):
        return (
            f"{value:%m-%d}"
            if isinstance(value, date)
            else float(value) if isinstance(value, Decimal) else value
        )

    def run_query(name, columns, **tables):
        data_dir = write_tables(
            tmp_path,
            **{
                key: [tuple(row.values()) for row in rows]
                for key, rows in tables.items()
            },
        )
        return {
            tuple(map(normalize, row))
            for row in collect_sorted_rows(
                discover_queries()[name](spark, data_dir), *columns.split()
            )
        }

    return run_query


def make_quotes_by_pull_date(route, prices_by_day, **overrides):
    """Build quotes from a mapping of February 2024 pull day to a price or list of prices."""
    price_lists = {
        day: prices if isinstance(prices, list) else [prices]
        for day, prices in prices_by_day.items()
    }
    return [
        make_quote(route, f"2024-02-{day:02}", price, **overrides)
        for day, prices in price_lists.items()
        for price in prices
    ]


def response(file_stem, *itineraries):
    return make_landed_file(f"29-02-2024/{file_stem}.json", answer(*itineraries))


def make_landed_files(**bodies):
    return [
        make_landed_file(f"29-02-2024/{file_stem}.json", body)
        for file_stem, body in bodies.items()
    ]


def make_quotes_by_departure(route, day, prices_by_key):
    """Build quotes for one February 2024 pull day from a mapping of departure date key to price."""
    return [
        make_quote(route, f"2024-02-{day:02}", price, date_departure_key=key)
        for key, price in prices_by_key.items()
    ]


def make_subscribers(*home_airports):
    return [
        {"user_id": user_id, "email": None, "home": airport}
        for user_id, airport in enumerate(home_airports, 1)
    ]


def records(*rows):
    return [dict(enumerate(row)) for row in rows]


def test_price_drop_of_exactly_20_percent_is_included(ask):
    quotes = make_quotes_by_pull_date("A-B", {1: 100, 2: 0, 5: [90, 80], 6: "64.01"})
    columns = "pull_date quote_price previous_date previous_price saving"
    assert ask("price_drops", columns, quote_fact=quotes) == {
        ("02-05", 80, "02-01", 100, 20)
    }


def test_layover_bounds_of_one_and_six_hours_are_inclusive(ask):
    offers = []
    for friday, valid_time, invalid_time in [
        ("2024-03-01", "11:00", "10:59:59"),
        ("2024-03-08", "16:00", "16:00:01"),
    ]:
        offers += [offer("BOS-HUB", f"{friday} 08:00", f"{friday} 10:00", 30)]
        offers += [
            offer("HUB-MIA", f"{friday} {time}", f"{friday} 20:00", price)
            for time, price in [(valid_time, 20), (invalid_time, 1)]
        ]
    offers += [offer("BOS-MIA", "2024-03-03 08:00", "2024-03-03 11:00", 70)]
    columns = "weekend_no via_airport total_price single_price"
    trips = ask("self_transfer_trips", columns, route_lists=BOS_MIA, fare_offers=offers)
    assert trips == {(1, "HUB", 50, 70), (2, "HUB", 50, None)}


def test_return_flight_must_depart_after_outbound_arrival(ask):
    offers = [
        offer("BOS-MIA", "2024-03-01 08:00", "2024-03-03 12:00", 1),
        offer("BOS-MIA", "2024-03-01 08:00", "2024-03-01 12:00", 40),
        offer("MIA-BOS", "2024-03-02 12:00", "2024-03-02 15:00", 1),
        offer("MIA-BOS", "2024-03-03 12:00", "2024-03-03 15:00", 50),
    ]
    trips = ask(
        "weekend_round_trips",
        "total_price stay_seconds",
        route_lists=BOS_MIA,
        fare_offers=offers,
    )
    assert trips == {(90, 48 * 3600)}


def test_offers_are_matched_on_local_date(ask):
    sunday_night = offer(
        "BOS-MIA",
        "2024-03-04 02:00",
        "2024-03-04 05:00",
        60,
        local_date=date(2024, 3, 3),
    )
    others = [
        offer("BOS-MIA", f"2024-{day} 09:00", f"2024-{day} 12:00", 60)
        for day in ("02-29", "03-01", "03-04")
    ]
    offers = [sunday_night, sunday_night, *others]
    ranks = ask(
        "match_offers", "local_date price_rank", route_lists=BOS_MIA, fare_offers=offers
    )
    assert ranks == {("03-03", 1), ("03-01", 2)}


def test_gaps_include_only_missing_days_between_pulls(ask):
    quotes = make_quotes_by_pull_date(
        "A-B", {3: 5, 4: [7, 0], 8: 9}
    ) + make_quotes_by_pull_date("A-C", {1: 1, 2: 1})
    gaps = ask(
        "pull_gaps",
        "gap_start gap_end n_days price_before price_after",
        quote_fact=quotes,
    )
    assert gaps == {("02-05", "02-07", 3, 0, 9)}


def test_fares_exactly_at_median_ratio_thresholds_are_not_outliers(ask):
    quotes = make_quotes_by_pull_date(
        "A-B", {1: ["24.99", 25, 99, 101, 400, "400.01"]}
    ) + make_quotes_by_pull_date("A-C", {1: [0, 0, 5]})
    outliers = ask("fare_outliers", "quote_price median_price side", quote_fact=quotes)
    assert outliers == {(24.99, 100, "low"), (400.01, 100, "high")}


def test_rolling_window_spans_seven_calendar_days(ask):
    quotes = make_quotes_by_pull_date("A-B", {1: [10, 20], 7: 60, 8: "0.01"})
    stats = ask(
        "rolling_route_fares",
        "pull_date day_low n_quotes week_average week_low week_high",
        quote_fact=quotes,
    )
    assert stats == {
        ("02-01", 10, 2, 15, 10, 20),
        ("02-07", 60, 3, 30, 10, 60),
        ("02-08", 0.01, 2, 30.01, 0.01, 60),
    }


def test_recurring_price_starts_new_validity_period(ask):
    quotes = make_quotes_by_pull_date("A-B", {1: 10, 4: [10, 99], 5: 0, 6: 10})
    periods = ask(
        "fare_price_periods",
        "valid_from valid_to quote_price n_pulls",
        quote_fact=quotes,
    )
    assert periods == {
        ("02-01", "02-05", 10, 2),
        ("02-05", "02-06", 0, 1),
        ("02-06", None, 10, 1),
    }


def test_premium_uses_only_weekends_with_direct_and_connecting_flights(ask):
    quotes = make_quotes_by_pull_date(
        "A-B", {1: [100, 0], 2: 90}
    ) + make_quotes_by_pull_date("A-B", {1: 5}, date_departure_key=20240308)
    quotes += make_quotes_by_pull_date(
        "A-B", {3: 120}, direct_flight=False, date_departure_key=20240304
    )
    premiums = ask(
        "direct_flight_premium",
        "n_weekends direct_price connecting_price premium",
        quote_fact=quotes,
    )
    assert premiums == {(1, 90, 120, -30)}


def test_price_trend_regresses_on_calendar_days_not_pull_index(ask):
    quotes = make_quotes_by_pull_date(
        "A-B", {1: 0, 2: [100, 300], 3: 98, 12: 80}
    ) + make_quotes_by_pull_date("A-C", {1: 5})
    (trend,) = ask("route_price_trends", "n_days slope intercept", quote_fact=quotes)
    assert trend == pytest.approx((3, -2, 100))


def test_quartiles_are_interpolated(ask):
    quotes = make_quotes_by_pull_date("A-B", {1: [0, 40], 2: [20, 100]})
    stats = ask(
        "route_price_percentiles",
        "n_quotes p25 p50 p75 latest_price share_dearer",
        quote_fact=quotes,
    )
    assert stats == {(4, 15, 30, 55, 20, 0.5)}


def test_overnight_flights_use_local_midnight_not_utc(ask):
    def make_flight(route, local_time):
        local_epoch = int(parse_utc(f"2024-03-01 {local_time}").timestamp())
        return itinerary(
            route,
            dTime=local_epoch,
            dTimeUTC=local_epoch + 5 * 3600,
            aTimeUTC=local_epoch + 8 * 3600,
        )

    files = [
        response("NYC_MIA_1", make_flight("JFK-MIA", "18:00")),
        response("NYC_MIA_2", make_flight("EWR-MIA", "23:00")),
    ]
    counts = ask(
        "searched_code_airports",
        "home_airport origin_airport_cd n_overnight",
        raw_responses=files,
    )
    assert counts == {("NYC", "JFK", 0), ("NYC", "EWR", 1)}


def test_booking_curve_normalizes_fares_per_route(ask):
    quotes = (
        make_quotes_by_pull_date("A-B", {20: 300, 28: [100, 0]})
        + make_quotes_by_pull_date("A-C", {28: 10})
        + make_quotes_by_departure("A-D", 28, {20240227: 7})
    )
    curve = ask(
        "booking_curve",
        "lead_days n_quotes mean_price mean_relative_price",
        quote_fact=quotes,
    )
    assert curve == {(-1, 1, 7, 1), (2, 2, 55, 0.75), (10, 1, 300, 1.5)}


def test_rollup_counts_distinct_pull_dates_and_rounds_half_up(ask):
    quotes = make_quotes_by_pull_date(
        "A-B", {1: ["0.01", 0]}, date_departure_key=20240223
    )
    quotes += make_quotes_by_pull_date(
        "A-B", {1: 10}, direct_flight=False
    ) + make_quotes_by_pull_date("A-C", {2: 30})
    columns = "grain destination_airport_cd departure_month n_quotes n_direct n_pull_days average_price"
    assert ask("fare_rollup", columns, quote_fact=quotes) == {
        ("month", "B", 202402, 2, 2, 1, 0.01),
        ("month", "B", 202403, 1, 0, 1, 10),
        ("month", "C", 202403, 1, 1, 1, 30),
        ("route", "B", None, 3, 2, 1, 3.34),
        ("route", "C", None, 1, 1, 1, 30),
        ("origin", None, None, 4, 3, 2, 10),
        ("all", None, None, 4, 3, 2, 10),
    }


def test_friday_pull_skips_current_weekend_and_breaks_ties_by_earliest_weekend(ask):
    quotes = make_quotes_by_departure(
        "A-B", 23, {20240225: 1, 20240301: 60, 20240304: 50, 20240315: 50, 20240329: 2}
    )
    matrix = ask(
        "weekend_fare_matrix",
        "price_1 price_2 price_3 price_4 best_weekend_no",
        quote_fact=quotes,
    )
    assert matrix == {(50, None, 50, None, 1)}


def test_weekend_includes_monday_and_excludes_tuesday(ask):
    quotes = make_quotes_by_departure(
        "A-B", 23, dict.fromkeys([20240225, 20240301, 20240304, 20240305, 20240322], 9)
    )
    assert ask(
        "weekend_calendar",
        "folder_label weekend_no date_from date_to n_quotes",
        quote_fact=quotes,
    ) == {
        ("23-02-2024", 1, "03-01", "03-03", 2),
        ("23-02-2024", 2, "03-08", "03-10", 0),
        ("23-02-2024", 3, "03-15", "03-17", 0),
        ("23-02-2024", 4, "03-22", "03-24", 1),
    }


def test_carriers_tied_for_lowest_fare_all_count_as_cheapest(ask):
    def make_airline_offer(price, *airlines):
        legs = [{"airline": airline} for airline in airlines]
        return offer(
            "BOS-MIA", "2024-03-01 08:00", "2024-03-01 12:00", price, legs=legs
        )

    offers = [make_airline_offer(40, "AA", None, "AA")] * 2 + [
        make_airline_offer(90, "AA"),
        make_airline_offer(40, "AA", "aa"),
        make_airline_offer(70),
    ]
    offers += [make_airline_offer(1, "AA") | {"local_date": None}]
    shares = ask(
        "airline_fare_share",
        "carrier n_offers offer_share min_price n_cheapest",
        fare_offers=offers,
    )
    assert shares == {
        ("AA", 2, 0.5, 40, 1),
        ("mixed", 1, 0.25, 40, 1),
        ("unknown", 1, 0.25, 70, 0),
    }


def test_city_airport_mapping_uses_only_valid_first_itineraries(ask):
    def make_nyc_itinerary(airport, price=50):
        return itinerary(f"{airport}-MIA", price, cityCodeFrom="NYC")

    files = [
        response("NYC_MIA_1", make_nyc_itinerary("JFK"), make_nyc_itinerary("LGA")),
        response("NYC_MIA_2", make_nyc_itinerary("EWR", None)),
    ]
    files += [response("NYC_MIA_3", make_nyc_itinerary("NYC"))]
    quotes = make_quotes_by_pull_date("JFK-MIA", {26: 150, 27: 50})
    quotes += [
        make_quote(f"{airport}-MIA", "2024-02-27", 10)
        for airport in ("NYC", "LGA", "EWR")
    ]
    tables = {
        "raw_responses": files,
        "quote_fact": quotes,
        "subscribed_users": make_subscribers(" nyc ", "lga", None),
    }
    digest = ask(
        "city_digest", "user_id deal_rank origin_airport_cd deal_value", **tables
    )
    assert digest == {(1, 1, "JFK", 0.5), (1, 2, "NYC", 0), (2, 1, "LGA", 0)}


def test_newsletter_uses_full_week_of_quotes_and_only_future_departures(ask):
    quotes = make_quotes_by_pull_date(
        "A-B", {18: 100, 19: 70, 25: 60, 26: 1}
    ) + make_quotes_by_pull_date("A-C", {18: 100})
    quotes += (
        make_quotes_by_departure("A-C", 19, {20240225: 2, 20240226: 50})
        + make_quotes_by_pull_date("A-D", {19: 5})
        + make_quotes_by_pull_date("A-E", {18: 0, 19: 0})
    )
    columns = (
        "user_id deal_rank destination_airport_cd quote_price average_price deal_value"
    )
    deals = ask(
        "weekly_newsletter",
        columns,
        quote_fact=quotes,
        subscribed_users=make_subscribers("A", "a"),
    )
    assert deals == {(1, 1, "C", 50, 100, 0.5), (1, 2, "B", 60, 100, 0.4)}


def test_subscriber_coverage_reports_reason_for_missing_deals(ask):
    tables = {
        "subscribed_users": make_subscribers(None, "", "BOS", "bos", "NYC", "NIL"),
        "route_lists": records(("NYC", "mia"), ("NYC", "tys")),
        "quote_fact": make_quotes_by_pull_date("BOS-MIA", {27: 5})
        + make_quotes_by_pull_date("NIL-MIA", {27: 0})
        + make_quotes_by_pull_date("NYC-MIA", {28: 5}),
    }
    assert ask(
        "subscriber_coverage", "home_airport_id n_subscribers n_deals status", **tables
    ) == {
        ("", 2, 0, "no_home"),
        ("BOS", 1, 1, "served"),
        ("NYC", 1, 0, "searched_no_deals"),
        ("bos", 1, 0, "not_searched"),
        ("NIL", 1, 0, "not_searched"),
    }


def test_tied_titles_sort_by_code_point_with_nulls_last(ask):
    movies = records(
        ("1", "b", "Noir||Noir"),
        ("2", "B", "Noir"),
        ("3", "", "Noir"),
        ("4", None, "Noir"),
        ("5", "x"),
    )
    movie_ratings = [
        ("1", "4"),
        ("1", "1"),
        ("2", "5"),
        ("2", None),
        ("3", "1"),
        ("4", "2"),
        ("5", "5"),
    ]
    ratings = records(
        *(("7", movie_id, rating, "1700000000") for movie_id, rating in movie_ratings),
        ("8", "1", "4", None),
    )
    top = ask(
        "top_titles_per_genre",
        "genre title_rank title qty_ratings avg_rating",
        movies=movies,
        ratings=ratings,
    )
    assert top == {
        ("Noir", 1, "B", 2, 5),
        ("Noir", 2, "b", 2, 3),
        ("Noir", 3, None, 2, 1.5),
    }


def test_keyed_sample_selects_lowest_10_percent_of_hash_range(ask):
    hashes = {key: md5(f"123:{key}".encode()).hexdigest() for key in range(-100, 100)}
    quotes = [make_quote("A-B", "2024-02-01", 9, quote_id=key) for key in hashes]
    sample = ask("keyed_sample", "quote_id tag", quote_fact=quotes)
    assert sample and sample == {
        (key, digest)
        for key, digest in hashes.items()
        if int(digest[:8], 16) <= 2**32 // 10
    }


def test_requests_stay_pending_for_empty_or_misnamed_files_but_not_malformed_responses(
    ask,
):
    files = [
        make_landed_file("01-03-2024/BOS_MIA_1.json", "<html>"),
        make_landed_file("01-03-2024/BOS_MIA_2.json", ""),
    ]
    files += [
        make_landed_file("01-03-2024/BOS_mia_3.json", answer()),
        response("BOS_MIA_4"),
    ]
    pending = ask(
        "pending_requests",
        "weekend_no date_from date_to",
        route_lists=BOS_MIA,
        raw_responses=files,
    )
    assert pending == {
        (2, "03-15", "03-17"),
        (3, "03-22", "03-24"),
        (4, "03-29", "03-31"),
    }


def test_every_planned_search_has_exactly_one_outcome(ask):
    files = make_landed_files(
        BOS_MIA_1=answer(itinerary()),
        BOS_MIA_2=answer(),
        BOS_MIA_3=API_ERROR_BODY,
        BOS_MIA_4=answer({}),
    )
    files += make_landed_files(
        BOS_TYS_1="{", BOS_TYS_2="", BOS_LAX_1=answer(itinerary())
    )
    columns = "n_planned n_ok n_empty n_api_error n_incomplete n_malformed n_missing"
    coverage = ask(
        "collection_coverage",
        columns,
        route_lists=records(("BOS", "mia tys MIA")),
        raw_responses=files,
    )
    assert coverage == {(8, 1, 1, 1, 1, 1, 3)}


def test_route_list_audit_applies_first_matching_rule(ask):
    valid_body = answer(itinerary())
    route_lists = records(("bos", "mia  bos bos lax LAX sfo tys den"))
    files = make_landed_files(
        bos_MIA_1=valid_body,
        bos_MIA_2=API_ERROR_BODY,
        bos_TYS_1=API_ERROR_BODY,
        bos_DEN_1=API_ERROR_BODY,
        bos_DEN_2=answer(),
    )
    files += make_landed_files(BOS_SFO_1=valid_body, bos_SFO_5=valid_body)
    columns = "destination_airport times_listed n_files n_ok verdict"
    assert ask(
        "audit_route_lists", columns, route_lists=route_lists, raw_responses=files
    ) == {
        ("", 1, 0, 0, "blank"),
        ("BOS", 2, 0, 0, "same_place"),
        ("LAX", 2, 0, 0, "repeated"),
        ("SFO", 1, 0, 0, "unsearched"),
        ("TYS", 1, 1, 0, "refused"),
        ("DEN", 1, 2, 0, "no_fares"),
        ("MIA", 1, 2, 1, "fine"),
    }


def test_type_mismatch_nulls_only_affected_column(ask):
    valid = itinerary(
        dTime=1709496000, duration={"total": 10800}, availability={"seats": 3}
    )
    mistyped = itinerary(price="50", flyFrom=7, duration=10800)
    files = [
        response(
            "BOS_MIA_1",
            valid | {"route": [{"price": 1}, {}]},
            mistyped | {"route": None},
            None,
        )
    ]
    columns = "itinerary_no fly_from departs_at local_date price duration_seconds seats n_legs"
    assert ask("flatten_itineraries", columns, raw_responses=files) == {
        (1, "BOS", "03-04", "03-03", 50, 10800, 3, 2),
        (2, None, "03-04", None, None, None, None, None),
        (3, None, None, None, None, None, None, None),
    }


def test_layover_is_null_without_previous_leg_arrival(ask):
    legs = [
        {"dTimeUTC": 0, "aTimeUTC": 100},
        {"dTimeUTC": 160},
        {"dTimeUTC": 500, "aTimeUTC": 600},
    ]
    files = [response("BOS_MIA_1", {"route": legs}, {"route": []}, {"route": legs[2:]})]
    layovers = ask(
        "flatten_legs", "itinerary_no leg_no layover_seconds", raw_responses=files
    )
    assert layovers == {(1, 1, None), (1, 2, 60), (1, 3, None), (3, 1, None)}


def test_airport_directory_ignores_nulls_and_breaks_ties_by_smallest_value(ask):
    legs = [
        {
            "flyFrom": "ZRH",
            "cityFrom": "Zürich",
            "latFrom": 47,
            "lngFrom": 9,
            "flyTo": "NIL",
        }
    ]
    legs += [{"flyTo": "ZRH", "cityTo": "Zurich", "latTo": 47, "lngTo": 8}] + [
        {"flyTo": "ZRH", "latTo": 1}
    ] * 2
    files = [response("ZRH_NIL_1", {"route": legs})]
    airports = ask(
        "airport_directory",
        "airport_cd city latitude longitude n_mentions",
        raw_responses=files,
    )
    assert airports == {("ZRH", "Zurich", 47, 8, 4), ("NIL", None, None, None, 1)}


def test_highest_base_fare_can_be_cheapest_with_bag_fee(ask):
    fares = [(40, {"2": 1}), (50, {"1": 30}), (60, {"1": 5.5}), ("1", {"1": 1})]
    files = [
        response(
            "BOS_MIA_1",
            *(itinerary(price=price, bags_price=fees) for price, fees in fares),
        )
    ]
    files += [response("BOS_TYS_1", itinerary("BOS-TYS", 20, bags_price={"1": "9"}))]
    min_fares = ask(
        "fares_with_bag",
        "fly_to n_itineraries bare_price price_with_bag",
        raw_responses=files,
    )
    assert min_fares == {("MIA", 3, 40, 65.5), ("TYS", 1, 20, None)}


def test_schema_drift_tracks_first_and_last_seen_per_field_and_type(ask):
    files = [
        make_landed_file(
            "28-02-2024/a.json",
            '{"data": [{"price": 1}, {"price": 2.5, "duration": {"total": 1}}, 7]}',
        ),
        make_landed_file(
            "01-03-2024/a.json",
            '{"data": [{"price": 3}, {"price": null}], "Data": true}',
        ),
    ]
    columns = "pull_date scope field_name json_type n_values first_seen last_seen"
    assert ask("response_field_drift", columns, raw_responses=files) == {
        ("02-28", "response", "data", "array", 1, "02-28", "03-01"),
        ("02-28", "itinerary", "price", "number", 2, "02-28", "03-01"),
        ("02-28", "itinerary", "duration", "object", 1, "02-28", "02-28"),
        ("03-01", "response", "data", "array", 1, "02-28", "03-01"),
        ("03-01", "response", "Data", "boolean", 1, "03-01", "03-01"),
        ("03-01", "itinerary", "price", "number", 1, "02-28", "03-01"),
        ("03-01", "itinerary", "price", "null", 1, "03-01", "03-01"),
    }


def test_load_audit_flags_midnight_load_as_late_and_includes_empty_days(ask):
    quotes = make_quotes_by_pull_date("a-B", {1: 5, 3: 5}, deep_link="")
    for loaded_at in ("2024-02-01 23:59:59.999999", "2024-02-02 00:00"):
        quotes += make_quotes_by_pull_date(
            "A-B", {1: 0}, quote_datetime=parse_utc(loaded_at)
        )
    columns = "pull_date n_quotes n_routes n_repeats n_late n_bad_price n_no_link"
    daily_metrics = ask("audit_quote_loads", columns, quote_fact=quotes)
    assert daily_metrics == {
        ("02-01", 3, 2, 1, 1, 2, 1),
        ("02-02", 0, 0, 0, 0, 0, 0),
        ("02-03", 1, 1, 0, 0, 0, 1),
    }
