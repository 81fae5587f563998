"""Small edge-case tables with ties, duplicates, nulls and boundary values.

All data is synthetic, including the addresses and the deliberately malformed responses.
Values have low cardinality so that rows often collide, and the data is skewed towards one route.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_PRICE = pa.decimal128(12, 2)
_TIME = pa.timestamp("us", "UTC")
_LEG_TYPE = pa.struct({"fly_from": _TEXT, "fly_to": _TEXT, "airline": _TEXT})
_COLUMN_TYPES = {
    "reseller_quotes": {"quote_id": pa.int64()},
    "price_checks": {"quote_id": pa.int64()},
    "route_lists": {"home_airport": _TEXT, "destination_airport": _TEXT},
    "raw_responses": {"file_path": _TEXT, "landed_at": _TIME, "body": _TEXT},
    "quote_fact": {
        "quote_id": pa.int64(),
        "origin_airport_cd": _TEXT,
        "destination_airport_cd": _TEXT,
        "date_departure_key": pa.int32(),
        "date_return_key": pa.int32(),
        "quote_price": _PRICE,
        "direct_flight": pa.bool_(),
        "quote_datetime": _TIME,
        "date_of_api_pull_key": pa.date32(),
        "deep_link": _TEXT,
    },
    "fare_offers": {
        "offer_id": pa.int64(),
        "home_airport": _TEXT,
        "destination_airport": _TEXT,
        "local_date": pa.date32(),
        "departs_at": _TIME,
        "arrives_at": _TIME,
        "price": _PRICE,
        "legs": pa.list_(_LEG_TYPE),
        "seen_at": _TIME,
    },
    "subscribed_users": {
        "user_id": pa.int64(),
        "email": _TEXT,
        "home_airport_id": _TEXT,
        "subscribed_at": _TIME,
    },
    "movies": {"movie_id": _TEXT, "title": _TEXT, "genres": _TEXT},
    "ratings": {
        "rater_id": _TEXT,
        "movie_id": _TEXT,
        "rating": _TEXT,
        "timestamp_epoch": _TEXT,
    },
}

_AIRPORT_CODES = ["ZQV", "ZQV", "AAA", "BBB", "CCC", "zqv", "A_B", "ÄÖ", ""]
_PRICES = [Decimal(text) for text in "-5 0 0.01 7 9 40 40 50 50 99.99 100 2000".split()]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, columns in _COLUMN_TYPES.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        route_lists=_generate_route_lists(),
        raw_responses=_generate_responses(rng),
        quote_fact=_generate_quotes(rng),
        fare_offers=_generate_offers(rng),
        subscribed_users=_generate_subscribers(rng),
        movies=_generate_movies(rng),
        ratings=_generate_ratings(rng),
    )


def _generate_route(rng: random.Random) -> tuple[str, str]:
    return (
        ("ZQV", "AAA")
        if rng.random() < 0.3
        else (rng.choice(_AIRPORT_CODES), rng.choice(_AIRPORT_CODES))
    )


def _generate_route_lists() -> list[tuple]:
    return [
        ("ZQV", "aaa bbb  ccc zqv aaa "),
        ("ZQV", "äö a_b"),
        ("AAA", "zqv BBB nowhere refused"),
        ("BBB", "ccc"),
        ("BBB", "ccc"),
        ("zqv", "ZQV aaa"),
        ("A_B", "ccc"),
        ("A", "b_ccc"),
        ("CITY", " "),
        ("CCC", ""),
        ("", "aaa"),
        (None, "aaa"),
        ("DDD", None),
    ]


def _generate_quotes(rng: random.Random) -> list[tuple]:
    pull_dates = [
        date(2024, 2, day)
        for day in (1, 2, 3, 7, 14, 15, 16, 19, 22, 25, 26, 27, 28, 28, 29)
    ]
    quotes = []
    for _ in range(500):
        route = _generate_route(rng)
        price = rng.choice(_PRICES)
        pull_date = rng.choice(pull_dates)
        if rng.random() < 0.06:
            route = rng.choice([("ZQV", "FREE"), ("ISLE", "ISLE"), ("FAR", "AWAY")])
            price = Decimal(0)
        date_key = int(f"{pull_date + timedelta(days=rng.randint(-3, 36)):%Y%m%d}")
        link = rng.choice(["", "l1", "l2", 'l"3\\', "é", "\U0001f600", "～"])
        quotes.append((route, date_key, price, rng.random() < 0.5, pull_date, link))
    quotes += rng.choices(quotes, k=60)
    rows = []
    for quote_id, (route, date_key, price, is_direct, pull_date, link) in zip(
        rng.sample(range(-99, 9999), 560), quotes
    ):
        quoted_at = datetime(2024, 2, pull_date.day, tzinfo=UTC) + timedelta(
            hours=rng.choice([0, 6, 6, 23, 24, 300])
        )
        rows.append(
            (
                quote_id,
                *route,
                date_key,
                date_key,
                price,
                is_direct,
                quoted_at,
                pull_date,
                link,
            )
        )
    return rows


def _generate_offers(rng: random.Random) -> list[tuple]:
    def randomly_nullify(value: object) -> object:
        return None if rng.random() < 0.05 else value

    rows = []
    for offer_id in rng.sample(range(9999), 900):
        day_offset = rng.choice([0, 1, 1, 1, 2, 3, 3, 3, 4, 8, 10, 22, 24, 25, 29])
        departs_at = datetime(2024, 2, 29, tzinfo=UTC) + timedelta(
            days=day_offset, hours=rng.randrange(24)
        )
        arrives_at = departs_at + timedelta(
            hours=rng.choice([-1, 0, 1, 2, 3, 48]),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        local_date = (departs_at - timedelta(hours=rng.choice([0, 7]))).date()
        legs = [
            {"airline": rng.choice(["X1", "X1", "x1", "mixed", None])}
            for _ in range(rng.randrange(4))
        ]
        seen_at = datetime(
            2024, 2, rng.choice([26, 27, 28]), rng.choice([0, 6, 12]), tzinfo=UTC
        )
        route = _generate_route(rng)[:: rng.choice([1, -1])]
        rows.append(
            (
                offer_id,
                *route,
                *map(
                    randomly_nullify,
                    (local_date, departs_at, arrives_at, rng.choice(_PRICES), legs),
                ),
                seen_at,
            )
        )
    return rows + rng.choices(rows, k=90)


def _generate_response_body(rng: random.Random) -> str:
    def corrupt_fields(fields: dict) -> dict:
        for name in list(fields):
            if rng.random() < 0.02:
                del fields[name]
            elif rng.random() < 0.04:
                fields[name] = rng.choice([None, "12", 1.5, True, [], {}, 7])
        return fields

    def generate_flight() -> dict:
        origin, destination = _generate_route(rng)
        departure_epoch = 1709251200 + 3600 * rng.randrange(600)
        times = {
            "dTimeUTC": departure_epoch,
            "aTimeUTC": departure_epoch + 7200,
            "dTime": departure_epoch - 25200,
        }
        return {
            "flyFrom": origin,
            "flyTo": destination,
            "cityCodeFrom": rng.choice([origin, "CITY", "AAA"]),
            **times,
        }

    def generate_leg() -> dict:
        cities = {
            f"city{suffix}": rng.choice(["Éla", "éla", "Zed"])
            for suffix in ("From", "To")
        }
        coordinates = {
            name: rng.choice([1, 1.0, -2.5, 3.25])
            for name in ("latFrom", "lngFrom", "latTo", "lngTo")
        }
        return corrupt_fields(
            generate_flight()
            | cities
            | coordinates
            | {"airline": "X1", "flight_no": 7, "price": 1, "cityCodeTo": "T"}
        )

    def generate_trip() -> dict:
        extra_fields = {
            "duration": corrupt_fields({"total": 7200}),
            "availability": {"seats": rng.choice([None, 3])},
        }
        bag_prices = rng.choice(
            [{}, {"1": 20.5, "2": 41}, {"1": "free"}, {"2": 9}, {"1": 0.004}]
        )
        fare = {
            "price": rng.choice([0, 40, 40, 49.994, 99.995]),
            "deep_link": rng.choice(["", "l1", "é"]),
        }
        legs = [generate_leg() for _ in range(rng.randrange(4))]
        return corrupt_fields(
            generate_flight()
            | fare
            | extra_fields
            | {"bags_price": bag_prices, "route": legs}
        )

    api_error = rng.choice(
        [
            "Slow down",
            503,
            {},
            [
                {"param": "to", "errors": ["No é", "No é", None, 1]},
                {"errors": ["Slow down"]},
                "x",
            ],
        ]
    )
    payload = rng.choice(
        [
            {
                "search_id": "s",
                "data": [generate_trip() for _ in range(rng.randint(1, 3))],
            }
        ]
        * 12
        + [
            {"search_id": "s", "data": data}
            for data in ([], None, "none", {}, [None, generate_trip()], [3])
        ]
        + [
            {"message": api_error},
            {"message": api_error, "data": None},
            {"message": api_error, "data": []},
        ]
        + [
            {"message": api_error, "data": 0},
            {"message": None},
            {"Data": [generate_trip()]},
            {},
            [],
            None,
            "search_id",
        ]
    )
    body = json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    malformed_bodies = [
        "",
        " ",
        body[:-2],
        body + body,
        f"{body},{body}",
        body + "]",
        "<html>search_id</html>",
    ]
    escaped_body = body.replace("message", rf"\u{ord('m'):04x}essage")
    return rng.choice(
        [body] * 30
        + [f" \n{body}\r\n", escaped_body, escaped_body, escaped_body]
        + malformed_bodies
    )


def _generate_responses(rng: random.Random) -> list[tuple]:
    directories = ["28-02-2024", "29-02-2024", "01-03-2024"] * 10 + [
        "30-02-2024",
        "old",
        "29-02-2024/old",
        "1-03-2024",
    ]
    suffixes = [f"_{n}.json" for n in (1, 2, 3, 4)] * 8 + [
        "_5.json",
        "_1.JSON",
        "_1.json.bak",
        "_1 copy.json",
    ]
    files = {"29-02-2024/AAA_REFUSED_1.json": '{"message": "Unknown place"}'}
    for _ in range(700):
        files[
            f"{rng.choice(directories)}/{rng.choice(_AIRPORT_CODES)}_{rng.choice(_AIRPORT_CODES)}{rng.choice(suffixes)}"
        ] = _generate_response_body(rng)
    start_time = datetime(2024, 2, 29, 22, tzinfo=UTC)
    return [
        (
            path,
            start_time
            + timedelta(
                minutes=5 * rng.randrange(60), microseconds=rng.choice([0, 0, 0, 1])
            ),
            body,
        )
        for path, body in files.items()
    ]


def _generate_subscribers(rng: random.Random) -> list[tuple]:
    emails = [
        "a@x.example",
        " A@X.example ",
        "Ü@x.example",
        "ü@x.example",
        "b@x",
        "\tb@x",
    ]
    emails += ["", " ", None, "@x", "b@", "a b@x", "a@b@c", "nobody"]
    home_airports = [
        *_AIRPORT_CODES,
        " zqv ",
        "CITY",
        "city",
        "DDD",
        "ISLE",
        "NONE",
        None,
    ]
    timestamps = [
        None,
        datetime(2024, 1, 1, tzinfo=UTC),
        datetime(2024, 1, 2, tzinfo=UTC),
    ]
    return [
        (user_id, rng.choice(emails), rng.choice(home_airports), rng.choice(timestamps))
        for user_id in range(0, 240, 3)
    ]


def _generate_movies(rng: random.Random) -> list[tuple]:
    movie_ids = [*map(str, range(16)), "1 ", "", None]
    titles = [f"Film {n}" for n in range(12)] + [
        "film 1",
        "Film 1 ",
        'A "B", C\\',
        "Two\nlines",
        "",
        None,
    ]
    genres = ["Saga", "Saga", "Saga|Saga|Farce", "|saga|", " Saga", "", None]
    return [
        (rng.choice(movie_ids), rng.choice(titles), rng.choice(genres))
        for _ in range(60)
    ]


def _generate_ratings(rng: random.Random) -> list[tuple]:
    movie_ids = [*map(str, range(20)), *["1"] * 9, "1 ", "", None]
    scores = ["0.5", "3", "4.5", " 5.0 ", "+.5e1", "2."] * 3 + [
        "4,5",
        "3 stars",
        "NaN",
        "1d",
        "1e999",
        "\t4",
        "",
        None,
    ]
    timestamps = ["1600000000", "1704067199", "1704067200", " 1708000000 "] * 4
    timestamps += [
        "0",
        "-1",
        "+5",
        "1704884032000",
        "1.0",
        "2023-05-17",
        "9" * 30,
        "",
        None,
    ]
    rater_ids = [*map(str, range(9)), "", None]
    return [
        (
            rng.choice(rater_ids),
            rng.choice(movie_ids),
            rng.choice(scores),
            rng.choice(timestamps),
        )
        for _ in range(400)
    ]
