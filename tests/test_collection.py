"""Tests for planning requests and for collecting, landing and staging responses."""

import json
from datetime import date

import pytest

from farehouse import schemas
from farehouse.jobs import collection
from farehouse.operators.collection_audit import api_error_summary
from farehouse.sources import landing
from tests.support import answer, make_landed_file, offer, collect_sorted_rows, table

DAY = date(2024, 2, 29)


@pytest.fixture
def offers(spark):
    rows = [
        offer("NYC-MIA", "2024-03-01 09:00", "2024-03-01 12:00", 80, offer_id=3),
        offer(
            "NYC-MIA",
            "2024-03-04 02:00",
            "2024-03-04 05:00",
            80,
            offer_id=2,
            local_date=date(2024, 3, 3),
        ),
        offer("NYC-MIA", "2024-03-04 09:00", "2024-03-04 12:00", 10, offer_id=1),
        offer("NYC-TYS", "2024-03-23 09:00", "2024-03-23 12:00", 60, offer_id=4),
    ]
    rows[1]["legs"] = [
        {"fly_from": "EWR", "fly_to": "CLT"},
        {"fly_from": "CLT", "fly_to": "MIA"},
    ]
    return table(spark, rows, schemas.OFFERS)


def test_plans_four_requests_per_route_list_entry(spark, tmp_path):
    path = tmp_path / "routes.csv"
    path.write_bytes(
        b"home_airport;destination_airport\r\n;mia\r\nSFO;\r\nbos;mia  mia"
    )
    plan = collection.plan_daily_requests(spark, str(path), date(2021, 3, 5))
    assert (
        sorted(collect_sorted_rows(plan, "destination_airport"))
        == [("",)] * 4 + [("MIA",)] * 8
    )
    last_request = plan.filter("destination_airport = 'MIA' AND weekend_no = 4").first()
    assert last_request.object_key == "05-03-2021/bos_MIA_4.json"
    assert last_request.url == (
        "https://api.fares.example/flights?flyFrom=bos&to=MIA&dateFrom=02/04/2021&dateTo=04/04/2021"
        "&partner=demo&v=3&sort=price&limit=1&asc=1"
    )


def test_counts_api_errors_with_unicode_escaped_message_key(spark):
    key_variants = [
        "message",
        *("message".replace(letter, rf"\u{ord(letter):04X}") for letter in "mesag"),
    ]
    files = [
        make_landed_file(f"29-02-2024/{n}.json", f'{{"{key}": "Slow down"}}')
        for n, key in enumerate(key_variants)
    ]
    summary = api_error_summary(table(spark, files, schemas.LANDED_FILES))
    assert collect_sorted_rows(summary) == [
        (DAY, "", "Slow down", 6, 6, "29-02-2024/0.json")
    ]


def test_compaction_rerun_adds_only_late_files(spark, warehouse):
    on_time = make_landed_file(
        "29-02-2024/BOS_MIA_1.json", answer(), "2024-02-29 23:59:59"
    )
    late = make_landed_file(
        "29-02-2024/BOS_MIA_2.json", "line\r\nbreak", "2024-03-01 00:00"
    )
    for batch in ([on_time], [on_time, late], [late]):
        collection.land_responses(table(spark, batch, schemas.LANDED_FILES), warehouse)
    assert collect_sorted_rows(
        warehouse.raw_responses.read(), "weekend_no", "late", "body"
    ) == [
        (1, False, answer()),
        (2, True, "line\r\nbreak"),
    ]
