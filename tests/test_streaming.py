"""Test that streaming results match batch results after multiple micro-batches and two injected failures."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farehouse import schemas
from farehouse.operators.searches import planned_routes
from farehouse.plans import streams_sql
from farehouse.plans.common_sql import LANDED_QUOTES, RESPONSES
from farehouse.session import CLUSTER_DEFAULTS
from farehouse.sources import filesystem, landing
from farehouse.sources.dataset import read_table, stream_table
from farehouse.sources.day_table import DayTable
from farehouse.sources.summary_table import SummaryTable
from farehouse.streaming import alerts, ingest, monitoring, offers
from tests.support import (
    answer,
    assert_matches_sql,
    inject_failure,
    itinerary,
    make_landed_file,
    collect_sorted_rows,
    table,
)

COMMIT_FAILURE_POINTS = [
    {"owner": filesystem, "name": "write_note", "after": after}
    for after in (False, True)
]


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, monkeypatch, set_conf):
    """Return a function that streams a table in three batches, restarting the query for each.

    Each file's modification time is 30 days before the previous file's. The last two batches fail and are replayed.
    """
    set_conf({"spark.sql.shuffle.partitions": "2"})

    def run_batches(
        table_name, start_query, failure_points=COMMIT_FAILURE_POINTS, sort_key=None
    ):
        rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        rows = rows.sort_by([sort_key]) if sort_key else rows
        batch_size = len(rows) // 3 + 1
        (tmp_path / f"{table_name}.parquet").mkdir()

        def process_available():
            start_query(
                stream_table(spark, str(tmp_path), table_name),
                str(tmp_path / "checkpoint"),
            ).awaitTermination()

        for batch_index, failure_point in enumerate([None, *failure_points]):
            file = tmp_path / f"{table_name}.parquet" / f"{batch_index}.parquet"
            pq.write_table(rows.slice(batch_index * batch_size, batch_size), file)
            os.utime(file, (0, time.time() - batch_index * 30 * 86_400))
            if failure_point:
                inject_failure(monkeypatch, **failure_point)
                with pytest.raises(StreamingQueryException, match="Interrupted"):
                    process_available()
            process_available()

    return run_batches


@pytest.fixture
def summary(spark, tmp_path):
    return lambda schema: SummaryTable(spark, str(tmp_path / "summary"), schema)


def test_landed_files_are_loaded_or_quarantined_exactly_once(
    feed, warehouse, awkward_dir
):
    failure_points = [
        {"owner": DayTable, "name": "append", "call_no": n, "after": True}
        for n in (1, 2)
    ]
    feed(
        "raw_responses",
        lambda files, checkpoint: ingest.ingest_responses(files, warehouse, checkpoint),
        failure_points,
    )
    quotes = warehouse.quotes.read()
    actual = quotes.select(
        "file_path",
        *quotes.drop(
            "quote_id", "quote_datetime", *schemas.DELIVERY_KEYS, "load_id"
        ).columns,
    )
    n_quotes = assert_matches_sql(
        actual, f"SELECT * EXCLUDE (quote_datetime) FROM ({LANDED_QUOTES})", awkward_dir
    )
    assert quotes.dropna().select("quote_id").distinct().count() == n_quotes
    rejects = warehouse.rejects.read().select("file_path", "status", "body")
    assert_matches_sql(
        rejects,
        f"SELECT file_path, status, body FROM ({RESPONSES}) WHERE status <> 'ok'",
        awkward_dir,
    )


def test_json_files_keep_pull_date_and_affect_deals_only_on_later_run_dates(
    spark, warehouse, tmp_path
):
    def ingest_file(path, price, run_date):
        file = tmp_path / "landing" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(answer(itinerary(price=price)))
        files = landing.stream_json_files(
            spark, str(tmp_path / "landing"), str(tmp_path / "inbox")
        )
        ingest.refresh_deals(
            files, warehouse, str(tmp_path / "checkpoint"), lambda: run_date
        ).awaitTermination()
        return collect_sorted_rows(
            warehouse.read_deals(run_date), "quote_price", "average_price"
        )

    assert ingest_file("28-02-2024/BOS_MIA_1.json", 100, date(2024, 2, 29)) == [
        (100, 100)
    ]
    assert ingest_file("29-02-2024/BOS_MIA_1.json", 50, date(2024, 2, 29)) == [
        (100, 100)
    ]
    assert ingest_file("28-02-2024/BOS_MIA_2.json", 30, date(2024, 3, 1)) == [(50, 60)]
    assert [
        day.day
        for (day,) in collect_sorted_rows(warehouse.quotes.read(), schemas.PULL_DATE)
    ] == [28, 28, 29]


def test_running_stream_ingests_hidden_and_overwritten_json_files(
    spark, warehouse, tmp_path
):
    date_dir = tmp_path / "landing" / "29-02-2024"
    checkpoint = tmp_path / "checkpoint"
    date_dir.mkdir(parents=True)
    ingest_args = (str(date_dir.parent), warehouse, str(checkpoint))

    def write_response(file_name, price):
        (tmp_path / "draft").write_text(answer(itinerary(price=price)))
        (tmp_path / "draft").replace(date_dir / file_name)

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (checkpoint / "commits" / str(batch_id)).exists():
            assert not ingest_future.done(), ingest_future.exception()
            assert time.monotonic() < deadline
            time.sleep(0.1)

    write_response("_MIA_1.json", 40)
    write_response(".X_MIA_1.json", 70)
    with ThreadPoolExecutor() as pool:
        ingest_future = pool.submit(
            ingest.follow_loose_files, *ingest_args, every="2 seconds"
        )
        try:
            wait_for_batch(0)
            write_response("_MIA_1.json", 100)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
        ingest_future.result()
    ingest.follow_loose_files(*ingest_args)
    assert sorted(collect_sorted_rows(warehouse.quotes.read(), "quote_price")) == [
        (40,),
        (70,),
        (100,),
    ]
    assert spark.read.parquet(str(checkpoint / "inbox")).count() == 3


def test_ingests_new_pull_with_same_path_and_skips_duplicate_delivery(
    spark, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    run_date = date(2024, 3, 1)
    for price, timestamp in [
        (40, "2024-02-29 01:00"),
        (100, "2024-02-29 13:00"),
        (100, "2024-02-29 13:00"),
    ]:
        landed_file = make_landed_file(
            "29-02-2024/BOS_MIA_1.json", answer(itinerary(price=price)), timestamp
        )
        landing.write_bundles(
            table(spark, [landed_file], schemas.LANDED_FILES), landing_dir
        )
        files = landing.stream_bundles(spark, landing_dir)
        ingest.refresh_deals(
            files, warehouse, str(tmp_path / "checkpoint"), lambda: run_date
        ).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read_deals(run_date), "min_price", "average_price", "max_price"
    ) == [(40, 70, 100)]
    assert warehouse.quotes.read().select("quote_id").distinct().count() == 2


def test_health_metrics_count_each_file_exactly_once(feed, summary, awkward_dir):
    sink = summary(monitoring.HEALTH_SCHEMA)
    feed(
        "raw_responses",
        lambda files, checkpoint: monitoring.track_health(files, sink, checkpoint),
    )
    assert_matches_sql(sink.read(), streams_sql.STREAM_RESPONSE_HEALTH, awkward_dir)


def test_collection_runs_are_merged_across_batches(spark, feed, awkward_dir, tmp_path):
    path = str(tmp_path / "runs")
    feed(
        "raw_responses",
        lambda files, checkpoint: monitoring.track_runs(files, path, checkpoint),
    )
    assert_matches_sql(
        monitoring.read_runs(spark, path),
        streams_sql.STREAM_COLLECTION_RUNS,
        awkward_dir,
    )


def test_late_file_merges_runs_across_midnight_and_rewrites_only_its_partition(
    spark, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    path = tmp_path / "runs"

    def ingest_files(*timestamps):
        files = [
            make_landed_file("29-02-2024/BOS_MIA_1.json", answer(), timestamp)
            for timestamp in timestamps
        ]
        landing.write_bundles(table(spark, files, schemas.LANDED_FILES), landing_dir)
        monitoring.track_runs(
            landing.stream_bundles(spark, landing_dir), str(path), f"{path}-checkpoint"
        ).awaitTermination()
        return collect_sorted_rows(
            monitoring.read_runs(spark, str(path)), "n_files"
        ), set(path.glob("*=2024-02-29/*.parquet"))

    runs, first_partition_files = ingest_files(
        "2024-02-29 23:56", "2024-03-01 00:06", "2024-03-01 00:11:00.000001"
    )
    assert runs == [(1,), (1,), (1,)] and first_partition_files
    assert ingest_files("2024-03-01 00:01") == ([(1,), (3,)], first_partition_files)


def test_interval_triggered_streams_stay_active_with_cluster_config(
    spark, summary, awkward_dir, set_conf, tmp_path
):
    set_conf(CLUSTER_DEFAULTS | {"spark.sql.shuffle.partitions": "2"})
    health_table = summary(monitoring.HEALTH_SCHEMA)
    runs_path = str(tmp_path / "runs")
    for start_query, sink in [
        (monitoring.track_health, health_table),
        (monitoring.track_runs, runs_path),
    ]:
        files = stream_table(spark, awkward_dir, "raw_responses")
        query = start_query(
            files, sink, str(tmp_path / start_query.__name__), every="1 second"
        )
        try:
            query.processAllAvailable()
            assert query.isActive
        finally:
            query.stop()
    assert_matches_sql(
        health_table.read(), streams_sql.STREAM_RESPONSE_HEALTH, awkward_dir
    )
    assert_matches_sql(
        monitoring.read_runs(spark, runs_path),
        streams_sql.STREAM_COLLECTION_RUNS,
        awkward_dir,
    )


def test_offers_are_deduplicated_across_restarts(spark, feed, awkward_dir, tmp_path):
    sink = DayTable(
        spark, str(tmp_path / "offers"), offers.STORED_OFFERS_SCHEMA, "seen_date"
    )
    failure_points = [
        {"owner": DayTable, "name": "append", "after": after} for after in (False, True)
    ]
    feed(
        "fare_offers",
        lambda stream, checkpoint: offers.store_offers(stream, sink, checkpoint),
        failure_points,
    )
    assert_matches_sql(
        sink.read().drop("seen_date", "load_id"),
        streams_sql.STREAM_DEDUPE_OFFERS,
        awkward_dir,
    )


def test_cheapest_offers_count_each_offer_exactly_once(
    spark, feed, summary, awkward_dir
):
    sink = summary(offers.CHEAPEST_OFFERS_SCHEMA)
    routes = planned_routes(read_table(spark, awkward_dir, "route_lists"))

    def start_query(stream, checkpoint):
        return offers.track_cheapest_offers(
            stream, routes, date(2024, 2, 29), sink, checkpoint
        )

    feed("fare_offers", start_query)
    assert_matches_sql(sink.read(), streams_sql.STREAM_CHEAPEST_OFFERS, awkward_dir)


@pytest.mark.parametrize("direction", ["ascending", "descending"])
def test_record_lows_alert_exactly_once_regardless_of_arrival_order(
    spark, feed, awkward_dir, tmp_path, direction
):
    users = read_table(spark, awkward_dir, "subscribed_users")
    path = str(tmp_path / "alerts")

    def start_query(quotes, checkpoint):
        return alerts.alert_on_record_lows(quotes, users, path, checkpoint)

    feed("quote_fact", start_query, sort_key=("quote_datetime", direction))
    assert_matches_sql(
        alerts.read_alerts(spark, path), streams_sql.STREAM_RECORD_LOWS, awkward_dir
    )
