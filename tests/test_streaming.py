"""Streaming jobs give the batch results, however the stream is cut or restarted."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

import compare
from rsvpflow.plans import batch
from rsvpflow.sources.bus import bus_file_stream
from rsvpflow.streaming import aggregates
from rsvpflow.streaming.epochs import BatchLog, BucketedLog, CommitLog

PARTS = 4


def split_bus(source: str, target, parts: int = PARTS, first: int = 0, last: int | None = None) -> str:
    """Write the bus log of ``source`` as ``parts`` files in arrival order under ``target``."""
    folder = target / "tables"
    bus_dir = folder / "rsvp_log.parquet"
    bus_dir.mkdir(parents=True, exist_ok=True)
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for i in range(first, parts if last is None else last):
        con.sql(
            f"""COPY (SELECT * EXCLUDE (part) FROM (
                    SELECT *, ntile({parts}) OVER (ORDER BY bus_time, bus_partition, bus_offset) - 1 AS part
                    FROM read_parquet('{source}/rsvp_log.parquet')) WHERE part = {i})
                TO '{bus_dir}/part-{i}.parquet' (FORMAT parquet)"""
        )
    for name in ["rsvp_cells"]:
        link = folder / f"{name}.parquet"
        if not link.exists():
            link.symlink_to(f"{source}/{name}.parquet")
    return str(folder)


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def same_rows(a, b):
    cols = a.columns
    d = compare.diff(compare.rows_of_spark(a, cols), compare.rows_of_spark(b.select(*cols), cols))
    assert not d, d


@pytest.fixture(scope="module")
def split(small, tmp_path_factory):
    return split_bus(small, tmp_path_factory.mktemp("split"))


def test_many_small_batches_equal_one(spark, tmp_path):
    """200 batches, merged now and then and never by the batches themselves."""
    log = BucketedLog(str(tmp_path / "many"), "k", lambda rows: rows.groupBy("k").agg(F.max("latest").alias("latest"), F.sum("n").alias("n")), 7)
    assert log.read(spark, None) is None
    changes = spark.range(2000).selectExpr("id * 7919 % 83 AS k", "id AS latest", "1L AS n").toPandas()
    for epoch in range(200):
        log.write(spark.createDataFrame(changes[epoch * 10 : epoch * 10 + 10]).coalesce(1), epoch)
        if epoch in (5, 65, 185):
            assert log.merge_buckets(spark, epoch, 15) <= 15
        if epoch in (0, 3, 70, 199):
            seen = changes[: epoch * 10 + 10].groupby("k").agg({"latest": "max", "n": "sum"})
            assert {r.k: (r.latest, r.n) for r in log.read(spark, epoch).collect()} == {k: tuple(v) for k, v in seen.iterrows()}


def test_commits(spark, tmp_path):
    commits = CommitLog(str(tmp_path / "commits"))
    assert commits.newest(spark) is None
    for epoch in (0, 1, 999, 1000, 1_000_001):
        commits.record(spark, epoch)
        commits.record(spark, epoch)
        assert commits.newest(spark) == epoch


def test_long_log_stays_short_to_read(spark, tmp_path):
    def total(parts):
        return parts.groupBy("k").agg(F.sum("n").alias("n"))

    def add(log, epoch):
        log.write(spark.range(epoch, epoch + 1, 1, 1).selectExpr("id % 2 AS k", "id AS n"), epoch)

    log = BatchLog(str(tmp_path), total, fanout=3)
    assert log.read(spark) is None
    for epoch in range(27):
        add(log, epoch)
        if epoch in (0, 3, 26):
            assert sum(r.n for r in log.read(spark).collect()) == sum(range(epoch + 1))
    # A log opened anew whose last batch runs again gives the same.
    again = BatchLog(str(tmp_path), total, fanout=3)
    add(again, 26)
    assert again.newest(spark) == 26
    assert {r.k: r.n for r in again.read(spark).collect()} == {0: sum(range(0, 27, 2)), 1: sum(range(1, 27, 2))}
    assert max(len(log.parts(newest)) for newest in range(243)) <= 5 * 2 + 1
    assert len(BatchLog("x", total).parts(3_000_000)) < 4 * 50


def test_running_aggregates_equal_batch(spark, small, split, tmp_path):
    root = str(tmp_path)

    def stream():
        return bus_file_stream(spark, split, 1)

    drain(aggregates.run_daily_hot_topic(stream(), f"{root}/hot", available_now=True))
    same_rows(aggregates.read_daily_hot_topic(spark, f"{root}/hot"), batch.daily_hot_topic(spark, small))
    drain(aggregates.run_keyword_counts(stream(), f"{root}/kw", available_now=True))
    from rsvpflow.operators import topics

    same_rows(
        aggregates.read_keyword_counts(spark, f"{root}/kw"),
        topics.keyword_counts(topics.with_event_date(batch.bus_flat(spark, small)), ["event_date"]),
    )
    drain(aggregates.run_event_headcount(stream(), f"{root}/hc", available_now=True))
    same_rows(aggregates.read_event_headcount(spark, f"{root}/hc"), batch.event_headcount(spark, small))
    drain(aggregates.run_reject_counts(stream(), f"{root}/rej", available_now=True))
    from rsvpflow.operators.flatten import batch_id
    from rsvpflow.operators.validation import validate_messages

    expected = (
        validate_messages(batch.read_bus(spark, small))
        .filter(F.col("reason").isNotNull())
        .groupBy(batch_id().alias("batch_id"), "reason")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
    same_rows(aggregates.read_reject_counts(spark, f"{root}/rej"), expected)


def test_hot_topic_stream_restart(spark, small, tmp_path):
    folder = split_bus(small, tmp_path, first=0, last=1)
    root = str(tmp_path / "hot")
    drain(aggregates.run_daily_hot_topic(bus_file_stream(spark, folder, 1), root, available_now=True))
    split_bus(small, tmp_path, first=1, last=PARTS)
    drain(aggregates.run_daily_hot_topic(bus_file_stream(spark, folder, 1), root, available_now=True))
    same_rows(aggregates.read_daily_hot_topic(spark, root), batch.daily_hot_topic(spark, small))


def test_event_time_windows_drop_late_messages(spark, tmp_path):
    import datetime as dt
    import json

    def message(rsvp, hh, mm):
        # A made-up US venue message whose mtime is 2026-05-01 hh:mm UTC.
        ms = int(dt.datetime(2026, 5, 1, hh, mm, tzinfo=dt.timezone.utc).timestamp() * 1000)
        return json.dumps({"rsvp_id": rsvp, "mtime": ms, "group": {"group_country": "us"},
                           "venue": {"venue_id": 1, "lon": 1.5, "lat": 2.5}})

    arrival = dt.datetime(2026, 5, 1, 15, 0, tzinfo=dt.timezone.utc)
    batches = [
        [message("a", 12, 0), message("b", 12, 5), message("c", 13, 30)],
        [message("e", 14, 45), message("f", 23, 59)],
        [message("d", 12, 10)],
    ]
    bus_dir = tmp_path / "tables" / "rsvp_log.parquet"
    schema = "bus_partition int, bus_offset bigint, bus_time timestamp, value string"
    offset = 0
    for i, texts in enumerate(batches):
        rows = []
        for text in texts:
            offset += 1
            rows.append((0, offset, arrival, text))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(bus_dir))
    root = str(tmp_path / "windows")
    drain(
        aggregates.run_event_time_venue_windows(
            bus_file_stream(spark, str(tmp_path / "tables"), 1), root, available_now=True
        )
    )
    got = {(r.window_start.strftime("%H:%M"), r.events_num) for r in aggregates.read_event_time_venue_windows(spark, root).collect()}
    # 12:10 arrived after the watermark (13:30 - 1 h) had passed it; 14:40 is still open.
    assert ("12:00", 2) in got and ("12:10", 1) not in got and all(w != "14:40" for w, _ in got)
