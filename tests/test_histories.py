"""Brute-force checks of answer histories, the compacted archive, recommendations, venue areas and forecasts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from rsvpflow.operators import areas, learning
from rsvpflow.plans import batch
from rsvpflow.sources.tables import read_table


def test_answer_history_matches_replay(spark, medium):
    flat = batch.bus_flat(spark, medium, ["id", "response", "guests", "event_id"])
    want, event = {}, {}
    for r in sorted(flat.collect(), key=lambda r: (r.bus_time, r.bus_partition, r.bus_offset)):
        event[r.id] = r.event_id if r.event_id is not None else event.get(r.id)
        runs = want.setdefault(r.id, [])
        answer = (event[r.id], r.response, r.guests)
        if runs and runs[-1][0] == answer:
            runs[-1][2] += 1
        else:
            runs.append([answer, r.bus_time, 1])
    got = defaultdict(list)
    for r in sorted(batch.rsvp_answer_history(spark, medium).collect(), key=lambda r: (r.id, r.version)):
        got[r.id].append(((r.event_id, r.response, r.guests), r.valid_from, r.valid_to, r.messages, r.version))
    ends = {k: [x[1] for x in runs[1:]] + [None] for k, runs in want.items()}
    assert got == {
        k: [(a, start, end, n, i + 1) for i, ((a, start, n), end) in enumerate(zip(runs, ends[k]))]
        for k, runs in want.items()
    }


def test_compaction_keeps_the_first_copies(spark, tmp_path):
    # Lines and folder names are made up for the test.
    line = lambda first: "\t".join([first, "t", "yes", "2", "public", "v", "n", "1.5", "x", *["null"] * 14])
    day = 86_400_000
    rows = [(f"rsvps-{day}", line("a"))] * 2 + [(f"rsvps-{2 * day}", line("a")), (f"rsvps-{2 * day}", line("b"))]
    rows += [("other", line("c")), (f"rsvps-{day}", "short"), ("rsvps-999999999999999", line("d"))]
    spark.createDataFrame(rows, "batch_dir STRING, line STRING").write.parquet(f"{tmp_path}/in/archive_lines.parquet")
    for run in ("one", "two"):
        got = batch.archive_compaction(spark, f"{tmp_path}/in", f"{tmp_path}/{run}").collect()
        assert Counter((str(r.batch_day), r.id) for r in got) == {("1970-01-02", "a"): 2, ("1970-01-03", "b"): 1}
        assert {(r.guests, r.venue_lon, r.venue_lat, r.event_id) for r in got} == {(2, 1.5, None, None)}
        assert spark.read.parquet(f"{tmp_path}/{run}/rejected").count() == 3


def test_areas_match_brute_force(spark):
    # Points made up for the test: chains of near points in a city, at the 180th meridian and at a pole.
    draw = random.Random(5)
    points = {(-122.0 + draw.random() * 0.1, 37.0 + draw.random() * 0.1) for _ in range(250)}
    points |= {(180.0, 10.0), (-180.0, 10.0), (-179.997, 10.0), (179.99, 10.0), (0.0, 89.9999), (180.0, 89.9999), (90.0, 90.0)}
    points = {p: draw.randint(1, 4) for p in points}

    def distance(a, b):
        (la, pa), (lb, pb) = ([math.radians(v) for v in p] for p in (a, b))
        h = math.sin((pb - pa) / 2) ** 2 + math.cos(pa) * math.cos(pb) * math.sin((lb - la) / 2) ** 2
        return 2 * 6_371_000 * math.asin(math.sqrt(min(1, h)))

    want, left = set(), set(points)
    while left:
        area = [left.pop()]
        for p in area:
            near = {q for q in left if distance(p, q) <= 500}
            left -= near
            area.extend(near)
        peak = min(area, key=lambda p: (-points[p], p))
        want.add((*peak, points[peak], len(area), sum(points[p] for p in area)))
    rows = [(*p, n) for p, n in points.items()]
    frame = spark.createDataFrame(rows, "event_lon DOUBLE, event_lat DOUBLE, events_num BIGINT")
    assert {tuple(r) for r in areas.hotspot_areas(frame).collect()} == want


def test_forecast_beats_the_current_headcount(spark, medium):
    past = learning.past_headcounts(read_table(spark, medium, "event_calendar"), read_table(spark, medium, "rsvp_answers"))
    unseen = F.pmod(F.xxhash64("event_id"), F.lit(3)) == 0
    growth = learning.headcount_growth(past.where(~unseen))
    error = past.where(unseen & F.col("lead_days").between(1, 30)).join(growth, "lead_days").agg(
        F.avg(F.abs(F.col("headcount") * F.col("growth") - F.col("final_headcount"))).alias("model"),
        F.avg(F.abs(F.col("headcount") - F.col("final_headcount"))).alias("current"),
    ).first()
    assert error.model < error.current
