"""Laws and brute-force checks for jobs whose result has no reference SQL."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from rsvpflow.operators import learning, state
from rsvpflow.plans import batch


def test_partial_states_merge_to_the_whole(spark, medium):
    flat = batch.bus_flat(spark, medium)
    whole = state.latest_state(flat)
    parts = [flat.filter(F.pmod(F.xxhash64("bus_offset", "bus_partition"), F.lit(3)) == i) for i in range(3)]
    merged = parts[0].transform(state.partial_state)
    for p in parts[1:]:
        merged = merged.unionByName(state.partial_state(p))
    merged = state.finish_state(state.merge_partial_states(merged))
    assert whole.exceptAll(merged.select(*whole.columns)).count() == 0
    assert merged.select(*whole.columns).exceptAll(whole).count() == 0


def test_response_model_beats_constant(spark, medium):
    latest = batch.bus_latest(spark, medium)
    scored = learning.response_prediction(latest)
    labels = latest.filter(F.col("response").isin("yes", "no")).select(
        "id", (F.col("response") == "yes").cast("double").alias("y")
    )
    rows = scored.join(labels, "id").collect()
    assert len(rows) == labels.count()
    y = np.array([r.y for r in rows])
    p = np.clip(np.array([r.p_yes for r in rows]), 1e-12, 1 - 1e-12)
    base = np.clip(y.mean(), 1e-12, 1 - 1e-12)
    model_loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    const_loss = -np.mean(y * np.log(base) + (1 - y) * np.log(1 - base))
    assert model_loss <= const_loss + 1e-9


def _log_loss(y, p):
    p = np.clip(p, 1e-12, 1 - 1e-12)
    return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))


def test_response_model_held_out(spark, medium):
    rows = learning.answered_rows(batch.bus_latest(spark, medium))
    held_out = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    train, test = rows.filter(~held_out), rows.filter(held_out)
    model = learning.fit_response_model(train)
    scored = learning.score_responses(model, test).join(test.select("id", "label"), "id").collect()
    y = np.array([r.label for r in scored])
    p = np.array([r.p_yes for r in scored])
    share = train.agg(F.avg("label")).first()[0]
    assert len(y) > 100
    assert _log_loss(y, p) <= _log_loss(y, np.full(len(y), share))


def test_topic_clusters_partition_the_groups(spark, medium):
    from rsvpflow.plans import learning as learning_jobs

    rows = learning_jobs.group_topic_clusters(spark, medium).collect()
    groups = batch.bus_flat(spark, medium, ["group_id"]).filter(F.col("group_id") != "").select("group_id").distinct()
    assert sorted(r.group_id for r in rows) == sorted(r.group_id for r in groups.collect())
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.cluster] += 1
    assert all(r.cluster_size == sizes[r.cluster] and 1 <= len(r.cluster_keywords) <= 5 for r in rows)


def test_forecast_covers_upcoming_events(spark, medium):
    from rsvpflow.plans import learning as learning_jobs

    last_arrival = batch.read_bus(spark, medium).agg(F.max("bus_time")).first()[0]
    rows = learning_jobs.attendance_forecast(spark, medium).collect()
    assert rows and all(r.event_time > last_arrival.replace(tzinfo=None) for r in rows)
    assert all(r.forecast_headcount >= r.current_headcount >= 0 and r.lead_days >= 0 for r in rows)


def test_state_changes_match_brute_force(spark, small):
    from rsvpflow.schema import FAMILY_NAMES
    from rsvpflow.sources.tables import read_table

    before = {r.row_key: r for r in read_table(spark, small, "rsvp_cells").collect()}
    after = {r.row_key: r for r in batch.keyed_state_after_bus(spark, small).collect()}
    want = {}
    for key, row in after.items():
        old = before.get(key)
        if old is None:
            want[key] = ("insert", FAMILY_NAMES)
            continue
        differs = [f for f in FAMILY_NAMES if row[f] != old[f]]
        if differs:
            want[key] = ("update", differs)
    got = {r.row_key: (r.change, list(r.families)) for r in batch.state_changes(spark, small).collect()}
    assert got == want
    assert set(before) <= set(after)


def test_pruned_parse_equals_full_parse(spark, odd):
    from rsvpflow.schema import message_ddl

    assert "venue" not in message_ddl([]) and "group_topics" in message_ddl([])
    full = batch.bus_flat(spark, odd)
    for columns in (["event_time", "group_topics"], ["id", "venue_lon", "group_country"], ["mem_id"], []):
        pruned = batch.bus_flat(spark, odd, columns)
        keep = ["bus_partition", "bus_offset", "batch_id", *columns]
        assert pruned.select(*keep).exceptAll(full.select(*keep)).count() == 0
        assert full.select(*keep).exceptAll(pruned.select(*keep)).count() == 0


def test_no_shuffle_before_parsing(spark, small):
    """Parsing starts on the scan's own partitions, in batch jobs and in streams."""
    plan = batch.bus_flat(spark, small, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobin" not in plan and "Exchange" not in plan
