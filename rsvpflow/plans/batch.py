"""Batch jobs of the RSVP workload, one function per result.

Each function takes ``(spark, folder)``: the session and the folder holding
the tables. The bus log is parsed once per job, inside the job's own plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.operators import archive as archive_ops
from rsvpflow.operators import (
    areas, attendance, curves, erasure, fields, history, invitations, quality, sessions, sketches, state, tiles, topics, trends, venues,
)
from rsvpflow.operators.flatten import flatten_valid, rsvp_flatten as flatten_records
from rsvpflow.operators.validation import validate_messages
from rsvpflow.plans.serving import hot_topic_view, publish_snapshot, register_view
from rsvpflow.plans.storage import run_folder
from rsvpflow.schema import FAMILY_NAMES, FLAT_COLUMNS
from rsvpflow.sources.archive import read_archive_text, write_archive_folders
from rsvpflow.sources.bus import read_bus
from rsvpflow.sources.tables import read_table


def bus_flat(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Flat records of the valid messages of the bus log.

    ``columns`` names the flat fields the job reads (all 23 by default); only
    the message keys behind them are converted by the parse.
    """
    return flatten_valid(validate_messages(read_bus(spark, folder), columns), columns)


def bus_latest(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Latest state of every RSVP id on the bus, for ``columns`` (all by default)."""
    wanted = None if columns is None else sorted({"id", *columns})
    return state.latest_state(bus_flat(spark, folder, wanted))


# Flat fields each family of jobs reads.
TOPIC_FIELDS = ["event_time", "group_topics"]
VENUE_FIELDS = ["id", "group_country", "venue_id", "venue_lon", "venue_lat"]
HEADCOUNT_FIELDS = ["event_id", "response", "guests"]


def archived_rows(spark: SparkSession, folder: str, archive_root: str | None = None) -> DataFrame:
    """The archive's lines split into their 23 text fields, with ``batch_dir``.

    Reads all text folders under ``archive_root`` if it is given, or else the folder's ``archive_lines``.
    """
    if archive_root:
        return archive_ops.archive_fields(read_archive_text(spark, archive_root))
    return archive_ops.archive_fields(read_table(spark, folder, "archive_lines").select("batch_dir", "line"))


# Parsing and validation


def message_validation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Accept or reject every bus record in one pass over the log.

    The verdicts are written once, partitioned by ``valid``: the
    ``valid=false`` partition is the quarantine table, holding each rejected
    record's reason, arrival time and raw text. The verdicts are returned
    from the written table, so the log is parsed only once.
    """
    path = output or run_folder(spark, "message_validation")
    validated = validate_messages(read_bus(spark, folder), [])
    rejected = F.col("reason").isNotNull()
    validated.select(
        "bus_partition",
        "bus_offset",
        "reason",
        F.when(rejected, F.col("bus_time")).alias("bus_time"),
        F.when(rejected, F.col("value")).alias("value"),
        (~rejected).alias("valid"),
    ).write.mode("errorifexists").partitionBy("valid").parquet(path)
    return spark.read.schema(VALIDATION_SCHEMA).parquet(path).select("bus_partition", "bus_offset", "valid", "reason")


# Declared, so that a log without rejected messages, or without any, reads back too.
VALIDATION_SCHEMA = "bus_partition INT, bus_offset BIGINT, reason STRING, bus_time TIMESTAMP, value STRING, valid BOOLEAN"


def quarantine_table(spark: SparkSession, validation_output: str) -> DataFrame:
    """The rejected records written by :func:`message_validation`."""
    verdicts = spark.read.schema(VALIDATION_SCHEMA).parquet(validation_output)
    return verdicts.where("NOT valid").select("bus_partition", "bus_offset", "bus_time", "reason", "value")


def quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the bus log and return its quarantine: every rejected record.

    One row per rejected bus record with its position, arrival time, reason
    and raw text, for inspecting and replaying bad messages.
    """
    output = run_folder(spark, "message_validation")
    message_validation(spark, folder, output)
    return quarantine_table(spark, output)


def rsvp_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid message as one flat typed record with its bus position."""
    return flatten_records(read_bus(spark, folder))


def latest_rsvp_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every RSVP id, merged column by column."""
    return bus_latest(spark, folder)


# Topics


def daily_hot_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Each event day's most frequent topic keyword, from the bus messages."""
    return topics.daily_hot_topic(bus_flat(spark, folder, TOPIC_FIELDS))


def daily_top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent keywords of each event day, ranked."""
    return topics.daily_top_keywords(bus_flat(spark, folder, TOPIC_FIELDS), 10)


def hot_topic_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each group country's hot topic per event day."""
    return topics.hot_topic_by_country(bus_flat(spark, folder, [*TOPIC_FIELDS, "group_country"]))


def message_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword occurrences of every valid message, in order."""
    return topics.message_keywords(bus_flat(spark, folder, TOPIC_FIELDS))


def trending_keywords_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Top five keywords of one-hour arrival windows sliding every ten minutes."""
    return topics.trending_keywords_sliding(bus_flat(spark, folder, ["group_topics"]))


def keyword_takeoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords whose daily number of archived RSVPs rose for good, with the day on which it did."""
    return trends.keyword_takeoffs(daily_keyword_counts(spark, folder))


def topic_set_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Archived rows per exact event time and topic list."""
    return topics.topic_set_counts(archived_rows(spark, folder))


def daily_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword occurrences per event day over the whole archive."""
    return topics.daily_keyword_counts(archived_rows(spark, folder))


def daily_hot_topic_job(
    spark: SparkSession, folder: str, output_root: str | None = None, archive_root: str | None = None
) -> DataFrame:
    """The daily job: hot topic per event day from the archive, published as a view.

    Reads the text folders that the streaming ingest writes if ``archive_root`` names
    them, or else the folder's ``archive_lines``. The result is a new snapshot under
    ``output_root``; the view ``daily_hot_topic`` and the serving view
    ``daily_hot_topic_keyword`` are switched to it only after the write succeeds.
    """
    rows = archived_rows(spark, folder, archive_root)
    root = output_root or run_folder(spark, "daily_hot_topic")
    snapshot = publish_snapshot(spark, topics.daily_hot_topic(rows), root, "daily_hot_topic")
    hot_topic_view(snapshot)
    return snapshot


# Venues


def us_venue_rsvps(spark: SparkSession, folder: str, country: str = venues.US) -> DataFrame:
    """Messages of groups in one country that name a venue."""
    return venues.us_venue_rsvps(bus_flat(spark, folder, VENUE_FIELDS), country).select(
        "bus_partition", "bus_offset", "batch_id", "id", "venue_id", "venue_lon", "venue_lat"
    )


def venue_counts_total(spark: SparkSession, folder: str) -> DataFrame:
    """US messages per venue coordinate pair over the whole log."""
    return venues.venue_counts_total(bus_flat(spark, folder, VENUE_FIELDS))


def venue_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """US messages per venue coordinate pair and arrival hour."""
    return venues.venue_counts_hourly(bus_flat(spark, folder, VENUE_FIELDS))


def venue_counts_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """US venue counts per archive folder, rebuilt from the archive."""
    return venues.venue_counts_from_archive(archived_rows(spark, folder))


def venue_hotspot_areas(spark: SparkSession, folder: str) -> DataFrame:
    """US venue points merged into areas of points at most 500 m apart, for a readable map."""
    on_map = F.col("event_lon").between(-180, 180) & F.col("event_lat").between(-90, 90)
    return areas.hotspot_areas(venue_counts_total(spark, folder).where(on_map))


def event_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """US venue messages and points per map tile of every zoom level."""
    return tiles.map_tiles(venue_counts_total(spark, folder))


def venue_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Places where the stored venue counts and the archive disagree: counts lost, or added twice."""
    lines = archive_ops.first_archived(read_table(spark, folder, "archive_lines").select("batch_dir", "line"))
    return venues.count_differences(spreading_by_location(spark, folder), archive_ops.typed_fields(archive_ops.archive_fields(lines)))


def venue_coordinate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Venue ids seen at more than one coordinate pair."""
    return venues.venue_coordinate_conflicts(bus_flat(spark, folder, VENUE_FIELDS))


def event_spreading_view(spark: SparkSession, folder: str) -> DataFrame:
    """Stored venue-count cells as the typed view ``events_spreading_rsvps``."""
    view = venues.spreading_view(read_table(spark, folder, "spreading_cells"))
    return register_view(view, "events_spreading_rsvps")


def hot_topic_keyword_view(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hot-topic cells as the typed view ``daily_hot_topic_keyword``."""
    from rsvpflow.functions.text import strict_int

    cells = read_table(spark, folder, "hot_topic_cells")
    view = cells.select(
        F.col("row_key").alias("rowkey"),
        "event_date",
        F.col("hot_topic").alias("hot_topic_keyword"),
        strict_int("occ_num").alias("occurance"),
    )
    return register_view(view, "daily_hot_topic_keyword")


def spreading_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Stored per-batch venue counts summed per coordinate pair."""
    return venues.spreading_by_location(venues.spreading_view(read_table(spark, folder, "spreading_cells")))


# Archive


def archive_render(spark: SparkSession, folder: str, archive_root: str | None = None) -> DataFrame:
    """Write the archive line of every valid message to the text folder of its 10-second arrival batch.

    Run again with the same ``archive_root``, it replaces the folders of the batches that the bus holds. Returns every
    line with its folder and bus position. The lines are rendered once, to a table from which both are read.
    """
    root = run_folder(spark, "archive_render")
    rendered = archive_ops.archive_render(bus_flat(spark, folder))
    rendered.write.parquet(f"{root}/lines")
    rendered = spark.read.schema(rendered.schema).parquet(f"{root}/lines")
    write_archive_folders(rendered, archive_root or f"{root}/archive")
    return rendered


def archive_read(spark: SparkSession, folder: str, archive_root: str | None = None) -> DataFrame:
    """The archive's lines read back into 23 text fields, from all folders under ``archive_root`` if it is given."""
    return archived_rows(spark, folder, archive_root)


def erase_members(spark: SparkSession, folder: str, members: DataFrame, output_root: str | None = None) -> DataFrame:
    """Rewrite the text archive and the keyed state without the members listed in ``members.mem_id``.

    The new archive goes to ``archive`` and the new state to ``state`` under ``output_root``, which must
    not exist yet. No listed member is written anywhere, not even in between. The old archive and state stay until
    their owner, once readers use the new ones, deletes them. Returns the lines of the new archive.
    """
    root = output_root or run_folder(spark, "erase_members")
    erasure.erase_from_state(read_table(spark, folder, "rsvp_cells"), members).write.parquet(f"{root}/state")
    lines = erasure.erase_from_archive(read_table(spark, folder, "archive_lines"), members)
    write_archive_folders(lines, f"{root}/archive")
    return lines


def archive_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines stored more than once."""
    return quality.archive_duplicate_lines(read_table(spark, folder, "archive_lines"))


def archive_compaction(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Compact the text archive into one typed table, partitioned by arrival day.

    Lines that a restart archived again are kept once (:func:`archive_ops.first_archived`).
    Lines that can't be read back, or lie in a folder that is no batch's, go to the table
    ``rejected`` beside it, with their folder. The archive itself stays as it is.
    """
    root = output_root or run_folder(spark, "archive_compaction")
    lines = read_table(spark, folder, "archive_lines").select("batch_dir", "line")
    lines.where(~archive_ops.is_whole()).write.mode("errorifexists").parquet(f"{root}/rejected")
    rows = archive_ops.typed_fields(archive_ops.archive_fields(archive_ops.first_archived(lines)))
    # Rebalancing gives each day few files of a good size, and splits a very large day.
    rows.hint("rebalance", "batch_day").write.mode("errorifexists").partitionBy("batch_day").parquet(f"{root}/lines")
    return spark.read.schema(rows.schema).parquet(f"{root}/lines").select(*rows.columns)


# Keyed state


def cells_to_flat(spark: SparkSession, folder: str) -> DataFrame:
    """The exported keyed state as typed flat records."""
    return state.cells_to_flat(read_table(spark, folder, "rsvp_cells"))


def keyed_state_after_bus(spark: SparkSession, folder: str) -> DataFrame:
    """The stored keyed state with every message of the bus log upserted."""
    latest = state.to_cells(bus_latest(spark, folder))
    return state.merge_cells(read_table(spark, folder, "rsvp_cells"), latest)


def state_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed-state rows that the bus inserts or changes, for change capture.

    Compares the stored state with the state after upserting every bus
    message (the keyed state the streaming ingest keeps), family by family.
    """
    stored = read_table(spark, folder, "rsvp_cells")
    return state.state_changes(stored, keyed_state_after_bus(spark, folder))


def state_from_archive(lines: DataFrame) -> DataFrame:
    """The latest flat state of every id in archive lines (``batch_dir``, ``line``)."""
    whole = lines.where(archive_ops.field_count("line") == len(FLAT_COLUMNS)).select("batch_dir", "line")
    rows = archive_ops.archive_fields(whole).where("id IS NOT NULL").select(
        "*",
        F.col("batch_dir").startswith("epoch=").alias("numbered"),
        F.regexp_extract("batch_dir", r"([0-9]+)$", 1).try_cast("bigint").alias("folder_number"),
        F.unix_millis(F.try_to_timestamp("mtime")).alias("modified"),
    )
    return state.latest_state(rows, order=["numbered", "folder_number", "modified"], with_meta=False, by_block=False)


def archive_broken_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines that cannot be read back, because they don't have exactly 23 fields."""
    return archive_ops.broken_lines(read_table(spark, folder, "archive_lines"))


def state_rebuild_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the keyed state from the text archive after the store is lost.

    Archived fields are already in the cell text formats, so each line is a
    set of cells; an archived ``null`` is a cell that was never written. The
    lines of an id merge column by column in archive order: the folder, then the
    line's own modification time inside a folder. Folders named by their time come
    before the numbered ones of the streaming ingest. A batch archived twice repeats
    identical lines and changes nothing. Lines without exactly 23 fields are
    left out (:func:`archive_broken_lines` lists them).

    The result has the keyed-state layout plus ``matches_store``: whether the
    rebuilt row equals the row of the last exported state (``rsvp_cells``),
    NULL for ids the export does not hold.
    """
    rows = state_from_archive(read_table(spark, folder, "archive_lines"))
    rebuilt = state.to_cells(rows)
    stored = read_table(spark, folder, "rsvp_cells").alias("s")
    same = F.lit(True)
    for family in FAMILY_NAMES:
        same = same & F.col(f"r.{family}").eqNullSafe(F.col(f"s.{family}"))
    return rebuilt.alias("r").join(stored, F.col("r.row_key") == F.col("s.row_key"), "left").select(
        "r.*", F.when(F.col("s.row_key").isNotNull(), same).alias("matches_store")
    )


# Attendance and members


def event_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Expected attendance of every event from the current RSVP state."""
    return attendance.event_headcount(bus_latest(spark, folder, HEADCOUNT_FIELDS))


def top_events_by_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 events with the largest expected attendance."""
    return attendance.top_events_by_headcount(
        attendance.event_headcount(bus_latest(spark, folder, HEADCOUNT_FIELDS)), 100
    )


def headcount_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Every past event's headcount on each day before its start."""
    return curves.headcount_curves(read_table(spark, folder, "event_calendar"), read_table(spark, folder, "rsvp_answers"))


def event_invitations(spark: SparkSession, folder: str) -> DataFrame:
    """The best-attended upcoming events of each member's groups that the member hasn't answered."""
    now = read_bus(spark, folder).select(F.unix_micros(F.max("bus_time"))).scalar()
    return invitations.event_invitations(bus_latest(spark, folder, [*HEADCOUNT_FIELDS, "event_time", "mem_id", "group_id"]), now)


def city_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """RSVPs and expected guests per group location."""
    return attendance.city_attendance(
        bus_latest(spark, folder, ["group_country", "group_state", "group_city", "response", "guests"])
    )


def member_rsvp_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per member: RSVPs, yes answers and distinct events in the current state."""
    return attendance.member_rsvp_counts(bus_latest(spark, folder, ["mem_id", "response", "event_id"]))


def response_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Answer changes of every RSVP updated on the bus."""
    return attendance.response_changes(bus_flat(spark, folder, ["id", "response"]))


def rsvp_answer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every RSVP's answers with the time each was valid, for reports as of any past time."""
    return history.answer_history(bus_flat(spark, folder, ["id", "response", "guests", "event_id"]))


def group_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per group: messages, distinct RSVPs, members and events."""
    return attendance.group_activity(bus_flat(spark, folder, ["id", "group_id", "mem_id", "event_id"]))


def member_rsvp_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Members' activity sessions separated by more than 30 minutes of silence."""
    return sessions.member_rsvp_sessions(bus_flat(spark, folder, ["id", "mem_id"]), 30)


# Data quality and operations


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages that arrived more than an hour after their mtime."""
    return quality.late_arrivals(bus_flat(spark, folder, ["id", "mtime"]))


def resend_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Message texts carried more than once."""
    return quality.resend_duplicates(read_bus(spark, folder))


def reject_reason_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per arrival day and reason."""
    return quality.reject_reason_daily(validate_messages(read_bus(spark, folder), []))


def message_fields_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The fields and types that the bus messages carry each day, to notice new, missing or changed ones."""
    return fields.message_fields_daily(read_bus(spark, folder))


def country_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Country spellings that differ only by case or surrounding spaces."""
    return quality.country_variants(bus_flat(spark, folder, ["group_country"]))


def daily_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily operations summary of the bus."""
    validated = validate_messages(read_bus(spark, folder), ["id"])
    return quality.daily_ingest_summary(validated, flatten_valid(validated, ["id"]))


# Approximate answers


def approx_distinct_members_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct members per event day."""
    return sketches.approx_distinct_members_per_day(bus_flat(spark, folder, ["event_time", "mem_id"]))


def approx_distinct_rsvps_per_event(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct RSVPs per event."""
    return sketches.approx_distinct_rsvps_per_event(bus_flat(spark, folder, ["id", "event_id"]))


def approx_keyword_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords with at least 0.1% of all keyword occurrences."""
    return sketches.keyword_heavy_hitters(bus_flat(spark, folder, ["group_topics"]), 0.001)


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of answer lead time per country."""
    return sketches.approx_lead_time_quantiles(
        bus_flat(spark, folder, ["group_country", "mtime", "event_time"])
    )
