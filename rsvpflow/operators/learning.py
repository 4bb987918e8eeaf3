"""Models over the RSVP state: answer prediction, topic clusters and headcount forecasts.

All training runs on Spark ML estimators, which fit with distributed
aggregations over the partitions; nothing is collected to the driver but the
fitted coefficients and centres.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.functions.text import topic_keywords
from rsvpflow.plans.storage import materialize

_MS_PER_HOUR = 3_600_000.0
_MS_PER_DAY = 86_400_000
KEYWORD_SLOTS = 1 << 14


def _epoch_ms(iso_text: str):
    """Epoch ms of an ISO-8601 UTC text column, NULL for '' or NULL."""
    return F.unix_millis(F.try_to_timestamp(F.col(iso_text)))


def _category(name: str):
    """A text column as a category label; NULL and '' get names of their own."""
    c = F.col(name)
    return F.when(c.isNull(), F.lit("<null>")).when(c == "", F.lit("<empty>")).otherwise(F.concat(F.lit("="), c))


def answer_features(latest: DataFrame) -> DataFrame:
    """Numeric and categorical features of latest-state rows (the answer itself excluded)."""
    lead = (_epoch_ms("event_time") - _epoch_ms("mtime")) / F.lit(_MS_PER_HOUR)
    return latest.select(
        "id",
        "response",
        F.col("guests").cast("double").alias("f_guests"),
        F.log1p(F.col("updates").cast("double")).alias("f_updates"),
        F.coalesce(F.sign(lead) * F.log1p(F.abs(lead)), F.lit(0.0)).alias("f_lead"),
        F.when(lead.isNull(), 1.0).otherwise(0.0).alias("f_no_lead"),
        F.when(F.col("venue_id").isNull(), 1.0).otherwise(0.0).alias("f_no_venue"),
        F.when(F.col("event_id").isNull(), 1.0).otherwise(0.0).alias("f_no_event"),
        _category("visibility").alias("c_visibility"),
        _category("group_country").alias("c_country"),
    )


def answered_rows(latest: DataFrame) -> DataFrame:
    """Latest-state rows answered ``yes`` or ``no``, with features and ``label`` (1 for yes)."""
    rows = answer_features(latest.filter(F.col("response").isin("yes", "no")))
    return rows.withColumn("label", (F.col("response") == "yes").cast("double"))


def fit_response_model(rows: DataFrame, reg_param: float = 1e-4):
    """Fit the answer model on :func:`answered_rows` output."""
    categorical = ["c_visibility", "c_country"]
    numeric = ["f_guests", "f_updates", "f_lead", "f_no_lead", "f_no_venue", "f_no_event"]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=categorical, outputCols=[c + "_i" for c in categorical], handleInvalid="keep"),
            OneHotEncoder(inputCols=[c + "_i" for c in categorical], outputCols=[c + "_v" for c in categorical]),
            VectorAssembler(inputCols=numeric + [c + "_v" for c in categorical], outputCol="features"),
            LogisticRegression(maxIter=25, tol=1e-6, regParam=reg_param, fitIntercept=True),
        ]
    )
    return pipeline.fit(rows)


def score_responses(model, rows: DataFrame) -> DataFrame:
    """``(id, p_yes)`` for :func:`answered_rows` output."""
    return model.transform(rows).select("id", vector_to_array("probability")[1].alias("p_yes"))


def response_prediction(latest: DataFrame, reg_param: float = 1e-4) -> DataFrame:
    """Probability that each answered RSVP's current answer is ``yes``.

    A logistic regression with an intercept, fitted on every answered RSVP.
    The fit starts from the constant prediction (zero weights, intercept at
    the log-odds of ``yes``) and every step lowers the objective, so its mean
    log loss is never above that of predicting the overall share of ``yes``,
    however few iterations it runs.
    """
    # Every fitting pass reads these rows; compute them once.
    rows = materialize(answered_rows(latest))
    return score_responses(fit_response_model(rows, reg_param), rows)


def group_topic_clusters(flat: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster groups by the keywords of their topic lists.

    A group's keywords come from its most recent topic list on the bus. Each
    group becomes a normalised vector of hashed keywords and k-means groups
    them; ``cluster_keywords`` lists the five keywords most common among a
    cluster's groups.
    """
    present = F.col("group_id").isNotNull() & (F.col("group_id") != "")
    order = F.struct("bus_time", "bus_partition", "bus_offset")
    groups = flat.filter(present & F.col("group_topics").isNotNull()).groupBy("group_id").agg(
        F.max_by("group_topics", order).alias("group_topics")
    )
    groups = materialize(groups.withColumn("keywords", topic_keywords("group_topics")))
    # Hashing needs no vocabulary, so no keyword is left out and none is gathered on the driver.
    vectorizer = HashingTF(inputCol="keywords", outputCol="counts", binary=True, numFeatures=KEYWORD_SLOTS)
    pipeline = Pipeline(
        stages=[
            vectorizer,
            Normalizer(inputCol="counts", outputCol="features"),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    clustered = pipeline.fit(groups).transform(groups).select("group_id", F.col("cluster").cast("int"), "keywords")
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    words = (
        clustered.select("cluster", "group_id", F.explode(F.array_distinct("keywords")).alias("keyword"))
        .groupBy("cluster", "keyword")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = Window.partitionBy("cluster").orderBy(F.col("n").desc(), F.col("keyword").asc())
    top = (
        words.withColumn("r", F.row_number().over(best))
        .filter(F.col("r") <= 5)
        .groupBy("cluster")
        .agg(F.sort_array(F.collect_list(F.struct("r", "keyword"))).alias("top"))
        .select("cluster", F.col("top.keyword").alias("cluster_keywords"))
    )
    return clustered.join(sizes, "cluster").join(top, "cluster", "left").select(
        "group_id", "cluster", "cluster_size", "cluster_keywords"
    )


def _people():
    """People that an answer brings: a ``yes`` counts for the member and their guests."""
    return F.when(F.col("response") == "yes", 1 + F.coalesce(F.col("guests"), F.lit(0))).otherwise(0)


def past_headcounts(calendar: DataFrame, answers: DataFrame) -> DataFrame:
    """Headcounts of past events as they stood whole days before the start, with the final one.

    One row per event and number of days (``lead_days``) since its announcement; only
    answers before the start count, and an RSVP counts with its latest answer.
    """
    changes = Window.partitionBy("event_id", "rsvp_id").orderBy("answered_at", "answer_id")
    people = _people()
    change = answers.withColumn("change", people - F.coalesce(F.lag(people).over(changes), F.lit(0)))
    days = lambda t: F.floor((F.unix_millis("starts_at") - F.unix_millis(t)) / _MS_PER_DAY).cast("int")
    events = calendar.select("event_id", "starts_at", F.greatest(days("announced_at"), F.lit(0)).alias("days"))
    daily = (
        change.join(events, "event_id")
        .where("answered_at <= starts_at")
        .groupBy("event_id", F.least("days", days("answered_at")).alias("lead_days"))
        .agg(F.sum("change").alias("change"))
    )
    grid = events.select("event_id", F.explode(F.sequence(F.lit(0), "days")).alias("lead_days"))
    event = Window.partitionBy("event_id")
    total = F.sum(F.coalesce("change", F.lit(0)))
    return grid.join(daily, ["event_id", "lead_days"], "left").select(
        "event_id",
        "lead_days",
        total.over(event.orderBy(F.col("lead_days").desc())).alias("headcount"),
        total.over(event).alias("final_headcount"),
    )


def headcount_growth(past: DataFrame) -> DataFrame:
    """Per ``lead_days``, the ``growth`` from the headcount then to the final one.

    It is the factor with the smallest total absolute error over the past events: the
    median of their growths, weighted by headcount. Growths are rounded to hundredths, so
    that only a bounded number of different ones is kept.
    """
    ratio = F.round(F.col("final_headcount") / F.col("headcount"), 2)
    return past.where("headcount > 0").groupBy("lead_days").agg(
        F.percentile(ratio, 0.5, F.col("headcount")).alias("growth")
    )


def attendance_forecast(state_rows: DataFrame, as_of_ms, growth: DataFrame) -> DataFrame:
    """Forecast the final headcount of events after ``as_of_ms`` from their RSVPs so far.

    ``state_rows`` are typed latest-state rows (one per RSVP). The forecast is the current
    headcount times the ``growth`` (:func:`headcount_growth`) that past events had from
    as many days before their start; events further ahead than any of them take the growth
    of the longest lead.
    """
    rows = state_rows.filter(F.col("event_id").isNotNull() & (F.col("event_id") != ""))
    events = rows.groupBy("event_id").agg(
        F.max(_epoch_ms("event_time")).alias("event_ms"), F.sum(_people()).cast("bigint").alias("current_headcount")
    )
    lead = F.floor((F.col("event_ms") - as_of_ms) / F.lit(_MS_PER_DAY)).cast("int")
    longest = growth.agg(F.max("lead_days")).scalar()
    events = events.filter(F.col("event_ms") > as_of_ms).select("*", lead.alias("ahead"), F.least(lead, longest).alias("lead_days"))
    return events.join(growth, "lead_days", "left").select(
        "event_id",
        F.timestamp_millis("event_ms").alias("event_time"),
        F.col("ahead").alias("lead_days"),
        "current_headcount",
        (F.col("current_headcount") * F.coalesce("growth", F.lit(1.0))).alias("forecast_headcount"),
    )
