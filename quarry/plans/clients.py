"""Models over access-log clients: bot scoring, behaviour clusters, traffic forecast."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.weblog import utc_day
from quarry.operators import clients as cl
from quarry.operators import weblog as wl
from quarry.operators.staging import Stage
from quarry.plans import weblog
from quarry.session import checkpoint_dir
from quarry.sources import tables

# Labeled clients whose label was set in the first 18 seconds of a minute are
# held out from training and used only to measure the model.
HOLDOUT_BELOW_SECOND = 18
MIN_HOLDOUT_LINES = 10


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = weblog.lines(spark, tables_dir)
    return cl.client_features(wl.parse_access_log(lines), wl.lenient_parse(lines))


def bot_client_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """``ip, score, is_bot`` for every client of a valid (strict-grammar) line.

    The model learns from the lines of labeled clients outside the hold-out
    set (all their log lines, combined-format ones included, so user agents
    count) and is saved as a Parquet table to ``<model_dir>/model``.  A
    one-row report with the balanced accuracy on hold-out clients with at
    least ten valid lines goes to ``<model_dir>/report``.  Without
    ``model_dir`` both go to a new folder below the checkpoint folder.
    """
    model_dir = model_dir or f"{checkpoint_dir(spark).rstrip('/')}/quarry-models/bot-classifier-{uuid.uuid4().hex}"
    stage = Stage(spark, "client-counts")
    lines = weblog.lines(spark, tables_dir)
    counts = stage.write(cl.client_line_counts(cl.line_features(wl.lenient_parse(lines))))
    valid = wl.parse_access_log(lines).groupBy("ip").agg(F.count("*").alias("_valid"))
    clients = stage.write(counts.join(valid, "ip"))
    labels = tables.client_labels(spark, tables_dir).select(
        F.col("client").alias("ip"), F.col("is_bot").cast("double").alias("label"),
        (F.second("labeled_at") < HOLDOUT_BELOW_SECOND).alias("_holdout"))
    train = counts.join(labels.where(~F.col("_holdout")), "ip")
    model = cl.train_bot_model(train)
    model.write.mode("overwrite").parquet(f"{model_dir}/model")
    model = spark.read.parquet(f"{model_dir}/model")

    scored = cl.score_clients(model, clients).join(clients.select("ip", "_valid"), "ip")
    holdout = (scored.where(F.col("_valid") >= MIN_HOLDOUT_LINES)
               .join(labels.where(F.col("_holdout")), "ip"))
    report = spark.createDataFrame(
        [(cl.balanced_accuracy(holdout), holdout.count(), train.count())],
        "holdout_balanced_accuracy double, holdout_clients bigint, training_clients bigint")
    report.coalesce(1).write.mode("overwrite").json(f"{model_dir}/report")
    return scored.select("ip", "score", (F.col("score") >= 0.5).alias("is_bot"))


def client_behaviour_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """``ip, cluster`` and the behaviour features that placed it there."""
    stage = Stage(spark, "cluster-features")
    features = stage.write(_features(spark, tables_dir))
    return cl.behaviour_clusters(features, k)


# Days after which a day's traffic counts half as much for the forecast.
HALF_LIFE_DAYS = 7.0


def next_day_requests(records: DataFrame, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """``location, hour, forecast_requests`` for each UTC hour of the day after the last day of ``records``.

    The forecast for an hour of the day is the mean of that hour's requests
    over all days so far, recent days weighing more and an hour without
    requests counting as zero.  The last day is the latest with at least a
    tenth of the usual day's traffic, so a few records with a wrong date do
    not move it.  Every location gets a forecast, and records without one
    count for ``unknown``.
    """
    hourly = (records.where(F.col("ts").isNotNull())
              .select(F.coalesce("location", F.lit("unknown")).alias("location"), utc_day("ts").alias("day"),
                      F.floor(F.pmod(F.unix_seconds("ts"), F.lit(86400)) / 3600).cast("int").alias("h"))
              .groupBy("location", "day", "h").agg(F.count("*").alias("requests")))
    hourly = Stage(records.sparkSession, "hourly-requests").write(hourly)
    days = hourly.groupBy("day").agg(F.sum("requests").alias("n"))
    usual = days.agg(F.percentile("n", F.lit(0.5), F.col("n"))).scalar()
    span = days.where(F.col("n") >= usual / 10).agg(
        F.max("day").alias("last"), (F.date_diff(F.max("day"), F.min("day")) + 1).alias("days")).first()
    fade = 0.5 ** (1 / half_life_days)
    weights = (1 - fade ** (span.days or 1)) / (1 - fade)
    last = F.lit(span.last).cast("date")
    sums = hourly.where(F.col("day") <= last).groupBy("location", "h").agg(
        F.sum(F.col("requests") * F.pow(F.lit(fade), F.date_diff(last, "day"))).alias("_s"))
    grid = hourly.select("location").distinct().select(
        "location", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    next_day = F.unix_date(F.date_add(last, 1)).cast("bigint")
    return (grid.join(sums, ["location", "h"], "left")
            .select("location", F.timestamp_seconds(next_day * 86400 + F.col("h") * 3600).alias("hour"),
                    (F.coalesce("_s", F.lit(0.0)) / weights).alias("forecast_requests")))


def request_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests to expect per location in each UTC hour of the next day, from all past traffic."""
    records = weblog.records(spark, tables_dir, "ip", "ts")
    return next_day_requests(wl.with_location(records, tables.ip_locations(spark, tables_dir)))
