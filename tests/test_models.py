"""Bot scoring hold-out accuracy, clusters and the hourly forecast."""

import glob
import json
import os

from pyspark.sql import functions as F

from quarry.operators import weblog as wl
from quarry.plans import clients, weblog
from quarry.sources import tables


def _tables(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_bot_classifier_reaches_holdout_bar(spark, scratch):
    for scale in ("sf0.01", "sf0.1"):
        model_dir = os.path.join(scratch, scale)
        scored = clients.bot_client_classifier(spark, _tables(scale), model_dir)
        rows = scored.collect()
        clients_of_valid_lines = weblog.records(spark, _tables(scale)).select("ip").distinct().count()
        assert len(rows) == clients_of_valid_lines == len({r.ip for r in rows})
        assert all(0.0 <= r.score <= 1.0 and r.is_bot == (r.score >= 0.5) for r in rows)
        with open(glob.glob(os.path.join(model_dir, "report", "*.json"))[0]) as f:
            report = json.load(f)
        assert report["holdout_balanced_accuracy"] >= 0.80, (scale, report)
        assert os.path.isdir(os.path.join(model_dir, "model"))


def test_clusters_cover_every_client(spark):
    got = clients.client_behaviour_clusters(spark, _tables("sf0.01")).collect()
    assert len(got) == weblog.records(spark, _tables("sf0.01")).select("ip").distinct().count()
    assert 2 <= len({r.cluster for r in got}) <= 6


def test_forecast_has_24_hours_per_location(spark):
    rows = clients.request_volume_forecast(spark, _tables("sf0.01")).collect()
    per_location = {}
    for r in rows:
        per_location.setdefault(r.location, set()).add(r.hour)
        assert r.forecast_requests >= 0
    assert all(len(h) == 24 for h in per_location.values())
    assert len({h for hs in per_location.values() for h in hs}) == 24


def test_forecast_beats_the_day_before(spark):
    """The last full day, forecast from the days before it, against repeating the day before."""
    records = wl.with_location(weblog.records(spark, _tables("sf0.1"), "ip", "ts"), tables.ip_locations(spark, _tables("sf0.1")))
    day = F.to_date("ts")
    records = records.select(F.coalesce("location", F.lit("unknown")).alias("location"), "ts").where("ts is not null").cache()
    *_, before, last = sorted(r.day for r in records.groupBy(day.alias("day")).count().where("count > 1000").collect())

    def volumes(on):
        rows = records.where(day == on).groupBy("location", F.hour("ts").alias("h")).count().collect()
        return {(r.location, r.h): r["count"] for r in rows}

    rows = clients.next_day_requests(records.where(day < last)).collect()
    assert {r.hour.date() for r in rows} == {last}
    truth, repeated = volumes(last), volumes(before)
    forecast = {(r.location, r.hour.hour): r.forecast_requests for r in rows}
    keys = truth.keys() | forecast.keys() | repeated.keys()
    error = lambda guess: sum(abs(guess.get(k, 0) - truth.get(k, 0)) for k in keys)
    assert error(forecast) < error(repeated)


def test_forecast_keeps_quiet_locations_and_its_day_despite_stray_dates(spark):
    sent = [("a", f"2024-03-{d:02} 05:10:00", 40) for d in range(1, 21)]
    rows = [*sent, ("quiet", "2024-03-01 07:00:00", 1), ("a", "2031-01-01 00:00:00", 1)]
    records = (spark.createDataFrame(rows, "location string, at string, n int")
               .select("location", F.col("at").cast("timestamp").alias("ts"), F.explode(F.sequence(F.lit(1), "n"))))
    got = {(r.location, r.hour.isoformat()): r.forecast_requests for r in clients.next_day_requests(records).collect()}
    assert len(got) == 48 and {hour[:10] for _, hour in got} == {"2024-03-21"}
    assert abs(got["a", "2024-03-21T05:00:00"] - 40) < 1e-9
    assert got["quiet", "2024-03-21T07:00:00"] > 0 == got["quiet", "2024-03-21T08:00:00"]
    assert clients.next_day_requests(records.limit(0)).collect() == []
