"""Version history, code repair, monthly features, forecasts and request support: laws and small made-up cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightlens.ml import encoding
from flightlens.operators import ranking
from flightlens.plans import dashboard, features, models
from flightlens.plans.tables import FlightTables
from flightlens.session import fresh_dir
from flightlens.sources.tables import FLIGHT_NAMES


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_history_gives_the_flights_as_they_stood(spark, sf0001):
    t = FlightTables(spark, sf0001)
    history = features.flights_version_history(spark, sf0001)
    assert _rows(history.where("is_current").select(*FLIGHT_NAMES)) == _rows(t.current().select(*FLIGHT_NAMES))
    time = t.flights().agg(F.expr("percentile_approx(LOADED_AT, 0.6)")).first()[0]
    then = features.flights_version_history(spark, sf0001, as_of=time)
    landed = t.flights().where(F.col("LOADED_AT") <= F.lit(time))
    from flightlens.operators.legs import current_legs
    assert _rows(then.select(*FLIGHT_NAMES)) == _rows(current_legs(landed).select(*FLIGHT_NAMES))


def test_every_leg_is_in_one_store(spark, sf001):
    good, bad = fresh_dir(spark, "good"), fresh_dir(spark, "bad")
    decided = features.flight_code_cleanup(spark, sf001, good, bad)
    accepted, rejected = spark.read.parquet(good), spark.read.parquet(bad)
    legs = FlightTables(spark, sf001).current().select("LEG_ID")
    assert _rows(accepted.select("LEG_ID").union(rejected.select("LEG_ID"))) == _rows(legs)
    assert _rows(accepted.select("LEG_ID", "ORIGIN", "DEST")) == _rows(
        decided.where("accepted").select("LEG_ID", F.col("origin_code").alias("ORIGIN"), F.col("dest_code").alias("DEST")))
    assert rejected.where("reason is null").isEmpty() and not rejected.isEmpty()


def test_months_are_read_alone(spark, sf0001):
    some = features.feature_table_partitioned_by_month(spark, sf0001, months=[6, 7])
    assert {r[0] for r in some.select("FL_DATE_MONTH").distinct().collect()} == {6, 7}
    assert all("FL_DATE_MONTH=" in f for f in some.inputFiles())


def test_running_totals_equal_plain_sums(spark):
    values = [(None, 4)] + [(i * 7919 % 1000, i % 5) for i in range(1000)]
    df = spark.createDataFrame(values, "k int, w int").repartition(5)
    found = {r.k: r.total for r in ranking.with_running_total(df, ["k"], "total", F.col("w")).collect()}
    total = 0
    for k, w in sorted(values, key=lambda v: (v[0] is not None, v[0])):
        assert found[k] == total
        total += w


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 9, 40])
def test_value_at_a_quantile_is_that_of_the_sorted_list(spark, n):
    traffic = [i * 37 % 11 for i in range(n)]
    stats = spark.createDataFrame([(v,) for v in traffic], "total_traffic bigint")
    assert ranking.value_at(stats, "total_traffic", 0.75) == sorted(traffic)[int(n * 0.75)]


def test_encoders_take_very_many_codes(spark, tmp_path):
    df = spark.range(250_000).select(F.col("id").alias("LEG_ID"), F.format_string("C%06d", "id").alias("code"),
                                     (F.col("id") % 7).cast("double").alias("y"))
    codes = encoding.fit_ordinal_encoder(df, {"all": ["code"]})
    codes.write().save(str(tmp_path / "codes"))
    again = encoding.OrdinalEncoderModel.load(str(tmp_path / "codes"))
    assert again.transform(df).where("code_CODE <> LEG_ID or code_CODE is null").isEmpty()
    unknown = again.transform(spark.createDataFrame([("x",), (None,)], "code string")).collect()
    assert [r.code_CODE for r in unknown] == [None, None]
    target = encoding.fit_ordered_target_model(df, ["code"], "y")
    assert target.transform(df).where("code_TS is null").isEmpty()


def test_forecast_equals_request_scoring(spark, sf0001):
    forecast = models.timetable_delay_forecast(spark, sf0001)
    legs = FlightTables(spark, sf0001).current().dropna(subset=["ORIGIN", "DEST", "OP_CARRIER", "CRS_DEP_TIME"])
    assert forecast.agg(F.sum("flights")).first()[0] == legs.count()
    keys = ["origin", "dest", "carrier", "month", "day_of_week", "dep_minutes"]
    plain = forecast.where("dep_minutes < 1440 and origin rlike '^[A-Z]+$' and dest rlike '^[A-Z]+$'").orderBy(*keys).limit(200)
    body = F.to_json(F.struct("origin", "dest", "carrier", "month", "day_of_week", (F.col("day_of_week") >= 5).cast("int").alias("is_weekend"),
                              F.format_string("%d:%02d", F.floor(F.col("dep_minutes") / 60), F.col("dep_minutes") % 60).alias("dep_time")))
    rows = [(i, r.body, r.delay_min, r.category) for i, r in enumerate(plain.select(body.alias("body"), "delay_min", "category").collect())]
    asked = spark.createDataFrame([r[:2] for r in rows], "REQUEST_ID long, BODY string")
    scored = {r.REQUEST_ID: (r.delay_min, r.category) for r in models.score_requests(models.selected_duration_model(spark, sf0001), asked).collect()}
    assert scored == {i: (delay, category) for i, _, delay, category in rows}


def test_lookups_of_unknown_keys(spark, sf0001):
    assert dashboard.airport_route_lookup(spark, sf0001, airport="jfk ").isEmpty()
    rows = dashboard.delay_causes_lookup(spark, sf0001, carrier="No such carrier", month=3).collect()
    assert len(rows) == 5 and all(r.volume == 0 and r.delay == 0 for r in rows)


def test_holdout_legs_without_inputs_are_scored(spark, odd_dir):
    from flightlens.ml import training
    rows = models.late_rows(spark, odd_dir)
    test = rows.where("is_test")
    model = training.fit_late_forest(rows.where("not is_test"), models.airport_carrier_codes(rows, unknown=-1))
    scored = training.score_late(model, test)
    assert scored.where("probability_late between 0 and 1").count() == test.count()
