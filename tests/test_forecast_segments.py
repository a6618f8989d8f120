"""Forecasts and segments: shape and sanity on the small table set."""

from pyspark.sql import functions as F

from tallyhouse import jobs
from tests.conftest import scale_dir


def test_forecast_covers_every_city_for_each_step(spark):
    folder = scale_dir("sf0.001")
    out = jobs.forecast_city_monthly_revenue(spark, folder, horizon=3)
    cities = jobs.monthly_revenue_by_city(spark, folder).select("city_id").distinct().count()
    per_city = out.groupBy("city_id").agg(F.sort_array(F.collect_list("months_ahead")).alias("steps")).collect()
    assert len(per_city) == cities
    assert all(r["steps"] == [1, 2, 3] for r in per_city)
    assert out.where(F.col("forecast_revenue") < 0).count() == 0


def test_segments_label_every_active_salesman(spark):
    folder = scale_dir("sf0.001")
    seg = jobs.salesman_segments(spark, folder, k=3)
    active = jobs.salesman_activity_span(spark, folder).count()
    assert seg.count() == active
    assert {r["segment"] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2}
