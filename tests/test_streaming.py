import os

import pytest
from pyspark.sql import functions as F

from contrail.operators import records as R
from contrail.plans import reports as RP
from contrail.sources import tables as T
from contrail.streaming import jobs as J


def _land(df, landing, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, name))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _record_parts(spark, odd):
    records = T.flight_records(spark, odd)
    cut = "2021-06-01"
    return (records, records.filter(F.col("loaded_at") < F.lit(cut).cast("timestamp_ntz")),
            records.filter(F.col("loaded_at") >= F.lit(cut).cast("timestamp_ntz")))


def test_route_stats_stream_equals_batch(spark, odd, scratch_dir):
    records, first, second = _record_parts(spark, odd)
    landing, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ck"))
    _land(first, landing, "a")
    J.route_stats_stream(spark, os.path.join(landing, "*"), records.schema, out, ck)
    _land(second, landing, "b")
    J.route_stats_stream(spark, os.path.join(landing, "*"), records.schema, out, ck)
    got = J.current_route_stats(spark, out)
    want = RP.route_delay_history(records)
    assert _same(got.select("origin", "dest", "flights"), want.select("origin", "dest", "flights"))
    diff = got.join(want, ["origin", "dest"]).filter(
        F.abs(got["hist_route_delay"] - want["hist_route_delay"]) > 1e-9)
    assert diff.count() == 0


def test_daily_origin_stream_applies_closing_rule(spark, odd, scratch_dir):
    records, first, second = _record_parts(spark, odd)
    landing, out, ck = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ck"))
    _land(first, landing, "a")
    J.daily_origin_stream(spark, os.path.join(landing, "*"), records.schema, out, ck)
    _land(second, landing, "b")
    J.daily_origin_stream(spark, os.path.join(landing, "*"), records.schema, out, ck)
    deadline = F.date_add("fl_date", 60).cast("timestamp_ntz")
    usable = records.filter(~F.isnan("dep_delay"))
    counted = usable.filter(F.col("loaded_at") < deadline).withColumn("d", F.coalesce("dep_delay", F.lit(0.0)))
    want = counted.groupBy("origin", "fl_date").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("d").alias("avg_delay"),
        F.count_if(F.col("d") >= 15).alias("delayed"))
    got = J.daily_origin_result(spark, out)
    assert _same(got.select("origin", "fl_date", "flights", "delayed"),
                 want.select("origin", "fl_date", "flights", "delayed"))
    assert J.too_late_rows(spark, out) == usable.count() - counted.count()
    closed = spark.read.parquet(os.path.join(out, "closed"))
    assert closed.groupBy("origin", "fl_date").count().filter("count > 1").count() == 0


def test_upsert_stream_equals_batch_merge(spark, odd, scratch_dir):
    records, first, second = _record_parts(spark, odd)
    landing, table, ck = (os.path.join(scratch_dir, x) for x in ("landing", "legs", "ck"))
    _land(first, landing, "a")
    J.upsert_legs_stream(spark, os.path.join(landing, "*"), records.schema, table, ck)
    _land(second, landing, "b")
    J.upsert_legs_stream(spark, os.path.join(landing, "*"), records.schema, table, ck)
    got = J.MT.current_leg_table(spark, table)
    assert _same(got, R.latest_versions(records))
