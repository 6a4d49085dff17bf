from pyspark.sql import functions as F

from contrail.session import checkpoint_dir, stable


def test_checkpoint_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir(spark).startswith("file:" + configured) or configured in checkpoint_dir(spark)


def test_stable_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(0, 1000).withColumn("x", F.col("id") % 7).groupBy("x").count()
    kept = stable(df)
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan
    assert sorted(r["count"] for r in kept.collect()) == sorted(r["count"] for r in df.collect())
