"""Test the skew-aware join and repartitioning helpers."""

from pyspark.sql.functions import count_distinct, spark_partition_id

from tabwright.llm import frames
from tests.helpers import rows


def test_lookup_join_avoids_skew_for_matched_and_unmatched_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 500)
    df = spark.range(0, 300, 1, 4).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(200).selectExpr("nullif(id, 0) AS key", "id + 1000 AS fact")
    joined_df = frames.left_join_lookup(df, lookup_df, "key").withColumn(
        "task", spark_partition_id()
    )
    expected = [
        (i, [None, i + 1000 if i < 200 else None, 1000][i % 3]) for i in range(300)
    ]
    assert rows(joined_df.select("id", "fact")) == expected
    partitions_per_key = joined_df.groupBy("key").agg(
        count_distinct("task").alias("tasks")
    )
    assert rows(partitions_per_key.filter("tasks > 1")) == [(None, 4), (-1, 4)]
    assert frames.left_join_lookup(df.limit(0), lookup_df, "key").isEmpty()


def test_repartitions_scan_of_few_files_only_within_size_limits(
    spark, tmp_path, monkeypatch
):
    spark.range(0, 5_000, 1, 1).write.parquet(str(tmp_path / "one"))
    df = spark.read.parquet(str(tmp_path / "one"))
    cores = spark.sparkContext.defaultParallelism
    assert frames.repartition_if_few_files(df) is df
    monkeypatch.setattr(frames, "MIN_TASK_BYTES", 10)
    repartitioned_df = frames.repartition_if_few_files(df)
    assert repartitioned_df.select(spark_partition_id()).distinct().count() == (
        cores if cores > 2 else 1
    )
    assert rows(repartitioned_df) == rows(df)
    monkeypatch.setattr(frames, "MAX_SPREAD_BYTES", 10)
    assert frames.repartition_if_few_files(df) is df
