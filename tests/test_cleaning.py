import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted
from tests.sample_rows import week
from weektally.operators.columns import SchemaError
from weektally.quality.cleaning import clean_load
from weektally.sources.tables import read_table


def test_every_row_is_written_unchanged_to_clean_or_quarantine(
    spark, awkward_dir, tmp_path
):
    connections_df = read_table(spark, awkward_dir, "connections")
    clean_df, quarantine_df = clean_load(connections_df.repartition(5), str(tmp_path))
    assert collect_sorted(
        clean_df.union(quarantine_df.drop("outcome"))
    ) == collect_sorted(connections_df)
    partition_df = spark.read.parquet(
        f"{tmp_path}/checked.parquet/zone=clean/week_end={week(25)}"
    )
    assert (
        partition_df.count()
        == partition_df.select("account_id", "app_id").distinct().count()
        > 0
    )


def test_cleaning_is_idempotent_and_overwrites_both_outputs(
    spark, awkward_dir, tmp_path
):
    clean_df, _ = clean_load(
        read_table(spark, awkward_dir, "connections"), str(tmp_path)
    )
    expected = collect_sorted(clean_df)
    clean_df, quarantine_df = clean_load(clean_df, str(tmp_path))
    assert (collect_sorted(clean_df), collect_sorted(quarantine_df)) == (expected, [])


def test_schema_mismatch_raises_before_writing(spark, awkward_dir, tmp_path):
    connections_df = read_table(spark, awkward_dir, "connections")
    with pytest.raises(SchemaError, match="active is string"):
        clean_load(
            connections_df.withColumn("active", F.col("active").cast("string")),
            str(tmp_path),
        )
    assert list(tmp_path.iterdir()) == []


def test_rerun_removes_stale_week_partitions(spark, awkward_dir, tmp_path, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    connections_df = read_table(spark, awkward_dir, "connections")
    for week_number in (24, 25):
        outputs = clean_load(
            connections_df.filter(F.col("week_end") == week(week_number)), str(tmp_path)
        )
    assert {row.week_end for df in outputs for row in df.collect()} == {week(25)}
