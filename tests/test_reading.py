from pyspark.sql import functions as F

from courtline.operators.leaders import team_directory
from courtline.sources.tables import spread
from courtline.streaming import jobs as sj

from helpers import log_df


def in_many_splits(spark, df, path):
    """Write one file with a single row group and read it in more splits than there are cores."""
    df.coalesce(1).write.parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    return spark.read.parquet(path)


def test_rows_of_one_row_group_go_to_all_cores(spark, scratch):
    try:
        rows = in_many_splits(spark, spark.range(3000).select(F.col("id").alias("line_no"), F.uuid().alias("value")), f"{scratch}/lines")
        cores = spark.sparkContext.defaultParallelism
        assert rows.rdd.getNumPartitions() > cores
        assert rows.select(F.spark_partition_id()).distinct().count() == 1
        assert spread(rows, "line_no").select(F.spark_partition_id()).distinct().count() > cores
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_messages_of_one_file_are_decoded_by_several_tasks(spark, scratch):
    log_df(spark, ["made up for the test"] * 200).coalesce(1).write.parquet(f"{scratch}/log.parquet")
    _, rejects = sj.decode_stream(spark, sj.LogSource(path=scratch, name="log"), root=f"{scratch}/decoded")
    assert rejects.count() == 200
    assert len(rejects.inputFiles()) > 1


def test_directory_looks_up_each_team_once(spark):
    records = spark.createDataFrame([(1, "regular_season")] * 50 + [(2, "playoffs")], "source_team_id long, game_type string")
    teams = spark.createDataFrame([(1, "AAA", "Port", "Gulls"), (2, "BBB", "Bay", "Owls")], "source_team_id long, team_tricode string, team_city string, team_name string")
    leaders = spark.createDataFrame([], "source_team_id long, stat string, display_name string")
    titles = spark.createDataFrame([], "source_team_id long, titles long")
    found = team_directory(records, teams, leaders, titles)
    assert [r["source_team_id"] for r in found.collect()] == [1]
    semi = found._jdf.queryExecution().optimizedPlan().toString().split("LeftSemi")[1]
    assert "Aggregate [source_team_id" in semi
