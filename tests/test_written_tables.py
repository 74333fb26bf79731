"""What jobs write beside their result, and trips read from CSV files."""

from __future__ import annotations

from pyspark.sql import functions as F
from tripflow.plans import requests, stations
from tripflow.sources.rides import read_trip_csvs
from tripflow.sources.station_map import parse_station_map, read_station_map_file


def test_invalid_requests_go_to_the_quarantine(spark, tmp_path):
    # Made-up requests for the test.
    spark.createDataFrame([(1, "TBATS", 2024, 5, 1), (2, "oracle", 2024, 5, 1), (3, "best", 2024, 13, 1)],
                          "request_id bigint, model string, year int, month int, weekday int"
                          ).write.parquet(str(tmp_path / "demand_requests.parquet"))
    result = requests.validate_demand_requests(spark, str(tmp_path), str(tmp_path / "bad"))
    invalid = {r.request_id for r in result.where("not valid").collect()}
    assert invalid == {2, 3}
    assert {r.request_id for r in spark.read.parquet(str(tmp_path / "bad")).collect()} == invalid


def test_rejected_map_rows_are_written(spark, small_dir, tmp_path):
    result = stations.read_station_map(spark, small_dir, str(tmp_path / "rejected"))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert rejected.count() == result.where("not valid").count() > 0


def test_the_mapping_file_reads_back(spark, small_dir, tmp_path):
    built = stations.build_station_locations(spark, small_dir, str(tmp_path / "map"))
    saved = parse_station_map(read_station_map_file(spark, str(tmp_path / "map"), "csv"))
    both = built.where("location is not null").join(saved.where("valid").select("station_name"), "station_name")
    assert saved.count() == built.count()
    assert both.count() == built.where("location is not null").count() > 0


def test_csv_files_with_columns_in_another_order(spark, tmp_path):
    # Made-up trips for the test.
    (tmp_path / "a.csv").write_text("ride_id,start_station_name,start_lat\nR1,Pier,40.5\n")
    (tmp_path / "b.csv").write_text("start_lat,ride_id,end_station_name,start_station_name\n41.5,R2,Mill,\"Elm, North\"\nx,R3,,Pier\n")
    rows = {r.ride_id: (r.start_station_name, r.end_station_name, r.start_lat)
            for r in read_trip_csvs(spark, str(tmp_path)).collect()}
    assert rows == {"R1": ("Pier", None, 40.5), "R2": ("Elm, North", "Mill", 41.5), "R3": ("Pier", None, None)}


def test_trip_files_are_split_unless_fields_hold_line_breaks(spark, tmp_path):
    # Made-up rides; only the second file has a field that goes on in the next line.
    (tmp_path / "a b.csv").write_text("ride_id,start_station_name\n" + "".join(f'{i},"A ""{i}"", x"\n' for i in range(5000)))
    (tmp_path / "c.csv").write_text('start_station_name,ride_id\n"B\nC, ""D""",x\n' + "E,y\n" * 5000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = read_trip_csvs(spark, str(tmp_path))
        plain, broken = F.col("start_station_name").startswith("A"), ~F.col("start_station_name").startswith("A")
        tasks = [read.where(rows).select(F.spark_partition_id()).distinct().count() for rows in (plain, broken)]
        got = {r.ride_id: r.start_station_name for r in read.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tasks[0] > 1 and tasks[1] == 1
    assert got == {str(i): f'A "{i}", x' for i in range(5000)} | {"x": 'B\nC, "D"', "y": "E"}
