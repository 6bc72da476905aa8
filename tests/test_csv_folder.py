from heliotrope.sources.logger_csv import read_csv_folder


def test_columns_follow_each_files_own_header(spark, tmp_path):
    """Made-up exports with different column orders, a repeated header and damaged lines."""
    (tmp_path / "in" / "A-1 x+y").mkdir(parents=True)
    (tmp_path / "in" / "A-1 x+y" / "1.csv").write_bytes(
        b"timestamp,Wind_Speed,Active_Power\r\n2020-01-01 00:00:00,1.5,\r\ntimestamp,Wind_Speed,Active_Power\r\nbad,#ERR,NaN\r\nshort,1\r\n")
    (tmp_path / "in" / "2.csv").write_text("Active_Power,timestamp\n7,2020-01-01 00:05:00\n7,2020-01-01 00:05:00\n")
    (tmp_path / "in" / "3.csv").write_text("")
    rows = read_csv_folder(spark, str(tmp_path / "in")).select("file_name", "timestamp", "wind_speed", "active_power").collect()
    assert sorted(map(tuple, rows)) == [
        ("2.csv", "2020-01-01 00:05:00", None, 7.0), ("2.csv", "2020-01-01 00:05:00", None, 7.0),
        ("A-1 x+y/1.csv", "2020-01-01 00:00:00", 1.5, None), ("A-1 x+y/1.csv", "bad", None, None)]


def test_large_file_in_many_splits(spark, tmp_path):
    lines = [f"{i},2020-01-01 00:00:00" for i in range(30_000)]
    (tmp_path / "big.csv").write_text("\n".join(["Active_Power,timestamp", *lines]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_csv_folder(spark, str(tmp_path))
        assert rows.rdd.getNumPartitions() > 10 and rows.selectExpr("sum(active_power)").first()[0] == sum(range(30_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
