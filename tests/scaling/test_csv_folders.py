from ledgerlens.sources import csv


def test_large_files_are_read_directly_when_file_count_covers_all_cores(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    num_files = max(8, spark.sparkContext.defaultParallelism)
    for i in range(num_files):
        (tmp_path / f"{i}.csv").write_text("loan_id,note\n" + '1,"two\nlines"\n' * 200)
    df = csv.read_csv(session, str(tmp_path), {"loan_id": "bigint", "note": "string"})
    assert all(path.endswith(".csv") for path in df.inputFiles())
    assert df.collect() == [(1, "two\nlines")] * 200 * num_files
