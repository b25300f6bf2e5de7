"""Physical plans: filters reach the scan as partition filters, and no job evaluates
Python per row."""



from strata.plans import history, loads, near_duplicates
from strata.plans.feed import folder_date_between
from strata.schemas import BRONZE_READ_SCHEMA, SILVER_SCHEMA
from strata.sources.bronze import read_bronze, write_bronze
from strata.sources.tables import SnapshotTable


def plan(df):
    spark = df.sparkSession
    key = "spark.sql.maxMetadataStringLength"
    old = spark.conf.get(key)
    spark.conf.set(key, "100000")  # print scan filters whole
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, old)


def test_bronze_date_filter_prunes_folders(spark, workspace):
    days = spark.createDataFrame(
        [('{"id":1}', "2024", "03", d) for d in ("09", "10", "11", "12", "13")], "record string, year string, month string, day string"
    )
    write_bronze(days, f"{workspace}/b")
    df = read_bronze(spark, f"{workspace}/b", BRONZE_READ_SCHEMA).where(folder_date_between("2024-03-10", "2024-03-12"))
    text = plan(df)
    assert "PartitionFilters: [" in text and "(day#" in text.split("PartitionFilters: [")[1].split("]")[0]
    assert df.count() == 3


def test_filtered_bronze_lines_are_parsed_once(spark, workspace):
    write_bronze(spark.createDataFrame([('{"id":1}', "2024", "03", "09"), ("{", "2024", "03", "09")], "record string, year string, month string, day string"), f"{workspace}/b")
    df = read_bronze(spark, f"{workspace}/b", BRONZE_READ_SCHEMA)
    assert sorted(df.select("id", "day").collect(), key=str) == [(1, 9), (None, 9)]
    assert plan(df.where("id is not null")).count("from_json(") == 1


def test_near_duplicates_send_no_table_through_the_driver(spark, monkeypatch):
    plans, stored = [], near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda df: (plans.append(plan(df)), stored(df))[1])
    # made-up posts: 1 and 2 are equal, 3 has one more word, 4 is unlike them
    text = " ".join(f"w{n}" for n in range(40))
    docs = spark.createDataFrame([(1, text), (2, text), (3, f"{text} more"), (4, "something else")], "id long, text string")
    groups = near_duplicates.near_duplicate_groups(docs, "id", "text")
    assert sorted(map(tuple, groups.collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
    assert len(plans) > 4 and not any("Broadcast" in p for p in [*plans, plan(groups)])


def test_as_of_read_prunes_runs(spark, workspace):
    store = SnapshotTable(spark, f"{workspace}/silver", SILVER_SCHEMA)
    rows = spark.createDataFrame([(1, 1, "a", None, "s", None)], SILVER_SCHEMA)
    for run in (1, 2, 3):
        store.write(rows, run, f"2024-03-01T0{run}:00:00")
    df = store.as_of(run_id=2)
    assert "run_id" in plan(df).split("PartitionFilters: [")[1].split("]")[0]
    assert df.select("run_id").distinct().collect()[0][0] == 2


def test_command_line_writes_a_job_result(spark, sf001, workspace):
    from strata.__main__ import main

    out = f"{workspace}/top"
    main(["top_users_by_posts", sf001, "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 11))
    assert all(a.post_count >= b.post_count for a, b in zip(rows, rows[1:]))


def test_recommended_settings():
    from strata.session import recommended_settings

    conf = recommended_settings(shuffle_partitions=400, advisory_mb=256)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.shuffle.partitions"] == "400"
    assert conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "256m"
