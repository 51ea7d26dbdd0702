from tidewater.plans.users import users_table_job
from tidewater.sources.catalog import rows_over


def _rows(spark):
    # made-up user deliveries for the test, with a repeat and odd values
    return spark.createDataFrame(
        [(1, "Alice", 25, 1), (2, "Bob", 30, 1), (2, "Bob", 30, 2), (3, None, None, 2),
         (4, " ÉVA ", 999, 3)], "id long, name string, age int, load_no int")


def test_load_select_filter_and_rerun(spark, workdir):
    db = "users_test_db"
    everything, over = users_table_job(spark, _rows(spark), db, location=f"{workdir}/db")
    assert sorted(map(tuple, everything.collect()), key=str) == sorted(
        [(1, "Alice", 25), (2, "Bob", 30), (2, "Bob", 30), (3, None, None), (4, " ÉVA ", 999)], key=str)
    assert sorted(map(tuple, over.collect())) == [(2, "Bob", 30), (2, "Bob", 30), (4, " ÉVA ", 999)]
    everything, _ = users_table_job(spark, _rows(spark), db, location=f"{workdir}/db")
    assert everything.count() == 10
    plan = rows_over(spark, f"{db}.users", "age", 26)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,26)]" in plan


def test_database_can_be_made_current(spark, workdir):
    from tidewater.sources.catalog import ensure_database, ensure_table, select_all
    before = spark.catalog.currentDatabase()
    try:
        ensure_database(spark, "current_test_db", f"{workdir}/cdb", make_current=True)
        assert spark.catalog.currentDatabase() == "current_test_db"
        ensure_table(spark, "t", "id BIGINT")
        ensure_table(spark, "t", "id BIGINT")
        assert select_all(spark, "current_test_db.t").count() == 0
    finally:
        spark.catalog.setCurrentDatabase(before)
