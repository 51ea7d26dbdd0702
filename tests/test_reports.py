
from tidewater.operators.reports import (mean_by, retail_report_measures, retail_report_rows,
                                         top_by_total, total_by)
from tidewater.plans.retail import RETAIL_SCHEMA, read_report, retail_report_job
from tidewater.sources.files import read_csv, write_csv

COLS = "Country string, category string, Product string, Order_Quantity int, Profit int"
SAMPLE = [("Canada", "Accessories", "Hitch Rack - 4-Bike", 8, 590),
          ("Canada", "Accessories", "Hitch Rack - 4-Bike", 8, 590),
          ("Australia", "Accessories", "Hitch Rack - 4-Bike", 23, 1366),
          ("Australia", "Accessories", "Hitch Rack - 4-Bike", 20, 1188)]
# Extra rows: a name with a comma and quotes, a tie at rank five, null keys and values.
EXTRA = [("Canada ", "bikes", 'Tire, "Road"', 59, None), (None, None, None, 1, 7),
         ("canada", "bikes", "B", 3, -5), ("X", "bikes", "C", 3, None), ("X", "bikes", "D", 3, None),
         ("X", None, "E", None, None)]


def test_sample_rows_goldens(spark):
    df = spark.createDataFrame(SAMPLE, COLS)
    assert [tuple(r) for r in total_by(df, "category", "Profit", "total_profit").collect()] == [
        ("Accessories", 3734)]
    assert [tuple(r) for r in mean_by(df, "Country", "Profit", "avg").collect()] == [
        ("Australia", 1277.0), ("Canada", 590.0)]
    assert [tuple(r) for r in top_by_total(df, "Product", "Order_Quantity", "q").collect()] == [
        ("Hitch Rack - 4-Bike", 59, 1)]


def test_ordering_nulls_and_ties(spark):
    df = spark.createDataFrame(SAMPLE + EXTRA, COLS)
    cats = [tuple(r) for r in total_by(df, "category", "Profit", "t").collect()]
    assert cats == [("Accessories", 3734), (None, 7), ("bikes", -5)]
    countries = [r.Country for r in mean_by(df, "Country", "Profit", "a").collect()]
    assert countries == ["Australia", "Canada", None, "canada", "Canada ", "X"]
    top = [tuple(r) for r in top_by_total(df, "Product", "Order_Quantity", "q").collect()]
    assert top == [("Hitch Rack - 4-Bike", 59, 1), ('Tire, "Road"', 59, 2), ("B", 3, 3),
                   ("C", 3, 4), ("D", 3, 5)]


def test_single_pass_reports_equal_separate_aggregations(spark):
    df = spark.createDataFrame(SAMPLE + EXTRA, COLS)
    rows = retail_report_rows(retail_report_measures(df)).collect()
    got = {(r.report, r.group_value): (r.measure, r.position) for r in rows}
    cats = total_by(df, "category", "Profit", "m").collect()
    for i, r in enumerate(cats, 1):
        assert got[("profit_by_category", r.category)] == (r.m, i)
    for i, r in enumerate(mean_by(df, "Country", "Profit", "m").collect(), 1):
        assert got[("avg_profit_by_country", r.Country)] == (r.m, i)
    for r in top_by_total(df, "Product", "Order_Quantity", "m").collect():
        assert got[("top_products", r.Product)] == (r.m, r.rank)
    assert sum(1 for k in got if k[0] == "top_products") == 5


def test_csv_round_trip_keeps_every_value(spark, workdir):
    import datetime as dt
    # made-up export rows for the test: spaces, quotes, commas, accents, nulls
    rows = [(dt.date(2020, 1, 2), 2, "January", 2020, None, "25-34", "M", " Côte ", "S", "Bikes",
             "Sub", 'Rack "XL", 4/5 \\ back', 3, 10, 20, -30, 30, 0),
            (dt.date(2021, 12, 31), 31, "December", 2021, 40, "", None, None, "", "b", "s", "",
             None, 1, 2, None, 3, None)]
    df = spark.createDataFrame(rows, RETAIL_SCHEMA)
    write_csv(df, f"{workdir}/csv")
    back = read_csv(spark, f"{workdir}/csv", schema=RETAIL_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    inferred = read_csv(spark, f"{workdir}/csv", infer_schema=True)
    assert dict(inferred.dtypes)["Day"] == "int" and dict(inferred.dtypes)["Date"] == "date"


def test_report_job_writes_quoted_csv_per_report(spark, workdir):
    import datetime as dt
    base = (dt.date(2020, 1, 1), 1, "January", 2020, 30, "25-34", "M")
    full = [base + (c, "S", cat, "Sub", p, q, 1, 2, pr, 3, 4)
            for c, cat, p, q, pr in SAMPLE + EXTRA]
    write_csv(spark.createDataFrame(full, RETAIL_SCHEMA), f"{workdir}/in")
    result = retail_report_job(spark, f"{workdir}/in", f"{workdir}/out", show=False)
    first_count = result.count()
    assert first_count == 3 + 6 + 5
    lines = spark.read.text(f"{workdir}/out/top_products").collect()
    assert lines[0].value == "Product,total_quantity,position"
    assert any(l.value.startswith('"Tire, ""Road""",59.0,2') for l in lines)
    again = retail_report_job(spark, f"{workdir}/in", f"{workdir}/out", show=False)
    assert again.count() == first_count
    cat = read_report(spark, f"{workdir}/out/profit_by_category", "category", "total_profit")
    assert [r.category for r in cat.orderBy("position").collect()] == ["Accessories", None, "bikes"]


def test_global_positions_number_rows_across_partitions(spark):
    from tidewater.operators.ranking import global_positions
    rows = [(f"k{i:04d}", float(i % 37)) for i in range(2000)] + [(None, None), ("z", None)]
    df = spark.createDataFrame(rows, "key string, m double").repartition(7)
    got = [(r.key, r.position) for r in global_positions(df, "m", ["key"]).collect()]
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is not None, r[0] or ""))
    assert sorted(got, key=lambda r: r[1]) == [(k, i + 1) for i, (k, _) in enumerate(expected)]


def test_global_positions_restart_per_group(spark):
    from tidewater.operators.ranking import global_positions
    rows = [("g1" if i % 3 else "g2", f"k{i:03d}", float(i % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, key string, m double").repartition(5)
    got = {(r.g, r.key): r.position for r in global_positions(df, "m", ["key"], group="g").collect()}
    for g in ("g1", "g2"):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        assert [got[(g, r[1])] for r in ordered] == list(range(1, len(ordered) + 1))
