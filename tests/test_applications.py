"""Jobs started as their own applications, as spark-submit would."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(module, *args):
    env = {**os.environ, "PYTHONPATH": ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""),
           "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    return subprocess.run([sys.executable, "-m", module, *args], cwd=ROOT, env=env,
                          capture_output=True, text=True, timeout=600)


def test_word_count_application(spark, workdir):
    spark.createDataFrame([("Hello world",), ("hello Spark",)], "value string") \
        .write.text(f"{workdir}/in")
    done = _run("tidewater.plans.words", f"{workdir}/in", f"{workdir}/out")
    assert done.returncode == 0, done.stderr[-2000:]
    assert [r.value for r in spark.read.text(f"{workdir}/out").collect()] == [
        "hello\t2", "spark\t1", "world\t1"]
    again = _run("tidewater.plans.words", f"{workdir}/in", f"{workdir}/out")
    assert again.returncode != 0
    replaced = _run("tidewater.plans.words", f"{workdir}/in", f"{workdir}/out", "--overwrite")
    assert replaced.returncode == 0, replaced.stderr[-2000:]


def test_retail_report_application(spark, workdir):
    import datetime as dt

    from tidewater.plans.retail import RETAIL_SCHEMA
    from tidewater.sources.files import write_csv
    row = (dt.date(2020, 1, 1), 1, "January", 2020, 30, "25-34", "M", "Canada", "S", "Bikes",
           "Sub", "Rack, big", 8, 1, 2, 590, 3, 4)
    write_csv(spark.createDataFrame([row, row], RETAIL_SCHEMA), f"{workdir}/export")
    done = _run("tidewater.plans.retail", f"{workdir}/export", f"{workdir}/reports")
    assert done.returncode == 0, done.stderr[-2000:]
    assert "Rack, big" in done.stdout
    top = spark.read.text(f"{workdir}/reports/top_products").collect()
    assert [r.value for r in top] == ["Product,total_quantity,position", '"Rack, big",16.0,1']


def test_land_and_count_application(spark, data_root, workdir):
    from tidewater.plans.landing import threshold_counts
    tables = f"{data_root}/odd"
    done = _run("tidewater.plans.landing", tables, f"{workdir}/landing", f"{workdir}/ck",
                f"{workdir}/counts", "--recorded-table", "category_lines")
    assert done.returncode == 0, done.stderr[-2000:]
    written = {r.category: r["count"] for r in spark.read.parquet(f"{workdir}/counts").collect()}
    assert written == {r.category: r["count"] for r in threshold_counts(spark, tables).collect()}
    rerun = _run("tidewater.plans.landing", tables, f"{workdir}/landing", f"{workdir}/ck",
                 f"{workdir}/counts", "--recorded-table", "category_lines")
    assert rerun.returncode == 0, rerun.stderr[-2000:]
    again = {r.category: r["count"] for r in spark.read.parquet(f"{workdir}/counts").collect()}
    assert again == written


def test_text_classifier_application(spark, workdir):
    texts = [(i, f"spark is {'great' if i % 2 else 'cold'} {i}", float(i % 2), "test" if i % 5 == 0 else "train") for i in range(60)]
    spark.createDataFrame(texts, "id long, text string, label double, split string").write.parquet(f"{workdir}/texts")
    done = _run("tidewater.plans.classifier", f"{workdir}/texts", f"{workdir}/model", "--scores", f"{workdir}/scores")
    assert done.returncode == 0, done.stderr[-2000:]
    assert "test rows: 12, accuracy: 1.0" in done.stdout
    scores = spark.read.parquet(f"{workdir}/scores").collect()
    assert sorted((r.id, r.prediction) for r in scores) == [(i, float(i % 2)) for i in range(0, 60, 5)]


def test_message_annotation_application(spark, workdir):
    from tidewater.sources.topic import Topic, create_topic, publish
    topic = Topic(f"{workdir}/topic")
    create_topic(spark, topic)
    for text, shown in (("before the start", False), ("after it", True)):
        publish(spark.createDataFrame([(text,)], "text string"), topic, None, "text")
        done = _run("tidewater.plans.messages", topic.name, f"{workdir}/ck", "--trigger", "available_now")
        assert done.returncode == 0, done.stderr[-2000:]
        assert (f"Processed: {text}" in done.stdout) == shown


def test_users_table_application(spark, workdir):
    # made-up people for the test
    spark.createDataFrame([(1, "Ann", 26), (2, "Bob", 27)], "id int, name string, age int").write.parquet(f"{workdir}/rows")
    done = _run("tidewater.plans.users", f"{workdir}/rows", "--database", "people_app", "--location", f"{workdir}/people")
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.count("Bob") == 2 and done.stdout.count("Ann") == 1
    assert {tuple(r) for r in spark.read.parquet(f"{workdir}/people/users").collect()} == {(1, "Ann", 26), (2, "Bob", 27)}


def test_every_job_has_a_command_line(capsys):
    import importlib

    import pytest
    for module in ("words", "retail", "transactions", "classifier", "messages", "users", "landing"):
        main = importlib.import_module(f"tidewater.plans.{module}").main
        with pytest.raises(SystemExit) as stop:
            main(["--help"])
        assert stop.value.code == 0
        assert "usage" in capsys.readouterr().out
