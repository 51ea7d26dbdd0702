"""Jobs that fit models or keep totals over several runs, on small made-up rows."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tidewater.operators import classifier as clf
from tidewater.plans.category_totals import category_totals_job
from tidewater.plans.classifier_tuning import classifier_tuning_job
from tidewater.plans.text_index import look_up, text_index_job
from tidewater.plans.user_segments import assign_segments, user_behaviour, user_segments_job
from tidewater.sources.topic import Topic, publish


def test_one_penalty_is_chosen_on_training_rows_alone(spark, workdir):
    rows = [(i, f"spark is {'great' if i % 2 else 'cold'} {i % 7}", float(i % 2), "train") for i in range(60)]
    tests = [(100 + i, "great", 0.0, "test") for i in range(4)]  # all labelled wrongly
    tried = classifier_tuning_job(spark, spark.createDataFrame(rows + tests, "id long, text string, label double, split string"), f"{workdir}/model").collect()
    assert [r.penalty for r in tried if r.cv_accuracy == 1.0][-1] == [r.penalty for r in tried if r.chosen][0]
    assert [r.test_accuracy for r in tried if r.chosen] == [0.0] and sum(r.test_accuracy is None for r in tried) == 3
    assert clf.load_model(f"{workdir}/model").stages[-1].getRegParam() == [r.penalty for r in tried if r.chosen][0]


def test_users_who_buy_alike_share_a_segment(spark, workdir):
    groups = {"few cheap": (2, 1.0), "few dear": (2, 900.0), "many cheap": (60, 1.0), "many dear": (60, 900.0)}
    rows = [(f"{name} {i}", amount) for name, (count, amount) in groups.items() for i in range(6) for _ in range(count)]
    spark.createDataFrame(rows, "user_id string, amount double").write.parquet(f"{workdir}/tx")
    found = user_segments_job(spark, f"{workdir}/tx", f"{workdir}/model").collect()
    segments = {name: {r.segment for r in found if r.user_id.startswith(name)} for name in groups}
    assert all(len(s) == 1 for s in segments.values()) and set.union(*segments.values()) == {1, 2, 3, 4}
    new = user_behaviour(spark.createDataFrame([("new", 900.0), ("new", 890.0), ("refunded", -5.0)], "user_id string, amount double"))
    later = {r.user_id: r.segment for r in assign_segments(PipelineModel.load(f"{workdir}/model"), new).collect()}
    assert {later["new"]} == segments["few dear"] and {later["refunded"]} == segments["few cheap"]


def test_daily_totals_count_each_line_once(spark, workdir):
    topic, folders = Topic(f"{workdir}/topic"), [f"{workdir}/{name}" for name in ("landing", "checkpoint", "counts")]
    send = lambda *lines: publish(spark.createDataFrame([(line,) for line in lines], "v string"), topic, None, "v")
    totals = lambda run: sorted(map(tuple, category_totals_job(spark, topic, *folders, run).collect()))
    send("category,value", "A,101", "A,99", "B,500\nB,7")
    assert totals("1") == [("A", 1, 1), ("B", 1, 1)]
    assert totals("1") == [("A", 1, 1), ("B", 1, 1)]
    send("category,value", "A,1e3", "C,200")
    assert totals("2") == [("A", 1, 2), ("B", 0, 1), ("C", 1, 1)]
    assert totals("3") == [("A", 0, 2), ("B", 0, 1), ("C", 0, 1)]


def test_words_are_looked_up_in_any_case(spark, workdir):
    lines = spark.createDataFrame([("a", 1, "One two TWO"), ("a", 3, "two"), ("b", 2, "Three!"), ("b", 4, None)], "path string, line_no long, value string")
    index = text_index_job(lines, f"{workdir}/index")
    assert [(r.word, r.path, r.lines) for r in look_up(index, "Two", "THREE").orderBy(F.desc("word")).collect()] == [("two", "a", [1, 3]), ("three", "b", [2])]
