"""Jobs that keep a table or an output up to date over several runs."""

from pyspark.sql import functions as F

from tidewater.operators import classifier as clf
from tidewater.plans.message_classes import message_classification_job
from tidewater.plans.retail_profile import column_profile
from tidewater.plans.transaction_table import transaction_table_job
from tidewater.plans.users import fresh_database
from tidewater.plans.users_merge import users_merge_job
from tidewater.sources.topic import Topic, publish

USERS = "id bigint, name string, age int, load_no int"


def test_loads_delivered_again_or_late_change_nothing(spark):
    first = spark.createDataFrame([(1, "Ann", 30, 1), (2, "Bo", None, 1), (2, "Bo", 5, 1)], USERS)
    second = spark.createDataFrame([(1, None, 31, 2), (3, "Cy", 9, 2), (3, "Da", 9, 2)], USERS)
    want = {(1, None, 31, 2), (2, "Bo", 5, 1), (3, "Da", 9, 2)}
    database, location = fresh_database(spark)
    for loads in (second, first, first.union(second), second):
        table = users_merge_job(spark, loads, database, location=location)
    rows = list(map(tuple, table.collect()))
    assert len(rows) == 3 and set(rows) == want


def test_profile_counts_missing_and_whole_numbers(spark):
    rows = spark.createDataFrame([("-1", ""), ("12\n", None), ("-1", " "), ("1.0", " ")], "`a.b` string, c string")
    assert list(map(tuple, column_profile(rows).orderBy("position").collect())) == [
        ("a.b", 1, 4, 0, 3, 2), ("c", 2, 4, 2, 1, 0)]
    assert [r.row_count for r in column_profile(rows.limit(0)).collect()] == [0, 0]


def test_transactions_sent_again_are_stored_once(spark, workdir):
    # Transactions made up for this test.
    paid = '{"user_id": "u", "product_id": "p", "amount": 1.5, "timestamp": 1000}'
    sent = spark.createDataFrame([("u", paid), ("u", paid), (None, paid), (None, paid), ("u", paid + " "), ("u", "?")], "k string, v string")
    folders = [f"{workdir}/{name}" for name in ("landed", "checkpoint", "table", "errors")]
    for publishes in (1, 2):  # the producer sends everything again
        publish(sent, Topic(f"{workdir}/topic"), "k", "v")
        table = transaction_table_job(spark, Topic(f"{workdir}/topic"), *folders)
        assert table.count() == 3
        assert table.agg(F.max("offset")).first()[0] <= spark.read.parquet(f"{workdir}/topic").agg(F.max("offset")).first()[0]
        assert [r.raw_value for r in spark.read.parquet(folders[3]).collect()] == ["?"] * publishes


def test_saved_model_scores_each_message_once(spark, workdir):
    train = spark.createDataFrame([("good fine", 1.0), ("bad poor", 0.0)] * 4, "text string, label double")
    clf.save_model(clf.fit(train), f"{workdir}/model")
    topic = Topic(f"{workdir}/topic")
    for texts in ([("good Fine",), ("fine good",), ("",)], [(None,), ("poor",)]):
        publish(spark.createDataFrame(texts, "v string"), topic, None, "v")
        scored = message_classification_job(spark, topic, f"{workdir}/model", f"{workdir}/out", f"{workdir}/checkpoint")
    rows = {r.message: r for r in scored.collect()}
    assert scored.count() == 5 and len(rows) == 5
    assert rows["good Fine"].prediction == 1.0 and rows["poor"].prediction == 0.0
    assert abs(rows["good Fine"].probability - rows["fine good"].probability) < 1e-9
    assert rows[None].probability == rows[""].probability
