import pytest
from pyspark.sql import functions as F

from tidewater.operators import classifier as clf
from tidewater.plans import classifier

TRAIN = [(0, "spark is great", 1.0), (1, "mlib is awesome", 1.0), (2, "learning spark is fun", 1.0),
         (3, "the weather is bad", 0.0), (4, "the rain is annoying", 0.0), (5, "snow is cold", 0.0)]
TEST = [(6, "spark is cool", 1.0, 0.853803), (7, "apache spark is powerful", 1.0, 0.853803),
        (8, "the storm is coming", 0.0, 0.415118), (9, "winter is cold", 0.0, 0.102949)]


def test_tokens_keep_punctuation_and_inner_empties(spark):
    texts = [(1, " red fox"), (2, "a  b"), (3, "Great!"), (4, ""), (5, None), (6, " \t "), (7, "x\n")]
    df = spark.createDataFrame(texts, "id long, text string")
    got = {r.id: r.tokens for r in clf.tokens(df).collect()}
    assert got == {1: ["", "red", "fox"], 2: ["a", "", "b"], 3: ["great!"], 4: [""], 5: [""],
                   6: [], 7: ["x"]}


def test_stop_words_ignore_case(spark):
    df = spark.createDataFrame([(1, "The cat AND i WOULDN'T  go")], "id long, text string")
    assert clf.filtered_tokens(df).first().filtered == ["cat", "", "go"]
    assert len(clf.stop_word_remover().getStopWords()) == 181


def test_term_count_buckets(spark):
    df = spark.createDataFrame([(1, "river stone cloud river"), (2, "spark cold rain fun"), (3, "")],
                               "id long, text string")
    got = {(r.id, r.bucket): r.term_count for r in clf.term_counts(df).collect()}
    assert got == {(1, 715): 2, (1, 166): 1, (1, 787): 1, (2, 286): 1, (2, 920): 1,
                   (2, 478): 1, (2, 319): 1, (3, 372): 1}


def test_fit_score_accuracy_and_reload(spark, workdir):
    train = spark.createDataFrame(TRAIN, "id long, text string, label double")
    test = spark.createDataFrame([t[:3] for t in TEST], "id long, text string, label double")
    model = clf.fit(train)
    scored = clf.score(model, test)
    got = {r.id: r for r in scored.collect()}
    for i, _, label, p in TEST:
        assert got[i].prediction == label
        assert got[i].probability == pytest.approx(p, abs=0.01)
    assert clf.accuracy(scored).first().accuracy == 1.0
    clf.save_model(model, f"{workdir}/m")
    clf.save_model(model, f"{workdir}/m")
    again = {r.id: (r.prediction, r.probability) for r in clf.score(clf.load_model(f"{workdir}/m"), test).collect()}
    assert again == {i: (r.prediction, r.probability) for i, r in got.items()}


def test_model_learns_held_out_labels(spark, data_root):
    data = spark.read.parquet(f"{data_root}/sf0.01/labelled_texts.parquet")
    model = clf.fit(data.where("split = 'train'"))
    test = data.where("split = 'test'")
    acc = clf.accuracy(clf.score(model, test)).first()
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / acc.test_rows
    assert acc.accuracy > majority


def test_classifier_queries_score_every_test_text_once(spark, data_root):
    tables = f"{data_root}/sf0.01"
    test = {r.id: r.label for r in spark.read.parquet(f"{tables}/labelled_texts.parquet").where("split = 'test'").collect()}
    scored = {r.id: r for r in classifier.text_classifier_job(spark, tables).collect()}
    assert {i: r.label for i, r in scored.items()} == test
    right = sum(r.prediction == r.label for r in scored.values())
    accuracy = classifier.classifier_accuracy(spark, tables).first()
    assert accuracy.test_rows == len(test) and accuracy.accuracy == pytest.approx(right / len(test))
    reloaded = classifier.classifier_reloaded_scores(spark, tables).collect()
    assert {r.id: (r.prediction, r.probability) for r in reloaded} == {
        i: (r.prediction, pytest.approx(r.probability, abs=1e-9)) for i, r in scored.items()}


def test_fitted_model_scores_after_publishing_to_a_topic(spark, workdir):
    from tidewater.sources.topic import Topic, publish
    texts = spark.createDataFrame([(n, ("good", "bad")[n % 2], float(n % 2)) for n in range(20)], "id long, text string, label double")
    publish(texts, Topic(f"{workdir}/topic"), None, "text")
    assert [r.prediction for r in clf.score(clf.fit(texts), texts).orderBy("id").collect()] == [0.0, 1.0] * 10
