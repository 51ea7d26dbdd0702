"""Choose the text classifier's penalty by cross-validation."""

from __future__ import annotations

import argparse

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import classifier as clf
from tidewater.plans.classifier import labelled
from tidewater.session import build_session, materialize, scratch_path

PENALTIES = (0.001, 0.01, 0.1, 1.0)


def classifier_tuning_job(spark: SparkSession, data: DataFrame, model_path: str,
                          penalties: tuple[float, ...] = PENALTIES, folds: int = 3) -> DataFrame:
    """Try each penalty on the rows of split ``train``, train the classifier with the
    best on all of them, save it to ``model_path``, replacing an earlier one, and test
    it on split ``test``.

    ``data`` has ``id, text, label, split``; a row's fold is its id modulo ``folds``.
    Returns one row per penalty: ``penalty, cv_accuracy`` (mean over the folds, each
    predicted by a model trained on the others), ``chosen`` and ``test_accuracy`` (for
    the chosen one). Of equally good penalties the greatest is chosen. Tokens are
    hashed once for all models.
    """
    train = data.where(F.col("split") == "train")
    hashed = clf.term_hasher().transform(clf.filtered_tokens(train))
    hashed = materialize(hashed.select("label", "features", F.pmod("id", F.lit(folds)).alias("fold")))
    means = []
    for penalty in penalties:
        shares = []
        for fold in range(folds):
            fitted = LogisticRegression(maxIter=clf.MAX_ITER, regParam=penalty).fit(hashed.where(F.col("fold") != fold))
            model = clf.stored(fitted, spark)
            shares.append(clf.accuracy(model.transform(hashed.where(F.col("fold") == fold))).first()["accuracy"])
        means.append(sum(shares) / folds)
    best = max(zip(means, penalties))[1]
    model = clf.fit(train, reg_param=best)
    clf.save_model(model, model_path)
    tested = clf.accuracy(clf.score(model, data.where(F.col("split") == "test"))).first()["accuracy"]
    return spark.createDataFrame([(p, mean, p == best, tested if p == best else None) for p, mean in zip(penalties, means)],
                                 "penalty double, cv_accuracy double, chosen boolean, test_accuracy double")


def tuned_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The penalties tried on the labelled texts."""
    return classifier_tuning_job(spark, labelled(spark, tables_dir), scratch_path(spark, "tuned-classifier"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Choose the text classifier's penalty, then train and save it.")
    parser.add_argument("data", help="Parquet with id, text, label, split")
    parser.add_argument("model", help="folder for the fitted model (replaced)")
    args = parser.parse_args(argv)
    spark = build_session("classifier-tuning")
    classifier_tuning_job(spark, spark.read.parquet(args.data), args.model).orderBy("penalty").show()
    spark.stop()


if __name__ == "__main__":
    main()
