"""The binary text classifier over labelled texts (``id, text, label,
split``): training on split ``train``, scoring split ``test``."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import classifier as clf
from tidewater.session import build_session, materialize, scratch_path
from tidewater.sources.files import read_table


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_texts", spread_rows=True)


def classifier_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, tokens``: the tokenizer stage's output."""
    return clf.tokens(labelled(spark, tables_dir).select("id", "text")).select("id", "tokens")


def classifier_filtered_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, filtered``: tokens without English stop words."""
    return clf.filtered_tokens(labelled(spark, tables_dir).select("id", "text")).select(
        "id", "filtered")


def classifier_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, bucket, term_count``: raw hashed term counts."""
    return clf.term_counts(labelled(spark, tables_dir))


def train_and_evaluate(spark: SparkSession, data: DataFrame, model_path: str,
                       id_col: str = "id", split: str = "split", report: bool = True
                       ) -> tuple[DataFrame, DataFrame]:
    """Train on the rows of split ``train``, save the model to
    ``model_path`` (replacing an earlier one), score split ``test``.
    Returns (scores ``id, label, prediction, probability``, accuracy row)."""
    train = data.where(F.col(split) == "train")
    test = data.where(F.col(split) == "test")
    model = clf.fit(train)
    clf.save_model(model, model_path)
    # Scored once: the accuracy report and the returned scores share it.
    scored = materialize(clf.score(model, test, id_col))
    acc = clf.accuracy(scored)
    if report:
        row = acc.first()
        print(f"test rows: {row['test_rows']}, accuracy: {row['accuracy']}")
    return scored, acc


def text_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save the model, report accuracy; return the test scores."""
    scored, _ = train_and_evaluate(spark, labelled(spark, tables_dir),
                                   scratch_path(spark, "text-classifier"))
    return scored


def classifier_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``test_rows, accuracy`` of the model trained on ``train``."""
    data = labelled(spark, tables_dir)
    model = clf.fit(data.where(F.col("split") == "train"))
    return clf.accuracy(clf.score(model, data.where(F.col("split") == "test")))


def classifier_reloaded_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test scores of the model after saving it and loading it back."""
    data = labelled(spark, tables_dir)
    path = scratch_path(spark, "text-classifier")
    clf.save_model(clf.fit(data.where(F.col("split") == "train")), path)
    return clf.score(clf.load_model(path), data.where(F.col("split") == "test"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Train and evaluate the text classifier.")
    parser.add_argument("data", help="Parquet with id, text, label, split")
    parser.add_argument("model", help="folder for the fitted model (replaced)")
    parser.add_argument("--scores", help="Parquet folder for the test scores")
    args = parser.parse_args(argv)
    spark = build_session("text-classifier")
    scored, _ = train_and_evaluate(spark, spark.read.parquet(args.data), args.model)
    if args.scores:
        scored.write.mode("overwrite").parquet(args.scores)
    spark.stop()


if __name__ == "__main__":
    main()
