"""Each transaction of a topic with the name and age of its user."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.transaction_table import TRANSACTION_TABLE_SQL, transaction_table_job
from tidewater.plans.transactions import transaction_topic
from tidewater.plans.users import fresh_database, user_rows
from tidewater.plans.users_merge import USERS_MERGE_SQL, users_merge_job
from tidewater.session import build_session, scratch_path
from tidewater.sources.files import write_parquet
from tidewater.sources.topic import Topic, topic_from_args

TRANSACTION_USERS_SQL = f"""
SELECT t.*, u.id, u.name, u.age FROM ({TRANSACTION_TABLE_SQL}) t LEFT JOIN ({USERS_MERGE_SQL}) u
  ON u.id = CASE WHEN regexp_full_match(t.user_id, 'u[0-9]+') THEN TRY_CAST(t.user_id[2:] AS BIGINT) END
"""


def with_users(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``id, name, age`` of the user whose number follows the ``u`` of ``user_id``, null if
    there is none. ``users`` has one row per id, so that each transaction stays one row."""
    number = F.nullif(F.regexp_extract("user_id", r"\Au([0-9]+)\z", 1), F.lit("")).try_cast("bigint")
    return transactions.join(users.select("id", "name", "age"), number == F.col("id"), "left")


def transaction_users_job(spark: SparkSession, topic: Topic, users_table: str, landing_dir: str, checkpoint_dir: str,
                          transactions_dir: str, errors_dir: str, destination: str) -> DataFrame:
    """Bring the transaction table up to date with the topic's new messages, look up each
    transaction's user in a catalog table and write both to ``destination``, replacing
    earlier output. Returns what was written.

    Users may change and arrive after their transactions, so all are looked up by each
    run; only reading the topic continues from the checkpoint.
    """
    table = transaction_table_job(spark, topic, landing_dir, checkpoint_dir, transactions_dir, errors_dir)
    write_parquet(with_users(table, spark.table(users_table)), destination, mode="overwrite")
    return spark.read.parquet(destination)


def transactions_with_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All recorded transactions with their users, once all deliveries are merged into a new users table."""
    database, location = fresh_database(spark)
    users_merge_job(spark, user_rows(spark, tables_dir), database, "current_users", location)
    folders = (scratch_path(spark, f"transaction-users-{part}") for part in ("landed", "checkpoint", "table", "errors", "result"))
    return transaction_users_job(spark, transaction_topic(tables_dir), f"{database}.current_users", *folders)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Store a topic's transactions with the name and age of their users.")
    parser.add_argument("topic", help="Kafka topic name, or folder of topic segments")
    parser.add_argument("users", help="catalog table of current users, for example users_db.current_users")
    parser.add_argument("landing", help="Parquet folder for the messages as sent")
    parser.add_argument("checkpoint", help="checkpoint folder")
    parser.add_argument("transactions", help="Parquet folder for the transaction table (replaced)")
    parser.add_argument("errors", help="Parquet folder for messages that do not parse (replaced)")
    parser.add_argument("destination", help="Parquet folder for transactions with users (replaced)")
    parser.add_argument("--servers", help="Kafka bootstrap servers (Kafka transport)")
    parser.add_argument("--hive", action="store_true", help="use the Hive catalog")
    args = parser.parse_args(argv)
    spark = build_session("transaction-users", hive_support=args.hive)
    transaction_users_job(spark, topic_from_args(args.topic, args.servers, spark=spark), args.users, args.landing,
                          args.checkpoint, args.transactions, args.errors, args.destination)
    spark.stop()


if __name__ == "__main__":
    main()
