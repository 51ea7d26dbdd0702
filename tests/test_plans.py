import re

import pytest

from tidewater.plans import landing, retail, transactions, words


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schema(plan):
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan)


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_reports_read_only_their_columns_and_aggregate_map_side(spark, tables):
    plan = _plan(retail.profit_by_category(spark, tables))
    assert _read_schema(plan) == ["struct<category:string,Profit:int>"]
    assert "partial_sum" in plan


def test_top_k_is_take_ordered(spark, tables):
    for df in (retail.top_products_by_quantity(spark, tables), words.top_words(spark, tables),
               transactions.top_users_by_amount(spark, tables)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "TakeOrderedAndProject" in plan


def test_window_totals_read_only_the_value(spark, tables):
    plan = _plan(transactions.window_totals(spark, tables))
    assert _read_schema(plan) == ["struct<msg_value:binary>"]


def test_no_python_evaluation_in_library_queries(spark, tables):
    fns = [retail.profit_by_category, retail.avg_profit_by_country, words.word_count,
           words.line_tokens, transactions.transaction_decode, transactions.window_totals,
           landing.threshold_counts, landing.threshold_counts_truncating]
    for fn in fns:
        plan = _plan(fn(spark, tables))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, fn.__name__
