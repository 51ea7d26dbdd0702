"""Library queries compared with the SQL that states their result (run by DuckDB) over the
sample tables and over the copy with nulls, repeats and odd values."""

import pytest

from tidewater.plans import (landing, retail, retail_clean, retail_monthly, retail_profile,
                             transaction_sessions, transaction_table,
                             transactions, users, words)
from tests.sql_compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_jobs_match_sql(spark, data_root, folder, workdir):
    from tidewater.sources.files import read_table, write_csv
    tables = f"{data_root}/{folder}"
    write_csv(read_table(spark, tables, "retail_orders"), f"{workdir}/export")
    result = retail.retail_report_job(spark, f"{workdir}/export", f"{workdir}/reports", show=False)
    assert_same(result, retail.RETAIL_REPORT_JOB_SQL, tables)
    for _ in range(2):  # the second run replaces the report
        monthly = retail_monthly.retail_monthly_job(spark, f"{workdir}/export", f"{workdir}/monthly")
    assert_same(monthly, retail_monthly.RETAIL_MONTHLY_SQL, tables)
    assert_same(retail_profile.retail_profile_job(spark, f"{workdir}/export"), retail_profile.RETAIL_PROFILE_SQL, tables)
    clean = retail_clean.retail_clean_job(spark, f"{workdir}/export", f"{workdir}/clean")
    assert_same(clean, retail_clean.RETAIL_CLEAN_SQL, tables)
    again = retail_clean.clean_sales(clean.drop("copies"))
    assert again.where("copies <> 1").isEmpty() and again.drop("copies").exceptAll(clean.drop("copies")).isEmpty()
