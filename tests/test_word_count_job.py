import pytest
from pyspark.errors import AnalysisException

from tidewater.plans.words import word_count_job
from tidewater.sources.files import write_text_lines


def test_job_writes_sorted_tab_lines_and_never_appends(spark, workdir):
    lines = spark.createDataFrame([("Hello world",), ("Hello Hadoop\r",), ("Goodbye Hadoop",),
                                   ("",), ("zeta alpha ALPHA",)], "value string")
    write_text_lines(lines.repartition(3), "value", f"{workdir}/in")
    got = word_count_job(spark, f"{workdir}/in", f"{workdir}/out")
    written = [r.value for r in spark.read.text(f"{workdir}/out").collect()]
    assert written == ["alpha\t2", "goodbye\t1", "hadoop\t2", "hello\t2", "world\t1", "zeta\t1"]
    assert sorted(map(tuple, got.collect())) == [("alpha", 2), ("goodbye", 1), ("hadoop", 2),
                                                 ("hello", 2), ("world", 1), ("zeta", 1)]
    with pytest.raises(AnalysisException):
        word_count_job(spark, f"{workdir}/in", f"{workdir}/out")
    again = word_count_job(spark, f"{workdir}/in", f"{workdir}/out", mode="overwrite")
    assert again.count() == 6
