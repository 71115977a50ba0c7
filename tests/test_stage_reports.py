"""Saved-stage-file readers and the resume job against DuckDB (sf0.01 and odd rows)."""

import pytest

from helpers import assert_same_bag, duck_rows, spark_rows
from weblytics.plans import stage_reports as reports
from weblytics.plans import stage_sql as sql
from weblytics.sources.stage_files import read_stage_lines, read_tagged_lines

CASES = [
    ("keyed_text_scan", sql.KEYED_TEXT_SCAN),
    ("cooccurrence_reload", sql.COOCCURRENCE_RELOAD),
    ("tagged_union", sql.TAGGED_UNION),
    ("item_cf_resume_job", sql.ITEM_CF_RESUME_JOB),
    ("item_cf_scores_from_saved_matrix", sql.ITEM_CF_SCORES_FROM_SAVED_MATRIX),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, statement):
    df = getattr(reports, name)(spark, sf001)
    assert_same_bag(spark_rows(df), duck_rows(statement, sf001), name)


def test_saved_matrix_scores_on_odd_rows(spark, data_root):
    odd = str(data_root / "odd")
    df = reports.item_cf_scores_from_saved_matrix(spark, odd)
    assert_same_bag(spark_rows(df), duck_rows(sql.ITEM_CF_SCORES_FROM_SAVED_MATRIX, odd))


def test_malformed_stage_lines_are_dropped_whole(spark):
    rows = [
        ("cf/run1/step1/part-r-00000", "1\t101:5.0,102:3.0"),
        ("cf/run1/step1/part-r-00000", "2\t101:5.0,,102:3.0"),     # empty entry
        ("cf/run1/step1/part-r-00000", "3\t"),                      # empty list
        ("cf/run1/step2/part-r-00000", "101:102\t3"),
        ("cf/run1/step2/part-r-00000", "101:102\t3\textra"),        # two tabs
        ("cf/run1/step2/part-r-00000", "101:102:103\t3"),           # extra part
        ("cf/run1/step2/part-r-00000", "101\t3"),                   # missing part
        ("cf/run1/step3_1/part-r-00000", "101\t1:5.0"),
        ("cf/run1/step3_1/part-r-00000", "101\t1:five"),            # non-numeric
        ("cf/run1/step4/part-r-00000", "1\t101,44.0"),
        ("cf/run1/step4/part-r-00000", "1\t101,NaN"),
        ("cf/run1/step4/part-r-00000", ""),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line string")
    got = sorted(tuple(r) for r in read_stage_lines(lines).collect())
    assert got == sorted([
        ("cf/run1", "step1", 1, 101, 5.0), ("cf/run1", "step1", 1, 102, 3.0),
        ("cf/run1", "step2", 101, 102, 3.0), ("cf/run1", "step3_1", 101, 1, 5.0),
        ("cf/run1", "step4", 1, 101, 44.0)])


def test_tagged_lines_kind_by_shape(spark):
    rows = [("r/step3_1/f", "101\t1:5.0"), ("r/step3_2/f", "101:102\t3"),
            ("r/step3_2/f", "101\t3"), ("r/step3_1/f", "101:1\t5.0")]
    lines = spark.createDataFrame(rows, "file_path string, line string")
    got = sorted(tuple(r) for r in read_tagged_lines(lines).collect())
    assert got == [("r", "matrix", 101, 102, 3.0), ("r", "posting", 101, 1, 5.0)]
