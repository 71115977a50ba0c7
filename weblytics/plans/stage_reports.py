"""Reports over ``stage_lines``: the saved text files of earlier item-CF runs.

Each row is one line of a saved file (file_path, line_no, line); the path
names the run and the stage (``<run>/<stage>/<file>``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblytics.operators import item_cf
from weblytics.operators.ratings import rating_events
from weblytics.plans import jobs
from weblytics.session import scratch_path
from weblytics.sources.stage_files import read_stage_lines, read_tagged_lines, run_and_stage
from weblytics.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stage_lines")


def keyed_text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry of every well-formed saved line: run, stage, a, b, value."""
    return read_stage_lines(_lines(spark, tables_dir))


def cooccurrence_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved co-occurrence cells (step2) exactly as written: run, item_a, item_b, n."""
    return (read_stage_lines(_lines(spark, tables_dir), stages=("step2",), value_text=True)
            .select("run", F.col("a").alias("item_a"), F.col("b").alias("item_b"),
                    F.col("value_text").cast("bigint").alias("n")))


def item_cf_scores_from_saved_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rating events scored with each run's saved co-occurrence matrix.

    Reuses a stored matrix instead of rebuilding it from all ratings: every
    saved step2 matrix (as ``cooccurrence_reload`` reads it) times the
    preferences of ``rating_log`` (re-deliveries dropped).
    """
    events = rating_events(read_table(spark, tables_dir, "rating_log"))
    return item_cf.scores_with_saved_matrices(events, cooccurrence_reload(spark, tables_dir))


def tagged_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings and matrix files read as one bag, told apart by line shape."""
    _, stage = run_and_stage(F.col("file_path"))
    folders = _lines(spark, tables_dir).filter(stage.isin("step3_1", "step3_2"))
    return read_tagged_lines(folders)


def item_cf_resume_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Finish every saved run from its postings and matrix; scores written per run."""
    out_path = out_path or scratch_path(spark, "resumed_scores")
    return jobs.item_cf_resume_job(spark, _lines(spark, tables_dir), out_path)


def item_cf_top_n_from_saved_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 10 best unrated items by a finished run's saved scores, without recomputing them."""
    lines = read_table(spark, tables_dir, "saved_run_lines")
    scores = read_stage_lines(lines, stages=("step4",)).select(
        "run", F.col("a").alias("user_id"), F.col("b").alias("item_id"), F.col("value").alias("score"))
    rated = read_stage_lines(lines, stages=("step3_1",)).select(
        "run", F.col("b").alias("user_id"), F.col("a").alias("item_id"))
    return item_cf.top_saved(scores, rated, 10)
