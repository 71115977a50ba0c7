"""Saved text output of the item-CF stages, read back as typed rows.

Files live in ``<run>/<stage>/<reducer file>``; every line is ``key<TAB>value``:

============  ==========================  =============================
stage         layout                      row(s): a, b, value
============  ==========================  =============================
step1         ``u<TAB>i:p,i:p,...``       one per entry: u, i, p
step2         ``a:b<TAB>n``               a, b, n
step3_1       ``i<TAB>u:p``               i, u, p
step3_2       ``a:b<TAB>n``               a, b, n
step4         ``u<TAB>i,s``               u, i, s
============  ==========================  =============================

Ids and counts are an optional '-' and 1 to 18 digits, prefs and scores are
decimal numbers. A line with other than exactly one tab, a missing, extra,
empty or non-numeric part (an empty step1 entry included) is dropped whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblytics.functions.numbers import DECIMAL_PATTERN, ID_PATTERN

STAGES = ("step1", "step2", "step3_1", "step3_2", "step4")

_ID = f"(-?[0-9]{{1,18}})"
_DEC = f"({DECIMAL_PATTERN})"
# Whole-part shapes, each with two capture groups.
PAIR_KEY = f"^{_ID}:{_ID}\\z"           # a:b
ID_PREF = f"^{_ID}:{_DEC}\\z"           # i:p and u:p
ID_SCORE = f"^{_ID},{_DEC}\\z"          # i,s
SINGLE_ID = f"^{ID_PATTERN}\\z"


def run_and_stage(file_path: Column) -> tuple[Column, Column]:
    """``run`` is the path before the stage folder, ``stage`` the folder above the file."""
    pattern = "^(.*)/([^/]+)/[^/]*$"
    return F.regexp_extract(file_path, pattern, 1), F.regexp_extract(file_path, pattern, 2)


def _entry(a: Column, b: Column, value_text: Column) -> Column:
    """One entry; the value stays text so counts can be read back exactly."""
    return F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"),
                    value_text.alias("value_text"))


def _two_part(key: Column, value: Column, value_pattern: str, key_is_pair: bool) -> Column:
    """Entry for the single-entry layouts, NULL when malformed."""
    if key_is_pair:
        ok = key.rlike(PAIR_KEY) & value.rlike(SINGLE_ID)
        entry = _entry(F.regexp_extract(key, PAIR_KEY, 1), F.regexp_extract(key, PAIR_KEY, 2), value)
    else:
        ok = key.rlike(SINGLE_ID) & value.rlike(value_pattern)
        entry = _entry(key, F.regexp_extract(value, value_pattern, 1),
                       F.regexp_extract(value, value_pattern, 2))
    return F.when(ok, F.array(entry))


def stage_entries(stage: Column, line: Column) -> Column:
    """Array of (a, b, value) entries of one line in its stage's layout.

    NULL when the line is malformed or the stage is unknown.
    """
    parts = F.split(line, "\t", -1)
    key, value = F.get(parts, 0), F.get(parts, 1)
    one_tab = F.size(parts) == 2
    step1_items = F.split(value, ",", -1)
    step1 = F.when(key.rlike(SINGLE_ID) & F.forall(step1_items, lambda e: e.rlike(ID_PREF)),
                   F.transform(step1_items, lambda e: _entry(
                       key, F.regexp_extract(e, ID_PREF, 1), F.regexp_extract(e, ID_PREF, 2))))
    by_stage = (F.when(stage == "step1", step1)
                 .when(stage.isin("step2", "step3_2"), _two_part(key, value, "", True))
                 .when(stage == "step3_1", _two_part(key, value, ID_PREF, False))
                 .when(stage == "step4", _two_part(key, value, ID_SCORE, False)))
    return F.when(one_tab, by_stage)


def read_stage_lines(lines: DataFrame, path_col: str = "file_path", line_col: str = "line",
                     stages: tuple[str, ...] = STAGES, value_text: bool = False) -> DataFrame:
    """One row per entry of every well-formed line: run, stage, a, b, value.

    Repeated lines are kept. Only files of the given ``stages`` are read.
    ``value`` is a DOUBLE; with ``value_text`` the value is returned as written
    (column ``value_text``), for counts that must stay exact 64-bit integers.
    """
    run, stage = run_and_stage(F.col(path_col))
    tagged = lines.select(run.alias("run"), stage.alias("stage"), F.col(line_col).alias("_line"))
    if set(stages) != set(STAGES):
        tagged = tagged.filter(F.col("stage").isin(*stages))
    return (tagged
            .select("run", "stage", F.explode(stage_entries(F.col("stage"), F.col("_line"))).alias("e"))
            .select("run", "stage", "e.a", "e.b",
                    F.col("e.value_text") if value_text
                    else F.col("e.value_text").cast("double").alias("value")))


def read_tagged_lines(lines: DataFrame, path_col: str = "file_path", line_col: str = "line") -> DataFrame:
    """Postings and matrix lines read as one bag, kinds told apart by shape.

    A colon in the key marks a matrix line ``a:b<TAB>n`` (kind 'matrix'),
    otherwise a colon in the value marks a posting ``i<TAB>u:p`` (kind
    'posting'). Lines fitting neither are dropped. Columns: run, kind,
    item_id, other_id, value.
    """
    run, _ = run_and_stage(F.col(path_col))
    parts = F.split(F.col(line_col), "\t", -1)
    key, value = F.get(parts, 0), F.get(parts, 1)
    is_matrix = F.instr(key, ":") > 0
    is_posting = ~is_matrix & (F.instr(value, ":") > 0)
    matrix = _two_part(key, value, "", True)
    posting = _two_part(key, value, ID_PREF, False)
    kind = F.when(is_matrix, F.lit("matrix")).when(is_posting, F.lit("posting"))
    entries = F.when(F.size(parts) == 2,
                     F.when(is_matrix, matrix).when(is_posting, posting))
    return (lines.select(run.alias("run"), kind.alias("kind"), F.explode(entries).alias("e"))
            .select("run", "kind", F.col("e.a").alias("item_id"), F.col("e.b").alias("other_id"),
                    F.col("e.value_text").cast("double").alias("value")))
