"""Checks and comparisons over the artefacts of earlier ranking runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surfrank.operators.order import competition_positions
from surfrank.sources.state import parse_state_lines


def validate_rank_state(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Flag saved state lines before a restart.

    ``status`` is the first rule that applies: ``malformed`` (fewer than three
    fields or a rank that is not a finite decimal), ``duplicate`` (a line with
    a smaller id has the same run, step and value), ``page_conflict`` (another
    well-formed line of the same state names the same page with a different
    value), else ``ok``.  ``in_complete_folder`` compares the step with the
    run's last complete step.  Repeats and conflicts are found with
    map-side-combined aggregates joined back, never by gathering a group in
    one task.
    """
    # Lines are compared through a SHA-256 digest so shuffles move 64
    # characters per line rather than the whole text.
    parsed = parse_state_lines(lines).select(
        "state_line_id", "run_id", "step", F.sha2("value", 256).alias("_vh"), "valid", "page"
    )
    first_copy = parsed.groupBy("run_id", "step", "_vh").agg(F.min("state_line_id").alias("_first"))
    conflicts = (
        parsed.filter("valid")
        .groupBy("run_id", "step", "page")
        .agg(F.count_distinct("_vh").alias("_values"))
        .filter(F.col("_values") > 1)
        .select("run_id", "step", "page", F.lit(True).alias("_conflict"))
    )
    judged = parsed.join(first_copy, ["run_id", "step", "_vh"]).join(conflicts, ["run_id", "step", "page"], "left")
    status = (
        F.when(~F.col("valid"), F.lit("malformed"))
        .when(F.col("state_line_id") > F.col("_first"), F.lit("duplicate"))
        .when(F.coalesce("_conflict", F.lit(False)), F.lit("page_conflict"))
        .otherwise(F.lit("ok"))
    )
    manifest = runs.select("run_id", "last_complete_step")
    out = judged.join(manifest, "run_id", "left")
    return out.select(
        "state_line_id",
        "run_id",
        "step",
        "page",
        status.alias("status"),
        (F.col("step") <= F.col("last_complete_step")).alias("in_complete_folder"),
    )


def finished_run_pairs(runs: DataFrame, rankings: DataFrame) -> DataFrame:
    """``(run_id, previous_run_id)`` for finished runs that published a ranking.

    Runs are ordered by start time, then id.  The manifest holds one row per
    run, so the window over it is small.
    """
    published = rankings.select("run_id").distinct()
    finished = runs.filter(F.col("status") == "finished").join(published, "run_id", "left_semi")
    w = Window.orderBy("started_at", "run_id")
    return finished.select("run_id", F.lag("run_id").over(w).alias("previous_run_id")).filter(
        F.col("previous_run_id").isNotNull()
    )


def compare_rankings(runs: DataFrame, rankings: DataFrame) -> DataFrame:
    """Position changes of pages between each finished run and its predecessor.

    ``rankings`` is ``(run_id, page, rank)``.  A page's position in a run is
    1 + the number of that run's pages with a strictly higher rank.
    """
    pairs = finished_run_pairs(runs, rankings)
    placed = competition_positions(rankings, "rank", [F.col("page").asc()], ["run_id"]).select("run_id", "page", "position")
    current = placed.join(pairs, "run_id").withColumnRenamed("previous_run_id", "_pc")
    before = (
        placed.withColumnRenamed("run_id", "previous_run_id")
        .withColumnRenamed("position", "previous_position")
        .join(pairs, "previous_run_id")
        .withColumnRenamed("previous_run_id", "_pb")
    )
    both = current.join(before, ["run_id", "page"], "full")
    return both.select(
        "run_id",
        "page",
        F.coalesce("_pc", "_pb").alias("previous_run_id"),
        F.col("position").cast("long").alias("position"),
        F.col("previous_position").cast("long").alias("previous_position"),
        (F.col("previous_position") - F.col("position")).cast("long").alias("change"),
    )


def latest_finished_run(runs: DataFrame, rankings: DataFrame) -> DataFrame:
    """``(run_id)`` of the finished run with a published ranking that started last."""
    published = rankings.select("run_id").distinct()
    finished = runs.filter(F.col("status") == "finished").join(published, "run_id", "left_semi")
    return finished.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1).select("run_id")
