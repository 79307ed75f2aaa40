"""Rank-state text: ``page<TAB>rank<TAB>prev_rank<TAB>link<TAB>link...``.

Readers accept trailing tabs and empty fields (two tabs in a row), skip lines
whose numbers are not finite decimals, and keep links that look like numbers
or start with ``pr=`` as ordinary links.  Writers raise rather than emit a page
or link that holds a tab or line break, since such a line could not be read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.functions.text import is_decimal, is_unsafe_text
from surfrank.session import path_exists, remove_own_folder, rename_folder

STATE_COLUMNS = ["page", "rank", "prev_rank", "outlinks"]


def state_fields(value: str = "value"):
    """Non-empty tab-separated fields of a line."""
    return F.array_remove(F.split(F.col(value), "\t"), "")


def parse_state_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add typed state columns and a ``valid`` flag to raw state lines."""
    f = state_fields(value)
    rank_txt, prev_txt = F.get(f, 1), F.get(f, 2)
    rank, prev = rank_txt.try_cast("double"), prev_txt.try_cast("double")
    finite = ~F.col("_r").isin(float("inf"), float("-inf")) & ~F.col("_p").isin(float("inf"), float("-inf"))
    return (
        lines.withColumn("_f", f)
        .withColumn("_r", rank)
        .withColumn("_p", prev)
        .withColumn(
            "valid",
            (F.size("_f") >= 3)
            & F.coalesce(is_decimal(F.get(F.col("_f"), 1)) & is_decimal(F.get(F.col("_f"), 2)), F.lit(False))
            & F.coalesce(finite, F.lit(False)),
        )
        .withColumn("page", F.get(F.col("_f"), 0))
        .withColumn("rank", F.col("_r"))
        .withColumn("prev_rank", F.col("_p"))
        .withColumn(
            "outlinks",
            F.when(F.size("_f") > 3, F.slice("_f", 4, F.size("_f") - 3)).otherwise(F.array().cast("array<string>")),
        )
        .drop("_f", "_r", "_p")
    )


def read_rank_state(lines: DataFrame, keys: list[str] | None = None, line_id: str = "state_line_id") -> DataFrame:
    """Typed state rows ``(*keys, page, rank, prev_rank, outlinks)`` from saved lines.

    One row per state and page: if several valid lines name the same page, the
    one with the smallest ``line_id`` wins (exact repeats therefore count
    once).  Malformed lines are skipped.
    """
    keys = ["run_id", "step"] if keys is None else list(keys)
    parsed = parse_state_lines(lines).filter("valid")
    best = parsed.groupBy(*keys, "page").agg(
        F.min_by(F.struct("rank", "prev_rank", "outlinks"), F.col(line_id)).alias("s")
    )
    return best.select(*keys, "page", "s.rank", "s.prev_rank", "s.outlinks")


def read_rank_state_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved state folder (or file, or glob) written by :func:`write_rank_state`.

    Repeated pages keep the line read first in file order.
    """
    lines = spark.read.text(path).withColumn("_line", F.monotonically_increasing_id())
    return read_rank_state(lines, keys=[], line_id="_line")


def state_line(page="page", rank="rank", prev_rank="prev_rank", outlinks="outlinks"):
    """Text line of a state row; raises on a tab or line break in a name."""
    bad = is_unsafe_text(F.col(page)) | F.exists(F.col(outlinks), lambda x: is_unsafe_text(x))
    text = F.concat_ws(
        "\t",
        F.col(page),
        F.col(rank).cast("string"),
        F.col(prev_rank).cast("string"),
        F.array_join(F.col(outlinks), "\t"),
    )
    return F.when(bad, F.raise_error(F.concat(F.lit("page or link holds a tab or line break: "), F.col(page)))).otherwise(
        text
    )


def write_rank_state(state: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write state rows as text lines below ``path`` (``errorifexists``).

    With ``partition_by`` (e.g. ``["run_id", "step"]``) each state gets its own
    folder.  The job fails, and writes nothing, if a page or link holds a tab
    or line break.
    """
    partition_by = list(partition_by or [])
    out = state.select(*partition_by, state_line().alias("value"))
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def unsafe_state_row():
    """True for a state row whose page or a link holds a tab or line break."""
    return is_unsafe_text(F.col("page")) | F.exists(F.col("outlinks"), lambda x: is_unsafe_text(x))


def write_rank_state_split(state: DataFrame, path: str, quarantine_path: str) -> None:
    """Write text-safe state rows as text and the others to a Parquet quarantine.

    For dumps whose titles may hold tabs: the text state stays readable, and
    no row is lost, since the quarantine keeps the typed rows.
    """
    state.filter(unsafe_state_row()).write.mode("errorifexists").parquet(quarantine_path)
    write_rank_state(state.filter(~unsafe_state_row()), path)


def replace_state_folder(spark: SparkSession, state: DataFrame, folder: str, previous: str | None, partition_by: list[str] | None = None) -> None:
    """Write ``state`` to ``folder``, then drop ``previous``, which the same job must have written.

    The new folder is written under a temporary name and moved into place
    only when complete, so a reader never sees a half-written state and the
    previous step stays available until its successor exists.
    """
    pending = folder.rstrip("/") + ".pending"
    write_rank_state(state, pending, partition_by)
    if path_exists(spark, folder):
        raise FileExistsError(folder)
    rename_folder(spark, pending, folder)
    if previous:
        remove_own_folder(spark, previous)
