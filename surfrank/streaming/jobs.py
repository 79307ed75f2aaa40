"""Structured Streaming jobs over landed dump lines.

The dump table is read as an append-only file stream.  Each job keeps its
results in Parquet logs below one folder; each micro-batch writes its own
``batch_id=<n>`` partition with dynamic overwrite, so a batch that is retried
after a failure replaces its earlier attempt instead of adding to it, and the
stream checkpoint makes a restarted job continue after the last committed
batch.  Growing tables are merged bucket by bucket.  So every result depends
only on which lines arrived, never on arrival order or batch boundaries.

The ``*_query`` functions run a job over a folder of landed tables until all
lines have arrived (``availableNow``) and return its current view.  Called again
with the same ``folder``, which holds the logs and the stream's checkpoint, a job
goes on after the last line it has seen; without one it starts in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.functions.text import links_of, revised_at_of
from surfrank.operators import revisions as V
from surfrank.operators.extract import extract_titles, page_edges, split_untitled
from surfrank.operators.graph import in_degree
from surfrank.plans.link_tables import PAGES
from surfrank.session import cut_lineage, path_exists, scratch_folder
from surfrank.sources.keyed_table import KeyedTable

GRAPH_LOG = "page string, dst string, batch_id long"
LATE_AFTER_SECONDS = 7 * 24 * 3600


def landed_dump(tables_dir: str) -> str:
    """Stream path of the landed ``dump_lines`` table.

    File streams watch folders or globs, not single files; the one-character
    class matches exactly ``dump_lines.parquet``, whether a file or a folder.
    """
    return f"{tables_dir.rstrip('/')}/dump_lines.parque[t]"


def dump_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet dump lines at ``path`` (a folder or glob)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows to ``path/batch_id=<n>``, replacing a retried attempt."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process every line available now, then stop."""
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _graph_rows(batch: DataFrame):
    titled = extract_titles(batch)
    kept, rejected = split_untitled(titled)
    return titled, kept, rejected, page_edges(kept)


# ------------------------------------------------------------- adjacency table


class StreamedGraph:
    """Titles, edges and adjacency rows kept up to date from a stream of dump lines.

    Spark's state store remembers which titles and edges have come before, so a
    batch holds only new ones and never rereads earlier batches.  These are
    logged, and merged into the adjacency table, of which only the touched
    buckets are rewritten.  A retried batch writes the same again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark = spark
        self.folder = folder
        self.log = f"{folder}/graph"
        self.table = KeyedTable(spark, f"{folder}/adjacency", "page", "page string, outlinks array<string>", buckets)

    def run(self, stream: DataFrame) -> None:
        """Take in all lines available now."""
        kept = split_untitled(extract_titles(stream))[0]
        targets = F.array_distinct(F.filter(links_of("value"), lambda t: t != F.col("page")))
        rows = kept.select("page", F.explode(F.concat(F.array(F.lit(None).cast("string")), targets)).alias("dst"))
        new = rows.dropDuplicates(["page", "dst"])
        run_until_caught_up(new, self._merge, f"{self.folder}/_checkpoint")

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, self.log, batch_id)
        new = self.spark.read.schema(GRAPH_LOG).parquet(self.log).filter(F.col("batch_id") == batch_id)
        grown = new.groupBy("page").agg(F.collect_set("dst").alias("outlinks"))
        both = self.table.touched_by(grown).unionByName(grown).groupBy("page")
        merged = both.agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("outlinks")))).alias("outlinks"))
        self.table.replace(cut_lineage(merged))

    def adjacency(self) -> DataFrame:
        """``(page, outlinks, out_degree)`` of every title so far."""
        return self.table.rows().select("page", "outlinks", F.size("outlinks").cast("long").alias("out_degree"))

    def titles(self) -> DataFrame:
        return read_log(self.spark, self.log, GRAPH_LOG).filter("dst is null").select("page")

    def edges(self) -> DataFrame:
        return read_log(self.spark, self.log, GRAPH_LOG).filter("dst is not null").select(F.col("page").alias("src"), "dst")


def _streamed_graph(spark: SparkSession, tables_dir: str, folder: str | None) -> StreamedGraph:
    graph = StreamedGraph(spark, folder or scratch_folder(spark, "stream-graph"))
    graph.run(dump_stream(spark, landed_dump(tables_dir)))
    return graph


def stream_build_graph_query(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Adjacency rows ``(page, outlinks, out_degree)`` maintained from the stream."""
    return _streamed_graph(spark, tables_dir, folder).adjacency()


def stream_in_degree_query(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Distinct linking pages per node, maintained from the stream."""
    graph = _streamed_graph(spark, tables_dir, folder)
    return in_degree(graph.titles(), graph.edges())


def stream_red_links_query(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Linked titles without a page; a target drops out once its page arrives."""
    graph = _streamed_graph(spark, tables_dir, folder)
    titles, edges, path = graph.titles(), graph.edges(), f"{graph.folder}/occurrences"

    def count(batch: DataFrame, batch_id: int) -> None:
        links = page_edges(split_untitled(extract_titles(batch))[0])
        append_batch(links.groupBy("dst").agg(F.count("*").alias("occurrences")), path, batch_id)

    run_until_caught_up(dump_stream(spark, landed_dump(tables_dir)), count, f"{graph.folder}/_checkpoint_occurrences")
    occ = read_log(spark, path, "dst string, occurrences long, batch_id long")
    rows = (
        titles.select("page", F.lit(1).alias("t"), F.lit(0).alias("s"), F.lit(0).cast("long").alias("o"))
        .unionByName(edges.select(F.col("dst").alias("page"), F.lit(0).alias("t"), F.lit(1).alias("s"), F.lit(0).cast("long").alias("o")))
        .unionByName(occ.select(F.col("dst").alias("page"), F.lit(0).alias("t"), F.lit(0).alias("s"), F.col("occurrences").alias("o")))
    )
    agg = rows.groupBy("page").agg(F.max("t").alias("t"), F.sum("s").alias("s"), F.sum("o").alias("o"))
    return agg.filter((F.col("t") == 0) & (F.col("s") > 0)).select(
        F.col("page").alias("target"), F.col("s").cast("long").alias("linking_pages"), F.col("o").cast("long").alias("occurrences")
    )


# ------------------------------------------------------------- current pages


def stream_current_pages_query(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Newest revision per title, merged batch by batch; late or repeated lines cannot win."""
    folder = folder or scratch_folder(spark, "stream-current")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    current = KeyedTable(spark, f"{folder}/current", "title", PAGES, buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        revisions = V.line_revisions(split_untitled(extract_titles(batch))[0])
        newest = cut_lineage(V.merge_current_pages(None, revisions))
        merged = V.merge_current_pages(current.touched_by(newest), newest.withColumnRenamed("title", "page"))
        current.replace(cut_lineage(merged))

    run_until_caught_up(dump_stream(spark, landed_dump(tables_dir)), merge, f"{folder}/_checkpoint")
    return current.rows().select("title", "line_id", "page_id", "revised_at", "outlinks")


# ------------------------------------------------------------- validation


def stream_validate_page_dump_query(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Judge lines as they land; clean lines and rejects go to their own tables."""
    folder = folder or scratch_folder(spark, "stream-validate")

    def handler(batch: DataFrame, batch_id: int) -> None:
        titled, kept, rejected, _ = _graph_rows(batch)
        append_batch(V.validate_page_dump(titled), f"{folder}/judged", batch_id)
        append_batch(kept.drop("page"), f"{folder}/clean", batch_id)
        append_batch(rejected.select("line_id", "reason", "value"), f"{folder}/quarantine", batch_id)

    run_until_caught_up(dump_stream(spark, landed_dump(tables_dir)), handler, f"{folder}/_checkpoint")
    return spark.read.parquet(f"{folder}/judged").drop("batch_id")


# ------------------------------------------------------------- hourly revisions


def stream_revisions_per_hour_query(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Hourly revision counts by revision time, late lines (over a week) apart.

    Late lines are also written to a late-arrivals table.  Counts are
    appended per batch and summed in the view; distinct pages per hour come
    from the batch's new ``(hour, page)`` pairs, checked only against earlier
    pairs of the same hours.
    """
    folder = folder or scratch_folder(spark, "stream-hourly")

    def handler(batch: DataFrame, batch_id: int) -> None:
        kept = split_untitled(extract_titles(batch))[0]
        rows = kept.select(
            "line_id",
            "page",
            "loaded_at",
            "value",
            revised_at_of("value").alias("revised_at"),
        ).filter(F.col("revised_at").isNotNull())
        rows = rows.withColumn("window_start", F.date_trunc("hour", "revised_at")).withColumn(
            "late", (F.unix_micros("loaded_at") - F.unix_micros("revised_at")) > F.lit(LATE_AFTER_SECONDS * 1_000_000)
        )
        counts = rows.groupBy("window_start").agg(
            F.sum((~F.col("late")).cast("long")).alias("on_time_lines"), F.sum(F.col("late").cast("long")).alias("late_lines")
        )
        pairs = rows.select("window_start", "page").distinct()
        old = read_log(spark, f"{folder}/pairs", "window_start timestamp, page string, batch_id long").filter(F.col("batch_id") < batch_id)
        touched = old.join(pairs.select("window_start").distinct(), "window_start", "left_semi")
        new_pairs = pairs.join(touched.select("window_start", "page"), ["window_start", "page"], "left_anti")
        append_batch(counts, f"{folder}/counts", batch_id)
        append_batch(new_pairs, f"{folder}/pairs", batch_id)
        append_batch(rows.filter("late").select("line_id", "page", "revised_at", "loaded_at", "value"), f"{folder}/late", batch_id)

    run_until_caught_up(dump_stream(spark, landed_dump(tables_dir)), handler, f"{folder}/_checkpoint")
    counts = read_log(spark, f"{folder}/counts", "window_start timestamp, on_time_lines long, late_lines long, batch_id long")
    pairs = read_log(spark, f"{folder}/pairs", "window_start timestamp, page string, batch_id long")
    c = counts.groupBy("window_start").agg(F.sum("on_time_lines").alias("on_time_lines"), F.sum("late_lines").alias("late_lines"))
    p = pairs.groupBy("window_start").agg(F.count("*").alias("pages"))
    return c.join(p, "window_start").select(
        "window_start", F.col("on_time_lines").cast("long"), F.col("late_lines").cast("long"), F.col("pages").cast("long")
    )


# ------------------------------------------------------------- fresh ranking


def stream_rank_pages_query(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Re-rank all lines received so far after every batch and publish the ranking.

    Each batch's lines are appended to the received-lines log; the ranking of
    the whole log is then written to ``rankings/batch_id=<n>``.  The newest
    complete ranking is the published one.
    """
    from surfrank.plans.jobs import rank_landed_lines

    folder = folder or scratch_folder(spark, "stream-rank")

    def handler(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, f"{folder}/lines", batch_id)
        received = batch.sparkSession.read.parquet(f"{folder}/lines").drop("batch_id")
        result = rank_landed_lines(received, f"{folder}/rejects/batch_id={batch_id}", mode="overwrite")
        result.state.select("rank", "page").write.mode("overwrite").parquet(f"{folder}/rankings/batch_id={batch_id}")
        result.release()

    run_until_caught_up(dump_stream(spark, landed_dump(tables_dir)), handler, f"{folder}/_checkpoint")
    published = spark.read.parquet(f"{folder}/rankings")
    newest = published.agg(F.max("batch_id")).first()[0]
    return published.filter(F.col("batch_id") == newest).select("rank", "page")

