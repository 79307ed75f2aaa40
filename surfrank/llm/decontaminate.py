"""Find benchmark passages in training documents by winnowing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surfrank.llm.joins import BROADCAST_ROWS, broadcast_if_small
from surfrank.session import cut_lineage

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column) -> Column:
    """Words of digits, a-z and non-ASCII characters, with A-Z lower-cased."""
    # lower() is much faster than translate() and equals it where all is ASCII.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def _fingerprints(words: DataFrame, span: int, gram: int) -> DataFrame:
    """Add ``marks``: (start, fingerprint) pairs that cover every ``span``-word window.

    The fingerprint of a window is the smallest hash among its ``gram``-word
    sequences.  Neighbouring windows mostly share it, so it is kept only where
    it changes, and at least once in every ``span - gram + 1`` windows.
    """
    reach = span - gram + 1
    n = F.size("words")
    long_enough = n >= span

    def gram_hash(i):
        return F.xxhash64(*[F.get("words", i + k) for k in range(gram)])

    def smallest(i):
        return F.least(*[F.get("grams", i + k) for k in range(reach)])

    def is_new(i):
        return (i % reach == 0) | (F.get("prints", i) != F.get("prints", i - 1))

    none = F.array().cast("array<bigint>")
    return (
        words.withColumn("grams", F.when(long_enough, F.transform(F.sequence(F.lit(0), n - gram), gram_hash)).otherwise(none))
        .withColumn("prints", F.when(long_enough, F.transform(F.sequence(F.lit(0), n - span), smallest)).otherwise(none))
        .withColumn(
            "marks",
            F.when(
                long_enough,
                F.transform(
                    F.filter(F.sequence(F.lit(0), n - span), is_new),
                    lambda i: F.struct(i.alias("start"), F.get("prints", i).alias("fingerprint")),
                ),
            ).otherwise(F.array().cast("array<struct<start:int,fingerprint:bigint>>")),
        )
        .drop("grams", "prints")
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 5) -> DataFrame:
    """Passages that documents share with benchmark items.

    A window is ``span`` consecutive words of an item, or the whole item if it
    has fewer.  Every window of an item and of a document is reduced to its
    fingerprint, the smallest ``gram``-word hash in it.  Equal windows have
    equal fingerprints, so joining the fingerprints misses no shared window.
    Each hit is extended to the windows that its fingerprint stands for, and
    those are compared word by word through a join on their text.

    ``docs`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and
    ``text``.  Returns one row per document with a hit, keyed by ``doc_id`` and
    ``digest`` (hash of the text; repeated rows share one result): ``n_hit``
    words inside any shared window, and ``items``, the sorted distinct ids of
    the items.  Null and empty texts have no words and never hit; items
    without an id count as hits but are not listed.
    """
    items = benchmark.select("item_id", text_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    width = F.least(F.size("words"), F.lit(span))
    windows = cut_lineage(
        items.select("item_id", "words", width.alias("width"), F.explode_outer(F.sequence(F.lit(0), F.size("words") - width)).alias("start"))
        .select("item_id", "width", F.slice("words", F.col("start") + 1, F.col("width")).alias("words"))
        .select("item_id", "width", "words", F.array_join("words", " ").alias("window"))
        .distinct()
    )
    # The outer forms of explode keep the optimizer from adding filters that
    # would compute the exploded arrays a second time.
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), text_words(F.col("text")).alias("words"))

    prints = cut_lineage(
        _fingerprints(windows.filter(F.col("width") == span).select("words").distinct(), span, gram)
        .select(F.explode_outer("marks").alias("mark"))
        .select(F.col("mark.fingerprint").alias("fingerprint"))
        .dropna()
        .distinct()
    )
    reach = span - gram + 1
    marked = _fingerprints(texts, span, gram)
    found = []
    # The fingerprints are looked up in slices of bounded size, nearly always one.
    for wanted in _slices(prints, "fingerprint"):
        found.append(
            marked.select("doc_id", "digest", "words", F.explode_outer("marks").alias("mark"))
            .select("doc_id", "digest", "words", F.col("mark.start").alias("start"), F.col("mark.fingerprint").alias("fingerprint"))
            .join(F.broadcast(wanted), "fingerprint", "left_semi")
            .select(
                "doc_id",
                "digest",
                "words",
                F.explode_outer(F.sequence("start", F.least(F.col("start") + (reach - 1), F.size("words") - span))).alias("start"),
            )
            .select("doc_id", "digest", "start", F.array_join(F.slice("words", F.col("start") + 1, span), " ").alias("window"), F.lit(span).alias("width"))
        )
    # Items shorter than a window are anchored at their first word instead.
    short = windows.filter(F.col("width") < span)
    anchors = cut_lineage(short.select(F.get("words", F.lit(0)).alias("word"), "width").distinct())
    for wanted in _slices(anchors, "word"):
        found.append(
            texts.select("doc_id", "digest", "words", F.posexplode_outer("words").alias("start", "word"))
            .join(F.broadcast(wanted), "word")
            .filter(F.col("start") + F.col("width") <= F.size("words"))
            .select("doc_id", "digest", "start", F.array_join(F.slice("words", F.col("start") + 1, F.col("width")), " ").alias("window"), "width")
        )
    if not found:
        return texts.select("doc_id", "digest", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items")).limit(0)
    candidates = found[0]
    for more in found[1:]:
        candidates = candidates.unionByName(more)

    hits = candidates.join(broadcast_if_small(windows.select("window", "item_id")), "window")
    per_doc = hits.groupBy("doc_id", "digest").agg(
        F.collect_set(F.struct("start", (F.col("start") + F.col("width")).alias("end"))).alias("spans"),
        F.collect_set(F.col("item_id").cast("string")).alias("items"),
    )
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("until"), F.lit(0).cast("long").alias("n")),
        lambda seen, x: F.struct(
            F.greatest(seen["until"], x["end"]).alias("until"),
            (seen["n"] + F.greatest(x["end"] - F.greatest(seen["until"], x["start"]), F.lit(0))).alias("n"),
        ),
    )
    return per_doc.select("doc_id", "digest", covered["n"].alias("n_hit"), F.array_sort("items").alias("items"))


def _slices(values: DataFrame, key: str) -> list[DataFrame]:
    """Split a stored table of distinct keys into slices that are safe to broadcast."""
    n = values.count()
    slices = -(-n // BROADCAST_ROWS)
    if slices < 2:
        return [values] * slices
    return [values.filter(F.pmod(F.xxhash64(key), F.lit(slices)) == i) for i in range(slices)]


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 5) -> DataFrame:
    """One row per document: how much of it stands in the benchmark, and where.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items`` and
    ``contaminated``.  See `benchmark_hits` for what counts as a hit.
    """
    hits = benchmark_hits(docs, benchmark, span, gram).withColumnsRenamed({"doc_id": "id", "digest": "d"})
    sizes = docs.select(
        "doc_id",
        F.xxhash64("text").alias("digest"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return sizes.join(hits, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("d")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), items.alias("items"), (n_hit > 0).alias("contaminated")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 5) -> DataFrame:
    """The documents that share no window with the benchmark, all columns kept."""
    hits = benchmark_hits(docs, benchmark, span, gram).select(F.col("doc_id").alias("id"), F.col("digest").alias("d"))
    hits = broadcast_if_small(cut_lineage(hits))
    return docs.join(hits, docs["doc_id"].eqNullSafe(hits["id"]) & (F.xxhash64(docs["text"]) == hits["d"]), "left_anti")
