"""The corpus pipeline over tables with nulls and repeated rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_end_in_shards(spark, data_dir):
    tables = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    out = corpus_pipeline.run(spark, tables)
    assert out.columns == [*docs.columns, "shard", "slot"]
    shards = out.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last")).collect()
    assert {r.shard for r in shards} <= set(range(40)) and all(r.last == r.n - 1 for r in shards)
    copies = out.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    assert copies <= 2
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
