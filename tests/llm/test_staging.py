"""Intermediate tables leave nothing behind but their files."""

import time

import corpus_pipeline
import pyarrow as pa
from pyspark.sql import functions as F

from tidyspark.llm.staging import BATCH_BYTES, CLEAN_UP, written


def shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = {blocks.apply(i).getName() for i in range(blocks.size())}
    return {name for name in names if name.startswith("shuffle_")}


def test_shuffle_files_go_after_the_write(spark):
    before, setting = shuffle_files(spark), spark.conf.get(CLEAN_UP)
    table = written(spark.range(1000).repartition(3, "id").distinct(), "numbers")
    end = time.time() + 20
    while shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert table.count() == 1000 and spark.conf.get(CLEAN_UP) == setting


def batch_sizes(batches):
    for batch in batches:
        yield pa.record_batch([pa.array([batch.nbytes])], ["size"])


def test_long_texts_reach_python_in_small_batches(spark):
    before = spark.conf.get(BATCH_BYTES)
    docs = spark.range(2000, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2000).alias("text"))
    sizes = docs.mapInArrow(batch_sizes, "size bigint")
    try:
        found = [r.size for r in written(sizes, "sizes").collect()]
        assert sum(found) > 20_000_000 and max(found) < 5_000_000
        assert spark.conf.get(BATCH_BYTES) == before
        corpus_pipeline.hide_personal_data(spark, docs, "")  # computed later, by whoever writes it
        assert max(r.size for r in sizes.collect()) < 5_000_000
    finally:
        spark.conf.set(BATCH_BYTES, before)
