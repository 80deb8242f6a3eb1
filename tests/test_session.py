"""Stored tables leave no shuffle files behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from roteiro.session import SHUFFLE_CLEANUP, stored


def test_shuffles_behind_a_stored_table_are_deleted(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        files = disk.getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before, setting = shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP)
    table = stored(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).agg(F.count("id").alias("n")), "counts")
    for _ in range(50):  # Spark deletes them in the background
        if shuffle_files() <= before:
            break
        time.sleep(0.1)
    assert shuffle_files() <= before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert table.agg(F.sum("n")).first()[0] == 10_000
