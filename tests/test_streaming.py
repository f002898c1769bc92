"""Streaming jobs equal their batch forms on the odd table set, across a restart.

The tests land a table as ordered Parquet files in two waves; the job runs
to completion on the first wave, stops, and resumes from its checkpoint on
the second.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from blotter.streaming import jobs as J

CHUNKS = 6


def _run_in_two_waves(table_file: str, landing: str, start, chunks: int = CHUNKS) -> None:
    table = pq.read_table(table_file)
    size = -(-table.num_rows // chunks)
    os.makedirs(landing)
    for wave in (range(chunks // 2), range(chunks // 2, chunks)):
        for i in wave:
            target = os.path.join(landing, f"part-{i:05d}.parquet")
            pq.write_table(table.slice(i * size, size), target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))  # files are read by age
        start().awaitTermination()


def _same(a, b) -> bool:
    a, b = a.select(*sorted(a.columns)), b.select(*sorted(b.columns))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_dedupe_compares_rows_by_digest_in_a_store_on_disk(spark, tmp_path):
    rows = [(1, None, 0.0), (1, "", 0.0), (1, "null", 0.0), (1, None, -0.0), (1, None, None), (1, None, float("nan")), (1, '","b":"', 0.0)]
    frame = spark.createDataFrame(rows * 2, "a long, b string, c double").coalesce(1)
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "ck"))
    frame.write.parquet(landing)
    store = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    for _ in range(2):
        J.start_dedupe(spark.readStream.schema(frame.schema).parquet(landing), out, checkpoint).awaitTermination()
        frame.write.mode("append").parquet(landing)
    assert spark.read.parquet(out).count() == len(rows) - 1  # 0.0 equals -0.0
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == store
    assert "RocksDBStateStoreProvider" in (tmp_path / "ck" / "offsets" / "0").read_text()


def _timeline_of(offenses):
    month = F.to_date(F.date_trunc("month", "first_occurrence_date")).alias("date_month")
    return offenses.groupBy(month, "neighborhood_id").agg(
        F.count("*").alias("offenses"), F.sum("victim_count").alias("victims")
    )
