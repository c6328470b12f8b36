"""Online features: the state helpers against brute force, and the streaming query's laws."""

import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from compare import data_dir
from ledgerguard.sources.events import FEED_SCHEMA
from ledgerguard.streaming.bounded import bounded_roles
from ledgerguard.sources import events as E


def brute_counts(history, new, window):
    seen = list(history)
    out = []
    for t in new:
        out.append(sum(1 for s in seen if t - window <= s < t))
        seen.append(t)
    return out


def _chunked_feed(spark, tables, folder, chunks):
    """Lay the feed out as ``chunks`` files in arrival order, with rising modification times."""
    feed = spark.read.parquet(os.path.join(tables, "payment_events.parquet"))
    bounds = feed.select(F.percentile_approx("offset_id", [i / chunks for i in range(1, chunks)], 10000)).first()[0]
    edges = [None] + list(bounds) + [None]
    paths = []
    for i in range(chunks):
        part = feed
        if edges[i] is not None:
            part = part.filter(F.col("offset_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("offset_id") <= edges[i + 1])
        staging = os.path.join(tempfile.mkdtemp(prefix="feed-chunk-"), "part")
        part.coalesce(1).write.parquet(staging)
        name = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"chunk-{i:03d}.parquet")
        paths.append((os.path.join(staging, name), target))
    return paths


def test_stream_velocity_matches_sql_on_small_feed(spark):
    from compare import duck
    from ledgerguard.plans import streams, streams_sql

    tables = data_dir("sf0.001")
    assert_same(streams.stream_velocity_job(spark, tables), duck(tables), streams_sql.STREAM_VELOCITY_SQL)


def test_bounded_counts_survive_micro_batches_and_forget_idle_accounts(spark):
    from compare import duck
    from ledgerguard.plans import streams_sql
    from ledgerguard.streaming.bounded import bounded_roles, pair_counts

    tables, work = data_dir("sf0.001"), tempfile.mkdtemp(prefix="bounded-")
    feed_dir = os.path.join(work, "feed")
    os.makedirs(feed_dir)
    for k, (src, dst) in enumerate(_chunked_feed(spark, tables, feed_dir, 5)):
        shutil.copy(src, dst)
        os.utime(dst, (1_000_000 + k, 1_000_000 + k))
    stream = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(feed_dir)
    query = (
        bounded_roles(E.valid_events(stream)).writeStream.format("parquet").option("path", f"{work}/out")
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert_same(pair_counts(spark.read.parquet(f"{work}/out")), duck(tables), streams_sql.STREAM_VELOCITY_BOUNDED_SQL)
    kept = [p.stateOperators[0].numRowsTotal for p in query.recentProgress]
    entities = E.valid_events(E.read_feed(spark, tables)).selectExpr("explode(array('s' || account_id, 'r' || recipient_id)) AS e").distinct().count()
    assert kept[-1] < max(kept) and max(kept) < entities
