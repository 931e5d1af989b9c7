"""Streaming jobs: a stop and a restart give the batch answer, never double counts."""

from __future__ import annotations

import os
import shutil

from helpers import assert_same_rows
from quarry.plans import artists, listings
from quarry.streaming import jobs


def _chunks(spark, sf_dir, table, scratch, parts=4):
    src = os.path.join(scratch, "all")
    spark.read.parquet(os.path.join(sf_dir, f"{table}.parquet")).repartition(parts).write.parquet(src)
    return sorted(os.path.join(src, f) for f in os.listdir(src) if f.endswith(".parquet"))


def _feed_in(files, target):
    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f, target)


def test_tag_counts_restart(spark, sf0001, scratch):
    files = _chunks(spark, sf0001, "artists", scratch)
    incoming = os.path.join(scratch, "incoming")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _feed_in(files[:2], incoming)
    jobs.run_tag_counts(spark, incoming, out, ckpt, files_per_batch=1)
    _feed_in(files[2:], incoming)
    got = jobs.run_tag_counts(spark, incoming, out, ckpt, files_per_batch=1).collect()
    again = jobs.run_tag_counts(spark, incoming, out, ckpt, files_per_batch=1).collect()
    want = artists.tag_counts(spark, sf0001).collect()
    assert_same_rows(got, want)
    assert_same_rows(again, want)


def test_host_listing_counts_ignore_repeats(spark, sf0001, scratch):
    files = _chunks(spark, sf0001, "listings", scratch, parts=3)
    incoming = os.path.join(scratch, "incoming")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _feed_in(files[:1], incoming)
    jobs.run_host_listing_counts(spark, incoming, out, ckpt)
    _feed_in(files[1:], incoming)
    # the first chunk arrives a second time under another name
    shutil.copy(files[0], os.path.join(incoming, "again-" + os.path.basename(files[0])))
    got = jobs.run_host_listing_counts(spark, incoming, out, ckpt).collect()
    want = listings._listings_per_host(spark, sf0001).collect()
    assert_same_rows(got, want)


def test_long_running_job_picks_up_new_files(spark, sf0001, scratch):
    from quarry.streaming.runner import latest, read_stream, start_updates

    files = _chunks(spark, sf0001, "artists", scratch, parts=2)
    incoming = os.path.join(scratch, "incoming")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _feed_in(files[:1], incoming)
    schema = spark.read.parquet(files[0]).schema
    query = start_updates(jobs.tag_count_updates(read_stream(spark, incoming, schema)), out, ckpt, every="1 second")
    try:
        query.processAllAvailable()
        _feed_in(files[1:], incoming)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(latest(spark, out, ["tag"], ["cnt"]).collect(), artists.tag_counts(spark, sf0001).collect())
