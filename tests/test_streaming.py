"""Streaming jobs equal their batch versions, also across a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from adlens.operators import reports
from adlens.plans import inputs
from adlens.plans import profiles as jobs
from adlens.streaming import jobs as streams
from adlens.streaming.changelog import compact, read_latest
from tests.compare import rows_of


def split_log(root: str, folder: str, parts: int, first: int = 0, last: int | None = None):
    table = pq.read_table(os.path.join(root, "bid_log.parquet"))
    size = -(-table.num_rows // parts)
    for i in range(first, parts if last is None else last):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_region_funnel_survives_a_restart(spark, sf001, scratch):
    src, log, ckpt = f"{scratch}/src", f"{scratch}/changelog", f"{scratch}/ckpt"
    os.makedirs(src)
    split_log(sf001, src, 6, 0, 3)
    partial = streams.stream_region_funnel_from(spark, src, log, ckpt, max_files_per_trigger=1)
    assert partial.count() > 0
    split_log(sf001, src, 6, 3, 6)
    final = streams.stream_region_funnel_from(spark, src, log, ckpt, max_files_per_trigger=2)
    batch = reports.report_region(inputs.bid_log(spark, sf001))
    assert rows_of(final) == rows_of(batch)
    again = streams.stream_region_funnel_from(spark, src, log, ckpt)
    assert rows_of(again) == rows_of(batch)


def test_a_folder_table_with_an_old_file_is_read_whole(spark, sf0001, scratch):
    table = f"{scratch}/root/bid_log.parquet"
    os.makedirs(table)
    split_log(sf0001, table, 3)
    os.utime(f"{table}/part-002.parquet", (1_000_000_000, 1_000_000_000))
    got = streams.stream_region_funnel(spark, f"{scratch}/root")
    assert rows_of(got) == rows_of(reports.report_region(inputs.bid_log(spark, sf0001)))


def test_user_profiles_stream_equals_batch(spark, sf0001, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    split_log(sf0001, src, 3)
    got = streams.stream_user_profiles_from(spark, src, inputs.taggers_sides(spark, sf0001),
                                            f"{scratch}/log", f"{scratch}/ckpt",
                                            max_files_per_trigger=1)
    assert rows_of(got) == rows_of(jobs.user_profiles(spark, sf0001))


def test_compacted_changelog_reads_the_same(spark, sf001, scratch):
    src, log, ckpt = f"{scratch}/src", f"{scratch}/changelog", f"{scratch}/ckpt"
    os.makedirs(src)
    split_log(sf001, src, 4, 0, 2)
    streams.stream_region_funnel_from(spark, src, log, ckpt, max_files_per_trigger=1)
    schema = streams.region_funnel_sums(read_table_stream(spark, src)).schema
    keys = ["provincename", "cityname"]
    compact(spark, log, keys, schema, f"{scratch}/snap1")
    split_log(sf001, src, 4, 2, 4)
    streams.stream_region_funnel_from(spark, src, log, ckpt, max_files_per_trigger=1)
    full = read_latest(spark, log, keys, schema)
    snapped = read_latest(spark, log, keys, schema, snapshot=f"{scratch}/snap1")
    assert rows_of(snapped) == rows_of(full)
    compact(spark, log, keys, schema, f"{scratch}/snap2", snapshot=f"{scratch}/snap1")
    assert rows_of(read_latest(spark, log, keys, schema, snapshot=f"{scratch}/snap2")) == rows_of(full)
    batch = reports.report_region(inputs.bid_log(spark, sf001))
    assert rows_of(streams.region_funnel_result(spark, log, schema)) == rows_of(batch)


def read_table_stream(spark, folder):
    return streams.read_log_stream(spark, folder)
