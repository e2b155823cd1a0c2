"""Streaming ingestion and live reports across stops and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.support import spark_rows
from workpulse.operators import reports as rep
from workpulse.streaming import ingest
from workpulse.streaming import live_reports as live

APRIL = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def feed(spark, mid_dir):
    return spark.read.parquet(f"{mid_dir}/usage_events.parquet")


def _land(df, folder, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


def test_ingest_checks_files_and_resumes(spark, feed, mid_dir, tmp_path):
    incoming, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    rejects = str(tmp_path / "rejects")
    _land(feed.where(F.col("received_at") < F.lit(APRIL)), f"{incoming}/a", 3)
    ingest.ingest_event_files(spark, incoming, sink, ckpt, rejects, max_files_per_trigger=2)
    # Restart after more files arrive, one of them with the legacy export's types.
    _land(feed.where(F.col("received_at") >= F.lit(APRIL)), f"{incoming}/b", 2)
    spark.read.parquet(f"{mid_dir}/legacy_events.parquet").coalesce(1).write.parquet(f"{incoming}/c")
    ingest.ingest_event_files(spark, incoming, sink, ckpt, rejects, max_files_per_trigger=2)
    # A third run with nothing new appends nothing.
    ingest.ingest_event_files(spark, incoming, sink, ckpt, rejects)
    got = ingest.read_ingested(spark, sink)
    assert got.exceptAll(feed).count() == 0 and feed.exceptAll(got).count() == 0
    rejected = ingest.read_rejected(spark, rejects).collect()
    assert len(rejected) == 1 and "COMPANY_ID is LongType" in rejected[0]["reason"]


def test_schema_problems_are_named(feed):
    assert ingest.schema_problems(feed.schema) == []
    assert ingest.schema_problems(feed.drop("device_os").schema) == ["DEVICE_OS missing"]


def test_live_reports_survive_a_restart(spark, feed, tmp_path):
    source = str(tmp_path / "arrivals")
    _land(feed.where(F.col("received_at") < F.lit(APRIL)), source, 3)
    outs = {name: (str(tmp_path / f"{name}_out"), str(tmp_path / f"{name}_ckpt"))
            for name in ("pairs", "flags", "top")}

    def run_all():
        live.live_location_device_counts(spark, source, *outs["pairs"], max_files_per_trigger=1)
        live.live_first_week_activity(spark, source, *outs["flags"], max_files_per_trigger=1)
        live.live_top_locations(spark, source, *outs["top"], n=20, max_files_per_trigger=1)

    run_all()
    partial = feed.where(F.col("received_at") < F.lit(APRIL))
    assert spark_rows(live.latest_snapshot(spark, outs["top"][0])) == spark_rows(rep.top_locations(partial))
    _land(feed.where(F.col("received_at") >= F.lit(APRIL)), source, 2)
    run_all()
    pairs = live.latest_by_key(spark, outs["pairs"][0], ["location_id", "device_os"], ["total_events"])
    flags = live.latest_by_key(spark, outs["flags"][0], ["company_id"], ["timesheets_active_first_week"])
    top = live.latest_snapshot(spark, outs["top"][0])
    assert spark_rows(pairs) == spark_rows(rep.events_by_location_device(feed))
    assert spark_rows(flags) == spark_rows(rep.first_week_activity(feed))
    assert spark_rows(top) == spark_rows(rep.top_locations(feed))


def test_footer_types_match_spark(spark, mid_dir, tmp_path):
    # Each footer read by the tasks must give the type names Spark itself reports.
    path = str(tmp_path / "types")
    spark.sql(
        "SELECT 1 AS i, CAST(1 AS BIGINT) AS l, 'x' AS s, current_timestamp() AS ts, "
        "CAST('2024-01-01 00:00:00' AS TIMESTAMP_NTZ) AS ntz, 1.5D AS d, true AS b, "
        "current_date() AS dt, CAST(1 AS DECIMAL(10,2)) AS dec, array(1) AS arr"
    ).write.parquet(path)
    files = spark.read.format("binaryFile").load(f"{path}/*.parquet").select("path")
    row = files.mapInPandas(ingest._read_footers, "path string, problems string, checked boolean").first()
    assert row["checked"]
    spark_view = {f.name: type(f.dataType).__name__ for f in spark.read.parquet(path).schema.fields}
    footer = ingest._open_parquet(row["path"])
    physical = {footer.schema.column(i).name: footer.schema.column(i).physical_type
                for i in range(len(footer.schema))}
    arrow_view = {f.name: ingest._spark_type_name(f.type, physical.get(f.name)) for f in footer.schema_arrow}
    assert arrow_view == spark_view
    legacy = spark.read.format("binaryFile").load(f"{mid_dir}/legacy_events.parquet").select("path")
    problems = legacy.mapInPandas(ingest._read_footers, "path string, problems string, checked boolean").first()
    assert problems["problems"] == ("COMPANY_ID is LongType, expected IntegerType; "
                                    "LOCATION_ID is StringType, expected IntegerType; "
                                    "USER_ID is LongType, expected IntegerType; "
                                    "CREATED_AT is StringType, expected TimestampType; received_at missing")


def test_update_outputs_take_snapshots(spark, feed, tmp_path):
    source = str(tmp_path / "arrivals")
    sink, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(feed, source, 7)
    live.live_location_device_counts(spark, source, sink, ckpt, max_files_per_trigger=1,
                                     snapshot_every=3)
    from workpulse.streaming.batch_sink import BatchSink

    commits = BatchSink(spark, sink).commits()
    assert sorted(r[0] for r in commits.where("snapshot").select("batch_id").collect()) == [3, 6]
    current = live.latest_by_key(spark, sink, ["location_id", "device_os"], ["total_events"])
    assert spark_rows(current) == spark_rows(rep.events_by_location_device(feed))


def test_ingest_accepts_upper_case_columns(spark, feed, tmp_path):
    incoming, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    upper = feed.limit(50).select(*[F.col(c).alias(c.upper()) for c in feed.columns])
    upper.coalesce(1).write.parquet(f"{incoming}/a")
    feed.limit(30).coalesce(1).write.parquet(f"{incoming}/b")
    ingest.ingest_event_files(spark, incoming, sink, ckpt)
    got = ingest.read_ingested(spark, sink)
    assert got.columns == feed.columns and got.count() == 80



def test_replayed_batch_counts_once(spark, tmp_path):
    from workpulse.streaming.batch_sink import BatchSink

    sink = BatchSink(spark, str(tmp_path / "sink"))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    sink.write(rows, 0)
    sink.write(rows, 1)
    sink.write(rows.limit(1), 1)  # a replay of batch 1 after a failure
    # A made-up attempt that died before its commit: on disk, never read.
    rows.withColumn("batch_id", F.lit(2).cast("bigint")).withColumn("attempt", F.lit("dead")) \
        .write.mode("append").partitionBy("batch_id", "attempt").parquet(sink.path)
    got = sorted((r["batch_id"], r["k"]) for r in sink.read().collect())
    assert got == [(0, 1), (0, 2), (1, 1)]


def test_replayed_snapshot_keeps_keys_that_did_not_change(spark, tmp_path):
    sink = str(tmp_path / "out")
    write = live._write_versioned(sink, ["k"], ["n"], snapshot_every=2)
    rows = lambda *pairs: spark.createDataFrame(pairs, "k int, n int")
    write(rows((1, 1)), 0)
    write(rows((2, 1)), 1)
    for _ in range(2):  # the batch with the snapshot is written again after a stop
        write(rows((1, 5)), 2)
    assert spark_rows(live.latest_by_key(spark, sink, ["k"], ["n"])) == [(1, 5), (2, 1)]


def test_damaged_files_and_text_arrival_times_are_rejected(spark, feed, tmp_path):
    incoming, sink, ckpt = tmp_path / "in", str(tmp_path / "sink"), str(tmp_path / "ckpt")
    feed.limit(20).coalesce(1).write.parquet(str(incoming / "good"))
    feed.limit(20).withColumn("received_at", F.col("received_at").cast("string")).coalesce(1).write.parquet(str(incoming / "text"))
    (incoming / "broken.parquet").write_bytes(b"made up for the test: not a Parquet file")
    ingest.ingest_event_files(spark, str(incoming), sink, ckpt)
    assert ingest.read_ingested(spark, sink).count() == 20
    reasons = sorted(r.reason for r in ingest.read_rejected(spark, f"{sink}_rejected").collect())
    assert reasons[0] == "received_at is StringType, expected TimestampType" and reasons[1].startswith("unreadable")


def test_feed_stored_as_folder_and_empty_feed(spark, feed, tmp_path):
    from workpulse.plans import warehouse as W

    feed.limit(300).repartition(3).write.parquet(str(tmp_path / "a/usage_events.parquet"))
    feed.limit(0).write.parquet(str(tmp_path / "b/usage_events.parquet"))
    jobs = [W.events_by_location_device_stream, W.first_week_activity_stream, W.top_locations_stream, W.event_ingest_stream]
    for job, batch in zip(jobs, [rep.events_by_location_device, rep.first_week_activity, rep.top_locations, lambda e: e]):
        table = spark.read.parquet(str(tmp_path / "a/usage_events.parquet"))
        assert spark_rows(job(spark, str(tmp_path / "a"))) == spark_rows(batch(table))
        assert job(spark, str(tmp_path / "b")).count() == 0
