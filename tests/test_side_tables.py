"""Jobs' written tables with a persistent output folder: merges and snapshot
appends are idempotent across re-runs."""

import tempfile
from datetime import datetime

import pytest

from stepwise.plans import series_jobs as S

from compare import assert_same_rows, data_dir, duck


@pytest.fixture()
def output_folder(spark):
    folder = tempfile.mkdtemp(prefix="stepwise-out-")
    spark.conf.set("stepwise.output.dir", folder)
    yield folder
    spark.conf.unset("stepwise.output.dir")


def test_clean_table_merge_is_idempotent(spark, output_folder):
    base = data_dir("sf0.01")
    S.samples_ingest_clean(spark, base)
    S.samples_ingest_clean(spark, base)
    table = spark.read.parquet(f"{output_folder}/clean_samples").drop("event_date")
    want = duck(base).execute(S.CLEAN_SAMPLES_SQL).fetchall()
    assert_same_rows(table.select(*[c for c in
                                    ("sample_id", "series_id", "ts", "features", "label",
                                     "first_ingest_ts")]).collect(), want,
                     ["sample_id", "series_id", "ts", "features", "label", "first_ingest_ts"])


def test_warm_start_rerun_writes_nothing(spark, output_folder):
    base = data_dir("sf0.01")
    first = S.series_warm_start_sgd(spark, base).collect()
    assert first
    snaps = spark.read.parquet(f"{output_folder}/series_warm_start_sgd_snapshots")
    n_series = len({r["series_id"] for r in first})
    assert snaps.count() == n_series
    again = S.series_warm_start_sgd(spark, base).collect()
    assert again == []
    assert spark.read.parquet(f"{output_folder}/series_warm_start_sgd_snapshots").count() == n_series


def test_unreadable_table_is_not_taken_for_a_missing_one(spark, tmp_path):
    from stepwise.sources.tables import read_if_written
    assert read_if_written(spark, str(tmp_path / "nothing")) is None
    table = tmp_path / "table"
    table.mkdir()
    # A made-up damaged file.
    (table / "part-0.parquet").write_bytes(b"damaged")
    with pytest.raises(Exception):
        read_if_written(spark, str(table))
    assert (table / "part-0.parquet").read_bytes() == b"damaged"


def test_merge_only_adds_files_and_keeps_the_earliest_arrival(spark, tmp_path):
    schema = ("sample_id bigint, series_id bigint, ts timestamp, features array<double>, label double, "
              "first_ingest_ts timestamp")

    def rows(*arrivals):
        return spark.createDataFrame([(i, 1, datetime(2026, 1, 5), [1.0], 2.0, datetime(2026, 1, 6, hour))
                                      for i, hour in arrivals], schema)

    path = str(tmp_path / "clean")
    S.merge_clean_samples(spark, rows((1, 5), (2, 5)), path)
    before = {f: f.read_bytes() for f in tmp_path.rglob("*.parquet")}
    S.merge_clean_samples(spark, rows((1, 3), (2, 7), (3, 4)), path)
    assert all(f.read_bytes() == content for f, content in before.items())
    table = spark.read.parquet(path)
    assert table.count() == 4
    found = {r["sample_id"]: r["first_ingest_ts"].hour for r in S.read_merged_samples(table).collect()}
    assert found == {1: 3, 2: 5, 3: 4}


def test_ingest_of_an_empty_feed(spark, tmp_path):
    base = data_dir("sf0.001")
    for name in ("samples", "series"):
        spark.read.parquet(f"{base}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert S.samples_ingest_clean(spark, str(tmp_path)).collect() == []
