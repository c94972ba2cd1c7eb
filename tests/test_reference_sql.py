"""Relational jobs against DuckDB reference SQL, on the regular and the odd
(nulls, copies, repeated keys) tables."""

import pytest

from stepwise.operators import lateness
from stepwise.plans import (embeddings_jobs as E, lineitem_jobs as L, notebook_jobs as N,
                            packed_jobs as PK, points_jobs as P, series_jobs as S)

from compare import assert_same_rows, data_dir, duck

CASES = [
    (L.to_examples, L.VALID_ORDER_LINES_SQL),
    (L.block_counts, L.BLOCK_ROW_COUNTS_SQL),
    (L.block_gradient_sum, L.BLOCK_GRADIENT_SUMS_AT_ZERO_SQL),
    (L.mean_gradient, L.MEAN_GRADIENT_AT_ZERO_SQL),
    (L.minibatch_step, L.BLOCK_STEP_FROM_ZERO_SQL),
    (L.fit_batch_gd, L.BATCH_DESCENT_WEIGHTS_SQL),
    (E.assign_blocks, E.HASH_BLOCKS_OF_EMBEDDINGS_SQL),
    (E.select_block, E.BLOCK_THREE_ROWS_SQL),
    (E.vec_scale, E.SCALED_BY_TEN_SQL),
    (E.vec_dot, E.DOT_AND_SQUARED_NORM_SQL),
    (E.vec_add, E.PLUS_LITERAL_SQL),
    (E.vec_sub, E.MINUS_LITERAL_SQL),
    (E.row_gradient, E.GRADIENT_AT_LITERAL_SQL),
    (E.normalized_step, E.NORMALIZED_STEP_AT_LITERAL_SQL),
    (P.points_quality_report, P.POINT_STATUS_COUNTS_SQL),
    (P.points_ingest_clean, P.CANONICAL_POINT_EXAMPLES_SQL),
    (P.preview, P.FIRST_TWENTY_POINTS_SQL),
    (P.runs_validate, P.RUN_VERDICTS_SQL),
    (S.samples_quarantine, S.SAMPLE_REJECTIONS_SQL),
    (S.samples_ingest_clean, S.CLEAN_SAMPLES_SQL),
    (S.models_quarantine, S.UNUSABLE_SNAPSHOTS_SQL),
    (S.latest_model_snapshots, S.CURRENT_SNAPSHOTS_SQL),
    (PK.packed_blocks_unpack, PK.UNPACKED_INNER_ROWS_SQL),
    (PK.packed_blocks_audit, PK.BLOCK_AUDIT_SQL),
    (N.synth_linear, N.LINEAR_TABLE_SQL),
    (S.score_samples_latest_models, S.SAMPLE_SCORES_SQL),
    (S.series_model_scores, S.HOLDOUT_SCORES_SQL),
    (E.pack_block_pages, E.PACKED_PAGES_SQL),
    (E.resample, E.POISSON_MULTIPLICITIES_SQL),
    (lambda spark, d: lateness.late_rows(
        spark.read.parquet(f"{d}/samples.parquet")), lateness.LATE_FEED_ROWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[
    getattr(c[0], "__name__", "late_rows") if getattr(c[0], "__name__", "") != "<lambda>"
    else "late_rows" for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    base = data_dir(scale)
    df = job(spark, base)
    got = df.collect()
    want = duck(base).execute(sql).fetchall()
    assert_same_rows(got, want, df.columns)
