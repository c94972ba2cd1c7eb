"""Physical plans: the relational operators stay in the JVM, read only the
columns they use, push null tests into the scan and aggregate map-side."""

from stepwise.operators.blocks import assign_blocks, block_counts, select_block
from stepwise.operators.moments import moments
from stepwise.plans import lineitem_jobs as L
from stepwise.sources.examples import read_embeddings_examples, read_lineitem_examples

from compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_moments_plan_is_jvm_pruned_and_partial(spark):
    ex = read_lineitem_examples(spark, data_dir("sf0.01"), keep=())
    plan = _plan(moments(ex, [], 4))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan
    assert "partial_sum" in plan
    assert "IsNotNull(l_quantity)" in plan
    assert "l_shipdate" not in plan and "l_returnflag" not in plan


def test_block_counts_plan_has_no_python(spark):
    plan = _plan(L.block_counts(spark, data_dir("sf0.01")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_select_block_needs_no_shuffle(spark):
    ex = assign_blocks(read_embeddings_examples(spark, data_dir("sf0.01")), "vec_id")
    plan = _plan(select_block(ex, 3))
    assert "Exchange" not in plan and "Python" not in plan


def test_block_counts_cover_every_block(spark):
    ex = assign_blocks(read_embeddings_examples(spark, data_dir("sf0.01")), "vec_id", 42, 25)
    rows = block_counts(ex, 25).collect()
    assert sorted(r["block_id"] for r in rows) == list(range(25))
    assert sum(r["n_rows"] for r in rows) == ex.count()


def test_series_sums_read_the_samples_once(spark):
    from stepwise.plans import series_jobs
    for job in (series_jobs.series_batch_gd_models, series_jobs.series_least_squares):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [sample_id") == 1
