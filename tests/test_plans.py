"""The physical plans have the shape the design relies on."""

from quire.plans import scoring, study


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tfidf_plan_is_jvm_only_with_broadcast_vocabulary(spark, sf0001):
    plan = _plan(scoring.scored_reviews(spark, sf0001))
    assert "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "MapInPandas" not in plan


def test_scoring_does_not_join_text_back(spark, sf0001):
    plan = _plan(scoring.scored_reviews(spark, sf0001))
    assert "SortMergeJoin" not in plan


def test_scoring_does_not_regroup_reviews(spark, sf0001):
    assert "hashpartitioning" not in _plan(scoring.scored_reviews(spark, sf0001))


def test_completeness_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(scoring.rating_histogram(spark, sf0001))
    assert "IsNotNull(review_rating)" in plan


def test_length_study_prunes_columns(spark, sf0001):
    plan = _plan(study.avg_review_length(spark, sf0001))
    assert "ReadSchema: struct<asin:string,review_text:string>" in plan
