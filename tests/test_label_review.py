"""Tests for the shuffle cost of sampling articles for editorial review, using synthetic texts."""

from topicmill.operators.label_review import sample_by_uncertainty
from topicmill.sources.scratch import materialize


def test_uncertainty_sampling_avoids_shuffle_joins_on_words(
    spark, setting, written_plans
):
    columns = (
        "id AS doc_id",
        "array(string(id % 2)) AS labels",
        "array(concat('word', id % 4)) AS words",
    )
    docs = materialize(spark.range(12).selectExpr(*columns))
    with setting("spark.sql.autoBroadcastJoinThreshold", -1):
        sampled_df = sample_by_uncertainty(docs, 2, 6)
    assert sorted(map(tuple, sampled_df.select("step", "doc_id").collect())) == [
        (1, 0),
        (1, 1),
        (2, 2),
        (2, 3),
    ]
    assert not any(
        "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        for plan in written_plans
        if "words" in plan
    )
