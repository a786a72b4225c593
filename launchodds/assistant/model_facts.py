"""Model metrics and feature importances, with columns ``topic``, ``item``, ``place``, ``score`` and ``f1``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, broadcast, col, lit, row_number

from launchodds.functions.numbers import quantize_for_ranking
from launchodds.operators.small import collect_small, materialize_small

NUM_TOP_FEATURES = 10

_SENTENCE_TEMPLATES = {
    "model": "The best model is {best}. By mean ROC AUC: {ranking}.",
    "features": "The most influential feature is {best}. By mean influence: {ranking}.",
}


def build_model_facts(
    model_comparison: DataFrame, feature_ranking: DataFrame
) -> DataFrame:
    """Rank models by mean ROC AUC across runs and union them with the top-ranked features."""
    rank = row_number().over(
        Window.orderBy(quantize_for_ranking(col("score")).desc(), "item")
    )
    models = (
        model_comparison.groupBy(col("model").alias("item"))
        .agg(avg("roc_auc_mean").alias("score"), avg("f1_mean").alias("f1"))
        .where("score IS NOT NULL")
        .select(lit("model").alias("topic"), "item", rank.alias("place"), "score", "f1")
    )
    top_features = feature_ranking.where(col("place") <= NUM_TOP_FEATURES)
    features = top_features.selectExpr(
        "'features'", "feature", "place", "mean_abs_attribution", "NULL"
    )
    return materialize_small(models.union(features).orderBy("topic", "place"))


def join_facts_to_questions(question_intents: DataFrame, facts: DataFrame) -> DataFrame:
    """Join model facts to questions on topic."""
    question_topics = question_intents.selectExpr(
        "question_id", "explode(topics) AS topic"
    )
    return question_topics.join(broadcast(facts), "topic").select(
        "question_id", *facts.columns
    )


def format_fact_sentences(facts: DataFrame) -> dict[str, str]:
    """Render the sentence template for each topic that has facts."""
    rows, sentences = collect_small(facts), {}
    for topic, template in _SENTENCE_TEMPLATES.items():
        if topic_rows := [row for row in rows if row.topic == topic]:
            ranking = ", ".join(f"{row.item} {row.score:.3f}" for row in topic_rows)
            sentences[topic] = template.format(best=topic_rows[0].item, ranking=ranking)
    return sentences
