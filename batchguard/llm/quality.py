"""Score document quality with interpretable rules over text statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.llm.documents import sample_labelled_documents
from batchguard.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from batchguard.llm.text_statistics import STATISTICS, text_statistics


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    penalty: float = 0.0005,
    seed: int = 1,
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents with a binary ``quality`` label in ``labels``.

    Samples at most ``max_examples`` documents. Their statistics are computed on the cluster, so
    only a small feature vector per example is collected to the driver. Null labels are ignored.
    """
    sample_df = sample_labelled_documents(docs, labels, "quality", max_examples, seed)
    stats_df = sample_df.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    )
    table = (
        stats_df.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    )
    features = {name: table[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(features, table["label"].to_numpy(), penalty, seed)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is high quality.

    Null and empty texts are scored normally, with all statistics equal to 0.
    """
    stats_df = docs.select("doc_id", text_statistics("text").alias("statistics"))
    return stats_df.select(
        "doc_id", model.probability(F.col("statistics")).alias("score")
    )
