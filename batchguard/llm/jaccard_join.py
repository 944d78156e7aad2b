"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

Identical shingle sets are deduplicated first. Chosen-path search then generates candidate edges,
and the sets in each connected component are compared exactly. There are no false positives, and
false negatives can only come from candidate generation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchguard.llm.chosen_path import candidate_edges, plan_search, sketch_text
from batchguard.llm.components import connected_components
from batchguard.llm.documents import document_key, filter_documents
from batchguard.llm.exact_links import count_links
from batchguard.llm.shingle_sets import JoinSettings
from batchguard.llm.text_arrays import sanitize_utf8
from batchguard.operators.joins import aggregate_for_join, materialize_lookup_table
from batchguard.runtime import materialize_as_table


def find_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Link rows whose similarity meets the threshold, and cluster them by connected component.

    Returns per row ``doc_id``, the cluster's smallest id as ``class_id``, ``class_size``, the
    number of other rows linked to it as ``n_links``, and ``kept`` for the cluster representative.
    Duplicate rows are linked to each other and get the same verdict, and null ids sort last.
    Null texts and texts without words have no links and are kept.
    """
    return _verdicts(docs, settings).drop("doc_key")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` from each cluster of near duplicates."""
    return filter_documents(docs, _verdicts(docs, settings))


def _verdicts(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    plan = plan_search(settings)
    sketched = docs.select(document_key(), sketch_text("text", plan).alias("set"))
    indexed_docs = materialize_as_table(
        sketched.select(
            "doc_key", "set.*", F.monotonically_increasing_id().alias("row")
        )
    )
    distinct_sets = materialize_as_table(
        indexed_docs.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("set_id"), F.count("*").alias("copies"))
    )
    sets = indexed_docs.withColumnRenamed("row", "set_id").join(
        distinct_sets.drop("digest"), "set_id"
    )
    groups = connected_components(candidate_edges(sets, plan)).toDF("set_id", "group")
    candidates = sets.select("set_id", "doc_key", "copies", "n_shingles").join(
        groups, "set_id"
    )
    texts = docs.select(document_key(), sanitize_utf8("text").alias("text"))
    members = (
        texts.join(materialize_lookup_table(candidates), "doc_key")
        .drop("doc_key")
        .dropDuplicates(["set_id"])
    )
    links = materialize_as_table(count_links(materialize_as_table(members), settings))
    doc_sets = indexed_docs.select("doc_key", "row", "digest").join(
        distinct_sets, "digest", "left"
    )
    return _assign_clusters(doc_sets, links)


def _assign_clusters(doc_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Cluster linked sets and join the clusters and link counts back to their documents."""
    roots = connected_components(links.select("set_id", "anchor")).toDF(
        "set_id", "root"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    linked_sets = materialize_as_table(link_counts.join(roots, "set_id"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    clustered = materialize_as_table(
        doc_sets.withColumn("set_id", F.coalesce("set_id", "row"))
        .join(linked_sets, "set_id", "left")
        .select(
            "doc_key",
            "doc_key.doc_id",
            F.coalesce("root", "set_id").alias("root"),
            n_links.alias("n_links"),
        )
    )
    representative = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_key"))[
        "doc_key"
    ].alias("first")
    clusters = aggregate_for_join(
        clustered, ["root"], representative, F.count("*").alias("class_size")
    )
    return clustered.join(clusters, "root").select(
        "doc_key",
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        "n_links",
        (F.col("doc_key") == F.col("first")).alias("kept"),
    )
