"""Find benchmark items inside documents by MinHash containment search, in built-ins only.

An item has leaked into a document if the document holds at least ``threshold`` of the item's
distinct word shingles. The length of the document plays no part in that share.

Items are partitioned by size. Each gets a bottom-k MinHash signature, where k exceeds the number
of shingles that the largest item of its partition may miss. So a document that contains an item
must match part of its signature, and the search loses nothing. A document probes only partitions
that it is long enough to hold, and only with hashes small enough to be in their signatures.
Candidates are then verified on the shingles' words.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchguard.llm.documents import document_key
from batchguard.operators.joins import materialize_lookup_table
from batchguard.runtime import materialize_as_table

WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
# How much larger the items of each partition may be than those of the one before.
PARTITION_GROWTH = 1.25
# How many hashes of a signature a candidate must match, where the item is long enough.
SIGNATURE_MATCHES = 3
# A shingle of more items than this is boilerplate, and enters signatures only as a last resort.
BOILERPLATE_ITEMS = 16


def find_contamination(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """``doc_id``, ``item_id`` and the exact ``containment`` of every item in every document.

    ``items`` has ``item_id`` and ``text``. Words are runs of letters and digits, in lower case. An
    item with fewer words than a shingle is one shingle, and matches every document that has those
    words in a row. A null text or one without words matches nothing. Repeated rows count once.
    """
    leaks = _compute_containment(docs, items, threshold, shingle_words)
    return leaks.select("doc_key.doc_id", "item_id", "containment")


def flag_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Per row: ``doc_id``, ``contaminated``, ``n_items`` found, and the best match.

    The best match is the ``item_id`` with the highest ``containment``, the smallest id on a tie.
    A clean document has a null item and 0.
    """
    best = F.struct(-F.col("containment"), "item_id")
    found = (
        _compute_containment(docs, items, threshold, shingle_words)
        .groupBy("doc_key")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", best).alias("item_id"),
            F.max("containment").alias("containment"),
        )
    )
    rows = docs.select(document_key(), "doc_id").join(found, "doc_key", "left")
    contaminated = F.col("n_items").isNotNull().alias("contaminated")
    flags = rows.select("doc_id", contaminated, "n_items", "item_id", "containment")
    return flags.fillna(0, ["n_items", "containment"])


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """The rows of ``docs`` that contain no item, unchanged and with their repeats."""
    leaks = _compute_containment(docs, items, threshold, shingle_words)
    leaked = materialize_lookup_table(leaks.select("doc_key").distinct())
    keyed = docs.select(document_key(), F.struct("*").alias("row"))
    return keyed.join(leaked, "doc_key", "left_anti").select("row.*")


def _compute_containment(
    docs: DataFrame, items: DataFrame, threshold: float, width: int
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be in (0, 1] and a shingle needs at least one word"
        )
    texts = docs.select(document_key(), "text")
    item_shingles = _item_shingles(items, threshold, width)
    widths = _collect_shingle_widths(item_shingles) or [width]
    candidates = materialize_as_table(
        _find_candidates(texts, _build_signatures(item_shingles, threshold), widths)
    )
    return _verify_candidates(texts, candidates, item_shingles, widths)


def _collect_shingle_widths(item_shingles: DataFrame) -> list[int]:
    """The numbers of words that the items' shingles have: a short item needs one of its own."""
    widths = item_shingles.select(F.size(F.split("shingle", " "))).distinct()
    return sorted(width for (width,) in widths.collect())


def _explode_shingles(texts: DataFrame, key: str, width: int) -> DataFrame:
    """One row per shingle of each text, with its hash and the text's number of shingles."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0).alias("words")
    length = F.greatest(F.size("words") - width + 1, F.lit(1))
    places = F.when(F.size("words") > 0, F.sequence(F.lit(0), length - 1))
    parts = [F.get("words", F.col("place") + offset) for offset in range(width)]
    return (
        texts.select(key, words)
        .select(key, "words", F.explode(places).alias("place"))
        .select(
            key,
            length.alias("length"),
            F.xxhash64(*parts).alias("hash"),
            F.concat_ws(" ", *parts).alias("shingle"),
        )
    )


def _document_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (_explode_shingles(texts, "doc_key", width) for width in widths),
    )


def _item_shingles(items: DataFrame, threshold: float, width: int) -> DataFrame:
    """The distinct shingles of each item, with its ``size`` and how many of them are ``needed``."""
    item_key = F.struct("item_id", F.xxhash64("text").alias("version")).alias(
        "item_key"
    )
    shingles = _explode_shingles(items.select(item_key, "text"), "item_key", width)
    distinct = shingles.select("item_key", "hash", "shingle").distinct()
    sized = distinct.withColumn(
        "size", F.count("*").over(Window.partitionBy("item_key"))
    )
    return materialize_as_table(
        sized.withColumn("needed", _min_required_matches(F.col("size"), threshold))
    )


def _min_required_matches(size: Column, threshold: float) -> Column:
    return F.greatest(F.ceil(size * threshold - 1e-9), F.lit(1))


def _build_signatures(item_shingles: DataFrame, threshold: float) -> DataFrame:
    """The hashes of every item's signature, and how many ``matches`` a leak must have."""
    partition = F.ceil(F.log(PARTITION_GROWTH, "size")).alias("partition")
    largest = F.ceil(F.pow(PARTITION_GROWTH, partition))
    length = F.least(
        largest - _min_required_matches(largest, threshold) + SIGNATURE_MATCHES,
        F.col("size"),
    )
    matches = length - (F.col("size") - F.col("needed"))
    sharing = item_shingles.groupBy("hash").agg(
        (F.count("*") > BOILERPLATE_ITEMS).alias("common")
    )
    rank = F.row_number().over(Window.partitionBy("item_key").orderBy("common", "hash"))
    return materialize_lookup_table(
        item_shingles.join(sharing, "hash")
        .withColumn("rank", rank)
        .where(F.col("rank") <= length)
        .select("hash", "item_key", "needed", matches.alias("matches"), partition)
    )


def _find_candidates(
    texts: DataFrame, signatures: DataFrame, widths: list[int]
) -> DataFrame:
    """The pairs of a document and an item whose signature it matches often enough."""
    # Sizes grow geometrically, so there are fewer than a hundred partitions.
    partitions = (
        signatures.groupBy("partition").agg(F.min("needed"), F.max("hash")).collect()
    )
    may_match = F.lit(False)
    for _, shortest, ceiling in sorted(partitions):
        may_match |= (F.col("length") >= shortest) & (F.col("hash") <= ceiling)
    return (
        _document_shingles(texts, widths)
        .where(may_match)
        .join(signatures, "hash")
        .groupBy("doc_key", "item_key", "matches")
        .count()
        .where(F.col("count") >= F.col("matches"))
        .select("doc_key", "item_key")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, item_shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Count shared shingles exactly. A document is read once, however many items it matched."""
    suspects = texts.join(
        materialize_lookup_table(candidates.select("doc_key").distinct()), "doc_key"
    )
    present = (
        _document_shingles(suspects, widths)
        .join(materialize_lookup_table(item_shingles.select("hash").distinct()), "hash")
        .select("doc_key", "shingle")
        .distinct()
    )
    containment = (F.col("count") / F.col("size")).alias("containment")
    return (
        candidates.join(item_shingles, "item_key")
        .join(present, ["doc_key", "shingle"])
        .groupBy("doc_key", "item_key", "size", "needed")
        .count()
        .where(F.col("count") >= F.col("needed"))
        .select("doc_key", "item_key.item_id", containment)
    )
