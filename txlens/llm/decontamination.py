"""Find short benchmark items in long documents by MinHash containment search, using only built-in Spark functions.

An item's containment in a document is the fraction of its distinct word shingles that also occur in the document.
The Jaccard similarity of such a pair is near zero, so standard MinHash banding would miss it. Instead, an item's
signature is its k smallest shingle hashes, and a document's is all of its hashes up to the largest of those. The
fraction of the k hashes they share estimates the containment (Broder, 1997; Koslicki and Zabeti, 2019).

Items are partitioned by size, as in LSH Ensemble (Zhu et al., 2016). A partition's upper bound determines how many
of a matching item's shingles can be missing, and its k is set just above that, so there are no false negatives.
Its lower bound determines the minimum document length to search. Candidate pairs are then verified against the
actual shingles.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.llm.frames import doc_key, wrap_rows
from txlens.plans.lookup import lookup
from txlens.plans.scratch import stage

# Matching hashes required for a candidate pair, so that a single common phrase is not enough.
_MIN_MATCHES = 3
# Shingles found in more items than this (e.g. shared instructions) are used in a signature only as a last resort.
_COMMON_SHINGLE_THRESHOLD = 8


def _explode_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode `text` into one row per position, with its `shingle`, its `hash` and the total number of `positions`."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    positions = F.expr(
        f"if(size(words) > 0, greatest(size(words) - {shingle_words - 1}, 1), NULL)"
    )
    tokenized = df.withColumn("words", words).withColumn("positions", positions)
    tokenized = tokenized.withColumn(
        "first", F.expr("explode(sequence(0, positions - 1))")
    )
    word_cols = [
        F.get("words", F.col("first") + offset) for offset in range(shingle_words)
    ]
    shingled = tokenized.withColumns(
        {"shingle": F.concat_ws(" ", *word_cols), "hash": F.xxhash64(*word_cols)}
    )
    return shingled.drop("text", "words", "first")


def _required_overlap(size: Column, threshold: float) -> Column:
    """Return how many of `size` shingles must match to meet the threshold, avoiding floating-point rounding errors."""
    return F.ceil(size * F.lit(Decimal(str(threshold)))).cast("long")


def _build_signatures(shingles: DataFrame, threshold: float) -> DataFrame:
    """Return the signature `hash` values of each `item`, its required `matches` and its partition's `least_size`."""
    hash_counts = shingles.groupBy("hash").agg(
        F.greatest(F.count("*"), F.lit(_COMMON_SHINGLE_THRESHOLD)).alias("uses")
    )
    upper_bound = F.pow(2, F.ceil(F.log2("item_shingles"))).cast("long")
    signature_size = F.least(
        upper_bound - _required_overlap(upper_bound, threshold) + _MIN_MATCHES,
        "item_shingles",
    )
    max_missing = F.col("item_shingles") - _required_overlap(
        F.col("item_shingles"), threshold
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy("uses", "hash"))
    return (
        lookup(shingles, hash_counts, ["hash"], "inner")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= signature_size)
        .select(
            "hash",
            "item",
            "rank",
            (signature_size - max_missing).alias("matches"),
            _required_overlap(F.shiftright(upper_bound, 1) + 1, threshold).alias(
                "least_size"
            ),
        )
    )


def _find_candidates(
    docs: DataFrame, signatures: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the (`doc_key`, `item`) pairs whose signatures share enough hashes."""
    # There is one size partition per power of two, so this collects a few dozen rows at most.
    partitions = signatures.groupBy("least_size").agg(F.max("hash")).collect()
    hash_cutoff = F.lit(None)
    for min_size, max_hash in partitions:
        hash_cutoff = F.greatest(
            hash_cutoff, F.when(F.col("positions") >= min_size, max_hash)
        )
    hashes = (
        _explode_shingles(docs, shingle_words)
        .filter(F.col("hash") <= hash_cutoff)
        .select("doc_key", "hash")
    )
    pairs = hashes.join(signatures, "hash").groupBy("doc_key", "item", "matches")
    match_counts = pairs.agg(F.count_distinct("rank").alias("found"))
    return match_counts.filter("found >= matches").select("doc_key", "item")


def _find_verified_matches(
    docs: DataFrame, items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return the (`doc_key`, `item`) pairs whose exact containment meets the threshold.

    The benchmark-side tables are staged, so Spark knows their sizes and broadcasts only the small ones.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = docs.select(doc_key(), "text")
    deduped = (
        _explode_shingles(items.select("item", "text"), shingle_words)
        .select("item", "shingle", "hash")
        .distinct()
    )
    shingles = stage(
        deduped.withColumn(
            "item_shingles", F.count("*").over(Window.partitionBy("item"))
        )
    ).frame
    signatures = stage(_build_signatures(shingles, threshold))
    candidates = signatures.succeeded_by(
        _find_candidates(texts, signatures.frame, shingle_words)
    ).frame

    candidate_docs = lookup(
        texts,
        stage(candidates.select("doc_key").distinct()).frame,
        ["doc_key"],
        "left_semi",
    )
    doc_shingles = _explode_shingles(candidate_docs, shingle_words).select(
        "doc_key", "shingle"
    )
    expected_shingles = candidates.join(shingles.drop("hash"), "item")
    matched = expected_shingles.join(
        doc_shingles.distinct(), ["doc_key", "shingle"], "left_semi"
    )
    overlap_counts = matched.groupBy("doc_key", "item", "item_shingles").agg(
        F.count("*").alias("shared_shingles")
    )
    return overlap_counts.filter(
        F.col("shared_shingles") >= _required_overlap(F.col("item_shingles"), threshold)
    )


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    """Add a content hash as the `item` key, so that identical texts are searched for only once."""
    return benchmark.select(
        "item_id", "text", F.substring(F.sha2("text", 256), 1, 32).alias("item")
    )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Find all (document, benchmark item) pairs where the document has at least `threshold` of the item's shingles.

    Words are lowercased runs of letters and digits, so formatting and punctuation do not affect matching. A text
    with fewer than `shingle_words` words is a single shingle and only matches the same short text. Null texts and
    texts without words match nothing. The result has `doc_id`, `item_id`, `item_shingles`, `shared_shingles` and
    `containment`. Duplicate rows count once, different texts with the same id count separately, null ids are
    preserved, and other columns are ignored.
    """
    items = _deduplicate_items(benchmark)
    pairs = _find_verified_matches(docs, items, threshold, shingle_words).join(
        items.select("item", "item_id").distinct(), "item"
    )
    containment = (F.col("shared_shingles") / F.col("item_shingles")).alias(
        "containment"
    )
    return pairs.select(
        "doc_key.doc_id", "item_id", "item_shingles", "shared_shingles", containment
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop the documents that `find_benchmark_items` matches. Other rows, including duplicates, are unchanged."""
    pairs = _find_verified_matches(
        docs, _deduplicate_items(benchmark), threshold, shingle_words
    )
    contaminated = stage(pairs.select("doc_key").distinct()).frame
    return lookup(wrap_rows(docs), contaminated, ["doc_key"], "left_anti").select(
        "row.*"
    )
