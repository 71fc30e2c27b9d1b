"""Predefined corpus queries. Each applies one operator to a full table in a data directory."""

from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.llm import tables
from txlens.llm.chat import rotate_perspectives
from txlens.llm.decontamination import find_benchmark_items
from txlens.llm.ngrams.corpus import encode_corpus
from txlens.llm.ngrams.model import score_documents, train_model
from txlens.llm.pii import RECOGNIZERS, find_pii
from txlens.llm.quality import apply_rules, calibrate
from txlens.llm.simhash import near_duplicate_groups
from txlens.llm.substrings import remove_repeated_passages
from txlens.llm.tasks import annotate
from txlens.llm.tokens.bpe import WordDecoder, encode_texts
from txlens.llm.tokens.counting import count_tokens
from txlens.llm.webpages.extraction import bootstrap_extractor, extract_main_text

CONTEXT_LIMIT = 4096


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, returning word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(tables.documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each conversation into a masked training sample from each participant's perspective."""
    return rotate_perspectives(tables.conversations(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the cutoffs calibrated for its language."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text", "lang")
    return apply_rules(docs, calibrate(docs, tables.labels(spark, data_dir))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "tolerance",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash for the kinds reported regardless of score."""
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.certain]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_pii(tables.documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = tables.pages(spark, data_dir)
    extracted = extract_main_text(pages, bootstrap_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on an 80% split of the documents."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    corpus = encode_corpus(tables.documents(spark, data_dir), held_out=held_out)
    return score_documents(train_model(corpus), corpus)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and SentencePiece tokens, and flag documents over `CONTEXT_LIMIT` tokens."""
    return count_tokens(
        tables.documents(spark, data_dir), tables.tokenizer_path(tables.PIECE_MODEL)
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's 5-word shingles."""
    return find_benchmark_items(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its connected component (Hamming distance <= 4)."""
    groups = near_duplicate_groups(
        tables.documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-level BPE token count, with hashes of the token ids and the decoded text."""
    tokenizer = tables.tokenizer_path(tables.WORD_TOKENIZER)
    encoded = encode_texts(tables.documents(spark, data_dir), tokenizer)
    decoder = WordDecoder(tokenizer)

    def hash_and_decode(token_ids: pa.ListArray) -> dict[str, object]:
        flat_ids = token_ids.values.to_numpy().astype("<u4")
        digests = [
            sha256(flat_ids[start:end]).hexdigest()
            for start, end in pairwise(token_ids.offsets.to_numpy())
        ]
        return {"ids_sha256": digests, "decoded": decoder.decode(token_ids)}

    decoded = annotate(
        encoded, "token_ids", "ids_sha256 string, decoded string", hash_and_decode
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
