"""Train the block classifier on a bounded sample of labelled pages and apply it to all pages in one pass."""

from difflib import SequenceMatcher
from itertools import chain, compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlens.llm.tasks import annotate
from txlens.llm.webpages.blocks import Block, extract_leaf_blocks
from txlens.llm.webpages.crf import ChainCrf
from txlens.llm.webpages.features import block_features
from txlens.llm.webpages.labelled import (
    generate_synthetic_pages,
    label_pages_from_markup,
)


def sample_training_pages(
    pages: DataFrame, max_pages: int, max_page_bytes: int = 50_000
) -> DataFrame:
    """Sample up to `max_pages` pages of at most `max_page_bytes` each, selected by a hash of their `html`."""
    return (
        pages.filter(F.octet_length("html") <= max_page_bytes)
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )


def _labels(blocks: list[Block], main_text: str) -> list[bool]:
    """Flag the blocks that are lines of the main text. Sequence alignment disambiguates blocks with equal text."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    labels = [False] * len(blocks)
    for start, _, size in SequenceMatcher(
        None, [block.text for block in blocks], lines, False
    ).get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 2000, max_page_bytes: int = 50_000
) -> ChainCrf:
    """Fit the model to pages with `html` and `main_text` (one block per line), skipping rows where either is null.

    Fitting runs on the driver, so only the bounded sample from `sample_training_pages` is used.
    """

    def build_examples(rows: pa.StructArray) -> dict[str, pa.Array]:
        page_blocks = [
            extract_leaf_blocks(html) for html in rows.field("html").to_pylist()
        ]
        features = [list(block_features(blocks)) for blocks in page_blocks]
        labels = map(_labels, page_blocks, rows.field("main_text").to_pylist())
        return {
            "features": pa.array(features, pa.list_(pa.list_(pa.string()))),
            "labels": pa.array(labels, pa.list_(pa.bool_())),
        }

    df = sample_training_pages(
        labelled_pages.select("html", "main_text").dropna(), max_pages, max_page_bytes
    )
    schema = "features array<array<string>>, labels array<boolean>"
    rows = (
        annotate(df, F.struct("html", "main_text"), schema, build_examples)
        .select("features", "labels")
        .collect()
    )
    return ChainCrf.fit(
        [row.features for row in rows], chain.from_iterable(row.labels for row in rows)
    )


def bootstrap_extractor(
    pages: DataFrame, n_sampled: int = 300, n_synthetic: int = 900
) -> ChainCrf:
    """Train a model for an unlabelled corpus on synthetic pages and sampled pages labelled from their markup."""
    df = label_pages_from_markup(sample_training_pages(pages.select("html"), n_sampled))
    return train_extractor(
        df.union(generate_synthetic_pages(pages.sparkSession, n_synthetic)),
        n_sampled + n_synthetic,
    )


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add or replace `text` with the blocks of the full `html` classified as main content, one per line.

    Character references are decoded, and whitespace within a block, including `<br>`, collapses to one space. Null
    or empty pages and pages without an article produce an empty string. Returns one row per input row.
    """

    def extract_batch(htmls: pa.Array) -> dict[str, pa.Array]:
        page_blocks = [extract_leaf_blocks(html) for html in htmls.to_pylist()]
        main_blocks = map(
            compress, page_blocks, model.decode(map(block_features, page_blocks))
        )
        return {
            "text": pa.array(
                ("\n".join(block.text for block in blocks) for blocks in main_blocks),
                pa.string(),
            )
        }

    return annotate(pages, "html", "text string", extract_batch)
