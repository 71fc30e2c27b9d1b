"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Each rule compares a ratio, such as symbols per word, with a nominal limit. All limits in a stratum are scaled by
one `tolerance`, which is calibrated on labelled documents as in "Learn then Test" (Angelopoulos et al., 2021).
The candidate tolerances form a fixed grid, so the labels are a true holdout. A candidate is certified if an exact
binomial test rejects the null hypothesis that its false rejection rate exceeds `risk`.

Two corrections keep the family-wise error rate within `1 - confidence`: fixed-sequence testing over the grid, from
lenient to strict, and a Bonferroni correction across strata. The guarantee then holds for all certified candidates
simultaneously, so it is safe to select the one that misclassifies the fewest labelled documents.

Strata with too few good labels to certify any candidate are pooled and tested with their combined error budget.
The guarantee then holds for the pool, weighted by its mix of labels, and not for each stratum in it.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txlens.llm.arrays import lengths_to_offsets, distinct_rows, run_sums
from txlens.llm.frames import unwrap_rows
from txlens.llm.tasks import annotate
from txlens.llm.words import TokenizedTexts, to_utf8_bytes, to_text_array, split_words
from txlens.plans.lookup import prefilter_for_join, salted_lookup
from txlens.plans.scratch import stage


class Rule(NamedTuple):
    """A document fails if the SQL expression `share` exceeds `limit` times its stratum's tolerance."""

    name: str
    share: str
    limit: float


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.1),
    Rule("capitals", "try_divide(n_upper_words, n_words)", 0.15),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.5),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.4),
    Rule("long_words", "try_divide(word_chars, n_words)", 10.0),
    Rule("short_words", "try_divide(n_words, word_chars)", 0.4),
)
SYMBOLS = b"#*$%&|<>"
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
)
_REPEAT_WIDTH = 3
_LEVELS_PER_DOUBLING = 8


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    rows = pc.list_parent_indices(lines).to_numpy()[has_word]
    (distinct, _), _ = distinct_rows(
        [rows, lines.values.dictionary_encode().indices.to_numpy()[has_word]]
    )
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        distinct, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    _, codes = words.coded()
    starts, rows = words.windows(_REPEAT_WIDTH)
    _, groups = distinct_rows(
        [rows, *(codes[starts + offset] for offset in range(_REPEAT_WIDTH))]
    )
    repeated = starts[np.bincount(groups)[groups] > 1]
    covered = np.zeros(len(codes), bool)
    covered[repeated[:, None] + np.arange(_REPEAT_WIDTH)] = True
    return run_sums(covered, words.bounds)


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    texts = to_text_array(texts)
    words = split_words(texts)
    n_lines, n_distinct_lines = _count_lines(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    symbol_offsets = np.flatnonzero(
        is_symbol[np.frombuffer(b"".join(to_utf8_bytes(texts)), np.uint8)]
    )
    return {
        "n_words": words.counts,
        "word_chars": run_sums(pc.utf8_length(words.values).to_numpy(), words.bounds),
        "n_symbols": np.diff(
            np.searchsorted(
                symbol_offsets, lengths_to_offsets(pc.binary_length(texts).to_numpy())
            )
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_upper_words": run_sums(
            pc.utf8_is_upper(words.values).to_numpy(zero_copy_only=False), words.bounds
        ),
    }


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the quality signals used by the rules (all 0 for a null or empty text) and the `base_failed` flag.

    The signals are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines` (non-blank lines),
    `n_dup_lines` (duplicates of an earlier line), `n_repeat_words` (words in a repeated trigram) and
    `n_upper_words`. A text fails the base check if it is too short or mostly repetition.
    """
    signals = annotate(
        docs, "text", ", ".join(f"{name} long" for name in _SIGNALS), _compute_signals
    )
    return signals.withColumn("base_failed", F.expr(BASE_FAILED))


def allowed_rejections(trials: int, risk: float, error: float) -> int:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= error, or -1 if no k >= 0 qualifies."""
    # Terms this far from the mean underflow to zero in double precision.
    margin = 40 * math.sqrt(trials * risk) + 1
    counts = np.arange(
        max(0, int(trials * risk - margin)),
        min(trials, int(trials * risk + margin)) + 1,
    )
    log_factorial = np.vectorize(lambda n: math.lgamma(n + 1))
    log_binom = (
        log_factorial(trials) - log_factorial(counts) - log_factorial(trials - counts)
    )
    cdf = np.cumsum(
        np.exp(
            log_binom + counts * math.log(risk) + (trials - counts) * math.log1p(-risk)
        )
    )
    return int(counts[0] + np.searchsorted(cdf, error, side="right") - 1)


def _min_trials(risk: float, error: float) -> int:
    """Return the minimum number of good labels needed to certify any tolerance."""
    trials = math.floor(math.log(error) / math.log1p(-risk))
    while allowed_rejections(trials, risk, error) < 0:
        trials += 1
    return trials


def _min_passing_level(rule: Rule) -> Column:
    """Return the lowest tolerance level at which a document passes the rule. Level 0 is the nominal limit."""
    return F.ceil(
        F.log2(F.greatest(F.expr(rule.share) / rule.limit, F.lit(1.0)))
        * _LEVELS_PER_DOUBLING
    )


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Calibrate each stratum's tolerance on all of its labelled documents that pass the base check.

    With probability `confidence`, no stratum's false rejection rate on such documents exceeds `risk`. Returns one
    row per `stratum` (a struct; null fields are ordinary values) with `rung` (the tolerance level), `tolerance`,
    `n_good`, `n_bad`, `good_rejected`, `bad_kept` and the `allowed` rejections. Labels with a null are ignored.
    Each `doc_id` counts once, using its worst text, and is good if any of its labels is good.

    Strata with too few good labels to certify any tolerance are pooled into one row whose `stratum` itself is
    null, and the guarantee holds for the pool as a whole. That row is omitted if the pool also has too few.
    """
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("bool_or(quality = 1) AS is_good"))
    )
    texts = prefilter_for_join(
        docs.select("doc_id", "text", F.struct(*strata).alias("stratum")),
        labels,
        ["doc_id"],
    )
    doc_levels = (
        with_signals(texts)
        .filter("NOT base_failed")
        .groupBy("doc_id", "stratum")
        .agg(F.max(F.array_max(F.array(*map(_min_passing_level, rules)))).alias("rung"))
    )
    label_counts = F.expr("count_if(is_good) AS good"), F.expr(
        "count_if(NOT is_good) AS bad"
    )
    histogram = stage(
        doc_levels.join(doc_labels, "doc_id")
        .groupBy("stratum", "rung")
        .agg(*label_counts)
    )
    error = (1 - confidence) / max(
        1, histogram.frame.select("stratum").distinct().count()
    )

    def compute_rejection_limits(sizes: pa.Array) -> dict[str, pa.Array]:
        allowed = [
            allowed_rejections(size["n_good"], risk, error * size["n_strata"])
            for size in sizes.to_pylist()
        ]
        return {"allowed": pa.array(allowed, pa.int64())}

    # Tolerance levels are log-spaced, so each window partition has at most a few hundred rows.
    stratum_window = Window.partitionBy("stratum")
    cumulative_window = stratum_window.orderBy("rung")
    # Pooling depends only on label counts. Using the observed levels would invalidate the test.
    has_enough = F.sum("good").over(stratum_window) >= _min_trials(risk, error)
    pooled = histogram.frame.withColumns(
        {"member": F.col("stratum"), "stratum": F.when(has_enough, F.col("stratum"))}
    )
    totals = (
        F.sum("good").alias("n_good"),
        F.sum("bad").alias("n_bad"),
        F.count_distinct("member").alias("n_strata"),
    )
    sizes = pooled.groupBy(F.col("stratum").alias("tested")).agg(
        F.struct(*totals).alias("size")
    )
    rejection_limits = annotate(
        sizes, "size", "allowed long", compute_rejection_limits
    ).select("tested", "size.*", "allowed")
    level_counts = pooled.groupBy("stratum", "rung").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")
    )
    candidates = level_counts.join(
        rejection_limits, F.expr("stratum <=> tested")
    ).withColumns(
        {
            "tolerance": F.pow(2.0, F.col("rung") / _LEVELS_PER_DOUBLING),
            "good_rejected": F.col("n_good") - F.sum("good").over(cumulative_window),
            "bad_kept": F.sum("bad").over(cumulative_window),
        }
    )
    # Rejections grow monotonically with strictness, so this filter is equivalent to fixed-sequence testing.
    certified = candidates.filter("good_rejected <= allowed")
    details = F.struct(
        "rung", "tolerance", "n_good", "n_bad", "good_rejected", "bad_kept", "allowed"
    )
    best = F.min_by(
        details, F.expr("struct(good_rejected + bad_kept, good_rejected, rung)")
    ).alias("best")
    return histogram.succeeded_by(
        certified.groupBy("stratum").agg(best).select("stratum", "best.*")
    ).frame


def apply_rules(
    docs: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the `with_signals` columns, the stratum's `tolerance`, `failed_rules` and the `kept` flag.

    `cutoffs` must come from `calibrate` with the same rules. Strata missing from it, including unlabelled ones,
    fall back to the pooled tolerance. If no pool is certified, their tolerance is null and only the base check
    applies. Returns one row per input row, including duplicates. New columns replace those of the same name.
    """
    return unwrap_rows(_evaluate_rules(docs, cutoffs, rules))


def filter_by_quality(
    docs: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the rows that `apply_rules` marks as `kept`, with their original columns unchanged."""
    return _evaluate_rules(docs, cutoffs, rules).filter("kept").select("row.*")


def _evaluate_rules(
    docs: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    stratum = F.struct(*cutoffs.schema["stratum"].dataType.names).alias("stratum")
    rows = docs.select(F.struct("*").alias("row"), "text", stratum)
    limits = cutoffs.select("stratum", "rung", "tolerance")
    signals = salted_lookup(
        with_signals(rows).drop("text"), limits, ["stratum"], source=rows
    )
    if pool := limits.filter("stratum IS NULL").first():
        signals = signals.withColumns(
            {
                name: F.coalesce(name, F.lit(pool[name]))
                for name in ("rung", "tolerance")
            }
        )
    failed = F.array_compact(
        F.array(
            *(
                F.when(_min_passing_level(rule) > F.col("rung"), rule.name)
                for rule in rules
            )
        )
    )
    passes_checks = F.expr("NOT base_failed AND size(failed_rules) = 0")
    return (
        signals.withColumn("failed_rules", failed)
        .withColumn("kept", passes_checks)
        .drop("stratum", "rung")
    )
