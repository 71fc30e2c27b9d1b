"""Finding and masking personal data with built-in functions only, in one pass and without a shuffle.

A regular expression proposes spans, a validator such as a checksum confirms them, and the words around a span
raise or lower its score. The patterns use possessive repeats and start only where a run of their characters
starts, so that even megabytes of digits or letters are matched in linear time and on a flat stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.llm.frames import bind

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35
# Words near which a number is more likely a product's or a document's than a person's.
NON_PII_CONTEXT = (
    "version|build|release|isbn|sku|serial|invoice|order|tracking|commit|checksum"
)

_CARD_CONTEXT = "card|credit|debit|visa|mastercard|amex|kreditkarte|carte|tarjeta"
_PHONE_CONTEXT = "phone|tel|call|mobile|fax|telefon|téléphone|teléfono"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _passes_luhn(match: Column, least: int, most: int) -> Column:
    """Whether the match has `least` to `most` digits, which pass Luhn's check."""
    # Every second digit from the right counts with the digit sum of its double.
    values = F.transform(
        F.split(F.reverse(_extract_digits(match)), ""),
        lambda digit, place: F.when(place % 2 == 0, digit).otherwise(
            F.translate(digit, "123456789", "246813579")
        ),
    )
    total = F.aggregate(
        values, F.lit(0), lambda so_far, value: so_far + value.cast("int")
    )
    return F.when(
        F.length(_extract_digits(match)).between(least, most), total % 10 == 0
    )


def _passes_mod_97(match: Column) -> Column:
    """The check of ISO 13616: with its first four characters moved to the end, an IBAN leaves the remainder 1."""

    def append(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    moved = F.regexp_replace(F.translate(match, " ", ""), "^(.{4})(.*)$", "$2$1")
    return F.length(moved).between(15, 34) & (
        F.aggregate(F.split(moved, ""), F.lit(0), append) == 1
    )


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda part: part.rlike("^0*+(1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    Matches of `pattern` that are not `valid` are dropped. The others start at `score`, which the words in
    `context` raise. Those of a `certain` kind are reported whatever their score. `clue` is a cheap pattern that
    every text with a match has too.
    """

    kind: str
    pattern: str
    score: float
    context: str
    valid: Callable[[Column], Column] = lambda match: F.lit(True)
    certain: bool = False
    clue: str = "[0-9]"


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        context="e-?mail|mailto|contact|correo|courriel",
        certain=True,
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.6,
        context="ip|address|host|server|client",
        valid=_is_ip_address,
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        score=0.7,
        context=_CARD_CONTEXT,
        valid=lambda match: _passes_luhn(match, 13, 19),
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.6,
        context=_PHONE_CONTEXT,
        valid=lambda match: F.length(_extract_digits(match)).between(9, 15),
        certain=True,
    ),
    # Next to another number, a card or phone number becomes part of a longer match above, which then fails.
    Recognizer(
        "listed_card",
        r"(?<=[0-9][ -])[0-9]{13,19}(?![0-9])|(?<![0-9])[0-9]{13,19}(?=[ -][0-9])",
        score=0.6,
        context=_CARD_CONTEXT,
        valid=lambda match: _passes_luhn(match, 13, 19),
    ),
    Recognizer(
        "listed_phone",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-][0-9]{4}(?=\.? [0-9])",
        score=0.5,
        context=_PHONE_CONTEXT,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?![A-Z]{3})[A-Z0-9]{1,3})?)\b",
        score=0.9,
        context="iban|account|bank|konto|compte|cuenta",
        valid=_passes_mod_97,
    ),
    Recognizer(
        "us_ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.4,
        context="ssn|social security",
        valid=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "ca_sin",
        r"(?<![0-9-])[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{3}(?![0-9-])",
        score=0.3,
        context="sin|social insurance|assurance sociale",
        valid=lambda match: _passes_luhn(match, 9, 9),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        score=0.3,
        context=_PHONE_CONTEXT,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
        score=0.3,
        context="token|secret|password|key|bearer",
        valid=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    ),
)


def _running_totals(numbers: Column) -> Column:
    """The running totals of a non-empty array.

    Extending an array copies it, so the totals are built in stretches as long as the root of their number.
    """

    def totals(values: Column, start: Column) -> Column:
        def extend(so_far: Column, value: Column) -> Column:
            return F.concat(so_far, F.array(F.element_at(so_far, -1) + value))

        return F.aggregate(values, F.array(start).cast("array<int>"), extend)

    def stretches(values: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(values))).cast("int")
        return F.transform(
            F.sequence(F.lit(1), F.size(values), length),
            lambda first: F.slice(values, first, length),
        )

    def chained(parts: Column) -> Column:
        sums = F.transform(
            parts,
            lambda part: F.aggregate(
                part, F.lit(0), lambda so_far, value: so_far + value
            ),
        )
        starts = F.slice(totals(sums, F.lit(0)), 1, F.size(parts))
        return F.flatten(
            F.zip_with(
                parts,
                starts,
                lambda part, start: F.slice(totals(part, start), 2, F.size(part)),
            )
        )

    return bind(bind(numbers, stretches), chained)


def _find_spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """One kind's spans. Their places follow from the lengths of the matches and of the gaps between them."""

    def score(before: Column, after: Column) -> Column:
        def weighed(near: Column) -> Column:
            support, doubt = (
                near.rlike(rf"(?iu)(?<!\p{{L}})({words})(?!\p{{L}})").cast("int")
                for words in (recognizer.context, NON_PII_CONTEXT)
            )
            return F.round(
                F.least(
                    recognizer.score + CONTEXT_WEIGHT * (support - doubt), F.lit(1.0)
                ),
                2,
            )

        reach = F.lit(CONTEXT_CHARS)
        return bind(
            F.concat_ws(" ", F.right(before, reach), F.left(after, reach)), weighed
        )

    def placed(matches: Column, gaps: Column) -> Column:
        def span(end: Column, index: Column) -> Column:
            return F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                F.when(
                    recognizer.valid(matches[index]),
                    score(gaps[index], gaps[index + 1]),
                ).alias("score"),
            )

        ends = _running_totals(
            F.transform(
                matches, lambda match, index: F.length(gaps[index]) + F.length(match)
            )
        )
        least = float("-inf") if recognizer.certain else min_score
        return F.filter(F.transform(ends, span), lambda found: found.score >= least)

    def confirmed(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        return F.when(
            F.size(matches) > 0, bind(gaps, lambda bound: placed(matches, bound))
        )

    return bind(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), confirmed)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """The personal data in `text`: an array of `kind`, `start`, `end` (code points, exclusive) and `score`.

    Spans are ordered as their recognizers are, then by start. Those of one kind are its leftmost matches that do
    not overlap, and a failing match is not tried again in part. Kinds may overlap. A null text has no spans.
    """
    clues = list(dict.fromkeys(recognizer.clue for recognizer in recognizers))

    def search(seen: Column) -> Column:
        found = (
            F.when(seen[clues.index(each.clue)], _find_spans(text, each, min_score))
            for each in recognizers
        )
        return F.flatten(F.array_compact(F.array(*found))).cast(_SPANS_TYPE)

    return bind(F.array(*map(text.rlike, clues)), search)


def mask_spans(text: Column, spans: Column) -> Column:
    """`text` with every span replaced by its kind, as in `[EMAIL]`. Overlapping spans share the first one's mark."""

    def edges(span: Column) -> Column:
        opens = F.struct(
            span.start.alias("at"),
            F.lit(1).alias("step"),
            (-span.end).alias("rank"),
            span.kind,
        )
        closes = F.struct(
            span.end.alias("at"),
            F.lit(-1).alias("step"),
            F.lit(0).alias("rank"),
            span.kind,
        )
        return F.array(opens, closes).cast(
            "array<struct<at: int, step: int, rank: int, kind: string>>"
        )

    def rebuilt(ordered: Column, wide: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # The decoder drops a leading byte order mark, which therefore must not be one of the text's own.
            cut = F.substring(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), cut), "UTF-32")

        def following(depth: Column, index: Column) -> Column:
            edge = ordered[index]
            end = F.coalesce(
                F.get(ordered, index + 1).at, F.shiftright(F.length(wide), 2)
            )
            mark = F.when(
                (depth == 1) & (edge.step == 1), F.format_string("[%S]", edge.kind)
            )
            return F.when(depth == 0, between(edge.at, end)).otherwise(mark)

        rest = F.array_join(F.transform(_running_totals(ordered.step), following), "")
        return F.concat(between(F.lit(0), ordered[0].at), rest)

    def replaced(found: Column) -> Column:
        # With four bytes per code point, a cut costs its own length and not that of all the text before it.
        wide = F.encode(text, "UTF-32")
        ordered = F.sort_array(F.flatten(F.transform(found, edges)))
        changed = bind(
            ordered,
            lambda bound_edges: bind(
                wide, lambda bound_text: rebuilt(bound_edges, bound_text)
            ),
        )
        return F.when(F.size(found) > 0, changed).otherwise(text)

    return bind(spans, replaced)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the `personal_spans` of `text` to every row as `spans`, which replaces a column of that name."""
    return docs.withColumn(
        "spans", find_pii_spans(F.col("text"), recognizers, min_score)
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Mask the personal data in `text`. All rows and other columns stay as they are, and so does a null text."""
    text = F.col("text")
    return docs.withColumn(
        "text", mask_spans(text, find_pii_spans(text, recognizers, min_score))
    )
