"""Test PII detection against a Python regex reference. All addresses, numbers and tokens are synthetic."""

import re
from hashlib import sha256
from random import Random

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_docs_df,
    has_efficient_native_plan,
    stored,
)
from txlens.llm.pii import find_pii, mask_pii
from txlens.llm.queries import personal_data


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    luhn_digits = [
        sum(divmod(digit << index % 2, 10))
        for index, digit in enumerate(reversed(extract_digits(match)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def brute_force(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts):
    return [
        row.spans
        for row in find_pii(make_docs_df(spark, list(enumerate(texts))))
        .sort("doc_id")
        .collect()
    ]


def test_random_fragments_match_reference_patterns(spark):
    fragments = [
        "a@b.c",
        "4111 1111 1111 1111",
        "1.2.3.4",
        "255",
        "256",
        "0001",
        "+1 (555) 010-9999",
        *"_@.+- 0😀é\n",
    ]
    rng = Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
    ]
    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_RULES]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == [brute_force(text) for text in texts]


def test_detects_additional_pii_kinds_by_checksum_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "BE68 5390 0754 7034 EUR or DE89370400440532013000": ["iban", "iban"],
        "pay to GB82 WEST 1234 5698 7654 33 today": [],
        "4111111111111111 5500000000000004 4111111111111112": [
            "listed_card",
            "listed_card",
        ],
        "+1 (555) 010-9999 10.20.30.40": ["ip", "listed_phone"],
        "SSN: 123-45-6789": ["us_ssn"],
        "SSN: 000-45-6789": [],
        "part 123-45-6789": [],
        "SIN 046 454 286, SIN 046 454 287": ["ca_sin"],
        "call (555) 010-9999": ["local_phone"],
        "call about order 555-010-9999": [],
        'api_key = "0a1b2c3d4e5f6a7b8c9d0e1f2a3b"': ["secret"],
        "a monkey 0a1b2c3d4e5f6a7b8c9d0e1f2a3b": [],
    }
    *actual, neutral, boosted, reduced = collect_spans(
        spark, [*cases, "1.2.3.4", "server 1.2.3.4", "version 1.2.3.4"]
    )
    assert [[span.kind for span in spans] for spans in actual] == list(cases.values())
    assert reduced[0].score < neutral[0].score < boosted[0].score


def test_masks_pii_in_edge_case_and_long_texts(spark):
    expected_by_text = {
        "😀 a@b.org\ufeff and 1.2.3.4": "😀 [EMAIL]\ufeff and [IP]",
        "\ufeff1.2.3.4@b.org!": "\ufeff[EMAIL]!",
        "a@b.org+1 555 010 9999.": "[EMAIL][PHONE].",
        "é 1.2.3.4 x 7 " * 20_000: "é [IP] x 7 " * 20_000,
    }
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "1" * 300_000,
        "a" * 300_000 + " @",
        "1-" * 100_000,
        "+1" + " " * 99,
    ]
    expected_by_text |= {text: text for text in non_pii_texts}
    rows = [(None, text, "mine") for text in expected_by_text] + [(None, "x", "mine")]
    masked_df = mask_pii(make_docs_df(spark, rows, "spans string"))
    assert sort_rows(masked_df) == sort_rows(
        [(None, expected_by_text[text], "mine") for _, text, _ in rows]
    )
    assert mask_pii(make_docs_df(spark, [])).collect() == []


def test_query_matches_brute_force_with_native_plan(spark, sample_dir):
    def expected_row(doc_id, text):
        spans = brute_force(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()

    df = personal_data(spark, sample_dir)
    rows = stored(sample_dir, "documents", "doc_id", "text")
    assert has_efficient_native_plan(df) and sort_rows(df.drop("spans")) == sort_rows(
        [expected_row(*row) for row in rows]
    )
