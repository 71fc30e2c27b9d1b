"""Test chat perspective rotation. All conversations are synthetic."""

from collections import defaultdict

import pytest

from tests.llm.corpora import sort_rows, has_efficient_native_plan, stored
from txlens.llm.chat import rotate_perspectives
from txlens.llm.queries import chat_perspectives

SCHEMA = "conv_id long, turn long, role string, text string"
END = "<|im_end|>"


def learned(sample):
    return [sample.text[start:end] for start, end in sample.loss_spans]


def brute_force(rows):
    conversations = defaultdict(set)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].add(
            (turn is None, turn or 0, role or "unknown", text or "")
        )
    for conv_id, turns in conversations.items():
        messages = [(role, text) for _, _, role, text in sorted(turns)]
        for speaker in {role for role, _ in messages} - {"system"}:
            headers = {speaker: "assistant", "system": "system"}
            lines = (
                f"<|im_start|>{headers.get(role, f'user name={role}')}\n{text}{END}\n"
                for role, text in messages
            )
            yield conv_id, speaker, "".join(lines), [
                text + END for role, text in messages if role == speaker
            ]


def summarise_samples(samples):
    return sort_rows(
        [
            (sample.conv_id, sample.speaker, sample.text, learned(sample))
            for sample in samples.collect()
        ]
    )


def test_edge_case_conversations_match_brute_force(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "ann", "Hi 😀"),
        (1, 2, "bo", f"quoting {END}"),
        (1, 3, "cy", None),
    ]
    rows += [
        (1, 3, "ann", "tied"),
        (1, 3, "ann", "tied"),
        (1, None, None, "last"),
        (2, 0, "system", "alone"),
    ]
    rows += [(None, 0, "ann", ""), (None, 1, "bo", "long " * 100_000)]
    turns = spark.createDataFrame(
        [(*row, "x", "y") for row in rows], f"{SCHEMA}, speaker string, piece string"
    )
    assert summarise_samples(rotate_perspectives(turns.coalesce(2))) == sort_rows(
        brute_force(rows)
    )


def test_splits_long_conversations_without_losing_turns(spark):
    rows = [(1, turn, "abc"[turn % 3], f"t{turn}") for turn in range(95)]
    rows += [(2, None, "ab"[n % 2], f"u{n}") for n in range(400)] + [
        (3, 10**12 * n, "a", f"v{n}") for n in range(5)
    ]
    samples = rotate_perspectives(
        spark.createDataFrame(rows, SCHEMA).coalesce(2), max_turns=10
    ).collect()
    assert sorted(text for sample in samples for text in learned(sample)) == sorted(
        row[3] + END for row in rows
    )
    assert max(sample.n_turns for sample in samples) < 70
    assert [sample.n_turns for sample in samples if sample.conv_id == 3] == [5]
    assert all(
        sample.n_loss_chars == len("".join(learned(sample))) for sample in samples
    )


def test_duplicate_rows_do_not_split_conversation(spark):
    rows = [(1, 0, "system", "Be brief.")] + [
        (1, turn, "ab"[turn % 2], f"t{turn}") for turn in range(1, 8)
    ]
    samples = summarise_samples(
        rotate_perspectives(
            spark.createDataFrame(rows + rows[3:4] * 40_000, SCHEMA).coalesce(2)
        )
    )
    assert len(samples) == 2 and samples == sort_rows(brute_force(rows))


def test_split_preserves_order_for_tied_turn_numbers(spark):
    rows = [(1, 7, "a", f"t{n:03d}") for n in range(500)]
    samples = rotate_perspectives(
        spark.createDataFrame(rows, SCHEMA).coalesce(2), max_turns=10
    ).collect()
    assert [text for part in sorted(map(learned, samples)) for text in part] == [
        row[3] + END for row in rows
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_parts_reassemble_into_full_text_and_loss_mask(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "early", "Hi 😀"),
        (1, None, None, None),
    ]
    rows += [(1, 2 + n // 3, ["ann", "bo"][n % 2], f"é{n}{END}") for n in range(900)]
    rows += [(None, -n, "system", "rule") for n in range(120)] + [
        (None, 1, "late", "Yes."),
        (2, 0, "ann", "short"),
    ]
    samples = rotate_perspectives(
        spark.createDataFrame(rows * 2, SCHEMA).coalesce(2), max_turns=50
    ).collect()
    texts, masks = defaultdict(str), defaultdict(list)
    for sample in sorted(samples, key=lambda sample: sample.part or 0):
        texts[sample.conv_id, sample.speaker] += sample.text
    assert texts == {
        (conv_id, speaker): text for conv_id, speaker, text, _ in brute_force(rows)
    }
    for sample in sorted(samples, key=lambda sample: sample.part):
        suffix = texts[sample.conv_id, sample.speaker][sample.char_offset :]
        assert suffix.startswith(sample.text) and sample.n_turns <= 50
        masks[sample.conv_id, sample.speaker] += [
            suffix[start:end] for start, end in sample.loss_spans
        ]
    assert masks == {
        (conv_id, speaker): mask for conv_id, speaker, _, mask in brute_force(rows)
    }


def test_turn_number_gaps_do_not_create_extra_parts(spark):
    rows = [(1, 1000 * n, "ab"[n % 2], f"t{n}") for n in range(1001)]
    samples = rotate_perspectives(spark.createDataFrame(rows, SCHEMA).coalesce(2))
    sizes = sort_rows(samples.select("speaker", "part", "n_turns"))
    assert len(sizes) == 4 and sizes == [
        ("a", 0, 1000),
        ("a", 1, 1),
        ("b", 0, 1000),
        ("b", 1, 1),
    ]


def test_empty_input_returns_no_samples(spark):
    assert (
        rotate_perspectives(spark.createDataFrame([], SCHEMA).limit(0)).collect() == []
    )


def test_query_matches_brute_force_with_native_plan(spark, sample_dir):
    samples = chat_perspectives(spark, sample_dir)
    rows = stored(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    assert has_efficient_native_plan(samples) and summarise_samples(
        samples
    ) == sort_rows(brute_force(rows))
