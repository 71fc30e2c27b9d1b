"""Turning a dialogue of several parties into one training sample per participant. Built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlens.llm.frames import find_skewed_keys
from txlens.plans.lookup import lookup
from txlens.plans.running import with_running_aggregates
from txlens.plans.scratch import stage

UNKNOWN_SPEAKER = "unknown"
# The lengths of a rendering's parts are added up in groups of this many.
_PARTS_PER_CHUNK = 1000


@dataclass(frozen=True)
class ChatTemplate:
    """What stands before each kind of message and after all of them. `%s` is the speaker. The default is ChatML."""

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name=%s\n"
    assistant: str = "<|im_start|>assistant\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    system: str = "system",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1000,
) -> DataFrame:
    """Render every dialogue once per participant, with that one as the assistant and all others as named users.

    `turns` has `conv_id`, `turn`, `text` and the column named by `speaker`; others are ignored. Everyone but
    `system` is a participant, so a dialogue of system messages alone gives no row. The result has `conv_id`,
    `part`, `char_offset`, `speaker`, `n_turns`, `text`, `loss_spans` and `n_loss_chars`. The spans are the mask:
    the code points in `text`, end exclusive, of the speaker's own words and their end markers. They follow from
    lengths, so markers quoted inside a message do not move them.

    Turns are ordered by number, nulls last, then by speaker and text. Repeated rows count once. A null text is
    empty, a null speaker is 'unknown', and rows without a `conv_id` form one dialogue.

    `max_turns` bounds the size of a row and changes no rendering. A dialogue with more distinct turns comes in
    consecutive parts of that many, numbered from 0, each for every participant of the whole dialogue, even one
    who is silent in it. A speaker's texts, joined in the order of `part`, are the whole rendering. `char_offset`
    is where a text starts in it, so adding that to the spans gives the whole mask.
    """

    def rendered(message: Column) -> Column:
        is_own = message.speaker == F.col("speaker")
        learned = F.when(is_own, F.length(message.text) + len(template.end))
        return F.struct(
            _line(message, is_own, system, template).alias("text"),
            learned.alias("learned"),
        )

    def advance(mask: Column, message: Column) -> Column:
        position = mask.position + F.length(message.text)
        end = position - len(template.separator)
        span = F.struct((end - message.learned).alias("start"), end.alias("end"))
        spans = F.when(message.learned.isNull(), mask.spans).otherwise(
            F.concat(mask.spans, F.array(span))
        )
        return F.struct(position.alias("position"), spans.alias("spans"))

    views = _build_speaker_views(
        _build_messages(turns, speaker), system, template, max_turns
    )
    no_mask = F.expr(
        "named_struct('position', 0L, 'spans', CAST(array() AS array<struct<start: long, end: long>>))"
    )
    samples = views.withColumn("messages", F.transform("messages", rendered)).select(
        "conv_id",
        "part",
        "char_offset",
        "speaker",
        F.size("messages").cast("long").alias("n_turns"),
        F.array_join("messages.text", "").alias("text"),
        F.aggregate("messages", no_mask, advance, lambda mask: mask.spans).alias(
            "loss_spans"
        ),
    )
    return samples.withColumn(
        "n_loss_chars",
        F.expr("aggregate(loss_spans, 0L, (n, s) -> n + s.end - s.start)"),
    )


def _line(
    message: Column, is_own: Column, system: str, template: ChatTemplate
) -> Column:
    """A message with its markers, as its own speaker or anyone else sees it."""
    name = F.regexp_replace(message.speaker, r"[\s<>|]", "_")
    header = (
        F.when(is_own, template.assistant)
        .when(message.speaker == system, template.system)
        .otherwise(F.format_string(template.user, name))
    )
    return F.concat(header, message.text, F.lit(template.end + template.separator))


def _build_messages(turns: DataFrame, speaker: str) -> DataFrame:
    """Every row's `dialogue` and its `message`, a struct that sorts in the order of the turns."""
    message = F.struct(
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # Keys are structs, in which a null matches a null.
    return turns.select(F.struct("conv_id").alias("dialogue"), message.alias("message"))


def _build_speaker_views(
    rows: DataFrame, system: str, template: ChatTemplate, max_turns: int
) -> DataFrame:
    """The ordered `messages` and the `char_offset` of every `conv_id`, `part` and `speaker`. No group is unbounded."""
    messages = F.sort_array(F.collect_set("message")).alias("messages")
    # Counting copies too only decides which dialogues need ranks. Where they are cut follows from distinct turns.
    crowded = find_skewed_keys(rows, ["dialogue"], max_turns)
    sized = lookup(rows, crowded, ["dialogue"])
    short = sized.filter("row_count IS NULL").groupBy("dialogue").agg(messages)
    participants = F.array_remove(F.array_distinct(F.col("messages.speaker")), system)
    views = short.withColumn("speaker", F.explode(participants)).selectExpr(
        "*", "0L AS part", "0L AS char_offset"
    )
    if not crowded.isEmpty():
        parts = _with_part(
            sized.filter("row_count IS NOT NULL").drop("row_count"), max_turns
        )
        gathered = parts.groupBy("dialogue", "part").agg(messages)
        views = views.unionByName(
            gathered.join(
                _compute_char_offsets(parts, system, template), ["dialogue", "part"]
            )
        )
    return views.select(
        "dialogue.conv_id", "part", "char_offset", "speaker", "messages"
    )


def _with_part(rows: DataFrame, max_turns: int) -> DataFrame:
    """The distinct rows with their `part`, which numbers the runs of `max_turns` messages of a dialogue."""
    distinct = stage(rows.distinct())
    order = [f"message.{name}" for name in rows.schema["message"].dataType.names]
    ranked = with_running_aggregates(
        distinct.frame, ["dialogue"], order, sums={"rank": F.lit(1)}, inclusive=False
    )
    return distinct.succeeded_by(
        ranked.selectExpr("dialogue", "message", f"rank DIV {max_turns} AS part")
    ).frame


def _compute_char_offsets(
    parts: DataFrame, system: str, template: ChatTemplate
) -> DataFrame:
    """The `char_offset` of every `part` for every `speaker` who takes part anywhere in its `dialogue`."""
    own, heard = (
        F.length(_line(F.col("message"), F.lit(is_own), system, template))
        for is_own in (True, False)
    )
    lengths = F.sum(heard).alias("heard"), F.sum(own - heard).alias("own_extra")
    spoken = stage(parts.groupBy("dialogue", "part", "message.speaker").agg(*lengths))
    participants = (
        spoken.frame.filter(F.col("speaker") != system)
        .select("dialogue", "speaker")
        .distinct()
    )
    views = (
        spoken.frame.groupBy("dialogue", "part")
        .agg(F.sum("heard").alias("heard"))
        .join(participants, "dialogue")
        .join(spoken.frame.drop("heard"), ["dialogue", "part", "speaker"], "left")
    )
    sums = {"char_offset": F.col("heard") + F.zeroifnull("own_extra")}
    chunk = F.floor(F.col("part") / _PARTS_PER_CHUNK)
    placed = with_running_aggregates(
        views,
        ["dialogue", "speaker"],
        ["part"],
        sums=sums,
        inclusive=False,
        chunk=chunk,
    )
    return spoken.succeeded_by(
        placed.select("dialogue", "part", "speaker", "char_offset")
    ).frame
