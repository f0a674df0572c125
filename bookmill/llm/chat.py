"""Render multi-party conversations as ChatML training text for each participant, using only built-in expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from bookmill.operators.joins import skew_join
from bookmill.operators.ordered import OrderedGroups, running_sum
from bookmill.scratch import materialize

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM_ROLE = "system"
_UNKNOWN_SPEAKER = "unknown"
_MESSAGE_OVERHEAD_CHARS = len(f"{START}user name=\n{END}\n")
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "digest"]


def render_perspectives(
    turns: DataFrame, speaker_column: str = "role", part_chars: int = 262_144
) -> DataFrame:
    """Render each conversation once per participant, with that speaker as assistant and all others as named users.

    Turns from `system` keep that role, and turns with a null speaker are rendered as the user `unknown`. Both appear
    in every perspective but have no perspective of their own, so a conversation with only such turns yields no rows.
    Rows are deduplicated. Ties on turn number are broken by content hash, and null turn numbers sort last. Null text
    is treated as empty, and null ids are grouped into one conversation. Special tokens in text or speaker names are
    escaped with a space to prevent turn injection. Empty input yields empty output.

    Args:
        turns: DataFrame with conv_id, turn, text and `speaker_column`. Other columns are ignored.
        part_chars: target part size in characters. Longer conversations are split at turn boundaries and rendered in
            parallel. Concatenating the parts in order gives the full conversation. Turns are never truncated.

    Returns:
        DataFrame with conv_id, perspective, part (increasing from 0), n_turns, text and loss_mask. The mask lists the
        end-exclusive code point spans of `text` that cover the participant's own message text and end tokens.
    """
    messages = turns.select(
        struct("conv_id").alias("conversation"),
        expr("turn IS NULL AS unnumbered"),
        expr("ifnull(turn, 0) AS turn"),
        col(speaker_column).cast("string").alias("speaker"),
        expr("ifnull(text, '') AS text"),
    ).withColumn("digest", expr("xxhash64(speaker IS NULL, speaker, text)"))
    turn_metadata = materialize(
        messages.selectExpr(
            "* EXCEPT (text)",
            f"length(concat_ws('', speaker, text)) + {_MESSAGE_OVERHEAD_CHARS} AS chars",
        ).distinct()
    )
    overflow_turns = materialize(_assign_overflow_parts(turn_metadata, part_chars))
    parts = (
        skew_join(messages, overflow_turns, ["conversation", *_TURN_SORT_COLUMNS])
        .groupBy("conversation", expr("ifnull(part, 0) AS part"))
        .agg(
            sort_array(
                collect_set(struct(*_TURN_SORT_COLUMNS, "speaker", "text"))
            ).alias("messages")
        )
    )

    # Single-part conversations get their participants from the messages array; multi-part ones need a join.
    speakers = turn_metadata.filter(col("speaker") != SYSTEM_ROLE).selectExpr(
        "conversation", "speaker AS participant"
    )
    multipart_speakers = materialize(
        skew_join(
            speakers,
            overflow_turns.select("conversation").distinct(),
            "conversation",
            "semi",
        ).distinct()
    )
    speakers_in_part = F.filter(
        array_distinct("messages.speaker"), lambda name: name != SYSTEM_ROLE
    )
    participants = when(isnull("participant"), speakers_in_part).otherwise(
        array("participant")
    )
    return _render(
        skew_join(parts, multipart_speakers, "conversation").withColumn(
            "perspective", explode(participants)
        )
    )


def _assign_overflow_parts(turn_metadata: DataFrame, part_chars: int) -> DataFrame:
    """Return the part number of each turn that starts after the first `part_chars` characters of its conversation."""
    with_offsets = OrderedGroups.sized_for(
        turn_metadata, ["conversation"], _TURN_SORT_COLUMNS
    ).annotate(turn_metadata, end=running_sum("chars"))
    return with_offsets.selectExpr(
        "conversation", *_TURN_SORT_COLUMNS, f"(end - chars) DIV {part_chars} AS part"
    ).filter("part > 0")


def _render(perspectives: DataFrame) -> DataFrame:
    def is_assistant(message: Column) -> Column:
        return message["speaker"].eqNullSafe(col("perspective"))

    def render_segment(message: Column) -> Column:
        name = regexp_replace(
            _escape_special_tokens(coalesce(message["speaker"], lit(_UNKNOWN_SPEAKER))),
            r"\R",
            " ",
        )
        role = (
            when(is_assistant(message), "assistant")
            .when(message["speaker"] == SYSTEM_ROLE, SYSTEM_ROLE)
            .otherwise(concat(lit("user name="), name))
        )
        text = concat(
            lit(START),
            role,
            lit("\n"),
            _escape_special_tokens(message["text"]),
            lit(f"{END}\n"),
        )
        return struct(text.alias("text"), is_assistant(message).alias("own"))

    def accumulate_loss_mask(acc: Column, segment: Column) -> Column:
        end = acc["at"] + length(segment["text"])
        span = struct(
            (acc["at"] + len(f"{START}assistant\n")).alias("start"),
            (end - 1).alias("end"),
        )
        spans = when(segment["own"], concat(acc["spans"], array(span))).otherwise(
            acc["spans"]
        )
        return struct(end.alias("at"), spans.alias("spans"))

    initial_acc = expr(
        "struct(0 AS at, cast(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return perspectives.withColumn(
        "segments", transform("messages", render_segment)
    ).select(
        "conversation.conv_id",
        "perspective",
        "part",
        size("segments").alias("n_turns"),
        array_join("segments.text", "").alias("text"),
        aggregate("segments", initial_acc, accumulate_loss_mask)["spans"].alias(
            "loss_mask"
        ),
    )


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|im_"), lit("< |im_"))
