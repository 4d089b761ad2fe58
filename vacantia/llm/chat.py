"""Deduplicate chat logs and render each conversation once for training.

Services often log the full history after every turn, so one conversation arrives as a series of growing
snapshots. A rolling hash over the turns identifies conversations that are a prefix of a longer one.

Only built-in functions are used. Deduplication shuffles hashes, which are made distinct before the join, so a
common first turn or a heavily duplicated conversation does not become a hot key. Long conversations are split into
parts that are hashed and rendered by separate tasks; only one hash per part is exchanged between them. The text is
shuffled once for rendering, and a second time only if long conversations have too many turns for Spark to broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions.expressions import let
from vacantia.operators.ordering import with_row_numbers
from vacantia.sources.scratch import materialize

TURNS_PER_PART = 1024

_ROLES = ("system", "user", "assistant", "tool")
_HASH_COLUMNS = ["high", "low"]
_PART_KEYS = ["conv_id", "part_no"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``start``, the role, ``after_role``, the text, ``end`` and ``after_end``. Defaults to ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_end: str = "\n"

    def defused(self, text: Column) -> Column:
        """Escape turn markers in ``text`` with a zero-width space to prevent turn injection."""
        for marker in (self.start.strip(), self.end.strip()):
            if len(marker) > 1:
                text = F.replace(
                    text,
                    F.lit(marker),
                    F.lit(f"{marker[0]}\N{ZERO WIDTH SPACE}{marker[1:]}"),
                )
        return text


def _prepare_turns(conversations: DataFrame) -> DataFrame:
    """Normalize turns and add ``order``, a sort key within a conversation that ties only for duplicate turns."""
    role = F.coalesce(
        F.nullif(F.lower(F.trim("role")), F.lit("")), F.lit("unknown")
    ).alias("role")
    role_no = F.nullif(F.array_position(F.lit(list(_ROLES)), F.col("role")), F.lit(0))
    sort_key = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(role_no, F.lit(len(_ROLES) + 1)).alias("role_no"),
        F.xxhash64("role", "text").alias("high"),
        F.xxhash64(F.lit(1), "role", "text").alias("low"),
    )
    turns = conversations.filter(F.isnotnull("conv_id"))
    normalized = turns.select(
        "conv_id", "turn", role, F.coalesce("text", F.lit("")).alias("text")
    )
    return normalized.select("conv_id", sort_key.alias("order"), "role", "text")


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part_no`` to each turn. Only long conversations are sorted, range-partitioned across tasks."""
    if turns_per_part < 1:
        raise ValueError("a part holds at least one turn")
    long_convs = materialize(
        turns.groupBy("conv_id").count().filter(F.col("count") > turns_per_part)
    )
    keys = ["conv_id", "order"]
    numbered = with_row_numbers(
        turns.join(long_convs, "conv_id").select(keys).distinct(), keys, "number"
    )
    offsets = materialize(
        numbered.groupBy("conv_id").agg(F.min("number").alias("origin"))
    )
    part_no = F.call_function(
        "div", F.col("number") - F.col("origin"), F.lit(turns_per_part)
    ).cast("int")
    overflow = (
        numbered.join(offsets, "conv_id")
        .select(*keys, part_no.alias("part_no"))
        .filter(F.col("part_no") > 0)
    )
    return turns.join(materialize(overflow), keys, "left").fillna({"part_no": 0})


def _prefix_hashes(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Compute a 128-bit hash of the conversation prefix ending at each turn.

    ``ends_part`` flags the last turn of a part, and ``whole`` the last turn of a conversation.

    Each prefix hash is the previous one XORed with a hash of the new turn and its position. Each part can
    therefore compute its rolling hash independently, then XOR in the combined hash of the preceding parts.
    """
    part_window = Window.partitionBy(_PART_KEYS).orderBy("order")
    cumulative = part_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = F.col("part_no").cast("bigint") * turns_per_part + F.row_number().over(
        part_window
    )
    numbered = (
        turns.select(*_PART_KEYS, "order").distinct().withColumn("position", position)
    )
    rolling_hashes = numbered.select(
        *_PART_KEYS,
        *(
            F.bit_xor(F.xxhash64("position", f"order.{name}"))
            .over(cumulative)
            .alias(name)
            for name in _HASH_COLUMNS
        ),
        F.lead("position").over(part_window).isNull().alias("ends_part"),
        (F.col("position") >= turns_per_part).alias("in_long"),
    )
    rolling_hashes = materialize(rolling_hashes)

    conv_window = Window.partitionBy("conv_id").orderBy("part_no")
    preceding_parts = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_hashes = rolling_hashes.filter(
        F.col("ends_part") & F.col("in_long")
    ).select(
        *_PART_KEYS,
        *(
            F.bit_xor(name).over(preceding_parts).alias(f"earlier_{name}")
            for name in _HASH_COLUMNS
        ),
        F.lead("part_no").over(conv_window).alias("next_part"),
    )
    return rolling_hashes.join(
        materialize(preceding_hashes), _PART_KEYS, "left"
    ).select(
        *_PART_KEYS,
        *(
            F.col(name).bitwiseXOR(F.zeroifnull(f"earlier_{name}")).alias(name)
            for name in _HASH_COLUMNS
        ),
        "ends_part",
        (F.col("ends_part") & F.isnull("next_part")).alias("whole"),
    )


def _filter_maximal(prefixes: DataFrame) -> DataFrame:
    by_hash = prefixes.filter("whole").groupBy(_HASH_COLUMNS)
    deduplicated = by_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.filter(~F.col("whole")).select(_HASH_COLUMNS).distinct()
    return deduplicated.join(proper_prefixes, _HASH_COLUMNS, "left_anti").drop(
        *_HASH_COLUMNS
    )


def maximal_conversations(
    conversations: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the conversations that are not a prefix of a longer one.

    Duplicates are reduced to their smallest ``conv_id`` and counted in ``n_copies``.
    ``turns_per_part`` controls how the work is partitioned and does not affect the result.
    """
    return _filter_maximal(
        _prefix_hashes(
            _assign_parts(_prepare_turns(conversations), turns_per_part), turns_per_part
        )
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    """Render a sorted array of turns into a struct of ``text`` and ``assistant_spans``."""

    def render_turn(turn: Column) -> Column:
        role = template.defused(turn["role"])
        text = template.defused(turn["text"])
        suffix = F.lit(template.end + template.after_end)
        return F.concat(
            F.lit(template.start), role, F.lit(template.after_role), text, suffix
        )

    def build_spans(offsets: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            header_length = len(template.start + template.after_role) + F.length(
                template.defused(turn["role"])
            )
            start = offsets[index] + header_length
            end = offsets[index + 1] - len(template.after_end)
            return F.when(
                turn["role"] == "assistant",
                F.struct(start.alias("start"), end.alias("end")),
            )

        return F.array_compact(F.transform(turns, build_span))

    def append_offset(offsets: Column, text: Column) -> Column:
        return F.concat(offsets, F.array(F.element_at(offsets, -1) + F.length(text)))

    def build_transcript(rendered: Column) -> Column:
        offsets = F.aggregate(
            rendered, F.array(F.lit(0)).cast("array<bigint>"), append_offset
        )
        return F.struct(
            F.array_join(rendered, "").alias("text"),
            let(offsets, build_spans).alias("assistant_spans"),
        )

    return let(F.transform(turns, render_turn), build_transcript)


def render_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the ``maximal_conversations`` of a table of turns (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part_no``, ``n_turns``, ``n_copies``, the rendered ``text`` and ``assistant_spans``.
    Spans mark the training targets, each assistant response with its end marker, as zero-based code point offsets
    from ``start`` (inclusive) to ``end`` (exclusive). Each conversation is one row, part 0, unless it exceeds
    ``turns_per_part`` turns, in which case it is split into more parts to bound the row size.

    Conversations are compared by their ordered roles and full texts, not by turn numbers. Roles are trimmed and
    lowercased. A null or blank role becomes ``unknown``, and null text becomes an empty string. Null turn numbers
    sort last. Duplicate rows count once. Distinct turns with the same number are all kept, ordered by role (system,
    user, assistant, tool, others) and then by hash. Turns with a null ``conv_id`` are dropped. Empty input returns
    no rows, and other columns are ignored.
    """
    turns = _assign_parts(_prepare_turns(conversations), turns_per_part)
    prefixes = _prefix_hashes(turns, turns_per_part)
    maximal = materialize(
        prefixes.filter("ends_part")
        .select(_PART_KEYS)
        .join(_filter_maximal(prefixes), "conv_id")
    )
    # collect_set deduplicates turns before the shuffle, so a set never exceeds the part size.
    parts = turns.groupBy(_PART_KEYS).agg(
        F.sort_array(F.collect_set(F.struct("order", "role", "text"))).alias("turns")
    )
    transcript = F.inline(F.array(_render_turns(F.col("turns"), template)))
    return parts.join(maximal, _PART_KEYS).select(
        *_PART_KEYS, F.size("turns").alias("n_turns"), "n_copies", transcript
    )
