"""Format conversations for fine-tuning using a declarative chat template.

Each input row is a turn with ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by
``turn`` (nulls last), then role, then text. A null role or text is treated as empty, duplicate rows
are preserved, and rows with a null ``conv_id`` form one conversation. Other columns are ignored,
and empty input produces empty output. All logic is implemented as Spark SQL expressions.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import alias_columns, named_struct
from lendscope.llm.columns import bind_once, null_to_empty

# Run the state machine in blocks of this many turn numbers to split long conversations over tasks.
TURNS_PER_BLOCK = 1024

_REJECTED_STATE = ""

EscapePairs = Sequence[tuple[str, str]]


@dataclass(frozen=True)
class ChatTemplate:
    """Role-order state machine and rendering rules for conversation turns.

    ``transitions`` maps each state to its allowed roles and their next states. The state machine
    starts in the first state and must end in one of ``final_states``.

    A turn is rendered as ``opening``, role, ``separator``, text and ``closing``. The loss mask
    includes the text of ``trained_roles``, plus their closing markers if ``train_closing`` is set.
    ``escapes`` are replacements that keep markers out of the text, applied in order and undone in
    reverse; the first must escape the escape character. Roles are also escaped by ``role_escapes``.
    """

    transitions: Mapping[str, Mapping[str, str]]
    final_states: Sequence[str]
    opening: str
    separator: str
    closing: str
    escapes: EscapePairs
    role_escapes: EscapePairs
    trained_roles: Sequence[str] = ("assistant",)
    train_closing: bool = False


CHATML = ChatTemplate(
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final_states=("answered",),
    opening="<|im_start|>",
    separator="\n",
    closing="<|im_end|>\n",
    escapes=(("&", "&amp;"), ("<|", "&lt;|")),
    role_escapes=(("\n", "&#10;"),),
)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Return one row per conversation with its ``segments`` (``text``, ``loss``) and full ``text``.

    The output includes the ``validate_order`` flags. Invalid conversations are still formatted so
    the caller can decide what to drop. For conversations too large for a single row, use
    ``explode_turn_segments``.
    """
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "role", "text")))
    segments = F.transform(
        "turns", lambda turn: _build_segments(turn["role"], turn["text"], template)
    )
    grouped_df = (
        _prepare_turns(turns).groupBy("conversation").agg(sorted_turns.alias("turns"))
    )
    return (
        grouped_df.join(_compute_final_states(turns, template), "conversation")
        .select(
            "conversation.conv_id",
            *_build_validation_flags(template),
            F.flatten(segments).alias("segments")
        )
        .withColumn("text", F.array_join("segments.text", ""))
    )


def explode_turn_segments(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Return segment rows (``conv_id``, ``turn``, ``part``, ``text``, ``loss``) with no shuffle."""
    segments = _build_segments(null_to_empty("role"), null_to_empty("text"), template)
    exploded_df = turns.select(
        "conv_id", "turn", F.posexplode(segments).alias("part", "segment")
    )
    return exploded_df.select("conv_id", "turn", "part", "segment.*")


def validate_order(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Flag each ``conv_id`` for valid role order (``in_order``) and end state (``complete``)."""
    return _compute_final_states(turns, template).select(
        "conversation.conv_id", *_build_validation_flags(template)
    )


def compute_audit_digests(
    formatted_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Compute checksums of formatted conversations for auditing against the source data.

    ``turns_sha256`` covers each parsed turn's role and text, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the concatenated, unescaped text included in the loss.
    """
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    loss_texts = F.transform(
        loss_segments, lambda segment: unescape(segment["text"], template)
    )
    parsed_df = formatted_df.withColumns(
        {
            "turns": parse_turns(F.col("text"), template),
            "trained": F.array_join(loss_texts, ""),
        }
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "in_order",
        "complete",
    )


def parse_turns(text: Column, template: ChatTemplate = CHATML) -> Column:
    """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

    def parse_turn(turn: Column) -> Column:
        body = F.left(turn, F.length(turn) - len(template.closing))
        return bind_once(
            F.split(body, re.escape(template.separator), 2),
            lambda parts: named_struct(
                role=_revert_replacements(
                    parts[0], [*template.escapes, *template.role_escapes]
                ),
                text=unescape(parts[1], template),
            ),
        )

    raw_turns = F.filter(
        F.split(text, re.escape(template.opening)), lambda _, index: index > 0
    )
    return F.transform(raw_turns, parse_turn)


def unescape(text: Column, template: ChatTemplate = CHATML) -> Column:
    """Undo the template's escaping to recover the original text."""
    return _revert_replacements(text, template.escapes)


def _prepare_turns(turns: DataFrame) -> DataFrame:
    """Add a sort key, fill nulls and wrap the id in a struct for null-safe joins and grouping."""
    return turns.select(
        F.struct("conv_id").alias("conversation"),
        named_struct(unnumbered=F.isnull("turn"), turn="turn").alias("place"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )


def _compute_final_states(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Evaluate each block of turns from every state, then compose the results. Text is not read."""
    states = F.lit(list(template.transitions))

    def apply_transition(state: Column, role: Column) -> Column:
        cases = (
            F.when((state == source_state) & (role == allowed_role), next_state)
            for source_state, next_states in template.transitions.items()
            for allowed_role, next_state in next_states.items()
        )
        return F.coalesce(*cases, F.lit(_REJECTED_STATE))

    def apply_block(state: Column, block: Column) -> Column:
        transition_map = F.map_from_arrays(states, block["exits"])
        return F.coalesce(
            F.try_element_at(transition_map, state), F.lit(_REJECTED_STATE)
        )

    block_key = F.col("place").withField(
        "turn", F.floor(F.col("place.turn") / TURNS_PER_BLOCK)
    )
    exit_states = F.transform(
        states, lambda state: F.aggregate("roles", state, apply_transition)
    )
    return (
        _prepare_turns(turns)
        .groupBy("conversation", block_key.alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "role")))["role"].alias(
                "roles"
            )
        )
        .groupBy("conversation")
        .agg(
            F.sort_array(
                F.collect_list(named_struct(block="block", exits=exit_states))
            ).alias("blocks")
        )
        .select(
            "conversation", F.aggregate("blocks", states[0], apply_block).alias("state")
        )
    )


def _build_validation_flags(template: ChatTemplate) -> list[Column]:
    state = F.col("state")
    return alias_columns(
        {
            "in_order": state != _REJECTED_STATE,
            "complete": state.isin(*template.final_states),
        }
    )


def _build_segments(role: Column, text: Column, template: ChatTemplate) -> Column:
    is_trained = role.isin(*template.trained_roles)
    escaped_role = _apply_replacements(
        role, [*template.escapes, *template.role_escapes]
    )
    header = F.concat(F.lit(template.opening), escaped_role, F.lit(template.separator))
    return F.array(
        named_struct(text=header, loss=F.lit(False)),
        named_struct(text=_apply_replacements(text, template.escapes), loss=is_trained),
        named_struct(
            text=F.lit(template.closing),
            loss=is_trained & F.lit(template.train_closing),
        ),
    )


def _apply_replacements(text: Column, pairs: EscapePairs) -> Column:
    for search, replacement in pairs:
        text = F.replace(text, F.lit(search), F.lit(replacement))
    return text


def _revert_replacements(text: Column, pairs: EscapePairs) -> Column:
    return _apply_replacements(
        text, [(escaped, raw) for raw, escaped in reversed(pairs)]
    )
