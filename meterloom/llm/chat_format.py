"""Format conversations as training text with role markers and a loss mask, and validate the turn order.

A ``Template`` declares the markers and a state machine whose state is the previous turn's role. Since the state
depends on that turn alone, a conversation of any length can be validated in independent blocks.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    floor,
    isnull,
    lag,
    lit,
    max_by,
    regexp_replace,
    row_number,
    struct,
    when,
)

from meterloom.functions.numbers import zero_if_null
from meterloom.llm.tables import null_to_empty

# Initial state, before the first turn.
START_STATE = None

_TURNS_PER_BLOCK = 10_000


@dataclass(frozen=True)
class Role:
    """The markers around a role's text, and whether the text and closing marker are included in the training loss."""

    opens: str
    closes: str
    learn_text: bool = False
    learn_close: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template that defines how turns are formatted and which turn orders are valid.

    ``transitions`` maps each state to the roles allowed next, and ``final`` lists the states in which a conversation
    may end. Unknown roles are written by name, between the first two of the three ``other`` markers.
    ``reserved`` lists additional control strings that must be escaped in text.
    """

    roles: Mapping[str, Role]
    transitions: Mapping[str | None, tuple[str, ...]]
    final: tuple[str, ...]
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if len({self.other[0], *(role.opens for role in self.roles.values())}) <= len(
            self.roles
        ):
            raise ValueError("Each role needs an opening marker of its own.")
        for left, right in product(self.control_strings, repeat=2):
            if len(left) < 2 or "\\" in left:
                raise ValueError(
                    f"The marker {left!r} needs two characters or more, and no backslash."
                )
            if (
                left != right
                and left in right
                or any(right.startswith(left[i:]) for i in range(1, len(left)))
            ):
                raise ValueError(
                    f"The markers {left!r} and {right!r} overlap, so texts could not be read back."
                )

    @property
    def control_strings(self) -> list[str]:
        """All markers and reserved strings."""
        markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opens, role.closes)
        )
        return sorted({*markers, *self.other, *self.reserved})

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert a backslash after the first character of each control string."""
        patterns = (
            rf"\Q{control[0]}\E(?=\Q{control[1:]}\E)"
            for control in self.control_strings
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text into the role and original text of each turn."""
        role_by_marker = {role.opens: name for name, role in self.roles.items()}
        parts = iter(
            re.split(f"({'|'.join(map(re.escape, self.control_strings))})", formatted)[
                1:
            ]
        )
        marker_text_pairs = zip(parts, parts)
        for marker, text in marker_text_pairs:
            if marker == self.other[0]:
                yield unescape(text), unescape(next(marker_text_pairs)[1])
            else:
                yield role_by_marker[marker], unescape(text)
            next(marker_text_pairs)


def unescape(text: str) -> str:
    """Undo ``Template.escape``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


INSTRUCTION_TEMPLATE = Template(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[REPLY]", "</s>", learn_text=True),
    },
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    },
    final=("assistant",),
    reserved=("<s>",),
)


def _with_state(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, ``is_last`` flag and ``state`` (the previous turn's role)."""
    turns = turns.select(
        struct(
            "conv_id",
            isnull("turn").alias("unnumbered"),
            floor(col("turn") / _TURNS_PER_BLOCK).alias("number"),
        ).alias("block"),
        "turn",
        null_to_empty("role"),
        null_to_empty("text"),
    )
    conv_window = Window.partitionBy("block.conv_id").orderBy("block")
    blocks = turns.groupBy("block").agg(
        count("*").alias("turns"), F.max(struct("turn", "role")).alias("last")
    )
    block_states = blocks.select(
        "block",
        zero_if_null(
            F.sum("turns").over(conv_window.rowsBetween(Window.unboundedPreceding, -1))
        ).alias("turns_before"),
        lag("last.role").over(conv_window).alias("entry_state"),
        F.sum("turns").over(Window.partitionBy("block.conv_id")).alias("all_turns"),
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    numbered = turns.join(block_states, "block").withColumn(
        "position", col("turns_before") + row_number().over(block_window)
    )
    return numbered.select(
        "block.conv_id",
        "position",
        (col("position") == col("all_turns")).alias("is_last"),
        coalesce(lag("role").over(block_window), "entry_state").alias("state"),
        "role",
        "text",
    )


def _is_valid_transition(template: Template) -> Column:
    allowed = lit(False)
    for state, roles in template.transitions.items():
        allowed |= col("state").eqNullSafe(state) & col("role").isin(*roles)
    return allowed


def _build_segments(template: Template) -> Column:
    def make_segment(text: Column | str, loss: bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(loss).alias("loss"))

    text = template.escape(col("text"))
    role_prefix, role_suffix, close_marker = template.other
    role_header = concat(
        lit(role_prefix), template.escape(col("role")), lit(role_suffix)
    )
    segments = array(
        make_segment(role_header), make_segment(text), make_segment(close_marker)
    )
    for name, role in template.roles.items():
        role_segments = array(
            make_segment(role.opens),
            make_segment(text, role.learn_text),
            make_segment(role.closes, role.learn_close),
        )
        segments = when(col("role") == name, role_segments).otherwise(segments)
    return segments


def format_turns(
    turns: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns each turn's ``conv_id``, 1-based ``position``, ``role``, ``in_order`` flag, ``segments`` and ``is_last``
    flag. Each segment is a struct of ``text`` and a ``loss`` flag. Concatenating a conversation's segments in
    position order gives the training text.

    No rows are dropped. After an out-of-order turn, the state machine continues from that turn's role. Null roles
    and texts are treated as empty, null turn numbers sort last, and rows with a null id form one conversation.
    Rows with the same turn number, including duplicates, are ordered by role and then text.
    """
    formatted = _with_state(turns).withColumns(
        {
            "in_order": _is_valid_transition(template),
            "segments": _build_segments(template),
        }
    )
    return formatted.select(
        "conv_id", "position", "role", "in_order", "segments", "is_last"
    )


def validate_conversations(
    formatted: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Validate the turn order of each ``conv_id``.

    ``first_fault`` is the position of the first out-of-order turn. A conversation is ``valid`` if it has no such
    turn and ends in a final state.
    """
    first_invalid_position = F.min(when(~col("in_order"), col("position")))
    return formatted.groupBy("conv_id").agg(
        first_invalid_position.alias("first_fault"),
        (
            first_invalid_position.isNull()
            & max_by("role", "position").isin(*template.final)
        ).alias("valid"),
    )
