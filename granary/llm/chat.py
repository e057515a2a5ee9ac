"""Format conversations as training text with a loss mask, and parse them back, using only Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    inline,
    isnull,
    length,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from granary.functions import ColumnOrName, as_column, alias_columns
from granary.llm.expressions import bind_once
from granary.llm.staging import materialize
from granary.operators.joins import broadcast_if_small
from granary.operators.ranking import with_running_totals

# Added to each turn's character count when sizing segments, which bounds the number of turns per segment.
TURN_OVERHEAD = 256
_CHAR_REFERENCE_ALPHABET = set("&#;0123456789")


@dataclass(frozen=True)
class ChatTemplate:
    """The message format: ``begin``, the role, ``after_role``, the texts separated by ``between``, and ``end``.

    If a text contains one of the three control strings, that string's first character is escaped as a numeric character
    reference such as ``&#60;``, as is the ampersand of any ``&#``. Text therefore cannot open or close a turn, and is
    otherwise unchanged. Ambiguous control strings are rejected.
    """

    begin: str = "<turn>"
    after_role: str = "\n"
    between: str = "<more>"
    end: str = "</turn>\n"

    def __post_init__(self) -> None:
        controls = self._controls
        inner_chars = self.begin[1:] + self.between[1:] + self.end[1:] + self.after_role
        if not self.after_role or any(
            first.startswith(second) for first, second in permutations(controls, 2)
        ):
            raise ValueError(
                "No marker may be empty, and no control string may begin with another."
            )
        if set(inner_chars) & {
            "&",
            *(control[0] for control in controls),
        } or _CHAR_REFERENCE_ALPHABET & set(self._reserved):
            raise ValueError(
                "A control string must start with a character that no reference or other place has."
            )

    @property
    def _controls(self) -> list[str]:
        return [marker.rstrip() for marker in (self.begin, self.between, self.end)]

    @property
    def _reserved(self) -> list[str]:
        return sorted({marker[0] for marker in (*self._controls, self.after_role)})

    def escape_text(self, text: Column) -> Column:
        """A text in which no control string is left."""
        return _escape_control_strings(text, self._controls)

    def escape_role(self, role: Column) -> Column:
        """Escape every character in a role that could start a marker."""
        return _escape_control_strings(role, self._reserved)

    def unescape(self, escaped: Column) -> Column:
        """Restore the original value of an escaped text or role."""
        for character in (*self._reserved, "&"):
            escaped = replace(escaped, lit(f"&#{ord(character)};"), lit(character))
        return escaped

    def read_turns(self, formatted: ColumnOrName) -> Column:
        """Parse formatted text back into the ``role`` and ``text`` of each turn, in order."""

        def parse_message(message: Column) -> Column:
            parts = _split(
                substr(message, lit(len(self.begin) + 1)), self.after_role, 2
            )
            return bind_once(
                parts,
                lambda fields: transform(
                    _split(fields[1], self.between),
                    lambda text: build_turn(fields[0], text),
                ),
            )

        def build_turn(role: Column, text: Column) -> Column:
            return struct(
                *alias_columns(role=self.unescape(role), text=self.unescape(text))
            )

        return flatten(
            transform(
                array_remove(_split(as_column(formatted), self.end), ""), parse_message
            )
        )

    def read_masked(self, formatted: ColumnOrName, spans: ColumnOrName) -> Column:
        """Extract and unescape the texts covered by the spans of a loss mask."""
        masked = transform(
            spans, lambda span: substr(formatted, span.start + 1, span.end - span.start)
        )
        return transform(masked, self.unescape)


TEMPLATE = ChatTemplate()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = TEMPLATE,
    *,
    learnt_roles: Sequence[str] = ("assistant",),
    segment_chars: int = 1 << 20,
) -> DataFrame:
    """Format each conversation's ``conv_id, turn, role, text`` rows as one text, ordered by ``turn``.

    Consecutive turns with the same role are merged into one message, preserving their boundaries. Each output row has
    ``conv_id``, ``segment``, ``is_whole``, ``text``, ``n_messages`` and ``loss_spans``: the ``start`` and exclusive
    ``end``, in code points, of every text from the ``learnt_roles``. The spans never include template markers.

    A conversation longer than ``segment_chars`` is never collected in one task. It is split into sequentially numbered,
    well-formed segments of about that size. Turns are never split or dropped, regardless of length.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns no rows.
    """
    role_and_text = alias_columns(
        role=coalesce("role", lit("")), text=coalesce("text", lit(""))
    )
    # Wrap the id in a struct to make it a null-safe join and grouping key.
    rows = turns.select(
        *alias_columns(
            chat=struct("conv_id"), turn=struct(isnull("turn"), "turn", *role_and_text)
        )
    )
    turn_size = length("turn.role").cast("bigint") + length("turn.text") + TURN_OVERHEAD
    long_chats = materialize(
        rows.groupBy("chat")
        .agg(F.sum(turn_size).alias("size"))
        .filter(col("size") > segment_chars)
        .drop("size")
    )
    segmented = rows.select(
        "chat",
        "turn",
        *alias_columns(segment=lit(0).cast("bigint"), is_whole=lit(True)),
    )
    if n_long_chats := long_chats.count():
        long_chats = broadcast_if_small(long_chats, n_long_chats)
        with_offsets = with_running_totals(
            rows.join(long_chats, "chat", "left_semi"),
            ["chat"],
            ["turn"],
            {"through": turn_size},
        )
        segment = floor((col("through") - turn_size) / segment_chars)
        split_chats = with_offsets.select(
            "chat", "turn", *alias_columns(segment=segment, is_whole=lit(False))
        )
        segmented = segmented.join(long_chats, "chat", "left_anti").unionByName(
            split_chats
        )

    grouped = segmented.groupBy("chat", "segment", "is_whole").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    formatted = bind_once(
        _group_turns_into_messages(col("turns")),
        lambda messages: _written(messages, template, learnt_roles),
    )
    # Use a generator (inline) so that the text is built once, however many downstream columns reference it.
    return grouped.select(
        "chat.conv_id", "segment", "is_whole", inline(array(formatted))
    )


def _group_turns_into_messages(turns: Column) -> Column:
    """Group consecutive turns with the same role into messages of ``role`` and ``texts``."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        extended = last.withField("texts", array_append(last.texts, turn.text))
        merged = array_append(F.slice(messages, 1, size(messages) - 1), extended)
        appended = array_append(
            messages, struct(*alias_columns(role=turn.role, texts=array(turn.text)))
        )
        return when(last.role == turn.role, merged).otherwise(appended)

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def _written(
    messages: Column, template: ChatTemplate, learnt_roles: Sequence[str]
) -> Column:
    """Build ``text``, ``n_messages`` and ``loss_spans`` from one fragment per turn: its escaped text and markers."""

    def render_message(message: Column) -> Column:
        header = concat(
            lit(template.begin),
            template.escape_role(message.role),
            lit(template.after_role),
        )

        def build_fragment(text: Column, position: Column) -> Column:
            fields = alias_columns(
                before=when(position == 0, header).otherwise(template.between),
                text=template.escape_text(text),
                after=when(position == size(message.texts) - 1, template.end).otherwise(
                    ""
                ),
                is_learnt=message.role.isin(*learnt_roles),
            )
            return struct(*fields)

        return transform(message.texts, build_fragment)

    def assemble(fragments: Column) -> Column:
        text = array_join(
            transform(
                fragments,
                lambda fragment: concat(fragment.before, fragment.text, fragment.after),
            ),
            "",
        )
        return struct(
            *alias_columns(
                text=text, n_messages=size(messages), loss_spans=_loss_spans(fragments)
            )
        )

    return bind_once(flatten(transform(messages, render_message)), assemble)


def _loss_spans(fragments: Column) -> Column:
    def add_fragment(acc: Column, fragment: Column) -> Column:
        start = acc.length + length(fragment.before)
        end = start + length(fragment.text)
        appended = array_append(acc.spans, struct(*alias_columns(start=start, end=end)))
        spans = when(fragment.is_learnt, appended).otherwise(acc.spans)
        return struct(*alias_columns(length=end + length(fragment.after), spans=spans))

    initial = struct(
        *alias_columns(
            length=lit(0), spans=array().cast("array<struct<start: int, end: int>>")
        )
    )
    return aggregate(fragments, initial, add_fragment).spans


def _escape_control_strings(value: Column, strings: Iterable[str]) -> Column:
    for string in ("&#", *strings):
        value = replace(value, lit(string), lit(f"&#{ord(string[0])};{string[1:]}"))
    return value


def _split(value: Column, marker: str, limit: int = -1) -> Column:
    return split(
        value, "".join(rf"\x{{{ord(character):x}}}" for character in marker), limit
    )
