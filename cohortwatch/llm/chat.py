"""Formatting conversations of typed content parts for training, in built-in functions only.

A turn has a ``role`` and a list of ``parts``: text, image, audio or document. The template puts
each turn between the markers of its role, and its parts on successive lines::

    [SYS]Be brief.[/SYS][INST]What is this?
    [IMAGE 1][/INST]<s>A cat.</s>[ROLE]tool[SAYS]42[/ROLE]

An attachment becomes a placeholder, numbered within its turn. A control string inside a text or a
role is escaped by a backslash after its first character, and so is one that is escaped already.
Nothing else in a text changes, so escaping can be undone and no text can pass for a marker.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    format_string,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_add,
    when,
)

from cohortwatch.functions.numeric import integer_divide

PART_SCHEMA = (
    "struct<type string, text string, uri string,"
    " width int, height int, seconds double, pages int>"
)
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
LOSS_ROLE = "assistant"

_NAMED = "[ROLE]"
_SAYS = "[SAYS]"
_NAMED_END = "[/ROLE]"
_PLACEHOLDER_TAIL = r"(?:IMAGE|AUDIO|DOCUMENT|FILE) [0-9]+\]"
_CONTROL_TAIL = rf"(?:/?s>|/?SYS\]|/?INST\]|/?ROLE\]|SAYS\]|{_PLACEHOLDER_TAIL})"


def escape(text: Column) -> Column:
    """``text`` without any control string."""
    return regexp_replace(text, rf"([<\[])(?=\\*+{_CONTROL_TAIL})", r"$1\\")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return regexp_replace(text, rf"([<\[])\\(?=\\*+{_CONTROL_TAIL})", "$1")


def text_parts(text: Column | str) -> Column:
    """The parts of a turn that is only a text."""
    absent = [lit(None)] * 5
    return array(struct(lit("text"), text, *absent).cast(PART_SCHEMA))


class PartVisitor(ABC):
    """Builds one column expression that treats a part according to its ``type``."""

    def visit(self, part: Column) -> Column:
        """The result of the method for the part's type. A part without a type is a text."""
        kind = part["type"]
        return (
            when(kind.isNull() | (kind == "text"), self.text(part))
            .when(kind == "image", self.image(part))
            .when(kind == "audio", self.audio(part))
            .when(kind == "document", self.document(part))
            .otherwise(self.other(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Treat a part with a ``text``."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Treat a part with a ``uri``, a ``width`` and a ``height``."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Treat a part with a ``uri`` and a length in ``seconds``."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Treat a part with a ``uri`` and a number of ``pages``."""

    @abstractmethod
    def other(self, part: Column) -> Column:
        """Treat a part of an unknown type."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Turns a part into escaped text, or into a placeholder and the tokens that it expands to.

    The number of tokens is null where the part's measures are missing or make no sense.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return self._piece(
            part, None, escape(coalesce(part["text"], lit(""))), lit(None)
        )

    def image(self, part: Column) -> Column:
        across, down = (
            _ceil_units(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return self._piece(part, "IMAGE", lit(""), across * down)

    def audio(self, part: Column) -> Column:
        frames = _ceil_units(part["seconds"] * self.tokens_per_second)
        return self._piece(part, "AUDIO", lit(""), frames)

    def document(self, part: Column) -> Column:
        n_tokens = _ceil_units(part["pages"]) * self.tokens_per_page
        return self._piece(part, "DOCUMENT", lit(""), n_tokens)

    def other(self, part: Column) -> Column:
        return self._piece(part, "FILE", lit(""), lit(None))

    @staticmethod
    def _piece(
        part: Column, placeholder: str | None, text: Column, n_tokens: Column
    ) -> Column:
        return struct(
            lit(placeholder).cast("string").alias("placeholder"),
            text.alias("text"),
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            n_tokens.cast("long").alias("n_tokens"),
        )


def _ceil_units(amount: Column) -> Column:
    return when(amount.between(0, 2**31), ceil(amount))


def format_conversations(
    turns: DataFrame,
    flattener: PartFlattener = PartFlattener(),
    segment_turns: int = 128,
) -> DataFrame:
    """Format ``turns``, a table of ``conv_id``, ``turn``, ``role`` and ``parts``.

    No conversation has to fit one task: there is a row per ``conv_id`` and ``segment``, a range of
    ``segment_turns`` turn numbers, and the segments in order make up the conversation. A row has

    * ``formatted``, the text, and ``is_whole``, true only if that is all of its conversation;
    * ``loss_spans``, the ``start`` and ``length`` of each of the assistant's text parts;
    * ``attachments``, the ``start``, ``length``, ``type``, ``uri`` and ``n_tokens`` of each
      placeholder, and ``attachment_tokens``, their sum where known.

    Places are code points of ``formatted``, from 0. Null texts, parts and roles count as empty.
    Rows with the same turn number all stay, ordered by role and text; rows without one come last.
    The rows without a ``conv_id`` are one conversation.
    """
    if segment_turns < 1:
        raise ValueError("a segment needs at least one turn")
    opening, closing = _role_markers(col("role"))
    parts = coalesce(col("parts"), array().cast(turns.schema["parts"].dataType))
    segment = integer_divide(col("turn"), segment_turns)
    flat = turns.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        opening.alias("opening"),
        closing.alias("closing"),
        transform(parts, flattener.visit).alias("pieces"),
    )
    flat = flat.withColumn("pieces", _with_piece_offsets(col("pieces")))

    body = concat("opening", array_join("pieces.text", "\n"), "closing")
    in_order = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "role", "pieces"
    )
    earlier = F.sum(F.length(body)).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    origin = coalesce(earlier, lit(0)) + F.length("opening")
    placed = flat.withColumn("origin", origin).select(
        "conv_id",
        "segment",
        struct("origin", body.alias("text"), *_records()).alias("turn"),
    )

    turn_list = sort_array(collect_list("turn")).alias("turns")
    attachments = flatten("turns.attachments")
    known_tokens = array_compact(attachments["n_tokens"])
    segments = placed.groupBy("conv_id", "segment").agg(turn_list)
    # The segments are partitioned by these keys already, so this join moves no text.
    continued = turns.filter(~segment.eqNullSafe(0)).select("conv_id").distinct()
    marks = continued.withColumns(
        {"segment": lit(0).cast("long"), "continued": lit(True)}
    )
    is_first = col("conv_id").isNotNull() & col("segment").eqNullSafe(0)
    return segments.join(marks, ["conv_id", "segment"], "left").select(
        "conv_id",
        "segment",
        array_join("turns.text", "").alias("formatted"),
        (is_first & col("continued").isNull()).alias("is_whole"),
        flatten("turns.loss_spans").alias("loss_spans"),
        attachments.alias("attachments"),
        aggregate(known_tokens, lit(0).cast("long"), try_add).alias(
            "attachment_tokens"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and the unescaped ``text`` of each turn in a formatted text."""
    closings = [closing for _, closing in ROLE_MARKERS.values()] + [_NAMED_END]
    unclosed = split(formatted, "|".join(map(re.escape, closings)))

    def read(turn: Column) -> Column:
        def named(role: Column, skipped: Column) -> Column:
            return struct(
                role.alias("role"), unescape(substr(turn, skipped + 1)).alias("text")
            )

        heading = substring_index(turn, _SAYS, 1)
        role = unescape(substr(heading, lit(len(_NAMED) + 1)))
        known = (
            when(turn.startswith(opening), named(lit(name), lit(len(opening))))
            for name, (opening, _) in ROLE_MARKERS.items()
        )
        return coalesce(*known, named(role, F.length(heading) + len(_SAYS)))

    return transform(F.filter(unclosed, lambda turn: turn != ""), read)


def extract_spans(formatted: Column, spans: Column) -> Column:
    """The unescaped text under each span."""
    return transform(
        spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )


def _role_markers(role: Column) -> tuple[Column, Column]:
    name = escape(coalesce(role, lit("")))
    others = concat(lit(_NAMED), name, lit(_SAYS)), lit(_NAMED_END)
    opening, closing = (
        coalesce(
            *(when(role == known, own[side]) for known, own in ROLE_MARKERS.items()),
            other,
        )
        for side, other in enumerate(others)
    )
    return opening, closing


def _with_piece_offsets(pieces: Column) -> Column:
    """The pieces with numbered placeholders, each with its ``start`` after the turn's opening."""

    def place(piece: Column, text: Column, start: Column) -> Column:
        return piece.withField("text", text).withField("start", start.cast("long"))

    def state(done: Column, start: Column, number: Column) -> Column:
        return struct(done.alias("done"), start.alias("start"), number.alias("number"))

    def append(so_far: Column, piece: Column) -> Column:
        attached = piece["placeholder"].isNotNull()
        placeholder = format_string("[%s %d]", piece["placeholder"], so_far["number"])
        text = when(attached, placeholder).otherwise(piece["text"])
        return state(
            concat(so_far["done"], array(place(piece, text, so_far["start"]))),
            so_far["start"] + F.length(text) + 1,
            so_far["number"] + attached.cast("int"),
        )

    none = transform(
        F.slice(pieces, 1, 0), lambda piece: place(piece, piece["text"], lit(0))
    )
    return aggregate(pieces, state(none, lit(0), lit(1)), append)["done"]


def _records() -> list[Column]:
    """A placed turn's loss spans and attachments."""

    def span(piece: Column) -> list[Column]:
        start = col("origin") + piece["start"]
        length = F.length(piece["text"]).cast("long")
        return [start.alias("start"), length.alias("length")]

    def attachment(piece: Column) -> Column:
        return struct(
            *span(piece), *(piece[f].alias(f) for f in ("type", "uri", "n_tokens"))
        )

    is_learned = col("role") == LOSS_ROLE
    learned = F.filter(
        "pieces", lambda piece: piece["placeholder"].isNull() & is_learned
    )
    attached = F.filter("pieces", lambda piece: piece["placeholder"].isNotNull())
    return [
        transform(learned, lambda piece: struct(*span(piece))).alias("loss_spans"),
        transform(attached, attachment).alias("attachments"),
    ]
