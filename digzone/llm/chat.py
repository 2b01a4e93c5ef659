"""Chat template formatting for conversations whose turns are lists of typed content parts.

One visitor renders each part as escaped text or a placeholder, and another estimates its token
count. Both build native Spark column expressions, so no UDFs are needed. A turn looks like this::

    <turn><role>user</role>
    What is in this picture?
    <image></turn>

Parts are separated by newlines. In texts and roles, a backslash is inserted after any ``<`` that
starts a control string or precedes a backslash. This prevents text from terminating its turn or
injecting an attachment placeholder, and leaves all other text unchanged.
"""

from __future__ import annotations

import codecs
import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from digzone.operators.sequences import with_neighbours

# Schema of a content part. Each part type uses only the fields relevant to it.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PART_TYPE = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in PART_FIELDS.items())}>"
)
ATTACHMENT_TYPES = ("image", "audio", "document")

TURN_START = "<turn><role>"
ROLE_END = "</role>\n"
TURN_END = "</turn>\n"
PART_BREAK = "\n"
ESCAPE_PATTERN = rf"<(?=\\|(?:/?turn|/?role|{'|'.join(ATTACHMENT_TYPES)})>)"


def escape(text: Column) -> Column:
    """Escape control strings in the text. Null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), ESCAPE_PATTERN, r"<\\")


def unescape(text: Column) -> Column:
    """Restore the original text. Exact inverse of ``escape``."""
    return replace(text, lit("<\\"), lit("<"))


class PartVisitor(ABC):
    """Builds a column expression that dispatches on part type. Unknown types fall back to text."""

    def visit(self, part: Column) -> Column:
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


class PartRenderer(PartVisitor):
    """Renders a part as escaped text or an attachment placeholder."""

    def text(self, part: Column) -> Column:
        return escape(part["text"])

    def image(self, part: Column) -> Column:
        return lit("<image>")

    def audio(self, part: Column) -> Column:
        return lit("<audio>")

    def document(self, part: Column) -> Column:
        return lit("<document>")


@dataclass(frozen=True)
class TokenCosts(PartVisitor):
    """Computes the token count of a part. Text tokens are estimated from byte length.

    An attachment with a missing or non-positive size counts as one patch, token or page.
    """

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return coalesce(ceil(octet_length(part["text"]) / self.bytes_per_token), lit(0))

    def image(self, part: Column) -> Column:
        x_patches, y_patches = (
            part[dim] / self.patch_pixels for dim in ("width", "height")
        )
        return _ceil_at_least_one(x_patches) * _ceil_at_least_one(y_patches)

    def audio(self, part: Column) -> Column:
        return _ceil_at_least_one(part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return _ceil_at_least_one(part["pages"]) * self.tokens_per_page


def text_parts(text_col: str = "text") -> Column:
    """Wrap a text column in an array containing a single text part."""
    values = {"type": lit("text"), "text": col(text_col)}
    fields = (
        values.get(n, lit(None)).cast(dtype).alias(n)
        for n, dtype in PART_FIELDS.items()
    )
    return array(struct(*fields))


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    costs: PartVisitor = TokenCosts(),
    trained_role: str = "assistant",
    turns_per_record: int | None = None,
) -> DataFrame:
    """Format rows with ``conv_id``, ``turn`` and ``role`` into one record per conversation.

    ``parts`` is an array of ``PART_TYPE`` and defaults to the ``text`` column. Each record is a
    single value that must fit in task memory, so set ``turns_per_record`` for logs with very long
    conversations. A new ``record`` then starts after that many turns, or one turn later if that
    keeps a reply with its prompt. Offsets are 0-based, end-exclusive code points. Output columns:

    - ``formatted``: the rendered text;
    - ``loss_spans``: the offsets of the trained role's text parts in that text;
    - ``attachments``: the turn, type, uri, offsets and token count of each placeholder, in order;
    - ``content_tokens``: the total token count of all parts.

    Null roles, texts, parts and part arrays are treated as empty, and long texts are not truncated.
    Rows with a null ``conv_id`` form one conversation, and rows with a null ``turn`` sort last.
    Rows with duplicate turn numbers are all kept, ordered by role and then text. Other columns are
    ignored, and empty input produces no records.
    """
    rendered = _render_turns(turns, text_parts() if parts is None else parts, costs)
    rendered = rendered.select("conv_id", "turn", "role", "body", "placed")
    keys = ["conv_id"]
    if turns_per_record:
        rendered = _assign_records(rendered, turns_per_record, trained_role)
        keys = [*keys, "record"]
    prior_turns = (
        Window.partitionBy(keys)
        .orderBy(*_turn_order())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    header = concat(lit(TURN_START), escape(col("role")), lit(ROLE_END))
    text = concat(header, "body", lit(TURN_END))
    offset = coalesce(F.sum(length(text)).over(prior_turns), lit(0)) + length(header)

    def shift_span(part: Column) -> list[Column]:
        return [
            (part[bound] + col("offset")).alias(bound) for bound in ("start", "end")
        ]

    def build_attachment(part: Column) -> Column:
        metadata = (part[name].alias(name) for name in ("type", "uri"))
        return struct(
            "turn", *metadata, *shift_span(part), part["tokens"].alias("tokens")
        )

    attachment_parts = F.filter("placed", lambda part: part["attached"])
    loss_parts = F.filter(
        "placed", lambda part: ~part["attached"] & (col("role") == trained_role)
    )
    turn_struct = struct(
        "offset",
        text.alias("text"),
        transform(loss_parts, lambda part: struct(*shift_span(part))).alias(
            "loss_spans"
        ),
        transform(attachment_parts, build_attachment).alias("attached"),
    )
    tokens = aggregate("placed.tokens", lit(0).cast("bigint"), lambda acc, x: acc + x)
    return (
        rendered.withColumn("offset", offset)
        .groupBy(keys)
        .agg(
            sort_array(collect_list(turn_struct)).alias("turns"),
            F.sum(tokens).alias("tokens"),
        )
        .select(
            *keys,
            array_join("turns.text", "").alias("formatted"),
            flatten("turns.loss_spans").alias("loss_spans"),
            flatten("turns.attached").alias("attachments"),
            col("tokens").alias("content_tokens"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, ROLE_END, 1)
        role = substr(header, lit(len(TURN_START) + 1))
        text = substr(turn, length(header) + len(ROLE_END) + 1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by a loss mask.

    UTF-32 is fixed-width, so a span can be sliced without scanning the preceding characters.
    """

    def concat_spans(utf32: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = substr(
                utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
            )
            return unescape(
                decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
            )

        return array_join(transform(spans, extract_span), "")

    return transform(array(encode(formatted, "UTF-32")), concat_spans)[0]


def _turn_order() -> list[Column | str]:
    return [col("turn").isNull(), "turn", "role", "body", "placed"]


def _assign_records(
    rendered: DataFrame, turns_per_record: int, trained_role: str
) -> DataFrame:
    """Add a ``record`` index, numbering turns in blocks so no task holds a whole conversation."""
    entries = rendered.select(
        struct("conv_id").alias("conversation"),
        struct(*_turn_order(), monotonically_increasing_id().alias("row")).alias(
            "entry"
        ),
    )
    is_reply = (col("entry.role") == trained_role) & col("previous").isNotNull()
    is_reply &= ~col("previous.role").eqNullSafe(trained_role)
    adjusted_index = col("position") - when(is_reply, 2).otherwise(1)
    return with_neighbours(entries, ["conversation"], "entry").select(
        "conversation.*",
        *(f"entry.{name}" for name in rendered.columns[1:]),
        call_function("div", adjusted_index, lit(turns_per_record)).alias("record"),
    )


def _render_turns(turns: DataFrame, parts: Column, costs: PartVisitor) -> DataFrame:
    """Render each turn's ``body`` and store its parts' offsets and metadata in ``placed``."""

    def append_start(starts: Column, text: Column) -> Column:
        return array_append(
            starts, element_at(starts, -1) + length(text) + len(PART_BREAK)
        )

    def locate_part(part: Column, index: Column) -> Column:
        return struct(
            coalesce(part["type"].isin(*ATTACHMENT_TYPES), lit(False)).alias(
                "attached"
            ),
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            col("starts")[index].alias("start"),
            (col("starts")[index + 1] - len(PART_BREAK)).alias("end"),
            costs.visit(part).cast("bigint").alias("tokens"),
        )

    return (
        turns.select("conv_id", "turn", "role", coalesce(parts, array()).alias("parts"))
        .withColumn("pieces", transform("parts", PartRenderer().visit))
        .withColumn("starts", aggregate("pieces", array(lit(0)), append_start))
        .withColumns(
            {
                "body": array_join("pieces", PART_BREAK),
                "placed": transform("parts", locate_part),
            }
        )
    )


def _ceil_at_least_one(value: Column) -> Column:
    return greatest(ceil(value).try_cast("int"), lit(1)).cast("bigint")
