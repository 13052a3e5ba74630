"""Format conversations as training text with a loss mask, and parse them back."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.llm.columns import null_to_empty
from orderlake.llm.templates import Template
from orderlake.operators.blocks import with_running_total
from orderlake.operators.joins import matching, not_matching

TURNS_PER_PART = 256

_BATCH_ROWS = 1024
_ESCAPE_PATTERN = re.compile(r"\\u([0-9a-f]+);")
_ESCAPE_ALPHABET = "\\u0123456789abcdef;"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RENDERED_SCHEMA = pa.schema({"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)})
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class ChatFormat:
    r"""A chat template, its special tokens, and a regex that extracts each turn's role and text.

    Roles and texts are escaped before rendering, so a message cannot inject a turn: a backslash,
    or the first character of a special token, becomes `\u<hex>;`.
    """

    def __init__(
        self,
        source: str,
        special_tokens: Sequence[str],
        turn_pattern: str,
        constants: Mapping[str, Any] | None = None,
    ):
        if any(
            token[:1] in _ESCAPE_ALPHABET or "\\" in token for token in special_tokens
        ):
            raise ValueError("a control string must not look like part of an escape")
        self.template = Template(source, constants)
        self.turn_pattern = re.compile(turn_pattern, re.DOTALL)
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        ]
        self._unsafe = re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """Escape backslashes and special tokens in `text`."""
        return self._unsafe.sub(lambda match: f"\\u{ord(match[0]):x};", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Undo `escape`."""
        return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def make_tagged_format(add_generation_prompt: bool = False) -> ChatFormat:
    """Build the `<turn>role<say>text</turn>` format, with loss on assistant messages only."""
    tokens = {"begin": "<chat>", "open": "<turn>", "say": "<say>", "close": "</turn>"}
    source = r"""
        {{- begin ~ '\n' -}}
        {%- for message in messages -%}
            {{- open }}{{ message.role }}{{ say -}}
            {%- if message.role == 'assistant' -%}
                {% generation %}{{ message.content }}{% endgeneration %}
            {%- else -%}
                {{ message.content }}
            {%- endif -%}
            {{- close ~ '\n' -}}
        {%- endfor -%}
        {%- if add_generation_prompt %}{{ open ~ 'assistant' ~ say }}{% endif -%}
    """
    constants = tokens | {"add_generation_prompt": add_generation_prompt}
    return ChatFormat(
        source, list(tokens.values()), "<turn>(.*?)<say>(.*?)</turn>", constants
    )


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of (`conv_id`, `turn`, `role`, `text`) as training text.

    A conversation is split into `n_parts` independent rows, one per `turns_per_part` turn
    numbers, to distribute very long conversations across tasks. Concatenating `text` in `part`
    order gives the full text. `loss_spans` are [start, end) code point offsets within a part.

    Turns are ordered by number, nulls last, then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and null ids form one conversation.
    Other columns are ignored, and empty input returns no rows.
    """
    keyed = _with_part_key(turns, turns_per_part)
    parts = keyed.groupBy("key").agg(
        sort_array(collect_list("message")).alias("messages")
    )

    sort_keys = asc_nulls_last("key.stretch"), "key.piece"
    window = Window.partitionBy("key.conv_id").orderBy(*sort_keys)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    part_sizes = keyed.groupBy("key").count()
    part_positions = part_sizes.select(
        "key",
        (row_number().over(window) - 1).alias("part"),
        count("*").over(full_window).alias("n_parts"),
        (F.sum("count").over(window) - col("count")).alias("first"),
        F.sum("count").over(full_window).alias("total"),
    )

    @arrow_udf(from_arrow_schema(_RENDERED_SCHEMA))
    def render(
        roles: pa.Array, texts: pa.Array, offsets: pa.Array, totals: pa.Array
    ) -> pa.Array:
        columns = [column.to_pylist() for column in (roles, texts, offsets, totals)]
        return pa.array(
            [_render_part(chat_format, *part) for part in zip(*columns)],
            pa.struct(_RENDERED_SCHEMA),
        )

    rendered = render("messages.role", "messages.text", "first", "total").alias(
        "rendered"
    )
    formatted = parts.join(part_positions, "key").select(
        "key.conv_id", "part", "n_parts", rendered
    )
    return formatted.select("conv_id", "part", "n_parts", "rendered.*")


def digest_conversations(formatted: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Parse formatted text and compute a digest per `conv_id` for comparison with the source.

    - `n_turns`, `turns_sha256`: the parsed turns, each hashed as role, newline, text, newline.
    - `loss_chars`, `loss_sha256`: length and hash of the unescaped text in the loss spans.
    - `formatted_chars`: length of the formatted text in code points.

    Hashing is sequential, so all parts of a long conversation are streamed through one task.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            _digest_conversation(chat_format, *group)
            for group in groupby(parts, itemgetter("conv_id"))
        )
        for chunk in batched(digests, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(chunk), _DIGEST_SCHEMA)

    parts = formatted.select("conv_id", "part", "n_parts", "text", "loss_spans")
    multipart = parts.where(col("n_parts") > 1).repartition("conv_id")
    ordered = parts.where(col("n_parts") == 1).union(
        multipart.sortWithinPartitions("conv_id", "part")
    )
    return ordered.mapInArrow(digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _with_part_key(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each turn as a sortable `message` struct with a part `key`, bucketed by turn number.

    Buckets that are oversized due to duplicate turn numbers are sorted across tasks and split.
    """
    conv_id = col("conv_id").cast("bigint").alias("conv_id")
    bucket = floor(col("turn") / turns_per_part).alias("stretch")
    key = struct(conv_id, bucket, lit(0).cast("bigint").alias("piece")).alias("key")
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    keyed = turns.select(
        key, struct(col("turn").isNull(), "turn", role, text).alias("message")
    )

    hot_keys = keyed.groupBy("key").count().where(col("count") > 2 * turns_per_part)
    if hot_keys.isEmpty():
        return keyed
    skewed = matching(keyed, hot_keys, "key").withColumn(
        "row", monotonically_increasing_id()
    )
    ranked = with_running_total(skewed, ["key", "message", "row"], lit(1), "rank")
    split_key = (
        col("key").withField("piece", floor(col("rank") / turns_per_part)).alias("key")
    )
    return not_matching(keyed, hot_keys, "key").union(
        ranked.select(split_key, "message")
    )


def _render_part(
    chat_format: ChatFormat,
    roles: list[str],
    texts: list[str],
    offset: int,
    total_turns: int,
) -> tuple:
    escaped = zip(map(chat_format.escape, roles), map(chat_format.escape, texts))
    messages = [{"role": role, "content": text} for role, text in escaped]
    rendered = chat_format.template.render(messages, offset, total_turns)
    return "".join(rendered.parts), rendered.spans


def _digest_conversation(
    chat_format: ChatFormat, conv_id: int | None, parts: Iterable[dict]
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in chat_format.turn_pattern.findall(part["text"]):
            turns_hash.update(
                f"{chat_format.unescape(role)}\n{chat_format.unescape(text)}\n".encode()
            )
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = chat_format.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values))
