"""Format conversations for training with a loss mask, and validate them by round-trip parsing."""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.columns import nulls_last_key
from railtally.llm.tasks import (
    Columns,
    map_batches,
    get_shuffle_partitions,
    sanitize_utf8,
)
from railtally.llm.template import Template
from railtally.operators.joins import broadcast_if_small, join_null_safe
from railtally.sources.scratch import materialize_as_parquet

TURNS_PER_CHUNK = 1_000
_ROW_BATCH_SIZE = 500


@dataclass(frozen=True)
class ChatFormat:
    """A chat template for messages with `role` and `content` fields, and its control strings."""

    source: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )

    def compile(self) -> Template:
        return Template(self.source, self.constants)

    @cached_property
    def _breaks(self) -> re.Pattern:
        first_char_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.control_strings
        )
        return re.compile("|".join([r"\\", *first_char_patterns]), re.IGNORECASE)

    def escape(self, text: str) -> str:
        """Double every backslash and insert one after each control string's first character."""
        return self._breaks.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


INSTRUCT = ChatFormat(
    source="""{{ bos }}
    {%- for message in messages -%}
      {%- if message.role == "user" -%}
        [INST]{{ message.content }}[/INST]
      {%- elif message.role == "assistant" -%}
        [ANSWER]{% generation %}{{ message.content }}{% endgeneration %}{{ eos }}
      {%- else -%}
        [ROLE]{{ message.role }}[SAYS]{{ message.content }}[/ROLE]
      {%- endif -%}
    {%- endfor -%}
    {%- if add_generation_prompt %}[ANSWER]{% endif %}""",
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[ROLE]",
        "[SAYS]",
        "[/ROLE]",
    ),
    constants={"bos": "<s>", "eos": "</s>", "add_generation_prompt": False},
)
_INSTRUCT_TURN_REGEX = re.compile(
    r"\[INST\](?P<user>.*?)\[/INST\]|\[ANSWER\](?P<assistant>.*?)</s>"
    r"|\[ROLE\](?P<role>.*?)\[SAYS\](?P<other>.*?)\[/ROLE\]",
    re.DOTALL,
)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    part_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text`, with roles and texts escaped.

    Each output row has `conv_id`, `text` and `loss_spans`, the code point ranges of its generation
    blocks. To bound task memory, conversations longer than `part_turns` rows are rendered in chunks
    of at most that size if the template is divisible. Chunks have `is_whole` set to false, and
    concatenating them in `turns_before` order gives the full text.

    Null roles and texts become empty strings, and null turns sort last. Rows with the same turn,
    including duplicates, are kept and ordered by role and text. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    role, text = (
        F.coalesce(sanitize_utf8(name), F.lit("")) for name in ("role", "text")
    )
    message = F.struct(
        nulls_last_key("turn").alias("turn"), role.alias("role"), text.alias("content")
    )
    turns_df = turns_df.select("conv_id", message.alias("message"))
    needs_chunking = F.lit(chat_format.compile().divisible) & (
        F.col("count") > part_turns
    )
    long_ids_df = broadcast_if_small(
        materialize_as_parquet(
            turns_df.groupBy("conv_id").count().filter(needs_chunking)
        )
    )
    short_df, long_df = (
        join_null_safe(turns_df, long_ids_df, ["conv_id"], how)
        for how in ("anti", "semi")
    )

    def render_chunks(chunks_df: DataFrame, is_whole: bool) -> DataFrame:
        return map_batches(
            chunks_df.select(
                "conv_id", "before", "after", "messages.role", "messages.content"
            ),
            partial(_render, chat_format),
            f"conv_id {_key_type(turns_df)}, turns_before long, text string,"
            " loss_spans array<struct<start: long, end: long>>",
        ).withColumn("is_whole", F.lit(is_whole))

    unchunked_df = short_df.groupBy("conv_id").agg(_collect_messages())
    unchunked_df = unchunked_df.withColumns({"before": F.lit(0), "after": F.lit(0)})
    return render_chunks(unchunked_df, True).union(
        render_chunks(_chunk_conversations(long_df, part_turns), False)
    )


def parse_instruct(text: str) -> list[tuple[str, str]]:
    """Parse a conversation in the `INSTRUCT` format into one (role, text) pair per turn."""
    return [
        (
            (
                INSTRUCT.unescape(turn["role"])
                if turn.lastgroup == "other"
                else turn.lastgroup
            ),
            INSTRUCT.unescape(turn[turn.lastgroup]),
        )
        for turn in _INSTRUCT_TURN_REGEX.finditer(text)
    ]


def compute_round_trip_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted `INSTRUCT` conversations and hash the turns and loss spans of each.

    `turns_sha256` hashes role, newline, text, newline for each of the `n_turns`. `loss_sha256`
    hashes the unescaped text in the loss spans, whose length is `loss_chars`. SHA-256 is
    sequential, so the chunks of a long conversation stream through a single task in order.
    """
    chunked_df = formatted_df.filter(~F.col("is_whole")).repartition(
        get_shuffle_partitions(formatted_df), "conv_id"
    )
    return map_batches(
        formatted_df.filter("is_whole").union(
            chunked_df.sortWithinPartitions("conv_id", "turns_before")
        ),
        _digest,
        f"conv_id {_key_type(formatted_df)}, n_turns long, turns_sha256 string, loss_chars long,"
        " loss_sha256 string, formatted_chars long",
    )


def _chunk_conversations(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Chunk conversations with a distributed sort, which also splits rows sharing a turn number."""
    position = F.col("position")
    indexed_df = turns_df.orderBy("conv_id", "message")
    indexed_df = materialize_as_parquet(
        indexed_df.withColumn("position", F.monotonically_increasing_id())
    )
    chunk_groups = indexed_df.groupBy(
        "conv_id", (position - position % part_turns).alias("part")
    )

    conv_window = Window.partitionBy("conv_id")
    running_count = F.sum("count").over(conv_window.orderBy("part"))
    offsets_df = chunk_groups.count().withColumns(
        {
            "before": running_count - F.col("count"),
            "after": F.sum("count").over(conv_window) - running_count,
        }
    )
    return join_null_safe(
        chunk_groups.agg(_collect_messages()), offsets_df, ["conv_id", "part"]
    )


def _collect_messages() -> Column:
    return F.sort_array(F.collect_list("message")).alias("messages")


def _key_type(df: DataFrame) -> str:
    return df.schema["conv_id"].dataType.simpleString()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def _to_column_batches(rows: Iterator[tuple]) -> Iterator[Columns]:
    while batch := list(islice(rows, _ROW_BATCH_SIZE)):
        yield list(zip(*batch))


def _render(
    chat_format: ChatFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    template = chat_format.compile()

    def render_chunk(chunk: dict) -> tuple:
        messages = [
            {"role": chat_format.escape(role), "content": chat_format.escape(content)}
            for role, content in zip(chunk["role"], chunk["content"])
        ]
        output = template.render(messages, chunk["before"], chunk["after"])
        return chunk["conv_id"], chunk["before"], "".join(output.parts), output.spans

    return _to_column_batches(map(render_chunk, _iter_rows(batches)))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def hash_conversation(conv_id: object, chunks: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for chunk in chunks:
            for role, text in parse_instruct(chunk["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in chunk["loss_spans"]:
                loss_text = INSTRUCT.unescape(
                    chunk["text"][span["start"] : span["end"]]
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            formatted_chars += len(chunk["text"])
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    conversations = groupby(_iter_rows(batches), key=lambda chunk: chunk["conv_id"])
    return _to_column_batches(
        hash_conversation(conv_id, chunks) for conv_id, chunks in conversations
    )
