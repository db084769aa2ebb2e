"""Format conversations as training text, with a loss mask selecting the turns to train on.

Each turn is serialized as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline.
Text is escaped by inserting a backslash between any `<` and `|` separated by zero or more
backslashes. This is reversible and keeps special tokens out of the text. Roles are URL-encoded.
"""

import hashlib
import re
from collections.abc import Iterable, Sequence
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from roadstead import schemas
from roadstead.llm.documents import sanitize_text
from roadstead.llm.reply_trees import best_paths, content_hash, reply_links, turn_links
from roadstead.llm.workers import Batches, map_batches, text_slices
from roadstead.operators.shaping import build_hot_key_predicate, salted_join
from roadstead.scratch import checkpoint_to_parquet

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 512
LOSS_ROLES = ("assistant",)

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"<\\(\\*)\|")

_DIGEST_SCHEMA = (
    "branch INT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
    "formatted_chars BIGINT"
)


def escape(text: Column) -> Column:
    """Escape `text` so that it contains no special tokens."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    """Reverse `escape` to restore the original text."""
    return _ESCAPE_PATTERN.sub(r"<\1|", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into one (role, text) pair per turn."""
    return [
        (unquote_plus(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def _loss_spans(turns: str) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        extended_spans = F.array_append(acc["spans"], span)
        spans = F.when(turn["learned"], extended_spans).otherwise(acc["spans"])
        return F.struct((end + len(TURN_END)).alias("at"), spans.alias("spans"))

    initial = "struct(0L AS at, CAST(array() AS ARRAY<STRUCT<start: LONG, end: LONG>>) AS spans)"
    return F.aggregate(turns, F.expr(initial), accumulate_spans)["spans"]


def _format_parts(positioned_turns: DataFrame, turns_per_part: int) -> DataFrame:
    parts = positioned_turns.groupBy(
        "conversation",
        "branch",
        "score",
        F.floor(F.col("position") / turns_per_part).alias("part"),
        F.ceil(F.col("turns") / turns_per_part).alias("parts"),
    ).agg(F.sort_array(F.collect_list(F.struct("position", "said.*"))).alias("turns"))
    texts = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit(TURN_END))
    )
    output_cols = F.array_join(texts, "").alias("text"), _loss_spans("turns").alias(
        "loss_spans"
    )
    return parts.select(
        "conversation.conv_id", "branch", "score", "part", "parts", *output_cols
    )


def _format(
    paths: DataFrame,
    messages: DataFrame,
    loss_roles: Sequence[str],
    turns_per_part: int,
) -> DataFrame:
    """Attach texts to paths and format them: one shuffle normally, a salted join for hot keys."""
    turn_struct = F.struct(
        F.concat(
            F.lit(TURN_START), F.url_encode(sanitize_text("role")), F.lit("\n")
        ).alias("head"),
        escape(sanitize_text()).alias("body"),
        F.col("role").isin(*loss_roles).alias("learned"),
    )
    join_keys = ["conversation", "content"]
    texts = messages.select(F.struct("conv_id"), content_hash(), turn_struct).toDF(
        *join_keys, "said"
    )
    positions = checkpoint_to_parquet(
        paths.withColumn("conversation", F.struct("message.conv_id")).drop("message")
    )
    is_hot_key = build_hot_key_predicate(texts, ["conversation"])
    combined = positions.unionByName(texts, allowMissingColumns=True)
    partitioned = (
        combined if is_hot_key is None else combined.where(~is_hot_key)
    ).repartition("conversation")
    matched_turn = F.first("said", ignorenulls=True).over(
        Window.partitionBy(*join_keys)
    )
    unskewed_parts = _format_parts(
        partitioned.withColumn("said", matched_turn).dropna(subset="branch"),
        turns_per_part,
    )
    if is_hot_key is None:
        return unskewed_parts
    skewed_turns = salted_join(
        positions.where(is_hot_key), texts.where(is_hot_key).distinct(), join_keys
    )
    return unskewed_parts.union(_format_parts(skewed_turns, turns_per_part))


def format_conversations(
    messages: DataFrame,
    num_branches: int = 1,
    loss_roles: Sequence[str] = LOSS_ROLES,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format each reply-tree path selected by `best_paths` as one conversation.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Returns
    `conv_id`, `branch`, the branch's `score`, `text`, and `loss_spans`: (`start`, `end`) code point
    offsets covering the texts from `loss_roles`. Null roles and texts are treated as empty. To
    bound row size, conversations with more than `turns_per_part` turns are split into `parts` rows
    with a zero-based `part` index. Concatenating their texts in order gives the full conversation.
    """
    paths = best_paths(reply_links(messages), num_branches)
    return _format(paths, messages, loss_roles, turns_per_part)


def format_turn_log(
    turns: DataFrame,
    loss_roles: Sequence[str] = LOSS_ROLES,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format a log of `conv_id`, `turn`, `role` and `text`, as in `format_conversations`.

    Every row is a turn, including duplicates. Ties in `turn` are broken by role and then text,
    with nulls last.
    """
    return _format(best_paths(turn_links(turns)), turns, loss_roles, turns_per_part)


def _compute_digest(parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests for round-trip validation.

    For each `conv_id` and `branch`, returns the count and SHA-256 of the turns (role and text, each
    followed by a newline), the length and SHA-256 of the unescaped text in the loss spans, and the
    total formatted length. Hashing is sequential, so the parts of a multipart conversation are
    streamed through a single task in order.
    """
    output_schema = f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, {_DIGEST_SCHEMA}"
    arrow_type = pa.struct(to_arrow_schema(schemas.struct(output_schema)))

    def digest_batches(batches: Batches) -> Batches:
        chunks = (
            batch[rows] for batch in batches for rows in text_slices(batch["text"])
        )
        parts = (part for chunk in chunks for part in chunk.to_pylist())
        conversations = groupby(parts, itemgetter("conv_id", "branch"))
        for rows in batched(
            ((*key, *_compute_digest(group)) for key, group in conversations), 1000
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))

    multipart = formatted.where("parts > 1").repartition("conv_id", "branch")
    sorted_parts = multipart.sortWithinPartitions("conv_id", "branch", "part")
    single_part_digests = map_batches(
        formatted.where("parts = 1"), digest_batches, output_schema
    )
    return single_part_digests.union(
        map_batches(sorted_parts, digest_batches, output_schema)
    )
