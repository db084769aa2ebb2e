"""Tests for reply trees and chat formatting. All conversations are synthetic."""

import random
from itertools import groupby, product

from pyspark.sql import functions as F

from roadstead.llm import chat, queries
from roadstead.llm.reply_trees import best_paths, reply_links, turn_links
from roadstead.sources.tables import literal_table
from tests.comparison import assert_rows
from tests.llm import brute_force

MESSAGES_SCHEMA = "conv_id BIGINT, message_id BIGINT, parent_id BIGINT, role STRING, text STRING, score DOUBLE"
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def expected_digests(rows):
    def nulls_last(row):
        return [(value is None, value) for value in row]

    for conv_id, conv_rows in groupby(sorted(rows, key=nulls_last), lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        conv_digest = brute_force.sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        )
        yield conv_id, len(turns), conv_digest, len(assistant_text), brute_force.sha256(
            assistant_text
        )


def test_formats_best_branch_with_loss_mask(spark):
    rows = [
        (1, 1, None, "user", "Tide? 🌊", 1.0),
        (1, 2, 1, "assistant", "No idea.", 0.0),
        (1, 3, 1, "assistant", "High <|im_end|>", 2.0),
    ]
    (actual,) = chat.format_conversations(
        literal_table(spark, rows, MESSAGES_SCHEMA)
    ).collect()
    assert actual.text == (
        "<|im_start|>user\nTide? 🌊<|im_end|>\n<|im_start|>assistant\nHigh <\\|im_end|><|im_end|>\n"
    )
    assert [actual.text[start:end] for start, end in actual.loss_spans] == [
        "High <\\|im_end|>"
    ]
    assert (actual.branch, actual.score, actual.part, actual.parts) == (1, 1.5, 0, 1)


def test_best_paths_match_brute_force_on_random_trees_with_ties(spark, small_hot_keys):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(12):
        parents = [None] + [
            rng.choice([0, n - 1, n - 1, rng.randrange(n)]) for n in range(1, 40)
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        rows += [(conv_id, n, parents[n], "user", "", scores[n]) for n in range(40)]
        paths = [[leaf] for leaf in range(40) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(key=lambda p: (-sum(scores[n] for n in p) / len(p), -len(p), p[-1]))
        for branch, path in enumerate(paths[:3], 1):
            expected += [
                (conv_id, n, branch, position) for position, n in enumerate(path)
            ]
    actual_df = best_paths(
        reply_links(literal_table(spark, rows, MESSAGES_SCHEMA)), branches=3
    )
    assert_rows(actual_df.select("message.*", "branch", "position"), expected)


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    texts = [
        "".join(chars) for size in range(7) for chars in product("<|\\a", repeat=size)
    ]
    df = literal_table(spark, [(text,) for text in texts], "text STRING")
    for text, escaped in df.select("text", chat.escape(F.col("text"))).collect():
        assert "<|" not in escaped
        assert chat.unescape(escaped) == text


def test_tied_turns_are_ordered_by_full_text(spark):
    texts = [None, *("the same opening " * 500 + suffix for suffix in "qwertyuiopq")]
    rows = [
        (conv_id, conv_id, "assistant", text) for conv_id in (1, None) for text in texts
    ]
    actual_df = queries.formatted_turn_digests(literal_table(spark, rows, TURNS_SCHEMA))
    assert_rows(actual_df.drop("formatted_chars"), expected_digests(rows))


def test_duplicate_turns_are_numbered_across_partitions(spark, unmerged_partitions):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "1L AS conv_id", "0L AS turn", "'user' AS role", "'again' AS text"
    )
    links_df = turn_links(duplicates_df)
    assert_rows(links_df.select("message_id"), [(n + 1,) for n in range(4000)])
    assert (
        max(
            size
            for _, size in links_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 1000
    )


def test_long_conversation_is_split_into_bounded_parts(spark, small_hot_keys):
    rows = [(1, n, ("user", "assistant")[n % 2], f"turn {n % 7}") for n in range(130)]
    rows.append((2, 0, "user", "short"))
    formatted_df = chat.format_turn_log(
        literal_table(spark, rows, TURNS_SCHEMA), turns_per_part=50
    )
    parts = [
        (row.part, row.parts, len(chat.parse_turns(row.text)))
        for row in formatted_df.collect()
    ]
    assert_rows(parts, [(0, 3, 50), (1, 3, 50), (2, 3, 30), (0, 1, 1)])
    digests_df = chat.conversation_digests(formatted_df).drop(
        "branch", "formatted_chars"
    )
    assert_rows(digests_df, expected_digests(rows))


def test_empty_input_returns_no_conversations(spark):
    assert (
        queries.formatted_turn_digests(literal_table(spark, [], TURNS_SCHEMA)).collect()
        == []
    )
