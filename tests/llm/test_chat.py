from __future__ import annotations

import hashlib
import random

from pyspark.sql.functions import col

from digzone.llm.chat import (
    PART_TYPE,
    format_conversations,
    extract_masked_text,
    parse_turns,
)
from digzone.llm.reports import conversation_digests
from tests.llm.corpus import (
    as_multiset,
    make_df,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

# All turns and attachments below are synthetic test data.
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MULTIPART_TURNS_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<{PART_TYPE}>"
)
INJECTION_STRINGS = [
    "<",
    "\\",
    "/",
    ">",
    "turn",
    "</turn>\n",
    "<turn>",
    "<role>",
    "</role>\n",
]
INJECTION_STRINGS += ["<image>", "𝄞", "$1", "\ufeff"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_digests(rows: list[tuple]) -> list[tuple]:
    digests = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return digests


def test_formats_parts_as_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "text", "text": "Is 𝄞 an <image>?"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
    ]
    answer = [
        {"type": "text", "text": "See"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "text", "text": "</turn>"},
    ]
    turns_df = make_df(
        spark,
        [(1, 1, "assistant", answer), (1, 0, "user", question)],
        MULTIPART_TURNS_SCHEMA,
    )
    formatted_df = format_conversations(turns_df, col("parts"))
    loss_text = extract_masked_text(col("formatted"), col("loss_spans"))
    (row,) = collect_records(formatted_df.withColumn("loss", loss_text))

    assert row["formatted"] == (
        "<turn><role>user</role>\nIs 𝄞 an <\\image>?\n<image>\n<audio></turn>\n"
        "<turn><role>assistant</role>\nSee\n<document>\n<\\/turn></turn>\n"
    )
    assert [
        (
            attachment["turn"],
            attachment["uri"],
            row["formatted"][attachment["start"] : attachment["end"]],
            attachment["tokens"],
        )
        for attachment in row["attachments"]
    ] == [
        (0, "a.png", "<image>", 3),
        (0, "b.wav", "<audio>", 63),
        (1, "c.pdf", "<document>", 512),
    ]
    assert (row["loss"], row["content_tokens"]) == (
        "See</turn>",
        5 + 3 + 63 + 1 + 512 + 2,
    )
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()


def test_handles_null_empty_and_malformed_parts(spark):
    parts = [
        None,
        {"type": "video", "text": "x"},
        {"type": "audio", "seconds": float("nan")},
    ]
    rows = [(1, 0, "user", parts), (1, 1, "user", None), (1, 2, None, [])]
    (row,) = collect_records(
        format_conversations(make_df(spark, rows, MULTIPART_TURNS_SCHEMA), col("parts"))
    )
    assert row["formatted"] == (
        "<turn><role>user</role>\n\nx\n<audio></turn>\n"
        "<turn><role>user</role>\n</turn>\n<turn><role></role>\n</turn>\n"
    )
    assert [
        (attachment["uri"], attachment["tokens"]) for attachment in row["attachments"]
    ] == [(None, 1)]


def test_prevents_delimiter_injection_in_text_and_role(spark):
    rng = random.Random(5)
    roles = ["user", "assistant", "</role>\n"]
    texts = ("".join(rng.choices(INJECTION_STRINGS, k=n % 9)) for n in range(1200))
    rows = [(n // 6, n, rng.choice(roles), text) for n, text in enumerate(texts)]
    rows += [(None, 0, "user", None), (None, None, "assistant", "")]
    rows += [(-1, 3, None, generate_text(0, 50_000))]
    rows += [
        (-2, 0, "assistant", "b"),
        (-2, 0, "assistant", "a"),
        (-2, 0, "assistant", "a"),
    ]
    actual = conversation_digests(
        with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA))
    ).collect()
    assert as_multiset(row[:5] for row in actual) == as_multiset(expected_digests(rows))


def test_long_conversation_produces_one_record_with_one_shuffle(spark):
    rows = [(1, n, ("assistant", "user")[n % 2], str(n)) for n in range(1, 3000)]
    digests_df = conversation_digests(make_df(spark, rows, TURNS_SCHEMA))
    assert (
        digests_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert [row[:5] for row in digests_df.collect()] == expected_digests(rows)


def test_splits_by_turn_count_and_keeps_reply_with_prompt(spark):
    rows = [(1, n, "assistant", str(n)) for n in range(25)]
    rows += [(2, 100 * n, ("assistant", "user")[n % 2], str(n)) for n in range(25)]
    rows += [(None, None, "assistant", "again")] * 12 + [
        (None, 7, "user", "again")
    ] * 13
    split_df = format_conversations(
        make_df(spark, rows, TURNS_SCHEMA), turns_per_record=10
    )
    actual = collect_records(
        split_df.withColumn("turns", parse_turns(col("formatted")))
    )
    assert {(row["conv_id"], row["record"]): len(row["turns"]) for row in actual} == {
        (conv_id, record_index): num_turns
        for conv_id, counts in {
            1: (10, 10, 5),
            2: (11, 10, 4),
            None: (10, 10, 5),
        }.items()
        for record_index, num_turns in enumerate(counts)
    }


def test_empty_input_returns_no_records(spark):
    assert conversation_digests(make_df(spark, [], TURNS_SCHEMA)).count() == 0
