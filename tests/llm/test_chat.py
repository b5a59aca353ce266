"""Tests for chat formatting. All conversations are synthetic."""

import re
from hashlib import sha256
from itertools import product

from pyspark.sql import functions as F

from gridlake.llm import chat
from gridlake.llm.queries import conversation_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import NAN, make_df, collect_sorted_rows

TURNS_SCHEMA = f"conv_id bigint, turn bigint, role string, parts {chat.PARTS_TYPE}"


def text(content: str | None) -> dict:
    return {"type": "text", "text": content}


def parse_formatted_chats(formatted_df):
    parsed_df = formatted_df.select(
        "conv_id",
        "sample",
        chat.parse_turns("text"),
        chat.extract_loss_texts("text", "loss_spans"),
    )
    return collect_sorted_rows(parsed_df)


def test_attachments_become_numbered_placeholders_with_uris_and_token_counts(spark):
    image = {"type": "image", "uri": "a.png", "width": 57, "height": 28}
    user_parts = [text("Sée:"), image, {"type": "audio", "seconds": 1.5}]
    assistant_parts = [{"type": "document", "uri": "c.pdf", "pages": 2}, text("Done")]
    (sample,) = chat.format_chats(
        make_df(
            spark,
            TURNS_SCHEMA,
            [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
        )
    ).collect()
    assert sample.text == (
        "<s><|role|>user<|content|>Sée:\n<|image_1|>\n<|audio_2|></s>"
        "<|role|>assistant<|content|><|document_3|>\nDone</s>"
    )
    text_bytes = sample.text.encode()
    assert sample.attachments == [
        (1, "image", "a.png", 3, text_bytes.index(b"<|image")),
        (2, "audio", None, 38, text_bytes.index(b"<|audio")),
        (3, "document", "c.pdf", 512, text_bytes.index(b"<|document")),
    ]
    assert [text_bytes[start:stop] for start, stop in sample.loss_spans] == [b"Done"]
    assert (sample.n_turns, sample.content_tokens) == (2, 2 + 3 + 38 + 512 + 1)


def test_text_and_roles_round_trip_without_marker_injection(spark):
    fragments = [
        "<",
        "[",
        "\\",
        "|",
        "/s>",
        "s>",
        "INST]",
        "<|role|>",
        "</s>",
        "[/INST]",
        "$1\n",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)] + [
        content or "" for content in EDGE_CASE_TEXTS.values()
    ]
    rows = [
        (n, *turn, [text(content)])
        for n, content in enumerate(texts)
        for turn in enumerate([content, "assistant"])
    ]
    formatted_df = chat.format_chats(
        with_clashing_columns(make_df(spark, TURNS_SCHEMA, rows))
    )
    assert parse_formatted_chats(formatted_df) == [
        (n, 0, [(content, content), ("assistant", content)], [content])
        for n, content in enumerate(texts)
    ]
    markers = {
        tuple(re.findall(r"</?s>|<\||\[/?INST\]", chat_text))
        for (chat_text,) in collect_sorted_rows(formatted_df, "text")
    }
    assert markers == {("<s>", *["<|", "<|", "</s>"] * 2)}


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, 1, "b", [text("y")]),
        (None, 1, "b", [text("x")]),
        (None, 1, "a", None),
        (None, 1, "a", None),
    ]
    rows += [
        (
            None,
            None,
            None,
            [None, {"type": "audio", "seconds": NAN}, {"type": "video", "text": "t"}],
        )
    ]
    expected_turns = [
        ("", "\n<|audio_1|>\nt"),
        ("a", ""),
        ("a", ""),
        ("b", "x"),
        ("b", "y"),
    ]
    assert parse_formatted_chats(
        chat.format_chats(make_df(spark, TURNS_SCHEMA, rows))
    ) == [(None, 0, expected_turns, [])]
    assert chat.format_chats(make_df(spark, TURNS_SCHEMA, [])).isEmpty()


def test_long_conversation_is_split_into_samples(spark):
    turns_df = spark.range(25).selectExpr(
        "1L AS conv_id", "id AS turn", "'assistant' AS role"
    )
    formatted_df = chat.format_chats(
        turns_df.withColumn("parts", chat.to_text_parts("turn")), turns_per_sample=10
    )
    assert [loss_texts for *_, loss_texts in parse_formatted_chats(formatted_df)] == [
        list(map(str, range(25)))[n : n + 10] for n in (0, 10, 20)
    ]


def test_digest_covers_all_turns_of_long_conversation(spark):
    turns = [
        (1, n, "assistant" if n % 2 else "user", f"é</s>{n}") for n in range(30_000)
    ]
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
    loss_text = "".join(row[3] for row in turns[1::2])
    (digest,) = conversation_digests(
        make_df(spark, "conv_id int, turn int, role string, text string", turns)
    ).collect()
    assert digest[1:5] == (
        30_000,
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def test_custom_visitor_overrides_image_token_count(spark):
    class FixedImageTokensVisitor(chat.PartVisitor):
        def visit_image(self, part):
            return chat.build_flat_part("image", F.lit(576), uri=part["uri"])

    formatted_df = chat.format_chats(
        make_df(spark, TURNS_SCHEMA, [(1, 0, "user", [{"type": "image"}] * 2)]),
        FixedImageTokensVisitor(),
    )
    assert collect_sorted_rows(formatted_df, "content_tokens") == [(1152,)]
