from __future__ import annotations

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import with_colliding_columns
from tests.support import assert_same_rows, make_df
from zoneload.llm import chatml
from zoneload.llm.chat import format_conversations, render_incrementally
from zoneload.llm.chat_digests import digest_conversations

SCHEMA = "conv_id long, turn long, role string, text string"

# All turns are synthetic, and many deliberately resemble ChatML markup.
TEXT_FRAGMENTS = st.sampled_from(
    [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\\n",
        "\n",
        "x",
        "y",
        "assistant",
        "🙂",
    ]
)
ADVERSARIAL_TEXT = st.lists(TEXT_FRAGMENTS, max_size=6).map("".join)
TURNS = st.lists(
    st.fixed_dictionaries(
        {"role": st.just("assistant") | ADVERSARIAL_TEXT, "content": ADVERSARIAL_TEXT}
    ),
    min_size=1,
)
ROWS = [
    (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nnot a turn \\ 🙂"),
    (1, 0, "user", "hello"),
    (2, None, "assistant", "no number"),
    (2, 0, None, "no role"),
    (2, 1, "assistant", None),
    (2, 2, "user", "tie b"),
    (2, 2, "user", "tie a"),
    (2, 2, "user", "tie a"),
    (None, 0, "assistant", "no conversation"),
    (3, 0, "assistant", "long " * 100_000),
    *(
        (4, 3 * turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(100)
    ),
]


def make_turns(*texts: str) -> list[dict[str, str]]:
    return [
        {"role": ("user", "assistant")[turn % 2], "content": text}
        for turn, text in enumerate(texts)
    ]


def get_loss_texts(example: dict) -> list[str]:
    loss_spans = (span for span in example["spans"] if span["in_loss"])
    return [
        example["text"][span["content_start"] : span["content_end"]]
        for span in loss_spans
    ]


@given(TURNS)
@settings(deadline=None)
def test_turns_round_trip_and_spans_cover_text(turns):
    (example,) = render_incrementally(turns, chatml.render, {"assistant"})
    assert chatml.parse(example["text"]) == turns and not example["rewrites_history"]
    assert example["text"].count("<|") == 2 * len(turns)
    span_texts = [
        example["text"][span["start"] : span["end"]] for span in example["spans"]
    ]
    assert span_texts == [chatml.render([turn]) for turn in turns]
    assistant_texts = [turn["content"] for turn in turns if turn["role"] == "assistant"]
    assert list(map(chatml.unescape, get_loss_texts(example))) == assistant_texts


def test_loss_spans_for_custom_template_with_trimming_and_prefix():
    def template(turns):
        role_formats = {"user": "[INST] {} [/INST]", "assistant": " {}</s>"}
        return "<s>" + "".join(
            role_formats[turn["role"]].format(turn["content"].strip()) for turn in turns
        )

    (example,) = render_incrementally(
        make_turns("s", "  s  ", "again", "", "more", "</s>"), template, {"assistant"}
    )
    assert get_loss_texts(example) == ["s", "", "</s>"]


def test_detects_template_that_drops_earlier_reasoning(spark):
    def template(turns):
        contents = [
            turn["content"].rpartition("</think>")[2] for turn in turns[:-1]
        ] + [turns[-1]["content"]]
        return "".join(
            f"{turn['role']}: {text}\n" for turn, text in zip(turns, contents)
        )

    turns = make_turns("q1", "<think>a</think>one", "q2", "<think>b</think>two")
    rows = [
        (1, turn_no, turn["role"], turn["content"])
        for turn_no, turn in enumerate(turns)
    ] + [(2, 0, "user", "q")]
    examples = (
        format_conversations(make_df(spark, rows, SCHEMA), template)
        .orderBy("conv_id", "example_no")
        .collect()
    )
    assert [
        (example.text, get_loss_texts(example), example.rewrites_history)
        for example in examples
    ] == [
        ("user: q1\nassistant: <think>a</think>one\n", ["<think>a</think>one"], True),
        (
            "user: q1\nassistant: one\nuser: q2\nassistant: <think>b</think>two\n",
            ["<think>b</think>two"],
            True,
        ),
        ("user: q\n", [], False),
    ]


def test_handles_edge_case_rows_and_splits_long_conversations(spark, many_tasks):
    examples_df = format_conversations(
        with_colliding_columns(make_df(spark, ROWS, SCHEMA).repartition(3)), max_turns=8
    )
    parts = examples_df.filter("conv_id = 4").orderBy("part_no").collect()
    assert [len(part.spans) for part in parts] == [8] * 12 + [4]

    expected = []
    for conv_id in {row[0] for row in ROWS}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for row_conv_id, turn, role, text in ROWS
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        rendered_text = chatml.render(
            [{"role": role, "content": text} for *_, role, text in turns]
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(loss_text),
                digests[1],
                len(rendered_text),
            )
        )
    assert_same_rows(digest_conversations(examples_df), expected)


def test_empty_input(spark):
    assert (
        digest_conversations(format_conversations(make_df(spark, [], SCHEMA))).collect()
        == []
    )
