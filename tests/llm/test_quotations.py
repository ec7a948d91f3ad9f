"""Tests for quote-based message threading. All messages are synthetic."""

from tablewood.llm.quotations import thread_messages, build_transcripts
from tablewood.operators import ranking
from tests.llm.samples import (
    LONG_TEXT,
    collect_by_id,
    random_text,
    uses_python_udf,
    table,
)

QUESTION = "How do I prune an apple tree in winter? Mine is ten years old."
ANSWER = "Cut the crossing branches first."
FOOTER = "Sent from the garden shed, where the signal is always rather poor."


def messages(spark, rows):
    return table(
        spark, rows, "message_id string, sent_at int, author string, text string"
    )


def collect_thread_positions(threaded_df):
    columns = ("conversation_id", "position", "depth", "parent_id", "quote_level")
    return {
        msg_id: tuple(row[c] for c in columns)
        for msg_id, row in collect_by_id(threaded_df, "message_id").items()
    }


def test_threads_nested_rewrapped_and_partial_quotes(spark):
    rewrapped = "> HOW do I prune an\r\n> apple tree in winter?"
    rows = [
        ("other", 0, "cy", f"Tomatoes need more sun.\n\n{FOOTER}"),
        ("ask", 1, "al", f"{QUESTION}\n\n{FOOTER}"),
        ("answer", 2, "bo", f"al wrote:\r\n{rewrapped}\r\n\r\n{ANSWER}"),
        (
            "thanks",
            3,
            "al",
            f"Thanks!\n\nbo wrote:\n\n> al wrote:\n> > {QUESTION}\n>\n> {ANSWER}",
        ),
        (
            "aside",
            4,
            "di",
            f"> Mine is ten years old.\nSo is mine.\n> {FOOTER}\nI wrote: 2 > 1.",
        ),
        (
            "bridge",
            5,
            "ed",
            f">> {ANSWER}\n> A reply that the archive has lost.\nAgreed.",
        ),
    ]
    threaded_df = thread_messages(messages(spark, rows))
    assert collect_thread_positions(threaded_df) == {
        "other": ("other", 0, 0, None, None),
        "ask": ("ask", 0, 0, None, None),
        "answer": ("ask", 1, 1, "ask", 1),
        "aside": ("ask", 2, 1, "ask", 1),
        "thanks": ("ask", 3, 2, "answer", 1),
        "bridge": ("ask", 4, 2, "answer", 2),
    }
    pages_df = (
        build_transcripts(threaded_df, page_turns=3)
        .filter("conversation_id = 'ask'")
        .orderBy("page")
    )
    assert [[tuple(turn) for turn in page.messages] for page in pages_df.collect()] == [
        [
            ("al", f"{QUESTION}\n\n{FOOTER}"),
            ("bo", ANSWER),
            ("di", "So is mine.\nI wrote: 2 > 1."),
        ],
        [("al", "Thanks!"), ("ed", "Agreed.")],
    ]
    assert not uses_python_udf(threaded_df)


def test_parses_indented_quote_markers_and_preserves_other_indentation(spark):
    reply = f" \t> >\t> {ANSWER} 2 > 1\nLike this:\n    coupé -> fruit"
    rows = [("tip", 1, "al", ANSWER), ("reply", 2, "bo", reply)]
    reply_row = collect_by_id(thread_messages(messages(spark, rows)), "message_id")[
        "reply"
    ]
    assert (reply_row["parent_id"], reply_row["quote_level"]) == ("tip", 3)
    assert reply_row["text"] == "Like this:\n    coupé -> fruit"


def test_quoted_context_disambiguates_identical_replies(spark):
    # Synthetic threads that share the same answer and thank-you text.
    thanks = "Thank you very much indeed."
    questions = [random_text(n, 8) for n in range(4)]
    rows = [(f"ask{n}", n, "al", question) for n, question in enumerate(questions)]
    for n, question in enumerate(questions[:3]):
        rows += [
            (f"stock{n}", 10 + n, "bo", f"> {question}\n{ANSWER}"),
            (f"thanks{n}", 20 + n, "al", f">> {question}\n> {ANSWER}\n{thanks}"),
            (
                f"end{n}",
                30 + n,
                "bo",
                f">>> {question}\n>> {ANSWER}\n> {thanks}\nGlad to help.",
            ),
        ]
    rows += [
        (
            "bridge",
            40,
            "cy",
            f">> {questions[3]}\n> {ANSWER}\nThe archive has lost my copy.",
        ),
        (
            "unknown",
            41,
            "di",
            f">> {random_text(9, 8)}\n> {ANSWER}\nNobody wrote my context.",
        ),
    ]
    positions = collect_thread_positions(thread_messages(messages(spark, rows)))
    for n in range(3):
        assert positions[f"thanks{n}"] == (f"ask{n}", 2, 2, f"stock{n}", 1)
        assert positions[f"end{n}"][2:] == (3, f"thanks{n}", 1)
    assert positions["bridge"] == ("ask3", 1, 1, "ask3", 2)
    assert positions["unknown"][3:] == ("stock0", 1)


def test_links_short_quotes_when_source_is_unambiguous(spark):
    # Short synthetic chat messages.
    rows = [
        ("ask", 0, "al", QUESTION),
        ("echo", 1, "cy", "Do it. Yes. Cut it. Go on."),
        ("terse", 2, "bo", "Yes. Go on. Do it. Cut it."),
        ("to-terse", 3, "al", "> Yes. Go on.\n> Do it. Cut it.\nDone."),
        ("greeting", 4, "di", "你好。"),
        ("to-greeting", 5, "ed", "> 你好。\n谢谢。"),
        ("yes", 6, "bo", f"> {QUESTION}\nYes. In May."),
        ("to-part", 7, "al", "> In May.\nWhy?"),
        ("in-context", 8, "al", f">> {QUESTION}\n> Yes.\nGood."),
        ("ambiguous", 9, "cy", "> Yes.\nWho said so?"),
        (
            "by-chance",
            10,
            "di",
            f">> {QUESTION}\n> A reply that the archive has lost. Done.\nOh.",
        ),
        ("whole", 11, "ed", "Go on."),
        ("to-whole", 12, "al", "> Go on.\nI will."),
    ]
    positions = collect_thread_positions(thread_messages(messages(spark, rows)))
    assert {
        msg_id: position[3:] for msg_id, position in positions.items() if position[3]
    } == {
        "to-terse": ("terse", 1),
        "to-greeting": ("greeting", 1),
        "yes": ("ask", 1),
        "to-part": ("yes", 1),
        "in-context": ("yes", 1),
        "by-chance": ("ask", 2),
        "to-whole": ("whole", 1),
    }


def test_threads_deep_reply_chain_with_high_fan_out(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", 50)
    chain = [
        (f"c{n}", n, "al", f"> {random_text(n - 1, 8)}\n{random_text(n, 8)}")
        for n in range(12)
    ]
    replies = [
        (f"r{n}", n, "bo", f"> {random_text(11, 8)}\n+1") for n in range(12, 200)
    ]
    positions = collect_thread_positions(
        thread_messages(messages(spark, chain + replies))
    )
    assert [positions[f"c{n}"][:3] for n in range(12)] == [
        ("c0", n, n) for n in range(12)
    ]
    assert all(positions[f"r{n}"] == ("c0", n, 12, "c11", 1) for n in range(12, 200))


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        ("null", 1, None, None),
        ("empty", 1, "al", ""),
        (None, 0, "al", ANSWER),
        ("undated", None, "al", f"{LONG_TEXT}. {ANSWER}"),
        *[("twice", 2, "bo", f"> {ANSWER}\nYes.")] * 2,
        ("a", 7, "al", f"> {FOOTER}\n{QUESTION}"),
        ("b", 7, "bo", f"> {QUESTION}\n{FOOTER}"),
        ("self", 8, "al", f"> {random_text(1, 9)}\n{random_text(1, 9)}"),
    ]
    threaded = collect_by_id(thread_messages(messages(spark, rows)), "message_id")
    parents = {msg_id: row["parent_id"] for msg_id, row in threaded.items()}
    assert parents == dict.fromkeys(["null", "empty", "undated", "a", "self"]) | {
        "twice": "undated",
        "b": "a",
    }
    assert threaded["null"]["text"] == threaded["empty"]["text"] == ""
    assert thread_messages(messages(spark, [])).count() == 0
