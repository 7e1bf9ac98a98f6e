"""Tests for reconstructing conversation threads from quoted text. All messages are synthetic."""

from __future__ import annotations

import random
import re

from rowtide.llm.threads import link_conversations
from rowtide.session import create_local_df
from tests.helpers import row_multiset, get_physical_plan
from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns

QUESTION = "Which glue holds best on wet wood?\nThe boat has to be ready by Sunday."


def link_messages(spark, rows):
    schema = "message_id long, forum string, sent_at long, role string, text string"
    messages = create_local_df(spark, rows, schema).repartition(3)
    return link_conversations(
        with_conflicting_columns(messages, "node", "lines", "depth")
    )


def quote(text: str) -> str:
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_nested_partial_and_rewrapped_quotes(spark):
    answer = f"On Monday, Sam wrote:\n{quote(QUESTION)}\n\nEpoxy, but let the wood dry first."
    texts = [
        QUESTION,
        answer,
        f"Thanks!\r\n\r\n{quote(answer)}",
        ">  the boat has to be ready by SUNDAY.\nGood luck with that, 2 > 1.",
        "> Which glue holds best\n> on wet wood? The boat has\n> to be ready by Sunday.\nNails.",
        "> A reply that was never archived.\n>> Epoxy, but let the wood dry first.\nAgreed.",
        "> Thanks!\nToo short a quote to tell.",
    ]
    rows = [
        (i, "boats", 10 * i, "assistant" if i == 1 else None, t)
        for i, t in enumerate(texts)
    ]
    rows += [
        (7, "cars", 99, None, quote(QUESTION)),
        (8, "boats", -5, None, quote(QUESTION)),
    ]
    linked_df = link_messages(spark, rows)
    actual = collect_by_id(linked_df, "message_id")
    assert [(*actual[i][1:5], actual[i].text) for i in range(9)] == [
        (0, None, 0, 0, QUESTION),
        (0, 0, 1, 1, "Epoxy, but let the wood dry first."),
        (0, 1, 2, 4, "Thanks!"),
        (0, 0, 1, 2, "Good luck with that, 2 > 1."),
        (0, 0, 1, 3, "Nails."),
        (0, 1, 2, 5, "Agreed."),
        (6, None, 0, 0, "Too short a quote to tell."),
        (7, None, 0, 0, ""),
        (8, None, 0, 0, ""),
    ]
    assert actual[2].turn == "<|im_start|>user\nThanks!<|im_end|>\n"
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(linked_df)
    )


def test_reconstructs_random_threads_with_skew_and_shared_footer(spark):
    session = spark.newSession()
    rng = random.Random(5)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    footer = (
        "\n\n"
        + "This footer is longer than any of the messages that it stands under. " * 3
    )
    bodies = [
        generate_text(n, 20_000 if n == 7 else 8).replace("\n", " ") + footer
        for n in range(200)
    ]
    parents = [
        None,
        *range(20),
        *(rng.choice([None, 0, rng.randrange(n)]) for n in range(21, 200)),
    ]
    nodes = []
    for n, parent in enumerate(parents):
        root, depth, _ = (n, -1, None) if parent is None else nodes[parent]
        nodes.append((root, depth + 1, n))
    expected = {
        (
            n,
            root,
            parents[n],
            depth,
            sum((root,) < other < (root, depth, n) for other in nodes),
        )
        for root, depth, n in nodes
    }
    texts = [
        bodies[n] if p is None else f"{quote(bodies[p])}\n{bodies[n]}"
        for n, p in enumerate(parents)
    ]
    linked_df = link_messages(
        session, [(n, None, n // 3, "user", text) for n, text in enumerate(texts)]
    )
    assert row_multiset(linked_df.select(linked_df.columns[:5])) == dict.fromkeys(
        expected, 1
    )


def test_nulls_duplicate_rows_and_empty_table(spark):
    reply = (2, None, 1, None, quote(QUESTION))
    rows = [(None, None, None, None, QUESTION), reply, reply, (2, None, 1, None, None)]
    linked_df = link_messages(spark, rows).select(
        "message_id", "conversation_id", "depth", "position"
    )
    assert row_multiset(linked_df) == {
        (None, None, 0, 0): 1,
        (2, None, 1, 1): 2,
        (2, 2, 0, 0): 1,
    }
    assert link_messages(spark, []).collect() == []
