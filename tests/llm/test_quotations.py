import random

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import row_multiset, table
from worthbook.llm.quotations import thread_conversations
from worthbook.llm.reply_order import SHORT_THREAD_THRESHOLD, with_reply_order

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
# Synthetic chat turns.
THREAD = [
    (1, 0, "ann", "Which pan suits\npancakes?\n\nAnd which flour?"),
    (
        1,
        1,
        "bob",
        "Today, ann wrote:\r\n\r\n> which  pan\r\n> suits pancakes?\r\n\r\nCast iron.",
    ),
    (1, 2, "cem", "> And which flour?\nSpelt.\nOr rye."),
    (
        1,
        3,
        "ann",
        "Too heavy.\n\nbob wrote:\n> ann wrote:\n> > And which flour?\n>\n> Cast iron.",
    ),
    (1, 4, "bob", "Then steel."),
    (
        1,
        5,
        "dee",
        ">Or rye.\n\nNot rye.\n\n> Never said.\n\n> Later words.\n\nAs gran wrote:",
    ),
    (1, 6, "cem", ">> Cast iron.\nLater words."),
]
EDGE_CASE_MESSAGES = [
    (2, None, None, None),
    (2, 7, "b", "> Cast iron."),
    (2, 7, "a", "line\n" * 20_000),
    (None, 0, "a", ""),
    (None, 0, "a", ""),
]


def test_replies_are_threaded_under_quoted_messages(spark):
    result = thread_conversations(
        with_conflicting_columns(
            table(spark, MESSAGES_SCHEMA, THREAD + EDGE_CASE_MESSAGES)
        )
    )
    assert row_multiset(result) == row_multiset(
        [
            (1, 0, 0, "ann", THREAD[0][3], 0, None, False, 0, 0),
            (1, 1, 1, "bob", "Cast iron.", 1, 0, True, 2, 1),
            (1, 2, 3, "ann", "Too heavy.", 2, 1, True, 3, 2),
            (1, 3, 4, "bob", "Then steel.", 3, 3, False, 0, 0),
            (1, 4, 6, "cem", "Later words.", 2, 1, True, 1, 2),
            (1, 5, 2, "cem", "Spelt.\nOr rye.", 1, 0, True, 1, 1),
            (1, 6, 5, "dee", "Not rye.\n\nAs gran wrote:", 2, 2, True, 3, 1),
            (2, 0, 7, "a", EDGE_CASE_MESSAGES[2][3].strip(), 0, None, False, 0, 0),
            (2, 1, 7, "b", "", 1, 7, False, 1, 1),
            (2, 2, None, None, "", 2, 7, False, 0, 0),
            (None, 0, 0, "a", "", 0, None, False, 0, 0),
        ]
    )


@pytest.mark.parametrize("short_thread", [0, 5, SHORT_THREAD_THRESHOLD])
def test_reply_order_matches_preorder_traversal(spark, as_if_large, short_thread):
    rng = random.Random(3)
    threads = [
        [None] + [rng.randint(1, n) for n in range(1, size)] for size in range(1, 10)
    ]
    threads += [[None] + [1] * 8, [None, *range(1, 8), 1], [None, *range(1, 30)]]

    def traverse_preorder(parents, node=1, depth=0):
        yield node, depth
        for child, parent in enumerate(parents, start=1):
            if parent == node:
                yield from traverse_preorder(parents, child, depth + 1)

    rows = [
        (t, n, parent)
        for t, parents in enumerate(threads)
        for n, parent in enumerate(parents, 1)
    ]
    replies = table(spark, "thread long, number long, parent long", rows)
    ordered = with_reply_order(replies, short_thread)
    assert row_multiset(
        ordered.select("thread", "position", "number", "depth")
    ) == row_multiset(
        (thread, position, *node_and_depth)
        for thread, parents in enumerate(threads)
        for position, node_and_depth in enumerate(traverse_preorder(parents))
    )
