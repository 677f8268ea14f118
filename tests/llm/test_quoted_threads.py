"""Conversations rebuilt from small made-up mails."""

from __future__ import annotations

from porchlight.llm.quoted_threads import link_quotes, parse_message, quote_levels

FIRST = "Shall we meet on Monday?\n\nI can bring the maps and the long rope."
SECOND = "Monday is fine.\n\nOn Sunday, Ann <a@example.com> wrote:\n> Shall we meet on Monday?\n>\n> I can bring the maps and the long rope."
THIRD = "Good.\n> Monday is fine.\n>\n> On Sunday, Ann <a@example.com> wrote:\n>> Shall we meet on Monday?\n>>\n> > I can bring the maps and the long rope."


def test_levels_and_own_text():
    assert quote_levels("a\nX wrote:\n> b\n>> c\n> > > d") == [(0, "a"), (1, "b"), (2, "c"), (3, "d")]
    assert parse_message(SECOND)["own"] == "Monday is fine."
    assert parse_message("He wrote: yes\nand I wrote:")["own"] == "He wrote: yes\nand I wrote:"
    assert parse_message(None) == {"own": "", "held": [], "quoted": []}


def test_replies_find_their_parents(spark):
    mails = [
        (1, 1, FIRST),
        (2, 2, SECOND),
        (3, 3, THIRD),
        (4, 4, "> I can bring the maps and the   long rope.\nOnly the maps, please."),  # quotes one passage, with other spacing
        (5, 5, "> Nobody in this list has ever said this.\nReally?"),
        (6, 6, None),
        (7, 7, ""),
        (8, 8, FIRST),  # the same text again, later
        (9, 9, SECOND.replace("fine", "bad")),
        (10, 0, "> " + FIRST.replace("\n", "\n> ") + "\nSent before what it quotes."),
    ]
    got = {r["message_id"]: r for r in link_quotes(spark.createDataFrame(mails, "message_id long, sent long, text string")).collect()}
    assert {i: (r["conversation"], r["turn"], r["parent_id"]) for i, r in got.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 1, 1), 5: (5, 0, None), 6: (6, 0, None), 7: (7, 0, None), 8: (8, 0, None), 9: (1, 1, 1), 10: (10, 0, None)
    }
    assert got[3]["text"] == "Good." and got[4]["text"] == "Only the maps, please."


def test_long_chain_and_hot_parent(spark):
    chain = [(i, i, f"Message number {i} of the chain." + (f"\n> Message number {i - 1} of the chain." if i else "")) for i in range(40)]
    hot = [(100 + i, 100 + i, f"Answer {i}\n> Message number 0 of the chain.") for i in range(500)]
    got = link_quotes(spark.createDataFrame(chain + hot, "message_id long, sent long, text string")).collect()
    assert {r["message_id"]: (r["conversation"], r["turn"]) for r in got} == {i: (0, i if i < 40 else 1) for i, *_ in chain + hot}
    assert link_quotes(spark.createDataFrame([], "message_id long, sent long, text string")).count() == 0
