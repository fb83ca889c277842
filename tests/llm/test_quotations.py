"""Conversations rebuilt from quotes; the messages are made up for the test."""

from __future__ import annotations

from lakeloom.llm.quotations import conversations


def test_replies_follow_quotes(spark):
    rows = [
        (1, "Where shall we meet for the review tomorrow?"),
        (2, "In the large room.\n\nSomebody wrote:\n> Where shall we  MEET for the\n> review tomorrow?"),
        (3, "In the small room on the second floor.\n> Where shall we meet for the review tomorrow?"),
        (4, "Fine.\n\n> In the large room.\n>> Where shall we meet for the review tomorrow?"),
        (5, "Fine."),
        (6, "Only this part matters to me here.\nSecond line.\nThird line of the same message."),
        (7, "Agreed.\n> Third line of the same message."),
        (8, "> nobody ever said this sentence before"),
        (9, None), (10, ""),
    ]
    table = spark.createDataFrame([(*r, 0) for r in rows], "message_id long, text string, turn int")
    got = {r.message_id: r for r in conversations(table).collect()}
    assert {i: (r.reply_to, r.conversation_id, r.turn) for i, r in got.items()} == {
        1: (None, 1, 0), 2: (1, 1, 1), 3: (1, 1, 1), 4: (2, 1, 2), 5: (None, 5, 0), 6: (None, 6, 0), 7: (6, 6, 1),
        8: (None, 8, 0), 9: (None, 9, 0), 10: (None, 10, 0)}
    assert got[4].text == "Fine." and got[8].text == "" and got[9].text is None
    assert conversations(table.where("false")).collect() == []


def test_long_chain(spark):
    said = [f"message number {i} of a long exchange" for i in range(40)]
    rows = [(i, said[i] + (f"\n> {said[i - 1]}" if i else "")) for i in range(40)]
    got = conversations(spark.createDataFrame(rows, "message_id long, text string")).orderBy("turn").collect()
    assert [(r.conversation_id, r.turn, r.text) for r in got] == [(0, i, said[i]) for i in range(40)]


def test_same_opening_in_many_conversations(spark):
    opening = "Hello, I have a question about my order."
    rows = [(2 * i + k, (opening, f"Answer {i}\n> {opening}")[k]) for i in range(300) for k in (0, 1)]
    table = spark.createDataFrame(rows, "message_id long, text string").repartition(7)
    got = {r.message_id: r.reply_to for r in conversations(table).collect()}
    assert got == {i: i - 1 if i % 2 else None for i in range(600)}


def test_any_quoted_line_finds_its_message(spark):
    rows = [
        (1, "The longest line of this message was edited by whoever quoted it.\nThe second line stayed as it was.\n"
            "So did the third line here."),
        (2, "Something else entirely.\nThe second line stayed as it was."),
        (3, "Yes.\n> The longest line of this message was changed by whoever quoted it.\n"
            "> The second line stayed as it was.\n> So did the third line here."),
        (4, "The third line here comes later.\nSo did the third line here, too."),
        (5, "No.\n> The longest line of this message was edited by whoever quoted it.\n> So did the third line here.\n"
            "> The second line stayed as it was."),
    ]
    got = {r.message_id: r.reply_to for r in conversations(
        spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: None, 2: None, 3: 1, 4: None, 5: 1}


def test_other_columns_keep_their_values(spark):
    # Made-up messages.
    opening = "Shall we meet at the old harbour on Sunday?"
    rows = [(1, opening, "r1", "i1"), (2, f"> {opening}\nYes, gladly.", "r2", "i2")]
    got = conversations(spark.createDataFrame(rows, "message_id long, text string, root string, id string")).collect()
    assert sorted((r.message_id, r.root, r.id, r.conversation_id) for r in got) == [(1, "r1", "i1", 1), (2, "r2", "i2", 1)]
