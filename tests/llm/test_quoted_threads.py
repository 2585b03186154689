from reelhouse.llm.quoted_threads import link_quotes

SCHEMA = "thread_id long, message_id string, sent long, author string, text string"


def test_links_replies_and_drops_quotes(spark):
    # Messages made up for the test.
    rows = [
        (1, "a", 1, "ann", "Shall we meet on Monday?"), (1, "b", 2, "ben", "> shall we  meet on monday?\nMonday is fine."),
        (1, "c", 3, "cat", ">> Shall we meet on Monday?\n> Monday is fine.\n\nI can't come."),
        (1, "d", 4, "dan", "New topic"), (1, "e", 5, "eve", "> never sent\nWhat?"), (1, "f", 6, None, None),
        (2, "g", 1, "ann", "> Shall we meet on Monday?\nOther thread"), (1, "d", 4, "dan", "New topic"),
        (None, None, None, None, None)]
    out = {r.message_id: r for r in link_quotes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: (r.reply_to, r.conversation_id, r.depth) for i, r in out.items()} == {
        "a": (None, "a", 0), "b": ("a", "a", 1), "c": ("b", "a", 2), "d": (None, "d", 0), "e": (None, "e", 0),
        "f": (None, "f", 0), "g": (None, "g", 0)}
    assert out["c"].text == "I can't come." and out["f"].text == ""
    assert link_quotes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_quoted_parts_to_the_best_match(spark):
    # Messages made up for the test.
    rows = [
        (1, "a", 1, "ann", "Hello all,\nthe hall is booked.\nWho brings chairs?"),
        (1, "b", 2, "ben", "Hello all,\nthe hall is cold.\nWho brings a heater?"),
        (1, "c", 3, "cat", "> Who brings chairs?\nI do."),
        (1, "d", 4, "dan", "> Hello all,\n> the hall is cold.\n> Who brings a heater?\nNot me."),
        (1, "e", 5, "eve", "> I do.\nThanks!\n> Who brings a heater?\n> the hall is cold.\nI have one."),
        (1, "f", None, "fay", "> I have one.\nGood.")]
    out = {r.message_id: r.reply_to for r in link_quotes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {"a": None, "b": None, "c": "a", "d": "b", "e": "b", "f": "e"}
