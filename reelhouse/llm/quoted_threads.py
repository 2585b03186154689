"""Conversations rebuilt from messages that quote each other.

A reply often carries what it answers as quoted lines: one ``>`` per level.
Quoted lines are parsed into one passage per level.  Its pieces (lines, pairs
of successive lines and the whole) are normalised and hashed, and the hashes
are joined to those of the messages' own words, so a quoted part is found too.
The nearest level that repeats a message gives the one replied to; of several,
it is the one that shares most pieces.  Following the replies back gives each
message's conversation, and the quotes are dropped.

Everything is DataFrame expressions and joins.  Messages are reduced to one
per hash before the join, so a greeting that thousands have sent joins once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.workspace import materialize

# Deeper quotes than this are read as this level.
MAX_LEVEL = 20
_MARKS = r"^[ \t]*((?:>[ \t]?){1,20})"


def _lines(text: Column) -> Column:
    """Lines as (level, words): how often a line is quoted, and what it says."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"[^>]", "")).alias("level"),
        F.regexp_replace(line, _MARKS, "").alias("words")))


def _passage(lines: Column, level) -> Column:
    own = F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["words"])
    return F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n"))


def _pieces(text: Column) -> Column:
    """Hashes of a passage's lines, of each two successive ones and of the whole, without regard to case and white space."""
    plain = F.transform(F.split(F.lower(text), "\n"), lambda line: F.trim(F.regexp_replace(line, r"\s+", " ")))
    # The lines are bound once, as the only element of an array.
    return F.flatten(F.transform(F.array(F.filter(plain, lambda line: line != "")), lambda lines: F.array_distinct(
        F.transform(F.filter(F.concat(
            lines, F.zip_with(lines, F.slice(lines, 2, F.size(lines)), lambda a, b: F.concat_ws(" ", a, b)),
            F.array(F.array_join(lines, " "))), lambda piece: piece != ""), lambda piece: F.xxhash64(piece)))))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Reply links and conversations of a table of messages.

    ``messages`` holds ``thread_id``, ``message_id`` (unique), ``sent`` (orders a
    thread), ``author`` and ``text``.  Returns one row per message that has an
    id: ``thread_id, conversation_id, depth, sent, message_id, reply_to, author,
    text``, where ``conversation_id`` is the conversation's first message,
    ``depth`` the number of replies before it and ``text`` the message's own
    words.  Sorting a conversation by ``sent`` puts every message after the one
    it replies to.  A message that quotes nothing known begins a conversation.
    A quote of words sent more than once in a thread refers to the first;
    messages with a null ``sent`` come last.
    Null texts count as empty; repeated rows count once.
    """
    parsed = materialize(messages.where("message_id is not null").select(
        "thread_id", "message_id", "sent", "author", _lines(F.col("text")).alias("lines")).dropDuplicates(
        ["message_id"]).withColumn("own", _passage(F.col("lines"), 0)).withColumn(
        "pieces", _pieces(F.col("own"))).withColumn(
        "place", F.struct(F.col("sent").isNull().alias("undated"), "sent", "message_id")), "quoted_messages")
    originals = parsed.select("thread_id", "place", F.explode("pieces").alias("key")).groupBy("thread_id", "key").agg(
        F.min("place").alias("source"))

    levels = F.array_distinct(F.filter(F.transform("lines", lambda x: x["level"]), lambda level: level > 0))
    quoted = materialize(parsed.select("thread_id", "message_id", "place", "lines", F.explode(levels).alias("level")).select(
        "thread_id", "message_id", "place", "level", _pieces(_passage(F.col("lines"), F.col("level"))).alias("quote")),
        "quotes")
    sources = materialize(
        quoted.select("thread_id", "message_id", "place", "level", F.explode("quote").alias("key"))
        .join(originals, ["thread_id", "key"]).where("source < place").groupBy("message_id", "level").agg(
            F.collect_set("source").alias("sources")).groupBy("message_id").agg(
            F.min(F.struct("level", "sources")).alias("nearest")).select("message_id", "nearest.*"), "quote_sources")
    several = sources.where(F.size("sources") > 1).join(quoted.select("message_id", "level", "quote"), [
        "message_id", "level"]).select("message_id", "quote", F.explode("sources").alias("source"))
    best = several.join(parsed.select(F.col("message_id").alias("other"), "pieces"), F.expr("source.message_id = other")).groupBy(
        "message_id").agg(F.min(F.struct(-F.size(F.array_intersect("quote", "pieces")), "source")).alias("best"))
    replies = sources.where(F.size("sources") == 1).select(
        "message_id", F.col("sources")[0]["message_id"].alias("reply_to")).unionByName(
        best.select("message_id", F.col("best.source.message_id").alias("reply_to")))

    linked = parsed.join(replies, "message_id", "left")
    # Each step doubles how far back a message has been followed.
    followed = materialize(linked.select(
        "message_id", F.coalesce("reply_to", "message_id").alias("first"),
        F.when(F.col("reply_to").isNull(), 0).otherwise(1).alias("depth")), "reply_chains")
    while True:
        further = followed.select(F.col("message_id").alias("first"), F.col("first").alias("next"),
                                  F.col("depth").alias("more"))
        followed = materialize(followed.join(further, "first").select(
            "message_id", F.col("next").alias("first"), (F.col("depth") + F.col("more")).alias("depth"), "more"),
            "reply_chains")
        if not followed.where("more > 0").limit(1).count():
            break
        followed = followed.drop("more")
    return linked.join(followed, "message_id").select(
        "thread_id", F.col("first").alias("conversation_id"), "depth", "sent", "message_id", "reply_to", "author",
        F.col("own").alias("text"))
