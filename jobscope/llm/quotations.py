"""Conversations from messages that quote each other.

Mail and forum replies repeat what they answer in lines marked with ``>``, one
mark per level. Quoted passages are linked with the message that said them
first, and messages with the one they answer. What remains is each message's own
text, in threads in which every reply follows what it answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = r"(?:[ \t]*>)"
QUOTED_LINE = rf"(?m)^{MARKS}[^\n]*(?:\n|\z)"
#: The line that names the author of the quotation below it.
ATTRIBUTION = rf"(?m)^[^\n>]*\b(?:wrote|writes|said|schrieb|a écrit|escribió)[ \t]*:[ \t]*\n(?:[ \t]*\n)*(?={MARKS})"


def own_text(text: Column) -> Column:
    """The text without quoted lines and the lines that introduce them, trimmed."""
    bare = F.regexp_replace(F.regexp_replace(text, ATTRIBUTION, ""), QUOTED_LINE, "")
    return F.regexp_replace(bare, r"\A\s+|\s+\z", "")


def passages(text: Column) -> Column:
    """Normalised passages of an unmarked text: every paragraph, and every line of it."""
    paragraphs, lines = F.split(text, r"\n[ \t]*\n"), F.split(text, r"\n")
    tidy = lambda p: F.lower(F.trim(F.regexp_replace(p, r"\s+", " ")))
    return F.array_distinct(F.filter(F.transform(F.concat(paragraphs, lines), tidy), lambda p: p != ""))


def passage_hashes(text: Column) -> Column:
    return F.transform(passages(text), lambda p: F.xxhash64(p))


def quoted_passages(text: Column) -> Column:
    """Array of (level, hashes): the passages that a text quotes at each nesting level, from 1."""
    marks = F.transform(F.regexp_extract_all(text, F.lit(rf"(?m)^{MARKS}+"), F.lit(0)),
                        lambda m: F.length(F.regexp_replace(m, r"[^>]", "")))
    at_level = lambda level: F.array_join(F.regexp_extract_all(
        text, F.concat(F.lit(rf"(?m)(?:^{MARKS}{{"), level.cast("string"), F.lit(r"}(?![ \t]*>)[^\n]*(?:\n|\z))+")), F.lit(0)), "\n\n")
    return F.transform(F.array_distinct(marks), lambda level: F.struct(
        level.alias("level"), passage_hashes(F.regexp_replace(at_level(level), rf"(?m)^{MARKS}+", "")).alias("hashes")))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages with their own text, the hashes of its passages in said and of those they quote in quoted.

    ``at`` tells messages of a conversation apart and puts them in order: the turn and a hash of the message.
    """
    whole = F.coalesce("text", F.lit(""))
    # Under the name text, the first result would stand for the column in the second expression.
    own = messages.select("conv_id", "turn", "role", own_text(whole).alias("own"), quoted_passages(whole).alias("quoted"))
    at = F.struct("turn", F.xxhash64("role", "own", "quoted").alias("message"))
    return own.distinct().withColumn("at", at).withColumnRenamed("own", "text").withColumn("said", passage_hashes(F.col("text")))


def link_replies(parsed: DataFrame) -> DataFrame:
    """(conv_id, at, up) of the messages that answer another one of their conversation, ``up``.

    A passage belongs to the first message that says it itself. A message
    answers the latest earlier message that it quotes at the lowest level at
    which any quoted passage is known.
    """
    said = (parsed.filter(F.col("turn").isNotNull()).select("conv_id", "at", F.explode("said").alias("hash"))
            .groupBy("conv_id", "hash").agg(F.min("at").alias("said")))
    quotes = (parsed.select("conv_id", "at", F.explode("quoted").alias("quote"))
              .select("conv_id", "at", "quote.level", F.explode("quote.hashes").alias("hash")))
    return (quotes.join(said, ["conv_id", "hash"]).filter(F.col("said.turn") < F.col("at.turn"))
            .groupBy("conv_id", "at").agg(F.max(F.struct(-F.col("level"), "said"))["said"].alias("up")))


def build_conversations(messages: DataFrame) -> DataFrame:
    """Threads of messages in reply order: conv_id, thread, depth, turn, reply_to, role and text without quotes.

    ``thread`` is the turn that opened the thread, ``depth`` the number of
    messages that lead from there to this one. The result is sorted by
    conversation, thread and turn, so that a reply follows what it answers. Of several messages
    in a turn each has its own answers and depth.
    Messages without conv_id or turn can't be linked: each is a thread of its
    own. NULL text is empty; repeated rows count once; other columns play no part.
    Replies are followed to their openings in steps of doubling length.
    """
    parsed = parse_messages(messages).checkpoint()
    replies = link_replies(parsed).checkpoint()
    steps = replies.select("conv_id", "at", "up", F.lit(1).cast("long").alias("depth"))
    while True:
        onward = steps.select("conv_id", F.col("at").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"))
        joined = (steps.join(onward, ["conv_id", "up"], "left")
                  .select("conv_id", "at", F.coalesce("_up", "up").alias("up"),
                          (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"), F.col("_up").isNotNull().alias("moved"))
                  .checkpoint())
        steps = joined.drop("moved")
        if joined.filter("moved").isEmpty():
            break
    answered = steps.join(replies.select("conv_id", "at", F.col("up.turn").alias("reply_to")), ["conv_id", "at"])
    return (parsed.join(answered, ["conv_id", "at"], "left")
            .select("conv_id", F.coalesce("up.turn", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    "turn", "reply_to", "role", "text")
            .orderBy("conv_id", "thread", "turn"))
