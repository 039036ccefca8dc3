"""Rebuild conversations from messages that quote each other.

Mail and forum replies carry the text that they answer behind ``>`` marks, one
more mark for each level, and often only parts of it. The quoted passages identify
the messages they come from, which gives each message its parent and each
conversation its order; the quotes that were found are then redundant and go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_kit.llm.storage import stored
from warehouse_kit.operators.numbering import running_before

MARKS = "^(?:> ?)+"


def parse_levels(text: Column) -> Column:
    """The text's lines as (level, body, raw): how many quote marks lead a line, what follows, and both."""
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\\r?\\n"),
        lambda line: F.struct(
            F.length(F.replace(F.regexp_extract(line, MARKS, 0), F.lit(" "), F.lit(""))).alias("level"),
            F.regexp_replace(line, MARKS, "").alias("body"),
            line.alias("raw"),
        ),
    )


def joined(lines: Column) -> Column:
    """The bodies of some lines as one text."""
    return F.array_join(F.transform(lines, lambda x: x["body"]), "\n")


def fingerprint(text: Column, kind: str = "") -> Column:
    """Digest of a passage's words; NULL for one without any. Case and white space don't count."""
    plain = F.lower(F.trim(F.regexp_replace(text, "\\s+", " ")))
    return F.when(plain != "", F.md5(F.concat(F.lit(kind), plain)))


def paragraphs(lines: Column) -> Column:
    """Runs of lines of one level, up to the next blank line: (level, digest, lines with their digests)."""

    def begins(i: Column) -> Column:
        here, before = F.get(lines, i), F.get(lines, i - 1)
        return (i == 0) | (here["level"] != before["level"]) | ((F.trim(before["body"]) == "") & (F.trim(here["body"]) != ""))

    starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), begins)
    ends = F.concat(F.slice(starts, 2, F.size(lines)), F.array(F.size(lines)))
    return F.zip_with(
        starts,
        ends,
        lambda a, b: F.struct(
            F.get(lines, a)["level"].alias("level"),
            fingerprint(joined(F.slice(lines, a + 1, b - a))).alias("digest"),
            F.transform(F.slice(lines, a + 1, b - a), lambda x: F.struct(x["raw"].alias("raw"), fingerprint(x["body"]).alias("digest"))).alias("lines"),
        ),
    )


def passages(level: Column | int) -> Column:
    """Digests of all that can be recognised of one level: its lines, its paragraphs and the whole."""
    own = F.filter("_paragraphs", lambda p: p["level"] == level)
    lines = F.flatten(F.transform(own, lambda p: F.transform(p["lines"], lambda x: x["digest"])))
    return F.array_distinct(F.array_compact(F.concat(lines, F.transform(own, lambda p: p["digest"]), F.array(F.get("_wholes", F.lit(level) if isinstance(level, int) else level)))))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Find each message's parent by the passages that it quotes.

    Takes ``message_id``, ``channel``, ``sent``, ``role`` and ``text``; returns these with
    ``text`` freed of the quotes that were found, and ``reply_to``: of the earlier messages of
    the channel, the one whose own words hold most of the least deeply quoted passages
    that can be found. A quote may leave out lines or paragraphs. Quotes of messages that
    are not there, and other lines behind marks, stay in the text. Where several messages
    said the same, the first is meant.
    """
    lines = stored(messages.withColumn("_row", F.monotonically_increasing_id()).withColumn("_lines", parse_levels(F.col("text"))).drop("text"))
    deepest = F.array_max(F.transform("_lines", lambda x: x["level"]))
    wholes = F.transform(F.sequence(F.lit(0), deepest), lambda k: fingerprint(joined(F.filter("_lines", lambda x: x["level"] == k)), "whole "))
    parsed = stored(lines.withColumn("_paragraphs", paragraphs(F.col("_lines"))).withColumn("_wholes", wholes).drop("_lines"))
    said = stored(parsed.select("_row", "message_id", "channel", "sent", passages(0).alias("_said")))
    # One row per passage and channel, however often it was said.
    originals = (
        said.where("message_id IS NOT NULL")
        .select("channel", "sent", "message_id", "_row", F.explode("_said").alias("_hash"))
        .groupBy(F.col("channel").alias("_channel"), "_hash")
        .agg(F.min(F.struct("sent", "message_id", "_row")).alias("_first"))
    )
    levels = parsed.where(F.size("_wholes") > 1).select("*", F.explode(F.sequence(F.lit(1), F.size("_wholes") - 1)).alias("_level"))
    quoted = levels.select("_row", "message_id", "channel", "sent", "_level", F.explode(passages(F.col("_level"))).alias("_passage"))
    found = (
        quoted.join(originals, (F.col("_passage") == F.col("_hash")) & F.col("channel").eqNullSafe(F.col("_channel")))
        .where(F.struct("sent", "message_id") > F.struct("_first.sent", "_first.message_id"))
        .groupBy("_row", "_level")
        .agg(F.collect_set("_passage").alias("_here"), F.collect_set("_first").alias("_firsts"))
        .groupBy("_row")
        .agg(F.min(F.struct("_level", "_here", "_firsts")).alias("_nearest"), F.flatten(F.collect_list("_here")).alias("_found"))
    )
    found = stored(found)
    # A passage leads to the first message that held it; which of these holds most is counted on all their words.
    candidates = found.select(F.col("_row").alias("_reply"), F.col("_nearest._here").alias("_here"), F.explode("_nearest._firsts").alias("_first"))
    parents = (
        candidates.join(said.select("_row", "_said"), F.col("_first._row") == F.col("_row"))
        .groupBy("_reply")
        .agg(F.min(F.struct((-F.size(F.array_intersect("_here", "_said"))).alias("held"), "_first"))["_first"]["message_id"].alias("_parent"))
    )
    gone = F.coalesce("_found", F.array().cast("array<string>"))

    def stays(p: Column) -> Column:
        known = F.array_contains(gone, F.coalesce(p["digest"], F.lit(""))) | F.array_contains(gone, F.coalesce(F.get("_wholes", p["level"]), F.lit("")))
        # Marks without words go with the quotes around them.
        kept = F.filter(p["lines"], lambda x: F.coalesce(~F.array_contains(gone, x["digest"]), F.size(gone) == 0))
        return F.when(p["level"] == 0, p["lines"]).when(known, F.slice(p["lines"], 1, 0)).otherwise(kept)

    text = F.trim(F.array_join(F.transform(F.flatten(F.transform("_paragraphs", stays)), lambda x: x["raw"]), "\n"))
    linked = parsed.join(found.select(F.col("_row").alias("_at"), "_found"), F.col("_row") == F.col("_at"), "left").join(parents, F.col("_row") == F.col("_reply"), "left")
    return linked.select("message_id", "channel", "sent", "role", text.alias("text"), F.when(F.col("message_id").isNotNull(), F.col("_parent")).alias("reply_to"))


def thread_roots(links: DataFrame) -> DataFrame:
    """First message and depth of every (message_id, sent, reply_to).

    Of rows that share an id, the one sent first tells what the message answers. That was
    sent earlier still, so no message can come to answer itself.

    Each round lets a pointer jump as far as the message that it points to has come,
    which doubles its reach. Messages that have found their first one take no further
    part but to be looked up.
    """
    parents = links.where("message_id IS NOT NULL").groupBy("message_id").agg(
        F.min(F.struct("sent", F.col("reply_to").isNull().alias("opens"), "reply_to"))["reply_to"].alias("up")
    )
    known = stored(
        parents.select(
            "message_id", F.coalesce("up", "message_id").alias("up"), F.when(F.col("up").isNull(), 0).otherwise(1).alias("depth"), F.col("up").isNull().alias("found")
        )
    )
    done, open_ = known.where("found"), known.where("NOT found")
    while not open_.isEmpty():
        reached = done.union(open_).select(F.col("message_id").alias("_at"), F.col("up").alias("_up"), F.col("depth").alias("_more"), F.col("found").alias("_found"))
        moved = open_.join(reached, F.col("up") == F.col("_at"))
        moved = stored(moved.select("message_id", F.col("_up").alias("up"), (F.col("depth") + F.col("_more")).alias("depth"), F.col("_found").alias("found")))
        done, open_ = done.union(moved.where("found")), moved.where("NOT found")
    return done.select(F.col("message_id").alias("_id"), F.col("up").alias("thread_id"), "depth")


def rebuild_conversations(
    df: DataFrame, message_id: str, channel: str, sent: str, role: str, text: str
) -> DataFrame:
    """Conversations in reply order, without quotes: one row per message.

    Returns ``thread_id`` (the conversation's first message), ``position`` (gapless from
    0, every message after what it answers), ``message_id``, ``reply_to``, ``depth``, ``role``
    and ``text``. A message whose quotes match nothing starts a conversation. NULL
    text is a message without words; messages with a NULL id can't be answered and
    come back with NULL thread and depth 0. Rows that share an id share the place in
    the reply tree of the one sent first. Other columns are not read; an empty table gives an empty result.
    """
    messages = df.select(
        *[F.col(old).alias(new) for old, new in ((message_id, "message_id"), (channel, "channel"), (sent, "sent"), (role, "role"), (text, "text"))]
    )
    linked = stored(link_quotes(messages))
    threads = linked.join(thread_roots(linked.select("message_id", "sent", "reply_to")), F.col("message_id") == F.col("_id"), "left").drop("_id")
    placed = running_before(threads.withColumn("_row", F.monotonically_increasing_id()), ["thread_id"], ["sent", "message_id", "_row"], None, "position")
    return placed.select("thread_id", F.col("position").cast("bigint"), "message_id", "reply_to", F.coalesce("depth", F.lit(0)).alias("depth"), "role", "text")
