"""Conversations rebuilt from messages that quote each other.

Lines are parted by quote level (``>``, ``> >`` and so on) into passages. A passage, or a paragraph
or line of one, that stands unquoted in one message and quoted in a later one links the two: the
later message replies to it. A passage that n messages hold counts 1/n for each, and one counts
again together with the quote it answers, which tells short replies such as "Thanks!" apart. The
nearest quote level that names an original decides, so a reply is still placed when the message it
answers directly is missing. Texts are returned without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.expressions import bound
from threadlens.operators.graph import connected_components
from threadlens.operators.ordering import index_within_groups
from threadlens.session import written

QUOTE = r"^(?:\x20?>)+\x20?"
LEAD_IN = r"^\s*(?:On|Am|Le|El)\b.{0,200}(?:wrote|schrieb|écrit|escribió)\s*:\s*$"
MANY = 20  # a passage that more earlier messages hold is common; see find_common_originals


def quote_passages(body: Column) -> Column:
    """A message's passages in order, as (level, text): neighbouring lines of one quote level.

    A line such as "On Monday Ann wrote:" is left out where a deeper quote follows.
    """
    lines = F.transform(F.split(F.coalesce(body, F.lit("")), "\r?\n", -1), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, QUOTE, "").alias("text")))

    def without_lead_ins(every: Column) -> Column:
        def leads(line: Column, i: Column) -> Column:
            after, later = F.get(every, i + 1), F.get(every, i + 2)
            deeper = (after["level"] > line["level"]) | ((F.trim(after["text"]) == "") & (later["level"] > line["level"]))
            return F.coalesce(deeper, F.lit(False)) & line["text"].rlike(LEAD_IN)

        return F.filter(every, lambda line, i: ~leads(line, i))

    def passages(line: Column) -> Column:
        places = F.transform(line, lambda x, i: F.struct(i.alias("at"), (x["level"] != F.coalesce(F.get(line, i - 1)["level"], F.lit(-1))).alias("new")))
        begins = F.transform(F.filter(places, lambda p: p["new"]), lambda p: p["at"])
        return bound(begins, lambda begin: F.transform(begin, lambda at, k: F.struct(
            F.get(line, at)["level"].alias("level"),
            F.array_join(F.transform(F.slice(line, at + 1, F.coalesce(F.get(begin, k + 1), F.size(line)) - at), lambda x: x["text"]), "\n").alias("text"))))

    return bound(bound(lines, without_lead_ins), passages)


def passage_key(text: Column) -> Column:
    """Equal for passages that differ in case and white space only; NULL for blank ones."""
    plain = F.trim(F.lower(F.regexp_replace(text, r"\s+", " ")))
    return F.when(plain != "", F.xxhash64(plain))


def part_keys(text: Column) -> Column:
    """The different keys of a passage, its paragraphs and its lines, without blank ones."""
    parts = F.when(F.contains(text, F.lit("\n")), F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, "\n"))).otherwise(F.array(text))
    return F.array_distinct(F.array_compact(F.transform(parts, passage_key)))


def quote_marks(passages: Column) -> Column:
    """What passages are known by, as (level, key): their parts, and each passage with a neighbour it answers."""
    def mark(level: Column, key: Column) -> Column:
        return F.struct(level.alias("level"), key.alias("key"))

    def marks(known: Column) -> Column:
        parts = F.transform(known, lambda p: F.transform(part_keys(p["text"]), lambda key: mark(p["level"], key)))
        answers = F.transform(known, lambda p, i: F.transform(
            F.filter(F.array(F.get(known, i - 1), F.get(known, i + 1)), lambda q: q["level"] == p["level"] + 1),
            lambda q: mark(p["level"], F.xxhash64(p["key"], q["key"]))))
        return F.array_distinct(F.flatten(F.concat(parts, answers)))

    keyed = F.transform(passages, lambda p: F.struct(p["level"].alias("level"), p["text"].alias("text"), passage_key(p["text"]).alias("key")))
    return bound(F.filter(keyed, lambda p: p["key"].isNotNull()), marks)


def find_common_originals(marks: DataFrame, holders: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What common passages say about originals, without listing all messages that hold them.

    Messages that hold the same common passages are alike to every reply, and so are replies that quote the same ones.
    Such groups are compared instead of messages. Returns the replies (message_id, sent, level, asked), the holders
    (message_id, sent, held) and how well their groups fit (asked, held, common), where a passage counts 1/n if n
    messages hold it.
    """
    held = marks.where("level = 0")
    since = holders.where(F.size("holders") > MANY).select("key", F.array_max("holders")["sent"].alias("since"))
    common = written(held.join(since, "key").groupBy("key", "since").agg((1 / F.count(F.lit(1))).alias("share")), "common_passages")
    keys = F.array_sort(F.collect_list("key")).alias("keys")
    owners = written(held.join(common, "key").groupBy("message_id", "sent").agg(keys).withColumn("held", F.xxhash64("keys")), "common_holders")
    quoted = marks.where("level > 0").join(common, "key").where("sent > since")
    replies = written(quoted.groupBy("message_id", "sent", "level").agg(keys).withColumn("asked", F.xxhash64("keys")), "common_quotes")
    passages = lambda rows, group: rows.dropDuplicates([group]).select(group, F.explode("keys").alias("key"))
    fit = passages(replies, "asked").join(common, "key").join(passages(owners, "held"), "key").groupBy("asked", "held").agg(
        F.round(F.sum("share"), 12).alias("common"))
    return replies.drop("keys"), owners.drop("keys"), written(fit, "common_fit")


def find_originals(marks: DataFrame) -> DataFrame:
    """(message_id, reply_to) of the replies among (message_id, sent, level, key)."""
    # One holder more than MANY shows that a passage is common; the others are not listed.
    place = F.row_number().over(Window.partitionBy("key").orderBy("sent", "message_id"))
    holders = written(marks.where("level = 0").withColumn("place", place).where(F.col("place") <= MANY + 1).groupBy("key").agg(
        F.collect_list(F.struct("sent", "message_id")).alias("holders")), "passage_holders")
    earlier = marks.where("level > 0").join(holders, "key").select(
        "message_id", "level", F.filter("holders", lambda h: h["sent"] < F.col("sent")).alias("holders"))
    found = earlier.withColumn("n", F.size("holders")).where(F.col("n").between(1, MANY)).select(
        "message_id", "level", "n", F.explode("holders").alias("from")).repartition("message_id")
    scores = found.groupBy("message_id", "level", "from").agg(F.sum(1 / F.col("n")).alias("score"), F.min("n").alias("fewest"))

    replies, owners, fit = find_common_originals(marks, holders)
    known = scores.join(replies.drop("sent"), ["message_id", "level"], "left").join(
        owners.select(F.col("message_id").alias("_from"), "held"), F.col("from.message_id") == F.col("_from"), "left").join(fit, ["asked", "held"], "left")
    known = known.select("message_id", "level", "from", (F.col("score") + F.coalesce("common", F.lit(0.0))).alias("score"), "fewest")
    # Of messages that fit equally well, the first two show whether one is alone.
    first_two = lambda rows, group: rows.withColumn("_r", F.row_number().over(Window.partitionBy(*group).orderBy("from"))).where("_r <= 2").drop("_r")
    members = first_two(owners.select("held", F.struct("sent", "message_id").alias("from")), ["held"])
    best = first_two(fit.join(members, "held").select("asked", "common", "from"), ["asked", "common"])
    others = replies.join(best, "asked").where(F.col("from.sent") < F.col("sent")).select(
        "message_id", "level", "from", F.col("common").alias("score"), F.lit(MANY + 1).alias("fewest"))
    scores = known.unionByName(others).groupBy("message_id", "level", "from").agg(
        F.round(F.max("score"), 12).alias("score"), F.min("fewest").alias("fewest"))

    levels = scores.groupBy("message_id", "level").agg(
        F.sort_array(F.collect_list(F.struct("score", "from", "fewest")), asc=False).alias("best"))
    # An original holds a passage that no other message does, or more of the passages than any other.
    first, second = F.get("best", F.lit(0)), F.get("best", F.lit(1))
    named = levels.where((first["fewest"] == 1) | second.isNull() | (first["score"] > second["score"]))
    return named.groupBy("message_id").agg(F.min_by(first["from"]["message_id"], "level").alias("reply_to"))


def linked_conversations(messages: DataFrame) -> DataFrame:
    """Link (message_id, sent, author, body) by their quotations.

    Returns (conversation_id, turn, message_id, reply_to, author, text) for each message: ``turn`` counts from
    0 in order of sending, which puts each reply after what it answers. ``conversation_id`` is the
    smallest message_id in it. A message without known quotes
    starts a conversation, and so does one whose quotes fit several messages equally well. Messages
    sent at the same time never answer each other. A NULL or empty body has the text "". Rows with a
    NULL message_id or time are left out; rows that repeat a message_id count once.
    """
    known = messages.select("message_id", "sent", "author", "body").where("message_id IS NOT NULL AND sent IS NOT NULL")
    unquoted = lambda passages: F.array_join(F.transform(
        F.filter(passages, lambda p: p["level"] == 0), lambda p: F.trim(F.btrim(p["text"], F.lit("\n")))), "\n")
    read = bound(quote_passages(F.col("body")), lambda passages: F.struct(
        F.btrim(unquoted(passages), F.lit("\n ")).alias("text"), quote_marks(passages).alias("marks")))
    parted = written(known.dropDuplicates(["message_id"]).withColumn("read", read).select("message_id", "sent", "author", "read.*"), "passages")
    replies = written(find_originals(parted.select("message_id", "sent", F.inline("marks"))), "replies")
    groups = connected_components(parted.select(F.col("message_id").alias("node")), replies.toDF("src", "dst"))
    rows = parted.join(groups.toDF("message_id", "conversation_id"), "message_id").join(replies, "message_id", "left").select(
        "conversation_id", "message_id", "reply_to", "sent", "author", "text")
    return index_within_groups(rows, ["conversation_id"], ["sent", "message_id"], "turn").select(
        "conversation_id", "turn", "message_id", "reply_to", "author", "text")
