"""Conversations from reply trees.

Messages point to the message they answer.  Self-joins that double the
distance each time give every message its depth and the score of its path from
the root; the best branches of each tree are walked back the same way, so a
thread of n messages takes about log2(n) joins, and texts are joined only
once, to the chosen paths.

The template writes ``[INST] text [/INST]`` for a user, ``<s>text</s>`` for an
assistant and ``[ROLE name]text[/ROLE]`` for any other role.  A control string
inside a text gets a backslash after its first character, which
:func:`unescaped` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokestream.session import materialize

# What follows the first character of a control string of the template.
_REST = r"(/?s>|/?INST\]|/?ROLE[ \]])"
_TURN = (r"(?s)\[INST\] (.*?) \[/INST\]|<s>(.*?)</s>|"
         r"\[ROLE ([^\]]*)\](.*?)\[/ROLE\]")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each tree.

    ``messages`` has ``tree``, ``id`` (unique in its tree), ``parent`` and
    ``score``.  A path counts by the mean score of its messages, then by its
    length, then by its leaf's id; a null score is 0.  A message whose parent is
    null or missing is a root; messages whose parents form a loop are on no
    path.  Returns ``tree``, ``branch`` (from 1), ``position`` (from 0), ``id``.
    """
    nodes = materialize(messages.select(
        "tree", "id", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total")))
    one = F.lit(1).cast("long")
    above = nodes.select(F.col("tree").alias("t"), F.col("id").alias("up"))
    step = materialize(
        nodes.join(above, F.col("tree").eqNullSafe(F.col("t")) & (F.col("parent") == F.col("up")), "left")
        .select("tree", "id", "up", "total", one.alias("depth")))
    steps, reach, most = [step], 1, nodes.count()
    while reach <= most and step.where("up is not null").limit(1).count():
        far = step.select(F.col("tree").alias("t"), F.col("id").alias("i"), F.col("up").alias("u"),
                          F.col("total").alias("s"), F.col("depth").alias("d"))
        further = step.where("up is not null").join(
            far, F.col("tree").eqNullSafe(F.col("t")) & (F.col("up") == F.col("i"))).select(
            "tree", "id", F.col("u").alias("up"), (F.col("total") + F.col("s")).alias("total"),
            (F.col("depth") + F.col("d")).alias("depth"))
        step = materialize(step.where("up is null").unionByName(further))
        steps.append(step)
        reach *= 2

    answered = steps[0].where("up is not null").select(F.col("tree").alias("t"), F.col("up").alias("i")).distinct()
    leaves = step.where("up is null").join(
        answered, F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("i")), "left_anti")
    order = Window.partitionBy("tree").orderBy(
        (F.col("total") / F.col("depth")).desc(), F.col("depth").desc(), "id")
    path = (leaves.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
            .select("tree", "branch", "id", (F.col("depth") - 1).alias("position")))
    for k in reversed(range(len(steps) - 1)):
        jump = steps[k].where("up is not null").select(
            F.col("tree").alias("t"), F.col("id").alias("i"), F.col("up").alias("u"))
        both = F.array(F.struct("id", "position"),
                       F.struct(F.col("u").alias("id"), (F.col("position") - 2 ** k).alias("position")))
        path = (path.join(jump, F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("i")), "left")
                .select("tree", "branch", F.explode(both).alias("m"))
                .where("m.id is not null").select("tree", "branch", "m.id", "m.position"))
    return path.select("tree", "branch", "position", "id")


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Each chosen path as one conversation.

    ``messages`` has what :func:`best_branches` needs, and ``role`` and
    ``text``; a null role or text is empty.  Returns ``tree``, ``branch``,
    ``n_turns``, ``formatted`` and ``loss``: the spans (``start``, ``length`` in
    code points of ``formatted``) that hold what assistants said, on which alone a
    model is trained.
    """
    text = escaped(F.coalesce("text", F.lit("")))
    role = F.coalesce("role", F.lit(""))
    head = (F.when(role == "user", "[INST] ").when(role == "assistant", "<s>")
            .otherwise(F.concat(F.lit("[ROLE "), F.url_encode(role), F.lit("]"))))
    tail = F.when(role == "user", " [/INST]").when(role == "assistant", "</s>").otherwise("[/ROLE]")
    said = messages.select(F.col("tree").alias("t"), F.col("id").alias("i"),
                           (role == "assistant").alias("learn"), head.alias("head"),
                           text.alias("said"), tail.alias("tail"))
    path = best_branches(messages, branches)
    turns = (path.join(said, F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("i")))
             .select("tree", "branch", "position", "learn", F.char_length("head").alias("before"),
                     F.char_length("said").alias("length"), F.concat("head", "said", "tail").alias("piece")))
    so_far = Window.partitionBy("tree", "branch").orderBy("position")
    placed = turns.withColumn("end", F.sum(F.char_length("piece").cast("long")).over(so_far))
    start = F.col("end") - F.char_length("piece") + F.col("before")
    turn = F.struct("position", "piece", "learn", F.struct(start.alias("start"), "length").alias("span"))
    return (placed.groupBy("tree", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("tree", "branch", F.size("turns").cast("long").alias("n_turns"),
                    F.array_join(F.transform("turns", lambda x: x["piece"]), "").alias("formatted"),
                    F.transform(F.filter("turns", lambda x: x["learn"]), lambda x: x["span"]).alias("loss")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of ``role`` and ``text``."""
    def group(turn: Column, k: int) -> Column:
        return F.regexp_extract(turn, _TURN, k)

    def turn(x: Column) -> Column:
        role = F.when(x.startswith("[INST]"), "user").when(x.startswith("<s>"), "assistant").otherwise(
            F.url_decode(group(x, 3)))
        said = F.when(x.startswith("[INST]"), group(x, 1)).when(x.startswith("<s>"), group(x, 2)).otherwise(group(x, 4))
        return F.struct(role.alias("role"), unescaped(said).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)


def masked_texts(formatted: Column, loss: Column) -> Column:
    """The unescaped texts under the loss mask, in order.

    Slices are taken from a fixed-width encoding, so that a long conversation is
    not walked from its start for each turn."""
    wide, first = F.encode(formatted, "UTF-32"), F.encode(F.lit("."), "UTF-32")

    def text(span: Column) -> Column:
        part = F.substring(wide, (span["start"] * 4 + 1).cast("int"), (span["length"] * 4).cast("int"))
        # behind another character, a byte-order mark at the start of a text is kept
        return unescaped(F.substring(F.decode(F.concat(first, part), "UTF-32"), 2, 2 ** 31 - 1))

    return F.transform(loss, text)


def reply_chains(turns: DataFrame) -> DataFrame:
    """Conversations stored as numbered turns, as messages of reply trees.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Each turn answers the
    one before it; repeated turn numbers follow each other by role and text, and a
    null turn number comes last."""
    order = Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_last(), F.col("text").asc_nulls_last())
    return (turns.withColumn("id", F.row_number().over(order).cast("long"))
            .select(F.col("conv_id").alias("tree"), "id", (F.col("id") - 1).alias("parent"),
                    F.lit(1.0).alias("score"), "role", "text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What is read back from each formatted conversation, as digests.

    One row per ``conv_id``: turns, a hash over roles and texts, size and hash of
    the text under the loss mask, and the size of the formatted text."""
    made = format_branches(reply_chains(turns))
    read = read_turns(F.col("formatted"))
    lines = F.transform(read, lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    learnt = F.array_join(masked_texts(F.col("formatted"), F.col("loss")), "")
    return made.select(
        F.col("tree").alias("conv_id"), F.size(read).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
