"""Chat formatting by prefix-target expansion, with DataFrame operations only.

Every assistant turn becomes an example of its own: all turns before it are the context,
and only the reply's text is trained on. A template marks the turns. Control strings
inside texts are escaped, so a text can never open or close a turn, and the original
conversation can be read back from the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Put one backslash into every ``<|``, or one more where backslashes stand already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Expand conversations (``conv_id``, ``turn``, ``role``, ``text``) into examples.

    Returns ``conv_id``, ``example`` (from 1, in the order of the replies), ``formatted``
    (the template's text) and ``loss_start``, ``loss_length``: the characters of
    ``formatted`` that are trained on. Turns after the last reply, or a conversation
    without one, form a last example with ``loss_length`` 0, so that no turn is lost.

    Turns are ordered by ``turn`` (nulls first), then role and text; repeated rows are
    turns of their own. Null roles and texts count as empty, line breaks in a role as
    spaces. Rows without ``conv_id`` are one conversation. Other columns are ignored. A
    row holds one example, so a conversation's whole text must fit in a row.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\r\n", "  ")
    row = F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    head = lambda t: F.concat(F.lit(TURN_START), escape(t["role"]), F.lit("\n"))
    marked = talks.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            head(t).alias("head"), escape(t["text"]).alias("body"),
            (t["role"] == "assistant").alias("reply"))).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: F.element_at("turns", i)["reply"] | (i == F.size("turns")))
    target = F.element_at("turns", F.col("end"))
    context = F.array_join(F.transform(
        F.slice("turns", F.lit(1), F.col("end") - 1),
        lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), "")
    opened = F.concat(context, target["head"])
    return (marked.select("conv_id", "turns", F.posexplode(ends).alias("at", "end"))
            .select("conv_id", (F.col("at") + 1).alias("example"),
                    F.concat(opened, target["body"], F.lit(TURN_END)).alias("formatted"),
                    F.length(opened).alias("loss_start"),
                    F.when(target["reply"], F.length(target["body"])).otherwise(0)
                    .alias("loss_length")))


def read_back(examples: DataFrame) -> DataFrame:
    """Check examples against their source: counts and digests taken from the output alone.

    Per conversation: ``n_turns`` and ``turns_sha256`` of all turns (role and text, each
    followed by a line break), ``loss_chars`` and ``loss_sha256`` of all text that is
    trained on, in order, and ``formatted_chars``, the length of all examples.
    """
    loss = F.expr("substring(formatted, loss_start + 1, loss_length)")
    per_talk = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", loss.alias("loss")))).alias("losses"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    turns = F.slice(F.split("whole", r"<\|im_end\|>\n"), F.lit(1),
                    F.size(F.split("whole", r"<\|im_end\|>\n")) - 1)
    texts = F.transform(turns, lambda t: F.concat(
        unescape(F.substr(t, F.lit(len(TURN_START) + 1))), F.lit("\n")))
    trained = F.array_join(F.transform("losses", lambda x: unescape(x["loss"])), "")
    return per_talk.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(texts, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")
