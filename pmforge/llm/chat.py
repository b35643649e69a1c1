"""Chats rendered as training text that can be parsed back without loss.

One turn is ``<s>role[INST]text[/INST]</s>``; a conversation is its turns, one
after the other. A text may itself say ``</s>`` or ``[INST]``. Each turn is
therefore rendered plainly, parsed by the grammar and compared with its
source. Where a control string too many is found or the turn differs, the
control strings inside its text are escaped by one more backslash after their
first character (``</s>`` becomes ``<\\/s>``, and ``<\\/s>`` becomes
``<\\\\/s>``). Parsing takes one backslash off again, so one escape always
suffices, and texts without such strings stay as they are.

The text to learn from, under the loss mask, is what stands between
``<s>assistant[INST]`` and ``[/INST]</s>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEARNT_ROLE = "assistant"
CONTROL = r"</?s>|\[/?INST\]"
_TAIL = r"(/?s>|/?INST\])"
TURN = r"(?s)<s>(.*?)\[INST\](.*?)\[/INST\]</s>"
# Characters of the blocks in which spans are looked up.
BLOCK = 4096


def escape(text: Column) -> Column:
    """One backslash more in every control string, escaped or not."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAIL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undoes :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAIL, "$1$2$3")


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<s>"), role, F.lit("[INST]"), text, F.lit("[/INST]</s>"))


def parse_turns(formatted: Column) -> Column:
    """Turns of a formatted conversation as an array of (role, text)."""
    roles = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2))
    return F.transform(
        F.arrays_zip(roles.alias("role"), texts.alias("text")),
        lambda turn: F.struct(unescape(turn.role).alias("role"), unescape(turn.text).alias("text")),
    )


def _blocks(formatted: Column) -> Column:
    """The text in blocks: finding a place in a long text means reading all that stands before it."""
    return F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def _cut(blocks: Column, span: Column) -> Column:
    """Source text that stands in ``span``, a (start, length) of the formatted text."""
    first, last = (F.floor(place / BLOCK).cast("int") for place in (span.start, span.start + span.length))
    touched = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
    return unescape(touched.substr((span.start % BLOCK + 1).cast("int"), span.length.cast("int")))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans``, ``round_trip``.

    ``loss_spans`` lists (start, length) in characters of the formatted text;
    ``round_trip`` says that parsing gives back exactly the source turns.

    Turns follow their ``turn``; rows that share one are ordered by role and
    text, and repeated rows are turns like any other. Null roles and texts
    count as empty, rows without a conversation id form one conversation, and
    other columns are ignored. A conversation becomes one value, so it has to
    fit in a task.
    """
    turns = conversations.select(
        "conv_id", "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    plain = _rendered(F.col("role"), F.col("text"))
    same = parse_turns(F.col("plain")) == F.array(F.struct("role", "text"))
    legible = F.size(F.regexp_extract_all("plain", F.lit(CONTROL), F.lit(0))) == 4
    head = F.length(escape(F.col("role"))) + len("<s>[INST]")
    rendered = turns.withColumn("plain", plain).withColumn(
        "frame",
        F.when(legible & same, F.col("plain")).otherwise(_rendered(escape(F.col("role")), escape(F.col("text")))),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum(F.length("frame")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = rendered.select(
        "conv_id", F.coalesce(before, F.lit(0)).alias("start"), "role", "text", "frame", head.alias("head")
    )
    frames = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "frame", "role", "text", "head"))).alias("frames")
    )
    marks = len("[/INST]</s>")
    spans = F.transform(
        F.filter("frames", lambda f: f.role == LEARNT_ROLE),
        lambda f: F.struct(
            (f.start + f.head).alias("start"), (F.length(f.frame) - f.head - marks).alias("length")
        ),
    )
    return frames.select(
        "conv_id",
        F.array_join("frames.frame", "").alias("formatted"),
        spans.alias("loss_spans"),
        F.transform("frames", lambda f: F.struct(f.role.alias("role"), f.text.alias("text"))).alias("source"),
    ).select(
        "conv_id", "formatted", "loss_spans", (parse_turns(F.col("formatted")) == F.col("source")).alias("round_trip")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what can be read back from the formatted conversations.

    ``turns_sha256`` covers role and text of each turn, each with a line feed;
    ``loss_sha256`` covers the texts under the loss mask, with nothing between.
    """
    read = format_conversations(conversations).select(
        "conv_id", "formatted", "loss_spans", "round_trip",
        parse_turns(F.col("formatted")).alias("turns"), _blocks(F.col("formatted")).alias("blocks"),
    )
    learnt = F.array_join(F.transform("loss_spans", lambda span: _cut(F.col("blocks"), span)), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "round_trip",
    )
