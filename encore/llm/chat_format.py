"""Chat conversations as single training texts, with a loss mask.

Turns are sorted and adjacent turns of one role merged into one block::

    <<SYS>> text <</SYS>>   [INST] text [/INST]   <s> text </s>   <<ROLE>> role <sep> text <</ROLE>>

for system, user, assistant and any other role; merged turns are separated by
`` <sep> ``. A control string inside a text gets a backslash after its first
character (one more if it already has some), so texts can't open or close a
block and :func:`read_turns` gets back every turn as it was. Everything is
expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL_REST = r"/?INST\]|/?s>|sep>|</?SYS>>|</?ROLE>>"
OPENING = {"system": "<<SYS>> ", "user": "[INST] ", "assistant": "<s> ", None: "<<ROLE>> "}
CLOSING = {"system": " <</SYS>>", "user": " [/INST]", "assistant": " </s>", None: " <</ROLE>>"}
SEPARATOR = " <sep> "
_BLOCK = r"(?s)(?:<<SYS>>|\[INST\]|<s>|<<ROLE>>) .*? (?:<</SYS>>|\[/INST\]|</s>|<</ROLE>>)"
_GROUPS = "array<struct<role:string,texts:array<string>>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])(\\*)({_CONTROL_REST})", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*)({_CONTROL_REST})", r"$1$2$3")


def _by_role(role: Column, texts: dict[str | None, str]) -> Column:
    chosen = F.lit(texts[None])
    for name in ("system", "user", "assistant"):
        chosen = F.when(role == name, texts[name]).otherwise(chosen)
    return chosen


def _merge_turns(turns: Column) -> Column:
    """Adjacent turns of one role as one struct with all their texts."""
    def add(groups: Column, turn: Column) -> Column:
        last = F.element_at(groups, -1)
        longer = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        alone = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        return F.when((F.size(groups) > 0) & (F.try_element_at(groups, F.lit(-1))["role"] == turn["role"]),
                      F.concat(F.slice(groups, 1, F.size(groups) - 1), F.array(longer))
                      ).otherwise(F.concat(groups, F.array(alone)))

    return F.aggregate(turns, F.array().cast(_GROUPS), add)


def _pieces(group: Column) -> Column:
    """The strings of a block in order, each with whether it is learned."""
    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    role, no = group["role"], F.lit(False)
    texts = F.flatten(F.transform(group["texts"], lambda text, i: F.array(
        piece(F.when(i > 0, SEPARATOR).otherwise(""), no), piece(escape(text), role == "assistant"))))
    other = ~role.isin("system", "user", "assistant")
    named = F.when(other, F.concat(escape(role), F.lit(SEPARATOR))).otherwise("")
    return F.concat(F.array(piece(_by_role(role, OPENING), no), piece(named, no)), texts,
                    F.array(piece(_by_role(role, CLOSING), no)))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Format each conversation; returns ``id_col``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` holds the start and length in code points of every
    assistant text in ``formatted``. Turns are ordered by number, then role
    and text, so ties and repeated rows have one result; a NULL number comes
    first. A NULL text or role counts as empty. Rows without a conversation id
    form one conversation. Other columns are ignored.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    grouped = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = grouped.select(id_col, F.flatten(F.transform(_merge_turns(F.col("turns")), _pieces)).alias("pieces"))
    spans = "array<struct<start:int,length:int>>"

    def walk(done: Column, piece: Column) -> Column:
        size = F.length(piece["text"])
        here = F.array(F.struct(done["at"].alias("start"), size.alias("length")))
        return F.struct((done["at"] + size).alias("at"),
                        F.when(piece["learned"], F.concat(done["spans"], here)).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))
    return pieces.select(id_col, F.array_join(F.transform("pieces", lambda x: x["text"]), "").alias("formatted"),
                         F.aggregate("pieces", start, walk)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""
    def read(block: Column) -> Column:
        role = F.lit(None).cast("string")
        for name, mark in OPENING.items():
            role = F.when(block.startswith(mark), F.lit(name)).otherwise(role)
        length = F.coalesce(F.length(_by_role(F.coalesce(role, F.lit("")), OPENING)), F.lit(0))
        end = F.length(_by_role(F.coalesce(role, F.lit("")), CLOSING))
        texts = F.split(F.substring(block, length + 1, F.length(block) - length - end), SEPARATOR)
        named = F.coalesce(role, unescape(texts[0]))
        own = F.when(role.isNull(), F.slice(texts, 2, F.size(texts))).otherwise(texts)
        return F.transform(own, lambda text: F.struct(named.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.regexp_extract_all(formatted, F.lit(_BLOCK), F.lit(0)), read))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(loss_spans, lambda x: unescape(
        F.substring(formatted, x["start"] + 1, x["length"]))), "")
