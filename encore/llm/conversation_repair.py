"""Repair of conversations whose turns don't alternate as they should.

A whole conversation is an optional system turn and then user and assistant turns
in pairs, or nothing. Rows that are blank, repeated or cut off are found, and the
cheapest edits make the rest a whole conversation:

=========  ====  =====================================================
Keep          0  3 more if the text is cut off
Rerole        3  to user or assistant; 3 more if the text is cut off
Delete        4  the only edit for blank and repeated rows
Insert        3  an empty user or assistant turn, anywhere
=========  ====  =====================================================

Of several cheapest ways, the one whose edits read first in the alphabet is taken.

This is a Viterbi search over four states, run backwards. A long conversation is
cut into parts that are searched at the same time (rank convergence): each part
starts from speculative cost vectors instead of the costs behind it. What follows
depends on a vector only up to a constant, and the parts turn all vectors into very
few different ones. So fix-up passes run the parts again from every vector that has
newly come up, until all vectors differ from tried ones by constants only. One
short look at each part's results then stitches the true costs together, and the
edits are traced forwards through them, part by part.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.scratch import materialise

RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# Turn numbers that one part of a conversation spans.
PART_TURNS = 64

# States: nothing yet, after a system turn, after a user turn, after an assistant
# turn. Each has one role that may follow (a system turn may also come first).
FOLLOWING = "uuau"
AFTER_IT = (2, 2, 3, 2)
# What it costs to end a conversation in each state, by inserting turns.
AT_THE_END = (0, 2 * INSERT, INSERT, 0)
# A first guess at the costs behind a part.
SPECULATIVE = (0, 0, 0, 0)

# Stands for a missing turn number, which comes before all others.
BEFORE_ALL = -2**63


def _before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs of all states before a row, given those after it.

    ``code`` is the first letter of the row's role, in upper case if its text is
    cut off.
    """
    extra = CUT_OFF if code.isupper() else 0
    costs = []
    for state in range(4):
        cost = min(DELETE + after[state], RELABEL + extra + after[AFTER_IT[state]])
        kept = _kept(code, state)
        costs.append(cost if kept is None else min(cost, extra + after[kept]))
    for _ in range(2):  # two inserted turns lead back to the same state
        costs = [min(costs[state], INSERT + costs[AFTER_IT[state]]) for state in range(4)]
    return tuple(costs)


def _kept(code: str, state: int) -> int | None:
    """The state after keeping a row, or None if its role can't come here."""
    if code.lower() == FOLLOWING[state]:
        return AFTER_IT[state]
    return 1 if state == 0 and code.lower() == "s" else None


def _all_costs(codes: str, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Costs before each row and, last, after all of them. Rows coded ``-`` are deleted anyway."""
    costs = [tuple(after)]
    for code in reversed(codes):
        costs.append(costs[-1] if code == "-" else _before(code, costs[-1]))
    return costs[::-1]


def _trace(codes: str, after: tuple[int, ...], state: int, last: bool) -> tuple[str, int, list[dict]]:
    """The edits of a part entered in ``state``, the state it is left in, and the
    rows that it keeps or inserts."""
    costs = _all_costs(codes, after)
    edits, turns, row = [], [], 0
    while row < len(codes) or (last and state in (1, 2)):
        following = AFTER_IT[state]
        role = "user" if FOLLOWING[state] == "u" else "assistant"
        if row == len(codes):
            edit = "I"
        else:
            code, now, then = codes[row], costs[row], costs[row + 1]
            kept = None if code == "-" else _kept(code, state)
            if code == "-" or now[state] == DELETE + then[state]:
                edit = "D"
            elif now[state] == INSERT + now[following]:
                edit = "I"
            elif kept is not None and now[state] == (CUT_OFF if code.isupper() else 0) + then[kept]:
                edit, following, role = "K", kept, None
            else:
                edit = "R"
        edits.append(edit)
        if edit != "D":
            turns.append({"row": None if edit == "I" else row, "role": role})
            state = following
        row += edit != "I"
    return "".join(edits), state, turns


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _costs_before(codes: pd.Series, after: pd.Series) -> pd.Series:
    """Costs before a part up to a constant: the least of them is 0."""
    def run(part: str, vector) -> list[int]:
        costs = _all_costs(part, tuple(int(c) for c in vector))[0]
        return [cost - min(costs) for cost in costs]

    return pd.Series([run(part, vector) for part, vector in zip(codes, after)], dtype=object)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _states_after(codes: pd.Series, after: pd.Series) -> pd.Series:
    """The state a part is left in, for each state it may be entered in."""
    return pd.Series([[_trace(part, tuple(int(c) for c in vector), state, False)[1] for state in range(4)]
                      for part, vector in zip(codes, after)], dtype=object)


@F.pandas_udf(T.StructType().add("edits", "string").add("turns", T.ArrayType(
    T.StructType().add("row", "integer").add("role", "string"))))
def _edits(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    for codes, after, state, last in parts:
        traced = [_trace(part, tuple(int(c) for c in vector), int(entered), bool(end))
                  for part, vector, entered, end in zip(codes, after, state, last)]
        yield pd.DataFrame({"edits": [edits for edits, _, _ in traced], "turns": [turns for _, _, turns in traced]})


def _vector(costs) -> Column:
    return F.array(*[F.lit(int(cost)) for cost in costs])


def _costs_behind(runs: pd.DataFrame) -> pd.DataFrame:
    """The true costs ``after`` each part of one conversation, from its last part back."""
    before = {(part, tuple(after)): tuple(costs) for part, after, costs in zip(runs["part"], runs["after"], runs["before"])}
    rows, costs = [], AT_THE_END
    for part in sorted(runs["part"].unique(), reverse=True):
        rows.append((runs["conv_id"].iloc[0], part, list(costs)))
        costs = before[part, costs]
    return pd.DataFrame(rows, columns=["conv_id", "part", "after"])


def _states_entered(parts: pd.DataFrame) -> pd.DataFrame:
    """The ``state`` in which each part of one conversation is entered."""
    parts, states = parts.sort_values("part"), [0]
    for leaves in parts["leaves"]:
        states.append(int(leaves[states[-1]]))
    return parts[["conv_id", "part", "after"]].assign(state=states[:-1])


def _stitch(parts: DataFrame) -> DataFrame:
    """For parts ``(conv_id, part, codes)`` of long conversations: the costs
    ``after`` each and the ``state`` in which it is entered.

    One task sees a few numbers for each part of a conversation, not its rows.
    """
    runs, tried, fresh = None, set(), {AT_THE_END, SPECULATIVE}
    while fresh:
        vectors = F.explode(F.array(*[_vector(costs) for costs in sorted(fresh)])).alias("after")
        done = materialise(parts.select("conv_id", "part", "codes", vectors)
                           .select("conv_id", "part", "after", _costs_before("codes", "after").alias("before")),
                           "repair_runs")
        runs = done if runs is None else runs.unionByName(done)
        tried |= fresh
        # Costs of two states differ by a few edits at most, so there are few vectors.
        fresh = {tuple(r[0]) for r in done.select("before").distinct().collect()} - tried
    key = parts.schema["conv_id"].dataType.simpleString()
    behind = runs.groupBy("conv_id").applyInPandas(_costs_behind, f"conv_id {key}, part bigint, after array<int>")
    left = (parts.join(behind.withColumnsRenamed({"conv_id": "_id", "part": "_part"}),
                       parts["conv_id"].eqNullSafe(F.col("_id")) & (parts["part"] == F.col("_part")))
            .select("conv_id", "part", "after", _states_after("codes", "after").alias("leaves")))
    return left.groupBy("conv_id").applyInPandas(_states_entered,
                                                 f"conv_id {key}, part bigint, after array<int>, state int")


def _judge(turn: Column, i: Column) -> Column:
    """A row of ``turns`` with its first fault, or NULL."""
    before = F.get(F.col("turns"), i - 1)
    # Equal rows of one turn lie side by side.
    repeated = turn["repeated"] | F.coalesce((before["turn"].eqNullSafe(turn["turn"])) & (before["role"] == turn["role"])
                                             & (before["text"] == turn["text"]), F.lit(False))
    fault = (F.when(~turn["text"].rlike(r"[^\x20\x09-\x0D]"), "blank").when(repeated, "duplicate")
             .when(~turn["text"].rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return F.struct(turn["turn"].alias("turn"), turn["role"].alias("role"), turn["text"].alias("text"),
                    fault.alias("fault"))


def _code(turn: Column) -> Column:
    initial = F.substring(turn["role"], 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    fault = turn["fault"]
    return F.when(fault.isin("blank", "duplicate"), "-").when(fault == "truncated", F.upper(known)).otherwise(known)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", part_turns: int = PART_TURNS) -> DataFrame:
    """Find the faults of conversations and the cheapest edits that mend them.

    Returns one row per part of a conversation, a part being the rows of
    ``part_turns`` turn numbers (most conversations have one part):

    * ``conv_id``, ``part`` (in order);
    * ``turns``: its rows in order, each with ``turn``, ``role``, ``text`` and ``fault``
      ('blank', 'duplicate' of an earlier row's role and text, 'truncated' or NULL);
    * ``edits``: one letter per edit, K, R, D or I;
    * ``repaired``: the ``role`` and ``text`` of the turns after the edits.

    Rows are ordered by turn number, NULL first, then role and text. A NULL role or
    text counts as empty, and rows without an id form one conversation. Roles are
    told apart by their first letter. Other columns are ignored; an empty table gives
    an empty result. Rows that share a turn number stay in one task.
    """
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).cast("bigint").alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.select("*", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(BEFORE_ALL)).alias("part"),
                       F.coalesce("turn", F.lit(BEFORE_ALL)).alias("_at"),
                       F.sha2(F.concat_ws("\n", "role", "text"), 256).alias("_said"))
    first = rows.groupBy(F.col("conv_id").alias("_id"), F.col("_said").alias("_same")).agg(F.min("_at").alias("_first"))
    marked = rows.join(first, F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("_said") == F.col("_same")))
    row = F.struct("turn", "role", "text", (F.col("_at") > F.col("_first")).alias("repeated"))
    grouped = marked.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    judged = grouped.select("conv_id", "part", F.transform("turns", _judge).alias("turns"))
    parts = materialise(judged.withColumn("codes", F.array_join(F.transform("turns", _code), "")), "repair_parts")

    ends = parts.groupBy(F.col("conv_id").alias("_id")).agg(F.max("part").alias("_last"), F.count("part").alias("_parts"))
    placed = parts.join(ends, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
    known = _stitch(placed.where(F.col("_parts") > 1).select("conv_id", "part", "codes")).select(
        F.col("conv_id").alias("_id"), F.col("part").alias("_part"), "after", "state")
    stitched = placed.join(known, F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("part") == F.col("_part")), "left")
    traced = stitched.select("conv_id", "part", "turns", _edits(
        "codes", F.coalesce("after", _vector(AT_THE_END)), F.coalesce("state", F.lit(0)),
        F.col("part") == F.col("_last")).alias("found"))

    def repaired(kept: Column) -> Column:
        own = F.get(F.col("turns"), kept["row"])
        return F.struct(F.coalesce(kept["role"], own["role"]).alias("role"),
                        F.coalesce(own["text"], F.lit("")).alias("text"))

    return traced.select("conv_id", "part", "turns", F.col("found.edits").alias("edits"),
                         F.transform("found.turns", repaired).alias("repaired"))


def edit_costs(turns: Column, edits: Column) -> Column:
    """What the edits of a part cost, undeleted cut-off rows included."""
    def times(letter: str) -> Column:
        return F.length(edits) - F.length(F.replace(edits, F.lit(letter), F.lit("")))

    # Every edit but an insertion is of the next row.
    own = F.split(F.replace(edits, F.lit("I"), F.lit("")), "")
    left_cut_off = F.size(F.filter(F.arrays_zip(turns.alias("turn"), own.alias("edit")),
                                   lambda x: (x["turn"]["fault"] == "truncated") & (x["edit"] != "D")))
    return (times("D") * DELETE + times("I") * INSERT + times("R") * RELABEL + left_cut_off * CUT_OFF).cast("bigint")
