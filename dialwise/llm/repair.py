"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Every turn is kept, given another role or deleted,
and empty turns may be inserted; the letters K, R, D and I of these edits form
the audit.  Of the cheapest repairs, the one with the least audit is chosen.

The costs come from a dynamic program over the turns and the four states that a
conversation can be in.  Its optimal edits are then ranked by their audits'
first 1, 2, 4, ... letters: an edit's rank for twice the length follows from its
own rank and that of the edit its doubled pointer leads to.  The ranks choose among
the optimal edits, and the doubled pointers list the chosen path.

Conversations are cut into blocks of bounded size.  A block needs to know only
what each state costs at its end, which a small cost table per block tells, so
a conversation of any length is repaired by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialwise.llm.conversations import BLOCK_TURNS, number_turns, turn_keys
from dialwise.sources.workspace import materialize

RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
STATES = 4
_AFTER_NEW = np.array([2, 2, 3, 2])
_NEW_ROLE = ["u", "u", "a", "u"]
_AT_END = np.array([0, 2 * INSERT_COST, INSERT_COST, 0])
_CLOSING = ["", "IuIa", "Ia", ""]
_FAR = 1 << 28
DELETE, INSERT, KEEP, RELABEL = range(4)
_LETTERS = "DIKR"

# Kinds of turn: 3 * role (system, user, assistant, other) + fault (none, truncated, must go).
ROLES, FAULTS = "sua", 3
KINDS = (len(ROLES) + 1) * FAULTS
MUST_GO = 2

_SPACE = r"\x20\x09-\x0D"


def _edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """Cost and next state of every (kind, state, edit) that uses up the turn or inserts before it."""
    costs = np.full((KINDS, STATES, len(_LETTERS)), _FAR)
    after = np.zeros((KINDS, STATES, len(_LETTERS)), np.int64)
    keeps = {(0, 0): 1, (1, 0): 2, (1, 1): 2, (1, 3): 2, (2, 2): 3}
    for kind in range(KINDS):
        role, fault = divmod(kind, FAULTS)
        for state in range(STATES):
            costs[kind, state, [DELETE, INSERT]] = DELETE_COST, INSERT_COST
            after[kind, state] = state, _AFTER_NEW[state], keeps.get((role, state), 0), _AFTER_NEW[state]
            if fault != MUST_GO:
                extra = TRUNCATED_COST * (fault == 1)
                costs[kind, state, RELABEL] = RELABEL_COST + extra
                if (role, state) in keeps:
                    costs[kind, state, KEEP] = extra
    return costs, after


_COSTS, _AFTER = _edit_tables()


def _chained(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Least cost from state to state over two stretches of turns, one after the other."""
    return np.minimum((first[..., :, :, None] + second[..., None, :, :]).min(axis=-2), _FAR)


def _turn_costs() -> np.ndarray:
    """Least cost from state to state over one turn of each kind, insertions before it included."""
    inserted = np.full((STATES, STATES), _FAR)
    np.fill_diagonal(inserted, 0)
    for _ in range(STATES):
        longer = np.full_like(inserted, _FAR)
        for state in range(STATES):
            longer[:, _AFTER_NEW[state]] = np.minimum(longer[:, _AFTER_NEW[state]], inserted[:, state] + INSERT_COST)
        inserted = np.minimum(inserted, longer)
    used = np.full((KINDS, STATES, STATES), _FAR)
    for kind, state, edit in np.ndindex(KINDS, STATES, len(_LETTERS)):
        if edit != INSERT:
            to = _AFTER[kind, state, edit]
            used[kind, state, to] = min(used[kind, state, to], _COSTS[kind, state, edit])
    return _chained(np.broadcast_to(inserted, used.shape), used)


_TURN_COSTS = _turn_costs()


def costs_to_end(kinds: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Least cost (turns, state, state) from each turn to the end of its block.

    ``left`` counts the block's turns after each one.  Stretches of 1, 2, 4, ...
    turns are chained, so all blocks advance together.
    """
    costs = _TURN_COSTS[kinds]
    step = 1
    while step <= left.max(initial=0):
        longer = np.flatnonzero(left >= step)
        costs[longer] = _chained(costs[longer], costs[longer + step])
        step *= 2
    return costs


def cheapest_edits(kinds: np.ndarray, begins: np.ndarray, exits: np.ndarray, states: int = STATES) -> tuple[np.ndarray, np.ndarray]:
    """Edits (turn, entry state) of the least cheapest repair, and the state after each turn.

    ``kinds`` and ``begins`` describe turns of whole blocks in order; ``exits``
    (blocks, state) is the cost of ending a block in each state.  Only the first ``states``
    states are tried at a block's begin.  An edit reads like "IuKa": each letter
    of the audit is followed by the initial of the role it leaves, none after D.
    """
    n = len(kinds)
    starts = np.flatnonzero(begins)
    block = np.cumsum(begins) - 1
    ends = np.append(starts[1:], n) - 1
    left = ends[block] - np.arange(n)
    cost = (costs_to_end(kinds, left) + exits[block][:, None, :]).min(axis=2)
    # Places are (turn, state); every block has a closing place per state after its last turn.
    place_cost = np.concatenate([cost, exits]).ravel()
    following = np.where(left > 0, np.arange(n) + 1, n + block)
    onward = np.stack([following, np.arange(n), following, following], axis=1)
    target = onward[:, None, :] * STATES + _AFTER[kinds]
    optimal = _COSTS[kinds] + place_cost[target] == cost[:, :, None]
    optimal &= cost[:, :, None] < _FAR

    turn, state, letter = np.nonzero(optimal)
    closing = np.arange(n * STATES, len(place_cost))
    # One edit for each closing place, which leads to itself and sorts before all letters.
    place = np.concatenate([turn * STATES + state, closing])
    to = np.concatenate([target[turn, state, letter], closing])
    rank = np.concatenate([letter + 1, np.zeros(len(closing), np.int64)])
    groups, first = np.unique(place, return_index=True)
    at = np.full(len(place_cost), -1)
    at[groups] = np.arange(len(groups))

    def least() -> np.ndarray:
        """The edit of least rank at every place that has one."""
        return np.minimum.reduceat(rank * len(rank) + np.arange(len(rank)), first) % len(rank)

    pointer = least()[at[to]]
    pointers = []
    while True:
        pointers.append(pointer)
        if (pointer >= len(turn)).all():
            break
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]

    entries = at[(starts[:, None] * STATES + np.arange(states)).ravel()]
    path = least()[entries]
    entry = np.tile(np.arange(states), len(starts))
    offset = np.zeros(len(path), np.int64)
    for k in range(len(pointers) - 1, -1, -1):
        further = pointers[k][path]
        open_ = further < len(turn)
        path = np.concatenate([path, further[open_]])
        entry = np.concatenate([entry, entry[open_]])
        offset = np.concatenate([offset, offset[open_] + (1 << k)])

    edits = np.full((n, states), "", dtype=object)
    after = np.zeros((n, states), np.int64)
    order = np.lexsort((offset, turn[path], entry))
    path, entry = path[order], entry[order]
    turn, state, letter = turn[path], state[path], letter[path]
    uses = letter != INSERT
    done = np.flatnonzero(uses)
    inserted = np.diff(done, prepend=-1) - 1
    turn, state, letter, entry = turn[done], state[done], letter[done], entry[done]
    codes = ((inserted * STATES + state) * len(_LETTERS) + letter) * KINDS + kinds[turn]
    names = {code: _edit_text(*np.unravel_index(code, (3, STATES, len(_LETTERS), KINDS))) for code in np.unique(codes)}
    edits[turn, entry] = [names[c] for c in codes]
    after[turn, entry] = _AFTER[kinds[turn], state, letter]
    return edits, after


def _edit_text(inserted: int, state: int, letter: int, kind: int) -> str:
    """The edit of a turn in ``state`` after ``inserted`` new turns."""
    new = "IaIu" if state == 2 else "IuIa"
    before = new[len(new) - 2 * inserted :] if inserted else ""
    if letter == DELETE:
        return before + "D"
    return before + ("K" + ROLES[kind // FAULTS] if letter == KEEP else "R" + _NEW_ROLE[state])


def _whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames that end where a block does."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        begins = np.flatnonzero(batch["begins"].to_numpy())
        if len(begins):
            held.append(batch.iloc[: begins[-1]])
            whole = pd.concat(held, ignore_index=True)
            if len(whole):
                yield whole
            held = []
            batch = batch.iloc[begins[-1] :]
        held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def _block_costs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in _whole_blocks(batches):
        begins = rows["begins"].to_numpy()
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(rows)) - 1
        left = ends[np.cumsum(begins) - 1] - np.arange(len(rows))
        costs = costs_to_end(rows["kind"].to_numpy(), left)[starts]
        yield pd.DataFrame({"row": rows["row"].to_numpy()[starts], "costs": list(costs.reshape(len(starts), -1))})


def _block_edits(states: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_blocks(batches):
            begins = rows["begins"].to_numpy()
            known = rows["exits"].to_numpy()[np.flatnonzero(begins)]
            exits = np.stack([_AT_END if e is None else np.asarray(e) for e in known])
            edits, after = cheapest_edits(rows["kind"].to_numpy(), begins, exits, states)
            yield pd.DataFrame({"row": rows["row"].to_numpy(), "edits": list(edits), "after": list(after)})

    return run


def _exit_costs(blocks: pd.DataFrame) -> pd.DataFrame:
    """What each state costs at the end of every block of one conversation."""
    blocks = blocks.sort_values("block", ignore_index=True)
    exits, cost = [], _AT_END
    for costs in blocks["costs"][::-1]:
        exits.append(cost)
        cost = (np.asarray(costs).reshape(STATES, STATES) + cost).min(axis=1)
    return pd.DataFrame({"row": blocks["row"], "exits": exits[::-1]})


def _entry_states(blocks: pd.DataFrame) -> pd.DataFrame:
    """The state in which the chosen repair enters every block of one conversation."""
    blocks = blocks.sort_values("block", ignore_index=True)
    states, state = [], 0
    for after in blocks["after"]:
        states.append(state)
        state = int(after[state])
    return pd.DataFrame({"row": blocks["row"], "entry": states})


def turn_faults(keyed: DataFrame) -> DataFrame:
    """Numbered turns with their first ``fault`` (blank, duplicate, truncated or null)."""
    copies = keyed.groupBy("conv_id", "role", "digest").agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("_n"))
    repeated = materialize(
        copies.where(F.col("_n") > 1).select(
            F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest"), "_first"
        ),
        "repeated_turns",
    )
    same = (
        F.col("conv_id").eqNullSafe(F.col("_conv"))
        & (F.col("role") == F.col("_role"))
        & (F.col("digest") == F.col("_digest"))
    )
    fault = (
        F.when(F.col("blank"), F.lit("blank"))
        .when(F.col("position") > F.col("_first"), F.lit("duplicate"))
        .when(~F.col("finished"), F.lit("truncated"))
    )
    return keyed.join(repeated, same, "left").select(*keyed.columns, fault.alias("fault"))


def _text_marks() -> list[Column]:
    text = F.coalesce(F.col("text"), F.lit(""))
    return [
        (~text.rlike(f"[^{_SPACE}]")).alias("blank"),
        text.rlike(rf"[.!?][{_SPACE}]*\z").alias("finished"),
    ]


def _with_previous_initial(marked: DataFrame, block_turns: int, has_long: bool) -> DataFrame:
    """``marked`` with ``before``, the role initial of the turn before each one."""
    within = Window.partitionBy("conv_id", "block").orderBy("position")
    known = marked.withColumn("before", F.lag("initial").over(within))
    if not has_long:
        return known
    lasts = marked.where(F.col("position") % block_turns == 0).select(
        F.col("conv_id").alias("_conv"), (F.col("position") + 1).alias("_position"), F.col("initial").alias("_initial")
    )
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("position") == F.col("_position"))
    return known.join(lasts, same, "left").select(*marked.columns, F.coalesce("before", "_initial").alias("before"))


def planned_edits(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """(row, conv_id, position, turn, initial, before, fault, edit) for every turn of ``turns`` with a ``row`` id.

    ``edit`` says what happens to the turn and what is inserted before it, and after
    a conversation's last turn what is inserted there.
    """
    keyed = materialize(turns.select("row", "conv_id", *turn_keys(turns), *_text_marks()), "turns")
    numbered = materialize(number_turns(keyed, block_turns), "numbered_turns")
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(MUST_GO)
    marked = materialize(
        turn_faults(numbered).select(
            "row", "conv_id", "position", "block", "turn", initial.alias("initial"), "fault",
            (role * FAULTS + fault).alias("kind"),
            ((F.col("position") - 1) % F.lit(block_turns) == 0).alias("begins"),
        ),
        "turn_kinds",
    )
    ends = marked.groupBy("conv_id").agg(F.max("position").alias("_last"))
    long = materialize(ends.where(F.col("_last") > block_turns).select(F.col("conv_id").alias("_long")), "long_conversations")
    same = F.col("conv_id").eqNullSafe(F.col("_long"))

    def solved(rows: DataFrame, states: int) -> DataFrame:
        dealt = rows.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "position")
        return dealt.select("row", "begins", "kind", "exits").mapInPandas(
            _block_edits(states), "row bigint, edits array<string>, after array<bigint>"
        )

    unknown = F.lit(None).cast("array<bigint>")
    has_long = not long.isEmpty()
    if not has_long:
        chosen = solved(marked.withColumn("exits", unknown), 1).withColumn("entry", F.lit(0))
    else:
        spread = marked.join(long, same, "left_semi")
        dealt = spread.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "position")
        costs = dealt.select("row", "begins", "kind").mapInPandas(_block_costs, "row bigint, costs array<bigint>")
        heads = spread.where("begins").select("row", "conv_id", "block")
        exits = costs.join(heads, "row").groupBy("conv_id").applyInPandas(_exit_costs, "row bigint, exits array<bigint>")
        paths = materialize(solved(spread.join(exits, "row", "left"), STATES), "block_paths")
        last = spread.groupBy("conv_id", "block").agg(F.max_by("row", "position").alias("row"), F.min_by("row", "position").alias("head"))
        passed = paths.select("row", "after").join(last, "row").select(F.col("head").alias("row"), "conv_id", "block", "after")
        entries = passed.groupBy("conv_id").applyInPandas(_entry_states, "row bigint, entry int")
        of_block = materialize(
            entries.join(heads, "row").select(F.col("conv_id").alias("_conv"), F.col("block").alias("_block"), "entry"), "block_entries"
        )
        in_block = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block"))
        entered = spread.join(of_block, in_block).select("row", "entry")
        ordinary = solved(marked.join(long, same, "left_anti").withColumn("exits", unknown), 1)
        chosen = paths.join(entered, "row").unionByName(ordinary.withColumn("entry", F.lit(0)))
    chosen = chosen.select("row", F.get("edits", "entry").alias("edit"), F.get("after", "entry").alias("after"))
    chosen = materialize(chosen, "turn_edits")
    lasts = ends.select(F.col("conv_id").alias("_conv"), "_last")
    closing = F.when(F.col("position") == F.col("_last"), F.get(F.array(*[F.lit(c) for c in _CLOSING]), F.col("after").cast("int")))
    edit = F.concat("edit", F.coalesce(closing, F.lit(""))).alias("edit")
    return (
        _with_previous_initial(marked, block_turns, has_long)
        .join(chosen, "row")
        .join(lasts, F.col("conv_id").eqNullSafe(F.col("_conv")))
        .select("row", "conv_id", "position", "turn", "initial", "before", "fault", edit)
    )


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, position, part, role, text) of the turns that the ``edits`` leave, in order of position and part.

    Turns that are kept hold on to their role and text; new ones have an empty text.
    """
    parts = F.posexplode(F.regexp_extract_all("edit", F.lit("[IKR][sua]"), 0)).alias("part", "step")
    steps = edits.select("row", "conv_id", "position", parts)
    roles = F.when(F.col("step").endswith("u"), F.lit("user")).otherwise(F.lit("assistant"))
    inserted = F.col("step").startswith("I")
    texts = turns.select("row", F.col("role").alias("_role"), "text")
    return steps.join(texts, "row").select(
        "conv_id",
        "position",
        "part",
        F.when(F.col("step").startswith("K"), F.col("_role")).otherwise(roles).alias("role"),
        F.when(inserted, F.lit("")).otherwise(F.coalesce("text", F.lit(""))).alias("text"),
    )


def repair_report(edits: DataFrame) -> DataFrame:
    """Per conversation: gaps in the turn numbers, faults, roles out of order, and the audit with its cost."""
    turn = F.col("turn")
    gaps = F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("bigint")
    letters = F.translate("edit", "sua", "")
    illegal = F.col("before").isNotNull() & ~F.concat("before", "initial").isin("su", "ua", "au")
    left = (F.col("fault") == "truncated") & ~letters.contains("D")
    cost = (
        DELETE_COST * F.regexp_count("edit", F.lit("D"))
        + INSERT_COST * F.regexp_count("edit", F.lit("I"))
        + RELABEL_COST * F.regexp_count("edit", F.lit("R"))
        + F.when(left, TRUNCATED_COST).otherwise(0)
    )
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", letters.alias("e")))), lambda x: x["e"]), "")
    return edits.groupBy("conv_id").agg(
        gaps.alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if(illegal).alias("illegal"),
        F.sum(cost).cast("bigint").alias("cost"),
        audit.alias("audit"),
    )


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """(repaired turns, report per conversation) of ``turns`` (conv_id, turn, role, text).

    Turns go by number, null first, then role and text.  A turn is blank when its text is
    null or white space, a duplicate when role and text appeared earlier, and
    truncated when it ends without . ! or ?; blank turns and duplicates have to
    go, so repeated rows leave one turn.  A null role counts as an unknown
    one.  Rows without a conversation id form one conversation.  Other
    columns are ignored, and an empty table gives two empty results.
    """
    wanted = turns.select("conv_id", "turn", "role", "text")
    rows = materialize(wanted.withColumn("row", F.monotonically_increasing_id()), "conversation_rows")
    edits = materialize(planned_edits(rows, block_turns), "planned_edits")
    return repaired_turns(rows, edits), repair_report(edits)
