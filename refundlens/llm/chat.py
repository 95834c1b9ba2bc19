"""Chat transcripts repaired at least cost and rendered for training.

A legal conversation may open with a system turn, then user and assistant
take turns, and the assistant has the last word. Every turn of a transcript can
be kept, joined to the turn before it, given another role, or get an empty
turn put before it, each at a cost. Dynamic programming over the last role
finds the cheapest repair.

A long conversation is cut into blocks. The cost of passing a block from each
role to each other one is worked out in parallel, the blocks' small tables are
joined along the conversation, and each block is then repaired between the
roles found for its ends.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.llm.tables import written
from refundlens.operators.ranking import global_rank
from refundlens.session import checkpoint_root

START, ROLES = "start", ("system", "user", "assistant")
STATES = (START, *ROLES)
FOLLOWERS = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
JOIN, RELABEL, INSERT = 1, 2, 3
#: Empty turns that complete a conversation that stops at a role.
COMPLETION = {START: (), "system": ("user", "assistant"), "user": ("assistant",), "assistant": ()}
BLOCK_TURNS = 512
NEVER = float("inf")


def _moves(state: str, role: str | None) -> list[tuple[int, str, str | None, bool]]:
    """(cost, new state, empty turn put before, joined to the turn before) for a turn of a role after a state."""
    found = []
    for inserted in (None, *FOLLOWERS[state]):
        last = inserted or state
        for new in ROLES:
            joined = new == last and not inserted
            if joined or new in FOLLOWERS[last]:
                found.append((INSERT * bool(inserted) + RELABEL * (new != role) + JOIN * joined, new, inserted, joined))
    return found


MOVES = {(s, r): _moves(s, r) for s in STATES for r in (*ROLES, None)}


def cheapest(roles: list[str | None], start: str) -> list[dict[str, tuple]]:
    """For each turn, the least cost of each state after it with the move that leads there."""
    costs, steps = {start: 0}, []
    for role in roles:
        step: dict[str, tuple] = {}
        for state, cost in costs.items():
            for move in MOVES[state, role if role in ROLES else None]:
                if cost + move[0] < step.get(move[1], (NEVER,))[0]:
                    step[move[1]] = (cost + move[0], state, move)
        steps.append(step)
        costs = {state: found[0] for state, found in step.items()}
    return steps


def passing_costs(roles: list[str | None]) -> list[float]:
    """Least costs of a block from each state to each state, row by row."""
    ends = [cheapest(roles, state)[-1] for state in STATES]
    return [float(end.get(state, (NEVER,))[0]) for end in ends for state in STATES]


def block_ends(tables: list[list[float]]) -> list[tuple[str, str]]:
    """The states before and after each block of a conversation on its cheapest way."""
    costs, back = [0.0] + [NEVER] * (len(STATES) - 1), []
    for table in tables:
        ways = [[(costs[i] + table[i * len(STATES) + j], i) for i in range(len(STATES))] for j in range(len(STATES))]
        back.append([min(w)[1] for w in ways])
        costs = [min(w)[0] for w in ways]
    at = min(range(len(STATES)), key=lambda j: (costs[j] + INSERT * len(COMPLETION[STATES[j]]), j))
    ends = []
    for step in reversed(back):
        ends.append((STATES[step[at]], STATES[at]))
        at = step[at]
    return ends[::-1]


def repair(turns: list[dict], start: str, end: str, last: bool) -> list[dict]:
    """The turns of a block with their new role, what was done and the rendered text."""
    steps, state, moves = cheapest([t["role"] for t in turns], start), end, []
    for step in reversed(steps):
        _, before, move = step[state]
        moves.append(move)
        state = before
    out = []
    for turn, (_, role, inserted, joined) in zip(turns, reversed(moves), strict=True):
        text = f"<|{inserted}|>\n\n" if inserted else ""
        text += ("" if joined else f"<|{role}|>\n") + (turn["text"] or "") + "\n"
        done = ["insert"] * bool(inserted) + ["relabel"] * (role != turn["role"]) + ["join"] * joined
        out.append({"position": turn["position"], "turn": turn["turn"], "role": role, "repair": "+".join(done) or "keep", "rendered": text})
    if last:
        for role in COMPLETION[end]:
            out[-1]["rendered"] += f"<|{role}|>\n\n"
            out[-1]["repair"] = "+".join([out[-1]["repair"].replace("keep", ""), "complete"]).strip("+")
    return out


def repaired_chats(turns: DataFrame) -> DataFrame:
    """Repairs the conversations of turns(conv_id, turn, role, text).

    Returns one row per input row: conv_id, position (in the order of
    conversation and turn), turn, role, repair and rendered. A conversation's
    training text is its rendered values in the order of position. Turns of one
    number follow each other by role and text; null numbers come first. A
    null or unknown role is given one; a null text is empty; rows without
    conv_id form one conversation. Other columns are not read.
    """
    checkpoint_root(turns.sparkSession)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    ranked = global_rank(rows, ["conv_id", "turn", "role", "text"], "position")
    ranked = written(ranked.withColumn("block", F.floor(F.col("position") / BLOCK_TURNS)))
    row = F.struct("position", "turn", "role", "text")
    in_order = lambda columns, name: F.array_sort(F.collect_list(columns)).alias(name)

    @F.arrow_udf("array<double>")
    def costs(roles: pa.Array) -> pa.Array:
        return pa.array([passing_costs([r["role"] for r in block]) for block in roles.to_pylist()], pa.list_(pa.float64()))

    @F.arrow_udf("array<struct<start: string, end: string>>")
    def ends(tables: pa.Array) -> pa.Array:
        found = [[{"start": a, "end": b} for a, b in block_ends([t["costs"] for t in chat])] for chat in tables.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("start", pa.string()), ("end", pa.string())])))

    done = "array<struct<position: bigint, turn: bigint, role: string, repair: string, rendered: string>>"
    fields = pa.struct([("position", pa.int64()), ("turn", pa.int64()), *[(n, pa.string()) for n in ("role", "repair", "rendered")]])

    @F.arrow_udf(done)
    def repaired(blocks: pa.Array, starts: pa.Array, stops: pa.Array, lasts: pa.Array) -> pa.Array:
        sides = zip(*(x.to_pylist() for x in (blocks, starts, stops, lasts)), strict=True)
        return pa.array([repair(*side) for side in sides], pa.list_(fields))

    blocks = ranked.groupBy("conv_id", "block").agg(in_order(F.struct("position", "role"), "roles"))
    blocks = blocks.select("conv_id", "block", costs("roles").alias("costs"))
    chats = blocks.groupBy("conv_id").agg(in_order(F.struct("block", "costs"), "tables"))
    places = chats.select("conv_id", "tables", ends("tables").alias("ends")).select(
        F.col("conv_id").alias("of"),
        F.size("tables").alias("n"),
        F.posexplode(F.arrays_zip(F.col("tables.block").alias("block"), F.col("ends"))).alias("i", "place"),
    )
    places = written(places.select("of", F.col("place.block").alias("at"), "place.ends.start", "place.ends.end", (F.col("i") == F.col("n") - 1).alias("last")))
    held = ranked.groupBy("conv_id", "block").agg(in_order(row, "turns"))
    held = held.join(places, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    return held.select("conv_id", F.explode(repaired("turns", "start", "end", "last")).alias("t")).select("conv_id", "t.*")
