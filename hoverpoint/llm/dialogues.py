"""Repairs conversations: the cheapest edits after which user and assistant take turns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hoverpoint.llm.tables import saved
from hoverpoint.llm.words import SPACE, WORD

#: What has been said so far: nothing, a system turn, a user turn or an assistant turn. A conversation is
#: whole if it ends with nothing or with an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Who may speak first or next, as the state after a turn by the role with this initial.
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: The state after a turn that is inserted or given another role: there is one choice from each state.
TURN = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs of the edits, and of a turn that stays although it is cut off.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1
#: Adjacent roles that may follow one another.
ORDERLY = {"su", "ua", "au"}
#: A turn as one letter: its role's initial, in capitals if it is cut off; other roles are o, and x has to go.
GONE, OTHER = "x", "o"


def _edits(turn: str, state: int) -> list[tuple[str, int, int, int]]:
    """Edits at a turn, or after the last one (no turn): letter, cost, turns used up, state after it; least letters first."""
    edits = [("D", DELETE, 1, state)] if turn else []
    edits.append(("I", INSERT, 0, TURN[state]))
    if turn and turn != GONE:
        cut_off = CUT_OFF if turn.isupper() else 0
        if (after := NEXT[state].get(turn.lower())) is not None:
            edits.append(("K", KEEP + cut_off, 1, after))
        edits.append(("R", REROLE + cut_off, 1, TURN[state]))
    return edits


EDITS = {turn: [_edits(turn, state) for state in range(4)] for turn in ["", GONE, *"suaoSUAO"]}


def _settle(edits: list[list[tuple]], later: list[int], ends: set[int]) -> list[int]:
    """Final prices of the four states before a turn, from those after it, by the auction algorithm.

    A state's price never exceeds the cost of an edit plus the price behind that edit. From each state in turn a
    path grows along the edit for which this sum is least. Where the sum is above the price of the path's
    end, the price rises to it and the path loses its end; otherwise the path is extended, until it meets
    a state whose price is final. Then the prices along it are the least costs of a whole conversation.
    """
    prices = [0 if state in ends else min(later, default=0) for state in range(4)]
    final = set(ends)
    for start in range(4):
        path = [start]
        while path[-1] not in final:
            end = path[-1]
            least, here, after = min((cost + (later if used else prices)[to], not used, to) for _, cost, used, to in edits[end])
            if prices[end] < least:
                prices[end] = least
                if len(path) > 1:
                    path.pop()
            elif here:
                path.append(after)
            else:  # behind the turn all prices are final
                break
        final.update(path)
    return prices


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the letters of the edits, the first such string in order.

    Turns are letters as described above. Nodes are the four states before each turn and at the end. With all
    prices final, the edits that lie on a cheapest way are those whose cost equals the drop in price; of
    these, each node keeps the least letter. That takes four bytes a turn.
    """
    tight = bytearray()
    later: list[int] = []
    for k in range(len(turns), -1, -1):
        turn = turns[k : k + 1]
        prices = _settle(EDITS[turn], later, set() if turn else {NOTHING, ASSISTANT})
        for state in range(4):
            ways = (letter for letter, cost, used, to in EDITS[turn][state] if prices[state] == cost + (later if used else prices)[to])
            tight.append(ord(next(ways, " ")))
        later = prices
    letters, state, k = bytearray(), NOTHING, len(turns)
    while k or state not in (NOTHING, ASSISTANT):
        letter = tight[4 * k + state]
        letters.append(letter)
        turn = turns[len(turns) - k : len(turns) - k + 1]
        _, _, used, state = next(e for e in EDITS[turn][state] if e[0] == chr(letter))
        k -= used
    return later[NOTHING], letters.decode()


@lru_cache(1 << 14)
def _short_edits(turns: str) -> tuple[int, str]:
    """The same for short conversations, many of which are alike."""
    return cheapest_edits(turns)


def _turns(turns: DataFrame) -> DataFrame:
    """The turns with nulls as empty text, and a digest that puts turns of equal number and role in order."""
    text = F.coalesce("text", F.lit(""))
    return turns.where("conv_id IS NOT NULL").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, its turns in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "digest")


JUDGED = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _judge(names: list[str]):
    """Arrow function: the turns of conversations, in order, to one row for each conversation."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[tuple] = []
        conversation, numbers, least, newest, speaker = None, 0, None, None, None
        turns, faults = bytearray(), [0] * 4  # blank, duplicate, truncated, illegal

        def close() -> None:
            text = turns.decode()
            gaps = newest - least + 1 - numbers if numbers else 0
            ready.append((conversation, gaps, *faults, *(_short_edits if len(text) < 100 else cheapest_edits)(text)))

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(list(map(pa.array, zip(*ready))), names)
            ready.clear()
            return out

        for batch in batches:
            for conv_id, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if turns and conv_id != conversation:
                    close()
                    numbers, least, newest, speaker = 0, None, None, None
                    turns.clear()
                    faults[:] = [0] * 4
                conversation = conv_id
                if turn is not None and turn != newest:
                    numbers, least, newest = numbers + 1, turn if least is None else least, turn
                if turns and speaker + initial not in ORDERLY:
                    faults[3] += 1
                if fault is not None:
                    faults[fault] += 1
                letter = initial if initial and initial in "sua" else OTHER
                turns += (GONE if fault in (0, 1) else letter.upper() if fault == 2 else letter).encode()
                speaker = initial
            if ready:
                yield rows()
        if turns:
            close()
            yield rows()

    return judge


def judge_conversations(turns: DataFrame) -> DataFrame:
    """Count the faults of each conversation and find the cheapest edits that repair it.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are taken by number, nulls first,
    those of equal number by role and then by their text's MD5 digest. Returns conv_id; gaps in the
    numbering; blank, duplicate and truncated turns, each counted by its first fault; illegal changes of speaker;
    the cost of the edits; and the edits in order, as K, R, D and I for keep, give another role, delete and insert.
    Blank turns and repeats have to go. Null roles and texts count as empty;
    turns without a conv_id are left out. A table without rows gives none.

    What is wrong with a turn is found apart from its conversation. Only the turns' initials and faults are brought together, and a
    task needs about six bytes for each turn of a conversation, however long that is.
    """
    of = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    text = _turns(turns).withColumns({"blank": ~F.col("text").rlike(WORD), "whole": F.col("text").rlike(rf"[.!?]{SPACE}*\z")}).drop("text")
    fault = F.when(F.col("blank"), 0).when(F.col("nth") > 1, 1).when(~F.col("whole"), 2)
    marked = text.withColumn("nth", F.row_number().over(of)).withColumn("fault", fault)
    kind = turns.select("conv_id").schema[0].dataType.simpleString()
    names = ["conv_id", *(c.split()[0] for c in JUDGED.split(", "))]
    return _in_order(marked).select("conv_id", "turn", F.substring("role", 1, 1), "fault").mapInArrow(_judge(names), f"conv_id {kind}, {JUDGED}")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations in order, each one's edits before its turns, to the turns that the edits leave."""
    conversation, edits, at, state, place = None, "", 0, NOTHING, 0
    ready: list[tuple] = []

    def say(role: str, text: str) -> None:
        nonlocal place
        place += 1
        ready.append((conversation, place, role, text))

    def insert() -> None:
        """Turns to insert before the next given one."""
        nonlocal at, state
        while edits[at : at + 1] == "I":
            at, state = at + 1, TURN[state]
            say(ROLES[state], "")

    def rows() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays(list(map(pa.array, zip(*ready))), ["conv_id", "place", "role", "text"])
        ready.clear()
        return out

    for batch in batches:
        for conv_id, audit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is not None:
                insert()
                conversation, edits, at, state, place = conv_id, audit, 0, NOTHING, 0
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit == "R":
                state = TURN[state]
                say(ROLES[state], text)
            elif edit == "K":
                state = NEXT[state][role[0]]
                say(role, text)
        if ready:
            yield rows()
    insert()
    if ready:
        yield rows()


def repaired_turns(turns: DataFrame, judged: DataFrame) -> DataFrame:
    """Carry out the edits that `judge_conversations` found for these turns: conv_id, place from 1, role, text.

    The rows of a conversation come one after another, in order, in one partition. Its texts pass
    through a task one batch at a time. A conversation of which nothing is left has no rows.
    """
    given = _turns(turns).withColumns({"edits_first": F.lit(1), "audit": F.lit(None).cast("string")})
    edits = judged.select("conv_id", "audit").withColumn("edits_first", F.lit(0))
    rows = _in_order(given.unionByName(edits, allowMissingColumns=True), "edits_first")
    kind = turns.select("conv_id").schema[0].dataType.simpleString()
    return rows.select("conv_id", "audit", "role", "text").mapInArrow(_repair, f"conv_id {kind}, place long, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order to one SHA-256 digest for each conversation's lines."""
    conversation, digest = None, None
    for batch in batches:
        ready = []
        for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 1:
                if digest:
                    ready.append((conversation, digest.hexdigest()))
                conversation, digest = conv_id, sha256()
            digest.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
        if ready:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*ready))), ["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([conversation]), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """What `judge_conversations` finds, with a digest of each repaired conversation as lines of role:text."""
    judged = saved(judge_conversations(turns), "conversations")
    kind = turns.select("conv_id").schema[0].dataType.simpleString()
    digests = repaired_turns(turns, judged).mapInArrow(_digest, f"conv_id {kind}, repaired_sha256 string")
    return judged.join(digests, "conv_id", "left").fillna(sha256().hexdigest(), ["repaired_sha256"])
