"""Repair of conversations whose turns are missing, empty, repeated, cut short or out of role.

A sound conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word.  The cheapest edits that lead there
are a shortest path through a lattice of one node per position and last role.
An auction finds it: each node bids its price, the least it knows to cost from
there to the end.  A path grows along the arcs that the prices just pay for, and
shrinks where a price turns out too low and is raised.  Once prices have
converged, the arcs that they pay for exactly are those of the shortest paths,
and following them by the smallest letter gives the first repair in text order.

No task holds the texts of a whole conversation: the edits are found from one
letter per turn, and the texts then stream past them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemix.llm.staging import record_batches, record_rows, staged

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Last role so far: none yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an edited or new turn gets after each of them.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Letter of a turn that has to go; others are the role's initial, a capital if the text was cut short.
BAD = "x"
#: Conversations of up to so many turns are remembered by their letters.
SHORT = 32


def arcs(turns: str, node: int) -> list[tuple[int, str, int]]:
    """Edits (cost, letter, next node) at a node: four times its position plus its last role."""
    at, role = divmod(node, 4)
    ahead = NEXT[role]
    out = [(INSERT_COST, INSERT, 4 * at + ahead)]
    if at < len(turns):
        out.append((DELETE_COST, DELETE, node + 4))
        if (turn := turns[at]) != BAD:
            cut, own = TRUNCATED_COST * turn.isupper(), INITIALS.get(turn.lower())
            out.append((REROLE_COST + cut, REROLE, 4 * at + 4 + ahead))
            if own == ahead or own == SYSTEM and role == START:
                out.append((cut, KEEP, 4 * at + 4 + own))
    elif role in (START, ASSISTANT):
        out.append((0, "", 4 * at + 4))  # the end
    return out


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, the first in text order on ties.

    ``turns`` has a letter per turn.  Auctions start from every node, last
    positions first, and end where a path meets a node whose price has
    converged, so the work grows with the number of turns.
    """
    end = 4 * len(turns) + 4
    price, converged = [0] * (end + 1), bytearray(end + 1)
    converged[end] = 1
    for at in range(len(turns), -1, -1):
        for origin in range(4 * at, 4 * at + 4):
            path = [origin]
            while not converged[path[-1]]:
                node = path[-1]
                bid, onward = min((cost + price[target], target) for cost, _, target in arcs(turns, node))
                if price[node] < bid:  # too low: raise it, and go back to see whether the path still leads here
                    price[node] = bid
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(onward)
            for node in path:
                converged[node] = 1
    node, letters = START, []
    while node != end:
        letter, node = min((letter, target) for cost, letter, target in arcs(turns, node) if price[node] == cost + price[target])
        letters.append(letter)
    return price[START], "".join(letters)


_short_edits = lru_cache(100_000)(cheapest_edits)


def marked_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of copies and the letter of the first copy.

    A null role or text is one space.  A turn is blank without any sign but
    white space, a duplicate if an earlier turn has its role and text, and
    truncated if it does not end in a full stop, exclamation or question mark.
    The first of these counts.
    """
    told = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin(*INITIALS), initial).otherwise(F.lit("o"))
    letter = (F.when((last == "") | seen, F.lit(BAD)).when(last.isin(".", "!", "?"), known).otherwise(F.upper(known)))
    return (told.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
            .select("*", letter.alias("letter"), (last == "").alias("blank"), initial.alias("initial"),
                    F.md5("text").alias("tie")))


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows together and in order; equal turn numbers go by role and text hash."""
    return turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.col("turn").asc_nulls_first(), "role", "tie")


FAULTS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def conversation_faults(marked: DataFrame) -> DataFrame:
    """Per conversation: its faults and the letters and cost of its cheapest edits.

    ``marked`` are the rows of :func:`marked_turns`.  ``gaps`` counts turn
    numbers missing between the first and the last; ``illegal`` counts
    neighbours whose roles may not follow each other.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(map(_faults, groupby(record_rows(batches), itemgetter(0))), FAULTS)

    light = marked.select("conv_id", "turn", "initial", "letter", "blank", "copies", "role", "tie")
    return _in_order(light).mapInArrow(find, FAULTS)


def _faults(conversation: tuple[int, Iterable[tuple]]) -> tuple:
    """The row of one conversation, given its id and its turns in order."""
    conv_id, rows = conversation
    first = before = None
    blank = duplicate = truncated = illegal = numbers = 0
    role, letters = "", []
    for _, turn, initial, letter, is_blank, copies, *_ in rows:
        if turn is not None and turn != before:
            first, before, numbers = turn if first is None else first, turn, numbers + 1
        repeats = copies if letter == BAD else copies - 1
        blank, duplicate = (blank + copies, duplicate) if is_blank else (blank, duplicate + repeats)
        truncated += letter.isupper()
        illegal += copies - 1 + (bool(letters) and role + initial not in ("su", "ua", "au"))
        role = initial
        letters.append(letter + BAD * (copies - 1))
    turns = "".join(letters)
    cost, audit = (_short_edits if len(turns) <= SHORT else cheapest_edits)(turns)
    gaps = before - first + 1 - numbers if numbers else 0
    return conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit


REPAIRED = "conv_id long, position long, turn long, edit string, role string, text string"


def repaired_turns(marked: DataFrame, faults: DataFrame) -> DataFrame:
    """The turns of every conversation after its cheapest edits, in order within each partition.

    ``edit`` tells whether a turn was kept (K), given another role (R) or
    inserted (I); inserted turns have no number and an empty text.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = (turn for conversation in groupby(record_rows(batches), itemgetter(0)) for turn in _repair(conversation))
        return record_batches(told, REPAIRED, size=1000)

    texts = marked.select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text", "copies", "tie")
    plans = faults.select("conv_id", F.lit(0).alias("kind"), F.col("audit").alias("text"))
    both = texts.unionByName(plans, allowMissingColumns=True).select("conv_id", "turn", "role", "text", "copies", "kind", "tie")
    return _in_order(both, "kind").mapInArrow(repair, REPAIRED)


def _repair(conversation: tuple[int, Iterator[tuple]]) -> Iterator[tuple]:
    """Repaired turns of one conversation, whose first row holds the letters of its edits."""
    conv_id, rows = conversation
    edits = next(rows)[3]
    position, last = 0, START
    copies = ((turn, role, text) for _, turn, role, text, n, *_ in rows for _ in range(n))
    for edit in edits:
        turn, role, text = (None, None, "") if edit == INSERT else next(copies)
        if edit == DELETE:
            continue
        last = INITIALS[role[0]] if edit == KEEP else NEXT[last]
        yield conv_id, position, turn, edit, role if edit == KEEP else NAMES[last], text
        position += 1


DIGESTS = "conv_id long, repaired_sha256 string"


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns, written as ``role:text`` lines.

    ``repaired`` has the order of :func:`repaired_turns`, so its texts pass by one at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(map(_digest, groupby(record_rows(batches), itemgetter(0))),
                              DIGESTS)

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(digest, DIGESTS)


def _digest(conversation: tuple[int, Iterable[tuple]]) -> tuple[int, str]:
    conv_id, rows = conversation
    state = hashlib.sha256()
    for _, position, role, text in rows:
        state.update(f"{chr(10) if position else ''}{role}:{text}".encode())
    return conv_id, state.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and digest of the repaired text, for every conv_id of ``conversations``.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored.
    Turns without a conv_id form one conversation.  A conversation without
    turns has no faults, no edits and the digest of an empty text.
    """
    marked = staged(marked_turns(turns), "marked-turns")
    faults = staged(conversation_faults(marked), "conversation-faults")
    digests = conversation_digests(repaired_turns(marked, faults))
    every = (conversations.select(F.col("conv_id").cast("long")).distinct()
             .unionByName(faults, allowMissingColumns=True).unionByName(digests, allowMissingColumns=True))
    counts = [name for name in faults.columns if name not in ("conv_id", "audit")]
    return every.groupBy("conv_id").agg(
        *[F.coalesce(F.max(name), F.lit(0)).alias(name) for name in counts],
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
