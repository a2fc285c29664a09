"""Cheapest repairs against a search of all edits, on made-up conversations."""

import hashlib
import random
import re
from functools import cache

import pytest

from storemix.llm import conversations

TURNS = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")


def all_edits(rows):
    """Cheapest (cost, letters, repaired turns) of (role, text, fault) rows, found by trying every edit at every turn."""
    @cache
    def rest(at, last, inserted=0):
        """Best edits from turn ``at`` on, after a turn with the initial ``last``."""
        out = [(0, "", ())] if at == len(rows) and last in ("", "a") else []

        def add(letter, price, then, *turn):
            cost, letters, turns = then
            out.append((cost + price, letter + letters, (*turn, *turns)))

        follows = lambda role: last + role[:1] in ("s", "u", "su", "ua", "au")
        for role in ("user", "assistant"):
            if inserted < 3 and follows(role):
                add("I", 2, rest(at, role[0], inserted + 1), (role, ""))
        if at < len(rows):
            role, text, fault = rows[at]
            add("D", 3, rest(at + 1, last))
            for letter, new, price in [("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)]:
                if fault not in ("blank", "duplicate") and follows(new):
                    add(letter, price + (fault == "truncated"), rest(at + 1, new[0]), (new, text))
        return min(out, default=(10 ** 6, "", ()))

    return rest(0, "")


def expected(turns):
    """The report of one conversation's (turn, role, text) rows, in order."""
    rows, seen = [], set()
    for _, role, text in turns:
        role, text = (" " if v is None else v for v in (role, text))
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {t for t, *_ in turns if t is not None}
    cost, letters, repaired = all_edits(tuple(rows))
    assert SOUND.fullmatch("".join(role[0] for role, _ in repaired))
    count = lambda fault: sum(f == fault for *_, f in rows)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, count("blank"), count("duplicate"), count("truncated"),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, letters,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())


def made_up_turns(seed, count):
    rng = random.Random(seed)
    return [(2 * n + rng.randrange(2), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
             rng.choice(["Yes.", "No!", "cut", " \n", "", "Why? ", None, f"own {n}.", f"own {n}"])) for n in range(count)]


@pytest.mark.parametrize("seed", range(3))
def test_repairs_equal_a_search_of_all_edits(spark, seed):
    told = {i: made_up_turns(100 * seed + i, i % 12) for i in range(60)} | {1000: made_up_turns(seed, 200)}
    told |= {2000: [(None, "user", "One."), (3, "assistant", "Two."), (3, "assistant", "Two."), (9, "user", "Three")]}
    rows = [(i, *turn) for i, turns in told.items() for turn in turns]
    random.Random(seed).shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as copies", "2 as letter", "3 as kind")
    got = {r[0]: tuple(r)[1:] for r in conversations.repair_report(turns, spark.createDataFrame([(i,) for i in told], "conv_id int")).collect()}
    assert got == {i: expected(turns) for i, turns in told.items()}


def test_repaired_turns_tell_their_edits(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "Anyone?"), (1, 3, "user", "")]
    marked = conversations.marked_turns(spark.createDataFrame(rows, TURNS))
    repaired = conversations.repaired_turns(marked, conversations.conversation_faults(marked)).collect()
    # As cheap as a new turn before "Hello.": the edits that come first in text order win.
    assert [tuple(r) for r in repaired] == [
        (1, 0, 0, "K", "system", "Be kind."), (1, 1, 1, "R", "user", "Hello."), (1, 2, 2, "K", "assistant", "Anyone?")]


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversations.repair_report(none, none).count() == 0
    [row] = conversations.repair_report(none, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert row.audit == "" and row.cost == 0 and row.repaired_sha256 == hashlib.sha256(b"").hexdigest()
