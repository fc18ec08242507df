"""Conversation repair against a search over all edits; all turns are made up."""

import random
from hashlib import sha256

import pytest

from linkrank.llm.conversation_repair import examine, faults, repair, repair_conversations, repaired_turns

# State of the target read so far -> letters that may follow.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(initials, found):
    """The best (cost, edits) over all ways, by a search from the front that knows no targets or bands."""
    best = {(0, ""): (0, "")}
    for turn in range(len(initials) + 1):
        for _ in range(len(initials) + 3):  # insertions before this turn
            for (at, state), (cost, edits) in list(best.items()):
                if at == turn:
                    for letter in NEXT[state].replace("s", ""):
                        new = (cost + 5, edits + "I")
                        best[at, letter] = min(best.get((at, letter), new), new)
        if turn == len(initials):
            break
        for (at, state), (cost, edits) in list(best.items()):
            if at != turn:
                continue
            moves = [(state, 2, "D")]
            if found[turn] not in "bd":
                late = 5 * (found[turn] == "t")
                moves += [(x, late, "K") for x in NEXT[state] if x == initials[turn]]
                moves += [(x, late + 1, "R") for x in NEXT[state] if x in "ua"]
            for letter, price, edit in moves:
                new = (cost + price, edits + edit)
                best[turn + 1, letter] = min(best.get((turn + 1, letter), new), new)
    return min(best[len(initials), state] for state in ("", "a") if (len(initials), state) in best)


@pytest.mark.parametrize("seed", range(6))
def test_repairs_are_the_cheapest(seed):
    rng = random.Random(seed)
    for _ in range(400):
        n = rng.randrange(0, 14)
        initials = [rng.choice("uuuaaas x"[: rng.choice((6, 9))]) for _ in range(n)]
        found = "".join(rng.choice("......tbd") for _ in range(n))
        assert repair(initials, found) == cheapest(initials, found)


def test_a_long_conversation(seed=3):
    rng = random.Random(seed)
    initials = [x for _ in range(150) for x in "ua" if rng.random() < 0.9]
    found = "".join(rng.choice("." * 12 + "tbd") for _ in initials)
    assert repair(initials, found) == cheapest(initials, found)


def test_faults_and_repaired_turns():
    roles = ["system", "user", "user", "user", "assistant"]
    texts = ["Be kind.", "Hi!", "Hi!", " \t", "Hello"]
    assert faults(roles, texts) == "..dbt"
    assert repaired_turns(roles, texts, "KKDDK") == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello")]
    assert repaired_turns(["bot"], ["x."], "RI") == [("user", "x."), ("assistant", "")]


def test_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 3, "assistant", "Hello."), (1, None, "system", "Short."),
        (2, 0, None, None), (2, 0, "user", "x"), (3, None, "user", "a."), (3, None, "user", "a."), (4, 7, "assistant", "b."),
        (4, 8, "user", "c." * 200_000),
    ]
    got = {r.conv_id: tuple(r)[1:] for r in
           repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert got[1] == (2, 0, 0, 0, 0, 0, "KKK", digest("system:Short.\nuser:Hi.\nassistant:Hello."))
    assert got[2] == (0, 1, 0, 1, 1, 4, "DD", digest(""))
    assert got[3] == (0, 0, 1, 0, 1, 4, "DD", digest(""))
    assert got[4] == (0, 0, 0, 0, 0, 2, "RR", digest("user:b.\nassistant:" + "c." * 200_000))
    assert examine([1, 1], ["user", "user"], ["a.", "b."])[:6] == (0, 0, 0, 0, 1, 1)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(empty).count() == 0
