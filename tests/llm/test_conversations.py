"""Conversation repair against a search through all edit sequences. All turns here are made up for the tests."""

from __future__ import annotations

import random
import re

from candela.llm.conversations import Edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """(cost, audit, lines) by trying every edit sequence with up to two insertions before each turn."""
    seen, best = set(), None

    def follow(at, cost, audit, kept, added):
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(k[:1] for k in kept)):
            best = min(x for x in (best, (cost, audit, kept)) if x)
        if added < 2:
            for role in ("user", "assistant"):
                if re.fullmatch("s?(ua)*u?", "".join(k[:1] for k in (*kept, role))):
                    follow(at, cost + 5, audit + "I", (*kept, f"{role}:"), added + 1)
        if at < len(turns):
            role, text, fault = turns[at]
            follow(at + 1, cost + 2, audit + "D", kept, 0)
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                follow(at + 1, cost, audit + "K", (*kept, f"{role}:{text}"), 0)
                for new in ("user", "assistant"):
                    follow(at + 1, cost + 1, audit + "R", (*kept, f"{new}:{text}"), 0)

    faults = []
    for role, text in turns:
        stripped = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not stripped else "duplicate" if (role, text) in seen else None if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    turns = [(*turn, fault) for turn, fault in zip(turns, faults, strict=True)]
    follow(0, 0, "", (), 0)
    return best[0], best[1], "\n".join(best[2]), faults


def test_equals_trying_all_edits_whole_and_in_parts(spark):
    pick = random.Random(5)
    talks = {c: [(pick.choice(["system", "user", "user", "assistant", "assistant", "tool", " "]),
                  pick.choice(["Yes.", "No!", "cut", "", "Why?", f"Line {pick.random()}."])) for _ in range(pick.randint(1, 6))] for c in range(120)}
    rows = [(c, 2 * t if t else None, *turn) for c, turns in talks.items() for t, turn in enumerate(turns)]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    for part_turns in (2000, 5):
        found = {r.conv_id: r for r in repair_conversations(table, part_turns).collect()}
        assert len(found) == len(talks)
        for c, turns in talks.items():
            cost, audit, repaired, faults = cheapest(turns)
            r = found[c]
            assert (r.cost, r.audit, r.repaired) == (cost, audit, repaired), turns
            assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
            initials = [role[:1] for role, _ in turns]
            assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            assert r.gaps == max(0, len(turns) - 2)


def test_sequences_compare_as_their_texts():
    pick = random.Random(3)
    nodes = [Edits()]
    for _ in range(400):
        prefix = pick.choice(nodes[-40:])
        if not any(n.up and n.up[0] is prefix for n in nodes):
            nodes += [Edits(prefix, e) for e in "DIKR"]
    for _ in range(3000):
        a, b = pick.choice(nodes), pick.choice(nodes)
        assert (a < b) == (str(a) < str(b))


def test_odd_rows_and_an_empty_table(spark):
    rows = [(1, None, None, None), (1, None, "user", "Hello."), (None, 1, "user", "Lost."), (2, 7, "user", "Hi."), (2, 7, "user", "Hi."), (2, 8, "assistant", "Bye.")]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {1, 2}
    assert (found[1].blank, found[1].gaps, found[1].audit, found[1].repaired) == (1, 0, "DD", "")
    assert (found[2].duplicate, found[2].audit, found[2].repaired) == (1, "KDK", "user:Hi.\nassistant:Bye.")
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_very_long_conversation(spark):
    rows = [(9, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(6000) if t != 3001]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert (found.gaps, found.illegal, found.cost, len(found.audit)) == (1, 1, 2, len(rows))
