"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from roadpulse.llm import conversation_repair as repair

FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
SPACE = " \t\n\x0b\x0c\r"


def repaired_by_hand(turns):
    """Faults, cost, edits and repaired turns of (role, text) pairs: every edit of every turn, keeping the best for each last role."""

    def keep_best(best, last, value):
        if last not in best or value < best[last]:
            best[last] = value

    def insert(best):
        for _ in range(3):
            for last, (cost, edits, kept) in list(best.items()):
                role = "assistant" if last == "u" else "user"
                keep_best(best, role[0], (cost + 5, edits + "I", (*kept, (role, ""))))
        return best

    seen, faults, best = set(), defaultdict(int), insert({"": (0, "", ())})
    for role, text in turns:
        bare = text.strip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        faults[fault] += 1
        after = {}
        for last, (cost, edits, kept) in best.items():
            keep_best(after, last, (cost + 2, edits + "D", kept))
            if fault in ("", "truncated"):
                other = "assistant" if last == "u" else "user"
                extra = 5 * (fault == "truncated")
                keep_best(after, other[0], (cost + 1 + extra, edits + "R", (*kept, (other, text))))
                if (last, role[:1]) in FOLLOWS:
                    keep_best(after, role[0], (cost + extra, edits + "K", (*kept, (role, text))))
        best = insert(after)
    cost, edits, kept = min(best[last] for last in ("", "a") if last in best)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits), list(kept)


def made_up(rng, turns):
    roles = ["user", "assistant"] * 4 + ["system", "tool", ""]
    return [(rng.choice(roles), rng.choice(["Yes.", "No!", "And then", " ", "", f"Why {rng.random()}?", f"Well {rng.random()}"])) for _ in range(turns)]


def test_repairs_match_a_plain_search(spark):
    rng = random.Random(11)
    conversations = {i: made_up(rng, rng.randint(1, 12)) for i in range(300)}
    conversations |= {1000: made_up(rng, 700), 1001: [("user", "Why?"), ("assistant", "So.")] * 200}  # longer than a piece
    rows = [(i, turn * 2, role, text, "x") for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, audit string").repartition(7)
    plans = repair.plan_repairs(turns)
    found = {r.conv_id: r for r in plans.collect()}
    kept = defaultdict(list)
    for r in repair.repair(turns, plans).collect():
        kept[r.conv_id].append((r.place, r.role, r.text))
    assert found.keys() == conversations.keys()
    for i, turns in conversations.items():
        r = found[i]
        expected, repaired = repaired_by_hand(turns)
        assert (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == expected, turns
        assert sorted(kept[i]) == [(place, *x) for place, x in enumerate(repaired)]
        assert r.gaps == len(turns) - 1


def test_pieces_join_to_the_same_repair_as_a_whole():
    rng = random.Random(3)
    for _ in range(50):
        turns = "".join(rng.choice("suaUAx-") for _ in range(150))
        cuts = sorted(rng.sample(range(1, 150), 99))
        pieces = [repair.repair_piece(turns[a:b]) for a, b in zip([0, *cuts], [*cuts, 150])]
        assert repair.join_pieces(pieces) == repair.repair_piece(turns)


def test_odd_conversations(spark):
    columns = "conv_id string, turn long, role string, text string"
    assert repair.repair_summary(spark.createDataFrame([], columns)).collect() == []
    rows = [(None, 1, "user", "Why?"), (None, 3, "assistant", "So."), ("a", None, None, None), ("b", 1, "user", "x" * 50_000 + "?")]
    rows += [("b", 2, "assistant", "So.")] * 3 + [("c", None, "user", "Why?"), ("c", None, "assistant", "So.")]
    got = {r.conv_id: r for r in repair.repair_summary(spark.createDataFrame(rows, columns)).collect()}
    assert {k: (r.gaps, r.audit) for k, r in got.items()} == {None: (1, "KK"), "a": (0, "D"), "b": (0, "KKDD"), "c": (0, "RR")}
    assert got["a"].repaired_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


@pytest.mark.parametrize("turns, edits", [("", ""), ("s", "D"), ("u", "D"), ("su", "RR"), ("uA", "DD"), ("us", "KR"), ("uaau", "KKRR")])
def test_cheapest_edits_of_short_conversations(turns, edits):
    best = repair.repair_piece(turns)[0]
    assert min(best[state] for state in repair.MAY_END if state in best)[1] == edits
