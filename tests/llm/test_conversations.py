"""Repair of conversations against a search over all audits.  All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest

from tessera.llm import conversations
from tessera.llm.conversations import Audit, Turn, cheapest_audit, precedes

SHAPE = re.compile(r"(s?(ua)+)?")


def every_audit(turns):
    """Cost and letters of each way to a legal conversation, with up to two inserted turns at a place."""
    places = [["", "u", "a", "ua", "au"]] * (len(turns) + 1)
    choices = [["D"] if t.removed else ["D", "K", "Ru", "Ra"] for t in turns]
    for edits in product(*choices):
        for new in product(*places):
            roles, audit, cost = new[0], "I" * len(new[0]), 5 * len("".join(new))
            for turn, edit, more in zip(turns, edits, new[1:]):
                roles += {"D": "", "K": turn.initial, "Ru": "u", "Ra": "a"}[edit] + more
                audit += edit[0] + "I" * len(more)
                cost += {"D": 2, "K": 0, "Ru": 1, "Ra": 1}[edit] + (5 if turn.truncated and edit != "D" else 0)
            if SHAPE.fullmatch(roles):
                yield cost, audit


def test_cheapest_audit_equals_all_audits():
    draw = random.Random(3)
    for _ in range(150):
        turns = [Turn(draw.choice("suuaax"), draw.random() < 0.15, draw.random() < 0.3) for _ in range(draw.randrange(4))]
        turns = [t._replace(truncated=t.truncated and not t.removed) for t in turns]
        assert cheapest_audit(turns) == min(every_audit(turns)), turns


def test_order_of_long_audits():
    draw = random.Random(4)
    nodes, texts = [Audit()], [""]
    for _ in range(3000):
        at = draw.randrange(max(0, len(nodes) - 5), len(nodes))
        letter = draw.choice("DK")
        if texts[at] + letter not in texts[-50:]:
            nodes.append(Audit(letter, nodes[at]))
            texts.append(texts[at] + letter)
    unique = {t: n for t, n in zip(texts, nodes)}
    assert all(str(n) == t for t, n in list(unique.items())[::100])
    for _ in range(3000):
        a, b = draw.choice(texts[-400:]), draw.choice(texts[-400:])
        if a != b and unique[a] in nodes and texts.count(a) == texts.count(b) == 1:
            assert precedes(unique[a], unique[b]) == (a < b)


ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", " \n"), (2, 5, "assistant", "It ends wi"),
    (3, None, None, None), (3, None, "user", "A question."),
    (4, 7, "assistant", "é 😀."), (4, None, "user", "Twice?"), (4, 9, "tool", "Result."),
    (None, 1, "user", "No id."),
]


@pytest.fixture(scope="module")
def repaired(spark):
    turns = spark.createDataFrame([(*r, 1, "x") for r in ROWS],
                                  "conv_id long, turn long, role string, text string, cost long, key string")
    ids = spark.createDataFrame([(1,), (5,), (5,), (2,)], "conv_id long")
    return {r.conv_id: r for r in conversations.repair(spark, turns, ids).collect()}


def line_hash(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repair_of_small_conversations(repaired):
    assert set(repaired) == {1, 2, 3, 4, 5, None}
    assert tuple(repaired[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", line_hash("system:Be brief.", "user:Hello?", "assistant:Hello."))
    # The copy and the blank turn have to go.  Deleting the other two costs less than an answer.
    assert tuple(repaired[2])[1:] == (3, 1, 1, 1, 2, 8, "DDDD", line_hash(""))
    assert tuple(repaired[3])[1:] == (0, 1, 0, 0, 1, 4, "DD", line_hash(""))
    assert tuple(repaired[4])[1:] == (1, 0, 0, 0, 1, 2, "KKD", line_hash("user:Twice?", "assistant:é 😀."))
    assert tuple(repaired[5])[1:] == (0, 0, 0, 0, 0, 0, "", line_hash(""))
    assert repaired[None].audit == "D"


def test_long_conversation_and_empty_table(spark):
    n = 4000
    rows = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(n)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    [row] = conversations.repair(spark, turns).collect()
    assert (row.cost, row.audit) == (0, "K" * n)
    assert row.repaired_sha256 == line_hash(*(f"{r}:{t}" for _, _, r, t in rows))
    assert conversations.repair(spark, turns.limit(0)).collect() == []
