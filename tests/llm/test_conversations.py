"""Conversation repair and the prefix trie against slow versions, on made-up turns."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import pytest

from dialwise.llm import prefix_trie, repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, block string, edit int"


def made_up_turns(spark, seed=3):
    """Short random conversations, one long one, and rows with nulls, repeats and equal turn numbers."""
    rng = random.Random(seed)
    roles, texts = ["system", "user", "assistant", "tool"], ["Yes.", "No", "a b!", " ", "", "Why?\n", "x" * 90]
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 7)):
            rows.append((conv, turn, rng.choice(roles[: 3 + conv % 2]), rng.choice(texts)))
    rows += [(7000, t, rng.choice(roles), f"{t % 11} {rng.choice(texts)}") for t in range(40)]
    rows += [(8000, None, "user", "Hi."), (8000, None, None, None), (8000, 2, "user", "Hi."), (8000, 2, "assistant", "Hi.")]
    rows += [(8000, 2, "assistant", "Hi.")] * 2
    rng.shuffle(rows)
    return spark.createDataFrame([(*r, "b", 1) for r in rows], SCHEMA)


def in_order(turns):
    found = defaultdict(list)
    for r in turns.collect():
        found[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", (r.text or "")[:64], hashlib.sha256((r.text or "").encode()).digest(), r.text or ""))
    return {c: [(t[2], t[5]) for t in sorted(rows)] for c, rows in found.items()}


def cheapest(rows):
    """(cost, audit, turns left), by trying edits in order of cost and audit."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, initials, left = heapq.heappop(heap)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(left)
        if (i, initials[-1:]) in done:
            continue
        done.add((i, initials[-1:]))
        new = "a" if initials[-1:] == "u" else "u"
        name = {"u": "user", "a": "assistant"}[new]
        heapq.heappush(heap, (cost + 3, audit + "I", i, initials + new, left + ((name, ""),)))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, initials, left))
            if fault in (None, "truncated"):
                more = cost + 3 * (fault is not None)
                heapq.heappush(heap, (more + 3, audit + "R", i + 1, initials + new, left + ((name, text),)))
                if role[:1] == new or (role[:1] == "s" and not initials):
                    heapq.heappush(heap, (more, audit + "K", i + 1, initials + role[:1], left + ((role, text),)))


@pytest.mark.parametrize("block_turns", [2, 5, 1000])
def test_repairs_are_the_least_cheapest(spark, block_turns):
    turns = made_up_turns(spark)
    repaired, report = repair.repair_conversations(turns, block_turns)
    left = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.position, r.part)):
        left[r.conv_id].append((r.role, r.text))
    found = {r.conv_id: r for r in report.collect()}
    expected = in_order(turns)
    assert set(found) == set(expected)
    for conv, rows in expected.items():
        seen, marked = set(), []
        for role, text in rows:
            solid = re.sub(r"[\x20\x09-\x0d]+", "", text)
            fault = "blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated"
            seen.add((role, text))
            marked.append((role, text, fault))
        cost, audit, turns_left = cheapest(marked)
        row = found[conv]
        assert (row.cost, row.audit, left[conv]) == (cost, audit, turns_left)
        faults = Counter(m[2] for m in marked)
        assert (row.blank, row.duplicate, row.truncated) == (faults["blank"], faults["duplicate"], faults["truncated"])
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(marked, marked[1:])]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
    assert found[8000].gaps == 0


@pytest.mark.parametrize("block_turns", [3, 1000])
def test_trie_equals_a_slow_one(spark, block_turns):
    turns = made_up_turns(spark)
    ids = spark.createDataFrame([(c,) for c in (0, 9000, 9000, 9001)], "conv_id bigint")
    convs = in_order(turns) | {9000: [], 9001: []}
    nodes = defaultdict(list)
    for conv, rows in convs.items():
        for d in range(len(rows) + 1):
            nodes[tuple(rows[:d])].append(conv)
    children = Counter(n[:-1] for n in nodes if n)
    leaves, saved = Counter(), Counter()
    for node, members in nodes.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(members) - 1) * words
            leaves[node[:d]] += not children[node]
    expected = {
        (min(members), len(node)): (
            min(nodes[node[:-1]]) if node else None, len(members), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(members) if len(convs[c]) == len(node)).encode()).hexdigest(),
        )
        for node, members in nodes.items()
    }
    rows = prefix_trie.prefix_trie(turns, ids, block_turns).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == expected and len(rows) == len(expected)


def test_no_conversations_give_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    repaired, report = repair.repair_conversations(nothing)
    assert repaired.isEmpty() and report.isEmpty()
    assert prefix_trie.prefix_trie(nothing).isEmpty()
