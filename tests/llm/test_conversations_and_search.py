"""Prefix trie, conversation repair and neighbour search against plain rewrites of their rules, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import conversation_repair, nearest_products, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, key string, id int"


@pytest.fixture(scope="module")
def rows():
    """Made-up chats: shared openings, whole copies, repeated rows and turn numbers, nulls, one of 90 turns."""
    pick = random.Random(11)
    say = lambda i, j: (i, j, pick.choice(["user", "assistant"]), pick.choice(["hi", "yes.", "no", "what?"]))
    found = [(c, j, role, text) for c in range(40) for j, (role, text) in enumerate([("system", "be brief."), ("user", "hi."), ("assistant", "hello.")])]
    found += [say(c, j) for c in range(20, 60) for j in range(3, 3 + pick.randint(0, 4))]
    found += [say(70, j) for j in range(90)] + [say(71, j) for j in range(90)]
    found += [(80, None, "user", "late"), (80, None, None, None), (80, 1, "user", ""), (80, 1, "assistant", "b"), (80, 1, "assistant", "b"), (81, 4, "user", " \n "), (82, 2**40, "", "x. "), (None, 1, "user", "lost")]
    return [(*x, "clash", 7) for x in found]


@pytest.fixture(scope="module")
def chats(spark, rows):
    return spark.createDataFrame(rows, TURNS).repartition(3).cache()


def conversations(rows, null):
    found = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            found[c].append((turn is not None, turn or 0, null if role is None else role, null if text is None else text))
    return {c: [x[2:] for x in sorted(v)] for c, v in found.items()}


@pytest.mark.parametrize("shards", [1, 2, 7, 40])
def test_trie_nodes(chats, rows, shards):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in conversations(rows, "").items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
        ends[tuple(turns)].append(c)
    leaves, saved = Counter(), Counter()
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    want = {
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node], hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, m in members.items()
    }
    trie = prefix_trie.with_ends_digest(prefix_trie.sequence_trie(prefix_trie.turn_sequences(chats), shards))
    got = trie.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    assert Counter(map(tuple, got)) == Counter(want)


def test_trie_of_nothing_and_of_turnless_conversations(spark, chats):
    assert prefix_trie.with_ends_digest(prefix_trie.conversation_trie(chats.limit(0))).count() == 0
    empty = prefix_trie.turn_sequences(chats).select("conv_id", F.slice("turns", 1, 0).alias("turns"))
    (root,) = prefix_trie.with_ends_digest(prefix_trie.sequence_trie(empty, 5)).collect()
    ids = sorted(r.conv_id for r in empty.collect())
    assert (root.conv_id, root.depth, root.n_convs, root.n_children, root.n_leaves, root.saved_tokens) == (0, 0, len(ids), 0, 1, 0)
    assert root.ends_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def every_repair(turns):
    """All ways to a sound conversation with at most two inserted turns between others: (cost, audit, turns)."""
    new = [("I", 3, [(role, "")]) for role in ("user", "assistant")]
    inserts = [x for n in range(3) for x in itertools.product(new, repeat=n)]
    ways = [(0, "", [])]
    for (role, text), fault in zip(turns, faults(turns), strict=True):
        takes = [("D", 4, [])]
        if fault not in ("blank", "duplicate"):
            more = 3 * (fault == "truncated")
            takes += [("K", more, [(role, text)])] + [("R", 3 + more, [(x, text)]) for x in ("user", "assistant")]
        ways = [(c + sum(x[1] for x in way), a + "".join(x[0] for x in way), out + [y for x in way for y in x[2]]) for c, a, out in ways for way in ((*i, t) for i in inserts for t in takes)]
        ways = [w for w in ways if sound(w[2], whole=False)]
    ways = [(c + 3 * len(i), a + "I" * len(i), out + [x[2][0] for x in i]) for c, a, out in ways for i in inserts]
    return min(w for w in ways if sound(w[2], whole=True))


def sound(turns, whole):
    initials = "".join(role[:1] or "?" for role, _ in turns)
    pairs = initials.removeprefix("s")
    return all(x == "ua"[i % 2] for i, x in enumerate(pairs)) and (not whole or len(pairs) % 2 == 0 and (bool(pairs) or not initials))


def test_repairs_are_the_cheapest_of_all(spark):
    pick = random.Random(3)
    made = [(c, j, pick.choice(["user", "assistant", "system", "tool", ""]), pick.choice(["", "a", "b.", "c!", "d"])) for c in range(150) for j in range(pick.randint(1, 3))]
    got = conversation_repair.repair_conversations(spark.createDataFrame(made, "conv_id long, turn long, role string, text string")).collect()
    for r in got:
        turns = [x[2:] for x in made if x[0] == r.conv_id]
        assert (r.cost, r.audit, [tuple(x) for x in r.repaired]) == every_repair(turns), turns


def test_repair_of_odd_conversations(chats, rows):
    want = conversations(rows, " ")
    got = {r.conv_id: r for r in conversation_repair.repair_conversations(chats).collect()}
    assert set(got) == set(want)
    for c, turns in want.items():
        found = Counter(faults(turns))
        pairs = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
        assert (got[c].blank, got[c].duplicate, got[c].truncated, got[c].illegal) == (found["blank"], found["duplicate"], found["truncated"], pairs)
        repaired = [tuple(x) for x in got[c].repaired]
        assert sound(repaired, whole=True) and got[c].audit.count("I") + len(turns) == len(got[c].audit)
    assert (got[0].audit, got[0].gaps, got[80].gaps, got[82].gaps) == ("KKK", 0, 0, 0)
    assert conversation_repair.repair_conversations(chats.limit(0)).count() == 0
    assert conversation_repair.repair_conversations(chats.where("conv_id = 20 AND turn IN (0, 2)")).first().gaps == 1


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: copies, opposites, a crowd of near copies, other lengths, unusable ones, a repeated row."""
    rng = np.random.default_rng(5)
    found = [rng.normal(size=6) for _ in range(80)]
    found += [found[0]] * 5 + [-found[0]] + [found[1] + rng.normal(size=6) * 1e-5 for _ in range(60)]
    found = [np.float32(x).tolist() for x in found] + [[1.0, 2.0], [3.0, 1.0], [0.0] * 6, [], None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1e-42] * 6]
    made = [(i, x, 1, "clash") for i, x in enumerate(found)]
    return spark.createDataFrame([*made, made[10], (None, found[0], 1, "")], "vec_id long, embedding array<float>, label int, score string").repartition(3).cache()


@pytest.mark.parametrize("blocks", [(8192, 16384), (9, 13)])
def test_neighbours_by_product(vectors, monkeypatch, blocks):
    for name, value in zip(("QUERY_ROWS", "CANDIDATE_ROWS"), blocks, strict=True):
        monkeypatch.setattr(nearest_products, name, value)
    rows = {r.vec_id: np.array(r.embedding, float) for r in vectors.collect() if r.vec_id is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    got = defaultdict(list)
    for r in nearest_products.nearest_by_product(vectors, F.col("vec_id") % 4 == 0, 7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    for q, x in rows.items():
        if q % 4 == 0:
            order = sorted((-float((x * y).sum()), i) for i, y in rows.items() if i != q and len(y) == len(x))[:7]
            assert got.pop(q) == [(n, i, -s) for n, (s, i) in enumerate(order, 1)]
    assert not got
    assert nearest_products.nearest_by_product(vectors.limit(0), F.col("vec_id") % 4 == 0).count() == 0


def test_rounding_never_hides_a_product():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(200, 64)) * rng.lognormal(sigma=3, size=(200, 1)), rng.standard_cauchy(size=(300, 64))
    about, off = nearest_products.product_bounds(nearest_products.rounded(a), nearest_products.rounded(b))
    assert (np.abs(a @ b.T - about) <= off).all()


def test_tiles_are_merged(monkeypatch):
    rng = np.random.default_rng(2)
    queries, vectors, ids = rng.normal(size=(11, 8)), rng.normal(size=(90, 8)), np.arange(90)
    whole = nearest_products._best(queries, np.arange(11), vectors, ids, 6)
    monkeypatch.setattr(nearest_products, "TILE", (4, 5))
    assert nearest_products._best(queries, np.arange(11), vectors, ids, 6) == whole
    assert whole[3] == sorted((-float((queries[3] * v).sum()), i) for i, v in enumerate(vectors) if i != 3)[:6]
