"""Prefix tries, Merkle proofs and set similarity against plain restatements, on made-up data."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import conversation_trie, merkle_manifest, minhash_dedup


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(int)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1].encode()) if node else 0
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children.get(node, 0), leaves[node], saved[node], hashlib.sha256(ends(node).encode()).hexdigest()) for node, m in members.items())


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_trie_of_short_long_and_repeated_conversations(spark):
    dice = random.Random(11)
    # Made-up turns: few different ones, so that beginnings are shared over several blocks.
    turn = lambda: (dice.choice(["user", "assistant"]), dice.choice(["", "é", "long answer"]))
    start = [turn() for _ in range(40)]
    conversations = {c: start[: dice.choice([0, 1, 7, 8, 9, 16, 17, 40])] + [turn() for _ in range(dice.choice([0, 0, 1, 2, 20]))] for c in range(-3, 150)}
    conversations |= {1 << 40: [], 5: [("", "")]}
    rows = [(c, [{"role": role or None, "text": text or None} for role, text in turns]) for c, turns in conversations.items()]
    table = spark.createDataFrame([*rows, (None, rows[0][1])], "conv_id long, turns array<struct<role:string,text:string>>")
    assert rows_of(conversation_trie.prefix_trie(table)) == plain_trie(conversations)
    assert conversation_trie.prefix_trie(table.limit(0)).collect() == []


def test_ids_of_many_conversations_are_hashed_in_order(spark):
    table = spark.range(40_000).selectExpr("id * 3 AS conv_id", "array(named_struct('role', 'user', 'text', 'hi')) AS turns")
    got = {row.depth: row for row in conversation_trie.prefix_trie(table).collect()}
    assert got[1].n_convs == 40_000 and got[1].saved_tokens == 2 * 39_999
    assert got[1].ends_sha256 == hashlib.sha256(",".join(str(3 * i) for i in range(40_000)).encode()).hexdigest()


def test_turns_are_gathered_in_order(spark):
    turns = spark.createDataFrame([(1, 2, "b", "2"), (1, None, None, "0"), (1, 1, "a", None), (1, 2, "b", "2")], "conv_id long, turn long, role string, text string")
    assert [tuple(t) for t in conversation_trie.gather_turns(turns).first().turns] == [("", "0"), ("a", ""), ("b", "2"), ("b", "2")]


def combined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_proofs(nodes):
    """The root over the nodes, and what stands around each one's path."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, places):
            run = nodes[i // 3 * 3 : i // 3 * 3 + 3]
            path.append(("".join(run[: i % 3]), "".join(run[i % 3 + 1 :])))
        nodes, places = [combined(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in places]
    return nodes[0], paths


def test_proofs_of_small_and_large_sources(spark):
    # One source is larger than a block, others have one to five records.
    records = [(i, source, combined(str(i)), combined(str(i) + "x" * (i % 7 == 0))) for source, ids in ((None, range(5)), ("a", [9]), ("b", [7, 8]), ("é", range(10, 14)), ("large", range(20, 20 + merkle_manifest.BLOCK + 30))) for i in ids]
    got = {row.id: row for row in merkle_manifest.prove(spark.createDataFrame(records, "id long, source string, leaf string, claimed string")).collect()}
    sources = sorted({source for _, source, _, _ in records}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {source: plain_proofs([leaf for _, s, leaf, _ in records if s == source]) for source in sources}
    root, tops = plain_proofs([trees[source][0] for source in sources])
    assert len(got) == len(records)
    for source, top in zip(sources, tops):
        for (i, _, leaf, claimed), path in zip((r for r in records if r[1] == source), trees[source][1]):
            row, node = got[i], claimed
            for before, after in path + top:
                node = combined(before, node, after)
            assert (row.subroot, row.root, row.folded_root, row.verified) == (trees[source][0], root, node, i % 7 != 0)
            assert row.proof_sha256 == combined(*(text for pair in path + top for text in pair))


@pytest.mark.parametrize("size", [1, 2, 3, 4, 10, 28, 81])
def test_missing_nodes_are_enough_and_needed(size):
    dice = random.Random(size)
    for _ in range(20):
        chosen = dice.sample(range(size), dice.randint(1, size))
        missing = merkle_manifest.missing_nodes(chosen, size)
        levels, n = [], size
        while n > 1:
            levels, n = [*levels, n], -(-n // 3)
        below = lambda level, i: set(range(i * 3**level, min((i + 1) * 3**level, size)))
        covered = [below(level, i) for level, i in missing]
        # With the chosen leaves they make up the tree, each leaf once, by the largest subtrees without a chosen one.
        assert sum(map(len, covered)) + len(chosen) == size and set().union(chosen, *covered) == set(range(size))
        assert all(level + 1 == len(levels) or below(level + 1, i // 3) & set(chosen) for level, i in missing)


def test_record_hash_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), (None, "b"), ("-", "b")], "x string, y string")
    got = [row[0] for row in rows.select(merkle_manifest.record_hash(rows.x, rows.y)).collect()]
    assert got == [combined("1:a1:b"), combined("2:ab0:"), combined("-1:b"), combined("1:-1:b")]


def plain_components(texts, width, percent):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    least = {i: i for i in texts}
    for _ in texts:
        moved = False
        for i in texts:
            for j in texts:
                if least[j] < least[i] and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    least[i], moved = least[j], True
        if not moved:
            return {i: (len(sets[i]), least[i]) for i in texts}


def test_near_duplicates_equal_comparing_all_pairs(spark, documents):
    dice = random.Random(12)
    words = lambda n: ["".join(dice.choices("abcdé", k=5)) for _ in range(n)]
    texts, shared = [None, "", " \n", "one", "One", "one two", "one two three four", "one two three four five"], words(60)
    for n in (30, 120):
        base = words(n)
        for _ in range(30):  # made-up near copies around the limit
            copy = list(base)
            for _ in range(dice.randint(0, 4)):
                copy[dice.randrange(n)] = "changed" + str(dice.randrange(3))
            texts.append(" ".join(copy))
    texts += [" ".join(words(30) + shared + words(30)) for _ in range(30)]
    got = {row.id: (row.n_shingles, row.component_id) for row in minhash_dedup.near_duplicates(documents(texts), width=4).collect()}
    assert got == plain_components(dict(enumerate(texts)), 4, 80)


def test_dense_and_branching_nodes(spark, documents, monkeypatch):
    # Small limits, so that few texts fill several blocks.
    monkeypatch.setattr(minhash_dedup, "NODE", 8)
    monkeypatch.setattr(minhash_dedup, "BLOCK", 16)
    monkeypatch.setattr(minhash_dedup, "HUBS", 4)
    dice = random.Random(13)
    base, texts = [f"w{i}" for i in range(100)], []
    for i in range(90):
        copy = list(base)
        copy[dice.randrange(100)] = f"changed{i}"
        texts.append(" ".join(copy))
    got = {row.component_id for row in minhash_dedup.near_duplicates(documents(texts)).collect()}
    assert got == {0}


def test_near_duplicates_of_odd_and_no_rows(odd):
    assert len(minhash_dedup.near_duplicates(odd).collect()) == odd.count()
    assert minhash_dedup.near_duplicates(odd.limit(0)).collect() == []


def test_pairs_among_texts_with_a_long_common_part(spark, documents, monkeypatch):
    # Small limits, so that few texts fill several blocks.
    monkeypatch.setattr(minhash_dedup, "BLOCK", 4)
    monkeypatch.setattr(minhash_dedup, "HUBS", 0)
    texts, common = [], [f"w{i}" for i in range(70)]
    for i in range(100):  # made-up pairs: just alike enough within a pair, not between pairs
        both = common + [f"both{i}x{k}" for k in range(13)]
        texts += [" ".join(both + [f"{side}{i}x{k}" for k in range(10)]) for side in ("left", "right")]
    got = {row.id: row.component_id for row in minhash_dedup.near_duplicates(documents(texts), width=4).collect()}
    assert got == {i: i - i % 2 for i in range(200)}


def test_texts_that_only_share_a_passage_are_not_compared_whole(spark, documents, monkeypatch):
    compared, exact_links = [], minhash_dedup.exact_links

    def counted(texts, width, percent):
        compared.append(sorted(row.text for row in texts.select("text").collect()))
        return exact_links(texts, width, percent)

    monkeypatch.setattr(minhash_dedup, "exact_links", counted)
    texts = []
    for i in range(40):  # made-up pairs with a passage in common, a quarter of each text
        passage = [f"both{i}x{k}" for k in range(60)]
        texts += [" ".join([f"{side}{i}x{k}" for k in range(180)] + passage) for side in ("left", "right")]
    texts.append(texts[0] + " and some more")
    got = {row.id: row.component_id for row in minhash_dedup.near_duplicates(documents(texts), width=4).collect()}
    assert got == {i: i for i in range(80)} | {80: 0}
    assert compared == [[texts[0], texts[80]]]


@pytest.mark.parametrize("most_bits", [1 << 16, 256])
def test_parity_marks_never_part_sets_more_than_they_differ(monkeypatch, most_bits):
    monkeypatch.setattr(minhash_dedup, "MARK_BITS", (64, most_bits))
    dice = random.Random(17)
    words = [f"w{i}" for i in range(1500)]
    texts = [" ".join(words[start : start + n]) for n in (1, 3, 50, 64, 65, 300, 1200) for start in (0, dice.randrange(9), dice.randrange(300))]
    data, offsets = "".join(texts).encode(), np.cumsum([0, *map(len, texts)])
    sets = minhash_dedup.ShingleSets(np.frombuffer(data, np.uint8), offsets, 4)
    own = [set(sets.values[start:end].tolist()) for start, end in zip(sets.first, sets.first[1:])]
    a, b = (places.ravel() for places in np.indices((len(texts), len(texts))))
    least = minhash_dedup.least_differences(pa.array(sets.parities(), pa.binary()))(a, b)
    real = np.array([len(own[i] ^ own[j]) for i, j in zip(a, b)])
    assert (least <= real).all() and (least % 2 == real % 2).all()
    assert (least[(real > 0) & (real < 9)] > 0).any()
