"""Repeated passages, manifests and prefix trees against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from gaugeflow.llm.manifest import build_manifest, folded_root, proof_digest, row_digest
from gaugeflow.llm.prefix_tree import gather_turns, prefix_tree
from gaugeflow.llm.repeats import remove_repeats


def plain_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """What is left of each text, by comparing every passage with all earlier documents."""
    held = defaultdict(set)
    split = [(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows]
    for doc_id, words in split:
        for at in range(len(words) - length + 1):
            if doc_id is not None:
                held[tuple(words[at:at + length])].add(doc_id)
    found = []
    for doc_id, words in split:
        covered = set()
        for at in range(len(words) - length + 1):
            if doc_id is not None and min(held[tuple(words[at:at + length])]) < doc_id:
                covered.update(range(at, at + length))
        found.append((doc_id, len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered)))
    return found


@pytest.mark.parametrize("length", [1, 2, 7, 12])
def test_repeats_are_those_of_all_passages(spark, length):
    choose = random.Random(length)
    shared = [" ".join(choose.choices("abcdefgh", k=choose.randint(5, 40))) for _ in range(4)]
    rows = [(i, choose.choice([" ", "\n", " "]).join(choose.choices([*shared, *"xyzé"], k=choose.randint(0, 6)))) for i in range(60)]
    rows += [(None, shared[0]), (3, shared[1]), (3, shared[1]), (-5, shared[2]), (70, None), (71, ""), (72, "a " * 5000), (73, "x" * 100_000)]
    docs = spark.createDataFrame([(*row, "kept") for row in rows], "doc_id long, text string, repeats string")
    found = [(r["doc_id"], r["n_words"], sum(p["length"] for p in r["repeats"]), r["kept"]) for r in remove_repeats(docs, length).collect()]
    assert sorted(map(str, found)) == sorted(map(str, plain_repeats(rows, length)))
    assert remove_repeats(docs.limit(0), length).count() == 0


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple]]]:
    """The top of a tree and the digests before and after each leaf's path."""
    paths, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[at:at + 8] for at in range(0, len(nodes), 8)]
        for run in runs:
            for place, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append(("".join(d for d, _ in run[:place]), "".join(d for d, _ in run[place + 1:])))
        nodes = [(sha(*(d for d, _ in run)), [leaf for _, below in run for leaf in below]) for run in runs]
    return nodes[0][0], paths


def test_manifest_is_that_of_plain_trees(spark):
    groups = {None: 3, "": 1, "a": 8, "b": 9, "é": 150, "z": 1, **{f"g{n}": 2 for n in range(8)}}
    rows = [(i, name, "text" if i % 7 else None) for name, size in groups.items() for i in range(size)]
    rows += [(None, "a", "text"), (1, "a", "text"), (1, "a", "text")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, lang string, text string, size string")
    found = build_manifest(docs.withColumn("leaf", row_digest("doc_id", "text")), "lang", "doc_id").select(
        "lang", "doc_id", "size", "leaf", "subroot", "root", "path", folded_root("leaf").alias("folded"), proof_digest().alias("proof")).collect()

    def digest(row: tuple) -> str:
        return sha(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in (row[0], row[2])))

    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    members = {name: sorted((row[0] is not None, row[0] or 0, digest(row)) for row in rows if row[1] == name) for name in names}
    trees = {name: plain_tree([leaf for *_, leaf in members[name]]) for name in names}
    root, crown = plain_tree([trees[name][0] for name in names])
    want = [(name, leaf, trees[name][0], root, path + above) for name, above in zip(names, crown)
            for (*_, leaf), path in zip(members[name], trees[name][1])]
    assert sorted(map(str, want)) == sorted(str((r["lang"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]])) for r in found)
    assert all(r["folded"] == root and r["size"] == "x" and r["proof"] == sha(*(d for step in r["path"] for d in step)) for r in found)
    assert build_manifest(docs.limit(0).withColumn("leaf", row_digest("doc_id")), "lang", "doc_id").count() == 0


def plain_prefixes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Every node of the prefix tree, from lists of the conversations that begin with it."""
    members, children, sums = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in sorted(members, key=len, reverse=True):
        if node:
            children[node[:-1]].append(node)
        words = len(node[-1][1].split()) if node else 0
        below = [sums[child] for child in children[node]]
        sums[node] = sum(n for n, _ in below) or 1, sum(s for _, s in below) + (len(members[node]) - 1) * words
    return [(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), *sums[node],
             sha(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)))) for node, convs in members.items()]


@pytest.mark.parametrize("shard_turns", [100_000, 900, 60])
def test_prefix_tree_is_the_same_in_any_number_of_shards(spark, shard_turns):
    # Made-up turns; a third of the conversations are alike, and one is very long.
    choose = random.Random(13)
    turns = [("user", "a b"), ("user", "c"), ("assistant", "a b"), ("assistant", "")]
    conversations = {c - 5: choose.choices(turns, k=choose.randint(0, 5)) if c % 3 else turns[:3] for c in range(300)}
    conversations[900] = turns * 20
    rows = spark.createDataFrame([*conversations.items()], "conv_id long, turns array<struct<role: string, text: string>>")
    found = prefix_tree(rows.withColumn("depth", rows.conv_id), shard_turns).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_prefixes(conversations)))


def test_turns_are_gathered_in_order(spark):
    # Made-up turns with nulls, a repeated row and another column.
    rows = [(1, 2, "user", "c", 0), (1, None, None, "a", 0), (1, 1, "user", None, 0), (1, 2, "user", "c", 0), (None, 1, "user", "x", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    assert [(r["conv_id"], [tuple(t) for t in r["turns"]]) for r in gather_turns(table).collect()] == [
        (1, [("", "a"), ("user", ""), ("user", "c"), ("user", "c")])]
    assert prefix_tree(gather_turns(table.limit(0))).count() == 0
