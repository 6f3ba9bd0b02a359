"""The manifest against hash trees built in plain Python, on rows made up for these tests."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayloom.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, steps string, tree string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    i, text, lang, source, n_chars = row[:5]
    values = [i, source, lang, None if n_chars is None else n_chars + more, text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root, and for each leaf its siblings as (left, right)."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, k in zip(proofs, at):
            proof.append((nodes[k - 1], "") if k & 1 else ("", nodes[k + 1] if k + 1 < len(nodes) else ""))
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [k // 2 for k in at]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([leaf(r) for r in groups[name]]) for name in names]
    root, upper = tree([sub for sub, _ in trees])
    out = []
    for name, (sub, proofs), above in zip(names, trees, upper):
        for row, proof in zip(groups[name], proofs):
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            node = leaf(row, 1 if changed else 0)
            for left, right in proof + above:
                node = digest(left, node, right)
            siblings = digest(*(a + b for a, b in proof + above))
            out.append((row[0], leaf(row), sub, root, siblings, node, node == root))
    return out


@pytest.fixture(params=[1, 2, 10])
def block_height(request, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK_HEIGHT", request.param)
    return request.param


def save(spark, rows, folder):
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_addresses_fill_the_tree_and_keep_subtrees_together():
    for height in range(9):
        places = merkle._levels(height)
        assert sorted(np.concatenate(places)) == list(range((2 << height) - 1))
    # A tree of four levels: the upper two, then each lower tree with its root first.
    assert [x.tolist() for x in merkle._levels(3)] == [[4, 5, 7, 8, 10, 11, 13, 14], [3, 6, 9, 12], [1, 2], [0]]


def test_documents_are_verified_against_one_root(spark, tmp_path):
    sizes = {None: 1, "": 2, "en": 37, "de": 5, "z": 1, "é": 8}
    rows = []
    for lang, size in sizes.items():
        for _ in range(size):
            i = len(rows)
            rows.append((i * 3 % 101, [None, "", "téxt", "long " * 5000][i % 4], lang, [None, "web"][i % 2], [None, 7, 9][i % 3]))
    got = merkle.verified_documents(spark, save(spark, rows, tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))
    assert {r.verified for r in got} == {True, False}


def test_block_height_changes_no_proof(block_height):
    leaves = [digest(str(i)) for i in range(2**block_height if block_height < 10 else 700)]
    height = (len(leaves) - 1).bit_length()
    nodes = merkle.build_block(leaves, height)
    text = [nodes[i : i + 32].hex() for i in range(0, len(nodes), 32)]
    root, proofs = tree(leaves)
    assert text[0] == root
    left, right = merkle.siblings(len(leaves), height)
    for own, a, b in zip(proofs, left, right):
        assert own == [(text[x] if x >= 0 else "", text[y] if y >= 0 else "") for x, y in zip(a, b)]


def test_trees_of_several_blocks(spark):
    """3,000 leaves take three blocks and one above them; repeated rows and null keys are leaves too."""
    rows = spark.range(3000).select(
        F.when(F.col("id") > 4, F.col("id") - F.col("id") % 2).alias("key"), F.lit("a").alias("group")
    )
    rows = rows.withColumn("leaf", merkle.row_digest([F.col("key")]))
    proved = merkle.manifest(rows, "leaf", "group", ["key"])
    keys = [None] * 5 + sorted(i - i % 2 for i in range(5, 3000))
    root, proofs = tree([digest("-" if k is None else f"{len(str(k))}:{k}") for k in keys])
    got = proved.withColumn("folded", merkle.fold(F.col("item.leaf"), F.col("steps"))).collect()
    assert {(r.root, r.subroot, r.folded) for r in got} == {(root, root, root)}
    order = lambda pairs: sorted(pairs, key=lambda p: (p[0] is not None, p[0] or 0, p[1]))
    steps = [(r.item.key, [(s.left or "", s.right or "") for s in r.steps]) for r in got]
    assert order(steps) == order(zip(keys, proofs))


def test_an_empty_table_has_no_proofs(spark, tmp_path):
    assert merkle.verified_documents(spark, save(spark, [], tmp_path)).count() == 0
