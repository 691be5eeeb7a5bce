"""Roots and proofs against a plain construction of the whole tree in memory."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest

from pricepanel.llm import merkle_manifest, queries
from tests.llm.rows import documents, odd_texts


def h(text):
    return sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree_of(leaves):
    """The root of ``leaves`` and each leaf's siblings, parent by parent."""
    paths, level, owners = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        parents, held = [], []
        for s in range(0, len(level), 8):
            run = level[s : s + 8]
            for k, owned in enumerate(owners[s : s + 8]):
                for i in owned:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(h("".join(run)))
            held.append([i for owned in owners[s : s + 8] for i in owned])
        level, owners = parents, held
    return level[0], paths


def expected(rows):
    """(root, {key: (subroot, siblings)}) of rows (tree, key, leaf)."""
    trees = {}
    for tree, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(tree, []).append((key, leaf))
    built = [tree_of([leaf for _, leaf in held]) for held in trees.values()]
    root, crowns = tree_of([b[0] for b in built])
    return root, {
        (tree, i): (key, leaf, top, path + crown)
        for (tree, held), (top, paths), crown in zip(trees.items(), built, crowns)
        for i, ((key, leaf), path) in enumerate(zip(held, paths))
    }


@pytest.mark.parametrize("levels, sizes", [(1, [700, 65, 8, 1]), (2, [513, 64, 9]), (4, [600, 1]), (4, [1]), (1, [1] * 20)])
def test_proofs(spark, levels, sizes):
    names = [None, "Zz", "é", "a", *[f"t{i}" for i in range(20)]]
    rows = [(names[t], 2**60 + i * 7 if i else None, h(f"{t} {i}")) for t, n in enumerate(sizes) for i in range(n)]
    rows += rows[:1] if len(rows) > 20 else []  # a repeated row is another leaf
    held = [(*r, h("other") if i % 5 == 0 else r[2], "extra") for i, r in enumerate(rows)]
    table = spark.createDataFrame(held, "name string, id long, sum string, mine string, place string").repartition(5)
    root, want = expected(rows)
    found = merkle_manifest.prove(table, "name", "id", "sum", "mine", levels=levels).collect()
    key = lambda r: (r[0] or 0, r[1], r[2], str(r[3]))
    proofs = sorted(((r["id"], r["leaf"], r["subroot"], [tuple(s) for s in r["proof"]]) for r in found), key=key)
    assert proofs == sorted(want.values(), key=key)
    assert {r["root"] for r in found} == {root}
    assert all(r["proof_sha256"] == h("".join(a + b for a, b in r["proof"])) for r in found)
    assert sum(r["verified"] for r in found) == sum(r[2] == r[3] for r in held)
    altered = {r[2] for r in held if r[2] != r[3]}
    assert all(r["leaf"] in altered for r in found if not r["verified"])


def test_document_proofs(spark, tmp_path):
    docs = documents(spark, odd_texts() + ["Upper CASE Ünd", "lower"] * 10, ["s", None] * 21).drop("size")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.document_proofs(spark, str(tmp_path)).collect()}
    rows = docs.collect()
    leaf = {r.doc_id: h("".join(field(r[c]) for c in ("doc_id", "source", "lang", "n_chars", "text"))) for r in rows}
    root, _ = expected([(r.lang, r.doc_id, leaf[r.doc_id]) for r in rows])
    assert {i: r["leaf"] for i, r in found.items()} == leaf
    assert {r["root"] for r in found.values()} == {root}
    for r in rows:
        changed = crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in r.text or "")
        assert found[r.doc_id]["verified"] == (not changed)
    assert not all(r["verified"] for r in found.values())


def test_no_rows(spark):
    assert merkle_manifest.prove(spark.createDataFrame([], "t string, k long, d string"), "t", "k", "d").count() == 0
