"""The manifest against a plain tree of digests over small made-up tables."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from newsmart.llm import manifest


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The top digest, and for each node what stands before and after it on every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, p in zip(paths, places):
            path.append(("".join(nodes[p // 3 * 3 : p]), "".join(nodes[p + 1 : p // 3 * 3 + 3])))
        places = [p // 3 for p in places]
        nodes = [_digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def _proofs(rows):
    sources = {}
    for source, doc_id, leaf in rows:
        sources.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(sources[name])]) for name in names]
    root, up = _tree([top for top, _ in trees])
    for name, (top, paths), above in zip(names, trees, up):
        for (known, doc_id, leaf), path in zip(sorted(sources[name]), paths):
            yield name, doc_id if known else None, leaf, top, root, path + above


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 81, "": 82, "a": 1, "é": 700, "z": 3}, {f"s{i}": 1 for i in range(100)}])
def test_every_proof_leads_to_the_root(spark, sizes):
    rows = [(source, i if i % 50 else None, _digest(str(i // 2 * 2), str(source))) for source, n in sizes.items() for i in range(n)]
    rows += rows[:2]
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string").withColumn("path0", F.lit("own"))
    found = manifest.prove(leaves).withColumn("folded", manifest.fold("leaf")).collect()
    key = lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, *r[2:])
    got = [(r.source, r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found]
    assert sorted(got, key=key) == sorted(_proofs(rows), key=key)
    assert all(r.folded == r.root and r.path0 == "own" for r in found)


def test_leaf_digests_tell_nulls_from_texts(spark):
    rows = spark.createDataFrame([(1, None), (1, ""), (1, "-"), (1, "é")], "a long, b string")
    found = [r[0] for r in rows.select(manifest.leaf_digest("a", "b")).collect()]
    assert found == [_digest("1:1", b) for b in ("-", "0:", "1:-", "2:é")]


def test_no_documents_no_root(spark):
    assert manifest.prove(spark.createDataFrame([], "source string, doc_id long, leaf string")).count() == 0
