"""Proofs of rows against trees built level by level in one process; all rows are made up for the tests."""

from hashlib import sha256

from pyspark.sql import functions as F

from orderflow.llm.merkle_manifest import prove_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, received string, leaf string, place int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root, and for every node the digests beside it, run by run upwards."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 3 * 3
            beside[i] += [d for j, d in enumerate(nodes[run : run + 3], run) if j != place]
        nodes, at = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [place // 3 for place in at]
    return nodes[0], beside


def test_proofs_equal_trees_built_level_by_level(spark):
    rows = [(i, "hot", None if i % 5 else "fr", i, f"née {i}\n") for i in range(7_000)]
    rows += [(None, None, None, None, None), (1, None, "en", 3, ""), (5, "é", "en", 3, "x\ny"), (5, "é", "en", 3, "x\ny"), (9, "", "en", 1, "漢")]
    rows += [(i, f"s{i % 9}", "de", 1, "\n") for i in range(60)]
    changed = lambda r: r[4] is not None and (r[0] or 0) % 2 == 0 and "\n" in r[4]
    table = spark.createDataFrame([(*r, r[4].replace("\n", "") if changed(r) else r[4], "clash", 1) for r in rows], SCHEMA)
    found = prove_rows(table.repartition(6), "received").withColumn("path", F.transform("path", lambda s: F.concat(s["before"], s["after"]))).collect()

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0])) for s in sources]
    trees = [tree([leaf(r) for r in part]) for part in parts]
    root, beside_roots = tree([t[0] for t in trees])
    expected = []
    for part, (subroot, beside), above in zip(parts, trees, beside_roots):
        expected += [(r[0] or -1, leaf(r), subroot, root, "".join(b + above), not changed(r)) for r, b in zip(part, beside)]
    assert sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, "".join(r.path), r.verified) for r in found) == sorted(expected)
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_small_tables(spark):
    one = spark.createDataFrame([(1, "a", "en", 1, "x", "x", "", 0)], SCHEMA)
    row = prove_rows(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf((1, "a", "en", 1, "x")) and row.path == [] and row.verified
    assert prove_rows(one.limit(0)).count() == 0
