"""The Merkle manifest against a plain version that builds the tree in memory, on small invented rows."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from strata.llm import merkle

FIELDS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(hashes):
    """The root, and for each leaf the siblings before and after it in every level."""
    paths, at, level = [[] for _ in hashes], list(range(len(hashes))), hashes
    while len(level) > 1:
        for i, path in enumerate(paths):
            run = at[i] // 16 * 16
            path.append((level[run:at[i]], level[at[i] + 1:run + 16]))
        at = [a // 16 for a in at]
        level = [digest(*level[a:a + 16]) for a in range(0, len(level), 16)]
    return level[0], paths


def expected(rows):
    rows = sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0]), leaf(*r)))
    groups = [list(own) for _, own in groupby(rows, key=lambda r: r[1])]
    trees = [tree([leaf(*r) for r in own]) for own in groups]
    root, tops = tree([subroot for subroot, _ in trees])
    out = []
    for own, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(own, paths):
            held = leaf(row[0], row[1], row[2] and row[2].replace("A", "a"))
            for before, after in path + top:
                held = digest(*before, held, *after)
            proof = digest(*[h for before, after in path + top for h in before + after])
            out.append((row[0], leaf(*row), subroot, root, proof, held, held == root))
    return out


@pytest.mark.parametrize("sizes", [{"a": 300, None: 17, "é": 1, "": 16}, {"a": 1}, {f"s{i}": 1 + i % 3 for i in range(40)}, {}])
def test_manifest_equals_plain_tree(spark, sizes):
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(200)]), source, rng.choice([None, "", "A b", "c", "é A"])) for source, n in sizes.items() for _ in range(n)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, text string, tree string, n int")
    got = merkle.audited(docs, FIELDS, {"text": F.translate("text", "A", "a")})
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected(rows) if rows else []))
