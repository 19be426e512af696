"""The manifest's hashes and proofs against trees built one hash at a time."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tapewatch.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(hashes: list[str]) -> tuple[str, list[list[tuple]]]:
    """The last hash, and each leaf's neighbours on the way there."""
    ways, places = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for leaf, place in enumerate(places):
            first = place // 3 * 3
            ways[leaf].append(("".join(hashes[first:place]), "".join(hashes[place + 1 : first + 3])))
            places[leaf] = place // 3
        hashes = [sha(*hashes[i : i + 3]) for i in range(0, len(hashes), 3)]
    return hashes[0], ways


@pytest.fixture(scope="module")
def rows():
    sources = {None: 1, "": 4, "b": 1, "é": 85, "z": 28, "zz": 3}
    docs = [(i * 7 % 1000, source, None if i % 5 else "en", i, f"text {i}\n") for source, count in sources.items() for i in range(count)]
    return [*docs, (None, "z", None, None, None), (3, "zz", None, None, ""), (3, "zz", None, None, "")]


@pytest.mark.parametrize("neighbours", [3, merkle.NEIGHBOURS])
def test_hashes_and_proofs_equal_the_plain_trees(spark, rows, neighbours, monkeypatch):
    monkeypatch.setattr(merkle, "NEIGHBOURS", neighbours)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumns({"proof": F.lit("x"), "tree": F.lit(1)})
    leaves = defaultdict(list)
    for row in rows:
        leaves[row[1]].append((row[0] is not None, row[0] or 0, sha(*map(written, row))))
    sources = sorted(leaves, key=lambda source: (source is not None, (source or "").encode()))
    below = {source: (sorted(leaves[source]), *plain_tree([leaf[2] for leaf in sorted(leaves[source])])) for source in sources}
    root, above = plain_tree([below[source][1] for source in sources])
    expected = sorted((str(doc_id if some else None), leaf, below[source][1], root, str(way + top)) for source, top in zip(sources, above, strict=True)
                      for (some, doc_id, leaf), way in zip(below[source][0], below[source][2], strict=True))
    found = merkle.merkle_manifest(docs).withColumn("folded", merkle.folded("leaf", "proof")).collect()
    assert sorted((str(row.doc_id), row.leaf.hex(), row.subroot.hex(), row.root.hex(), str([(a.hex(), b.hex()) for a, b in row.proof])) for row in found) == expected
    assert all(row.folded == row.root for row in found)


def test_a_changed_text_leads_to_another_root(spark, rows):
    docs = spark.createDataFrame(rows[:20], "doc_id long, source string, lang string, n_chars long, text string")
    changed = F.col("text") == "text 3\n"
    received = merkle.leaf_hash({"text": F.when(changed, F.lit("text 3")).otherwise(F.col("text"))})
    found = merkle.merkle_manifest(docs, keep={"received": received, "changed": changed})
    checked = found.select("changed", (merkle.folded("received", "proof") == F.col("root")).alias("same")).collect()
    assert any(row.changed for row in checked) and all(row.same != row.changed for row in checked)


def test_no_documents_and_one(spark, rows):
    docs = spark.createDataFrame(rows[:1], "doc_id long, source string, lang string, n_chars long, text string")
    (row,) = merkle.merkle_manifest(docs).collect()
    assert row.leaf == row.subroot == row.root == bytes.fromhex(sha(*map(written, rows[0]))) and row.proof == []
    assert merkle.merkle_manifest(docs.where("false")).count() == 0
