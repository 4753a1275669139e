"""Merkle proofs against a tree built level by level, on small rows."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from inkwell.llm import manifest


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str], run: int) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root, and for each node its place in the run and the whole run, level by level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i : i + run] for i in range(0, len(nodes), run)]
        for number, leaves in enumerate(below):
            for leaf in leaves:
                paths[leaf].append((number % run, runs[number // run]))
        below = [sum(below[i : i + run], []) for i in range(0, len(below), run)]
        nodes = [hashed(*r) for r in runs]
    return nodes[0], paths


def plain_proofs(rows: list, run: int) -> list:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for lang in langs:
        groups[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
    trees = {lang: plain_tree([r[2] for r in groups[lang]], run) for lang in langs}
    root, tops = plain_tree([trees[lang][0] for lang in langs], run)
    proofs = []
    for lang, top in zip(langs, tops, strict=True):
        subroot, paths = trees[lang]
        for (number, _, leaf, claimed), path in zip(groups[lang], paths, strict=True):
            node, beside = claimed, []
            for place, siblings in path + top:
                beside += siblings[:place] + siblings[place + 1 :]
                node = hashed(*siblings[:place], node, *siblings[place + 1 :])
            proofs.append((number, leaf, subroot, root, hashed(*beside), node, node == root))
    return proofs


@pytest.mark.parametrize(("run", "levels"), [(8, 4), (2, 1), (3, 2)])
def test_proofs_equal_a_tree_built_by_level(spark, run, levels):
    sizes = {"en": 83, None: 9, "de": 1, "": 8, "É": 65, "fr": 64}
    rows = []
    for lang, size in sizes.items():
        for i in range(size):
            leaf = hashed(str(lang), str(i // 2 * 2 if i > 70 else i))
            rows.append((None if i in (3, 4) else i // 2, lang, leaf, hashed(leaf) if i % 5 == 0 else leaf))
    rows += [(1000, "en", hashed("copy"), hashed("copy"))] * 40
    frame = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, claimed string").repartition(5)
    got = manifest.proven_rows(frame, levels, run).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_proofs(rows, run), key=str)


def test_leaves_hold_lengths_and_values(spark):
    frame = spark.createDataFrame([(12, "é", None)], "a long, b string, c string")
    (row,) = frame.select(manifest.leaf([F.col(c) for c in frame.columns])).collect()
    assert row[0] == hashed("2:12", "2:é", "-")


def test_changed_texts_fail_and_empty_tables_pass(spark, tmp_path):
    texts = ["Old Mills", "quiet farms", None, "", "The River"] * 5
    docs = spark.createDataFrame([(i, t, "en", "s", 3) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for row in manifest.audited_documents(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        assert row.verified == (crc32(str(row.doc_id).encode()) % 3 != 0 or text == text.lower())
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert manifest.audited_documents(spark, f"{tmp_path}/none").count() == 0
