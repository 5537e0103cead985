"""The manifest against plain hashing with hashlib."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from sharewise.llm import manifest
from sharewise.llm.manifest import folded, proof_digest, prove, row_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """The root over ``nodes`` and each one's path."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for node in run:
                for leaf in under[node]:
                    paths[leaf].append(("".join(nodes[i] for i in run if i < node), "".join(nodes[i] for i in run if i > node)))
        nodes, under = [sha(*(nodes[i] for i in run)) for run in runs], [sum((under[i] for i in run), []) for run in runs]
    return nodes[0], paths


def brute(rows):
    by_lang = defaultdict(list)
    for key, lang, text in rows:
        by_lang[lang].append((key is None, key or 0, sha(field(key), field(lang), field(text)), key))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf for _, _, leaf, _ in sorted(by_lang[lang])]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    return root, sorted(
        (str(key), leaf, trees[lang][0], path + above[at])
        for at, lang in enumerate(langs)
        for (_, _, leaf, key), path in zip(sorted(by_lang[lang]), trees[lang][1])
    )


def check(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    digests = documents.select("*", row_digest(F.col("doc_id"), F.col("lang"), F.col("text")).alias("leaf"))
    found = prove(digests, "leaf", "lang", "doc_id", keep=["text"])
    found = found.withColumns({"proof": proof_digest(F.col("path")), "folded": folded(F.col("leaf"), F.col("path"))}).collect()
    root, expected = brute(rows)
    assert {r.root for r in found} == {r.folded for r in found} == {root}
    assert sorted((str(r.doc_id), r.leaf, r.subroot, [tuple(s) for s in r.path]) for r in found) == expected
    assert all(r.proof == sha(*(side for step in r.path for side in step)) for r in found)
    assert sorted(map(str, (r.text for r in found))) == sorted(str(text) for _, _, text in rows)


def some_rows(sizes, seed=1):
    """Made-up documents: ``sizes`` has the number of rows of each language."""
    pick = random.Random(seed)
    rows = [(pick.randrange(10**9), lang, pick.choice(["é a", "", None, "A" * 40])) for lang, size in sizes.items() for _ in range(size)]
    return rows + [rows[0], (None, None, None), (None, "", "x")]


def test_equals_plain_hashing(spark):
    check(spark, some_rows({"en": 75, "de": 1, "fr": 8, "Ü": 9, None: 3, "es": 64}))
    check(spark, [(7, "en", "alone")])


def test_several_tiers_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 1)
    monkeypatch.setattr(manifest, "BLOCK", 8)
    check(spark, some_rows({"en": 140, "de": 65, "fr": 8, "es": 1, **{f"l{i}": 2 for i in range(9)}}))


def test_altered_rows_lead_to_another_root(spark):
    rows = [(i, "en", f"Text {i}") for i in range(20)]
    digest = [row_digest(F.col("doc_id"), F.col("lang"), text).alias(name) for name, text in
              [("leaf", F.col("text")), ("received", F.when(F.col("doc_id") == 3, F.lit("text 3")).otherwise(F.col("text")))]]
    found = prove(spark.createDataFrame(rows, "doc_id long, lang string, text string").select("*", *digest), "leaf", "lang", "doc_id", ["received"])
    wrong = found.where(folded(F.col("received"), F.col("path")) != F.col("root")).collect()
    assert [r.doc_id for r in wrong] == [3]


def test_odd_documents_and_an_empty_table(documents, no_documents):
    digest = row_digest(F.col("doc_id"), F.col("text")).alias("leaf")
    found = prove(documents.select("*", digest), "leaf", "source", "doc_id", keep=["row", "site"])
    assert found.columns == ["doc_id", "row", "site", "leaf", "subroot", "root", "path"]
    assert found.where(folded(F.col("leaf"), F.col("path")) == F.col("root")).count() == documents.count()
    assert prove(no_documents.select("*", digest), "leaf", "source", "doc_id").count() == 0
