"""Benchmark text against a scan of every window in plain Python."""

import re

from sharewise.llm.decontamination import cut_benchmark_text, drop_contaminated, find_benchmark_text
from tests.llm.conftest import PASSAGE, TEXTS

ITEMS = [(1, PASSAGE), (2, "Naïve"), (3, None), (4, " ,. "), (5, "word5 of5 word6 of6"), (None, "none of which"), (1, PASSAGE)]


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text):
    found, hit, items = words(text), set(), set()
    for item, passage in ITEMS:
        item_words = words(passage)
        size = min(10, len(item_words))
        windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(found) - size + 1):
            if tuple(found[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                items |= {str(item)} - {"None"}
    return len(found), len(hit), sorted(items)


def test_hits_equal_a_full_scan(spark, documents):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = find_benchmark_text(documents, benchmark)
    assert got.columns == [*documents.columns, "contamination"]
    rows = [(r.doc_id, (r.contamination.n_words, r.contamination.n_hit, r.contamination["items"])) for r in got.collect()]
    assert sorted(rows, key=repr) == sorted(((i, expected(text)) for i, text, _ in TEXTS), key=repr)

    clean = {r.doc_id for r in drop_contaminated(documents, benchmark).collect()}
    assert clean == {i for i, text, _ in TEXTS if not expected(text)[1]}
    cut = {r.doc_id: r.text for r in cut_benchmark_text(documents, benchmark).collect()}
    assert cut[5] == "one" and cut[3] is None
    assert "quick" not in cut[1] and cut[1].strip(" .").startswith("And then some more words follow it here")


def test_empty_tables(spark, documents, no_documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_text(no_documents, nothing).count() == 0
    assert drop_contaminated(documents, nothing).count() == documents.count()


def test_candidates_are_never_broadcast(spark, documents):
    found = find_benchmark_text(documents, spark.createDataFrame(ITEMS, "item_id long, text string"))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [text_key" in plan and "BroadcastHashJoin [text_key" not in plan
