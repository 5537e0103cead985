"""The corpus pipeline over a few odd documents made up here."""

import os
import random

import corpus_pipeline

WORDS = "the river of our town was wide and slow when we came to its old bridge in summer with bread for a long walk along green fields".split()


def test_pipeline_over_odd_documents(spark, scratch_dir):
    pick = random.Random(4)
    texts = [" ".join(" ".join(pick.sample(WORDS, 9)).capitalize() + "." for _ in range(12)) for _ in range(12)]
    item = " ".join(texts[3].split()[20:45])
    rows = [(i, text, "en", f"s{i % 2}", len(text), "own", 7) for i, text in enumerate(texts)]
    rows += [rows[0], (20, texts[1] + " Again.", None, None, None, None, None), (21, None, "en", "s1", None, "x", 1), (22, "", "en", "s1", 0, "x", 1), (None, "short", *[None] * 5)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, dropped_lines string, piece_ids int"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(5)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    assert sorted(r.doc_id for r in found) == [0, *(i for i in range(12) if i != 3)]  # row 0 is there twice
    assert all((r.text, r.dropped_lines, r.n_chars) == (texts[r.doc_id], "own", len(texts[r.doc_id])) and len(r.piece_ids) > 50 for r in found)
