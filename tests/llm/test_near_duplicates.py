"""Groups against a comparison of all pairs in plain Python."""

import random

import pytest

from sharewise.llm import near_duplicates
from sharewise.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.conftest import TEXTS


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return [(r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group)]


def test_groups_equal_all_pairs(spark, documents):
    random.seed(3)
    base = [random.choices([f"w{i}" for i in range(400)], k=150) for _ in range(3)]
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    for copy in range(90):  # chains of edited copies, so that groups hold pairs under the limit
        words = base[copy % 3]
        words[random.randrange(150)] = f"new{copy}"
        rows.append((100 + copy, " ".join(words)))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found), key=repr) == sorted(expected(rows), key=repr)


def test_one_of_a_group_stays_with_its_columns(documents, no_documents):
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted((i for i, *_ in TEXTS if i not in (2, 8, 10)), key=repr)
    assert near_duplicate_groups(no_documents).count() == 0


@pytest.mark.parametrize("rows", [near_duplicates.ROWS, 3])
def test_near_copies_meet_however_few_rows_a_partition_has(spark, monkeypatch, rows):
    monkeypatch.setattr(near_duplicates, "ROWS", rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        texts = [(2 * i + k, " ".join(f"w{i}x{j}" for j in range(100 + 10 * k))) for i in range(3) for k in range(2)]
        got = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i, _ in texts}


def test_no_link_is_lost_among_texts_that_share_a_long_passage(spark):
    draw = random.Random(5)
    passage = [f"common{i}" for i in range(160)]
    rows = []
    for i in range(2000):  # the passage is 78 % of each text; one text in 20 has a partner at just over 75 %
        own = [f"own{i}x{j}" for j in range(44)]
        rows.append((2 * i, " ".join(passage + own)))
        if i % 20 == 0:
            rows.append((2 * i + 1, " ".join(passage + own[:16] + [f"other{i}x{j}" for j in range(28)])))
    texts = dict(rows)
    a, b, c = (shingles(texts[i]) for i in (0, 1, 2))
    assert 0.75 <= len(a & b) / len(a | b) < 0.76 and len(a & c) / len(a | c) < 0.7
    draw.shuffle(rows)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in texts}
