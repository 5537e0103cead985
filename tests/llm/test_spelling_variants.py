"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from sharewise.llm.spelling_variants import spelling_variants, text_variants


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    result = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        result.append((word, str(form[word]), root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(result)


def found(df):
    assert df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    return sorted((r.word, str(r.form), r.root, r.n, r.n_near, r.form_n) for r in df.collect())


def test_equals_comparing_all_words(spark):
    pick = random.Random(4)
    stems = ["".join(pick.choices("abcéÿ÷zß", k=pick.randrange(5, 8))) for _ in range(40)] + ["aaaaaaa", "bbbbb"]
    words = set(stems) | {"x" * 300, "x" * 301, "\U0001F600smile", "smile", "12345", "12346"}
    for word in stems * 4:
        at = pick.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + pick.choice("abcÀq") + word[at + pick.randrange(2) :]}
    counts = {word: pick.choice([3, 4, 6, 8, 16, 50, 200]) for word in words}
    assert found(spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))) == brute(counts)


def test_chains_of_forms_lead_to_one_root(spark):
    chain = {"abcde" + "x" * i: 2**i for i in range(12)}
    rows = found(spelling_variants(spark.createDataFrame(list(chain.items()), "word string, n long")))
    assert {r[2] for r in rows} == {"abcde" + "x" * 11}


def test_words_of_odd_documents(documents, no_documents):
    texts = [r.text for r in documents.unionAll(documents).unionAll(documents).collect() if r.text]
    runs = [run.translate({i: i + 32 for i in range(65, 91)}) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text)]
    counts = {word: n for word, n in Counter(runs).items() if len(word) >= 5 and n >= 3}
    assert found(text_variants(documents.unionAll(documents).unionAll(documents))) == brute(counts)
    assert text_variants(no_documents).count() == text_variants(documents.withColumn("text", F.lit(None).cast("string"))).count() == 0
