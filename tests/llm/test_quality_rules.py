"""Text measures against plain Python, and the vote model on votes drawn from known accuracies."""

import math
import random

import pytest

from sharewise.llm.quality_rules import fit_votes, keep_good, learn_insults, score_quality
from sharewise.llm.text_measures import measure


@pytest.mark.parametrize("text", [None, "", "a b c d e f g h " * 3, "x " + "a b c d e f g h i " * 2, "a\na\n b\n\n b\nB # $ |", "é è " * 9])
def test_measures(text):
    words = (text or "").encode().split()
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if line.split()]
    got = measure(text, frozenset())
    assert got[:5] == (
        len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)
    )


def test_votes_reveal_the_hidden_class():
    random.seed(5)
    accuracy, patterns, truth = [0.95, 0.8, 0.7, 0.9], {}, []
    for _ in range(4000):
        good = random.random() < 0.85
        votes = tuple(0 if random.random() < 0.2 else (1 if (random.random() < a) == good else -1) for a in accuracy)
        patterns[votes] = patterns.get(votes, 0) + 1
        truth.append((votes, good))
    model = fit_votes(patterns)
    right = sum((model.log_odds(votes) > 0) == good for votes, good in truth)
    assert right / len(truth) > 0.93
    assert model.prior == pytest.approx(0.85, abs=0.05)
    assert model.log_odds((0, 0, 0, 0)) == pytest.approx(math.log(model.prior / (1 - model.prior)))


def test_labelled_documents(spark, documents, no_documents, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    labels = {r.doc_id: r for r in read("labels").collect()}
    kept = {r.doc_id for r in keep_good(read("documents"), learn_insults(read("documents"), read("labels"))).collect()}
    clean = [i for i, r in labels.items() if r.quality == 1 and r.toxic == 0]
    assert sum(i in kept for i in clean) > 0.9 * len(clean)
    rest = [i for i in labels if i not in set(clean)]
    assert sum(i in kept for i in rest) < 0.15 * len(rest)

    assert keep_good(documents).columns == documents.columns
    assert score_quality(documents).count() == documents.count()
    assert keep_good(no_documents).count() == 0
