"""Weakly supervised quality: rules vote, their accuracies are estimated, votes are weighed.

Each rule looks at one measure of a text and votes good (1), bad (-1) or
abstains (0).  The rules of a *facet* (plain characters, readable text, civil
tone) vote on the same hidden yes/no question.  Expectation-maximisation over the counts of vote
patterns, at most 3 ** rules of them however many documents there are, gives
each rule's probability of either vote for good and for bad texts.  To abstain is
no evidence: a lone insult in a long text says neither.  Labels serve only to
extend the list of insults.  A text's quality is the product of its facets' posterior
probabilities, and it is kept when that is at least ``KEEP``.

Texts under 20 words, or with over 30 % of their words in repeated 8-word runs,
fail before any vote.  A null text counts as an empty one.  Repeated rows are
counted and judged row by row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharewise.llm.tables import ascii_lower, read, saved
from sharewise.llm.text_measures import PUNCTUATION, measures

KEEP = 0.5
VOTES = (-1, 1)
#: Insults in English; those of other languages are learnt from labelled texts.
INSULTS = (
    "bastard", "clown", "cretin", "degenerate", "disgusting", "dumb", "dumbass", "fool", "idiot", "idiotic", "idiots",
    "imbecile", "jerk", "loser", "losers", "lowlife", "moron", "moronic", "morons", "pathetic", "scum", "scumbag",
    "stupid", "trash", "vermin", "worthless",
)


#: Labelled texts that the insults are learnt from at most, taken by hashed id.
LABELLED = 20_000


def learn_insults(documents: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> list[str]:
    """Words typical of texts labelled toxic.

    Such a word is in at least three toxic texts and in 1 % of them, and twenty
    times as often there as in other texts; repeated texts count once.
    """
    toxic = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = toxic.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic").distinct()
    edge = "[" + "".join("\\" + c for c in PUNCTUATION) + "]+"
    words = F.transform(
        F.split("text", r"[ \t\n\x0B\f\r]+"), lambda w: ascii_lower(F.regexp_replace(w, f"^{edge}|{edge}$", ""))
    )
    texts = texts.select("toxic", F.array_distinct(words).alias("words"))
    total = {bool(row["toxic"]): row["count"] for row in texts.groupBy("toxic").count().collect()}
    bad, fine = total.get(True, 0), max(1, total.get(False, 0))
    by_word = texts.select("toxic", F.explode("words").alias("word")).where("word != ''").groupBy("word").agg(
        F.count_if(F.col("toxic") != 0).alias("bad"), F.count_if(F.col("toxic") == 0).alias("fine")
    )
    typical = by_word.where(
        (F.col("bad") >= max(3, 0.01 * bad)) & (F.col("bad") / max(1, bad) >= 20 * F.col("fine") / fine)
    )
    return sorted(row["word"] for row in typical.select("word").collect())


@dataclass(frozen=True)
class Rule:
    """Votes bad from ``bad`` on and good up to ``good``; in between it abstains."""

    name: str
    value: Column
    good: float
    bad: float

    def vote(self) -> Column:
        return F.when(self.value >= self.bad, -1).when(self.value <= self.good, 1).otherwise(0)


def facets() -> dict[str, list[Rule]]:
    words = F.greatest(F.col("m.n_words"), F.lit(1))
    ends = F.col("m.n_ends") / words
    chars = F.greatest(F.col("m.word_chars"), F.lit(1))
    return {
        "plain": [
            Rule("symbols a word", F.col("m.n_symbols") / words, 0.02, 0.1),
            Rule("symbols a character", F.col("m.n_symbols") / chars, 0.004, 0.02),
        ],
        "readable": [
            Rule("capitals", F.col("m.n_upper_words") / words, 0.1, 0.4),
            Rule("repeats", F.col("m.n_repeat_words") / words, 0.1, 0.25),
            Rule("one word", F.col("m.n_top_word") / words, 0.15, 0.3),
            Rule("word length", F.abs(F.col("m.word_chars") / words - 6), 3.0, 5.0),
            Rule("short sentences", ends, 0.25, 0.5),
            Rule("no sentences", -ends, -0.03, -0.015),
        ],
        "civil": [
            Rule("insults", F.col("m.n_insults"), 0, 2),
            Rule("kinds of insults", F.col("m.n_insult_kinds"), 0, 2),
            Rule("share of insults", F.col("m.n_insults") / words, 0.001, 0.005),
        ],
    }


@dataclass(frozen=True)
class VoteModel:
    """``prior``: share of good texts; ``good`` and ``bad``: per rule, the probability of each vote it casts."""

    prior: float
    good: list[dict[int, float]]
    bad: list[dict[int, float]]

    def log_odds(self, votes: Sequence[int]) -> float:
        return math.log(self.prior / (1 - self.prior)) + sum(
            math.log(g[v] / b[v]) for g, b, v in zip(self.good, self.bad, votes, strict=True) if v
        )


def _votes_by_class(patterns: dict[tuple[int, ...], float], right: int, smoothing: float) -> list[dict[int, float]]:
    """Shares of votes per rule; the smoothing leans towards ``right``, so that the classes can't swap."""
    rules = len(next(iter(patterns)))
    out = []
    for k in range(rules):
        count = {v: smoothing * (4.0 if v == right else 1.0) for v in VOTES}
        for votes, n in patterns.items():
            if votes[k]:
                count[votes[k]] += n
        total = sum(count.values())
        out.append({v: n / total for v, n in count.items()})
    return out


def fit_votes(patterns: dict[tuple[int, ...], int], rounds: int = 100, smoothing: float = 0.5) -> VoteModel:
    """Expectation-maximisation from counts of vote patterns.

    It starts from the number of bad votes: none for good, one for open, more for bad.
    """
    good = {p: {0: 0.99, 1: 0.5}.get(p.count(-1), 0.01) for p in patterns}
    model = VoteModel(0.5, [], [])
    for _ in range(rounds):
        of_good = {p: n * good[p] for p, n in patterns.items()}
        of_bad = {p: n * (1 - good[p]) for p, n in patterns.items()}
        total = sum(patterns.values())
        model = VoteModel(
            (sum(of_good.values()) + 1) / (total + 2),
            _votes_by_class(of_good, 1, smoothing),
            _votes_by_class(of_bad, -1, smoothing),
        )
        good = {p: 1 / (1 + math.exp(-max(-500.0, min(500.0, model.log_odds(p))))) for p in patterns}
    return model


def _posterior(model: VoteModel, rules: list[Rule]) -> Column:
    """The model's probability that a text is good, as an expression on its votes."""
    odds = F.lit(math.log(model.prior / (1 - model.prior)))
    for rule, good, bad in zip(rules, model.good, model.bad, strict=True):
        weight = {v: math.log(good[v] / bad[v]) for v in VOTES}
        odds = odds + F.when(rule.vote() == -1, weight[-1]).when(rule.vote() == 1, weight[1]).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def score_quality(documents: DataFrame, insults: Sequence[str] = INSULTS, carried: str = "*") -> DataFrame:
    """The ``carried`` columns of ``documents`` as ``row``, with measures ``m``, ``base_failed`` and ``quality``.

    Texts are measured once and saved with their measures, which the vote counts
    and the verdicts both read.
    """
    by_facet = facets()
    measured = saved(documents.select(F.struct(carried).alias("row"), measures(insults)("text").alias("m")), "text-measures")
    votes = [F.array(*(rule.vote() for rule in rules)).alias(name) for name, rules in by_facet.items()]
    counted = measured.select(*votes).groupBy(*by_facet).count().collect()
    quality = F.lit(1.0)
    for name, rules in by_facet.items():
        patterns: dict[tuple[int, ...], int] = {tuple([0] * len(rules)): 0}
        for row in counted:
            patterns[tuple(row[name])] = patterns.get(tuple(row[name]), 0) + row["count"]
        quality = quality * _posterior(fit_votes(patterns), rules)
    failed = (F.col("m.n_words") < 20) | (100 * F.col("m.n_repeat_words") > 30 * F.col("m.n_words"))
    return measured.select("row", "m", failed.alias("base_failed"), quality.alias("quality"))


def keep_good(documents: DataFrame, insults: Sequence[str] = INSULTS, keep: float = KEEP) -> DataFrame:
    """The documents that pass, with their own columns."""
    return score_quality(documents, insults).where(~F.col("base_failed") & (F.col("quality") >= keep)).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document of a data folder."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    insults = {*INSULTS, *learn_insults(documents, read(spark, data_dir, "labels"))}
    scored = score_quality(documents, sorted(insults), "doc_id")
    return scored.select(
        "row.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        "base_failed", (~F.col("base_failed") & (F.col("quality") >= KEEP)).alias("kept"), "quality",
    )
