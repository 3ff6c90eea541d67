"""Score text quality by a sparse ensemble of readable rules.

Shallow trees over a document's statistics are grown on labelled documents.
Every path from a root becomes a rule such as "few symbols and long words". A
lasso-penalised logistic regression keeps the few rules that matter, and those
compile to one Spark column expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.arrays import Block, byte_sums, repeated
from tableprep.llm.frames import fold, per_document
from tableprep.llm.quality_rules import count_rules
from tableprep.sources.tables import read_table
from tableprep.workspace import saved

STATISTICS = (
    "words", "word_length", "symbols", "repeated_lines", "looping_words", "repeated_words",
    "capitals", "digits", "stops", "marks", "lines", "other_letters",
)

#: A condition on one statistic: its index, the threshold, and whether values above it fit.
Condition = tuple[int, float, bool]

_classes = {
    "capitals": [65 <= b <= 90 for b in range(256)],
    "digits": [48 <= b <= 57 for b in range(256)],
    "stops": [b in b".,;:" for b in range(256)],
    "marks": [b in b"!?=@/_(){}[]\\\"'" for b in range(256)],
    "lines": [b == 10 for b in range(256)],
    "other_letters": [b >= 192 for b in range(256)],
}


def statistics(block: Block) -> np.ndarray:
    """Documents x STATISTICS. Counts are per word or per letter; an empty text has zeros."""
    words, letters, symbols, lines, loops = count_rules(block)
    doc = np.repeat(np.arange(block.docs), words)
    again = np.bincount(doc[repeated(doc, block.word_hashes(lower=True))[1]], minlength=block.docs)
    per_word, per_letter = np.maximum(words, 1), np.maximum(letters, 1)
    shares = [byte_sums(block, np.array(flags, np.int64)) / per_letter for flags in _classes.values()]
    columns = [np.log2(words + 1), letters / per_word, symbols / per_letter, lines / per_word, loops / per_word, again / per_word]
    return np.stack([*columns, *shares], 1)


@dataclass
class RuleModel:
    rules: list[tuple[Condition, ...]]
    weights: np.ndarray
    intercept: float

    def column(self) -> Column:
        """The probability of label 1 as an expression over the columns STATISTICS."""
        total = F.lit(float(self.intercept))
        for rule, weight in zip(self.rules, self.weights, strict=True):
            fits = F.lit(True)
            for i, threshold, above in rule:
                value = F.col(STATISTICS[i])
                fits &= value > threshold if above else value <= threshold
            total += F.when(fits, float(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _fits(x: np.ndarray, rule: tuple[Condition, ...]) -> np.ndarray:
    return np.all([x[:, i] > t if above else x[:, i] <= t for i, t, above in rule], 0)


def tree_paths(x: np.ndarray, y: np.ndarray, cuts: list[np.ndarray], depth: int, tried: np.ndarray, smallest: int) -> list[tuple[Condition, ...]]:
    """Grow one tree that lowers the squared error of y; return the path to each of its nodes."""
    best = None
    if depth and len(y) >= 2 * smallest:
        for i in tried:
            left = x[:, i, None] <= cuts[i][None]
            n = left.sum(0)
            low, ok = y @ left, (n >= smallest) & (len(y) - n >= smallest)
            if ok.any():
                gain = np.where(ok, low**2 / np.maximum(n, 1) + (y.sum() - low) ** 2 / np.maximum(len(y) - n, 1), -1)
                if best is None or gain.max() > best[0]:
                    best = gain.max(), i, float(cuts[i][gain.argmax()])
    if best is None or best[0] - y.sum() ** 2 / len(y) < 1e-9:
        return []
    _, i, threshold = best
    paths = []
    for above in (False, True):
        side = (x[:, i] > threshold) == above
        paths.append(((i, threshold, above),))
        paths += [((i, threshold, above), *rest) for rest in tree_paths(x[side], y[side], cuts, depth - 1, tried, smallest)]
    return paths


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 0.002, seed: int = 5) -> RuleModel:
    """Learn rules from statistics x and labels y (0 or 1). With one label only, or none, the score is constant."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = RuleModel([], np.zeros(0), float(np.log(share / (1 - share))))
    if len(set(y)) < 2:
        return model
    random = np.random.default_rng(seed)
    cuts = [np.unique(np.quantile(c, np.linspace(0.02, 0.98, 33))) for c in x.T]
    rules: dict[tuple[Condition, ...], None] = {}
    for _ in range(trees):
        rows = random.integers(0, len(y), min(len(y), 4000))
        tried = random.choice(x.shape[1], max(2, x.shape[1] // 2), replace=False)
        rules |= dict.fromkeys(tree_paths(x[rows], y[rows] - y.mean(), cuts, depth, tried, max(3, len(rows) // 200)))
    # Rules that pick the same rows are one rule.
    kept = list({_fits(x, r).tobytes(): r for r in sorted(rules, key=len, reverse=True)}.values())
    z = np.stack([_fits(x, r) for r in kept], 1).astype(np.float32) if kept else np.zeros((len(y), 0), np.float32)
    weights, ahead, intercept, t = np.zeros(z.shape[1]), np.zeros(z.shape[1]), model.intercept, 1.0
    step = 4 / (1 + np.linalg.norm(z, 2) ** 2 / len(y))
    for _ in range(600):  # accelerated proximal gradient
        error = 1 / (1 + np.exp(-(z @ ahead.astype(np.float32) + intercept))) - y
        new = ahead - step * (error @ z) / len(y)
        new = np.sign(new) * np.maximum(np.abs(new) - step * penalty, 0)
        intercept -= error.mean()
        t, last = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, weights = new + (last - 1) / t * (new - weights), new
    chosen = np.flatnonzero(weights)
    return RuleModel([kept[i] for i in chosen], weights[chosen], float(intercept))


def measure(docs: DataFrame, text: str = "text", keep: tuple = ("doc_id",)) -> DataFrame:
    """The columns STATISTICS of every document; a null text counts as empty."""
    return per_document(docs, lambda block, _: list(statistics(block).T), ", ".join(f"{c} double" for c in STATISTICS), text, keep)


def quality_scores(spark: SparkSession, folder: str, labelled: int = 20_000, threshold: float = 0.3) -> DataFrame:
    """Score every document. It learns from at most `labelled` labelled documents, none of the held-out fifth."""
    measured = saved(measure(read_table(spark, folder, "documents")), "statistics")
    labels = read_table(spark, folder, "labels").where((fold("doc_id", 5) != 0) & F.col("quality").isNotNull())
    chosen = labels.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    known = measured.join(chosen, "doc_id").orderBy("doc_id").toArrow()
    x = np.stack([known.column(c).to_numpy() for c in STATISTICS], 1)
    model = fit(x, known.column("quality").to_numpy().astype(float))
    scored = measured.withColumn("score", model.column())
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
