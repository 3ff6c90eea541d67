"""Name the language of a text by error-correcting output codes.

Every language gets a codeword of bits. For each bit a binary classifier over
letter trigrams tells the languages with a 1 from those with a 0. A text gets
the language whose codeword has the smallest total loss against the classifiers'
margins; a runner-up almost as near marks the text as ambiguous.

Trigram counts come from all training documents. The weights take
bits x 64**3 numbers, whatever the corpus holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm import symbols
from tableprep.llm.frames import Shared, fold, free_name, per_document
from tableprep.sources.tables import read_table

UNKNOWN = "und"


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language; columns split the languages differently.

    Up to seven languages get every possible split, more get the best of many
    random codes, by the smallest distance between two rows.
    """
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= 7:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    random, best, width = np.random.default_rng(11), None, 8 * int(np.ceil(np.log2(languages)))
    for _ in range(200):
        code = random.choice([-1.0, 1.0], (languages, width))
        code[:, np.abs(code.sum(0)) == languages] = np.where(np.arange(languages) % 2, 1.0, -1.0)[:, None]
        apart = (width - (code @ code.T)) / 2 + width * np.eye(languages)
        if best is None or apart.min() > best[0]:
            best = apart.min(), code
    return best[1]


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # bits x trigrams

    def predict(self, codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Probability of each language for each document, from its trigrams."""
        n = end - begin
        # A long text has much evidence, but its trigrams aren't independent: count 50 at most.
        scale = np.minimum(n, 50) / np.maximum(n, 1)
        margins = np.stack([symbols.sums(w[codes], begin, end) * scale for w in self.weights], 1) if len(self.weights) else np.zeros((len(n), 0))
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]).sum(2)
        loss *= 2 / max(1, self.code.shape[1])
        p = np.exp(loss.min(1, keepdims=True) - loss)
        return p / p.sum(1, keepdims=True)


def fit(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from all documents that have a language."""
    counted = symbols.trigram_counts(docs.where(F.col(language).isNotNull()), text, language, symbols.FOLDED).toArrow()
    name, code, n = (counted.column(c).to_numpy(zero_copy_only=False) for c in ("grp", "code", "n"))
    languages = sorted(set(name))
    share = np.zeros((len(languages), symbols.TRIGRAMS))
    for i, x in enumerate(languages):
        share[i, code[name == x]] = n[name == x]
    share = (share + 0.5) / (share.sum(1, keepdims=True) + 0.5 * symbols.TRIGRAMS)
    words = codewords(len(languages))
    # Each language weighs the same within its side, however much text it has.
    sides = [[np.log(share[words[:, b] == side].mean(0)) for side in (1, -1)] for b in range(words.shape[1])]
    return LanguageModel(languages, words, np.array([a - b for a, b in sides], np.float32).reshape(-1, symbols.TRIGRAMS))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple = ("doc_id",), margin: float = 0.2) -> DataFrame:
    """Add lang_pred, score (its probability) and ambiguous (the next language is within `margin`).

    A text that is null or has no letter is 'und' with score 0, as is every text
    if the model knows no language.
    """
    shared = Shared(docs.sparkSession, model)
    letters = free_name(docs, "letters")
    marked = docs.withColumn(letters, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))

    def run(block, batch):
        model = shared.value
        if not model.languages:
            return [np.full(block.docs, UNKNOWN, object), np.zeros(block.docs), np.zeros(block.docs, bool)]
        known = np.array(batch.column(len(keep)).to_pylist(), bool)
        p = model.predict(*symbols.trigrams(block, symbols.FOLDED))
        best = p.argmax(1)
        ranked = np.sort(p, 1)
        close = ranked[:, -1] - ranked[:, -2] < margin if p.shape[1] > 1 else np.zeros(block.docs, bool)
        names = np.where(known, np.array(model.languages, object)[best], UNKNOWN)
        return [names, np.where(known, ranked[:, -1], 0.0), close & known]

    fields = "lang_pred string, score double, ambiguous boolean"
    return per_document(marked, run, fields, text, [*keep, letters]).drop(letters)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs.where(fold("doc_id", 5) != 0))
    return identify(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "ambiguous")
