"""Identify the language of texts by word frequencies, backing off to n-grams.

A known word counts with its log frequency in each language.  An unseen word
counts with those of its longest known character n-grams: all n-grams of five
characters, or of four where none of those is known, and so on down to single
characters.  A text has the language with the largest sum.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plandesk.llm.frames import joinable, kept

LONGEST = 5
UNKNOWN = "und"


#: Runs of letters, and of signs such as a half or a raised two.
_RUNS = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case."""
    runs = _RUNS.findall(text.lower())
    if "".join(runs).isalpha():
        return runs
    return "".join(c if c.isalpha() else " " for c in " ".join(runs)).split()


@dataclass
class Frequencies:
    """Log frequencies of texts, one number per language, in the row that each text names."""

    rows: dict[str, int]
    table: np.ndarray


@dataclass
class LanguageModel:
    """Log frequencies of words and of n-grams by their length."""

    languages: list[str]
    words: Frequencies
    #: N-grams of a word include the spaces around it.
    grams: dict[int, Frequencies]

    def of_word(self, word: str) -> np.ndarray:
        row = self.words.rows.get(word)
        if row is not None:
            return self.words.table[row]
        padded = f" {word} "
        for n in range(LONGEST, 0, -1):
            if n in self.grams:
                known = self.grams[n].rows
                found = [known[g] for i in range(len(padded) - n + 1) if (g := padded[i : i + n]) in known]
                if found:
                    return self.grams[n].table[found].mean(axis=0)
        return np.zeros(len(self.languages))


class WordScores(dict):
    """Row numbers of words in ``table``; words are scored when first looked up."""

    #: Scores of so many words are remembered before starting anew.
    LIMIT = 100_000

    def __init__(self, model: LanguageModel):
        self.model = model
        self.table = np.zeros((self.LIMIT, len(model.languages)), dtype="float32")

    def __missing__(self, word: str) -> int:
        row = len(self)
        self.table[row] = self.model.of_word(word)
        self[word] = row
        return row

    def total(self, words: list[str]) -> np.ndarray:
        """Summed scores of ``words``, of which there are at most half the limit."""
        if len(self) + len(words) > self.LIMIT:
            self.clear()
        return self.table[[self[word] for word in words]].sum(axis=0, dtype="float64")


def _log_frequencies(counts: DataFrame, languages: list[str], key: str) -> Frequencies:
    """Log frequency per language of each value of ``key``, half a count added to each."""
    sums = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)) for lang in languages]
    found = counts.groupBy(key).agg(*[total.alias(f"n{i}") for i, total in enumerate(sums)]).toArrow()
    table = np.stack([found[f"n{i}"].to_numpy() for i in range(len(languages))], axis=1) + 0.5
    logs = np.log(table / table.sum(axis=0)).astype("float32")
    # Only differences between languages matter.
    rows = {text: row for row, text in enumerate(found[key].to_pylist())}
    return Frequencies(rows, logs - logs.max(axis=1, keepdims=True))


def train(labelled: DataFrame, rows_per_language: int = 1500) -> LanguageModel | None:
    """Learn a model from ``labelled`` (``id``, ``text``, ``lang``); None if no text has a label.

    The model is fitted on a sample of about ``rows_per_language`` texts of each
    language, chosen by a hash of the id and text, of which copies count once.  It
    keeps every word and n-gram of the sample, whose size the corpus doesn't change.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    rates = kept(labelled.groupBy("lang").agg((F.lit(rows_per_language) / F.count("*")).alias("rate")))
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = labelled.join(joinable(rates), "lang").where(draw < F.col("rate")).select("lang", "text").distinct()
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    words = kept(
        sample.select("lang", F.explode(found).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    )
    languages = sorted(row[0] for row in words.select("lang").distinct().collect())
    if not languages:
        return None

    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    parts = [
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1))),
            lambda i, n=n: F.substring(padded, i, F.lit(n)),
        )
        for n in range(1, LONGEST + 1)
    ]
    counts = words.select("lang", "n", F.explode(F.concat(*parts)).alias("gram"))
    counts = kept(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    grams = {
        n: _log_frequencies(counts.where(F.length("gram") == n), languages, "gram") for n in range(1, LONGEST + 1)
    }
    known = _log_frequencies(words, languages, "word")
    return LanguageModel(languages, known, grams)


def predictor(df: DataFrame, model: LanguageModel | None):
    """A function from a text column to a struct of ``lang`` and ``score`` (0 to 1).

    ``score`` is the language's share of the likelihood.  Texts that are null or
    hold no letter are ``und`` with score 0, and so is every text without a model.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        scores = WordScores(model) if model else None
        step = WordScores.LIMIT // 2
        for texts in batches:
            out = []
            # One text at a time, so that a batch isn't held twice.
            for text in texts:
                text = text.as_py()
                words = words_of(text) if text and model else []
                if not words:
                    out.append((UNKNOWN, 0.0))
                    continue
                total = sum(scores.total(words[i : i + step]) for i in range(0, len(words), step))
                best = int(total.argmax())
                out.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
            langs, shares = zip(*out) if out else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(shares, pa.float64())], names=["lang", "score"]
            )

    return predict
