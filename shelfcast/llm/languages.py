"""Language of texts by known words, and by ever shorter character n-grams for unseen ones.

Training counts the words of labelled texts per language. A word that the model
knows speaks for each language by its log frequency there. An unseen word is cut
into n-grams of its letters with its ends marked. The longest n-grams of which
any is known speak for it, down to single letters.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import materialize, remove_made

#: Entries of the model at most, words and n-grams each. Rarer ones in a language are left out by their share.
MAX_ENTRIES = 1 << 20
LONGEST_GRAM = 5
#: Counts that a task holds before it passes them on.
HELD_COUNTS = 1 << 20
#: Log frequency, relative to the model's rarest entry, below which a language does not know a word.
UNSEEN_PENALTY = 2.0

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def words_of(text: str) -> list[str]:
    """The lower-cased runs of letters of a text."""
    return WORD.findall(text.lower())


def grams_of(word: str, size: int) -> list[str]:
    """The character n-grams of a word, from two letters on with a blank at both of its ends."""
    marked = f" {word} " if size > 1 else word
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


def all_grams(word: str) -> list[str]:
    return [gram for size in range(1, LONGEST_GRAM + 1) for gram in grams_of(word, size)]


def count_units(rows: DataFrame, units_of: Callable[[str], list[str]]) -> DataFrame:
    """``lang``, ``unit`` and ``n``: how often each unit occurs in the texts (lang, text) of each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            langs, units = ([key[i] for key in counts] for i in range(2))
            out = pa.record_batch([pa.array(langs, pa.string()), pa.array(units, pa.string()),
                                   pa.array(counts.values(), pa.int64())], names=["lang", "unit", "n"])
            counts.clear()
            return out

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                for unit, n in Counter(units_of(text.as_py() or "")).items():
                    counts[lang, unit] += n
                if len(counts) >= HELD_COUNTS:
                    yield passed_on()
        yield passed_on()

    held = rows.mapInArrow(count, "lang string, unit string, n long")
    return held.groupBy("lang", "unit").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, totals: DataFrame) -> list[tuple]:
    """(lang, unit, log share) of units with so large a share of their language that MAX_ENTRIES bounds their number."""
    share = F.col("n") / F.col("total")
    return [tuple(r) for r in counts.join(totals, "lang").where(share * MAX_ENTRIES >= F.col("languages"))
            .select("lang", "unit", F.log(share)).collect()]


class LanguageModel:
    """Log frequencies of words and n-grams per language, and how they speak for a word's language."""

    def __init__(self, languages: list[str], words: list[tuple], grams: list[tuple]):
        self.languages = languages
        number = {lang: i for i, lang in enumerate(languages)}
        self.words, self.grams = {}, {}
        for table, rows in ((self.words, words), (self.grams, grams)):
            floor = min((weight for *_, weight in rows), default=0.0) - UNSEEN_PENALTY
            for lang, unit, weight in rows:
                table.setdefault(unit, []).append((number[lang], weight - floor))

    def evidence(self, word: str) -> list[list[tuple[int, float]]]:
        """What speaks for a word's language: lists of (language, gain in log probability over one without the entry).

        That is the word itself or else its longest n-grams of which any is known; their mean counts.
        """
        if word in self.words:
            return [self.words[word]]
        for size in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
            if known := [gains for gram in grams_of(word, size) if (gains := self.grams.get(gram))]:
                return known
        return []

    def language_of(self, text: str) -> tuple[str, float]:
        """The language of a text, and its probability against the other languages."""
        words = words_of(text)
        if not words or not self.languages:
            return "und", 0.0
        gains = [0.0] * len(self.languages)
        for word in words:
            evidence = self.evidence(word)
            for entry in evidence:
                for lang, gain in entry:
                    gains[lang] += gain / len(evidence)
        best = max(gains)
        return self.languages[gains.index(best)], 1 / sum(math.exp(gain - best) for gain in gains)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the model to all rows of ``docs`` with a language.

    Words are counted in Spark over whole texts. N-grams are then counted once
    for each distinct word, since unseen words resemble rare ones. Only entries
    above a share of their language reach the driver: a share so set that no
    corpus has more than MAX_ENTRIES of them. Null texts count as empty. Without
    labelled rows the model knows no language.
    """
    rows = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    words = materialize(count_units(rows, words_of), "language_words")
    grams = materialize(count_units(words.select("lang", F.col("unit").alias("text")), all_grams), "language_grams")
    known = []
    for counts in (words, grams):
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        # Written, so that Spark knows how small it is when it picks the join.
        totals = materialize(totals.withColumn("languages", F.lit(totals.count())), "language_totals")
        known.append(_frequent(counts, totals))
        for made in (counts, totals):
            remove_made(made)
    return LanguageModel(sorted({lang for lang, *_ in known[0]}), *known)


def predict_language(model: LanguageModel, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``language``: ``lang`` and ``score``, its probability against the other languages.

    A text without a letter, a null one, and any text under a model without
    languages is ``und`` with score 0. Where the words tell nothing, the first
    language by name is given. The column replaces one of that name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [sent.value.language_of(text.as_py() or "") for text in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
                names=["lang", "score"])

    return docs.withColumn("language", predict(F.col(text_col)))
