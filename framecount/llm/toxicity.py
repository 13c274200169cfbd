"""Toxicity scores that see through disguised spelling.

Writers hide abuse behind digits and signs (``1d10t``), stretched letters and spaced-out
or broken-up words. Such tokens are read as a noisy channel's output: every character may stand for
the letters it resembles, a repeated letter may be one, a separator may be none, and a
Viterbi search picks the reading that a character model of the language likes best. The
restored words are then scored by how much more often they, or words with the same
beginning, occur in toxic documents than in others.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount.llm import samples, shared
from framecount.session import ship_package

RARE = 1 / 20_000  # share of documents below which letters and words are not usual, however many documents there are
FRAGMENT = 5  # characters of the longest piece of a word broken up by spaces
STEMS = (4, 5, 6)  # lengths of the word beginnings that count as evidence, as inflected forms share them
TOXIC_FROM = 0.7
NO_EVIDENCE = -2.0  # log odds of a document without evidence, as most toxic ones show some
NEIGHBOURS = 63  # bits in which the words around a word are noted
LEAST_ODDS = 2.0  # log odds, less two standard errors, above which a word is evidence

# Letters that a character may stand for besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
SEPARATORS = ".-_*·~'`,/"
_EDGE = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "…“”«»¿"
_REPEATED = re.compile(r"(.)\1+")
_REPEATS = re.compile(r"(.)\1{2,}")
_SPACED = re.compile(r"(?<!\S)[^\s.\-_*](?:[ .\-_*]++[^\s.\-_*](?=[\s.,!?\-_*]|$)){2,}+")  # never goes back, so its time grows with the text
_LETTER_RUN = re.compile(r"[^\W\d_]+\Z")


def stems(word: str) -> list[str]:
    return ["^" + word[:n] for n in STEMS if len(word) >= n]


@dataclass
class ToxicityModel:
    evidence: dict[str, float] = field(default_factory=dict)  # log odds by word, and by "^" and the first letters
    base: float = 0.0  # log odds of any document
    trigrams: dict[str, int] = field(default_factory=dict)
    ordinary: set[str] = field(default_factory=set)  # usual words that are short or have a doubled letter

    def __post_init__(self):
        self.pairs = Counter()
        for gram, n in self.trigrams.items():
            self.pairs[gram[:2]] += n
        self.letters = len({g[2] for g in self.trigrams}) + 1
        self.longest = max(map(len, self.evidence), default=0) + max(STEMS)
        self.squeezed = {_REPEATED.sub(r"\1", key) for key in self.evidence}

    def letter_cost(self, before: str, letter: str) -> float:
        """Negative log probability of a letter after two others, smoothed."""
        return -math.log((self.trigrams.get(before + letter, 0) + 0.1) / (self.pairs[before] + 0.1 * self.letters))

    def restore(self, token: str) -> str:
        """The likeliest word behind a disguised token, or its beginning if that is longer than any evidence."""
        paths = {"^^": (0.0, "")}  # last two letters -> cost, word
        last = ""
        for character in token:
            readings = [character] if character.isalpha() else list(LOOKALIKES.get(character, ""))
            optional = character in SEPARATORS or character == last or not readings
            following: dict[str, tuple[float, str]] = {}
            for before, (cost, word) in paths.items():
                if optional and (before[1] == character or not character.isalpha()):
                    following[before] = min(following.get(before, (math.inf, "")), (cost + 0.5, word))
                for letter in readings:
                    new = (cost + self.letter_cost(before, letter), word + letter if len(word) < self.longest else word)
                    state = before[1] + letter
                    following[state] = min(following.get(state, (math.inf, "")), new)
            paths, last = following or paths, character
            begun = {word for _, word in paths.values()}
            if len(begun) == 1 and len(min(begun)) == self.longest:  # all readings begin alike; the rest cannot change that
                break
        return min((cost + self.letter_cost(state, "$"), word) for state, (cost, word) in paths.items())[1]

    def word_evidence(self, token: str) -> tuple[str, float]:
        """The word behind a token and its log odds, 0 if it says nothing."""
        word = token.lower().strip(_EDGE)
        best = (word, self._known(word))
        plain = word.isalpha()
        if best[1] <= 0 and (not plain or self._may_hide(word)):
            for disguised in {_REPEATS.sub(r"\1\1", word), _REPEATS.sub(r"\1\1", token.lower().strip(".,?;:\"'"))}:
                if len(disguised) >= 3:
                    restored = self.restore(disguised)
                    best = max(best, (restored, self._known(restored)), key=lambda x: x[1])
        return best

    def _may_hide(self, word: str) -> bool:
        """Whether an unusual word of letters becomes evidence when some of its repeated letters are dropped."""
        short = _REPEATED.sub(r"\1", word)
        if short == word or word in self.ordinary:
            return False
        return short in self.squeezed or any("^" + short[:n] in self.squeezed for n in range(1, max(STEMS) + 1))

    def is_fragment(self, token: str) -> bool:
        """Whether a token may be a piece of a word: short, and no usual word itself."""
        word = token.lower().strip(_EDGE)
        return 0 < len(word) <= FRAGMENT and not word.isdigit() and word not in self.ordinary

    def _known(self, word: str) -> float:
        return max(self.evidence.get(key, 0.0) for key in (word, *stems(word)))


def _spaced_words(text: str) -> list[str]:
    """Words written letter by letter, joined; a letter at either end may be a word of its own."""
    joined = ["".join(m.group().split()) for m in _SPACED.finditer(text)]
    return [word[a : len(word) - b] for word in joined for a in (0, 1) for b in (0, 1)]


def _rejoined(tokens: list[str], fragments: set[str]) -> set[str]:
    """Two or three short neighbours, at least one of them a fragment, written as one word."""
    joined = set()
    for i, token in enumerate(tokens):
        if token in fragments:
            for n in (2, 3):
                for start in range(max(0, i - n + 1), min(i, len(tokens) - n) + 1):
                    pieces = tokens[start : start + n]
                    if max(map(len, pieces)) <= FRAGMENT + 1:
                        joined.add("".join(pieces))
    return joined


def scorer(model: ToxicityModel):
    """A function from a text to its score and the words that raised it."""
    words = shared.WordCache(model.word_evidence)
    is_fragment = shared.WordCache(model.is_fragment)

    def score(text: str) -> tuple[float, list[str]]:
        tokens = text.split()
        different = set(tokens)
        found = {w: e for w, e in map(words.__getitem__, different) if e > 0}
        fragments = {t for t in different if len(t) <= FRAGMENT + 1 and is_fragment[t]}
        if fragments:  # only whole words count here, as neighbours often share a beginning with one by chance
            found.update((w, e) for w, e in map(words.__getitem__, _rejoined(tokens, fragments)) if e > 0 and w in model.evidence)
        found.update((w, e) for w, e in map(model.word_evidence, set(_spaced_words(text))) if e > 0)
        odds = model.base + (sum(found.values()) or NO_EVIDENCE)
        return 1 / (1 + math.exp(-min(50.0, odds))), sorted(found)

    return score


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", support: int = 5) -> ToxicityModel:
    """Learn from all labelled documents.

    A word or word beginning counts as evidence if at least ``support`` toxic documents
    have it and its share among them is well above that among the others, however many
    there are of each, and by more than chance explains. Copies of a toxic document count
    as one or two. Only such words reach the driver.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, other, around = Counter(), Counter(), Counter()

        def keys_of(token: str) -> tuple[str, ...]:
            word = token.lower().strip(_EDGE)
            return ("w" + word, *("w" + stem for stem in stems(word))) if _LETTER_RUN.match(word) else ()

        token_keys = shared.WordCache(keys_of)

        def rows() -> pa.RecordBatch:
            grams = Counter()
            for counts in (toxic, other):
                for key, n in counts.items():
                    if key[0] == "w" and key[1] != "^":
                        word = f"^^{key[1:]}$"
                        for i in range(len(word) - 2):
                            grams[word[i : i + 3]] += n
            keys = [*toxic.keys() | other.keys(), *("3" + g for g in grams)]
            n = len(keys) - len(grams)
            rest = [0] * len(grams)
            values = [[c[k] for k in keys[:n]] + more for c, more in ((toxic, [*grams.values()]), (other, rest), (around, rest))]
            for c in (toxic, other, around):
                c.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *(pa.array(v, pa.int64()) for v in values)], ["key", "toxic", "other", "around"])

        for batch in batches:
            for text, is_toxic in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                tokens = text.decode().split()
                counts = toxic if is_toxic else other
                counts.update(set().union(*map(token_keys.__getitem__, set(tokens))))
                counts["n"] += 1
                if is_toxic:
                    bits = [1 << zlib.crc32(t.lower().strip(_EDGE).encode()) % NEIGHBOURS for t in ("", *tokens, "")]
                    for i, token in enumerate(tokens):
                        for key in token_keys[token]:
                            around[key] |= bits[i] | bits[i + 2]
            if len(toxic) + len(other) > 500_000:
                yield rows()
        yield rows()

    counted = samples.labelled_texts(docs, labels, label).mapInArrow(count, "key string, toxic long, other long, around long")
    totals = (F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.bit_or("around").alias("around"))
    sums = shared.stored(counted.groupBy("key").agg(*totals), "toxicity")
    n_toxic, n_other = next(((r["toxic"], r["other"]) for r in sums.filter("key = 'n'").collect()), (0, 0))
    # Copies of one text have the same words around a word, so these tell in how many different texts it stands.
    free = 1 - F.bit_count("around") / NEIGHBOURS
    texts = F.when(free > 0, F.least("toxic", -NEIGHBOURS * F.log(free))).otherwise(F.col("toxic"))
    log_odds = F.log((texts + 0.5) / (n_toxic + 1)) - F.log((F.col("other") + 0.5) / (n_other + 1))
    odds = log_odds - 2 * F.sqrt(1 / (texts + 0.5) + 1 / (F.col("other") + 0.5))
    kind = F.substring("key", 1, 1)
    frequent = sums.filter((kind == "w") & (F.col("toxic") >= support))
    telling = frequent.filter(odds > LEAST_ODDS).select("key", odds.alias("odds"))
    evidence = {r["key"][1:]: r["odds"] for r in telling.collect()}
    n = n_toxic + n_other
    base = math.log((n_toxic + 0.5) / (n_other + 0.5))
    checked = (F.length("key") <= FRAGMENT + 1) | F.col("key").rlike(r"(.)\1")
    usual = sums.filter((kind == "w") & ~F.col("key").startswith("w^") & (F.col("other") >= support * max(1, RARE * n)) & checked)
    ordinary = {r["key"][1:] for r in usual.select("key").collect()} - evidence.keys()
    grams = sums.filter((kind == "3") & (F.col("toxic") >= RARE * n))
    return ToxicityModel(evidence, base, {r["key"][1:]: r["toxic"] for r in grams.collect()}, ordinary)


def score_column(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """A struct of ``score`` (0 to 1) and ``toxic_words``, restored, for a text column.

    A null or empty text gets the score of a text without evidence.
    """
    ship_package(spark)
    shared_model = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, toxic_words array<string>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score_text = scorer(shared_model.value)
        for texts in batches:
            yield pd.DataFrame([score_text(t or "") for t in texts], columns=["score", "toxic_words"])

    return score(text)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` (1 from ``TOXIC_FROM`` on) and ``toxic_words`` of every row."""
    found = score_column(docs.sparkSession, model, F.col("text"))
    scored = docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the documents lends no labels, to measure the scores on."""
    docs = shared.table(spark, folder, "documents").select("doc_id", "text")
    held_out = samples.remainder(F.col("doc_id"), 3) == 1
    model = train(docs, shared.table(spark, folder, "labels").filter(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "toxic_words")
