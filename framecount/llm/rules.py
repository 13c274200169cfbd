"""Quality rules as weak supervision.

Each rule votes that a document is good or bad, or abstains. No labels are needed:
expectation-maximisation estimates how often each vote occurs among good and among bad
documents from how the rules agree over the whole corpus, and a document is kept by its
posterior probability of being good, not by passing every rule. The votes are first
counted by pattern, of which there are at most three to the number of rules, so the
estimation works on a small table however many documents there are.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount.llm import shared
from framecount.session import ship_package

SYMBOLS = b"#*$%&|<>"
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_same_neighbours", "n_caseless"]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_ASCII = bytes(range(128))
_CASELESS = "2 * n_caseless > word_chars"  # mostly in a script without capitals, whose absence then says nothing

# Rule: (bad if, good if), on the statistics of a document; it abstains where neither holds.
# Most rules know one kind of junk and have nothing to say for a document without it.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "false"),
    "repeated_lines": ("n_dup_lines > 0.3 * n_lines", "false"),
    "repeated_words": ("n_repeat_words > 0.3 * n_words", "false"),
    "same_neighbours": ("n_same_neighbours > 0.1 * n_words", "false"),
    "word_length": ("word_chars < 3 * n_words or word_chars > 12 * n_words", "false"),
    "upper_case": ("n_upper > 0.3 * word_chars", "false"),
    "prose": (
        f"n_upper = 0 and not {_CASELESS}",
        f"n_symbols = 0 and (n_upper > 0 or {_CASELESS}) and n_upper <= 0.3 * word_chars and n_same_neighbours <= 0.1 * n_words",
    ),
}


def _repeated(words: list[bytes]) -> int:
    """Words that lie in a three-word window which occurs more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = bytearray(len(words))
    for i in compress(range(len(windows)), map((1).__lt__, map(counts.__getitem__, windows))):
        covered[i : i + 3] = b"\1\1\1"
    return sum(covered)


def _letter_cases(characters: str) -> tuple[int, int]:
    """How many characters are capitals, and how many belong to scripts that write prose without capitals."""
    upper = caseless = 0
    for character, n in Counter(characters).items():
        if unicodedata.category(character) in ("Lu", "Lt"):
            upper += n
        # Georgian letters have capitals in Unicode, but sentences and names do not begin with them.
        elif unicodedata.category(character) in ("Lo", "Lm", "Mn", "Mc") or "\u10d0" <= character <= "\u10ff":
            caseless += n
    return upper, caseless


def text_stats(text: bytes) -> tuple[int, ...]:
    """The values of ``STATS`` for a UTF-8 text; words are runs of anything but ASCII white space."""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    upper, caseless = _letter_cases(joined.translate(None, _ASCII).decode())
    return (
        len(words),
        len(joined.decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated(words),
        len(lines),
        len(joined) - len(joined.translate(None, _UPPER)) + upper,
        sum(map(bytes.__eq__, words, words[1:])),
        caseless,
    )


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``STATS`` of every row of ``docs``; a null text has no words."""
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([text_stats(t) for t in batch["text"].to_pylist()], dtype=np.int64).reshape(-1, len(STATS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, np.ascontiguousarray(values.T))], ["doc_id", *STATS])

    texts = docs.select("doc_id", shared.whole_text().cast("binary").alias("text"))
    return texts.mapInArrow(stats, f"doc_id {id_type}, " + ", ".join(f"{s} long" for s in STATS))


def votes() -> dict[str, Column]:
    """Each rule's vote: 0 bad, 1 abstain, 2 good."""
    return {name: F.when(F.expr(bad), 0).when(F.expr(good), 2).otherwise(1) for name, (bad, good) in RULES.items()}


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns the class shares (bad, good) and for class, rule and vote its probability.
    The prior counts say that a rule's votes are mostly right; they name the classes, and
    the corpus outweighs them as soon as it is more than a handful of documents.
    """
    n_rules = patterns.shape[1]
    prior = np.tile(np.array([[[3.0, 6.5, 0.5]], [[0.05, 4.95, 5.0]]]), (1, n_rules, 1))
    share, chance = np.array([0.2, 0.8]), prior / prior.sum(2, keepdims=True)
    hits = np.eye(3)[patterns]  # pattern, rule, vote
    for _ in range(rounds):
        joint = np.log(share)[:, None] + np.einsum("prv,crv->cp", hits, np.log(chance))
        posterior = np.exp(joint - np.logaddexp(*joint))
        weight = posterior * counts
        share = (weight.sum(1) + [1, 4]) / (weight.sum() + 5)
        chance = np.einsum("cp,prv->crv", weight, hits) + prior
        chance /= chance.sum(2, keepdims=True)
    return share, chance


def judge(measured: DataFrame) -> DataFrame:
    """``measured`` with ``p_good``, the posterior probability of a good document.

    ``measured`` is read twice, so pass a stored table.
    """
    rules = votes()
    table = measured.groupBy(*(v.alias(n) for n, v in rules.items())).agg(F.count(F.lit(1)).alias("_n")).collect()
    if not table:
        return measured.withColumn("p_good", F.lit(None).cast("double"))
    values = np.array([list(r) for r in table], dtype=np.int64)
    share, chance = estimate(values[:, :-1], values[:, -1])
    odds = F.lit(float(np.log(share[1] / share[0])))
    for vote, by_vote in zip(rules.values(), np.log(chance[1] / chance[0]).tolist()):
        odds = odds + F.element_at(F.array(*map(F.lit, by_vote)), vote + 1)
    return measured.withColumn("p_good", 1 / (1 + F.exp(-odds)))


def filtered(docs: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """Each document's statistics, ``p_good``, ``base_failed`` and ``kept``.

    Documents under ``MIN_WORDS`` words, or with over half of their words in repeated
    windows, fail outright; the others are kept if ``p_good`` is at least ``keep_from``.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = judge(shared.stored(measure(docs), "quality_rules")).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= keep_from))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts on the documents table."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return filtered(shared.table(spark, folder, "documents")).select(*first, "p_good")
