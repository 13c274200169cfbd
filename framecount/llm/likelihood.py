"""Likelihood of texts under a word model that can spell.

Seen words are likely by their counts in the training documents. Any other word is
spelled from the pieces of an existing subword vocabulary: the lattice of all its
segmentations is summed by a forward recursion in log space, so the word's probability
is the marginal one, not that of a best split. The vocabulary's scores give the pieces
their first weights, which the spelling of the training words then adjusts.

Word counts grow with the corpus, so they are never broadcast or collected. Documents
are read in blocks; a block asks for each of its different words once, whatever number
of its documents use it, and gets back the words' probabilities by a join.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount.llm import samples, shared

MARK = "▁"
END_SHARE = 0.01  # of the texts' ends, where no training document says how common they are
BLOCK = 2000  # documents that ask for their words together
PRIOR_COUNT = 1000.0  # how many spelled pieces the vocabulary's own weights are worth


class Lattice:
    """Sums over all segmentations of a word into vocabulary pieces.

    Pieces that begin a word and pieces that continue it have a distribution each;
    after every piece the word ends with a fixed probability. Characters without a
    piece are spelled by their bytes.
    """

    def __init__(self, content: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        special = (model.is_unknown, model.is_control, model.is_unused, model.is_byte)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
        scores = [model.get_score(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.singles = {p for p in self.pieces if len(p) == 1}
        self.opens = np.array([p.startswith(MARK) for p in self.pieces] + [False] * 256)
        # Merge-order scores rank the pieces; by Zipf's law the weight falls with the rank.
        rank = np.argsort(np.argsort(-np.array(scores), kind="stable"), kind="stable")
        self.first = np.concatenate([1.0 / (rank + 10), np.full(256, 1.0 / (len(rank) + 10))])
        self.weigh(np.zeros(len(self.first)), 0.3)

    def weigh(self, counts: np.ndarray, stop: float) -> None:
        """Set the pieces' log probabilities from their first weights and counts, and the chance that a word ends."""
        weight = np.empty_like(self.first)
        for kind in (self.opens, ~self.opens):
            mixed = counts[kind] + PRIOR_COUNT * self.first[kind] / self.first[kind].sum()
            weight[kind] = np.log(mixed / mixed.sum())
        self.logs, self.stop, self.go = weight.tolist(), math.log(stop), math.log(1 - stop)
        self.inside = (weight + self.go).tolist()

    def edges(self, word: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """For each end in the marked word: start, log weight and pieces of what may end there."""
        found: list = [[] for _ in range(len(word) + 1)]
        logs, go = self.logs, self.go
        for end, (length, piece) in self.automaton.iter(word):
            start = end + 1 - length
            found[end + 1].append((start, logs[piece] + (go if start else 0.0), (piece,)))
        for at, character in enumerate(word):
            if character not in self.singles:
                bytes_ = tuple(len(self.pieces) + b for b in character.encode())
                found[at + 1].append((at, sum(logs[b] + go for b in bytes_) - (0.0 if at else go), bytes_))
        return found

    @staticmethod
    def _forward(edges: list) -> list[float]:
        ahead = [0.0]
        for ending in edges[1:]:
            terms = [ahead[start] + weight for start, weight, _ in ending]
            most = max(terms)
            ahead.append(most + math.log(sum([math.exp(t - most) for t in terms])) if len(terms) > 1 else most)
        return ahead

    def log_probability(self, word: str) -> float:
        """Natural log of the marginal probability of spelling this word."""
        word = MARK + word
        if not self.singles.issuperset(word):
            return self._forward(self.edges(word))[-1] + self.stop
        # Every character has a piece, so matches end at each position in turn.
        ahead, total, at = [0.0], 0.0, -1
        for end, (length, piece) in self.automaton.iter(word):
            start = end + 1 - length
            term = ahead[start] + (self.inside[piece] if start else self.logs[piece])
            if end == at:
                high, low = (total, term) if total > term else (term, total)
                total = ahead[-1] = high + math.log1p(math.exp(low - high))
            else:
                at, total = end, term
                ahead.append(term)
        return total + self.stop

    def add_counts(self, word: str, counts: dict[int, float]) -> None:
        """Add how often each piece is expected in the word's segmentations."""
        edges = self.edges(MARK + word)
        ahead = self._forward(edges)
        behind = [-math.inf] * len(ahead)
        behind[-1] = 0.0
        for end in range(len(edges) - 1, 0, -1):
            for start, weight, pieces in edges[end]:
                share = math.exp(min(0.0, ahead[start] + weight + behind[end] - ahead[-1]))
                for piece in pieces:
                    counts[piece] = counts.get(piece, 0.0) + share
                a, b = behind[start], weight + behind[end]
                low, high = (a, b) if a < b else (b, a)
                behind[start] = high + math.log1p(math.exp(low - high)) if low > -math.inf else high


def _blocks(docs: DataFrame, id_type: str) -> DataFrame:
    """Documents as bags of word numbers, and the words that these stand for, by block."""
    fields = pa.schema(
        [("block", pa.int64()), ("number", pa.int64()), ("word", pa.binary()), ("train", pa.int64())]
        + [("is_doc", pa.bool_()), ("held_out", pa.bool_()), ("numbers", pa.binary()), ("counts", pa.binary())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, BLOCK) for b in batches for start in range(0, len(b), BLOCK)):
            words = [t.lower().split() for t in batch["text"].to_pylist()]
            sizes = np.array([len(w) for w in words])
            flat = np.empty(sizes.sum(), dtype=object)
            flat[:] = [w for ws in words for w in ws]
            codes, different = pd.factorize(flat)
            held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            train = np.bincount(codes[np.repeat(~held_out, sizes)], minlength=len(different))
            bags = [np.unique(c, return_counts=True) for c in np.split(codes, np.cumsum(sizes)[:-1])] if len(sizes) else []
            n, m, block = len(different), len(bags), uuid.uuid4().int >> 65
            rows = {
                "block": pa.array(np.full(n + m, block)),
                "number": pa.array([*range(n)] + [None] * m, pa.int64()),
                "word": pa.array([*different] + [None] * m, pa.binary()),
                "train": pa.array([*train.tolist()] + [None] * m, pa.int64()),
                "is_doc": pa.array([False] * n + [True] * m),
                "held_out": pa.array([None] * n + held_out.tolist(), pa.bool_()),
                "numbers": pa.array([None] * n + [b.astype("<u4").tobytes() for b, _ in bags], pa.binary()),
                "counts": pa.array([None] * n + [c.astype("<u4").tobytes() for _, c in bags], pa.binary()),
            }
            ids = pa.concat_arrays([pa.nulls(n, batch["doc_id"].type), batch["doc_id"]])
            yield pa.RecordBatch.from_arrays([ids, *(rows[f.name] for f in fields)], ["doc_id", *fields.names])

    return docs.mapInArrow(
        read,
        f"doc_id {id_type}, block long, number long, word binary, train long, is_doc boolean, held_out boolean, numbers binary, counts binary",
    )


def score(spark: SparkSession, docs: DataFrame, model_file: str) -> DataFrame:
    """Log10 probability of every text, under the word model and under plain add-one counts.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; the model learns from the rows
    that are not held out. Words are runs of anything but ASCII white space, with A to Z
    in lower case; each text closes with an end token. A null text is that token alone.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (all of them), ``base_score`` (add-one), ``score`` and
    ``lattice_score``, the text's words all spelled by the subword lattice alone.
    """
    file = shared.WorkerFile(spark, model_file)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", shared.whole_text().cast("binary").alias("text"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    blocks = shared.stored(_blocks(docs, id_type), "likelihood")
    asked = blocks.filter("not is_doc").select("block", "number", "word", "train")
    words = shared.stored(asked.groupBy("word").agg(F.sum("train").alias("n")), "likelihood")
    n_docs, ends = blocks.filter("is_doc").agg(F.count(F.lit(1)), F.count_if(~F.col("held_out"))).first()
    seen = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("different")).first()
    tokens, different = seen["n"] + ends, seen["different"] + (ends > 0)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(file.content.value)
        counts, n = {}, 0
        for batch in batches:
            for word in batch["word"].to_pylist():
                lattice.add_counts(word.decode(), counts)
            n += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *counts], pa.int64()), pa.array([float(n), *counts.values()])], ["piece", "n"])

    spelled = words.filter("n > 0").select("word").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n"))
    expected = {r["piece"]: r["n"] for r in spelled.collect()}  # one row for each vocabulary piece at most
    n_words = expected.pop(-1, 0.0)
    stop = min(0.95, max(0.05, n_words / sum(expected.values()))) if n_words else 0.3

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(file.content.value)
        counts = np.zeros(len(lattice.first))
        counts[[*expected]] = [*expected.values()]
        lattice.weigh(counts, stop)
        for batch in batches:
            logs = [lattice.log_probability(w.decode()) for w in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(logs, pa.float64())], ["word", "n", "spelled"])

    novel = different + 1  # weight of the spelling, as common as words were new in training
    rated = words.mapInArrow(rate, "word binary, n long, spelled double").select(
        "word",
        (F.col("n") > 0).alias("known"),
        F.log10((F.col("n") + 1) / F.lit(float(tokens + different + 1))).alias("base"),
        F.when(F.col("n") > 0, F.log10((F.col("n") + novel * (1 - END_SHARE) * F.exp("spelled")) / F.lit(float(tokens + novel))))
        .otherwise(F.col("spelled") / math.log(10) + F.lit(math.log10(novel * (1 - END_SHARE) / (tokens + novel))))
        .alias("model"),
        (F.col("spelled") / math.log(10)).cast("float").alias("lattice"),
    )
    answers = asked.select("block", "number", "word").join(rated, "word")
    answers = answers.select(F.col("block").alias("asked_by"), "number", "known", "base", "model", "lattice")
    end_base = math.log10((ends + 1) / (tokens + different + 1))
    end_model = math.log10((ends + novel * END_SHARE) / (tokens + novel))

    def add_up(docs: pa.Table, answers: pa.Table) -> pa.Table:
        known, base, model, lattice = (np.zeros(len(answers) + 1) for _ in range(4))
        at = answers["number"].to_numpy()
        for values, name in ((known, "known"), (base, "base"), (model, "model"), (lattice, "lattice")):
            values[at] = answers[name].to_numpy()
        rows = []
        for numbers, counts in zip(docs["numbers"].to_pylist(), docs["counts"].to_pylist()):
            i, n = np.frombuffer(numbers, "<u4"), np.frombuffer(counts, "<u4").astype(float)
            rows.append((n.sum() + 1, n @ known[i] + (ends > 0), n @ base[i] + end_base, n @ model[i] + end_model, n @ lattice[i]))
        n_tokens, n_known, base_score, model_score, lattice_score = np.array(rows, dtype=float).reshape(-1, 5).T
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "held_out": docs["held_out"],
                "n_tokens": n_tokens.astype(np.int64),
                "n_known": n_known.astype(np.int64),
                "train_tokens": np.full(len(rows), tokens, dtype=np.int64),
                "base_score": base_score,
                "score": model_score,
                "lattice_score": lattice_score,
            }
        )

    partitions = math.ceil((n_docs + 1) / (2 * BLOCK))  # each a few blocks, however many documents there are
    bags = blocks.filter("is_doc").select("block", "doc_id", "held_out", "numbers", "counts").repartition(partitions, "block")
    answers = answers.repartition(partitions, "asked_by")
    return bags.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(
        add_up,
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, lattice_score double",
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document; a seventh of them is held out to compare models on."""
    docs = shared.table(spark, folder, "documents")
    docs = docs.select("doc_id", "text", (samples.remainder(F.col("doc_id"), 7) == 2).alias("held_out"))
    return score(spark, docs, shared.tokenizer_file("piece_bpe_32k.model"))
