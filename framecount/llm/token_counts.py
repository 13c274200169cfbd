"""Token counts of texts under a unigram tokenizer, without building the tokens.

The tokenizer's best segmentation of a text maximises the sum of piece scores. An
Aho-Corasick automaton finds every vocabulary piece in a word in one pass; a forward
pass over the word carries the best score and its number of pieces. Pieces hold the
space mark only at their start, so the best segmentation of a text is that of its
words in a row, and a word is solved once for all its occurrences. Ties go to the
piece that starts first, as in the tokenizer's own search. A character without a
piece counts one token for each of its bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from framecount.llm import shared

MARK = "▁"
UNKNOWN_PENALTY = 10.0
_WORDS = re.compile(" +[^ ]*")


def vocabulary(content: bytes) -> list[tuple[str, float]]:
    """The text pieces of a SentencePiece model with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    special = (model.is_unknown, model.is_control, model.is_unused, model.is_byte)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not any(f(i) for f in special)]


class PieceCounter:
    def __init__(self, content: bytes):
        pieces = vocabulary(content)
        if any(MARK in piece.lstrip(MARK) for piece, _ in pieces):
            raise ValueError("the vocabulary has pieces that reach across words")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.characters = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.words = shared.WordCache(self._word)

    def _word(self, word: str) -> int:
        word = word.replace(" ", MARK)
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            ending[end].append(match)
        scores, counts = [0.0], [0]
        for end, matches in enumerate(ending, 1):
            best, count = None, 0
            for length, score in sorted(matches, reverse=True):
                total = scores[end - length] + score
                if best is None or total > best:
                    best, count = total, counts[end - length] + 1
            if word[end - 1] not in self.characters:
                total = scores[end - 1] + self.unknown
                if best is None or total > best:
                    best, count = total, counts[end - 1] + len(word[end - 1].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, text: str) -> int:
        return sum(map(self.words.__getitem__, _WORDS.findall(" " + text))) if text else 0


def count_tokens(spark: SparkSession, docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; a null or empty text has no tokens."""
    model = shared.WorkerFile(spark, model_file)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = model.load(PieceCounter)
        for batch in batches:
            counts = pa.array(map(counter.count, batch["text"].to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], counts], ["doc_id", "n_tokens"])

    return docs.select("doc_id", shared.whole_text().alias("text")).mapInArrow(count_rows, f"doc_id {id_type}, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents table under the pieces and scores of ``piece_bpe_32k.model``.

    These are the counts of a unigram tokenizer with that vocabulary. The file's own
    tokenizer merges pairs instead and makes fewer tokens: on mixed European text the
    counts here are about 14 % higher, so scale them down before planning its budgets.
    """
    return count_tokens(spark, shared.table(spark, folder, "documents"), shared.tokenizer_file("piece_bpe_32k.model"))
