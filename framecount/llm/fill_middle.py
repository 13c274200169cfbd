"""Fill-in-the-middle training texts, made by rearranging a piece table.

A document is a list of descriptors over buffers that never change: its own text and
three sentinels. Cutting it in two places splits descriptors, and the order that the
model is to learn is a permutation of them, so no text is copied until it is written.
The inverse permutation gives the document back, from the written output too, because a
text that holds a sentinel is left as it is. Where a document is cut and how it is
arranged depends on its id alone; every run gives the same output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount.llm import shared
from framecount.session import ship_package

SENTINELS = (b"<P>", b"<S>", b"<M>")  # before prefix, suffix and middle
# Orders of the descriptors: 0 to 2 are prefix, middle and suffix, 3 to 5 the sentinels.
ORDERS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}
PLAIN = "plain"
BLOCK = 1 << 20  # bytes looked at together, whatever a text's length
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


@dataclass(frozen=True)
class PieceTable:
    """A text as descriptors ``(buffer, start, end)`` of its pieces."""

    buffers: tuple[bytes, ...]
    pieces: tuple[tuple[int, int, int], ...]

    def cut(self, place: int) -> PieceTable:
        """The same text with the descriptor that holds this byte place split there; either part may be empty."""
        at = 0
        for i, (buffer, start, end) in enumerate(self.pieces):
            if place <= at + end - start:
                middle = start + place - at
                return replace(self, pieces=(*self.pieces[:i], (buffer, start, middle), (buffer, middle, end), *self.pieces[i + 1 :]))
            at += end - start
        raise IndexError(f"no byte {place} in a text of {at}")

    def arranged(self, order: tuple[int, ...]) -> PieceTable:
        return replace(self, pieces=tuple(self.pieces[i] for i in order))

    def parts(self) -> Iterator[memoryview]:
        for buffer, start, end in self.pieces:
            yield memoryview(self.buffers[buffer])[start:end]

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.parts():
            digest.update(part)
        return digest.hexdigest()

    def text(self) -> bytes:
        return b"".join(self.parts())


def _blocks(text: bytes) -> Iterator[tuple[np.ndarray, int]]:
    """The text's bytes in blocks, each with the byte before it."""
    whole = np.frombuffer(text, np.uint8)
    for start in range(0, len(whole), BLOCK):
        yield whole[start : start + BLOCK], whole[start - 1] if start else 0


def code_points(text: bytes) -> int:
    return sum(int(np.count_nonzero(block & 0xC0 != 0x80)) for block, _ in _blocks(text))


def _unit_starts(block: np.ndarray, before: int) -> np.ndarray:
    """Where a unit begins: at a letter A-Z or a-z after none, or at any other character."""
    letter = _LETTER[block]
    inside = letter & np.concatenate([[_LETTER[before]], letter[:-1]])
    return (block & 0xC0 != 0x80) & ~inside


class Units:
    """The cuttable units of a UTF-8 text: runs of ASCII letters, and every other character."""

    def __init__(self, text: bytes):
        self.text = text
        self.ends = np.cumsum([0] + [int(np.count_nonzero(_unit_starts(*b))) for b in _blocks(text)])

    def __len__(self) -> int:
        return int(self.ends[-1])

    def byte_of(self, unit: int) -> int:
        """Where this unit starts; the text's end for the one after the last."""
        if unit == len(self):
            return len(self.text)
        block = int(np.searchsorted(self.ends, unit, side="right")) - 1
        start = block * BLOCK
        here = np.frombuffer(self.text, np.uint8, min(BLOCK, len(self.text) - start), start)
        return start + int(np.flatnonzero(_unit_starts(here, self.text[start - 1] if start else 0))[unit - self.ends[block]])


@dataclass(frozen=True)
class Sample:
    """A document's training text, its form, and its number of units; sizes in code points unless plain."""

    table: PieceTable
    form: str
    units: int
    prefix_chars: int | None = None
    middle_chars: int | None = None


@dataclass(frozen=True)
class Rates:
    """How many of a hundred documents are rearranged, and how many of those put the suffix first."""

    rearranged: int = 90
    suffix_first: int = 20
    seed: int = 1


def rearrange(text: bytes, doc_id: str, rates: Rates = Rates()) -> Sample:
    """The training text of a document. Empty texts and texts that hold a sentinel stay plain."""
    key = hashlib.sha256(f"{rates.seed}:{doc_id}".encode()).digest()
    draws = [int.from_bytes(key[i : i + 4], "big") for i in (0, 4, 8, 12)]
    units = Units(text)
    whole = PieceTable((text, b"".join(SENTINELS)), ((0, 0, len(text)),))
    if not text or draws[2] % 100 >= rates.rearranged or any(s in text for s in SENTINELS):
        return Sample(whole, PLAIN, len(units))
    first, second = sorted(units.byte_of(d % (len(units) + 1)) for d in draws[:2])
    cut = whole.cut(second).cut(first)
    marks, at = [], 0
    for s in SENTINELS:
        marks.append((1, at, at + len(s)))
        at += len(s)
    form = "spm" if draws[3] % 100 < rates.suffix_first else "psm"
    arranged = replace(cut, pieces=(*cut.pieces, *marks)).arranged(ORDERS[form])
    return Sample(arranged, form, len(units), code_points(text[:first]), code_points(text[first:second]))


def restored(output: bytes, form: str) -> PieceTable:
    """The document behind a training text: its sentinels bound the descriptors, which go back to their order."""
    if form == PLAIN:
        return PieceTable((output,), ((0, 0, len(output)),))
    order = ORDERS[form]
    pieces, at = [], 0
    for mark, following in zip(order[::2], (*order[2::2], None)):
        start = at + len(SENTINELS[mark - 3])
        at = len(output) if following is None else output.index(SENTINELS[following - 3], start)
        pieces += [(0, start, start), (0, start, at)]
    return PieceTable((output,), tuple(pieces)).arranged(tuple(order.index(i) for i in range(3)))


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), shared.whole_text().cast("binary").alias("text"))


def _id_type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def transform(docs: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """``doc_id``, ``form`` and training ``text`` of every row; a null text counts as empty, a null id as the empty one."""
    ship_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples = [rearrange(t, i, rates) for t, i in zip(batch["text"].to_pylist(), batch["id"].to_pylist())]
            texts = pa.array([s.table.text() for s in samples], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([s.form for s in samples], pa.string()), texts], ["doc_id", "form", "text"])

    written = _rows(docs).mapInArrow(write, f"doc_id {_id_type(docs)}, form string, text binary")
    return written.withColumn("text", F.col("text").cast("string"))


def restore(rows: DataFrame) -> DataFrame:
    """``doc_id`` and original ``text`` of rows that :func:`transform` wrote."""
    ship_package(rows.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [restored(t, f).text() for t, f in zip(batch["text"].to_pylist(), batch["form"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary())], ["doc_id", "text"])

    rows = rows.select("doc_id", "form", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(read, f"doc_id {_id_type(rows)}, text binary").withColumn("text", F.col("text").cast("string"))


def digests(docs: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """What :func:`transform` makes of every row, and what comes back from it, as digests instead of texts.

    Rows are treated one by one, so repeated ids and texts give repeated results.
    """
    ship_package(docs.sparkSession)
    fields = "n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, doc_id in zip(batch["text"], batch["id"]):
                s = rearrange(text.as_py(), doc_id.as_py(), rates)
                back = restored(s.table.text(), s.form)
                rows.append((s.units, s.form, s.prefix_chars, s.middle_chars, s.table.sha256(), back.sha256()))
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *(f.split()[0] for f in fields.split(", "))])

    return _rows(docs).mapInArrow(digest, f"doc_id {_id_type(docs)}, {fields}")


def middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every document's fill-in-the-middle text."""
    return digests(shared.table(spark, folder, "documents"))
