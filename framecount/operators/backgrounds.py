"""The empty road behind the traffic: per camera, the median of all its frames, byte by byte.

Frames are dealt out in the order of cameras, so that most cameras lie in one task. It takes
the median of such a camera at once, and no pixels leave it. A median needs all values of a
place, though, and one camera may have sent a third of all frames. Of a camera that may go on
in another task, frames are therefore cut into blocks of bytes, and what many frames show in
a block is held as a stack of the blocks themselves or, once that is smaller, as a histogram
for each byte. Stacks and histograms of any two sets of frames merge; summaries are merged in
groups of limited number, and no task holds more than one camera at a time. Summaries travel
compressed, so that sorting them takes no more memory than their size in a shuffle suggests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framecount import session
from framecount.functions import images
from framecount.operators.frames import POSITION

BLOCK = 16_384  # bytes of a frame that are summed up together
MERGED = 256  # summaries merged by one task before the last step
HELD_BYTES = 128 << 20  # summaries of a camera that a task holds before it passes them on
FOLDED = 1024  # bytes of a block that are counted together

PLACE = ["camera_id", "width", "height", "block"]
SUMMARY = "camera_id long, width int, height int, block int, part int, begins boolean, ends boolean, frames long, stack binary, histogram binary, median binary"


def _counts(frames: int) -> np.dtype:
    """The smallest type that can count so many frames."""
    return np.min_scalar_type(frames)


class Values:
    """What any number of frames show in one block of ``size`` bytes."""

    def __init__(self, size: int):
        self.size = size
        self.frames = 0
        self.stack: list[bytes] = []
        self.stacked = 0
        self.histogram: np.ndarray | None = None

    def add(self, frames: int, stack: bytes | None, histogram: bytes | None) -> None:
        self.frames += frames
        if stack:
            self.stack.append(stack)
            self.stacked += len(stack)
        if histogram:
            counts = np.frombuffer(histogram, _counts(frames)).reshape(self.size, 256)
            self.histogram = counts if self.histogram is None else np.add(self.histogram, counts, dtype=_counts(self.frames))
        if self.stacked >= 256 * _counts(self.frames).itemsize * self.size:
            self.fold()

    def fold(self) -> None:
        """Count the stacked blocks into the histogram."""
        kind = _counts(self.frames)
        counts = np.zeros((self.size, 256), kind) if self.histogram is None else self.histogram.astype(kind)
        rows = self.rows()
        for at in range(0, self.size, FOLDED):
            some = rows[:, at:at + FOLDED]
            seen = some + np.arange(some.shape[1]) * 256
            counts[at:at + FOLDED] += np.bincount(seen.ravel(), minlength=some.shape[1] * 256).reshape(-1, 256).astype(kind)
        self.histogram, self.stack, self.stacked = counts, [], 0

    def rows(self) -> np.ndarray:
        return np.frombuffer(b"".join(self.stack), np.uint8).reshape(-1, self.size)

    def held(self) -> int:
        return self.stacked + (0 if self.histogram is None else self.histogram.nbytes)

    def summary(self) -> tuple[int, bytes | None, bytes | None]:
        if self.histogram is not None and self.stack:
            self.fold()
        return self.frames, b"".join(self.stack) or None, None if self.histogram is None else self.histogram.tobytes()

    def lower_median(self) -> bytes:
        """For each byte, the smallest value that at least half of the frames do not exceed."""
        half = (self.frames + 1) // 2
        if self.histogram is None:
            rows, median = self.rows(), np.zeros(self.size, np.uint8)
            for bit in (128, 64, 32, 16, 8, 4, 2, 1):
                larger = median + np.uint8(bit)
                below = (rows < larger).sum(axis=0, dtype=_counts(self.frames))
                median = np.where(below < half, larger, median)
            return median.tobytes()
        if self.stack:
            self.fold()
        return (np.cumsum(self.histogram, axis=1) >= half).argmax(axis=1).astype(np.uint8).tobytes()


def _packed(values: bytes | None) -> bytes | None:
    return values and pa.compress(values, codec="lz4", asbytes=True)


def _unpacked(values: bytes | None, size: int) -> bytes | None:
    return values and pa.decompress(values, size, codec="lz4", asbytes=True)


def _row(place: tuple, part: int, begins: bool, ends: bool, values: Values) -> pa.RecordBatch:
    """A summary, or the median if the camera both begins and ends in it."""
    if begins and ends:
        found = values.frames, None, None, values.lower_median()
    else:
        frames, stack, histogram = values.summary()
        found = frames, _packed(stack), _packed(histogram), None
    columns = [*place, part, begins, ends, *found]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.bool_(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    names = [*PLACE, "part", "begins", "ends", "frames", "stack", "histogram", "median"]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(columns, types)], names=names)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a task's own frames show, camera by camera.

    The frames of all tasks are in the order of cameras. So a camera begins in this task if
    another comes before it here, and ends in it if another follows.
    """
    part = TaskContext.get().partitionId() // MERGED
    held: dict[tuple, Values] = {}
    camera, begins, size = None, False, 0
    for batch in batches:
        for columns in zip(*(batch.column(c) for c in ("camera_id", "width", "height", "data"))):
            *frame, data = (c.as_py() for c in columns)
            if frame[0] != camera:
                yield from (_row(p, part, begins, True, v) for p, v in held.items())
                camera, begins, held, size = frame[0], camera is not None, {}, 0
            for block, at in enumerate(range(0, len(data), BLOCK)):
                some = data[at:at + BLOCK]
                values = held.setdefault((*frame, block), Values(len(some)))
                size -= values.held()
                values.add(1, some, None)
                size += values.held()
            if size > HELD_BYTES:
                yield from (_row(p, part, begins, False, v) for p, v in held.items())
                begins, held, size = False, {}, 0
    yield from (_row(p, part, begins, False, v) for p, v in held.items())


def _merged(place: tuple, part: int, whole: bool, batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
    """One summary of several, or the median if these are ``whole`` or the camera begins and ends in them."""
    _, width, height, block = place
    size = min(BLOCK, 3 * width * height - block * BLOCK)
    values, begins, ends = Values(size), whole, whole
    for batch in batches:
        for columns in zip(*(batch.column(c) for c in ("begins", "ends", "frames", "stack", "histogram", "median"))):
            first, last, frames, stack, histogram, median = (c.as_py() for c in columns)
            if median:
                return batch
            values.add(frames, _unpacked(stack, frames * size), _unpacked(histogram, 256 * _counts(frames).itemsize * size))
            begins, ends = begins or first, ends or last
    return _row(place, part, begins, ends, values)


def _merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summaries of neighbouring tasks."""
    *place, part = (k.as_py() for k in key)
    yield _merged(tuple(place), part, False, batches)


def _finish(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All summaries there are."""
    yield _merged(tuple(k.as_py() for k in key), 0, True, batches)


def summaries(records: DataFrame) -> DataFrame:
    """What each task's frames show: the medians of cameras that lie in one task, and parts of the others."""
    images.use_images(records.sparkSession)
    session.ship_package(records.sparkSession)
    known = records.filter("camera_id is not null and value is not null").select("camera_id", *POSITION, "value")
    # Ranges keep a camera's frames together, spread a busy camera over many tasks, and bring repeats of a position together.
    unique = known.repartitionByRange("camera_id", *POSITION).dropDuplicates(["camera_id", *POSITION]).sortWithinPartitions("camera_id")
    decoded = images.attach(unique, frame=images.decode_png(F.col("value"))).filter("frame is not null")
    return decoded.select("camera_id", "frame.width", "frame.height", "frame.data").mapInArrow(_sum_up, SUMMARY)


def camera_backgrounds(records: DataFrame) -> DataFrame:
    """Per camera and frame size: number of ``frames`` and their lower median as ``background``, packed B, G, R.

    Takes every record of a known camera whose payload is a complete PNG, once for each topic position.
    """
    merged = summaries(records).groupBy(*PLACE, "part").applyInArrow(_merge, SUMMARY)
    medians = merged.groupBy(*PLACE).applyInArrow(_finish, SUMMARY)
    ordered = F.array_sort(F.collect_list(F.struct("block", "median")))
    return medians.groupBy("camera_id", "width", "height").agg(
        F.max("frames").alias("frames"),
        F.aggregate(ordered, F.lit(b""), lambda whole, b: F.concat(whole, b["median"])).alias("background"),
    )
