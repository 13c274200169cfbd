"""What the text operators share: table readers, files for workers, bounded word caches."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Hashable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount.session import run_dir, ship_package

_LOADED: dict[Hashable, object] = {}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps then start from files that outlive any executor, and read the same
    rows in the same files however often they run.
    """
    path = f"{run_dir(df.sparkSession, job)}/{uuid.uuid4().hex[:8]}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkerFile:
    """A file of bounded size (a vocabulary) read where the job is started and broadcast to the workers."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as f:
            content = f.read()
        self.key = hashlib.sha256(content).hexdigest()
        self.content = spark.sparkContext.broadcast(content)
        ship_package(spark)

    def load(self, build: Callable[[bytes], object]) -> object:
        """``build(content)``, made once per worker process."""
        name = (self.key, build.__module__, build.__qualname__)
        if name not in _LOADED:
            _LOADED[name] = build(self.content.value)
        return _LOADED[name]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache(dict):
    """Results by word, computed when first asked for, in bounded memory.

    When half of ``limit`` is full, its words become the older half and replace the one
    before; a word asked for again moves back, so that rare words do not push out common ones.
    """

    def __init__(self, compute: Callable, limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest
        self.older: dict = {}

    def __missing__(self, word):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) <= self.longest:
            if 2 * len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value


def whole_text(column: str = "text"):
    """A text column in which a null counts as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
