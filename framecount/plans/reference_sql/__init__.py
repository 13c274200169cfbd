"""DuckDB SQL that states what some queries return, over the input tables as views.

Each file computes one query's result directly from the tables; tests compare
the Spark jobs with it. Only queries whose inputs need no image decoding have
such a statement.
"""

from __future__ import annotations

import os

_DIR = os.path.dirname(__file__)

# query name -> file name
STATEMENTS = {
    "parse_frame_records": "record_times.sql",
    "dedupe_frame_records": "unique_records.sql",
    "duplicate_archive_files": "identical_archive_files.sql",
    "label_agreement": "label_votes.sql",
    "archive_capture_times": "archive_name_times.sql",
    "capture_clock_skew": "upload_lag.sql",
    "archive_stream_match": "archive_record_pairs.sql",
}


def statement(name: str) -> str:
    with open(os.path.join(_DIR, name), encoding="utf-8") as f:
        return f.read()


def queries() -> dict[str, str]:
    """Query name -> SQL text."""
    return {q: statement(f) for q, f in STATEMENTS.items()}
