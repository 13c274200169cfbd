"""Licence scan: canonical digests of texts looked up among those of known licences.

A text is brought to a canonical form that drops what differs between copies of one
licence: case, punctuation and white space, copyright statements, and equivalent spellings.
Its digest is then joined to the digests of known licence texts and notices. Every
document is looked up as a whole, line by line and by paragraph, as notices usually stand
on a line or in a paragraph of their own.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framecount.llm import license_texts, shared

# Spellings that mean the same in a licence; applied in this order to lower-case words.
SPELLINGS = [
    ("licence", "license"),
    ("licencing", "licensing"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("non commercial", "noncommercial"),
    ("merchantibility", "merchantability"),
    ("copyright owner", "copyright holder"),
    ("organisation", "organization"),
    ("per cent", "percent"),
    ("creative commons", "cc"),
    ("https ", "http "),
]

# A copyright statement ends with its line, or where licence text begins on the same line.
_TERMS = r"\b(?:permission (?:is|to)|redistribution and use|licen[sc]ed under|released under|this (?:work|program|library|software|source)|everyone is permitted)\b"
_STATEMENT = r"(?:copyright\s*(?:\(c\)|©|\d{4}|[<\[])|\(c\)\s*\d{4}|©|all rights reserved)"
COPYRIGHT = rf"(?im)^[^\p{{L}}\n(©]*{_STATEMENT}[^\n]*?(?=$|{_TERMS})|(?<=licen[sc]e |\(mit\) ){_STATEMENT}[^\n]*?(?={_TERMS})"
STATEMENT_SIGNS = ["copyright", "(c)", "©", "all rights reserved"]  # in lower case; every statement has one
PARAGRAPH_END = r"\n[^\p{L}\p{N}]*\n"


def without_statements(text: Column) -> Column:
    """``text`` without copyright statements; the costly search for them is left to texts with a sign of one."""
    lower = F.lower(text)
    signs = reduce(or_, (F.contains(lower, F.lit(sign)) for sign in STATEMENT_SIGNS))
    return F.when(signs, F.regexp_replace(text, COPYRIGHT, "")).otherwise(text)


def usual_words(text: Column) -> Column:
    """Lower-case words in their usual spelling, each followed by one space but the last."""
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    for spelling, usual in SPELLINGS:
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return F.trim(words)


def canonical(text: Column) -> Column:
    """The canonical form of a licence text; null stays null."""
    return usual_words(without_statements(text))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``digest``, ``license`` of every known licence text and notice: a fixed, small table."""
    rows = F.array(*(F.struct(F.lit(i).alias("license"), F.lit(t).alias("text")) for i, t in license_texts.known()))
    known = spark.range(1).select(F.inline(rows))
    return known.groupBy(F.md5(canonical(F.col("text"))).alias("digest")).agg(F.min("license").alias("license"))


def scan(docs: DataFrame) -> DataFrame:
    """One row for each known licence found: ``doc_id``, ``line`` (from 1; 0 for the whole text or a paragraph of several lines), ``license``.

    Null, empty and unmatched texts give no row; repeated rows of ``docs`` each give
    theirs. A text of one line is looked up once, as a whole.
    """
    stated = docs.select("doc_id", F.split("text", "\n").alias("lines"), without_statements(F.col("text")).alias("stated"))
    # Without copyright statements around it, a licence that is the whole text is no paragraph besides.
    parts = stated.withColumn("paragraphs", F.split(F.btrim("stated", F.lit(" \t\r\n*#/")), PARAGRAPH_END))
    several = F.when(F.size("paragraphs") > 1, F.filter("paragraphs", lambda p: p.contains("\n"))).otherwise(F.array().cast("array<string>"))
    units = F.when(F.size("lines") > 1, F.concat(F.array("stated"), "lines", several)).otherwise(F.array("stated"))
    found = parts.select("doc_id", F.size("lines").alias("lines"), F.posexplode(units).alias("line", "unit")).select(
        "doc_id",
        F.when(F.col("line") <= F.col("lines"), F.col("line")).otherwise(0).alias("line"),
        F.md5(usual_words(F.when(F.col("line") == 0, F.col("unit")).otherwise(without_statements(F.col("unit"))))).alias("digest"),
    )
    return found.join(F.broadcast(known_licenses(docs.sparkSession)), "digest").select("doc_id", "line", "license")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in the documents table, to keep or drop text by its terms of use."""
    return scan(shared.table(spark, folder, "documents"))
