"""The image functions build wherever Spark's classes come from."""

import os

import pyspark
import pytest

from framecount.functions import udfs


def test_build_when_pyspark_comes_from_an_archive(spark, scratch, monkeypatch):
    monkeypatch.setattr(pyspark, "__file__", "/nowhere/pyspark.zip/pyspark/__init__.py")
    jar = udfs.build_jar(udfs.class_path(spark), scratch)
    assert os.path.getsize(jar) > 1000


def test_compiler_message_is_shown(scratch):
    with pytest.raises(RuntimeError, match="cannot find symbol"):
        udfs.build_jar("/nowhere", scratch)
