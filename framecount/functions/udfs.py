"""Build and register the JVM image and tree-model UDFs.

Pixel work (PNG decoding, crop, tiling, gray features, JPEG/PNG encoding) and tree
walks run in small Java UDFs so that they stay inside the executor JVM:
no Python worker, no Arrow round trip, and Catalyst sees ordinary scalar calls.

The Java sources ship inside this package. On first use they are compiled on
the driver, against the running JVM's class path, into a jar keyed by a hash of
the sources (cached under ``FRAMECOUNT_BUILD_DIR`` or the driver's temporary
folder), added to the session with ``ADD JAR`` so that Spark ships it to the
executors, and each class is registered with
``spark.udf.registerJavaFunction``. A prebuilt jar can be named with the
``spark.framecount.udfJar`` setting instead.
"""

from __future__ import annotations

import glob
import hashlib
import os
import subprocess
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession
from pyspark.sql import types as T

_JAVA_DIR = os.path.join(os.path.dirname(__file__), "java")
_LOCK = threading.Lock()

_FRAME = T.StructType(
    [
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)
_TILE = T.StructType(
    [
        T.StructField("tile_idx", T.IntegerType()),
        T.StructField("tile_row", T.IntegerType()),
        T.StructField("tile_col", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)
_RGB = T.StructType(
    [
        T.StructField("r", T.IntegerType()),
        T.StructField("g", T.IntegerType()),
        T.StructField("b", T.IntegerType()),
    ]
)
_GRAY_FRAME = T.StructType(
    [
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("tiles", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)

# SQL function name -> (Java class, return type)
FUNCTIONS = {
    "fc_decode_png": ("framecount.udf.ImageUdfs$DecodePng", _FRAME),
    "fc_decode_any": ("framecount.udf.ImageUdfs$DecodeAny", _FRAME),
    "fc_crop_frame": ("framecount.udf.ImageUdfs$CropFrame", _FRAME),
    "fc_tile_frame": ("framecount.udf.ImageUdfs$TileFrame", T.ArrayType(_TILE)),
    "fc_gray_tiles": ("framecount.udf.ImageUdfs$GrayTiles", T.ArrayType(T.ArrayType(T.DoubleType()))),
    "fc_image_gray_tiles": ("framecount.udf.ImageUdfs$ImageGrayTiles", _GRAY_FRAME),
    "fc_resize_tiles": ("framecount.udf.ImageUdfs$ResizeTiles", T.ArrayType(T.ArrayType(T.DoubleType()))),
    "fc_unpack_rgb": ("framecount.udf.ImageUdfs$UnpackRgb", T.ArrayType(_RGB)),
    "fc_encode_frame": ("framecount.udf.ImageUdfs$EncodeFrame", T.BinaryType()),
    "fc_class_shares": ("framecount.udf.TreeModel$ClassShares", T.ArrayType(T.ArrayType(T.DoubleType()))),
}


def _sources() -> list[str]:
    return sorted(glob.glob(os.path.join(_JAVA_DIR, "**", "*.java"), recursive=True))


def _source_hash() -> str:
    h = hashlib.sha256()
    for path in _sources():
        h.update(os.path.relpath(path, _JAVA_DIR).encode())
        with open(path, "rb") as f:
            h.update(f.read())
    return h.hexdigest()[:16]


def class_path(spark: SparkSession) -> str:
    """The running JVM's class path: where Spark's own classes are, however PySpark was loaded."""
    return spark.sparkContext._jvm.java.lang.System.getProperty("java.class.path")


def build_jar(classes_of: str, cache_dir: str | None = None) -> str:
    """Compile the UDF sources against a class path into ``<cache_dir>/framecount-udf-<hash>.jar`` unless present."""
    cache_dir = cache_dir or os.environ.get("FRAMECOUNT_BUILD_DIR") or os.path.join(
        tempfile.gettempdir(), "framecount-udf"
    )
    os.makedirs(cache_dir, exist_ok=True)
    jar_path = os.path.join(cache_dir, f"framecount-udf-{_source_hash()}.jar")
    if os.path.exists(jar_path):
        return jar_path
    build = tempfile.mkdtemp(prefix="build-", dir=cache_dir)
    classes = os.path.join(build, "classes")
    os.makedirs(classes)
    cmd = [
        "javac",
        "-nowarn",
        "--release",
        "17",
        "-cp",
        classes_of,
        "-d",
        classes,
        *_sources(),
    ]
    compiled = subprocess.run(cmd, capture_output=True, text=True, timeout=300)
    if compiled.returncode:
        raise RuntimeError(f"the image functions do not compile:\n{compiled.stderr[-4000:]}")
    staged = os.path.join(build, "udf.jar")
    with zipfile.ZipFile(staged, "w", zipfile.ZIP_DEFLATED) as jar:
        jar.writestr("META-INF/MANIFEST.MF", "Manifest-Version: 1.0\n")
        for root, _, files in os.walk(classes):
            for name in files:
                full = os.path.join(root, name)
                jar.write(full, os.path.relpath(full, classes))
    os.replace(staged, jar_path)
    return jar_path


def register_image_functions(spark: SparkSession) -> None:
    """Make the ``fc_*`` image functions callable in this session (idempotent)."""
    with _LOCK:
        if spark.catalog.functionExists("fc_class_shares"):
            return
        jar = spark.conf.get("spark.framecount.udfJar", None) or build_jar(class_path(spark))
        spark.sql(f"ADD JAR '{jar}'")
        for name, (cls, rtype) in FUNCTIONS.items():
            spark.udf.registerJavaFunction(name, cls, rtype)
