"""Human tile labels: consolidation into majority votes, and labelled training tiles.

``tile_labels`` rows are annotations of one tile of one archive file. A row
repeated under the same ``label_id`` is one label. Only ``cars`` in 0..2 is a
vote; annotator handles are compared trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framecount.functions import images
from framecount.functions.images import DEFAULT_GEOMETRY, Geometry
from framecount.operators.archive import file_name, name_camera, name_capture_millis

CLASSES = (0, 1, 2)


def valid_votes(labels: DataFrame) -> DataFrame:
    """Each label that is a vote, once: ``path, tile_idx, annotator`` (handle as compared) and ``cars``."""
    who = F.lower(F.regexp_replace(F.col("annotator"), r"^\s+|\s+$", ""))
    votes = labels.dropDuplicates(["label_id"]).filter(F.col("cars").isin(*CLASSES))
    return votes.select("path", "tile_idx", who.alias("annotator"), "cars")


def label_agreement(labels: DataFrame) -> DataFrame:
    """Per annotated tile: votes, distinct annotators, majority class (null on a tie) and unanimity."""
    g = valid_votes(labels).groupBy("path", "tile_idx").agg(
        F.count(F.lit(1)).alias("votes"),
        F.countDistinct("annotator").alias("annotators"),
        F.countDistinct("cars").alias("_values"),
        *[F.count(F.when(F.col("cars") == c, 1)).alias(f"_n{c}") for c in CLASSES],
    )
    top = F.greatest(*[F.col(f"_n{c}") for c in CLASSES])
    n_top = sum((F.col(f"_n{c}") == top).cast("int") for c in CLASSES)
    winner = F.coalesce(*[F.when(F.col(f"_n{c}") == top, F.lit(c)) for c in CLASSES])
    return g.select(
        "path",
        F.col("tile_idx").cast("int").alias("tile_idx"),
        "votes",
        "annotators",
        F.when(n_top == 1, winner).cast("int").alias("majority"),
        (F.col("_values") == 1).alias("unanimous"),
    )


def label_coverage(labels: DataFrame, listing: DataFrame, tiles: int = DEFAULT_GEOMETRY.tiles) -> DataFrame:
    """Per camera of the archive and tile position: annotated tiles, by majority class and undecided."""
    files = listing.select("path", name_camera(file_name(F.col("path"))).alias("camera_id"))
    majority = F.col("majority")
    seen = (
        label_agreement(labels).filter(F.col("tile_idx").between(0, tiles - 1)).join(files, "path")
        .select("camera_id", "tile_idx", F.lit(1).alias("annotated"), *[(majority == c).cast("int").alias(f"cars_{c}") for c in CLASSES],
                majority.isNull().cast("int").alias("undecided"))
    )
    # Every position of every camera takes part with a row of nothing, so unannotated ones are told too.
    grid = files.select("camera_id").distinct().select("camera_id", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile_idx"))
    return seen.unionByName(grid, allowMissingColumns=True).groupBy("camera_id", "tile_idx").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
        for c in ("annotated", *[f"cars_{c}" for c in CLASSES], "undecided")
    ])


def weighted_labels(labels: DataFrame, steps: int = 20) -> DataFrame:
    """Per annotated tile, the likeliest class when votes weigh by their annotator's estimated reliability.

    Expectation-maximisation: from the tiles' class weights, estimate how often each
    annotator says v where c is true (one added to each count), then weigh the tiles
    anew. Returns ``path, tile_idx, votes, label, confidence``; classes within 1e-9 of
    the greatest weight tie and the lowest is taken.
    """
    tile = ["path", "tile_idx"]
    votes = valid_votes(labels).groupBy(*tile, "annotator", "cars").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    n = F.col("n")
    total = F.sum("n")
    weights = votes.groupBy(*tile).agg(
        *[(F.sum(F.when(F.col("cars") == c, n).otherwise(0)) / total).alias(f"w{c}") for c in CLASSES]
    )
    for _ in range(steps):
        weights = weights.checkpoint()
        prior = weights.agg(*[F.avg(f"w{c}") for c in CLASSES]).first()
        if prior[0] is None:
            break
        said = votes.join(weights, tile).groupBy("annotator").agg(*[
            F.sum(F.when(F.col("cars") == v, n * F.col(f"w{c}")).otherwise(0.0)).alias(f"s{v}{c}") for v in CLASSES for c in CLASSES
        ])
        log_p = {
            (v, c): F.ln((1 + F.col(f"s{v}{c}")) / (len(CLASSES) + sum(F.col(f"s{u}{c}") for u in CLASSES)))
            for v in CLASSES for c in CLASSES
        }
        reliability = said.select("annotator", F.inline(F.array(*[
            F.struct(F.lit(v).alias("cars"), *[log_p[v, c].alias(f"l{c}") for c in CLASSES]) for v in CLASSES
        ])))
        scores = votes.join(reliability, ["annotator", "cars"]).groupBy(*tile).agg(*[
            (F.sum(n * F.col(f"l{c}")) + (F.ln(F.lit(prior[c])) if prior[c] > 0 else F.lit(float("-inf")))).alias(f"w{c}")
            for c in CLASSES
        ])
        top = F.greatest(*[F.col(f"w{c}") for c in CLASSES])
        share = [F.exp(F.col(f"w{c}") - top) for c in CLASSES]
        weights = scores.select(*tile, *[(share[c] / sum(share)).alias(f"w{c}") for c in CLASSES])
    top = F.greatest(*[F.col(f"w{c}") for c in CLASSES])
    label = F.coalesce(*[F.when(F.col(f"w{c}") >= top - 1e-9, F.lit(c)) for c in CLASSES])
    confidence = F.element_at(F.array(*[F.col(f"w{c}") for c in CLASSES]), label + 1)
    return votes.groupBy(*tile).agg(total.alias("votes")).join(weights, tile).select(
        "path", F.col("tile_idx").cast("int").alias("tile_idx"), "votes", label.alias("label"), confidence.alias("confidence")
    )


def file_tiles(listing: DataFrame, geometry: Geometry = DEFAULT_GEOMETRY, model_width: int = 96) -> DataFrame:
    """Gray features of every tile of each usable archive file (PNG, big enough, model-sized tiles)."""
    images.use_images(listing.sparkSession)
    f = images.attach(listing.select("path", "content"), frame=images.image_gray_tiles(F.col("content"), geometry))
    w, h = F.col("frame.width"), F.col("frame.height")
    ok = geometry.fits(w, h) & (geometry.features_per_tile(w, h) == F.lit(model_width))
    usable = F.when(F.coalesce(ok, F.lit(False)), F.col("frame.tiles"))
    return f.select("path", F.posexplode(usable).alias("tile_idx", "features"))


def labelled_tiles(labels: DataFrame, listing: DataFrame, geometry: Geometry = DEFAULT_GEOMETRY) -> DataFrame:
    """Tiles with a majority label and features: ``path, name, ts_ms, tile_idx, label, features``.

    Only the annotated files are decoded: the listing is semi-joined to the
    labelled paths first.
    """
    truth = label_agreement(labels).filter(F.col("majority").isNotNull())
    annotated = listing.join(truth.select("path").distinct(), "path", "left_semi")
    tiles = file_tiles(annotated, geometry)
    name = file_name(F.col("path"))
    return tiles.join(truth.select("path", "tile_idx", "majority"), ["path", "tile_idx"]).select(
        "path",
        name.alias("name"),
        name_capture_millis(name).alias("ts_ms"),
        "tile_idx",
        F.col("majority").alias("label"),
        "features",
    )


def held_out(ts_ms_col: str = "ts_ms", every: int = 5) -> F.Column:
    """Test split: files whose capture minute is divisible by ``every``; files without a time train."""
    minute = F.floor(F.col(ts_ms_col) / F.lit(60_000))
    return F.coalesce(F.pmod(minute, F.lit(every)) == 0, F.lit(False))
