"""Song catalog cleaning and the numeric feature points of the clustering tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotune.functions.text import is_missing_text, normalize_key, parse_decimal

# Clustering task -> catalog columns holding its feature values.
TASKS: dict[str, tuple[str, ...]] = {
    "loudness": ("loudness",),
    "length": ("duration",),
    "tempo": ("tempo",),
    "hotness": ("song_hotttnesss",),
    "combined_hotness": ("song_hotttnesss", "artist_hotttnesss"),
}
ONE_VALUE_TASKS = ["loudness", "length", "tempo", "hotness"]
# Columns where zero means "unknown" rather than a measured value.
ZERO_IS_MISSING = {"song_hotttnesss", "artist_hotttnesss"}

# Cluster names from the lowest to the highest centre, per task.
TASK_LABELS: dict[str, list[str]] = {
    "loudness": ["quiet", "medium", "loud"],
    "length": ["short", "medium", "long"],
    "tempo": ["slow", "medium", "fast"],
    "hotness": ["cool", "mild", "hot"],
    "combined_hotness": ["cool", "mild", "hot"],
}


def feature_value(column: str) -> F.Column:
    """A catalog feature parsed as a finite number; hotness zero counts as missing."""
    v = parse_decimal(column)
    if column in ZERO_IS_MISSING:
        v = F.when(v != 0, v)
    return v


def feature_points(catalog: DataFrame, keep_text: bool = False) -> DataFrame:
    """(task, track_id, x, y) for every task whose values of the track are all valid.

    Tracks are deduplicated by ``track_id`` (rows sharing an id are copies).
    All five tasks come out of one scan: each track expands into one row per
    task and invalid rows are filtered. ``keep_text`` adds the trimmed source
    text of the values as ``x_text`` and ``y_text``.
    """
    cols = sorted({c for spec in TASKS.values() for c in spec})
    tracks = catalog.select("track_id", *cols).dropDuplicates(["track_id"])
    structs = []
    for task, spec in TASKS.items():
        x = feature_value(spec[0])
        y = feature_value(spec[1]) if len(spec) > 1 else F.lit(None).cast("double")
        ok = x.isNotNull() & (y.isNotNull() if len(spec) > 1 else F.lit(True))
        fields = [F.lit(task).alias("task"), x.alias("x"), y.alias("y"), ok.alias("_ok")]
        if keep_text:
            fields += [F.trim(F.col(spec[0])).alias("x_text"),
                       (F.trim(F.col(spec[1])) if len(spec) > 1
                        else F.lit(None).cast("string")).alias("y_text")]
        structs.append(F.struct(*fields))
    out = (tracks.select("track_id", F.inline(F.array(*structs)))
           .filter("_ok").drop("_ok"))
    extra = ["x_text", "y_text"] if keep_text else []
    return out.select("task", "track_id", "x", "y", *extra)


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with normalized artist and title keys and numeric artist attributes.

    Rows whose artist or title is missing (null, empty or ``NA``) or normalizes
    to nothing are dropped; repeats stay.
    """
    artist, title = normalize_key("artist_name"), normalize_key("title")
    return (catalog
            .filter(~is_missing_text("artist_name") & ~is_missing_text("title"))
            .select("track_id", artist.alias("artist"), title.alias("title"), "release",
                    parse_decimal("artist_familiarity").alias("artist_familiarity"),
                    parse_decimal("artist_hotttnesss").alias("artist_hotness"))
            .filter((F.col("artist") != "") & (F.col("title") != "")))
