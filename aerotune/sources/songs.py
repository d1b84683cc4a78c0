"""Readers for the music inputs as delivered: semicolon-separated text files.

The catalog and download files carry a header line; request files hold one
``artist;title`` question per line. Schemas are declared, never inferred, so
a malformed value becomes null instead of changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_COLUMNS = [
    "track_id", "audio_md5", "end_of_fade_in", "start_of_fade_out", "analysis_sample_rate",
    "duration", "loudness", "tempo", "time_signature", "time_signature_confidence", "key",
    "key_confidence", "mode", "mode_confidence", "danceability", "energy", "song_id",
    "artist_id", "artist_name", "artist_familiarity", "artist_hotttnesss", "artist_location",
    "release", "title", "year", "song_hotttnesss", "genre",
]
CATALOG_SCHEMA = ", ".join(f"{c} string" for c in CATALOG_COLUMNS)
DOWNLOADS_SCHEMA = "artist string, title string, price double, downloads int, confidence string"


def _read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Semicolon-separated records with a header line; empty text becomes null.

    A field may stand in double quotes, and then hold semicolons, line breaks and
    doubled quotes; backslashes are plain text. Since a record may span lines, a
    file is read by one task: deliver large tables as many files.
    """
    read = (spark.read.schema(schema).option("sep", ";").option("header", "true")
            .option("quote", '"').option("escape", '"').option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "PERMISSIVE").csv(path))
    return read.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.typeName() == "string"
                         else F.col(f.name) for f in read.schema])


def read_song_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Catalog files, every value kept as text."""
    return _read_records(spark, path, CATALOG_SCHEMA)


def read_song_features(spark: SparkSession, path: str) -> DataFrame:
    """Only what clustering reads from catalog files: the id and the five feature columns."""
    return read_song_catalog(spark, path).select(
        "track_id", "duration", "loudness", "tempo", "artist_hotttnesss", "song_hotttnesss")


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Download files: five typed nullable columns."""
    return _read_records(spark, path, DOWNLOADS_SCHEMA)


def read_song_requests(spark: SparkSession, path: str) -> DataFrame:
    """Request files, one ``artist;title`` per line, as ``(request_id, line)``.

    The id is the MD5 of the line, so identical lines are one request.
    """
    lines = spark.read.schema("line string").text(path).filter(F.trim("line") != "")
    return lines.select(F.md5("line").alias("request_id"), "line").dropDuplicates(["request_id"])
