"""Helpers shared by the jobs in :mod:`aerotune.plans`."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotune.session import fresh_dir, job_dir
from aerotune.sources.tables import read_table


def input_key(data_dir: str) -> str:
    """Short stable key of an input folder, so saved state never mixes inputs."""
    return hashlib.md5(os.path.abspath(data_dir).encode()).hexdigest()[:12]


def inputs_id(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Identifies the present files of some tables by path, length and time; reads no content."""
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime")
                                               .cast("decimal(38,0)"))).first()
    return hashlib.md5(repr(tuple(found)).encode()).hexdigest()


def out_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A new output folder for one run of ``job`` on the tables in ``data_dir``."""
    return fresh_dir(spark, job, input_key(data_dir))


def state_dir_for(spark: SparkSession, job: str, data_dir: str) -> str:
    """The lasting state folder of ``job`` on ``data_dir`` (versioned tables, progress)."""
    return job_dir(spark, job, input_key(data_dir))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)
