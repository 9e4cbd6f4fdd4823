"""Shared plumbing of the job entry points: where inputs come from and where
written outputs go."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from wardstat.session import shared_dir
from wardstat.sources.tables import Sources

OUTPUT_CONF = "spark.wardstat.output.dir"


def sources(spark: SparkSession, base_dir: str) -> Sources:
    """The nine extracts under ``base_dir`` (one Parquet table each)."""
    return Sources(spark, base_dir)


def output_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Folder for a written result of the job over ``base_dir``.

    The root is ``spark.wardstat.output.dir`` when set, else a folder inside
    the shared folder named by ``spark.checkpoint.dir``, so later sessions
    find earlier results (saved models above all). Each input folder gets its
    own sub-folder so runs over different inputs never overwrite each other.
    """
    root = spark.conf.get(OUTPUT_CONF, None) or os.path.join(shared_dir(spark), "wardstat-output")
    if root.startswith("file:"):
        root = root[len("file:"):]
    place = base_dir if "://" in base_dir else os.path.abspath(base_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return os.path.join(root, tag, name)


def numbered_folders(spark: SparkSession, folder: str, prefix: str, mark: str = "") -> list[int]:
    """The numbers of the sub-folders ``<prefix><number>`` of ``folder``, ascending;
    only those that hold the file ``mark``, if one is named."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(context._jsc.hadoopConfiguration())
    if not files.exists(path(folder)):
        return []
    names = [s.getPath().getName() for s in files.listStatus(path(folder))]
    return sorted(int(n[len(prefix):]) for n in names
                  if n.startswith(prefix) and (not mark or files.exists(path(f"{folder}/{n}/{mark}"))))
