"""From raw documents to training tokens: poor texts, copies, near-copies and
benchmark items go, and the rest is encoded.

Every stage takes all documents that the one before it kept, as a written
table, and decides on whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.bpe import RANK_FILE, ByteBpe
from wardstat.llm.decontamination import contained_items
from wardstat.llm.exact_dedup import first_copies
from wardstat.llm.quality import ACCEPTED, fit_quality
from wardstat.llm.simhash import near_duplicates
from wardstat.llm.tables import read_table, result_of, written


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``, which is
    written so that its true size decides how it joins."""
    return docs.join(written(dropped), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    network = fit_quality(docs, read_table(spark, base_dir, "labels"))
    return docs.filter(network.score(F.col("text")) >= ACCEPTED)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text. A row without ``doc_id`` goes when another row
    has its text; of rows equal in ``doc_id`` and text one stays."""
    return first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near-copies.
    Rows without ``doc_id`` stay; a repeated ``doc_id`` goes when all its texts
    have a near-copy with a smaller one."""
    groups = near_duplicates(docs).filter("doc_id is not null").groupBy("doc_id")
    return _without(docs, groups.agg(F.every(F.col("doc_id") != F.col("component_id")).alias("goes"))
                    .filter("goes").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no benchmark item. Rows without ``doc_id`` stay."""
    found = contained_items(docs, read_table(spark, base_dir, "benchmark"))
    return _without(docs, found.select("doc_id").distinct())


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document (``ids``, little-endian 32-bit), their number,
    and the digest of the text that they decode to."""
    bpe = ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    # Written in between, so that the Python workers that encoded also decode;
    # in one step, two sets of them would hold the vocabulary side by side.
    return written(bpe.encode(docs)).select("doc_id", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                            F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = result_of(lambda stage=stage, docs=docs: stage(spark, docs, base_dir))
    return STAGES[-1][1](spark, docs, base_dir)
