"""Byte-level BPE token ids of whole texts, and their bytes back.

Long texts are cut into chunks that many tasks encode side by side. Nominal
cuts fall anywhere, so each chunk reads on into its neighbour up to the first
place where the pre-tokens of both are in step again: after a character that is
no white space and before one that is, every way of splitting has a boundary.
Chunks are joined at these places, so no token depends on the cutting.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.tables import prepare_workers, read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 10
_UP_TO_STEP = r"(?Us)^.*?\S(?=\s)"


@lru_cache(maxsize=4)
def _codec(ranks: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoder and the bytes of each id, built once in each process from a
    rank file's content."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    by_id = [b""] * (max(table.values()) + 1)
    for token, rank in table.items():
        by_id[rank] = token
    return tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}), by_id


class ByteBpe:
    """Encodes and decodes columns with one rank file, which every task gets as
    a broadcast of the vocabulary's fixed size."""

    def __init__(self, spark: SparkSession, rank_file: str):
        prepare_workers(spark)
        with open(rank_file, "rb") as f:
            self._ranks = spark.sparkContext.broadcast(f.read())

    def _ids(self, text: Column) -> Column:
        ranks = self._ranks

        @F.pandas_udf("binary")
        def ids(texts: pd.Series) -> pd.Series:
            encoder, _ = _codec(ranks.value)
            return texts.map(lambda t: np.array(encoder.encode_ordinary(t), "<u4").tobytes())
        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids (little-endian, 4 bytes each) stand for."""
        ranks = self._ranks

        @F.pandas_udf("binary")
        def raw(rows: pd.Series) -> pd.Series:
            _, by_id = _codec(ranks.value)
            return rows.map(lambda i: b"".join(map(by_id.__getitem__, np.frombuffer(i, "<u4").tolist())))
        return raw(ids)

    def encode(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               chunk_chars: int = CHUNK_CHARS) -> DataFrame:
        """Token ids of every whole text, without special tokens.

        Returns one row per input row: ``<id_col>`` and ``ids`` (little-endian
        unsigned 32-bit integers). Null and empty texts have no ids; null and
        repeated identifiers stay as they are. Other columns are ignored.
        """
        rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
        short = rows.filter(F.length("body") <= chunk_chars).select("id", self._ids(F.col("body")).alias("ids"))
        long = rows.filter(F.length("body") > chunk_chars).withColumn("row", F.monotonically_increasing_id())
        chunks = long.select("row", "id", F.posexplode(_chunks(F.col("body"), chunk_chars)).alias("k", "piece"))
        encoded = chunks.repartition("row", "k").select("row", "id", "k", self._ids(F.col("piece")).alias("ids"))
        whole = encoded.groupBy("row").applyInPandas(_joined, encoded.select("id", "ids").schema)
        return short.unionByName(whole).select(F.col("id").alias(id_col), "ids")


def _chunks(text: Column, size: int) -> Column:
    """Pieces of a text that are cut where pre-tokens are in step."""
    def in_step(at: Column) -> Column:
        """Offset of the first such place behind ``at``: usually in the overlap
        with the next chunk, else anywhere behind it, else the end."""
        near = F.length(F.regexp_extract(F.substring(text, at + 1, F.lit(OVERLAP_CHARS)), _UP_TO_STEP, 0))
        far = F.length(F.regexp_extract(F.substring(text, at + 1, F.length(text)), _UP_TO_STEP, 0))
        return F.when(near > 0, at + near).when(far > 0, at + far).otherwise(F.length(text))

    nominal = F.sequence(F.lit(0), F.floor((F.length(text) - 1) / size).cast("int"))
    start = lambda k: F.when(k == 0, 0).otherwise(in_step(k * size))
    end = lambda k: F.when((k + 1) * size >= F.length(text), F.length(text)).otherwise(in_step((k + 1) * size))
    return F.transform(nominal, lambda k: F.substring(text, start(k) + 1, end(k) - start(k)))


def _joined(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces = pieces.sort_values("k")
    return pd.DataFrame({"id": pieces["id"].iloc[:1].array, "ids": [b"".join(pieces["ids"])]})


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token count of every text, and digests of its ids and of the bytes that
    they decode to."""
    bpe = ByteBpe(docs.sparkSession, rank_file)
    return bpe.encode(docs).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token digests of every document; ``tokenizer_dir`` defaults to the
    environment variable ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(read_table(spark, base_dir, "documents"), os.path.join(folder, RANK_FILE))
