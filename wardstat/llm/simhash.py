"""Near-duplicates by SimHash fingerprints that meet at shared anchor points.

A fingerprint of 64 bits is cut into three parts. Two fingerprints that differ
in at most ``max_bits`` bits differ in at most ``max_bits // 3`` bits of some
part. The points of a covering code (Hamming's code of length 15 beside the
part's remaining bits) serve as anchors: every value of a part lies within one
bit of an anchor. A value goes to each anchor within that radius plus the
part's threshold, so it meets every value that is near enough at that value's
own anchor, where whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.components import components
from wardstat.llm.tables import prepare_workers, read_table, written

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
PART_BITS = (21, 21, 22)
CODE_BITS = 15
RADIUS = 1
SMALL_GROUP = 48
_BLOCK = 1 << 15
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, repeats included (no word: 0)."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    ones, n = np.zeros(64, np.int64), len(words) - shingle_words + 1
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for at in range(0, n, _BLOCK):
        part = words[at:min(at + _BLOCK, n) + shingle_words - 1]
        shingles = map(join, zip(*(part[i:] for i in range(shingle_words)), strict=False))
        hashes = np.array([digest(s, HASH_SEED) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _flips(bits: int, reach: int) -> list[np.ndarray]:
    """For each syndrome of a value's code bits: what to flip to reach the
    anchors within ``reach`` bits, nearest first."""
    found: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(reach + 1):
        for chosen in combinations(range(bits), weight):
            syndrome = 0
            for i in chosen:
                syndrome ^= i + 1 if i < CODE_BITS else 0
            found[syndrome].append(sum(1 << i for i in chosen))
    return [np.array(f, np.int64) for f in found]


def _at_anchors(batches: Iterator[pd.DataFrame], reach: int) -> Iterator[pd.DataFrame]:
    """Each fingerprint once for every anchor it goes to. ``home`` marks its
    nearest anchor, which lies within the covering radius."""
    flips = {bits: _flips(bits, reach) for bits in set(PART_BITS)}
    for batch in batches:
        whole = batch["fingerprint"].to_numpy(np.int64)
        for at in range(0, len(whole), _BLOCK):
            prints, low = whole[at:at + _BLOCK], 0
            for part, bits in enumerate(PART_BITS):
                value = (prints >> low) & ((1 << bits) - 1)
                syndrome = np.zeros(len(value), np.int64)
                for i in range(CODE_BITS):
                    syndrome ^= ((value >> i) & 1) * (i + 1)
                for s, masks in enumerate(flips[bits]):
                    mine = syndrome == s
                    if mine.any():
                        anchors = value[mine][:, None] ^ masks
                        home = np.broadcast_to(np.arange(len(masks)) == 0, anchors.shape)
                        yield pd.DataFrame({
                            "anchor": ((part << max(PART_BITS)) | anchors).ravel().astype(np.int32),
                            "fingerprint": np.repeat(prints[mine], len(masks)), "home": home.ravel()})
                low += bits


def _near(x: np.ndarray, y: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count((x ^ y).view(np.uint64)) <= max_bits


def _spanning_links(prints: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links that connect what is connected within one dense group: each
    fingerprint is reached once, so there are fewer links than members."""
    left, a, b = prints, [], []
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            here = todo.pop()
            near = _near(left, here, max_bits)
            if near.any():
                reached = left[near]
                a.append(np.full(len(reached), here))
                b.append(reached)
                todo.extend(reached)
                left = left[~near]
    return a, b


def _links_in_group(prints: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[list, list]:
    own, a, b, n = prints[home], [], [], 0
    step = max(1, (1 << 20) // len(prints))
    for at in range(0, len(own), step):
        i, j = np.nonzero(_near(own[at:at + step, None], prints[None, :], max_bits))
        other = own[at + i] != prints[j]
        a.append(own[at + i[other]])
        b.append(prints[j[other]])
        n += int(other.sum())
        if n > 8 * len(prints):
            return _spanning_links(prints, max_bits)
    return a, b


def _links(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links among the fingerprints at each anchor; rows come sorted by anchor."""
    def linked(anchor: np.ndarray, prints: np.ndarray, home: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        sizes = np.diff(np.r_[starts, len(anchor)])
        a, b = [], []
        for k in np.flatnonzero(sizes > SMALL_GROUP):
            x, y = _links_in_group(*(v[starts[k]:starts[k] + sizes[k]] for v in (prints, home)), max_bits)
            a += x
            b += y
        few = np.repeat(sizes <= SMALL_GROUP, sizes)
        anchor, prints, home = anchor[few], prints[few], home[few]
        for apart in range(1, SMALL_GROUP):
            same = np.flatnonzero(anchor[apart:] == anchor[:-apart])
            if not len(same):
                break
            x, y = prints[same], prints[same + apart]
            near = _near(x, y, max_bits) & (home[same] | home[same + apart])
            a.append(x[near])
            b.append(y[near])
        if not a:
            return pd.DataFrame({"a": np.array([], np.int64), "b": np.array([], np.int64)})
        a, b = np.concatenate(a), np.concatenate(b)
        return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)}).drop_duplicates()

    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        if not len(batch):
            continue
        rows = (batch["anchor"].to_numpy(), batch["fingerprint"].to_numpy(), batch["home"].to_numpy())
        cut = int(np.searchsorted(rows[0], rows[0][-1]))
        if cut:  # the last anchor may go on in the next batch
            held.append(tuple(v[:cut] for v in rows))
            yield linked(*map(np.concatenate, zip(*held, strict=True)))
            held = []
        held.append(tuple(v[cut:] for v in rows))
        if held[0][0][0] != rows[0][-1]:
            yield linked(*map(np.concatenate, zip(*held[:-1], strict=True)))
            held = held[-1:]
    if held:
        yield linked(*map(np.concatenate, zip(*held, strict=True)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of near-duplicate texts.

    Texts link when their fingerprints differ in at most ``max_bits`` bits (up
    to 5); groups are what links connect. Equal fingerprints are compared once,
    however many rows have them. Null and empty texts have the fingerprint zero
    and link like any other. Rows keep null or repeated identifiers; a group of
    null identifiers only has a null component. Other columns are ignored.

    Returns ``<id_col>, fingerprint`` (16 hex digits) and ``component_id`` (the
    smallest identifier in the group).
    """
    if max_bits // len(PART_BITS) > 1:
        raise ValueError("max_bits can be 5 at most")
    prepare_workers(docs.sparkSession)
    reach = RADIUS + max_bits // len(PART_BITS)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    hashed = written(docs.select(F.col(id_col).alias("id"), prints(F.col(text_col)).alias("fingerprint")))
    first = hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    placed = first.select("fingerprint").mapInPandas(
        lambda b: _at_anchors(b, reach), "anchor int, fingerprint long, home boolean")
    links = placed.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        lambda b: _links(b, max_bits), "a long, b long")
    groups = first.join(components(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = groups.withColumn("component", F.coalesce("component", "fingerprint"))
    least = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(least, "component").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
