"""The trie of conversations that begin alike.

Conversations are sorted by their turns, so those that share a beginning are
neighbours, and the length of the beginning that two neighbours share is an edge
between them. Union-find takes the edges of a range from the deepest to the
shallowest: whatever an edge joins shares exactly that many turns, so every merge is
a branching node of the trie, and the turns between a node and the one above it are a
chain of nodes with the same conversations.

Each range of the sorted conversations becomes a forest in one task. A node whose
conversations go on in the next range is contracted to its counts there; all counts
are sums over conversations and their edges, so the pieces of a node are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.llm.mixing import word_count
from wardstat.llm.tables import prepare_workers, written
from wardstat.session import checkpoint_dir

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = {"conv_id": "bigint", "depth": "bigint", "first_part": "bigint", "part": "bigint", "parent_part": "bigint",
         "parent_conv_id": "bigint", **dict.fromkeys(_COUNTS, "bigint"), "ends": "string", "ends_sha256": "string"}
_NODE_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in _NODE.items())
_ARROW = pa.schema([(name, pa.int64() if kind == "bigint" else pa.string()) for name, kind in _NODE.items()])
_NOBODY = hashlib.sha256(b"").hexdigest()
_ROWS = 50_000


def _shared(a: Column, b: Column) -> Column:
    """How many leading elements two arrays have in common."""
    same = F.zip_with(F.slice(a, F.lit(1), F.least(F.size(a), F.size(b))), F.slice(b, F.lit(1), F.least(F.size(a), F.size(b))),
                      lambda x, y: x == y)
    differs = F.array_position(same, F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("long")


def sorted_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``keys`` (a digest of role and
    text of each turn, in order) and ``words`` (of each turn)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "UTF-8")))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(text).alias("tie"), key.alias("key"), word_count(text).alias("words"))
    rows = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    if conversations is not None:
        rows = conversations.select("conv_id").distinct().join(rows, "conv_id", "full")
    entries = F.coalesce("t", F.array().cast(rows.schema["t"].dataType))
    return rows.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform(entries, lambda t: t["key"]).alias("keys"),
        F.transform(entries, lambda t: t["words"]).alias("words"))


class _Range:
    """One range of the sorted conversations.

    ``before`` and ``after`` are the numbers of turns that its first and last
    conversation share with their neighbours outside, -1 without one.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, keys: np.ndarray, words: np.ndarray, before: int, after: int):
        self.ids, self.sizes, self.before, self.after = ids, sizes, before, after
        first = np.r_[0, np.cumsum(sizes)]
        # Words in the first k turns of conversation i stand at self.start[i] + k.
        total = np.r_[0, np.cumsum(words)]
        self.start = first[:-1] + np.arange(len(ids))
        owner = np.repeat(np.arange(len(ids)), sizes + 1)
        at = np.arange(len(owner)) - owner
        self.said = total[at] - total[first[owner]]
        self.shared = np.zeros(len(ids), np.int64)
        alike, k = np.arange(1, len(ids)), 0
        while len(alike):
            alike = alike[np.minimum(sizes[alike], sizes[alike - 1]) > k]
            alike = alike[(keys[first[alike] + k] == keys[first[alike - 1] + k]).all(axis=1)]
            k += 1
            self.shared[alike] = k
        self.shared[0] = before

    def forest(self) -> dict[str, np.ndarray]:
        """Nodes at which conversations end or part, each with the depth of the
        one above it, by union-find over the edges in descending depth."""
        n, shared = len(self.ids), self.shared.tolist()
        leaf = np.r_[self.shared[1:], self.after] < self.sizes
        known = self.said[self.start + np.maximum(self.shared, 0)].tolist()
        # Components are neighbours in the order, so the first one names them and `head` finds it from the last one.
        head, last = list(range(n)), list(range(n))
        top, low, count, leaves = self.sizes.tolist(), self.ids.tolist(), [1] * n, leaf.astype(int).tolist()
        ends, children, repeated = [1] * n, [0] * n, [0] * n
        below: list[list[int]] = [[] for _ in range(n)]
        nodes: list[tuple[int, ...]] = []
        parent: list[int] = []

        def close(c: int, depth: int) -> None:
            """Component ``c`` becomes a node whose parent stands at ``depth``."""
            for child in below[c]:
                parent[child] = len(nodes)
            below[c] = [len(nodes)]
            nodes.append((c, last[c], top[c], depth, low[c], count[c], children[c], leaves[c], repeated[c], ends[c]))
            parent.append(-1)
            # A child that began in an earlier range was counted there.
            top[c], ends[c], children[c] = depth, 0, int(c > 0 or self.before <= depth)

        for i in (np.argsort(-self.shared[1:], kind="stable") + 1).tolist():
            a, depth = head[i - 1], shared[i]
            for c in (a, i):
                if top[c] > depth:
                    close(c, depth)
            head[last[i]], last[a] = a, last[i]
            low[a] = min(low[a], low[i])
            repeated[a] += repeated[i] + known[i]
            for sums in (count, leaves, ends, children):
                sums[a] += sums[i]
            below[a] += below[i]
        close(0, -1)
        names = ("first", "last", "top", "above", "low", "n_convs", "n_children", "n_leaves", "repeated", "ends")
        return {**dict(zip(names, np.array(nodes, np.int64).T, strict=True)), "parent": np.array(parent)}

    def nodes(self, part: int, begins: np.ndarray) -> Iterator[pa.RecordBatch]:
        """A row for each node at each depth; ``begins[d]`` is the range in which a
        node of depth d that comes from earlier ranges starts."""
        f = self.forest()
        chain = f["top"] - f["above"]
        stops = np.searchsorted(np.cumsum(chain), np.arange(_ROWS, chain.sum() + _ROWS, _ROWS), side="right")
        for lo, hi in zip(np.r_[0, stops[:-1]], np.r_[stops[:-1], len(chain)], strict=True):
            row = np.repeat(np.arange(lo, hi), chain[lo:hi])
            if len(row):
                yield self._rows(f, row, np.cumsum(chain[lo:hi]), part, begins)

    def _rows(self, f: dict[str, np.ndarray], row: np.ndarray, ends_at: np.ndarray, part: int,
              begins: np.ndarray) -> pa.RecordBatch:
        depth = f["top"][row] - (ends_at[row - row[0]] - 1 - np.arange(len(row)))
        n, at_top, first = f["n_convs"][row], depth == f["top"][row], f["first"][row]
        came = (first == 0) & (self.before >= depth)
        goes = (f["last"][row] == len(self.ids) - 1) & (self.after >= depth)
        above = np.where(depth - 1 > f["above"][row], row, f["parent"][row])
        parent_came = (f["first"][above] == 0) & (self.before >= depth - 1)
        parent_goes = (f["last"][above] == len(self.ids) - 1) & (self.after >= depth - 1)
        parent_open, root = parent_came | parent_goes, depth == 0
        said = self.said[self.start[first] + np.maximum(depth - 1, 0)]
        saved = f["repeated"][row] - (n - 1) * said + came * (self.said[self.start[0] + max(self.before, 0)] - said)
        ends, digests = [None] * len(row), [_NOBODY] * len(row)
        for i in np.flatnonzero(at_top & (f["ends"][row] > 0)).tolist():
            ids = ",".join(map(str, self.ids[first[i]:first[i] + f["ends"][row[i]]].tolist()))
            if came[i] or goes[i]:
                ends[i] = ids
            else:
                digests[i] = hashlib.sha256(ids.encode()).hexdigest()
        whole = lambda values, null=None: pa.array(values.astype(np.int64), pa.int64(), mask=null)
        children = np.where(at_top, f["n_children"][row], ~((first == 0) & (self.before > depth)))
        return pa.RecordBatch.from_arrays([
            whole(f["low"][row]), whole(depth), whole(np.where(came, begins[depth], part), ~(came | goes)),
            whole(np.full(len(row), part)), whole(np.where(parent_came, begins[depth - 1], part), ~parent_open | root),
            whole(f["low"][above], parent_open | root), whole(n), whole(children), whole(f["n_leaves"][row]), whole(saved),
            pa.array(ends, pa.string()), pa.array(digests, pa.string())], schema=_ARROW)


def _forests(edges: list[tuple[int, int, int]]):
    """Turns each range into the nodes of its forest. ``edges`` has, for each range
    with conversations, its number, the turns that its first conversation shares with
    the one before, and those that all its conversations share."""
    parts, shared, common = ([e[i] for e in edges] for i in range(3))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [(b.column("part")[0].as_py(), b.column("conv_id").to_numpy(), b.column("keys").value_lengths().to_numpy(),
                 b"".join(b.column("keys").flatten().to_pylist()), b.column("words").flatten().to_numpy())
                for b in batches if len(b)]
        if not read:
            return
        part, (ids, sizes, keys, words) = read[0][0], list(zip(*read, strict=True))[1:]
        here = parts.index(part)
        begins, place = [], here
        for depth in range(shared[here], -1, -1):
            while shared[place] >= depth and (place == here or common[place] >= depth):
                place -= 1
            begins.append(parts[place])
        after = shared[here + 1] if here + 1 < len(parts) else -1
        ranged = _Range(np.concatenate(ids), np.concatenate(sizes).astype(np.int64),
                        np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2), np.concatenate(words), shared[here], after)
        known = np.zeros(int(ranged.sizes.max()) + 1, np.int64)
        known[:len(begins)] = begins[::-1]
        yield from ranged.nodes(part, known)
    return build


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from their pieces, which come in order. The identifiers that end
    at a node run through its digest piece by piece."""
    node, digest = None, None
    finished = lambda: pa.RecordBatch.from_pylist([{**node, "ends": None, "ends_sha256": digest.hexdigest()}], _ARROW)
    for batch in batches:
        for piece in batch.to_pylist():
            if node is None or (piece["first_part"], piece["depth"]) != (node["first_part"], node["depth"]):
                if node is not None:
                    yield finished()
                node, digest, ended = piece, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], piece["conv_id"])
                for name in _COUNTS:
                    node[name] += piece[name]
            if piece["ends"] is not None:
                digest.update(f"{',' * ended}{piece['ends']}".encode())
                ended = True
    if node is not None:
        yield finished()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every beginning that conversations have, as the nodes of a trie.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's turns are sorted by
    ``turn`` (null first), ties by role and a hash of the text. Null roles and texts are
    empty. Turns without ``conv_id`` belong to no conversation. ``conversations``, if
    given, names conversations by ``conv_id`` that may have no turns. Other
    columns are ignored; without conversations there are no nodes. All turns of one
    conversation (a digest and a count each) are in one row.

    A node stands for the first ``depth`` turns of the ``n_convs`` conversations that
    begin with them; the root has depth 0. Returns for each node ``conv_id`` (its smallest
    conversation), ``depth``, ``parent_conv_id`` (the same of the node above, null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children from here
    on), ``saved_tokens`` (words that need not be read again from here on when each node
    is read once) and ``ends_sha256`` (digest of the conversations that end here, ascending
    and joined by commas).
    """
    spark = turns.sparkSession
    prepare_workers(spark)
    checkpoint_dir(spark)
    rows = written(sorted_conversations(turns, conversations))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The identifier ends the order, so that a conversation with very many copies spreads over ranges.
    ranged = rows.repartitionByRange(ranges, "keys", "conv_id").sortWithinPartitions("keys", "conv_id").select(
        F.spark_partition_id().cast("long").alias("part"), F.monotonically_increasing_id().alias("at"),
        "conv_id", "keys", "words").checkpoint()
    ends = ranged.groupBy("part").agg(F.min_by("keys", "at").alias("first"), F.max_by("keys", "at").alias("last"))
    before = F.lag("last").over(Window.orderBy("part"))
    edges = ends.select("part", F.coalesce(_shared(F.col("first"), before), F.lit(-1)),
                        _shared(F.col("first"), F.col("last"))).sort("part").collect()
    nodes = written(ranged.select("part", "conv_id", "keys", "words").mapInArrow(
        _forests([tuple(e) for e in edges]), _NODE_SCHEMA))
    pieces = nodes.filter("first_part is not null").repartition("first_part", "depth").sortWithinPartitions(
        "first_part", "depth", "part")
    # A few nodes for each border between ranges.
    whole = written(pieces.mapInArrow(_added_up, _NODE_SCHEMA))
    names = whole.select(F.col("first_part").alias("p"), (F.col("depth") + 1).alias("d"), F.col("conv_id").alias("name"))
    every = nodes.filter("first_part is null").unionByName(whole)
    return every.join(names, (every["parent_part"] == names["p"]) & (every["depth"] == names["d"]), "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "name").alias("parent_conv_id"), *_COUNTS, "ends_sha256")
