"""Merge conversations that begin with the same turns into one tree, to train on shared turns once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestflow.llm.radix_tree import build_tree, shared_length, top_down
from ingestflow.llm.scratch import Scratch, broadcast_if_small
from ingestflow.operators.ordering import global_rank

#: Bytes of a turn's id.
WIDTH = 16

NOTHING = hashlib.sha256(b"").hexdigest()
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
PART = NODE + ", chunk long, parent binary, path array<binary>, n_words long, ends string"


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation the ids of its turns and how many words each has, in order."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # The length keeps a role apart from the text after it.
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    slim = turns.select("conv_id", F.struct(
        "turn", F.unhex(F.substring(digest, 1, 2 * WIDTH)).alias("id"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).alias("turn"))
    if conversations is not None:
        slim = slim.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))
    return slim.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("turns")).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turns.id").alias("path"),
        F.col("turns.words").alias("words"))


def _digests(key: bytes, turns: int) -> list[bytes]:
    """The identity of every beginning of ``key`` of 0 up to ``turns`` turns."""
    state, found = hashlib.sha256(), []
    for i in range(turns + 1):
        found.append(state.digest()[:WIDTH])
        state.update(key[i * WIDTH:(i + 1) * WIDTH])
    return found


def _subtrees(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one run of sorted conversations.

    The first and last row may belong to the runs beside it. Nodes that a neighbour has too get the
    ``path`` of identities from the root; their figures leave out nodes of that kind.
    """
    rows = rows.sort_values("rank")
    keys = [b"".join(path) for path in rows["path"]]
    chunk, own = int(rows["chunk"].iloc[0]), rows["own"].to_numpy()
    before = -1 if own[0] else shared_length(keys[0], keys[1]) // WIDTH
    after = -1 if own[-1] else shared_length(keys[-1], keys[-2]) // WIDTH
    keys = [key for key, mine in zip(keys, own, strict=True) if mine]
    ids, words, end = rows["conv_id"][own].tolist(), rows["words"][own].tolist(), len(keys) - 1
    head, tail = _digests(keys[0], before), _digests(keys[-1], after)

    found: list[dict] = []
    tree = top_down(build_tree(keys))
    below: list[list[tuple]] = [[] for _ in tree]
    for place, (node, above) in reversed(list(enumerate(tree))):
        # Figures of the branches: lowest and highest row, members, smallest id, leaves, saved words, and
        # the nodes that still lack one above them.
        parts = below[place] + [(row, row, 1, ids[row], 0, 0, []) for row in node.ends]
        low, high = min(p[0] for p in parts), max(p[1] for p in parts)
        n, least = sum(p[2] for p in parts), min(p[3] for p in parts)
        leaves, saved = sum(p[4] for p in parts), sum(p[5] for p in parts)
        tops = [top for p in parts for top in p[6]]
        below[place] = []
        # Only whole turns make a node; a compressed path may hold several.
        for depth in range(node.depth // WIDTH, tree[above][0].depth // WIDTH if above >= 0 else -1, -1):
            path = (head[:depth + 1] if low == 0 and depth <= before else
                    tail[:depth + 1] if high == end and depth <= after else None)
            n_words = int(words[low][depth - 1]) if depth else 0
            ended = sorted(ids[row] for row in node.ends) if depth * WIDTH == node.depth else []
            ends = ",".join(map(str, ended))
            if path is None:
                leaves, saved = leaves if tops else 1, saved + (n - 1) * n_words
            new = {"conv_id": least, "depth": depth, "parent_conv_id": None, "n_convs": n,
                   "n_children": len(tops), "n_leaves": leaves, "saved_tokens": saved,
                   "ends_sha256": None if path else hashlib.sha256(ends.encode()).hexdigest(),
                   "chunk": chunk, "parent": None, "path": path, "n_words": n_words, "ends": ends if path else None}
            for top in tops:
                top.update({"parent": path[-1]} if path else {"parent_conv_id": least})
            found.append(new)
            leaves, saved, tops = (0, 0, []) if path else (leaves, saved, [new])
        if above >= 0:
            below[above].append((low, high, n, least, leaves, saved, tops))
    return pd.DataFrame(found).astype({"parent_conv_id": "Int64"})


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash the joined lists of each node; rows come sorted by node and run."""
    node, state = None, None
    for batch in batches:
        done = []
        for key, ends in zip(batch["id"], batch["ends"], strict=True):
            if key == node:
                state.update(b"," + ends.encode())
            else:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ends.encode())
        yield pd.DataFrame(done, columns=["id", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, state.hexdigest())], columns=["id", "ends_sha256"])


def _merge(parts: DataFrame, scratch: Scratch) -> DataFrame:
    """One row for each node that several runs hold."""
    split = parts.where("path is not null").withColumn("id", F.element_at("path", -1))
    nodes = scratch.table("split", split.groupBy("id").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_whole"), F.sum("n_leaves").alias("leaves"),
        F.sum("saved_tokens").alias("saved"), F.first("n_words").alias("n_words"), F.first("path").alias("path")))
    children = nodes.where("depth > 0").groupBy(F.element_at("path", -2).alias("id")).agg(F.count("*").alias("n_split"))
    counted = nodes.join(children, "id", "left").withColumn("n_children", F.col("n_whole") + F.coalesce("n_split", F.lit(0)))
    totals = counted.select(
        F.explode("path").alias("id"), (F.col("leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
        (F.col("saved") + (F.col("n_convs") - 1) * F.col("n_words")).alias("saved")).groupBy("id").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    hashes = (split.where("ends != ''").select("id", "chunk", "ends").repartition("id")
              .sortWithinPartitions("id", "chunk").mapInPandas(_hash_ends, "id binary, ends_sha256 string"))
    return scratch.table("merged", counted.drop("leaves", "saved").join(totals, "id").join(hashes, "id", "left").select(
        "id", F.when(F.col("depth") > 0, F.element_at("path", F.greatest(-F.size("path"), F.lit(-2)))).alias("parent"),
        "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None,
                      tree_size: int = 1000) -> DataFrame:
    """One row for every distinct beginning of a conversation, from the empty one at the root.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``conversations`` may list more ``conv_id``, of conversations without a turn.

    A node stands for the same first ``depth`` turns (role and text) of ``n_convs`` conversations;
    ``conv_id`` is the smallest of them and ``parent_conv_id`` that of the node one turn shorter.
    ``n_children`` nodes are one turn longer, and ``n_leaves`` nodes without children lie below it or are
    it. ``saved_tokens`` are the words that needn't be read again when every node of the subtree is read
    once. ``ends_sha256`` identifies the conversations that end here: the hash of their ids, ascending
    and joined by commas.

    Every turn becomes a fixed-width id, so a conversation is a byte string. The sorted strings are cut
    into runs of ``tree_size``, whatever they share, and each run becomes an adaptive radix tree. Nodes on
    the border of two runs are then summed.

    A NULL role or text counts as empty, turns go by ``turn`` with NULL first (equal ones by a hash of
    their content), repeated rows are repeated turns, and rows without a ``conv_id`` are left out. An
    empty table has no nodes. One conversation's turn ids (16 bytes each) must fit in a task's memory.
    """
    scratch = Scratch(turns.sparkSession, "conversation-tree")
    ranked = global_rank(_paths(turns, conversations), [F.col("path"), F.col("conv_id")])
    place = F.col("rank") - 1
    chunk = F.floor(place / tree_size)
    # The rows at a run's ends also go to the run beside it, to tell which nodes both have.
    runs = ranked.withColumn("to", F.explode(F.array_distinct(F.array(
        chunk, F.floor((place + 1) / tree_size), F.floor((place - 1) / tree_size))))).where("to >= 0")
    own = runs.select("rank", "conv_id", "path", "words", F.col("to").alias("chunk"), (F.col("to") == chunk).alias("own"))
    parts = scratch.table("parts", own.groupBy("chunk").applyInPandas(_subtrees, PART))
    merged = _merge(parts, scratch)
    above = broadcast_if_small(merged.select(F.col("id").alias("parent"), F.col("conv_id").alias("above")))
    nodes = parts.where("path is null").unionByName(merged, allowMissingColumns=True)
    return nodes.join(above, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*(c.split()[0] for c in NODE.split(", ")))
