"""The trie of conversation prefixes: how much text conversations share from their first turn on.

A node stands for the distinct sequence of the first ``depth`` turns of some conversations,
its members; the root at depth 0 holds no turn and has all conversations as members.  A node is named
by its depth and its smallest member.

Totals over subtrees are rolled up in bands of ``HEIGHT`` depths.  Each node adds its values to its
ancestors within its band only.  The tops of the bands then hand their sums to the tops above
them, and the completed sum of each goes to the nodes of the band just above.  This takes three
aggregations at any depth, and no node expands to more than ``HEIGHT`` rows and one for each band.

Turns come in the order of ``turn``, NULL first and equal numbers in the order of a hash of their
content.  A NULL role or text is empty.  Repeated rows are repeated turns.  Rows without a ``conv_id``
belong to no conversation and take no part.  Texts are hashed as a whole and then left behind, so
long ones cost no memory.  Without conversations there is no root either, and the result is empty.  Only the
named columns are read, so others may have any name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusdw.llm.common import materialised, text_of, words_of

HEIGHT = 32
#: A prefix is known by two 64-bit hashes.
KEY = ["k1", "k2"]
SUMS = ["n_children", "n_leaves", "saved_tokens"]
NO_MEMBER = hashlib.sha256().hexdigest()


def _turn_hashes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per turn its order, the hashes of its content and its words, after one first row for each conversation."""
    role, text = text_of("role"), text_of("text")
    hashed = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("after"), "turn", F.xxhash64(role, text).alias("c1"),
        F.xxhash64(F.lit(1), role, text).alias("c2"), F.size(words_of(text)).cast("long").alias("words"))
    all_ids = (turns if conversations is None else conversations).select("conv_id").where("conv_id is not null")
    zero = F.lit(0).cast("long")
    return hashed.unionByName(all_ids.distinct().select(
        "conv_id", F.lit(0).alias("after"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        zero.alias("c1"), zero.alias("c2"), zero.alias("words")))


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation and depth: the prefix's key, its last turn's words, whether the conversation ends."""
    in_order = Window.partitionBy("conv_id").orderBy("after", F.asc_nulls_first("turn"), "c1", "c2")
    placed = _turn_hashes(turns, conversations).withColumn("depth", F.row_number().over(in_order) - 1)
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    return placed.select("conv_id", "depth", "words", F.lead("depth").over(so_far).isNull().alias("ends"),
                         *[F.bit_xor(F.xxhash64("depth", c)).over(so_far).alias(k) for k, c in zip(KEY, ("c1", "c2"))])


def _nodes(prefixes: DataFrame, height: int) -> DataFrame:
    """Each distinct prefix with its members' number, its own values and the keys of the ancestors it reports to."""
    merged = prefixes.groupBy("depth", *KEY).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.sum(F.col("ends").cast("long")).alias("n_ends")).drop(*KEY)
    # The smallest member of a node leads to its ancestors.
    key, top = F.struct(*KEY), F.col("depth") % height == 0
    path = Window.partitionBy("conv_id").orderBy("depth")
    band = Window.partitionBy("conv_id", "band").orderBy("depth")
    led = (prefixes.drop("ends").join(merged, ["conv_id", "depth"], "left")
           .withColumn("band", F.floor(F.col("depth") / height))
           .withColumn("within", F.collect_list(key).over(band))
           .withColumn("parent", F.lag(key).over(path))
           .withColumn("above", F.when(top, F.lag("within").over(path)))
           .withColumn("tops", F.when(top, F.collect_list(F.when(top & (F.col("depth") > 0), key)).over(path))))
    return led.where("n_convs is not null").select(
        "conv_id", "depth", *KEY, "n_convs", "n_ends", "parent", "within", "above", "tops",
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in SUMS])


def _reported(rows: DataFrame, ancestors: str, child: Column, leaves: str, saved: str) -> DataFrame:
    """The values of each row once for each of its ancestors; ``child`` tells the parent's place in the list."""
    return rows.select(F.posexplode(ancestors).alias("place", "to"), child.alias("child"), leaves, saved).select(
        "to.*", (F.col("place") == F.col("child")).cast("long").alias("n_children"),
        F.col(leaves).alias("n_leaves"), F.col(saved).alias("saved_tokens"))


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Children, leaves and saved words in the subtree of every node."""
    local = materialised(_summed(_reported(nodes, "within", F.size("within") - 2, "leaf", "saved")), "trie-bands")
    tops = nodes.where("above is not null").select(*KEY, "above", "tops")
    to_tops = tops.join(local, KEY)
    whole = _summed(_reported(to_tops, "tops", F.lit(-1), "n_leaves", "saved_tokens")).drop("n_children")
    to_above = tops.join(whole, KEY)
    return _summed(local.unionByName(_reported(to_above, "above", F.size("above") - 1, "n_leaves", "saved_tokens")))


def _id_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ids of rows sorted by node and id, joined by commas: one text for each node and batch."""
    for rows in batches:
        if len(rows):
            lists = rows.groupby(KEY, sort=False)["conv_id"]
            yield pd.DataFrame({"first": lists.min(), "ids": lists.agg(lambda ids: ",".join(map(str, ids)))}).reset_index()


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's lists, sorted by node and first id, joined by commas."""
    node, digest = None, None
    for rows in batches:
        done = []
        for k1, k2, ids in zip(rows["k1"], rows["k2"], rows["ids"]):
            if (k1, k2) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (k1, k2), hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*KEY, "ends_sha256"])


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids in ascending order.

    Many copies of one conversation end at one node.  Their ids are sorted and joined in many tasks, so
    the task that digests them reads a few long texts.
    """
    ids = prefixes.where("ends").select(*KEY, "conv_id")
    ranged = ids.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
    lists = ranged.mapInPandas(_id_lists, "k1 long, k2 long, first long, ids string")
    return lists.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInPandas(
        _digests, "k1 long, k2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """One row for each node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` lists every ``conv_id`` where some may have no turns.  Returned: ``conv_id`` and ``depth``,
    which name the node; ``parent_conv_id``; ``n_convs`` members; ``n_children``; ``n_leaves`` of the subtree;
    ``saved_tokens``, the words that need not be processed again if each node of the subtree is processed once;
    ``ends_sha256`` over the ids of the members that end here.
    """
    prefixes = materialised(_prefixes(turns, conversations), "trie-prefixes")
    nodes = materialised(_nodes(prefixes, height), "trie-nodes")
    parents = nodes.select(F.struct(*KEY).alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.select("conv_id", "depth", *KEY, "parent", "n_convs").join(parents, "parent", "left")
    return (named.join(_subtree_sums(nodes), KEY).join(_end_digests(prefixes), KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", *SUMS,
                    F.coalesce("ends_sha256", F.lit(NO_MEMBER)).alias("ends_sha256")))
