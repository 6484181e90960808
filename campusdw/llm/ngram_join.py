"""N-gram Jaccard join: link documents whose sets of word n-grams are almost the same.

Identical sets are one node.  The hashes of a set fall into so many ranges that two
sets above the threshold must agree on several whole ranges.  Sets meet as candidates
where they agree on one of their rarer ranges.  Each family of candidates is first held against one of
its members.  Those that do not match it meet all others of the family in tiles of
like size: bitmap signatures bound the overlap from above by counting bits, and
sorted arrays settle the pairs that are left.  No link is lost and no tile grows with
its family.

A text without words has an empty set and no links.  A text with fewer words than an
n-gram is one n-gram as a whole.  Rows that share a ``doc_id`` are judged one by one;
a component without any id has a NULL ``component_id``.  Only ``doc_id`` and ``text``
are read, so other columns may have any name.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from campusdw.llm.common import materialised, read_table, text_of, without_work_tables, words_of
from campusdw.llm.components import connected_components

WORDS = 3
PERCENT = 90
#: Near copies that training data should hold once.
NEAR_WORDS = 5
NEAR_PERCENT = 80
TILE = 256
#: The keys of all sets are compared in so many turns, each with its share of the keys, to save disk.
KEY_TURNS = 4
BITMAP_BITS = 4096
#: Rows of 64 bits that mark the texts to read again; there are never more, so they can be broadcast.
MARK_ROWS = 1 << 18
#: Stands for the number of sets that hold a key where one partition cannot tell it.
MOST = 1 << 62


def ngrams(text: Column, words: int) -> Column:
    """The sorted distinct hashes of a text's word n-grams, A-Z read as lower case."""
    parts = words_of(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))

    def hashed(of: Column) -> Column:
        several = F.transform(F.sequence(F.lit(1), F.size(of) - (words - 1)), lambda i: F.xxhash64(
            *[F.element_at(of, i + k) for k in range(words)]))
        return (F.when(F.size(of) == 0, F.array().cast("array<bigint>"))
                .when(F.size(of) < words, F.array(F.xxhash64(of))).otherwise(several))

    # The one-element array names the words, so that they are split once.
    return F.sort_array(F.array_distinct(F.element_at(F.transform(F.array(parts), hashed), 1)))


class SizeBands:
    """Bands of set sizes: a set's partners lie in its own band or in the next one up or down."""

    def __init__(self, percent: int):
        self.percent = percent
        edges = [1]
        while edges[-1] < 1 << 31:
            edges.append(edges[-1] * 100 // percent + 1)
        self.edges = np.array(edges)

    def of(self, sizes: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(self.edges, sizes, "right") - 1

    def difference(self, band: int) -> int:
        """The most elements by which linked sets up to this band can differ."""
        largest = int(self.edges[band + 1]) - 1
        return 2 * largest * (100 - self.percent) // (100 + self.percent)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def range_keys(grams: np.ndarray, bands: SizeBands, band: int) -> tuple[np.ndarray, int]:
    """A key for each range of a set's hashes, and how many keys any set linked with it in this band shares.

    There are more ranges than linked sets can differ in, so they agree on the rest.  Empty
    ranges, which many sets have in common, count only where the filled ones are too few
    to be sure of a match.
    """
    differ = bands.difference(band)
    if not differ:
        return np.empty(0, np.int64), 1
    ordered = grams.view(np.uint64) ^ np.uint64(1 << 63)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mixed(ordered))))
    count = differ + differ // 4 + 3
    place = ((ordered >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    ends = np.searchsorted(place, np.arange(count + 1, dtype=np.uint64))
    label = np.arange(count, dtype=np.uint64) + np.uint64(band << 32)
    found = _mixed(sums[ends[1:]] - sums[ends[:-1]] + _mixed(label)).view(np.int64)
    filled = ends[1:] > ends[:-1]
    shared = int(np.count_nonzero(filled)) - differ
    return (found[filled], shared) if shared > 0 else (found, 1)


def _keyed(percent: int):
    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keys of each set in its own band and in the next; of equal sets only a task's first one has any."""
        bands, seen = SizeBands(percent), set()
        for rows in batches:
            found = []
            for node, grams in zip(rows["node"], rows.pop("grams")):
                band, new = int(bands.of(len(grams))), len(grams) and node not in seen
                seen.add(node)
                both = [range_keys(np.asarray(grams), bands, one) for one in (band, band + 1)] if new else []
                found.append([{"shared": shared, "keys": keys} for keys, shared in both if len(keys)])
            yield rows.assign(bands=found)

    return key


def _held_by_several(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of a sorted partition whose key several nodes hold, each node once, with their number as ``holders``.

    The first and the last key may go on in other partitions: they stay and count as the most common.
    """
    first, held = None, None
    for rows in batches:
        if not len(rows):
            continue
        first = rows["key"].iloc[0] if first is None else first
        rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
        key, node = rows["key"].to_numpy(), rows["node"].to_numpy()
        rows = rows[np.r_[True, (key[1:] != key[:-1]) | (node[1:] != node[:-1])]]
        open_key = rows["key"].to_numpy() == rows["key"].iloc[-1]
        held, rows = rows[open_key], rows[~open_key]
        holders = rows.groupby("key")["key"].transform("size").where(rows["key"] != first, MOST)
        yield rows.assign(holders=holders)[holders > 1]
    if held is not None:
        yield held.assign(holders=MOST)


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of next rows with equal keys; a partition's first and last row come as open ends (``key`` is set)."""
    last = None
    for rows in batches:
        if not len(rows):
            continue
        ends = [] if last is not None else [rows.iloc[:1]]
        rows = rows if last is None else pd.concat([last, rows])
        key, node = rows["key"].to_numpy(), rows["node"].to_numpy()
        same = (key[1:] == key[:-1]) & (node[1:] != node[:-1])
        pairs = pd.DataFrame({"a": node[1:][same], "b": node[:-1][same]}).drop_duplicates()
        yield pairs.assign(key=None)
        last = rows.iloc[-1:]
        for end in ends:
            yield pd.DataFrame({"a": end["node"], "b": end["node"], "key": end["key"]})
    if last is not None:
        yield pd.DataFrame({"a": last["node"], "b": last["node"], "key": last["key"]})


def _candidate_edges(sets: DataFrame) -> DataFrame:
    """Edges that join all nodes with a telling key in common, without pairing them all.

    Where linked sets share at least ``shared`` keys, each can leave out its ``shared - 1``
    most common ones and still meets the other.  So passages that many documents quote
    do not make candidates of them.
    """
    # Equal sets from several tasks meet key by key: bringing them together first would move all keys once more.
    keys = sets.select("node", F.posexplode("bands").alias("band", "of")).select(
        "node", "band", "of.shared", F.explode("of.keys").alias("key"))
    # Most keys have one holder and go at once, so only a share of all keys is ever on its way.
    turns = [materialised(
        keys.where(F.pmod("key", F.lit(KEY_TURNS)) == turn).repartitionByRange("key", "node")
        .sortWithinPartitions("key", "node").mapInPandas(
            _held_by_several, "node long, band int, shared int, key long, holders long"), "ngram-shared")
        for turn in range(KEY_TURNS)]
    ordered = reduce(DataFrame.unionByName, turns).groupBy("node", "band", "shared").agg(
        F.sort_array(F.collect_list(F.struct("holders", "key"))).alias("keys"))
    telling = materialised(ordered.where(F.size("keys") >= F.col("shared")).select(
        "node", F.explode(F.slice("keys.key", F.lit(1), F.size("keys") - F.col("shared") + 1)).alias("key")), "ngram-telling")
    ranged = telling.repartitionByRange("key", "node").sortWithinPartitions("key", "node")
    found = materialised(ranged.select("key", "node").mapInPandas(_neighbours, "a long, b long, key long"), "ngram-pairs")
    ends = found.where("key is not null")
    across = ends.join(ends.groupBy("key").agg(F.min("a").alias("first")), "key").select("a", F.col("first").alias("b"))
    return found.where("key is null").select("a", "b").unionByName(across)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the threshold, from the exact size of their intersection."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if len(small) * 100 < len(large) * percent:
        return False
    at = np.searchsorted(large, small)
    common = int(np.count_nonzero(large[np.minimum(at, len(large) - 1)] == small))
    return common * 100 >= percent * (len(a) + len(b) - common)


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    marks = np.zeros((len(sets), BITMAP_BITS), bool)
    for i, one in enumerate(sets):
        marks[i, one & (BITMAP_BITS - 1)] = True
    return np.packbits(marks, axis=1).view(np.uint64)


def _tile_links(percent: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the seeking rows of a tile and its others, but none between rows already connected."""
        rows = rows.drop_duplicates(["node", "seeks"])
        nodes, grams = rows["node"].to_numpy(), [np.asarray(one) for one in rows["grams"]]
        sizes, bitmaps = np.array([len(one) for one in grams]), _bitmaps(grams)
        group = np.unique(nodes, return_inverse=True)[1]
        others = np.flatnonzero(~rows["seeks"].to_numpy())
        found = []
        for i in np.flatnonzero(rows["seeks"].to_numpy()):
            missing = np.bitwise_count(bitmaps[i] & ~bitmaps[others]).sum(axis=1)
            most = np.minimum(sizes[i] - missing.astype(np.int64), sizes[others])
            likely = others[most * 100 >= percent * (sizes[i] + sizes[others] - most)]
            for j in likely:
                if group[i] != group[j] and linked(grams[i], grams[j], percent):
                    found.append((nodes[i], nodes[j]))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return links


def _exact_links(members: DataFrame, percent: int) -> DataFrame:
    """Edges between linked nodes; ``members`` has ``family``, ``node`` and ``grams``."""
    @F.pandas_udf(BooleanType())
    def matches(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([linked(np.asarray(a), np.asarray(b), percent) for a, b in zip(one, other)], dtype=bool)

    heads = members.where("node = family").select("family", F.col("grams").alias("head_grams"))
    held = materialised(members.where("node != family").join(heads, "family").select(
        "family", "node", "grams", matches("grams", "head_grams").alias("matched")), "ngram-members")
    direct = held.where("matched").select(F.col("node").alias("a"), F.col("family").alias("b"))

    edges = [int(edge) for edge in SizeBands(percent).edges]
    band = F.size(F.filter(F.lit(edges), lambda edge: edge <= F.size("grams")))
    counts = held.groupBy("family").agg(
        F.count_if(~F.col("matched")).alias("seeking"), F.count("*").alias("all")).where("seeking > 0")
    small = F.col("all") <= TILE
    tiles = lambda count: F.ceil(F.col(count) / TILE).cast("int")
    spread = (held.join(counts, "family")
              .withColumn("band", F.when(small, 0).otherwise(band)))
    columns = ["family", "node", "grams"]
    salt = lambda count: F.pmod(F.xxhash64("node"), tiles(count)).cast("int")
    numbers = lambda count: F.explode(F.sequence(F.lit(0), tiles(count) - 1))
    seekers = (spread.where("not matched").withColumn("seeks", F.lit(True)).withColumn("row", salt("seeking"))
               .withColumn("band", F.explode(F.when(small, F.array(F.lit(0))).otherwise(
                   F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1))))
               .select(*columns, "seeks", "band", "row", numbers("all").alias("column")))
    others = (spread.withColumn("seeks", F.lit(False)).withColumn("column", salt("all"))
              .select(*columns, "seeks", "band", numbers("seeking").alias("row"), "column"))
    tile = ["family", "band", "row", "column"]
    # Dealt anew by tile: the joins above left each family in one place.
    in_tiles = seekers.unionByName(others).repartition(*tile).groupBy(*tile).applyInPandas(
        _tile_links(percent), "a long, b long")
    return direct.unionByName(in_tiles)


def _marked(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``hash`` the wanted ones hold, and a few others: most texts are left out where they lie."""
    place = F.expr(f"pmod(hash, {MARK_ROWS})")
    bit = F.expr("shiftleft(1L, cast(pmod(shiftright(hash, 32), 64) as int))")
    marks = wanted.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("marks"))
    return rows.join(F.broadcast(marks), place == F.col("place")).where(F.col("marks").bitwiseAND(bit) != 0).drop(
        "place", "marks")


def link_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in reach by links, for every row.

    Two documents link when their sets share at least ``percent`` of their union.
    """
    rows = docs.select("doc_id", text_of("text").alias("_text"))
    grams = rows.withColumn("grams", ngrams(F.col("_text"), words))
    sized = grams.select(F.col("doc_id").cast("string"), F.xxhash64("_text").alias("version"),
                         F.xxhash64("grams").alias("node"), "grams")
    sets = materialised(sized.withColumn("n_shingles", F.size("grams").cast("long")).mapInPandas(
        _keyed(percent), "doc_id string, version long, node long, n_shingles long, "
                         "bands array<struct<shared: int, keys: array<bigint>>>"), "ngram-sets")
    sets = sets.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))

    families = materialised(connected_components(_candidate_edges(sets)), "ngram-families")
    one_each = (sets.select("doc_id", "version", "node").join(families.withColumnRenamed("component", "family"), "node")
                .groupBy("node", "family").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "version")).alias("row"))
                .select("node", "family", F.xxhash64("row.doc_id", "row.version").alias("hash")))
    picked = materialised(one_each, "ngram-picked")
    members = (_marked(rows.withColumn("hash", F.xxhash64("doc_id", F.xxhash64("_text"))), picked).join(picked, "hash")
               .select("family", "node", ngrams(F.col("_text"), words).alias("grams")))
    components = materialised(connected_components(_exact_links(members, percent)), "ngram-components")

    labelled = sets.select("doc_id", "node", "n_shingles").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    lowest = labelled.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def one_of_each(docs: DataFrame, words: int = NEAR_WORDS, percent: int = NEAR_PERCENT) -> DataFrame:
    """The documents, all their columns kept, without the near copies of a document with a smaller id.

    Documents without words or without an id all stay, as do rows that share the smallest id.
    """
    def copies() -> DataFrame:
        linked_ids = link_documents(docs, words, percent).where("n_shingles > 0 and doc_id != component_id")
        return linked_ids.select("doc_id").distinct()

    # The sets and their keys take more room than the texts, and later steps need only the ids.
    found = without_work_tables(docs.sparkSession, copies, "near-copies")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """Set size and component of every row of ``documents``."""
    return link_documents(read_table(spark, root, "documents"))
