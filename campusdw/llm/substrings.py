"""Suffix-array deduplication: remove every byte inside a long string that occurred earlier in the corpus.

Sorting every suffix of the corpus is not needed: each string of ``LENGTH`` bytes has an
anchor, the smallest hash of its ``GRAM``-byte grams, and equal strings have equal
anchors.  Neighbouring strings with one anchor form a stretch.  Stretches equal
to an earlier one are repeats as a whole.  Only where different stretches share an anchor
are the suffixes of their strings sorted, by deep-shallow sorting: multikey
quicksort, eight bytes at a time, down to a shallow depth, then blind tries for the groups
whose common prefix is longer.  A passage quoted in many surroundings gives one anchor any
number of strings, so they are sorted a batch at a time; where an anchor's strings may go on in
another batch, the earliest of each batch are compared by their digests.

Strings are judged on the input and never cross documents.  A NULL text is empty.
Documents are ordered by ``doc_id``, NULL first, and by a hash of their text where
they share an id; rows alike in both are one document.  Only ``doc_id`` and ``text`` are
read, so other columns may have any name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusdw.llm.common import materialised, read_table, text_of

LENGTH = 100
GRAM = 32
SHALLOW = 32
#: Strings are anchored this many at a time within a document; places in between fit the low bits of a hash.
CHUNK = 1 << 20
PLACE = np.uint64((1 << 21) - 1)
NO_ID = -(1 << 63)
BASE = 0x9E3779B97F4A7C15


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, and the powers of the hash base and of its inverse."""
    values = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    powers = [np.cumprod(np.r_[np.uint64(1), np.full(CHUNK + LENGTH, base, np.uint64)])
              for base in (BASE, pow(BASE, -1, 1 << 64))]
    return values, *powers


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def stretches(data: np.ndarray) -> dict[str, np.ndarray]:
    """The strings of up to ``CHUNK`` starts, grouped by anchor: hashes, first start, number of starts, anchor's offset."""
    values, powers, inverse = _tables()
    codes = values[data]
    grams, width = codes, 1
    while width < GRAM:
        grams = grams[:-width] * powers[width] + grams[width:]
        width *= 2
    lowest = (_mixed(grams) & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    span, width = LENGTH - GRAM + 1, 1
    while width * 2 <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:len(lowest) - (span - width)], lowest[span - width:])
    start = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
    count = np.diff(np.r_[start, len(lowest)])
    anchor = (lowest[start] & PLACE).astype(np.int64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * powers[:len(codes)])))
    content = (sums[start + count - 1 + LENGTH] - sums[start]) * inverse[start]
    shape = (count.astype(np.uint64) << np.uint64(8)) | (anchor - start).astype(np.uint64)
    return {"gram": grams[anchor].view(np.int64), "content": _mixed(content + _mixed(shape)).view(np.int64),
            "start": start, "count": count, "offset": anchor - start}


def _anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = []
        for doc, version, text in zip(rows["doc"], rows["version"], rows["_text"]):
            data = np.frombuffer(text.encode(), np.uint8)
            for at in range(0, len(data) - LENGTH + 1, CHUNK):
                one = stretches(data[at:at + CHUNK + LENGTH - 1])
                one["start"] = one["start"] + at
                found.append(pd.DataFrame({"doc": doc, "version": version, **one}))
            if len(found) >= 1000:
                yield pd.concat(found)
                found = []
        if found:
            yield pd.concat(found)


PLACES = ["doc", "version", "start"]


def _sorted_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From stretches sorted by anchor, content and place: whole repeats, and those to compare string by string.

    A stretch is compared when another one shares its anchor, or may do so beyond the rows at hand.
    """
    for rows in batches:
        if not len(rows):
            continue
        gram, content = rows["gram"].to_numpy(), rows["content"].to_numpy()
        places = rows[PLACES].to_numpy()
        new_gram = np.r_[True, gram[1:] != gram[:-1]]
        first = np.maximum.accumulate(np.where(new_gram | np.r_[True, content[1:] != content[:-1]], np.arange(len(rows)), 0))
        repeat = (places != places[first]).any(axis=1)
        of_gram = np.cumsum(new_gram) - 1
        several = np.bincount(of_gram, weights=~repeat) > 1
        several[[0, -1]] = True
        yield rows[repeat | several[of_gram]].assign(repeat=repeat[repeat | several[of_gram]])


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut stretches out of their texts, in two parts that each share more than the anchor with any equal string."""
    half = (LENGTH - GRAM) // 2
    for rows in batches:
        found = []
        for doc, version, text, parts in zip(rows["doc"], rows["version"], rows["_text"], rows["parts"]):
            data = text.encode()
            for part in parts:
                start, end = part["start"], part["start"] + part["count"]
                anchor = start + part["offset"]
                middle = min(max(anchor - half + 1, start), end)
                if start < middle:
                    found.append((xxhash.xxh64_intdigest(data[anchor - half:anchor + GRAM]), doc, version, start,
                                  data[start:middle - 1 + LENGTH]))
                if middle < end:
                    found.append((xxhash.xxh64_intdigest(data[anchor:anchor + GRAM + half]), doc, version, middle,
                                  data[middle:end - 1 + LENGTH]))
            if len(found) >= 10_000:
                yield _piece_frame(found)
                found = []
        yield _piece_frame(found)


def _piece_frame(found: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(found, columns=["key", *PLACES, "piece"])
    return frame.assign(key=frame["key"].to_numpy(np.uint64).view(np.int64))


def equal_strings(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sort the strings at ``starts`` and number them so that equal strings, and only they, share a number."""
    words = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    for width in (1, 2, 4):
        words = (words[:-width] << np.uint64(8 * width)) | words[width:]
    group = np.zeros(len(starts), np.int64)
    todo = np.arange(len(starts))

    def regroup(key: np.ndarray) -> np.ndarray:
        """Part the groups of ``todo`` by a key; strings left alone in their group are done."""
        nonlocal todo
        order = np.lexsort((key, group[todo]))
        todo, key = todo[order], key[order]
        new = np.r_[True, (group[todo][1:] != group[todo][:-1]) | (key[1:] != key[:-1])]
        group[todo] = group.max() + 1 + np.cumsum(new)
        alone = new & np.r_[new[1:], True]
        todo = todo[~alone]
        return todo

    # Multikey quicksort with eight bytes as one letter.
    for depth in range(0, SHALLOW, 8):
        if len(todo):
            regroup(words[starts[todo] + depth])
    # Blind tries: a node branches on the first byte in which any string of a group differs from its first one.
    depths = np.r_[np.arange(SHALLOW, LENGTH - 8, 8), LENGTH - 8]
    while len(todo):
        first = np.r_[True, group[todo][1:] != group[todo][:-1]]
        leader = todo[first][np.cumsum(first) - 1]
        differs = np.full(len(todo), LENGTH)
        open_rows = np.arange(len(todo))
        for depth in depths:
            own = words[starts[todo[open_rows]] + depth] ^ words[starts[leader[open_rows]] + depth]
            unlike = own != 0
            high = 7 - (np.frexp(own[unlike].astype(np.float64))[1] - 1) // 8
            differs[open_rows[unlike]] = depth + np.maximum(high, 0)
            open_rows = open_rows[~unlike]
        branch = np.minimum.reduceat(differs, np.flatnonzero(first))[np.cumsum(first) - 1]
        parted = branch < LENGTH
        todo, branch = todo[parted], branch[parted]
        if len(todo):
            regroup(data[starts[todo] + branch].astype(np.uint64))
    return group


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From pieces sorted by key: runs of starts whose strings occur in an earlier place of the same batch.

    The first and the last key of a batch may go on in others.  Each of their strings comes once more, in its
    earliest place of the batch and with its digest.
    """
    for rows in batches:
        if len(rows):
            yield _repeats_in(rows)


def _repeats_in(rows: pd.DataFrame) -> pd.DataFrame:
    pieces = rows["piece"].tolist()
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    counts = sizes - LENGTH + 1
    piece = np.repeat(np.arange(len(rows)), counts)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    group = equal_strings(np.frombuffer(b"".join(pieces), np.uint8), (np.cumsum(sizes) - sizes)[piece] + within)
    doc, version = rows["doc"].to_numpy()[piece], rows["version"].to_numpy()[piece]
    start = rows["start"].to_numpy()[piece] + within
    order = np.lexsort((start, version, doc, group))
    new = np.r_[True, group[order][1:] != group[order][:-1]]
    first = order[new][np.cumsum(new) - 1]
    later = np.zeros(len(order), bool)
    later[order] = (doc[order] != doc[first]) | (version[order] != version[first]) | (start[order] != start[first])
    hits = np.flatnonzero(later)
    new_run = np.ones(len(hits), bool)
    new_run[1:] = (hits[1:] != hits[:-1] + 1) | (piece[hits[1:]] != piece[hits[:-1]])
    heads = hits[new_run]
    key = rows["key"].to_numpy()
    shared = order[new][((key == key[0]) | (key == key[-1]))[piece[order[new]]]]
    digests = [xxhash.xxh3_128_digest(pieces[i][at:at + LENGTH]) for i, at in zip(piece[shared], within[shared])]
    at = np.r_[heads, shared]
    return pd.DataFrame({"doc": doc[at], "version": version[at], "start": start[at],
                         "count": np.r_[np.diff(np.r_[np.flatnonzero(new_run), len(hits)]), np.ones(len(shared), np.int64)],
                         "string": [None] * len(heads) + digests})


def _identified(docs: DataFrame, *columns: str) -> DataFrame:
    text = text_of("text")
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("version"),
                       text.alias("_text"), *columns)


def repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc``, ``version``, ``start`` and ``count``: runs of starts whose strings occurred earlier."""
    texts = _identified(docs)
    found = texts.where(F.octet_length("_text") >= LENGTH).mapInPandas(
        _anchored, "doc long, version long, gram long, content long, start long, count int, offset int")
    order = ["gram", "content", *PLACES]
    marked = materialised(found.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        _sorted_out, f"{found.schema.simpleString()[7:-1].replace(':', ' ')}, repeat boolean").select(
        *PLACES, "count", "offset", "repeat"), "stretches")

    unsure = marked.where("not repeat").distinct().groupBy("doc", "version").agg(
        F.collect_list(F.struct("start", "count", "offset")).alias("parts"))
    pieces = texts.join(unsure, ["doc", "version"]).mapInPandas(
        _pieces, "key long, doc long, version long, start long, piece binary")
    # The places let a range end within a key, so that no key has to fit one task.
    compared = materialised(pieces.repartitionByRange("key", *PLACES).sortWithinPartitions("key").mapInPandas(
        _compared, "doc long, version long, start long, count int, string binary"), "compared")
    place = F.struct(*PLACES)
    across = compared.where("string is not null").withColumn(
        "earliest", F.min(place).over(Window.partitionBy("string"))).where(place > F.col("earliest"))
    runs = [found.select(*PLACES, "count") for found in (marked.where("repeat"), compared.where("string is null"), across)]
    return runs[0].unionByName(runs[1]).unionByName(runs[2])


def _cut(data: bytes, runs: list | None) -> tuple[bytes, int, int]:
    """The bytes left without the strings of some runs, how many went and in how many spans."""
    if runs is None:
        return data, 0, 0
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, [run["start"] for run in runs], 1)
    np.add.at(edges, [run["start"] + run["count"] - 1 + LENGTH for run in runs], -1)
    gone = np.cumsum(edges[:-1]) > 0
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0])
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), spans


def _removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        texts = [text.encode() for text in rows.pop("_text")]
        kept = [_cut(*pair) for pair in zip(texts, rows.pop("runs"))]
        yield rows.assign(n_bytes=[len(text) for text in texts], n_removed=[one[1] for one in kept],
                          n_spans=[one[2] for one in kept], kept=[one[0] for one in kept],
                          kept_sha256=[hashlib.sha256(one[0]).hexdigest() for one in kept])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, the bytes ``kept`` and their ``kept_sha256``."""
    runs = repeated_strings(docs).groupBy("doc", "version").agg(
        F.collect_list(F.struct("start", "count")).alias("runs"))
    # The id travels as text, since pandas has no whole numbers beside NULL.
    rows = _identified(docs, F.col("doc_id").cast("string")).join(runs, ["doc", "version"], "left")
    cut = rows.select("doc_id", "_text", "runs").mapInPandas(
        _removed, "doc_id string, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    return cut.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated strings leaves of every row of ``documents``."""
    return without_repeats(read_table(spark, root, "documents")).drop("kept")
