"""Token ids as compressed binary files, in document order and open to random access.

Documents are range-partitioned by id; each partition encodes its texts and
writes them as one file of blocks.  A block is a shard of whole documents that
Re-Pair has compressed: frequent pairs of ids are replaced, again and again, by new
symbols, until no pair is frequent enough to save space.  It stores the rules, each symbol's expansion length and the remaining
sequence, so any stretch of ids can be decoded without the ids before it.

Layout of a block, little-endian: ``MAGIC``, the header (``HEADER``), then document
ids (int64), their presence (uint8), ids per document (uint32), the rules' left and
right symbols, their expansion lengths (uint32) and the sequence.  Symbols take two
bytes where all fit, else four.  A line feed follows each block.

A NULL text is empty and so holds the end id only.  Documents come in ascending
order of ``doc_id``, NULL first; rows that share an id are ordered by text.  Other
columns are never read.  An empty table gives no documents.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusdw.llm.common import materialised, read_table, scratch, text_of
from campusdw.llm.vocabulary import UnitEncoder, spread

MAGIC = b"TOKENS1\0"
#: Bytes of the block, partition, place in the file, base symbols, symbol bytes, documents, rules, symbols, ids.
HEADER = struct.Struct("<QIIIIIIII")
END_ID = 2
BLOCK_IDS = 1 << 20
PAIRS_PER_ROUND = 2048
HASH_BITS = 16

#: Characters with Unicode's White_Space property; byte-level BPE never joins what stands before and after the start
#: of a run of them.
SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNIT = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
#: Marks a unit that is to be encoded as it is; others follow a space.
AS_IS = "\ufdd0"
IRREGULAR = re.compile(f" (?<=[{SPACES}] )")
#: How byte-level vocabularies write the byte of a space.
SPACE_BYTE = "\u0120"
#: The library takes more time a word the longer the line is.
WORDS_A_LINE = 64
#: Lines are encoded so many at a time, which bounds the memory that the library's results take.
LINES_AT_ONCE = 256


def units_of(text: str, special: Sequence[str] = ()) -> str | list[str]:
    """Parts of a text that are encoded alike wherever they stand, or a text to part at its spaces.

    A text with a special token is one part.
    """
    if any(token in text for token in special):
        return [AS_IS + text]
    if AS_IS in text or IRREGULAR.search(text):
        return [AS_IS + unit for unit in UNIT.findall(text)]
    return AS_IS + text


@dataclass
class Grammar:
    """Ids as symbols: those from ``base`` on stand for the pair of symbols in their rule."""

    base: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        sizes = np.concatenate((np.ones(self.base, np.int64), self.lengths))
        ends = np.cumsum(sizes[symbols])
        out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint32)
        places = ends - sizes[symbols]
        while len(symbols):
            out[places] = symbols
            # The two parts of a pair take its place; single ids stay.
            paired = symbols >= self.base
            rule, places = symbols[paired] - self.base, places[paired]
            left = self.left[rule]
            symbols, places = np.concatenate((left, self.right[rule])), np.concatenate((places, places + sizes[left]))
        return out

    def read(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from ``start`` on, expanding only the symbols that cover them."""
        if count <= 0:
            return np.empty(0, np.uint32)
        sizes = np.ones(len(self.sequence), np.int64)
        paired = self.sequence >= self.base
        sizes[paired] = self.lengths[self.sequence[paired] - self.base]
        ends = np.cumsum(sizes)
        first, last = np.searchsorted(ends, [start, start + count - 1], "right")
        skipped = start - int(ends[first] - sizes[first])
        return self.expand(self.sequence[first:last + 1])[skipped:skipped + count]


def symbol_bytes(symbols: int) -> int:
    return 2 if symbols <= 1 << 16 else 4


def compress(ids: np.ndarray, base: int) -> Grammar:
    """Re-Pair, many pairs a round: the most frequent pairs of neighbours become symbols of their own.

    It ends when no pair saves more than its rule takes, or when one more symbol would double the bytes of all others.
    """
    width = symbol_bytes(base)
    # A pair is one number: 32 bits hold it where symbols take two bytes, and sort in half the time.
    bits, sequence = (16, ids.astype(np.uint32)) if width == 2 else (32, ids.astype(np.uint64))
    factor = sequence.dtype.type(0x9E3779B1)
    left, right, lengths = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.ones(base, np.int64)]
    size, at_once = base, PAIRS_PER_ROUND
    # A rule takes two symbols and a length of four bytes; each use of it saves one symbol.
    least = 2 + 4 // width + 1
    while len(sequence) > 1 and at_once:
        room = (1 << 16) - size if width == 2 else at_once
        if not room:
            break
        pairs = (sequence[:-1] << bits) | sequence[1:]
        ordered = np.sort(pairs)
        # Pairs seen often enough are equal to the one ``least - 1`` places on.
        runs = np.flatnonzero(ordered[least - 1:] == ordered[:len(ordered) - least + 1])
        first = np.flatnonzero(np.diff(ordered[runs], prepend=ordered[runs[:1]] + 1))
        counts = np.diff(first, append=len(runs))
        often = np.sort(np.argsort(-counts, kind="stable")[:at_once])
        if not len(often):
            break
        chosen = ordered[runs[first[often]]]
        # A table of short hashes names the rule of nearly every pair; only the others need a search.
        table = np.full(1 << HASH_BITS, -1, np.int16)
        table[(chosen * factor) >> (2 * bits - HASH_BITS)] = np.arange(len(chosen))
        rule = table.take((pairs * factor) >> (2 * bits - HASH_BITS), mode="clip")
        places = np.flatnonzero(rule >= 0)
        rule, wanted = rule[places].astype(np.int64), pairs[places]
        unsure = np.flatnonzero(chosen[rule] != wanted)
        rule[unsure] = np.minimum(np.searchsorted(chosen, wanted[unsure]), len(chosen) - 1)
        fits = chosen[rule] == wanted
        places, rule = places[fits], rule[fits]
        # Of overlapping pairs in a row, every second one is replaced.
        nth = np.arange(len(places))
        run_start = np.maximum.accumulate(np.where(np.diff(places, prepend=-2) == 1, 0, nth))
        taken = ((nth - run_start) & 1) == 0
        places, rule = places[taken], rule[taken]
        uses = np.bincount(rule, minlength=len(chosen))
        pays = uses >= least
        pays[np.argsort(-uses, kind="stable")[room:]] = False
        if not pays.any():
            # The pairs took each other's places: try fewer of them.
            at_once = min(at_once, len(chosen)) // 8
            continue
        places, rule = places[pays[rule]], rule[pays[rule]]
        sequence[places] = size + (np.cumsum(pays) - 1)[rule]
        stays = np.ones(len(sequence), bool)
        stays[places + 1] = False
        sequence = sequence[stays]
        chosen = chosen[pays]
        left.append((chosen >> bits).astype(np.int64))
        right.append((chosen & ((1 << bits) - 1)).astype(np.int64))
        known = np.concatenate(lengths)
        lengths.append(known[left[-1]] + known[right[-1]])
        size += len(chosen)
    return Grammar(base, np.concatenate(left), np.concatenate(right), np.concatenate(lengths)[base:],
                   sequence.astype(np.int64))


def pack_block(docs: list[int | None], ids: list[np.ndarray], base: int, partition: int, place: int) -> bytes:
    joined = np.concatenate(ids)
    grammar = compress(joined, base)
    width = symbol_bytes(base + len(grammar.left))
    symbol = f"<u{width}"
    body = b"".join((
        np.array([doc or 0 for doc in docs], "<i8").tobytes(),
        np.array([doc is not None for doc in docs], np.uint8).tobytes(),
        np.array([len(one) for one in ids], "<u4").tobytes(),
        grammar.left.astype(symbol).tobytes(), grammar.right.astype(symbol).tobytes(),
        grammar.lengths.astype("<u4").tobytes(), grammar.sequence.astype(symbol).tobytes()))
    header = HEADER.pack(len(MAGIC) + HEADER.size + len(body), partition, place, base, width, len(docs),
                         len(grammar.left), len(grammar.sequence), len(joined))
    return MAGIC + header + body


def blocks(content: bytes) -> Iterator[tuple[int, int, list[int | None], np.ndarray, Grammar]]:
    """Partition, place, document ids, ids per document and grammar of each block of a file."""
    at = 0
    while at < len(content):
        if content[at:at + len(MAGIC)] != MAGIC:
            raise ValueError(f"no token block at byte {at}")
        size, partition, place, base, width, n_docs, n_rules, n_symbols, _ = HEADER.unpack_from(content, at + len(MAGIC))
        here = at + len(MAGIC) + HEADER.size
        arrays = []
        for kind, count in (("<i8", n_docs), ("u1", n_docs), ("<u4", n_docs), (f"<u{width}", n_rules),
                            (f"<u{width}", n_rules), ("<u4", n_rules), (f"<u{width}", n_symbols)):
            arrays.append(np.frombuffer(content, kind, count, here))
            here += arrays[-1].nbytes
        doc_ids, present, counts, left, right, lengths, sequence = arrays
        docs = [int(doc) if known else None for doc, known in zip(doc_ids, present)]
        yield partition, place, docs, counts.astype(np.int64), Grammar(
            base, left.astype(np.int64), right.astype(np.int64), lengths, sequence.astype(np.int64))
        at += size + 1


class SpacedWords:
    """Encodes distinct words many at a time, each as it stands after a space.

    In byte-level BPE a token with a space at its front begins a new word, so one call
    encodes a whole line of words and the tokens tell where each begins.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[number for token, number in vocabulary.items() if token[0] == SPACE_BYTE]] = True

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [one.ids for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths

    def one_by_one(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self._encode([unit[1:] if unit[:1] == AS_IS else " " + unit for unit in units])

    def line(self, words: list[str]) -> str:
        return " " + " ".join(words)

    def in_lines(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        firsts = range(0, len(words), WORDS_A_LINE)
        ids, lengths = self._encode([self.line(words[i:i + WORDS_A_LINE]) for i in firsts])
        opens = self.opens[ids]
        ends = np.cumsum(lengths)
        found = np.diff(np.concatenate(([0], np.cumsum(opens)))[np.concatenate(([0], ends))])
        # Each line must begin with a word and hold as many as were put in.
        if not opens[ends - lengths].all() or (found != np.diff([*firsts, len(words)])).any():
            return self.one_by_one(words)
        return ids, np.diff(np.flatnonzero(opens), append=len(ids))

    def __call__(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units in turn and the number of ids of each."""
        # Spaces at the ends of a unit would run into those of its neighbours.
        alone = np.fromiter((unit[:1] == AS_IS or not unit or unit != unit.strip() for unit in units), bool, len(units))
        order = np.argsort(alone, kind="stable")
        words, rest = ([units[i] for i in places] for places in np.split(order, [len(units) - alone.sum()]))
        at_once = WORDS_A_LINE * LINES_AT_ONCE
        parts = [self.in_lines(words[i:i + at_once]) for i in range(0, len(words), at_once)]
        parts.append(self.one_by_one(rest))
        values, found = (np.concatenate(one) for one in zip(*parts))
        lengths, starts = np.empty(len(units), np.int64), np.empty(len(units), np.int64)
        lengths[order], starts[order] = found, np.cumsum(found) - found
        return spread(values, starts, lengths), lengths


@cache
def load(path: str) -> tuple[int, UnitEncoder]:
    """A tokenizer's vocabulary size and encoder, kept for all tasks of a worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = tuple(token.content for token in tokenizer.get_added_tokens_decoder().values())
    return tokenizer.get_vocab_size(), UnitEncoder(partial(units_of, special=special), SpacedWords(tokenizer))


def _written_blocks(tokenizer_file: str, end_id: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base, encoder = load(tokenizer_file)
        partition = TaskContext.get().partitionId()
        end = np.array([end_id], np.uint32)
        docs: list[int | None] = []
        ids: list[np.ndarray] = []
        held = place = 0
        for rows in batches:
            for doc, found in zip(rows["doc"], chain.from_iterable(encoder(list(rows["text"])))):
                docs.append(None if doc is None else int(doc))
                ids.append(np.concatenate((found, end)))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield pd.DataFrame({"block": [pack_block(docs, ids, base, partition, place)]})
                    docs, ids, held, place = [], [], 0, place + 1
        if docs:
            yield pd.DataFrame({"block": [pack_block(docs, ids, base, partition, place)]})

    return write


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every document, end it with ``end_id`` and write the files to the new folder ``path``."""
    # The id travels as text, since pandas has no whole numbers beside NULL.
    rows = docs.select("doc_id", text_of("text").alias("text")).repartitionByRange(F.asc_nulls_first("doc_id"))
    ordered = rows.sortWithinPartitions(F.asc_nulls_first("doc_id"), "text")
    packed = ordered.select(F.col("doc_id").cast("string").alias("doc"), "text").mapInPandas(
        _written_blocks(tokenizer_file, end_id), "block binary")
    # The text writer puts out a string's bytes as they are and ends each block with a line feed.
    packed.select(F.col("block").cast("string")).write.text(path)


def _read_documents(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in files:
        for content in rows["content"]:
            for partition, place, docs, counts, grammar in blocks(content):
                ids = memoryview(grammar.expand(grammar.sequence).astype("<u4", copy=False))
                ends = np.cumsum(counts)
                yield pd.DataFrame({
                    "partition": partition, "place": place, "block_ids": int(ends[-1]),
                    "doc": pd.Series(docs, dtype="Int64"), "within": ends - counts, "n_tokens": counts,
                    "ids_crc32": [zlib.crc32(ids[b - n:b]) for b, n in zip(ends, counts)]})


def with_starts(docs: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all documents before, from the blocks' places and sizes."""
    sizes = docs.groupBy("partition", "place").agg(F.first("block_ids").alias("ids"))
    # One row per file goes through a single task here; blocks are summed within their file.
    files = sizes.groupBy("partition").agg(F.sum("ids").alias("ids"))
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    before_file = files.select("partition", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("file_start"))
    in_file = Window.partitionBy("partition").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("block_start", F.coalesce(F.sum("ids").over(in_file), F.lit(0))).drop("ids")
    return docs.join(starts.join(before_file, "partition"), ["partition", "place"]).select(
        F.col("doc").alias("doc_id"), (F.col("file_start") + F.col("block_start") + F.col("within")).alias("start"),
        "n_tokens", "ids_crc32")


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files under ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return with_starts(materialised(files.mapInPandas(
        _read_documents, "partition int, place int, block_ids long, doc long, within long, n_tokens long, "
                         "ids_crc32 long"), "token-digests"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all ``documents`` as token files and describe each document as read back from them."""
    path = scratch(spark, "tokens")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(read_table(spark, root, "documents"), path, tokenizer_file)
    return read_digests(spark, path)
