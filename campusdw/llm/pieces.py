"""SentencePiece encoding and decoding of whole texts, as a batched Viterbi search in numpy.

Distinct words of equal length advance together, one character at a time.
Hashes of all substrings that end there probe the sorted keys of the pieces, and the
best of the pieces found is stored as a back-pointer.  In a unigram model the best
piece has the highest total score.  In a BPE model it is the only one that merging
would have left beside the piece before it: the search replays the merges on
both sides of their border and rules a pair out when a merge across it came first.
For BPE models the ids equal those of the library; unigram models are not held against it.

Spaces before a word belong to it, however many they are.
NULL and empty texts have no ids.  Characters without a piece become byte pieces.
Rows are encoded one by one: repeated rows give repeated results and an empty table none.
Texts of any length are encoded whole, a few million characters at a time.
Columns other than ``doc_id`` and ``text`` are never read, so they may have any name.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusdw.llm.common import read_table, text_of
from campusdw.llm.vocabulary import UnitEncoder, spread

SPACE = "▁"
FACTOR = np.uint64(0x9E3779B97F4A7C15)
UNIGRAM = 1
UNKNOWN_PENALTY = 10.0
LONG_WORD = 64
LEADING_BITS = 20


def _codes(words: list[str]) -> np.ndarray:
    """Words of one length as a matrix of code points."""
    return np.array(words, f"<U{len(words[0])}").view(np.uint32).reshape(len(words), -1)


class PieceModel:
    """A SentencePiece model file as arrays over its pieces; one more id stands for any unknown character."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        described = sentencepiece_model_pb2.ModelProto()
        described.ParseFromString(sentencepiece.SentencePieceProcessor(model_file=path).serialized_model_proto())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        pieces = described.pieces
        self.unigram = described.trainer_spec.model_type == UNIGRAM
        self.unknown = len(pieces)
        self.bytes_start = next(i for i, p in enumerate(pieces) if p.type == kinds.BYTE)
        texts = [p.piece if p.type == kinds.NORMAL else "" for p in pieces]
        normal = [i for i, text in enumerate(texts) if text]
        self.size = np.array([len(text) for text in texts] + [1])
        self.longest = int(self.size.max())
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(self.longest + 1, FACTOR)])
        self.hashes = np.array([self._hash(text) for text in texts] + [0x5BD1E995], np.uint64)
        order = np.array(normal)[np.argsort(self.hashes[normal], kind="stable")]
        self.keys, self.ids = self.hashes[order], order
        # The leading bits of the keys rule out most other hashes before the search among the sorted keys.
        self.leading = np.zeros(1 << LEADING_BITS, bool)
        self.leading[self.keys >> np.uint64(64 - LEADING_BITS)] = True
        self.scores = np.array([p.score for p in pieces] + [0.0], np.float32)
        self.scores[-1] = min(self.scores[i] for i in normal) - UNKNOWN_PENALTY
        self.neighbours = {text[i:i + 2] for text in texts for i in range(len(text) - 1)}
        if not self.unigram:
            self._learn_merges(texts, normal)
        raw = [text.replace(SPACE, " ").encode() for text in texts]
        for value in range(256):
            raw[self.bytes_start + value] = bytes([value])
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_sizes = np.array([len(one) for one in raw])
        self.raw_starts = np.cumsum(self.raw_sizes) - self.raw_sizes

    @staticmethod
    def _hash(text: str) -> int:
        value = 0
        for letter in text:
            value = (value * int(FACTOR) + ord(letter) + 1) & 0xFFFFFFFFFFFFFFFF
        return value

    def _learn_merges(self, texts: list[str], normal: list[int]) -> None:
        """The turn at which merging makes each piece (-1: a character) and the two parts it is made of."""
        by_score = sorted((i for i in normal if len(texts[i]) > 1), key=lambda i: -self.scores[i])
        self.turn = np.full(len(texts) + 1, -1)
        self.turn[by_score] = np.arange(len(by_score))
        self.left, self.right = np.full((2, len(texts) + 1), self.unknown)
        known = {texts[i]: i for i in normal}
        for i in by_score:
            parts = list(texts[i])
            while len(parts) > 2:
                joined = [known.get(a + b) for a, b in zip(parts, parts[1:])]
                turns = [self.turn[j] if j is not None else len(texts) for j in joined]
                at = int(np.argmin(turns))
                if joined[at] is None:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if len(parts) == 2:
                self.left[i], self.right[i] = (known.get(part, self.unknown) for part in parts)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or -1."""
        found = np.full(hashes.shape, -1)
        likely = np.nonzero(self.leading[hashes >> np.uint64(64 - LEADING_BITS)])
        wanted = hashes[likely]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found[likely] = np.where(self.keys[at] == wanted, self.ids[at], -1)
        return found

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces ``a`` and ``b`` side by side, rather than join parts of both."""
        apart = np.ones(len(a), bool)
        limit = np.full(len(a), np.iinfo(np.int64).max)
        todo = np.arange(len(a))
        while len(todo):
            joined = self.find(self.hashes[a] * self.powers[self.size[b]] + self.hashes[b])
            crossed = (joined >= 0) & (self.turn[joined] < limit)
            apart[todo[crossed]] = False
            turn_a, turn_b = self.turn[a], self.turn[b]
            more = ~crossed & ((turn_a >= 0) | (turn_b >= 0))
            # Go back to before the later of the two merges; of equal ones the left came first.
            undo_a = turn_a > turn_b
            limit = np.where(undo_a, turn_a, turn_b + 1)[more]
            a, b = np.where(undo_a, self.right[a], a)[more], np.where(undo_a, b, self.left[b])[more]
            todo = todo[more]
        return apart

    def best_paths(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi over words of one length: per word and end position, the last piece and the path's score."""
        count, length = words.shape
        prefix = np.zeros((count, length + 1), np.uint64)
        for i in range(length):
            prefix[:, i + 1] = prefix[:, i] * FACTOR + words[:, i] + np.uint64(1)
        last = np.full((count, length + 1), -1)
        total = np.zeros((count, length + 1), np.float32)
        for end in range(1, length + 1):
            sizes = np.arange(min(end, self.longest), 0, -1)  # of equal scores the longest piece wins
            found = self.find(prefix[:, end, None] - prefix[:, end - sizes] * self.powers[sizes])
            found[:, -1] = np.where(found[:, -1] < 0, self.unknown, found[:, -1])
            word, place = np.nonzero(found >= 0)
            piece, start = found[word, place], end - sizes[place]
            if self.unigram:
                value = total[word, start] + self.scores[piece]
            else:
                value = np.zeros(len(piece), np.float32)
                inner = np.flatnonzero(start > 0)
                value[inner[~self.stay_apart(last[word[inner], start[inner]], piece[inner])]] = -np.inf
            choices = np.full(found.shape, -np.inf, np.float32)
            choices[word, place] = value
            best = np.argmax(choices, axis=1)
            rows = np.arange(count)
            last[:, end], total[:, end] = found[rows, best], choices[rows, best]
        return last, total

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and number of ids of distinct words, each led by one or more space marks."""
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_length.setdefault(len(word), []).append(i)
        found, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for length, places in by_length.items():
            last, _ = self.best_paths(_codes([words[i] for i in places]))
            ends, rows = np.full(len(places), length), np.arange(len(places))
            path, owner = [], []
            while len(rows):
                piece = last[rows, ends]
                path.append(piece)
                owner.append(rows)
                ends = ends - self.size[piece]
                rows, ends = rows[ends > 0], ends[ends > 0]
            owners = np.concatenate(owner[::-1])
            found.append(np.concatenate(path[::-1])[np.argsort(owners, kind="stable")])
            counts.append(np.bincount(owners, minlength=len(places)))
        ids, lengths = np.concatenate(found), np.concatenate(counts)
        place = np.fromiter(chain.from_iterable(by_length.values()), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        # Words with an unknown character are spelled anew behind all others.
        odd = np.unique(np.repeat(np.arange(len(words)), lengths)[ids == self.unknown])
        spelled = [self._with_bytes(ids[starts[i]:starts[i] + lengths[i]], words[place[i]]) for i in odd]
        lengths[odd] = np.fromiter(map(len, spelled), np.int64, len(odd))
        starts[odd] = len(ids) + np.cumsum(lengths[odd]) - lengths[odd]
        ids = np.concatenate((ids, np.fromiter(chain.from_iterable(spelled), np.int64, int(lengths[odd].sum()))))
        order = np.argsort(place)
        return spread(ids, starts[order], lengths[order]).astype(np.uint32), lengths[order]

    def _with_bytes(self, ids: np.ndarray, word: str) -> list[int]:
        out, at = [], 0
        for piece in ids.tolist():
            size = int(self.size[piece])
            out += [piece] if piece != self.unknown else [self.bytes_start + b for b in word[at:at + size].encode()]
            at += size
        return out

    def _cut(self, word: str) -> list[str]:
        """A long word in parts that no piece spans."""
        cuts = [0, *(i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.neighbours), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of units as ``split`` gives them."""
        parts, counts = [], []
        for unit in units:
            word = SPACE + unit.replace(" ", SPACE)
            own = self._cut(word) if len(word) > LONG_WORD else [word]
            parts += own
            counts.append(len(own))
        distinct = list(dict.fromkeys(parts))
        place = {part: i for i, part in enumerate(distinct)}
        values, sizes = self.encode_words(distinct)
        picks = np.fromiter((place[part] for part in parts), np.int64, len(parts))
        ids = spread(values, (np.cumsum(sizes) - sizes)[picks], sizes[picks])
        ends = np.r_[0, np.cumsum(sizes[picks])][np.cumsum([0, *counts])]
        return ids, np.diff(ends)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts before it."""
        text = spread(self.raw, self.raw_starts[ids], self.raw_sizes[ids]).tobytes().decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


def split(text: str) -> list[str]:
    """The words of a text without the space before each; further spaces stay."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if text[0] == " " or "  " in text:
        return [unit[1:] for unit in re.findall(" +[^ ]*|[^ ]+", " " + text)]
    return text.split(" ")


@cache
def load(path: str) -> tuple[PieceModel, UnitEncoder]:
    """A model and its encoder, kept for all tasks of a worker process."""
    model = PieceModel(path)
    return model, UnitEncoder(split, model.encode_units)


def _encoded(model_file: str):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, encoder = load(model_file)
        for rows in batches:
            docs, texts = rows["doc_id"].to_numpy(), rows["_text"].tolist()
            at = 0
            for ids in encoder(texts):
                part = slice(at, at + len(ids))
                at = part.stop
                yield pd.DataFrame({
                    "doc_id": docs[part], "n_pieces": [len(one) for one in ids],
                    "piece_ids": [one.astype(np.int32) for one in ids],
                    "restored": [model.decode(one) == text.replace(SPACE, " ") for one, text in zip(ids, texts[part])]})

    return encode


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``piece_ids`` and ``restored``: whether decoding the ids gives the text again."""
    # The id travels as text, since pandas has no whole numbers beside NULL.
    rows = docs.select(F.col("doc_id").cast("string"), text_of("text").alias("_text"))
    coded = rows.mapInPandas(_encoded(model_file), "doc_id string, n_pieces int, piece_ids array<int>, restored boolean")
    return coded.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of all ``documents``."""
    return encode_documents(read_table(spark, root, "documents"), model_path())
