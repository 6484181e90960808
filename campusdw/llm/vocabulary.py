"""Encode texts unit by unit: a task encodes each distinct unit once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, count, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are encoded this many characters at a time.  Beyond so many known units, all but the most used are forgotten.
#: Both bound a task's memory.
CHARS_AT_ONCE = 4_000_000
UNITS_KNOWN = 400_000
UNITS_KEPT = 100_000


def spread(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Join the runs of ``values`` with the given starts and lengths."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


class UnitEncoder:
    """Encodes texts whose ids are those of their units in turn.

    ``split`` gives the units of a text, or a text whose units are what stands between
    its spaces; ``encode`` maps distinct units to their ids in one array and the number
    of ids of each.
    """

    def __init__(self, split: Callable[[str], str | list[str]],
                 encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.split = split
        self.encode = encode
        # A unit asked for the first time gets the next number.
        self.known: defaultdict[str, int] = defaultdict(count().__next__)
        self.values, self.lengths, self.uses = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _forget_rare(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:UNITS_KEPT])
        self.values = spread(self.values, (np.cumsum(self.lengths) - self.lengths)[kept], self.lengths[kept])
        self.lengths, self.uses = self.lengths[kept], self.uses[kept] // 2
        units = list(self.known)
        self.known = defaultdict(count(len(kept)).__next__, {units[i]: n for n, i in enumerate(kept.tolist())})

    def _units(self, texts: Sequence[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The units of all texts in turn and the number of units of each text."""
        parts = [self.split(text) for text in texts]
        counts = [part.count(" ") + 1 if isinstance(part, str) else len(part) for part in parts]
        runs = [pc.split_pattern(pa.array(run, pa.large_string()), " ").flatten() if whole
                else pa.array(chain.from_iterable(run), pa.large_string())
                for whole, run in groupby(parts, lambda part: isinstance(part, str))]
        return pa.concat_arrays(runs).dictionary_encode(), np.array(counts)

    def _slice(self, texts: Sequence[str]) -> list[np.ndarray]:
        if len(self.known) > UNITS_KNOWN:
            self._forget_rare()
        before = len(self.known)
        units, counts = self._units(texts)
        distinct = units.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        if len(self.known) > before:
            values, lengths = self.encode(list(islice(self.known, before, None)))
            self.values = np.concatenate((self.values, values.astype(np.uint32)))
            self.lengths = np.concatenate((self.lengths, lengths))
        places = numbers[units.indices.to_numpy()]
        self.uses = np.bincount(places, minlength=len(self.known)) + np.pad(self.uses, (0, len(self.known) - before))
        lengths = self.lengths[places]
        ids = spread(self.values, (np.cumsum(self.lengths) - self.lengths)[places], lengths)
        ends = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def __call__(self, texts: Sequence[str]) -> Iterator[list[np.ndarray]]:
        """The ids of some texts at a time, in turn."""
        start = 0
        while start < len(texts):
            stop, chars = start + 1, len(texts[start])
            while stop < len(texts) and chars + len(texts[stop]) <= CHARS_AT_ONCE:
                chars += len(texts[stop])
                stop += 1
            yield self._slice(texts[start:stop])
            start = stop
