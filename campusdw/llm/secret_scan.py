"""Find credentials in texts: passwords in assignments, access keys, long hex strings and checked tokens.

An Aho-Corasick automaton finds the keywords of all rules in one pass over a text.  A rule's
regular expression then runs at the place of its keyword only, never over the whole text.
Kinds whose tokens carry a checksum are reported only where it is right.

Matches of one kind never overlap: the leftmost comes first, and one that is too short to
count still takes its place.  A NULL text is read as empty and an empty text has no spans.
Rows are searched one by one, so repeated rows give repeated results and an empty table none.
Texts of any length are searched as a whole.  Only ``doc_id`` and ``text`` are read, so
other columns may have any name.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from campusdw.llm.common import read_table, text_of

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
LOWER = bytes(range(256)).lower()
SPAN = StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())


def _checked(token: re.Match) -> bool:
    """Whether the last six characters of a token are the CRC-32 of the thirty before them, in base 62."""
    secret, given = token[1][:30], token[1][30:]
    rest, digits = zlib.crc32(secret.encode()), ""
    for _ in given:
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return digits == given


@dataclass(frozen=True)
class Rule:
    """What a kind looks like.  Every match starts with a keyword, in lower or upper case; none holds another."""

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    counts: Callable[[re.Match], bool]


RULES = (
    Rule("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE),
         lambda match: len(match[2]) >= 6),
    Rule("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda match: len(match[0]) >= 20),
    # A run of hex digits starts with one of all groups of four.
    Rule("hex", tuple(map("".join, product("0123456789abcdef", repeat=4))), re.compile("(?<![0-9a-f])[0-9a-f]+"),
         lambda match: len(match[0]) >= 24),
    Rule("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile("gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
         _checked),
    Rule("npm", ("npm_",), re.compile("npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), _checked),
)
#: Kinds told by their form alone.
PLAIN_KINDS = ("assign", "access", "hex")


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for number, rule in enumerate(RULES):
        for keyword in rule.keywords:
            found.add_word(keyword, (number, len(keyword)))
    found.make_automaton()
    return found


def spans_of(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of every secret, by start and then in the order of the rules."""
    # One byte per character: offsets stay, and no keyword holds a character that is lost.
    folded = text.encode("latin-1", "replace").translate(LOWER).decode("latin-1")
    spans, taken = [], [0] * len(RULES)
    for last, (number, length) in _automaton().iter(folded):
        start = last + 1 - length
        if start < taken[number]:
            continue
        match = RULES[number].pattern.match(text, start)
        if match:
            taken[number] = match.end()
            if RULES[number].counts(match):
                spans.append((start, number, match.end()))
    return [(RULES[number].kind, start, end) for start, number, end in sorted(spans)]


@F.pandas_udf(ArrayType(SPAN))
def _spans(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": kind, "start": start, "end": end} for kind, start, end in spans_of(text)]
                      for text in texts], dtype=object)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: kind, start and end of each secret, in code points."""
    return docs.select("doc_id", _spans(text_of("text")).alias("spans"))


def _of_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per row of ``documents``: matches of each plain kind, the digest of their places, and all spans as text."""
    spans = F.col("spans")
    counts = [F.size(_of_kind(spans, kind)).cast("long").alias(f"n_{kind}") for kind in PLAIN_KINDS]
    return find_secrets(read_table(spark, root, "documents")).select(
        "doc_id", *counts, F.sha2(_written(_of_kind(spans, *PLAIN_KINDS)), 256).alias("base_sha256"), _written(spans).alias("spans"))
