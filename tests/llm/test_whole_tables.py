"""Jobs over whole tables against plain Python versions, and the corpus pipeline from end to end.

All pages and documents are made up for the test.
"""

import hashlib
import random
from collections import defaultdict

import pytest

import corpus_pipeline
from campusdw.llm import lines, pieces, url_rules, warc
from campusdw.llm.common import scratch

SPACE = " \t\n\x0b\x0c\r"


def low(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def root(spark):
    """Write tables to a folder of their own and return it."""
    folder = scratch(spark, "test-tables")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
        return folder
    return write


def judged_by_hand(url):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = low(rest[:end]), rest[end:]
        path = path[:min([path.index(c) for c in "?#" if c in path] or [len(path)])]
    fitting = []
    for rule, verdict in url_rules.CRAWL_RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith(f".{name}")) and path.startswith(f"/{start}"):
            fitting.append((len(rule), rule, verdict))
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_url_verdicts(spark, root):
    rng = random.Random(1)
    hosts = ["example.net", "EXAMPLE.com", "org", "a.org", "b.a.org", "net", "xnet", "example.com.", "", "é.net", "a..net"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{rng.choice(['', 'www.', 'A.b.'])}{rng.choice(hosts)}"
            f"{rng.choice(['', '/', '/en/', '/de/x', '/fr', '/fr/a?b=/en/', '/EN/', '#/de/', '?q=://x/'])}" for _ in range(400)]
    pages = list(enumerate([*urls, None, "", "no scheme", "http://net/" + "a/" * 4000]))
    folder = root("pages", [(i, url, "x", "clash") for i, url in pages], "page_id long, url string, rule string, host string")
    found = {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_rules.crawl_url_verdicts(spark, folder).collect()}
    assert found == {(i, *judged_by_hand(url)) for i, url in pages}


def test_archived_pages(spark, root):
    rng = random.Random(2)
    bodies = [None, "", "x" * 99, "x" * 100, "é" * 50, "é" * 49, "\0\r\n\r\n" * 40, "long " * 60_000]
    pages = [(i, f"http://a/{i}", rng.choice(bodies), b"clash") for i in rng.sample(range(1000), 60)]
    folder = root("pages", pages, "page_id long, url string, html string, digest binary")
    first = {}
    for page, _, html, _ in sorted(pages, key=lambda row: row[0]):
        first.setdefault(html or "", page)
    expected = set()
    for page, _, html, _ in pages:
        size, of = len((html or "").encode()), first[html or ""]
        again = size >= 100 and of != page
        expected.add((page, size, sha(html or ""), "revisit" if again else "response", of if again else None))
    assert {tuple(row) for row in warc.archived_pages(spark, folder).collect()} == expected


def test_document_lines(spark, root):
    rng = random.Random(3)
    shared = ["This line is shared by a good many documents here", "é" * 39 + "A", "é" * 39, "Another line that only some documents hold, " * 3]
    texts = ["\n".join(rng.choice(["", " \t", "\r"]) + rng.choice([str.upper, str])(rng.choice([*shared, f"own line {i} " * 4, ""]))
                       + rng.choice(["", "\x0b "]) for _ in range(rng.randrange(7))) for i in range(40)]
    docs = list(enumerate([*texts, None, "", "\n" * 5000 + shared[0]]))
    folder = root("documents", [(i, text, 1, "clash") for i, text in docs], "doc_id long, text string, pos int, keep string")
    key = lambda line: low(line.strip(SPACE))
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = set()
    for i, text in docs:
        parts = (text or "").split("\n")
        kept = [line for line in parts if len(key(line)) < 40 or len(holders[key(line)]) < 5 or max(holders[key(line)]) == i]
        expected.add((i, len(parts), len(parts) - len(kept), sha("\n".join(kept))))
    assert {tuple(row) for row in lines.document_lines(spark, folder).collect()} == expected


def test_pipeline_from_documents_to_ids(spark, root):
    rng = random.Random(4)
    words = "the of and to in that is was for with house river stone tree light road wind people water story".split()

    def prose():
        return "\n".join(" ".join(rng.choice(words) + rng.choice(["", "", f"{rng.randrange(99)}"]) for _ in range(14)) + "."
                         for _ in range(12))

    own = [prose() for _ in range(30)]
    copied = prose()
    # Four near-equal documents: too few for their lines to count as shared, so one of them stays whole.
    texts = own + [copied] * 3 + [copied + " end", None, "", "too short", "again and again " * 200]
    folder = root("documents", [(i, text, "ab"[i % 2], i) for i, text in enumerate(texts)],
                  "doc_id long, text string, source string, size int")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "source", "size"], name
    assert sorted(r.doc_id for r in docs.collect()) == list(range(31))
    model = pieces.PieceModel(pieces.model_path())
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} <= set(range(31)) and len(rows) > 31
    assert all(model.decode(r.piece_ids) == texts[r.doc_id] for r in rows)
