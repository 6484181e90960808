"""Round trips of archives and token files, piece encoding against its library, URL rules and neighbours."""

import io
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest

from campusdw.llm import neighbours, pieces, token_files, url_rules, vocabulary, warc
from campusdw.llm.common import scratch

TEXTS = ["", " ", "  two  spaces ", "plain words, here.", "tab\tand\n\nlines \n x", "é漢字😀 mixed ▁ mark", "no" * 300,
         "http://www.example.com/a?b=1", "don't re-use 3.14..."]


@pytest.fixture(scope="module")
def piece_library():
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())


def encoded(encoder, texts):
    return [ids for some in encoder(texts) for ids in some]


def test_pieces_equal_the_library(piece_library):
    model, encoder = pieces.load(pieces.model_path())
    found = encoded(encoder, TEXTS)
    assert [ids.tolist() for ids in found] == piece_library.encode(TEXTS)
    assert [model.decode(ids) for ids in found] == [text.replace("▁", " ") for text in TEXTS]


def test_indented_and_aligned_texts(piece_library):
    model = pieces.PieceModel(pieces.model_path())
    texts = ["    if x:\n        return  x", "a   b     1  ", " " * 33, "  é" * 9, *(" " * n + "word" for n in range(20))]
    assert [model.encode_units(pieces.split(text))[0].tolist() for text in texts] == piece_library.encode(texts)


def test_ids_stay_right_when_rare_words_are_forgotten(piece_library, monkeypatch):
    monkeypatch.setattr(vocabulary, "CHARS_AT_ONCE", 40)
    monkeypatch.setattr(vocabulary, "UNITS_KNOWN", 12)
    monkeypatch.setattr(vocabulary, "UNITS_KEPT", 5)
    encoder = vocabulary.UnitEncoder(pieces.split, pieces.PieceModel(pieces.model_path()).encode_units)
    texts = [f"the word{i % 7} and the é{i} 漢{i % 3}" for i in range(60)] + TEXTS
    assert [ids.tolist() for ids in encoded(encoder, texts)] == piece_library.encode(texts)
    assert "the" in encoder.known and len(encoder.known) < 60


def test_documents_encode_and_decode(spark, piece_library):
    rows = [(i, text, "a", 1) for i, text in enumerate(TEXTS)] + [(None, "no id", "b", 2), (3, None, "b", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids string, n_pieces int")
    found = pieces.encode_documents(docs, pieces.model_path()).collect()
    expected = [(row[0], piece_library.encode(row[1] or "")) for row in rows]
    assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, r.piece_ids)) for r in found)
    assert all(r.n_pieces == len(r.piece_ids) for r in found)
    assert [r.doc_id for r in found if not r.restored] == []
    assert pieces.encode_documents(docs.limit(0), pieces.model_path()).count() == 0


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = [*TEXTS, "a special token <|endoftext|> in a text", "<|endoftext|>", "line\n end", "<|endof text|>"]
    docs = spark.createDataFrame([(len(texts) - i, text, i) for i, text in enumerate(texts)] + [(None, None, 1)],
                                 "doc_id long, text string, n_tokens int")
    folder = scratch(spark, "test")
    token_files.write_tokens(docs, folder, path)
    rows = sorted(token_files.read_digests(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(1, len(texts) + 1)]
    ids = [[2]] + [plain.encode(text, add_special_tokens=False).ids + [2] for text in reversed(texts)]
    assert 50256 in ids[3]
    assert [r.n_tokens for r in rows] == [len(one) for one in ids]
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(np.array(one, "<u4").tobytes()) for one in ids]
    assert [r.start for r in rows] == [sum(map(len, ids[:i])) for i in range(len(ids))]


def test_words_are_encoded_in_short_lines(monkeypatch):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder, sizes = token_files.SpacedWords(plain), []
    line = encoder.line
    monkeypatch.setattr(encoder, "line", lambda words: sizes.append(len(words)) or line(words))
    words = [f"w{i}ord" for i in range(500)]
    ids, lengths = encoder(words)
    assert max(sizes) <= 100 and sum(sizes) == 500
    assert ids.tolist() == plain.encode(" " + " ".join(words), add_special_tokens=False).ids and len(lengths) == 500


def test_lines_of_words_are_encoded_many_at_a_time():
    from tokenizers import Tokenizer

    plain, calls = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return plain.encode_batch_fast(texts, **options)

    encoder = token_files.SpacedWords(plain)
    encoder.tokenizer = Counted()
    words = [f"w{i}ord" for i in range(2000)]
    ids, lengths = encoder(words)
    assert ids.tolist() == plain.encode(" " + " ".join(words), add_special_tokens=False).ids and len(lengths) == 2000
    assert len(calls) <= 2


@pytest.mark.parametrize("length", [0, 1, 2, 999])
def test_grammar_reads_any_stretch(length):
    ids = np.random.default_rng(length).integers(0, 4, length)
    grammar = token_files.compress(ids, 4)
    assert grammar.expand(grammar.sequence).tolist() == ids.tolist()
    for start in range(0, length, 97):
        assert grammar.read(start, 50).tolist()[:length - start] == ids[start:start + 50].tolist()


def test_a_long_repeated_passage_becomes_one_symbol():
    passage = np.random.default_rng(1).permutation(1000)
    grammar = token_files.compress(np.tile(passage, 12), 1000)
    assert grammar.lengths.max() >= 1000 and len(grammar.sequence) <= 12
    assert grammar.expand(grammar.sequence).tolist() == passage.tolist() * 12


def test_archives_store_equal_pages_once(spark):
    long = "<p>é</p>" * 40
    pages = spark.createDataFrame(
        [(5, "http://a/ b", long), (3, None, long), (3, None, long), (4, "u", "short"), (6, "u", "short"),
         (7, "u", None), (None, "u", long)], "page_id long, url string, html string")
    folder = scratch(spark, "test")
    warc.write_archives(pages, folder)
    rows = warc.read_archives(spark, folder).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in rows) == [
        (0, "revisit", 3, 360), (3, "response", None, 360), (3, "response", None, 360), (4, "response", None, 5),
        (5, "revisit", 3, 360), (6, "response", None, 5), (7, "response", None, 0)]


def test_a_damaged_archive_is_noticed():
    record = bytearray(warc.pack_record("1", None, b"text", "00", None, "now"))
    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(record)))
    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(record[:40])))


def test_url_rules(spark):
    urls = {"http://x.NET/a": "block", "https://example.net/en/b": "allow", "http://www.example.net/de/": "block",
            "http://notexample.com/de/": "allow", "http://a.example.com/de/x?y": "block", "http://net": "allow",
            "no scheme": "allow", None: "allow"}
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(urls)] * 2, "page_id long, url string")
    judged = url_rules.judge(pages, url_rules.rule_table(spark, url_rules.CRAWL_RULES)).collect()
    assert sorted((r.page_id, r.verdict) for r in judged) == sorted(list(enumerate(urls.values())) * 2)


def test_neighbours_of_few_and_equal_vectors(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(300)]
    rows += [(i, [1.0] * 8) for i in range(300, 340)] + [(400, None), (500, [0.0] * 8), (600, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(vectors).toPandas()
    known = np.array([row[1] for row in rows[:340]], np.float32).astype(float)
    hits = 0
    for query in (0, 100, 200, 300):
        apart = np.sqrt(((known - known[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        best = np.lexsort((np.arange(340), apart))[:10]
        hits += len(set(best) & set(found[found.query_id == query].vec_id))
    assert sorted(set(found.query_id)) == [0, 100, 200, 300] and len(found) == 40 and hits >= 36


def test_neighbours_meet_once_and_only_within_reach():
    rows = pd.DataFrame({"a": 9, "b": [1, 2, 3, 4], "embedding": [np.array([x], np.float32) for x in (0, 1, 2, 10)],
                         "known": [True, True, False, False], "reach": [5.0, 5.0, 1.5, np.inf]})
    met = pd.concat(neighbours._met(iter([rows])))
    assert set(zip(met["a"], met["b"])) == {(1, 3), (2, 3), (3, 2), (4, 1), (4, 2), (4, 3)}


def test_nearest_edges_take_one_shuffle(spark):
    edges = spark.createDataFrame([(1, 2, 3.0), (1, 2, 2.0), (1, 3, 1.0), (1, 4, 5.0), (2, 1, 2.0)], "a long, b long, apart double")
    kept = neighbours._nearest(edges, degree=2)
    assert sorted(map(tuple, kept.collect())) == [(1, 2, 2.0), (1, 3, 1.0), (2, 1, 2.0)]
    plan = kept._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_links_tell_who_met_before(spark):
    graph = spark.createDataFrame([(1, 2, 1.0), (3, 4, 1.0)], "a long, b long, apart double")
    before = spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "a long, b long")
    links = neighbours._meetings(graph, before).select("a", "b", "known", "meets").collect()
    assert sorted(map(tuple, links)) == [
        (1, 2, True, False), (2, 1, True, False), (3, 4, False, True), (4, 3, False, True)]
