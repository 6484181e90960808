"""Document operators against plain Python versions, over small rows with odd cases."""

import hashlib
import os
import random
import re
import time
from collections import defaultdict

import pandas as pd
import pytest

from campusdw.llm import lines, mixing, ngram_join, quality, substrings
from campusdw.llm.common import materialised, shared_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, words):
    return " ".join(rng.choice(["the", "of", "and", "tree", "river", "stone", "house", "wind", "light", "road"])
                    + rng.choice(["", "s", "x", "y"]) for _ in range(words))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    base = sentence(rng, 120)
    near = base.replace(" ", "  ", 3)
    edited = base.split(" ")
    edited[60] = "changed"
    line = "This line is long enough and stands in many documents."
    return [None, "", " \n\t ", "one", "two words", "two WORDS", base, base, near.upper(), " ".join(edited),
            base[: len(base) // 2] + sentence(rng, 40), *[f"{sentence(rng, 30)}\n  {line}\n{i}" for i in range(7)],
            "a" * 500, "é漢😀 " * 60, sentence(rng, 4000), (3, "id used twice"), (None, base), (None, f"{line}\r\n{line}")]


def pairs(df):
    return [(row.doc_id, row.text or "") for row in df.collect()]


def test_quality_measures(documents, odd_texts):
    docs = documents(*odd_texts)
    found = sorted(repr((r.doc_id, r.n_words, r.n_repeat_words, r.n_dup_lines)) for r in quality.judge(docs).collect())
    expected = []
    for doc_id, text in pairs(docs):
        words = WORD.findall(text)
        places = defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append(i)
        covered = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
        filled = [part for part in text.split("\n") if WORD.search(part)]
        expected.append(repr((doc_id, len(words), len(covered), len(filled) - len(set(filled)))))
    assert found == sorted(expected)
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_shared_lines_stay_in_one_document(documents, odd_texts):
    docs = documents(*odd_texts)
    left = lines.without_shared_lines(docs)
    assert left.columns == docs.columns and left.count() == docs.count()
    holders = [r.doc_id for r in left.collect() if r.text and "stands in many" in r.text]
    assert holders == [17]
    assert lines.without_shared_lines(docs.limit(0)).count() == 0


def components(rows, words, percent):
    sets = []
    for _, text in rows:
        found = [w.lower() if w.isascii() else w for w in WORD.findall(text)]
        grams = {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}
        sets.append(grams or ({tuple(found)} if found else set()))
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if one == label[i] else one for one in label]
    lowest = lambda i: min((rows[k][0] for k in range(len(rows)) if label[k] == label[i] and rows[k][0] is not None),
                           default=None)
    return sorted(repr((row[0], len(sets[i]), lowest(i) if sets[i] else row[0])) for i, row in enumerate(rows))


def test_ngram_links(documents, odd_texts):
    docs = documents(*odd_texts)
    found = sorted(repr(tuple(row)) for row in ngram_join.link_documents(docs).collect())
    assert found == components(pairs(docs), 3, 90)
    looser = sorted(repr(tuple(row)) for row in ngram_join.link_documents(docs, 5, 80).collect())
    assert looser == components(pairs(docs), 5, 80)


def test_a_family_of_several_tiles_loses_no_link(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE", 4)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(40):
        own = list(words)
        for place in rng.sample(range(60), rng.choice([0, 1, 1, 2])):
            own[place] = f"x{rng.randrange(5)}"
        texts.append(" ".join(own))
    docs = documents(*texts)
    found = sorted(repr(tuple(row)) for row in ngram_join.link_documents(docs).collect())
    assert found == components(pairs(docs), 3, 90)


def test_equal_sets_give_their_keys_once():
    grams = list(range(0, 1 << 62, 1 << 56))
    batches = [pd.DataFrame({"node": [1, 1, 2], "grams": [grams, grams, grams[1:]]}), pd.DataFrame({"node": [1], "grams": [grams]})]
    keyed = pd.concat(ngram_join._keyed(80)(iter(batches)))
    assert [len(bands) > 0 for bands in keyed["bands"]] == [True, False, True, False]
    # Equal sets of several tasks count as one holder of a key: only the middle keys can tell.
    rows = pd.DataFrame({"node": [1, 5, 5, 5, 6, 1], "band": 0, "shared": 1, "key": [1, 2, 3, 3, 3, 4]})
    held = pd.concat(ngram_join._held_by_several(iter([rows])))
    assert held[held["key"] == 3][["node", "holders"]].to_numpy().tolist() == [[5, 2], [6, 2]]


def test_work_tables_leave_no_shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in str(files.getAllFiles().mkString(" ")).split() if name.endswith(".data")}
    before = shuffled()
    materialised(spark.range(1000).repartition(5, "id"), "numbers")
    # Spark deletes them in the background.
    deadline = time.monotonic() + 20
    while (left := shuffled() - before) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not left


def without_repeats_by_hand(rows):
    seen, expected = set(), set()
    for row in rows:
        data, gone = (row.text or "").encode(), set()
        for start in range(len(data) - 99):
            part = data[start:start + 100]
            if part in seen:
                gone.update(range(start, start + 100))
            seen.add(part)
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        expected.add((row.doc_id, len(data), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    return expected


def test_repeated_strings_go(documents, odd_texts):
    docs = documents(*odd_texts).where("doc_id is not null and not (text <=> 'id used twice')")
    found = {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in substrings.without_repeats(docs).collect()}
    assert found == without_repeats_by_hand(sorted(docs.collect(), key=lambda r: r.doc_id))


def test_a_passage_in_many_surroundings_is_compared_in_batches(spark, documents):
    rng = random.Random(5)
    passage = sentence(rng, 60)
    docs = documents(*[f"{sentence(rng, 25)} {i} {passage} {i} {sentence(rng, 25)}" for i in range(300)])
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "16")
    try:
        found = {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
                 for r in substrings.without_repeats(docs).collect()}
    finally:
        spark.conf.set(setting, before)
    assert found == without_repeats_by_hand(sorted(docs.collect(), key=lambda r: r.doc_id))


def test_pieces_of_one_key_are_not_held_together():
    taken = []

    def batches():
        for i in range(3):
            taken.append(i)
            yield pd.DataFrame({"key": 1, "doc": [i], "version": 0, "start": 0, "piece": [b"x" * 50 + b"y" * 60]})

    next(substrings._compared(batches()))
    assert taken == [0]


def test_mix_meets_its_targets(spark, documents):
    rng = random.Random(9)
    docs = spark.createDataFrame(
        [(i, sentence(rng, rng.randrange(1, 60)), rng.choice(["a", "b", "b", "b", None])) for i in range(2000)]
        + [(None, None, "a")], "doc_id long, text string, source string")
    sized, plan = mixing._planned(docs)
    rows = plan.toPandas()
    assert abs(rows["target"].sum() - 1.5 * rows["source_size"].sum()) < 1e-6 * rows["target"].sum()
    assert (rows["target"] <= 2 * rows["source_size"]).all()
    taken = mixing.copies_taken(sized, plan).toPandas()
    taken["words"] = taken["taken_copies"] * taken["size"]
    by_source = taken.groupby("target", dropna=False)["words"].sum()
    assert all(abs(words - target) <= 60 for target, words in by_source.items())
    assert taken["taken_copies"].max() <= 2
    assert mixing.mix(docs).count() == mixing.mix(docs).count() == taken["taken_copies"].sum()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_near_copies_leave_only_their_ids_behind(spark, documents):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents(text, text + " more", "another text of a few words")
    folder = shared_folder(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    kept = ngram_join.one_of_each(docs)
    assert [name.split("-")[1:3] for name in set(os.listdir(folder)) - before] == [["near", "copies"]]
    assert sorted(row.doc_id for row in kept.collect()) == [0, 2]


def test_keys_are_compared_in_turns(documents, monkeypatch):
    text = " ".join(f"w{i}" for i in range(200))
    tables = []

    def noted(df, purpose):
        table = materialised(df, purpose)
        if purpose == "ngram-shared":
            tables.append({row.key % ngram_join.KEY_TURNS for row in table.select("key").distinct().collect()})
        return table

    monkeypatch.setattr(ngram_join, "materialised", noted)
    linked = ngram_join.link_documents(documents(text, text + " more", "another text of a few words"))
    assert sorted(row.component_id for row in linked.collect()) == [0, 0, 2]
    assert len(tables) == ngram_join.KEY_TURNS > 1 and all(len(turns) <= 1 for turns in tables)
