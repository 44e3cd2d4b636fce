"""Collocations against plain counting, and the tries that count them."""

import random

import numpy as np
import pytest

from emporium.llm import phrases, tries
from tests.llm import brute

SCHEMA = "doc_id long, lang string, text string, score string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with fixed phrases, odd white space and punctuation, in several languages."""
    r = random.Random(3)
    words = ["the", "of", "New", "york", "city", "hall", "é", "x\x00y", "▁", *(f"w{i}" for i in range(30))]
    fixed = ["New York City", "new york", "hot dog", "a b c", "per se", "日本 語 x"]
    rows = []
    for i in range(300):
        parts = [r.choice(fixed) if r.random() < 0.3 else r.choice(words) for _ in range(r.randint(0, 60))]
        rows.append((i, r.choice(["en", "de", None, "und", ""]), "".join(p + r.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for p in parts)))
    return [*rows, rows[5], rows[5], (900, "en", None), (901, "fr", ""), (902, "fr", "once only"), (903, "nl", "so so " * 500)]


def found(spark, rows):
    df = phrases.collocations(spark.createDataFrame([(*r, "clashes") for r in rows], SCHEMA).repartition(3))
    return sorted(map(tuple, df.collect()))


def test_equals_plain_counting(spark, texts):
    want = brute.collocations([r[1:] for r in texts])
    assert {r[0] for r in want} == {"en", "de", "und", "", "nl"}
    assert found(spark, texts) == want
    assert found(spark, []) == []


def test_small_shards_tries_and_filters(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 300)
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 100)
    monkeypatch.setattr(phrases, "TOP", 20)
    assert found(spark, texts) == brute.collocations([r[1:] for r in texts], top=20)


def test_one_trie_however_many_phrases(spark, texts, monkeypatch):
    """Each trie costs a pass over all texts, so their number must not grow with the texts."""
    sizes = []
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 50)
    monkeypatch.setattr(phrases, "build", lambda words, paths: sizes.append(len(paths)) or tries.build(words, paths))
    assert found(spark, texts) == brute.collocations([r[1:] for r in texts])
    assert len(sizes) == 1 and 0 < sizes[0] <= 50


@pytest.mark.parametrize("n_words", [1, 200, 3000])
def test_trie_holds_exactly_its_phrases(n_words):
    r = np.random.default_rng(1)
    paths = np.unique(np.where(np.arange(3) < r.integers(1, 4, 4000)[:, None], r.integers(1, n_words + 1, (4000, 3)), 0), axis=0)
    trie = tries.build([b"%d" % i for i in range(n_words)], paths)
    held = {tuple(p[p > 0]): i for i, p in enumerate(paths)}
    queries = np.concatenate([paths, r.integers(0, n_words + 1, (4000, 3))])
    states = np.full(len(queries), tries.ROOT)
    for length in range(3):
        states = trie.advance(states, queries[:, length])
        for q, phrase in zip(queries[:, : length + 1].tolist(), trie.phrase[states].tolist()):
            assert phrase == held.get(tuple(q), -1)
