"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from tidelog.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[other], other.encode(), other) for other in counts if one_edit(word, other))
        form = near[0][2] if near and -near[0][0] >= 10 * n else None
        rows[word] = (form, n, len(near), form and counts[form])
    def root(word):
        return root(rows[word][0]) if rows[word][0] else word
    return {(word, form, root(word), *rest) for word, (form, *rest) in rows.items()}


@pytest.mark.parametrize("block", [8_192, 7])
def test_variants_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    source = random.Random(block)
    counts = {"accommodate": 5_000_000, "acommodate": 400_000, "acomodate": 3_000, "acomodat": 20, "acmodat": 1,
              "aaaaaaa": 30, "aaaaaaaa": 30, "aaaaaaaaa": 3, "éclairée": 40, "eclairée": 4, "ÿÿÿÿÿÿÿ": 2}
    for _ in range(500):
        word = "".join(source.choices("abé", k=source.randint(7, 9)))
        counts[word] = source.choice([1, 2, 10, 20, 200])
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(row) for row in spelling.spelling_variants(words).collect()} == expected(counts)
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_words_of_documents(spark, odd_docs):
    texts = [(i, f"Sentence number{i} Überblick, überblick mañana×es sentence_sentence short") for i in range(80)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    counts = Counter()
    for row in docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            checksum = zlib.crc32(f"{row.doc_id}:{run}".encode())
            if checksum % 31 == 0:
                run = run[:checksum % len(run)] + run[checksum % len(run) + 1:]
            counts[run] += 1
    found = {row.word: row.n for row in spelling.document_words(docs).collect() if len(row.word) >= 7}
    assert found == {word: n for word, n in counts.items() if len(word) >= 7}
