"""Suffix sorting and the removal of repeated text against plain comparisons."""

from __future__ import annotations

import random

import pytest

from tidelog.llm import suffix_sort
from tidelog.llm.repeated_text import without_repeats


def common(a, b, most):
    return next((i for i, (x, y) in enumerate(zip(a[:most], b)) if x != y), min(len(a), len(b), most))


@pytest.mark.parametrize("letters", [b"a", b"ab", b"\x00\xff", bytes(range(256))])
@pytest.mark.parametrize("in_memory", [0, 5, 1_000])
def test_suffixes_are_sorted(monkeypatch, letters, in_memory):
    monkeypatch.setattr(suffix_sort, "IN_MEMORY", in_memory)
    # Small intervals and steps, so that short texts go through the queue's files too.
    monkeypatch.setattr(suffix_sort, "INTERVAL", 10)
    monkeypatch.setattr(suffix_sort, "LEAST", 3)
    source = random.Random(len(letters))
    for size in [*range(12), *range(12, 90, 3)]:
        text = bytes(source.choices(letters, k=size)) * source.choice([1, 1, 3])
        order, shared = suffix_sort.sort_text(text, 9)
        expected = sorted(range(len(text) + 1), key=lambda i: text[i:])
        assert order.tolist() == expected
        assert shared.tolist() == [0] + [common(text[a:], text[b:], 9) for a, b in zip(expected, expected[1:])]


def expected_cut(docs):
    """By id: size, bytes removed, runs of them, and what stays."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is not None, doc[0])):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        out[doc_id] = (len(data), len(gone), sum(i - 1 not in gone for i in gone),
                       bytes(b for i, b in enumerate(data) if i not in gone))
    return out


def test_repeats_are_cut_as_by_brute_force(spark, odd_docs):
    source = random.Random(3)
    word = lambda: "".join(source.choices("abcdeé", k=source.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages, line = [text(n) for n in (12, 19, 25, 60, 300)], text(12)[:80]
    docs = [(i, " ".join(source.choice([text(source.randint(1, 40)), line, source.choice(passages)]) for _ in range(source.randint(0, 9))))
            for i in range(150)]
    docs += [(None, passages[3]), (-5, passages[4]), (500, docs[7][1]), (501, "-" * 99), (502, "-" * 9_000), (503, "ab" * 300), (504, None),
             (505, "xyz" * 35), (506, "lorem ipsum dolor sit amet " * 5)]
    docs += [(600 + row.doc_id, row.text) for row in odd_docs.collect()[:8]]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    found = {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in without_repeats(frame).collect()}
    assert found == expected_cut(docs)


def test_odd_tables(spark, odd_docs):
    rows = without_repeats(odd_docs).collect()
    assert sorted(row.doc_id for row in rows) == sorted(row.doc_id for row in odd_docs.collect())
    assert without_repeats(odd_docs.limit(0)).count() == 0
    assert without_repeats(odd_docs.where("text is null")).collect()[0].n_bytes == 0
