"""Token counts, token files and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import uuid
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tidelog.llm.encoding import TextEncoder
from tidelog.llm.packing import BestFit, cut, pack_documents
from tidelog.llm.token_counts import WORD_START, count_tokens, rank_scores
from tidelog.llm.token_files import TokenFile, read_token_checksums, write_token_files
from tidelog.session import checkpoint_root

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXTS = ["", " ", "  a  b ", "a\n b", "a \n b\x1cc $\x1c$ d", "x  y   z", "don't  stop 12 34\t\t5", "a\x85 b 　 c",
         "é ́a", "Aİ ΣΣ b", "<|endoftext|> a<|endoftext|>b", " a", "a ", "x'' 's 5'sx rock'n'roll we'll,we'd",
         "a\xa0 b a\xa0  b", "é.́ é,́", "日本語 text 🎉!"]


def library(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_parts_encode_like_whole_texts(tokenizers_dir, name):
    encode, whole = TextEncoder((tokenizers_dir / name).read_text()), library(tokenizers_dir / name)
    ids, starts = encode(pa.array(TEXTS))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [whole(text) for text in TEXTS]


def test_counts_equal_the_library_unigram_model(spark, odd_docs, tokenizers_dir):
    model = (tokenizers_dir / "piece_bpe_32k.model").read_bytes()
    scores = rank_scores(model)
    vocabulary = [("<unk>", 0.0), *scores.items(), *((f"<0x{b:02X}>", -1e9) for b in range(256))]
    unigram = Tokenizer(models.Unigram(vocabulary, 0, True))
    assert len(scores) < SentencePieceProcessor(model_proto=model).get_piece_size()
    texts = {row.doc_id: row.text or "" for row in odd_docs.collect()}
    found = count_tokens(odd_docs, model).collect()
    assert len(found) == odd_docs.count()
    for row in found:
        words = texts[row.doc_id].encode().split()  # bytes split at ASCII white space only
        assert (row.n_words, row.n_tokens) == (
            len(words), sum(len(unigram.encode(WORD_START + word.decode()).ids) for word in words))


def test_token_files_round_trip(spark, odd_docs, tokenizers_dir):
    path = tokenizers_dir / "word_bpe_49k.json"
    folder = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
    index = write_token_files(odd_docs, folder, path.read_text(), end_id=1, length=64)
    rows = read_token_checksums(index).orderBy("start").collect()
    encode, start = library(path), 0
    texts = sorted(((row.doc_id, row.text) for row in odd_docs.collect()), key=lambda row: row[0])
    for row, (doc_id, text) in zip(rows, texts, strict=True):
        ids = encode(text) + [1]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    file = TokenFile(index.first().file).file
    batch = file.get_batch(file.num_record_batches - 1)
    assert batch.schema.field("ids").type == pa.list_(pa.uint16(), 64)
    assert batch.column("mask").flatten().to_pylist()[0] is True


def test_packing_places_every_token_once(spark, odd_docs, tokenizers_dir):
    path = tokenizers_dir / "byte_bpe_50k.json"
    rows = pack_documents(odd_docs.dropDuplicates(["doc_id"]), path.read_text(), end_id=2, length=128).collect()
    documents, sequences = defaultdict(dict), defaultdict(list)
    for row in rows:
        documents[row.doc_id][row.piece] = (row.start, row.tokens)
        sequences[row.sequence_id].append((row.offset, len(row.tokens) // 4))
    encode = library(path)
    for row in odd_docs.dropDuplicates(["doc_id"]).collect():
        pieces = [documents[row.doc_id][i] for i in range(len(documents[row.doc_id]))]
        assert b"".join(tokens for _, tokens in pieces) == np.array(encode(row.text) + [2], "<u4").tobytes()
        assert all(len(tokens) == 4 * 128 for _, tokens in pieces[1:])
    for places in sequences.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= 128


def test_best_fit_bounds_open_sequences_and_closes_the_fullest():
    bins = BestFit(length=10, open_limit=2)
    assert list(bins.add(6, "a")) == [] and list(bins.add(5, "b")) == []
    assert list(bins.add(9, "c")) == [["c"]]
    assert list(bins.add(4, "d")) == [["a", "d"]]
    assert list(bins.close()) == [["b"]]
    assert list(cut(25, 10)) == [(0, 5), (5, 10), (15, 10)] and list(cut(10, 10)) == [(0, 10)]


def test_empty_tables(spark, odd_docs, tokenizers_dir):
    none = odd_docs.limit(0)
    tokenizer = (tokenizers_dir / "byte_bpe_50k.json").read_text()
    assert count_tokens(none, (tokenizers_dir / "piece_bpe_32k.model").read_bytes()).count() == 0
    assert pack_documents(none, tokenizer, 2).count() == 0
    assert read_token_checksums(write_token_files(none, f"{checkpoint_root(spark)}/{uuid.uuid4().hex}", tokenizer, 1)).count() == 0
