"""The stages of the corpus pipeline, one after the other, on documents made up for this test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidelog.llm.simhash import one_of_each_group


def test_rows_without_an_id_of_their_own_are_kept(spark):
    source = random.Random(2)
    text = lambda: " ".join("".join(source.choices("abcdefgh", k=5)) for _ in range(60))
    texts = [text() for _ in range(4)]
    rows = [(None, texts[0]), (5, texts[1]), (5, texts[2]), (7, texts[2]), (None, texts[3]), (9, texts[3]), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("old")).repartition(3)
    kept = {(row.doc_id, row.text) for row in one_of_each_group(docs).collect()}
    assert kept == {(None, texts[0]), (5, texts[1]), (5, texts[2]), (3, texts[3])}
    assert one_of_each_group(docs).columns == docs.columns


def test_pipeline_result(spark, tmp_path, tokenizers_dir):
    source = random.Random(1)
    plain = ["".join(source.choices("bdgklmnprstaeiou", k=source.randint(3, 8))) for _ in range(900)]
    words = lambda n: " ".join(source.choices(plain, k=n))
    docs, toxic = [], set()
    for i in range(300):
        bad = i % 5 == 0
        docs.append((i, f"{words(40)} {'blockhead ' * bad}{words(40)}"))
        toxic |= {i} if bad else set()
    docs += [(300 + i, docs[4 * i + 1][1]) for i in range(20) if (4 * i + 1) % 5]  # copies
    secret = "Zq8LkXw2RtYv6PbNc4Hd9Jm"
    docs += [(400, f"{words(30)} the password is {secret} {words(30)}"), (401, None), (402, "")]
    frame = spark.createDataFrame([(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in docs],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    frame.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(str(tokenizers_dir / "byte_bpe_50k.json"))
    texts = {row.doc_id: tokenizer.decode(np.frombuffer(row.tokens, "<u4")[:-1]) for row in pieces}
    clean = {i for i in range(300) if i not in toxic}
    assert not toxic & set(texts) and not set(range(300, 400)) & set(texts)
    assert len(clean & set(texts)) >= 0.5 * len(clean)  # the mix leaves some documents of light sources out
    by_id = dict(docs)
    assert all(texts[i].strip() == by_id[i].strip() for i in clean & set(texts))
    assert not any(secret in text for text in texts.values())
    stages = [spark.read.parquet(f"{tmp_path}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES[:3]:
        stages.append(stage(spark, stages[-1], str(tmp_path)))
        assert stages[-1].columns == stages[0].columns
    assert {row.doc_id for row in stages[2].select("doc_id").collect()} == clean | {400, 401}
    assert "[secret]" in stages[3].where("doc_id = 400").first().text
