"""Stages of the corpus pipeline on small made-up documents."""

import os

import numpy as np

import corpus_pipeline
from documents import SCHEMA, no_documents, odd_documents, prose


def documents(spark, rows):
    return spark.createDataFrame([(i, text, None, "a", len(text), 0.5, "s", None) for i, text in rows], SCHEMA)


def test_packed_pieces_hold_the_text_of_every_copy(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [prose(1, 60), prose(2, 3000), prose(3, 80)]
    docs = documents(spark, [(1, texts[0]), (2, texts[1]), (1, texts[2])])  # one id has two texts
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("doc_id", "start").collect()
    ids = {}
    for r in pieces:
        ids.setdefault(r["doc_id"], []).append(np.frombuffer(r["ids"], "<u4").tolist())
    assert sorted(tokenizer.decode(own[:-1]) for own in ids[1]) == sorted([texts[0], texts[2]])
    assert tokenizer.decode(sum(ids[2], [])[:-1]) == texts[1]


def test_missing_and_shared_ids_lose_no_text(spark):
    texts = [prose(seed, 90) for seed in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3]), (4, texts[3]), (None, texts[3])]
    good = corpus_pipeline.keep_good(spark, documents(spark, rows), "")
    assert good.count() == len(rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, good, "")
    assert kept.columns == good.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {
        (None, texts[0]), (None, texts[1]), (5, texts[2]), (4, texts[3])} and kept.count() == 4


def test_masked_texts_have_their_new_length(spark):
    # The address is made up for the test.
    masked = corpus_pipeline.mask_personal_data(spark, documents(spark, [(1, "mail jo@mail.example now"), (2, "none")]), "")
    assert {(r["doc_id"], r["text"], r["n_chars"]) for r in masked.collect()} == {(1, "mail [EMAIL] now", 16), (2, "none", 4)}


def test_all_stages_run_on_odd_and_empty_tables(spark, tmp_path):
    from tokenizers import Tokenizer

    clashing = odd_documents(spark).withColumnsRenamed({"score": "_measured", "size": "row", "kept": "measured"})
    clashing.write.parquet(f"{tmp_path}/odd/documents.parquet")
    no_documents(spark).write.parquet(f"{tmp_path}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
    pieces = corpus_pipeline.run(spark, f"{tmp_path}/odd").collect()
    texts = {r["doc_id"]: r["text"] for r in clashing.collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert {r["doc_id"] for r in pieces} == {3, 5, 6, 7, 11}
    for r in pieces:  # the mix can leave words out, but adds none; the first and last can be cut
        words = tokenizer.decode(np.frombuffer(r["ids"], "<u4").tolist()).split()
        assert set(words[1:-1]) <= set(texts[r["doc_id"]].split())
