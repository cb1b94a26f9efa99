import os
import random

import sentencepiece

from panelforge.llm.token_counts import TOKENIZER, PartCounter, document_token_counts, read_tokenizer


def made_up_texts(seed=1, n=400):
    """Texts of odd pieces, made up for the test."""
    rng = random.Random(seed)
    pieces = [" ", "  ", "\n", "\t", "the", "Ünder", "été", "1234", "'re", "!!", "▁", " ", "漢字", "🙂", "é", "Σας ΣΑΣ",
              "<s>", "</s>", "<unk>", "<|endoftext|>", "\u0000", "​", "a" * 70, "<0x41>", "ﬁ", "İ", "　", "﻿", "\r\n", "\x85"]
    texts = ["", " ", "  ", "a ", " a", "a  ", None] + ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(n)]
    return texts + [" ".join(rng.choices(pieces, k=30_000))]


def test_counts_equal_the_library(spark, scratch):
    texts = made_up_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    rows = {r.doc_id: r for r in document_token_counts(spark, scratch).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n = len(library.encode(text or ""))
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 4096), text


def test_calls_are_balanced_by_bytes():
    counter = PartCounter(read_tokenizer(TOKENIZER))
    sizes = [sum(map(len, call)) for call in counter.calls({f"{i:0100}" for i in range(20_000)})]
    assert len(sizes) > 2 and max(sizes) < 300_000
