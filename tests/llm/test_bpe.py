import hashlib
import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelforge.llm.bpe import TOKENIZER, decoder, document_tokens, encoder
from panelforge.llm.token_counts import read_tokenizer

from .test_token_counts import made_up_texts


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_equal_the_library(spark, scratch):
    texts = made_up_texts(2) + ["a<|startoftext|>B <|ENDOFTEXT|>", "aaaaaaa bbbbbbbbb", "x" * 5000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    rows = {r.doc_id: r for r in document_tokens(spark, scratch).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids), repr(text)[:200]
        assert rows[i].ids_sha256 == digest(" ".join(map(str, ids))), repr(text)[:200]
        assert rows[i].decoded_sha256 == digest(library.decode(ids, skip_special_tokens=False))


def test_unknown_ids_and_nulls(spark):
    vocabulary = read_tokenizer(TOKENIZER)
    rows = spark.createDataFrame([([320, None, -5, 10**6, 320],), (None,), ([],)], "ids array<int>")
    one = decoder(vocabulary)
    assert [r[0] for r in rows.select(one("ids")).collect()] == ["a</w> a</w>", None, ""]
    assert rows.limit(0).select(one("ids"), encoder(vocabulary)(F.lit("x"))).count() == 0
