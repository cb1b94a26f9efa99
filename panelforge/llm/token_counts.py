"""Count the subword tokens of texts with a SentencePiece BPE model.

Only lengths leave the encoder, never token ids.  A text is cut at every space
that follows a visible character: no piece of such a model goes on across that
place, and the model itself puts a space mark before each part, so the parts'
token counts add up exactly to those of the whole text.  Equal parts within a
batch are encoded once, in calls of about the same number of bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .stages import use_small_batches
from .words import text_slices

TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
# About as much text is handed to the encoder at once.
CALL_BYTES = 256 << 10
# Characters of a part worth remembering.
PART_LENGTH = 64
# Remembered counts per Python worker, about 100 bytes each.
REMEMBERED = 500_000

_SPACE_MARK = "▁"
_SAFE_BOUNDARY = re.compile(f"(?<=[^ {_SPACE_MARK}]) ")
_UNSAFE = re.compile(f"^ |  |{_SPACE_MARK}")


def check_boundaries(model: bytes) -> None:
    """Raise unless texts can be cut before spaces without changing their tokens."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(_SPACE_MARK in pieces.id_to_piece(i).lstrip(_SPACE_MARK) for i in range(pieces.vocab_size())):
        raise ValueError("the model has pieces that go on across a space, so texts can't be cut there")
    if len(pieces.encode("a b")) != len(pieces.encode("a")) + len(pieces.encode("b")):
        raise ValueError("the model doesn't put a space mark before a text, so texts can't be cut at spaces")


class PartCounter:
    """Token counts of the parts of texts; keeps those of short parts for later batches."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        # After a cut, an empty last part stands for one space at the end of its text.
        self.known = {"": len(self.pieces.encode("a ")) - len(self.pieces.encode("a"))}

    def parts(self, text: str) -> list[str]:
        """The parts between the spaces of ``text`` at which it can be cut."""
        if not text:
            return []
        return _SAFE_BOUNDARY.split(text) if _UNSAFE.search(text) else text.split(" ")

    def calls(self, parts: set[str]) -> Iterator[list[str]]:
        call, size = [], 0
        for part in parts:
            call.append(part)
            size += len(part) + 8
            if size >= CALL_BYTES:
                yield call
                call, size = [], 0
        yield call

    def counts(self, texts: list[str]) -> np.ndarray:
        """Token counts of ``texts``."""
        split = [self.parts(x) for x in texts]
        parts = list(chain.from_iterable(split))
        counts = np.fromiter(map(self.known.get, parts, repeat(-1)), np.int64, len(parts))
        if len(unknown := np.flatnonzero(counts < 0)):
            new: dict[str, int] = {}
            for call in self.calls({parts[i] for i in unknown.tolist()}):
                new.update(zip(call, map(len, self.pieces.encode(call, num_threads=1)), strict=True))
            counts[unknown] = [new[parts[i]] for i in unknown.tolist()]
            self.known.update((k, v) for k, v in new.items() if len(k) <= PART_LENGTH)
        if len(self.known) > REMEMBERED:  # keep what the last texts have
            self.known = {k: self.known[k] for k in {"", *parts} if k in self.known}
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, split)])])


def token_counter(model: bytes):
    """Column function from texts to their number of tokens, without added special tokens.

    ``model`` is the content of a SentencePiece BPE model file.  Null and empty
    texts have no tokens.  Whole texts are counted, however long.
    """
    check_boundaries(model)
    counter: list[PartCounter] = []

    def count(texts: pa.Array) -> pa.Array:
        if not counter:
            counter.append(PartCounter(model))
        return pa.array(np.concatenate([
            counter[0].counts([x or "" for x in texts.slice(row, len(offsets) - 1).to_pylist()])
            for row, _, offsets in text_slices(texts)]))

    return F.arrow_udf(count, "bigint")


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content; the folder defaults to environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of each document of ``documents`` in bytes and tokens.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than :data:`TOKEN_LIMIT` tokens).
    """
    use_small_batches(spark)
    count = token_counter(read_tokenizer(TOKENIZER, tokenizer_dir))
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        count("text").alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
