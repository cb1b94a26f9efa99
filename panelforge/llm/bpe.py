"""Encode texts to byte-pair tokens of a word-end vocabulary, and decode them.

A text is cut into short words and each distinct word is encoded once.
The words of a batch are merged side by side: a contiguous array holds, for each
word, the symbols between its part boundaries and the rank of each adjacent
pair.  Each step finds every word's least rank, deletes that boundary and
refreshes the ranks on both sides, until no word has a pair left to merge.
"""

from __future__ import annotations

import json
import re
import unicodedata
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .stages import use_small_batches
from .token_counts import read_tokenizer
from .words import list_array, ranges, text_slices

TOKENIZER = "word_bpe_49k.json"
# Remembered words per Python worker, about 200 bytes each.
REMEMBERED = 400_000
# Words of more characters than this are merged on their own.
SHORT = 32
_NONE = np.iinfo(np.int32).max
# Python takes these control characters for white space; tokenizers don't.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class WordBpe:
    """Tokenizer read from the JSON content of a byte-level BPE vocabulary with word ends."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model = spec["model"]
        vocabulary, self.end = model["vocab"], model["end_of_word_suffix"]
        added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find = regex.compile(pattern).findall
        self.special = regex.compile("(" + "|".join(regex.escape(x) for x in added) + ")") if added else None
        self.added = added
        if any(x.split() != [x] for x in added):
            raise ValueError("special tokens with white space aren't supported")
        self.tokens = {i: t for t, i in (*vocabulary.items(), *added.items())}
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[x] for x in symbols], np.int64)
        self.last = np.array([vocabulary[x + self.end] for x in symbols], np.int64)
        self.width = max(self.tokens) + 1
        pairs = [x if isinstance(x, list) else x.split(" ") for x in model["merges"]]
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        # The ids of remembered word i are ``ids[starts[i]:][:sizes[i]]``.
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or :data:`_NONE`; a negative symbol is no symbol."""
        keys = left * self.width + right
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[place] == keys) & (left >= 0) & (right >= 0), self.ranks[place], _NONE)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of ``words``, none of them empty, one after another, and how many each has."""
        data = [x.encode() for x in words]
        sizes = np.array([len(x) for x in data])
        columns = np.arange(sizes.max() + 1)
        symbols = np.full((len(words), len(columns)), -1, np.int64)
        symbols[columns < sizes[:, None]] = self.inner[np.frombuffer(b"".join(data), np.uint8)]
        symbols[np.arange(len(words)), sizes - 1] = self.last[[x[-1] for x in data]]
        ranks = self.rank(symbols[:, :-1], symbols[:, 1:])
        active = np.arange(len(words))
        while len(active):
            best = ranks[active].argmin(1)
            least = ranks[active, best]
            active, best, least = active[least < _NONE], best[least < _NONE], least[least < _NONE]
            if not len(active):
                break
            # Delete the boundary at ``best`` + 1: what follows moves one place to the left.
            rows = symbols[active]
            moved = np.where(columns[:-1] <= best[:, None], rows[:, :-1], rows[:, 1:])
            moved[np.arange(len(active)), best] = self.merged[least]
            symbols[active, :-1], symbols[active, -1] = moved, -1
            near = ranks[active]
            near[:, :-1] = np.where(columns[:-2] < best[:, None], near[:, :-1], near[:, 1:])
            near[:, -1] = _NONE
            each = np.arange(len(active))
            near[each, best] = self.rank(symbols[active, best], symbols[active, best + 1])
            before = np.maximum(best - 1, 0)
            fresh = self.rank(symbols[active, before], symbols[active, before + 1])
            near[each, before] = np.where(best > 0, fresh, near[each, before])
            ranks[active] = near
        return symbols[symbols >= 0].astype(np.int32), (symbols >= 0).sum(1)

    def merge_long(self, word: str) -> np.ndarray:
        """Token ids of one long word, in memory that follows its length."""
        data = np.frombuffer(word.encode(), np.uint8)
        symbols = self.inner[data]
        symbols[-1] = self.last[data[-1]]
        while len(symbols) > 1:
            ranks = self.rank(symbols[:-1], symbols[1:])
            least = ranks.min()
            if least == _NONE:
                break
            # All places of the least pair at once; of overlapping ones, every other from the left.
            at = np.flatnonzero(ranks == least)
            run = np.concatenate([[True], np.diff(at) > 1])
            first = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            symbols[at] = self.merged[least]
            symbols = np.delete(symbols, at + 1)
        return symbols.astype(np.int32)

    def normalise(self, text: str) -> str:
        """Composed characters in lower case, each by itself: a final sigma is like any other."""
        return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def pieces(self, word: str, lowered: str) -> list[str | int]:
        """What a word between white space is cut into; written-out special tokens become their ids."""
        if lowered.isalpha():
            return [lowered]
        if lowered[-1] in ".,!?;:" and lowered[:-1].isalpha():
            return [lowered[:-1], lowered[-1]]
        if self.special is None or "<" not in word:
            return self.find(lowered)
        return list(chain.from_iterable(
            [self.added[x]] if x in self.added else self.find(self.normalise(x)) for x in self.special.split(word)))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words without white space, one after another, and how many each has."""
        split = list(map(self.pieces, words, self.normalise("\n".join(words)).split("\n")))
        groups: dict[int, list] = {}
        for piece in set(chain.from_iterable(split)):
            size = -1 if isinstance(piece, int) else len(piece) // 2 if len(piece) <= SHORT else SHORT
            groups.setdefault(size, []).append(piece)
        names, ids, sizes = [], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for size, group in groups.items():
            for start in range(0, len(group), 4096):
                part = group[start:start + 4096]
                if size == -1:
                    found = np.array(part, np.int32), np.ones(len(part), np.int64)
                elif size == SHORT:
                    each = [self.merge_long(x) for x in part]
                    found = np.concatenate(each), np.array([len(x) for x in each])
                else:
                    found = self.merge(part)
                names += part
                ids.append(found[0])
                sizes.append(found[1])
        ids, sizes = np.concatenate(ids), np.concatenate(sizes)
        place = dict(zip(names, range(len(names)), strict=True))
        at = np.fromiter(map(place.__getitem__, chain.from_iterable(split)), np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes[at])])[np.cumsum([0, *map(len, split)])]
        return ids[ranges((np.cumsum(sizes) - sizes)[at], sizes[at])], np.diff(ends)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``texts``, one after another, and how many each has."""
        split = [re.findall(r"[\S\x1c-\x1f]+", x) if _SEPARATORS.search(x) else x.split() for x in texts]
        words = list(chain.from_iterable(split))
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        if len(unknown := np.flatnonzero(at < 0)):
            new = list({words[i] for i in unknown.tolist()})
            ids, sizes = self.encode_words(new)
            self.known.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids])
            at[unknown] = [self.known[words[i]] for i in unknown.tolist()]
        ends = np.concatenate([[0], np.cumsum(self.sizes[at])])[np.cumsum([0, *map(len, split)])]
        found = self.ids[ranges(self.starts[at], self.sizes[at])], np.diff(ends)
        if len(self.known) > REMEMBERED or len(self.ids) > 8 * REMEMBERED:
            self.keep(at)
        return found

    def keep(self, at: np.ndarray) -> None:
        """Forget the words that the last texts, whose words are ``at``, don't have; and long words."""
        at = np.unique(at)
        at = at[self.sizes[at] <= SHORT]
        names = list(self.known)  # in the order of their numbers
        self.known = {names[i]: n for n, i in enumerate(at.tolist())}
        self.ids, self.sizes = self.ids[ranges(self.starts[at], self.sizes[at])], self.sizes[at]
        self.starts = np.cumsum(self.sizes) - self.sizes


def encoder(vocabulary: bytes):
    """Column function from texts to arrays of token ids.

    ``vocabulary`` is the content of the tokenizer's JSON file.  No special
    tokens are added, while those written out in a text are encoded as such.
    Null and empty texts give an empty array.  Whole texts are encoded.
    """
    made: list[WordBpe] = []

    def encode(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(WordBpe(vocabulary))
        found = [made[0].encode([x or "" for x in texts.slice(row, len(offsets) - 1).to_pylist()])
                 for row, _, offsets in text_slices(texts)]
        return list_array(*(np.concatenate(x) for x in zip(*found, strict=True)))

    return F.arrow_udf(encode, "array<int>")


def decoder(vocabulary: bytes):
    """Column function from arrays of token ids to text: the tokens, joined by spaces.

    A null array gives null; null ids and ids outside the vocabulary are left out.
    """
    tables: list[pa.Array] = []

    def decode(ids: pa.Array) -> pa.Array:
        if not tables:
            tokens = WordBpe(vocabulary).tokens
            tables.append(pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string()))
        table = tables[0]
        parts = []
        # A million tokens at a time, or one text.
        ends = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).cumsum()
        row = 0
        while row < len(ids):
            stop = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + 1_000_000, "right")))
            part = ids.slice(row, stop - row)
            values = part.flatten()
            known = pa.compute.and_(pa.compute.greater_equal(values, 0), pa.compute.less(values, len(table)))
            words = table.take(pa.compute.if_else(known, values, None))
            counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            if words.null_count:
                kept = words.is_valid()
                rows = np.repeat(np.arange(len(counts)), counts)[kept.to_numpy(zero_copy_only=False)]
                words, counts = words.filter(kept), np.bincount(rows, minlength=len(counts))
            joined = pa.compute.binary_join(list_array(words, counts), " ")
            parts.append(pa.compute.if_else(part.is_null(), None, joined))
            row = stop
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return F.arrow_udf(decode, "string")


def encode_documents(documents: DataFrame, vocabulary: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``documents`` with the token ids of ``text`` in column ``ids`` (replaced if there)."""
    return documents.withColumn(ids, encoder(vocabulary)(F.col(text)))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode each document of ``documents``.

    Returns ``doc_id``, ``n_tokens`` and the SHA-256 digests ``ids_sha256`` (of
    the decimal ids joined by spaces) and ``decoded_sha256`` (of the decoded text).
    """
    use_small_batches(spark)
    vocabulary = read_tokenizer(TOKENIZER, tokenizer_dir)
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode_documents(documents, vocabulary).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decoder(vocabulary)("token_ids"), 256).alias("decoded_sha256"))
