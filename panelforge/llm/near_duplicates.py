"""Join texts whose sets of word n-grams have a high Jaccard similarity.

Candidates come from a chosen-path join.  A text's n-grams are sampled into a
signature of least hashes, on which two texts agree as often as they are
similar.  In each run, texts are split again and again by the values at a few
places of the signature, picked at random but alike for texts that were split
alike so far.  A bucket that has become small is searched by brute force.
Similar texts may part in one run, so runs are repeated until the chance that a
pair has met reaches the target recall.

Candidates that hang together are then compared on all their n-grams, block by
block.  Each block pair returns, per text, how many others it links to and one
member of its group, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .stages import store, use_small_batches
from .words import ALPHANUMERIC, gram_hashes, list_array, mix, run_starts, split_words

GRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
PLACES = 64
# Buckets up to this size are searched by brute force.
SMALL_BUCKET = 50
# Rounds of splitting; what is still a large bucket then is taken as one group.
ROUNDS = 3
# Texts, and bytes of text, in one block of the exact comparison.
BLOCK_TEXTS = 400
BLOCK_BYTES = 4 << 20

_FACTORS = np.random.default_rng(7).integers(1, 2**63, (PLACES, 2), dtype=np.uint64) | np.uint64(1)


def runs_needed(recall: float, similarity: float, rounds: int = ROUNDS) -> int:
    """Runs after which a pair at the similarity limit has met with chance ``recall``."""
    meets = 1.0
    for _ in range(rounds):
        meets = 1 - (1 - meets / PLACES) ** PLACES
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def gram_sets(texts: pa.Array, gram: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct n-gram hashes, one text after another, and their numbers, for a slice of texts at a time.

    A text of fewer words has one gram of all of them; one without words has none.
    """
    for words in split_words(texts, ALPHANUMERIC, lower=True):
        n_words = np.diff(words.offsets)
        at = run_starts(words.offsets, gram)
        row, code = words.rows[at], gram_hashes(words.hashes, gram)[at] if len(at) else np.zeros(0, np.uint64)
        for length in range(1, gram):
            short = np.flatnonzero(n_words == length)
            if len(short):
                row = np.append(row, short)
                code = np.append(code, gram_hashes(words.hashes, length)[words.offsets[short]])
        order = np.lexsort((code, row))
        row, code = row[order], code[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
        yield code[new], np.bincount(row[new], minlength=len(n_words))


def _signer(gram: int):
    """Arrow function from texts to signatures; null for texts without words."""
    def sign(texts: pa.Array) -> pa.Array:
        signatures, filled = [], []
        for grams, sizes in gram_sets(texts, gram):
            starts = (np.cumsum(sizes) - sizes)[sizes > 0]
            signature = np.zeros((len(starts), PLACES), np.int32)
            for place, (factor, term) in enumerate(_FACTORS if len(starts) else ()):
                least = np.minimum.reduceat(grams * factor + term, starts)
                signature[:, place] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
            signatures.append(signature.ravel())
            filled.append(sizes > 0)
        filled = np.concatenate(filled)
        offsets = np.concatenate([[0], np.cumsum(filled * PLACES)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(signatures)), mask=pa.array(~filled))

    return F.arrow_udf(sign, "array<int>")


def _splitter(similarity: float):
    """Arrow function from paths and signatures to the next paths.

    Of each signature's places, 1 / ``similarity`` are picked on average.
    """
    picked = np.uint64(int(2**64 / (similarity * PLACES)) - 1)
    places = mix(np.arange(1, PLACES + 1, dtype=np.uint64))

    def split(paths: pa.Array, signatures: pa.Array) -> pa.Array:
        path = paths.to_numpy(zero_copy_only=False).view(np.uint64)
        values = signatures.flatten().to_numpy(zero_copy_only=False).view(np.uint32).reshape(-1, PLACES)
        row, place = np.nonzero(mix(path[:, None] ^ places) < picked)
        following = mix(mix(path[row] + places[place]) ^ values[row, place])
        return list_array(following.view(np.int64), np.bincount(row, minlength=len(path)))

    return F.arrow_udf(split, "array<bigint>")


def _groups(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member of each member's group, given links between ``a`` and ``b``."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _bucket_search(limit: float):
    """Arrow function from buckets of (code, signature) to (code, member of its group)."""
    def search(buckets: pa.Array) -> pa.Array:
        members = buckets.flatten()
        codes = members.field("code").to_numpy(zero_copy_only=False)
        values = members.field("signature").flatten().to_numpy(zero_copy_only=False).reshape(-1, PLACES)
        bucket = np.repeat(np.arange(len(buckets)), buckets.value_lengths().to_numpy(zero_copy_only=False))
        links = [(np.zeros(0, np.int64),) * 2]
        for step in range(1, int(np.bincount(bucket).max(initial=0))):
            a = np.flatnonzero(bucket[step:] == bucket[:-step])
            for part in np.array_split(a, len(a) // 50_000 + 1):
                part = part[(values[part] == values[part + step]).mean(1) >= limit]
                links.append((part, part + step))
        group = _groups(len(codes), *(np.concatenate(x) for x in zip(*links, strict=True)))
        linked = np.flatnonzero(group != np.arange(len(codes)))
        pairs = pa.StructArray.from_arrays([pa.array(codes[linked]), pa.array(codes[group[linked]])], ["a", "b"])
        return list_array(pairs, np.bincount(bucket[linked], minlength=len(buckets)))

    return F.arrow_udf(search, "array<struct<a: bigint, b: bigint>>")


def candidate_links(signed: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links ``a``, ``b`` that connect probably similar texts of ``signed`` (code, signature)."""
    split = _splitter(similarity)
    roots = mix(np.arange(101, 101 + runs_needed(recall, similarity), dtype=np.uint64)).view(np.int64).tolist()
    paths = signed.withColumn("path", F.explode(F.array(*map(F.lit, roots))))
    found = []
    for number in range(ROUNDS):
        paths = store(paths.select("code", F.explode(split("path", "signature")).alias("path")), "paths")
        sizes = paths.groupBy("path").count().where("count > 1")
        small = paths.join(sizes.where(F.col("count") <= SMALL_BUCKET).select("path"), "path").join(signed, "code")
        links = small.groupBy("path").agg(F.collect_list(F.struct("code", "signature")).alias("bucket"))
        found.append(store(links.select(F.explode(_bucket_search(similarity - 4 * math.sqrt(
            similarity * (1 - similarity) / PLACES))("bucket")).alias("link")).select("link.*").distinct(), "links"))
        large = store(paths.join(sizes.where(F.col("count") > SMALL_BUCKET).select("path"), "path"), "large")
        if large.isEmpty():
            break
        paths = large.join(signed, "code")
    else:
        least = large.groupBy("path").agg(F.min("code").alias("b"))
        found.append(large.join(least, "path").select(F.col("code").alias("a"), "b").where("a != b").distinct())
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links.distinct()


def _exact_search(similarity: float, gram: int):
    """Arrow function from block pairs to (code, linked documents, member of its group).

    Links inside a block count only where the block is paired with itself, also
    if the other block of a pair is empty.
    """
    def compare(grams: np.ndarray, sizes: np.ndarray, blocks: np.ndarray, itself: bool) -> np.ndarray:
        """Which members of a block pair are similar."""
        member = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(grams, kind="stable")
        code, member = grams[order], member[order]
        number = np.cumsum(np.concatenate([[False], code[1:] != code[:-1]])) if len(code) else code.astype(np.int64)
        often = np.bincount(number, minlength=1) > 1  # the others add to no intersection
        member, number = member[often[number]], (np.cumsum(often) - 1)[number[often[number]]]
        common = np.zeros((len(sizes), len(sizes)), np.float32)
        for start in range(0, int(number.max(initial=-1)) + 1, 4096):
            low, high = np.searchsorted(number, [start, start + 4096])
            has = np.zeros((len(sizes), 4096), np.float32)
            has[member[low:high], number[low:high] - start] = 1
            common += has @ has.T
        linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
        np.fill_diagonal(linked, False)
        return linked if itself else linked & (blocks[:, None] != blocks)

    def search(pairs: pa.Array, itself: pa.Array) -> pa.Array:
        members = pairs.flatten()
        code, copies, block = (members.field(x).to_numpy(zero_copy_only=False) for x in ("code", "copies", "block"))
        texts, counts = members.field("text"), pairs.value_lengths().to_numpy(zero_copy_only=False)
        links, group, first = np.zeros(len(code), np.int64), code.copy(), 0
        for count, alone in zip(counts.tolist(), itself.to_pylist(), strict=True):
            own = slice(first, first + count)
            sets = zip(*gram_sets(texts.slice(first, count), gram), strict=True)
            linked = compare(*map(np.concatenate, sets), block[own], alone)
            links[own] = linked @ copies[own]
            group[own] = code[own][_groups(count, *np.nonzero(linked))]
            first += count
        return list_array(pa.StructArray.from_arrays([pa.array(x) for x in (code, links, group)], ["code", "links", "member"]), counts)

    return F.arrow_udf(search, "array<struct<code: bigint, links: bigint, member: bigint>>")


def similar_texts(documents: DataFrame, text: str = "text", similarity: float = SIMILARITY, gram: int = GRAM,
                  recall: float = RECALL) -> DataFrame:
    """Groups of texts that are linked by a similarity of at least ``similarity``.

    Compares the sets of ``gram`` consecutive words, in lower case and without
    punctuation; a text of fewer words counts as one gram.  Returns a row for
    each distinct text that is linked to another or occurs more than once:
    ``code`` (its XXH64 hash), ``group`` (alike for texts linked directly or
    through others), ``copies`` (rows with this very text) and ``links`` (all
    other rows that are similar, copies included).  Null texts and those
    without words are similar to nothing.
    """
    texts = documents.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("code"), F.col(text).alias("text"))
    signed = store(texts.select("code", F.octet_length("text").alias("bytes"), _signer(gram)("text").alias("signature"))
                   .where("signature is not null").groupBy("code").agg(
                       F.count("*").alias("copies"), F.first("bytes").alias("bytes"), F.first("signature").alias("signature")), "signed")
    together = store(connected_components(candidate_links(signed.select("code", "signature"), similarity, recall), "a", "b")
                     .join(signed.select(F.col("code").alias("vertex"), "copies", "bytes"), "vertex")
                     .select(F.col("vertex").alias("code"), "component", "copies", "bytes"), "together")

    blocks = together.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("bytes") / BLOCK_BYTES)).cast("int").alias("blocks"))
    placed = together.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("code", "component"), "blocks").cast("int"))
    # Copies are combined before the shuffle, so a text that fills the corpus is one row.
    one_each = texts.groupBy("code").agg(F.first("text").alias("text"))
    pairs = (placed.join(one_each, "code")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
             .agg(F.collect_list(F.struct("code", "copies", "block", "text")).alias("pair")))
    compared = store(pairs.select(F.explode(_exact_search(similarity, gram)("pair", F.col("i") == F.col("j"))).alias("found")).select("found.*")
                     .where("links > 0"), "compared")
    groups = connected_components(compared.where("code != member"), "code", "member")
    links = compared.groupBy("code").agg(F.sum("links").alias("links"))
    return (signed.select("code", "copies").join(links, "code", "left")
            .join(groups.select(F.col("vertex").alias("code"), "component"), "code", "left")
            .where("component is not null or copies > 1")
            .select("code", F.coalesce("component", "code").alias("group"), "copies",
                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))


def keep_one_each(documents: DataFrame, text: str = "text", order: str = "doc_id", **options) -> DataFrame:
    """One document of each group of similar texts, and all others, with all columns.

    The one with the least ``order`` stays; of ties, the least row.  Takes the
    options of :func:`similar_texts`.  Documents without words stay.
    """
    groups = store(similar_texts(documents, text, **options).select("code", "group"), "groups")
    rows = documents.select(F.struct("*").alias("document")).withColumn("code", F.xxhash64(F.col("document")[text]))
    alone = rows.join(groups, "code", "left_anti").select("document.*")
    first = rows.join(groups, "code").groupBy("group").agg(F.min(F.struct(
        F.col("document")[order].isNull().alias("last"), F.col("document")[order].alias("order"), "document")).alias("first"))
    return alone.unionByName(first.select("first.document.*"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among ``documents``: five-word sets with a similarity of 0.8 or more.

    Returns, for each document, ``doc_id``, ``class_id`` (the least doc_id of its
    group; its own if it is alone) and ``n_links`` (the similar documents).
    """
    use_small_batches(spark)
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rows = documents.select("doc_id", F.xxhash64("text").alias("code")).join(
        store(similar_texts(documents), "groups"), "code", "left")
    classes = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("class_id"))
    return rows.join(classes, "group", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"))
