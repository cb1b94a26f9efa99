"""Find collocations: phrases whose words stand together far more often than chance would have it.

Each task counts phrases in a HAT-trie.  A phrase is a path of word numbers; its
first word leads to a hash container that holds the rest of the path, and a
container that has grown too large bursts into one for each next word.  When the
trie is full, whole subtrees leave it as sorted runs, whose sums per phrase are
merged behind the shuffle.

Most word sequences of a corpus occur once or twice.  A phrase can't be more
frequent than the words, pairs and triples in it, so these are counted first, by
hash, and paths end where a rare one begins.  What the tasks need to know of each
are bitmaps of at most 128 MB.  They may take a rare pair for a frequent one, which
costs work, but they miss none, so no count is wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import top_k_per_group
from .stages import store, use_small_batches
from .words import byte_class, mix, split_words

LONGEST = 5
LEAST = 100
TOP = 2000
NO_LANGUAGE = "und"

# Punctuation and line ends cut a text into pieces; spaces and tabs cut these into words.
BREAKS = byte_class(*((ord(c), ord(c)) for c in ".,;:!?"), (0x0A, 0x0D))
WORDS = ~(BREAKS | byte_class((0x20, 0x20), (0x09, 0x09)))

# Bits of a bitmap for each code in it, and exponents of its least and largest size in bits.
_BITS_EACH, _LEAST_BITS, _MOST_BITS = 16, 15, 30
# Words, pairs and triples are counted before the phrases.
COUNTED_FIRST = 3
# Codes that a task gathers before it combines them.
_GATHERED = 1_500_000
# Phrases in a container before it bursts, in a trie before it spills, and in a run.
BURST, FULL, RUN = 16_384, 300_000, 50_000


class _Node(dict):
    """Children by next word."""


class _Container(dict):
    """Counts by the rest of the path."""


class PhraseTrie:
    """Counts of paths of ``width`` numbers each; shorter ones are filled up with -1.

    The first two numbers, language and word, choose a subtree of the root.
    """

    def __init__(self, width: int, burst: int = BURST):
        self.width, self.burst, self.root, self.size = width, burst, _Node(), 0

    def add(self, paths: np.ndarray, counts: np.ndarray) -> None:
        raw, length = np.ascontiguousarray(paths, np.int32).tobytes(), 4 * self.width
        for i, count in enumerate(counts.tolist()):
            path = raw[i * length:(i + 1) * length]
            node, key, at = self.root, path[:8], 8
            while type(child := node.get(key)) is _Node:
                node, key, at = child, path[at:at + 4], at + 4
            if child is None:
                child = node[key] = _Container()
            rest = path[at:]
            if rest in child:
                child[rest] += count
                continue
            child[rest] = count
            self.size += 1
            if len(child) > self.burst:
                node[key] = wider = _Node()
                for rest, count in child.items():
                    wider.setdefault(rest[:4], _Container())[rest[4:]] = count

    def _leaves(self, node: dict, path: bytes) -> Iterator[tuple[bytes, int]]:
        for key, child in node.items():
            if type(child) is _Node:
                yield from self._leaves(child, path + key)
            else:
                yield from ((path + key + rest, count) for rest, count in child.items())

    def spill(self, left: int = 0, run: int = RUN) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out whole subtrees, the largest first, until ``left`` paths stay; gives runs of sorted paths with counts."""
        sizes = {key: sum(1 for _ in self._leaves({key: child}, b"")) for key, child in self.root.items()}
        found: list[tuple[bytes, int]] = []
        for key in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= left:
                break
            found += self._leaves({key: self.root.pop(key)}, b"")
            self.size -= sizes[key]
            if len(found) >= run:
                yield self._sorted(found)
                found = []
        if found:
            yield self._sorted(found)

    def _sorted(self, found: list[tuple[bytes, int]]) -> tuple[np.ndarray, np.ndarray]:
        paths = np.frombuffer(b"".join(path for path, _ in found), np.int32).reshape(-1, self.width)
        order = np.lexsort(paths.T[::-1])
        return paths[order], np.array([count for _, count in found], np.int64)[order]


def leading_counts(paths: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each distinct start of sorted paths with the sum of its counts, by its number of words from none on."""
    for words in range(paths.shape[1]):
        long_enough = paths[:, words] >= 0
        starts, own = paths[long_enough, :words + 1], counts[long_enough]
        if len(starts):
            first = np.flatnonzero(np.concatenate([[True], (starts[1:] != starts[:-1]).any(axis=1)]))
            yield starts[first], np.add.reduceat(own, first)


class CodeSet:
    """A bitmap of 64-bit codes, placed by their first bits.  It knows every code put in, and a few others."""

    def __init__(self, exponent: int, bitmap: np.ndarray):
        self.shift, self.bitmap = np.uint64(64 - exponent), bitmap

    def has(self, codes: np.ndarray) -> np.ndarray:
        place = codes >> self.shift
        return (self.bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    @classmethod
    def of(cls, codes: DataFrame) -> CodeSet:
        """Built by Spark from a table with the column ``code``; only the bitmap comes to the driver."""
        exponent = min(max((codes.count() * _BITS_EACH).bit_length(), _LEAST_BITS), _MOST_BITS)
        place = F.shiftrightunsigned("code", 64 - exponent) + 1
        parts = codes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
        bitmap = np.zeros((1 << exponent) // 8, np.uint8)
        for part, bits in parts:
            bitmap[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
        return cls(exponent, bitmap)


class _Slice:
    """The words of some texts with a code for each, which differs by language."""

    def __init__(self, words, seeds: np.ndarray):
        self.words, rows = words, words.rows
        piece = np.cumsum(BREAKS[words.data])[words.starts] if len(rows) else rows
        self.rows, self.joined = rows, (rows[1:] == rows[:-1]) & (piece[1:] == piece[:-1])
        self.ones = mix(words.hashes ^ seeds[rows])

    def follow(self, known: list[CodeSet]) -> tuple[list[np.ndarray], np.ndarray]:
        """Whether each run of one word, of two words and so on is ``known``; and codes of the runs, a word longer, made up of known ones."""
        codes, whole, found = self.ones, np.ones(len(self.ones), bool), []
        for level in known:
            found.append(whole & level.has(codes))
            whole = found[-1][1:] & found[-1][:-1]
            if len(found) == 1:
                whole &= self.joined
            codes = mix(codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.ones[len(found):])
        return found, codes[whole]


def _slices(batch: pa.RecordBatch) -> Iterator[_Slice]:
    seeds = batch.column("seed").to_numpy(zero_copy_only=False).view(np.uint64)
    for words in split_words(batch.column("text"), WORDS, lower=True):
        yield _Slice(words, seeds[words.first_row:words.first_row + len(words.offsets) - 1])


def _combined(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, amounts = np.concatenate(codes), np.concatenate(counts)
    order = np.argsort(every)
    every, amounts = every[order], amounts[order]
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else order
    return every[first], np.add.reduceat(amounts, first) if len(every) else amounts


def _count_codes(known: list[Broadcast]):
    """Arrow function from texts to counts of word codes or, given the frequent words, of their pairs, and so on."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, gathered = [], [], 0
        out = lambda: pa.RecordBatch.from_arrays(
            [pa.array(x.view(np.int64)) for x in _combined(codes, counts)], ["code", "n"])
        for batch in batches:
            for part in _slices(batch):
                found, times = np.unique(part.follow([x.value for x in known])[1], return_counts=True)
                codes.append(found)
                counts.append(times)
                gathered += len(found)
            if gathered > _GATHERED:
                yield out()
                codes, counts, gathered = [], [], 0
        if gathered:
            yield out()

    return count


def _frequent(texts: DataFrame, least: int, known: list[Broadcast]) -> Broadcast:
    codes = texts.mapInArrow(_count_codes(known), "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
    return texts.sparkSession.sparkContext.broadcast(CodeSet.of(store(codes.where(F.col("n") >= least).select("code"), "frequent-runs")))


class _Names:
    """Numbers for the words of a task, in the order in which they turn up."""

    def __init__(self):
        self.numbers: dict[int, int] = {}
        self.names: list[str] = []

    def of(self, words, places: np.ndarray) -> np.ndarray:
        """Numbers of the words at ``places``; -1 stays."""
        numbers = np.full(places.shape, -1, np.int32)
        hashes, first, back = np.unique(words.hashes[places[places >= 0]], return_index=True, return_inverse=True)
        at = places[places >= 0][first]
        own = np.empty(len(hashes), np.int32)
        for i, (code, place) in enumerate(zip(hashes.tolist(), at.tolist(), strict=True)):
            if code not in self.numbers:
                self.numbers[code] = len(self.names)
                self.names.append(words.data[words.starts[place]:words.ends[place]].tobytes().decode("utf-8", "replace"))
            own[i] = self.numbers[code]
        numbers[places >= 0] = own[back]
        return numbers


def _count_phrases(frequent: list[Broadcast], longest: int):
    """Arrow function from texts to counts of their phrases; an empty phrase counts all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, names, languages = PhraseTrie(1 + longest), _Names(), {}

        def spilled(left: int) -> Iterator[pa.RecordBatch]:
            words, tongues = pa.array(names.names, pa.string()), pa.array(list(languages), pa.string())
            for run in trie.spill(left):
                for paths, counts in leading_counts(*run):
                    parts = [words.take(pa.array(x)) for x in paths.T[1:]]
                    phrase = pc.binary_join_element_wise(*parts, " ") if parts else pa.array([""] * len(counts))
                    yield pa.RecordBatch.from_arrays([tongues.take(pa.array(paths[:, 0])), phrase, pa.array(counts)], ["lang", "phrase", "n"])

        for batch in batches:
            spoken = np.array([languages.setdefault(x, len(languages)) for x in batch.column("lang").to_pylist()], np.int32)
            for part in _slices(batch):
                if not len(part.ones):
                    continue
                known, *runs = part.follow([x.value for x in frequent])[0]
                runs = [np.append(x, np.zeros(longest + 1, bool)) for x in runs]
                # Places of the words on each path, and a code of the path.
                start = np.arange(len(known))
                places, on = [np.where(known, start, -1)], known
                codes = np.where(known, part.ones, spoken[part.words.first_row + part.rows].astype(np.uint64))
                for step in range(1, longest):
                    for back, run in enumerate(runs[:step], 1):  # the pair, triple and so on that end here
                        on = on & run[start + step - back]
                    places.append(np.where(on, start + step, -1))
                    codes = np.where(on, mix(codes * np.uint64(0xD6E8FEB86659FD93) + part.ones[places[-1]]), codes)
                _, first, times = np.unique(codes, return_index=True, return_counts=True)
                paths = names.of(part.words, np.stack(places, axis=1)[first])
                own = spoken[part.words.first_row + part.rows[first]]
                trie.add(np.column_stack([own, paths]), times)
            if trie.size > FULL:
                yield from spilled(FULL // 2)
        yield from spilled(0)

    return count


def count_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    A row with an empty phrase holds the number of all words of the language.
    Capitals A-Z count as small letters.  Punctuation and line ends part phrases.
    A null language is :data:`NO_LANGUAGE`; null and empty texts have no words, and
    a repeated row counts as often as it occurs.
    """
    use_small_batches(documents.sparkSession)
    tongue = F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE))
    texts = documents.where(F.col(text) > "").select(tongue.alias("lang"), F.xxhash64(tongue).alias("seed"), F.col(text).alias("text"))
    frequent: list[Broadcast] = []
    for _ in range(min(longest, COUNTED_FIRST)):
        frequent.append(_frequent(texts, least, frequent[:]))
    counts = texts.mapInArrow(_count_phrases(frequent, longest), "lang string, phrase string, n bigint")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def find_collocations(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST,
                      top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two words or more of each language, by how much more often they occur than chance has it.

    A phrase is cut in two at each of its gaps; ``score`` is 1000 times its count over
    the one expected from both parts, rounded down, at the cut where that is least.
    A phrase that a longer one contains every time is left out.  Returns ``lang``,
    ``rank``, ``phrase``, its count ``a``, those of the parts ``l`` and ``r``, the
    language's words ``n``, and ``score``.
    """
    counts = store(count_phrases(documents, text, lang, least, longest), "phrases")
    size = F.size(F.split("phrase", " "))
    phrases = counts.where("phrase > ''").withColumn("size", size)
    whole = phrases.where("size > 1").withColumnRenamed("n", "a")
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = (whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("first", F.call_function("substring_index", "phrase", F.lit(" "), F.col("k")))
            .withColumn("rest", F.call_function("substring_index", "phrase", F.lit(" "), F.col("k") - F.col("size")))
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .join(counts.where("phrase = ''").select("lang", "n"), "lang"))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.withColumns({"above": exact("a") * 1000 * exact("n"), "below": exact("l") * exact("r")})
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))

    words = F.split("phrase", " ")
    inner = (whole.where("size > 2").withColumn("from", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
             .withColumn("length", F.explode(F.sequence(F.lit(2), F.least(F.col("size") - 1, F.col("size") - F.col("from") + 1))))
             .groupBy("lang", F.array_join(F.slice(words, F.col("from"), F.col("length")), " ").alias("phrase"))
             .agg(F.max("a").alias("around")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where("around is null or around < a")
    return (top_k_per_group(kept, ["lang"], [F.desc("cut.score"), F.desc("a"), F.col("phrase")], top, tiebreak="phrase")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of two to five words in each language of ``documents``."""
    return find_collocations(spark.read.parquet(f"{root}/documents.parquet"))
