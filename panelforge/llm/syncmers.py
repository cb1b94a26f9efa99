"""Fingerprints of texts from closed syncmers, with Spark's own functions only.

Every run of :data:`RUN` words is looked at by itself: it is an anchor if the
least hash among its inner word pairs is that of its first or last pair.  No
word outside the run has a say, so an edit changes only the anchors that it
touches.  A fingerprint holds all anchors of the text with their places, counted
in words; how far two texts agree is told from their fingerprints alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RUN = 5
# The bits of an anchor that hold its place.
_PLACE = 0xFFFFFFFF


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is worked out once, however often ``body`` refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _placed(code: Column, place: Column) -> Column:
    """31 bits of a hash, and below them a place in 32 bits."""
    return F.shiftleft(F.shiftrightunsigned(code, 33), 32) + place


def fingerprint(text: Column) -> Column:
    """The closed syncmers of a text in order, each as a hash and its place; a text of fewer than five words has one, of all its words.

    Null and empty texts have none.  Case and punctuation don't count.
    """
    def of_pairs(pairs: Column) -> Column:
        at = lambda i, step: F.get(pairs, i + step)
        closed = lambda i: (at(i, 0) <= F.least(at(i, 1), at(i, 2), at(i, 3))) | (at(i, 3) <= F.least(at(i, 0), at(i, 1), at(i, 2)))
        places = F.filter(F.sequence(F.lit(0), F.size(pairs) - (RUN - 1)), closed)
        return F.transform(places, lambda i: _placed(F.xxhash64(at(i, 0), at(i, 2), at(i, 3)), i))

    def of_words(words: Column) -> Column:
        pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                           F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))
        return (F.when(F.size(words) >= RUN, let(pairs, of_pairs))
                .when(F.size(words) > 0, F.array(_placed(F.xxhash64(F.array_join(words, " ")), F.lit(0))))
                .otherwise(F.array().cast("array<bigint>")))

    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), lambda x: x != "")
    return let(words, of_words)


def anchors(text: Column) -> Column:
    """The hashes in a text's fingerprint, without their places."""
    return F.transform(fingerprint(text), lambda x: F.shiftright(x, 32).cast("int"))


def _matches(one: Column, other: Column) -> Column:
    """Places of equal anchors in two fingerprints, in order; each is 32 bits of ``one`` above 32 bits of ``other``.

    Of several equal anchors, the nearest in place is the partner.
    """
    # Both fingerprints in one order by hash and place; the last bit tells them apart.
    mixed = F.sort_array(F.concat(F.transform(one, lambda x: x + x.bitwiseAND(_PLACE)),
                                  F.transform(other, lambda x: x + x.bitwiseAND(_PLACE) + 1)))

    def of_mixed(anchors: Column) -> Column:
        def partner(x: Column, i: Column) -> Column:
            def distance(y: Column) -> Column:
                return F.when((F.shiftright(x, 32) == F.shiftright(y, 32)) & (y.bitwiseAND(1) == 1), F.abs(y - x))

            before, after = F.get(anchors, i - 1), F.get(anchors, i + 1)
            nearest = F.when(distance(before) < F.coalesce(distance(after), F.lit(_PLACE)), before).when(distance(after).isNotNull(), after)
            return F.when(x.bitwiseAND(1) == 0, F.shiftleft(F.shiftright(x.bitwiseAND(_PLACE), 1), 32)
                          + F.shiftright(nearest.bitwiseAND(_PLACE), 1))

        return F.sort_array(F.filter(F.transform(anchors, partner), lambda x: x.isNotNull()))

    return let(mixed, of_mixed)


def _in_order(matches: Column) -> Column:
    """The greatest number of matches whose order is the same in both texts."""
    shift = lambda x: x.bitwiseAND(_PLACE) - F.shiftright(x, 32)

    def of_starts(starts: Column) -> Column:
        """Stretches without an insertion or deletion: where they begin and end in the other text, and their matches."""
        def stretch(start: Column, i: Column) -> Column:
            stop = F.coalesce(F.get(starts, i + 1), F.size(matches))
            return F.struct(F.get(matches, start).bitwiseAND(_PLACE).alias("first"),
                            F.get(matches, stop - 1).bitwiseAND(_PLACE).alias("last"), (stop - start).alias("size"))

        return F.transform(starts, stretch)

    # The best chains of stretches so far: one that ends later than another has more matches.
    chain = lambda last, size: F.struct(last.alias("last"), size.cast("int").alias("size"))

    def extend(best: Column, own: Column) -> Column:
        top, chains = best["top"], best["chains"]
        behind = F.aggregate(chains, F.lit(0), lambda most, x: F.when(x["last"] < own["first"], F.greatest(most, x["size"])).otherwise(most))

        def among_others(new: Column) -> Column:
            kept = F.filter(chains, lambda x: (x["last"] < new["last"]) | (x["size"] > new["size"]))
            useless = F.exists(chains, lambda x: (x["last"] <= new["last"]) & (x["size"] >= new["size"]))
            return F.when(useless, best).otherwise(F.struct(
                F.when(new["size"] > top["size"], new).otherwise(top).alias("top"), F.array_append(kept, new).alias("chains")))

        def at_end(new: Column) -> Column:
            return F.struct(new.alias("top"), F.array_append(chains, new).alias("chains"))

        return F.when(own["first"] > top["last"], let(chain(own["last"], top["size"] + own["size"]), at_end)).otherwise(
            let(chain(own["last"], behind + own["size"]), among_others))

    starts = F.filter(F.transform(matches, lambda x, i: F.when((i == 0) | (shift(x) != shift(F.get(matches, i - 1))), i)), lambda i: i.isNotNull())
    none = chain(F.lit(-1).cast("bigint"), F.lit(0))
    return F.aggregate(let(starts, of_starts), F.struct(none.alias("top"), F.array(none).alias("chains")), extend, lambda best: best["top"]["size"])


def likeness(one: Column, other: Column) -> Column:
    """Share of anchors that two texts have in common in the same order, from 0 to 1, told from their fingerprints.

    Places may shift along the texts, so what lies before, between and after
    insertions and deletions agrees.  Of passages that changed places, only those
    that keep their order count.  Two texts without anchors are alike.
    """
    return (F.when(F.size(one) + F.size(other) == 0, 1.0).when(one == other, 1.0)
            .otherwise(2 * let(_matches(one, other), _in_order) / (F.size(one) + F.size(other))))


def readable(print_: Column) -> Column:
    """A fingerprint as text: sixteen hexadecimal digits for each anchor, half of them its place."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(rows: DataFrame, order: str, columns: list[str], ranges: int) -> DataFrame:
    """Each row with ``columns`` of the row that follows by ``order``; after the last comes the first.

    Nulls come last, and equal values in the order of a hash of ``columns``.  The
    rows are dealt into about ``ranges`` ranges of ``order``, whose borders are
    values that occur.  Rows at a border are also put behind the range before it,
    so every range finds its successors by itself.
    """
    found = rows.agg(F.percentile_approx(order, [i / ranges for i in range(ranges)], 100 * ranges)).first()[0]
    borders = sorted(set(found or []))
    edges = F.array(*map(F.lit, borders)) if borders else F.array().cast(f"array<{dict(rows.dtypes)[order]}>")
    last, place = F.lit(len(borders)), F.struct
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(borders).bit_length())))) if borders else F.array().cast("array<int>")
    own = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(edges, at + step - 1) <= F.col(order), at + step).otherwise(at))
    own = F.when(F.col(order).isNull(), last).otherwise(own)
    at_border = F.get(edges, F.col("__range") - 1) == F.col(order)
    before = F.when(F.col("__range") == 1, last).otherwise(F.col("__range") - 1)
    places = F.array(place(F.col("__range").alias("range"), F.lit(False).alias("copy")),
                     F.when(at_border, place(before.alias("range"), F.lit(True).alias("copy"))))
    window = Window.partitionBy("__place.range").orderBy(
        "__place.copy", F.col(order).isNull(), order, F.xxhash64(*columns))
    return (rows.withColumn("__range", own).withColumn("__place", F.explode(places)).where("__place is not null")
            .withColumn("next", F.lead(F.struct(*columns)).over(window))
            .where("not __place.copy").drop("__range", "__place"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of ``documents`` and of edited versions, to see how they hold up against edits.

    The edited text has its last half replaced by the start of the next document.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    edited text and to the next document).
    """
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), half))
    # Fingerprints are as large as their texts, so they are made behind the shuffle.
    rows = with_next(rows, "doc_id", ["text"], ranges).select(
        "doc_id", n_chars.cast("bigint").alias("n_chars"), fingerprint(F.col("text")).alias("print"),
        F.when(F.col("next").isNotNull(), fingerprint(F.col("next.text"))).alias("next_print"), edited.alias("edited"))
    rows = rows.select("*", fingerprint(F.col("edited")).alias("edited_print"))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), readable(F.col("print")).alias("fingerprint"),
        readable(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        F.coalesce(likeness(F.col("print"), F.col("next_print")), F.lit(0.0)).alias("near_next"))
