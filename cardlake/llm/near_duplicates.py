"""Near-duplicate documents by ProbMinHash over word shingles.

Every different shingle of a text sends a Poisson process of rate 1 over the
signature's components; a component keeps the shingle that arrives first, and a
shingle stops once it can't be first anywhere.  Two signatures then agree in a
component with the share of different shingles that the documents have in common,
which is the similarity that their texts are compared by: a line repeated over
and over changes neither.  Documents that agree in a whole band are compared,
and links are joined to groups.  Two texts at the similarity sought agree in no
band once in 20 million times, so documents of different groups are compared too
if they share one of their rarest shingles, as all texts that similar do.  No
link is left to chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.words import FOLDED_WORDS, Spans, mix, spans, text_bytes, text_slices
from cardlake.operators.components import connected_components
from cardlake.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 32
BAND_ROWS = 4
#: A text's sketch: where an odd number of its different shingles fall, and how many it has.
SKETCH = ["odd", "shingles"]
#: Places that a text's shingles are dealt to: a power of two, at least this and at least two for each shingle.
FEWEST_PLACES = 256
#: Bytes of text whose shingles a task holds at a time, about.
TEXT_BYTES = 1 << 20
#: Bits of the filter that keeps texts without a pair out of the shuffle: 4 MB, however many texts there are.
FILTER_BITS = 1 << 25
#: Documents of a bucket that all its others are compared with in the first round.
FIRST_PIVOTS = 2
#: How many times more of them each further round has.
MORE_PIVOTS = 32
#: Shingles of a task that are counted at a time.
COUNTED_SHINGLES = 1 << 21
#: Frequent shingles that every task knows, at most.  Any number gives the same groups; more of them save comparisons.
FREQUENT_SHINGLES = 1 << 19
#: What ``frequent_shingles`` returns where all shingles are rare.
ALL_RARE = np.zeros(0, np.uint64), np.zeros(0, np.int8)


def _shingles(words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every shingle; a text with fewer words is one shingle."""
    at, hashes = words.windows(SHINGLE_WORDS)
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    whole = words.chunk_hashes(words.first[short], words.first[short + 1])
    return np.concatenate([words.texts()[at], short]), np.concatenate([hashes, whole])


def _different(texts: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each text's different shingles."""
    _, first = np.unique(mix(shingles + mix(texts.astype(np.uint64) + np.uint64(1))), return_index=True)
    return texts[first], shingles[first]


def odd_places(text: np.ndarray, shingle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``count`` texts integers whose bits are set where an odd number of its shingles fall, and where each text's begin.

    Shingles that two texts share cancel out, so at least as many shingles as
    bits that differ are in only one of them.  The places grow with the text, or
    long texts that differ would all look alike.
    """
    shingles = np.bincount(text, minlength=count)
    places = FEWEST_PLACES << np.ceil(np.log2(np.maximum(2 * shingles / FEWEST_PLACES, 1))).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(places)])
    place = first[text] + (mix(shingle + np.uint64(1)).view(np.int64) & (places[text] - 1))
    odd = (np.bincount(place, minlength=first[-1]) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64), first // 64


def signatures(text: np.ndarray, shingle: np.ndarray, count: int, size: int) -> np.ndarray:
    """ProbMinHash signatures of ``count`` texts; a text without shingles keeps zeros."""
    arrival, earliest = np.zeros(len(text)), np.full(count * size, np.inf)
    out, turn = np.zeros(count * size, np.uint64), 0
    while len(text):
        turn += 1
        random = mix(shingle + np.uint64(turn * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        arrival = arrival - np.log(((random >> np.uint64(11)).astype(float) + 0.5) / (1 << 53))
        place = text * size + (mix(random) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, place, arrival)
        won = arrival == earliest[place]
        out[place[won]] = shingle[won]
        alive = arrival < earliest.reshape(count, size).max(axis=1)[text]
        text, shingle, arrival = text[alive], shingle[alive], arrival[alive]
    return out.reshape(count, size)


def frequent_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in ascending order, and how frequent each is, as a power of two.

    Only shingles that several texts of one task have are counted, so rare ones
    aren't shuffled.
    """

    def repeated(parts: list[np.ndarray]) -> pa.RecordBatch:
        shingle, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(shingle[n > 1].view(np.int64)), pa.array(n[n > 1])], names=["shingle", "n"])

    def run(batches):
        parts, held = [], 0
        for _, data, bounds in text_slices(batches, limit=TEXT_BYTES):
            parts.append(_different(*_shingles(spans(data, bounds, FOLDED_WORDS)))[1])
            held += len(parts[-1])
            if held >= COUNTED_SHINGLES:
                yield repeated(parts)
                parts, held = [], 0
        if parts:
            yield repeated(parts)

    counts = (documents.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle")
              .agg(F.floor(F.log2(F.sum("n"))).cast("int").alias("power")))
    counts = materialize(counts, "near-duplicate-frequent")
    least, room = 64, FREQUENT_SHINGLES
    for power, n in sorted(counts.groupBy("power").count().collect(), reverse=True):
        room -= n
        if room < 0:
            break
        least = power
    found = counts.where(F.col("power") >= least).toArrow()
    shingle, power = (found.column(c).to_numpy() for c in ("shingle", "power"))
    order = np.argsort(shingle.view(np.uint64))
    return shingle.view(np.uint64)[order], power[order].astype(np.int8)


def rarest_shingles(text: np.ndarray, shingle: np.ndarray, count: int,
                    frequent: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The rarest different shingles of each of ``count`` texts, and where each text's begin.

    A text shares SIMILARITY of its shingles with any text that similar.  One more
    than the rest are taken, by an order that is the same for all texts; the first
    shingle that two similar texts share is then among those of both.
    """
    known, powers = frequent
    power = np.zeros(len(shingle), np.int8)
    if len(known):
        at = np.minimum(np.searchsorted(known, shingle), len(known) - 1)
        power = np.where(known[at] == shingle, powers[at], power)
    order = np.lexsort((shingle, power, text))
    sizes = np.bincount(text, minlength=count)
    taken = np.where(sizes > 0, sizes - np.ceil(SIMILARITY * sizes - 1e-6).astype(np.int64) + 1, 0)
    rank = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return shingle[order][rank < np.repeat(taken, sizes)], np.concatenate([[0], np.cumsum(taken)])


def band_keys(documents: DataFrame, frequent: tuple[np.ndarray, np.ndarray] = ALL_RARE) -> DataFrame:
    """(doc_id, digest, keys, rarest, *SKETCH): the digest of the exact text, a key for each band of its signature, its
    rarest shingles, given the ``frequent`` ones, and its sketch."""

    def run(batches):
        for batch, data, bounds in text_slices(batches, limit=TEXT_BYTES):
            text, shingle = _different(*_shingles(spans(data, bounds, FOLDED_WORDS)))
            found = signatures(text, shingle, batch.num_rows, BANDS * BAND_ROWS)
            odd, begins = odd_places(text, shingle, batch.num_rows)
            rarest, first = rarest_shingles(text, shingle, batch.num_rows, frequent)
            rows = found.reshape(-1, BANDS, BAND_ROWS)
            keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
            for i in range(BAND_ROWS):
                keys = mix(keys + rows[:, :, i])
            flat = pa.array(np.ascontiguousarray(keys).reshape(-1).view(np.int64))
            starts = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.ListArray.from_arrays(starts, flat),
                 pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(rarest.view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(odd)),
                 pa.array(np.bincount(text, minlength=batch.num_rows))],
                names=["doc_id", "digest", "keys", "rarest", *SKETCH])

    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("digest"))
    return rows.mapInArrow(run, "doc_id long, digest binary, keys array<long>, rarest array<long>, odd array<long>, shingles long")


def _may_be_similar() -> Column:
    """Whether the sketches of a row's document and pivot allow the similarity sought.

    At a similarity of s, (1 - s) / (1 + s) of both texts' shingles are in only
    one of them.  Odd places and the numbers of shingles give a lower bound for
    those, so no pair is lost.  Texts that similar have equally many places, or one
    twice as many: then both halves of its places are laid over each other.
    """

    def differ(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))

    def folded(own: str, other: str) -> Column:
        half = (F.size(own) / 2).cast("int")
        return F.when(F.size(own) > F.size(other), differ(F.slice(own, 1, half), F.slice(own, half + 1, half))).otherwise(F.col(own))

    most = (1 - SIMILARITY) / (1 + SIMILARITY) * (F.col("shingles") + F.col("pivot_shingles")) + 1e-6
    odd = F.aggregate(differ(folded("odd", "pivot_odd"), folded("pivot_odd", "odd")), F.lit(0), lambda n, x: n + F.bit_count(x))
    return F.when(F.abs(F.col("shingles") - F.col("pivot_shingles")) <= most, odd <= most).otherwise(False)


def _texts_of_pairs(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents in ``pairs`` and of few others, without a shuffle of the texts.

    The ids wanted set bits of a filter of fixed size, which is sent to every task.
    """

    def place(doc: str) -> Column:
        return F.pmod(F.xxhash64(doc), F.lit(FILTER_BITS))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).select(place("doc_id").alias("place"))
    wanted = (wanted.groupBy(F.bitmap_bucket_number("place").alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    texts = documents.select(F.col("doc_id").cast("long"), "text").withColumn("place", place("doc_id"))
    at = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (texts.withColumn("bucket", F.bitmap_bucket_number("place")).join(F.broadcast(wanted), "bucket")
            .where(F.getbit(byte, (at % 8).cast("int")) == 1).select("doc_id", "text"))


def similar_pairs(pairs: DataFrame, documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts share ``similarity`` or more of their different shingles."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, sides = batch.slice(at, 256), []
                for name in ("text_a", "text_b"):
                    texts, shingles = _shingles(spans(*text_bytes(part.column(name)), FOLDED_WORDS))
                    sides.append(np.unique(mix(shingles + mix(texts.astype(np.uint64) + np.uint64(1))), return_index=True))
                    sides.append(np.bincount(texts[sides[-1][1]], minlength=part.num_rows))
                    sides.append(texts)
                (a, first, ), count_a, texts, (b, _), count_b, _ = sides
                both = np.bincount(texts[first[np.isin(a, b, assume_unique=True)]], minlength=part.num_rows)
                alike = both >= similarity * np.maximum(count_a + count_b - both, 1) - 1e-9
                yield part.select(["a", "b"]).filter(pa.array(alike))

    texts = _texts_of_pairs(pairs, documents)
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"))


def _groups(members: DataFrame, documents: DataFrame) -> DataFrame:
    """(node, component) of the documents linked inside the buckets of ``members`` (key, doc_id, *SKETCH).

    The first documents of a bucket, its pivots, are compared with all others of
    it.  Those that no chain of links joins to a pivot give the next round's
    pivots, more of them each time, until every document is joined to a pivot of
    its bucket or was one.  Last, documents joined to different pivots are compared
    with each other, where their groups are still apart.  Documents of one group are
    not compared again.
    """
    pivots_each, waiting, done, groups, pivots = FIRST_PIVOTS, members, None, None, None

    def grouped(rows: DataFrame) -> DataFrame:
        if groups is None:
            return rows.withColumn("own", F.col("doc_id"))
        return (rows.join(groups, rows["doc_id"] == groups["node"], "left")
                .select("key", "doc_id", *SKETCH, F.coalesce("component", "doc_id").alias("own")))

    def compared(rows: DataFrame, others: DataFrame, alike: Column) -> tuple[DataFrame, DataFrame]:
        """Pairs of ``rows`` and ``others`` not compared before, and the groups with their links."""
        pairs = (grouped(rows).join(others, (F.col("key") == F.col("pivot_key")) & alike & _may_be_similar())
                 .select(F.greatest("pivot_doc_id", "doc_id").alias("a"), F.least("pivot_doc_id", "doc_id").alias("b")).distinct())
        if done is not None:
            pairs = pairs.join(done, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "near-duplicate-pairs")
        links = similar_pairs(pairs, documents)
        if groups is not None:
            links = links.unionByName(groups.where("node <> component").toDF("a", "b"))
        return pairs, connected_components(links)

    def as_pivots(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("key").alias("pivot_key"), *(F.col(c).alias(f"pivot_{c}") for c in ("doc_id", "own", *SKETCH)))

    while True:
        order = Window.partitionBy("key").orderBy("doc_id")
        first = as_pivots(grouped(waiting).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= pivots_each))
        first = materialize(first, "near-duplicate-pivots")
        pairs, groups = compared(members, first, F.col("own") != F.col("pivot_own"))
        done = pairs if done is None else done.unionByName(pairs)
        places = first.select(F.col("pivot_key").alias("key"), F.col("pivot_doc_id").alias("doc_id"))
        pivots = places if pivots is None else pivots.unionByName(places)
        if first.count() == waiting.count():
            break
        joined = (grouped(first.select(F.col("pivot_key").alias("key"), F.col("pivot_doc_id").alias("doc_id"),
                                       *(F.col(f"pivot_{c}").alias(c) for c in SKETCH))).select("key", "own").distinct())
        waiting = materialize(grouped(waiting).join(joined, ["key", "own"], "left_anti").select("key", "doc_id", *SKETCH),
                              "near-duplicate-waiting")
        if waiting.isEmpty():
            break
        pivots_each *= MORE_PIVOTS
    never = grouped(members.join(pivots, ["key", "doc_id"], "left_anti"))
    apart = never.groupBy("key").agg(F.min("own").alias("least"), F.max("own").alias("most")).where("least < most").select("key")
    rest = materialize(never.join(apart, "key").select("key", "doc_id", *SKETCH), "near-duplicate-rest")
    if rest.isEmpty():
        return groups
    return compared(rest, as_pivots(grouped(rest)), F.col("own") < F.col("pivot_own"))[1]


def _join_groups(groups: DataFrame, texts: DataFrame, documents: DataFrame) -> DataFrame:
    """``groups`` (node, component), joined by all links between ``texts`` (doc_id, rarest, *SKETCH) of different ones.

    Of the documents with a rare shingle, those outside its largest group are
    compared with all of other groups, so a large group is never compared with itself.
    """
    own = texts.join(groups, texts["doc_id"] == groups["node"], "left").withColumn("own", F.coalesce("component", "doc_id"))
    places, same = own.select("doc_id", "own", F.explode("rarest").alias("key")), Window.partitionBy("key")
    rows = places.withColumns({"least": F.min("own").over(same), "most": F.max("own").over(same)})
    rows = materialize(rows.where("least < most").select("key", "doc_id", "own"), "near-duplicate-rare")
    if rows.isEmpty():
        return groups
    largest = (rows.groupBy("key", "own").count().groupBy("key")
               .agg(F.max_by("own", F.struct("count", "own")).alias("largest")))
    rows = rows.join(texts.select("doc_id", *SKETCH), "doc_id")
    others = rows.join(largest, "key").where("own <> largest")
    others = others.select(F.col("key").alias("pivot_key"), *(F.col(c).alias(f"pivot_{c}") for c in ("doc_id", "own", *SKETCH)))
    pairs = (rows.join(others, (F.col("key") == F.col("pivot_key")) & (F.col("own") != F.col("pivot_own")) & _may_be_similar())
             .select(F.greatest("pivot_doc_id", "doc_id").alias("a"), F.least("pivot_doc_id", "doc_id").alias("b")).distinct())
    links = materialize(similar_pairs(materialize(pairs, "near-duplicate-pairs"), documents), "near-duplicate-links")
    if links.isEmpty():
        return groups
    return connected_components(links.unionByName(groups.where("node <> component").toDF("a", "b")))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, group_id, text_id) for every row of ``documents`` (doc_id, text).

    ``text_id`` is the smallest doc_id with exactly this text and ``group_id`` the
    smallest in its group of near duplicates; a document without any has its own.
    Words are compared without case.  NULL reads as an empty text, and all texts
    without a word are alike only if they are equal.
    """
    keys = materialize(band_keys(documents, frequent_shingles(documents)), "near-duplicate-keys")
    exact = keys.groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    own = materialize(keys.select("doc_id", "digest").join(exact, "digest").select("doc_id", "text_id"), "near-duplicate-texts")
    texts = keys.join(own.where("doc_id = text_id"), "doc_id", "left_semi")
    different = texts.select("doc_id", F.explode("keys").alias("key"))
    shared = different.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = different.join(shared, "key").join(keys.select("doc_id", *SKETCH), "doc_id")
    members = materialize(members.select("key", "doc_id", *SKETCH), "near-duplicate-buckets")
    groups = _join_groups(_groups(members, documents), texts, documents)
    return (own.join(groups, own["text_id"] == groups["node"], "left")
            .select("doc_id", F.coalesce("component", "text_id").alias("group_id"), "text_id"))
