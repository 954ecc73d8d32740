"""Scoring texts with a bigram model of the corpus that no machine holds whole.

Texts are turned into blocks of word codes.  Blocks ask for what they need, one
request for each part of the vocabulary or of the bigrams, holding each word or
bigram once; a part counts the training words of all requests, builds its trie
and answers.  A word's probability mixes its frequency after the word before
with its frequency anywhere.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.ngram_trie import Trie, probability
from cardlake.llm.words import FOLDED_WORDS, spans, text_slices
from cardlake.session import materialize

#: Words of a block, and of what a part holds, about.
BLOCK_WORDS = 1_000_000
#: Share of a word's probability that comes from the word before it, where that is known.
CONTEXT_SHARE = 0.4
#: Added to each word's count, one unknown word included.
ADDED = 0.1
#: The word that ends a text, and stands before its first one.
END = np.uint64(0)
_FRESH = 0x9E3779B97F4A7C15


def _pack(values: np.ndarray) -> bytes:
    """Compressed integers, like bytes of all values side by side."""
    raw = np.ascontiguousarray(values.astype("<i8")).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(raw.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(raw.T).view("<i8").reshape(-1)


def _pack_rising(values: np.ndarray) -> bytes:
    return _pack(np.diff(values.view(np.int64), prepend=np.int64(0)))


def _unpack_rising(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data))


BLOCKS = ("block long, n_words long, n_tokens long, doc_ids array<long>, held_out array<boolean>, sizes binary, words binary, "
          "counts binary, codes binary")


def blocks(documents: DataFrame) -> DataFrame:
    """Blocks of whole documents (doc_id, text, held_out): each different word once, and the texts as codes into them."""

    def run(batches):
        number = TaskContext.get().partitionId() << 24
        docs, held, sizes, hashes = [], [], [], []

        def row():
            nonlocal number
            number += 1
            words, codes = np.unique(np.concatenate(hashes), return_inverse=True)
            size = np.concatenate(sizes)
            learned = np.repeat(~np.concatenate(held), size)
            fields = [number, len(words), len(codes), np.concatenate(docs), np.concatenate(held), _pack(size), _pack_rising(words),
                      _pack(np.bincount(codes[learned], minlength=len(words))), _pack(codes)]
            for part in (docs, held, sizes, hashes):
                part.clear()
            return pa.RecordBatch.from_arrays([pa.array([f], t) for f, t in zip(fields, _BLOCK_TYPES, strict=True)],
                                              names=[c.split()[0] for c in BLOCKS.split(", ")])

        waiting = 0
        for batch, data, bounds in text_slices(batches):
            found = spans(data, bounds, FOLDED_WORDS)
            hashes.append(np.insert(found.hashes, found.first[1:], END))
            sizes.append(np.diff(found.first) + 1)
            docs.append(batch.column("doc_id").to_numpy(zero_copy_only=False))
            held.append(batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool))
            waiting += len(hashes[-1])
            if waiting >= BLOCK_WORDS:
                yield row()
                waiting = 0
        if waiting:
            yield row()

    return documents.select(F.col("doc_id").cast("long"), "text", "held_out").mapInArrow(run, BLOCKS)


_BLOCK_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), *[pa.binary()] * 4]


def _answers(requests: DataFrame, answer, schema: str) -> DataFrame:
    """One row per request; ``answer`` gets all requests of a part."""
    return materialize(requests.groupBy("part").applyInArrow(answer, schema), "model-answers")


def _word_counts(texts: DataFrame, parts: int) -> DataFrame:
    """For each block and part of the vocabulary: the words' places in the part and their training counts."""

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = _unpack_rising(row["words"]).view(np.uint64), _unpack(row["counts"])
                part = np.minimum((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.uint64(parts - 1))
                edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
                there = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]] * len(there)), pa.array(there),
                     pa.array([_pack_rising(words[edges[p]: edges[p + 1]]) for p in there], pa.binary()),
                     pa.array([_pack(counts[edges[p]: edges[p + 1]]) for p in there], pa.binary())],
                    names=["block", "part", "words", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        asked = [_unpack_rising(w).view(np.uint64) for w in table.column("words").to_pylist()]
        words, place = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.zeros(len(words), np.int64)
        np.add.at(counts, place, np.concatenate([_unpack(c) for c in table.column("counts").to_pylist()]))
        ends = np.cumsum([len(a) for a in asked])[:-1]
        size = table.num_rows
        return pa.table([
            table.column("block"), table.column("part"), pa.array([_pack_rising(p) for p in np.split(place, ends)], pa.binary()),
            pa.array([_pack(counts[p]) for p in np.split(place, ends)], pa.binary()),
            *(pa.array([int(v)] * size) for v in (len(words), (counts > 0).sum(), counts.sum()))],
            names=["block", "part", "places", "counts", "part_words", "part_known", "part_tokens"])

    requests = texts.select("block", "words", "counts").mapInArrow(ask, "block long, part long, words binary, counts binary")
    return _answers(requests, answer, "block long, part long, places binary, counts binary, part_words long, part_known long, "
                                      "part_tokens long")


class _Vocabulary:
    """What all blocks share about the words: sizes, and where each part's ids begin."""

    def __init__(self, answers: DataFrame, parts: int):
        rows = answers.groupBy("part").agg(*(F.max(c).alias(c) for c in ("part_words", "part_known", "part_tokens"))).collect()
        sizes = np.zeros(parts, np.int64)
        for row in rows:
            sizes[row.part] = row.part_words
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        self.size, self.known, self.tokens = int(self.first[-1]), sum(r.part_known for r in rows), sum(r.part_tokens for r in rows)
        if self.size >= 1 << 31:
            raise ValueError("more than 2 ** 31 different words; raise the id width")

    def of(self, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and training counts of a block's words."""
        answers = sorted(answers, key=lambda a: a["part"])
        return (np.concatenate([_unpack_rising(a["places"]) + self.first[a["part"]] for a in answers]),
                np.concatenate([_unpack(a["counts"]) for a in answers]))


def _bigrams(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's codes, the codes before them, the texts' sizes and each token's bigram."""
    codes, sizes = _unpack(row["codes"]), _unpack(row["sizes"])
    before = np.empty_like(codes)
    before[1:] = codes[:-1]
    before[0] = codes[-1]  # a block ends with END, which also stands before the first word
    return codes, before, sizes, before * row["n_words"] + codes


def _parts_of(context: np.ndarray, word: np.ndarray, count: np.ndarray, vocabulary: _Vocabulary, parts: int) -> np.ndarray:
    """The part of each bigram.  Those of a frequent context are spread over all parts by their second word."""
    spread = count > vocabulary.tokens // (8 * parts)
    key = np.where(spread, word + 1, context * 3).astype(np.uint64) * np.uint64(_FRESH)
    return (key >> np.uint64(33)).astype(np.int64) % parts


def score(documents: DataFrame) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text, held_out), learning from those not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score.  Words are runs of characters other than ASCII white space, A-Z read as
    a-z, and each text ends with one more token; a NULL or empty text is that
    token alone.  ``base_score`` uses word frequencies only.  Both are sums of
    log10 probabilities.  Words are told apart by 64-bit hashes.  A NULL held_out
    counts as held out.  An empty table gives an empty result.
    """
    rows = documents.withColumn("held_out", F.coalesce("held_out", F.lit(True)))
    texts = materialize(blocks(rows), "model-blocks")
    total = texts.agg(F.sum("n_words"), F.sum("n_tokens")).first()
    least = documents.sparkSession.sparkContext.defaultParallelism
    word_parts, pair_parts = (max(least, -(-(n or 0) // (2 * BLOCK_WORDS))) for n in total)
    words = _word_counts(texts, word_parts)
    vocabulary = _Vocabulary(words, word_parts)
    own_words = words.groupBy("block").agg(F.collect_list(F.struct("part", "places", "counts")).alias("answers"))

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, counts = vocabulary.of(row["answers"])
                _, _, sizes, pairs = _bigrams(row)
                learned = np.repeat(~np.array(row["held_out"], bool), sizes)
                pairs, place = np.unique(pairs, return_inverse=True)
                times = np.bincount(place[learned], minlength=len(pairs))
                context, word = np.divmod(pairs, row["n_words"])
                part = _parts_of(ids[context], ids[word], counts[context], vocabulary, pair_parts)
                for p in np.unique(part):
                    own = part == p
                    at = np.unique(context[own])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["block"]]), pa.array([int(p)]),
                         pa.array([_pack_rising(ids[context[own]] << 32 | ids[word[own]])], pa.binary()),
                         pa.array([_pack(times[own])], pa.binary()), pa.array([_pack(counts[at])], pa.binary())],
                        names=["block", "part", "pairs", "times", "context_counts"])

    def answer(table: pa.Table) -> pa.Table:
        asked, times = [], []
        contexts, context_counts = [], []
        for pairs, own_times, own_counts in zip(*(table.column(c).to_pylist() for c in ("pairs", "times", "context_counts")), strict=True):
            asked.append(_unpack_rising(pairs))
            times.append(_unpack(own_times))
            contexts.append(np.unique(asked[-1] >> 32))
            context_counts.append(_unpack(own_counts))
        all_times = np.concatenate(times)
        learned = all_times > 0
        pairs, place = np.unique(np.concatenate(asked)[learned], return_inverse=True)
        count = np.bincount(place, all_times[learned], len(pairs))
        known, first = np.unique(np.concatenate(contexts), return_index=True)
        before = np.concatenate(context_counts)[first][np.searchsorted(known, pairs >> 32)]
        with tempfile.TemporaryFile() as file:
            file.write(Trie.encode(pairs >> 32, pairs & 0xFFFFFFFF, CONTEXT_SHARE * count / np.maximum(before, 1), vocabulary.size))
            file.flush()
            trie = Trie(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
            codes = [zstandard.ZstdCompressor(level=1).compress(trie.codes(a >> 32, a & 0xFFFFFFFF).tobytes()) for a in asked]
        return pa.table([table.column("block"), table.column("part"), pa.array(codes, pa.binary())], names=["block", "part", "codes"])

    read = texts.select("block", "n_words", "held_out", "sizes", "codes")
    requests = read.join(own_words, "block").mapInArrow(
        ask, "block long, part long, pairs binary, times binary, context_counts binary")
    found = _answers(requests, answer, "block long, part long, codes binary")
    own_pairs = found.groupBy("block").agg(F.collect_list(F.struct("part", "codes")).alias("pair_answers"))

    def finish(batches):
        base = vocabulary.tokens + ADDED * (vocabulary.known + 1)
        for batch in batches:
            for row in batch.to_pylist():
                ids, counts = vocabulary.of(row["answers"])
                codes, before, sizes, pairs = _bigrams(row)
                different, place = np.unique(pairs, return_inverse=True)
                context, word = np.divmod(different, row["n_words"])
                part = _parts_of(ids[context], ids[word], counts[context], vocabulary, pair_parts)
                stored = np.zeros(len(different), np.uint16)
                for reply in row["pair_answers"]:
                    stored[part == reply["part"]] = np.frombuffer(zstandard.ZstdDecompressor().decompress(reply["codes"]), np.uint16)
                alone = (counts + ADDED) / base
                rest = np.where(counts > 0, 1 - CONTEXT_SHARE, 1.0)
                mixed = np.log10(probability(stored) + rest[context] * alone[word])[place]
                starts = np.cumsum(sizes) - sizes
                sums = [np.add.reduceat(v, starts) for v in ((counts > 0)[codes].astype(np.int64), np.log10(alone)[codes], mixed)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["held_out"], pa.bool_()), pa.array(sizes), pa.array(sums[0]),
                     pa.array([vocabulary.tokens] * len(sizes)), pa.array(sums[1]), pa.array(sums[2])],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    whole = texts.select("block", "n_words", "doc_ids", "held_out", "sizes", "codes").join(own_words, "block").join(own_pairs, "block")
    return whole.mapInArrow(finish, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                    "base_score double, score double")
