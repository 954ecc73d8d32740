"""Groups of spelling variants: words that differ by one letter, found by an FM-index search scheme.

If two words differ by one letter, they share one of their halves, at the same end
of the word.  So each word's half is matched exactly first and the search goes on
across its other half with one error allowed: to the left from the second half,
and, on the words written backwards, to the right from the first one.

Words that end alike are dealt to one block, with an index of its own.  Endings
that more words share than a block holds are spread over several blocks, and each
of these words is looked up in all of them.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.fm_index import DELIMITER, FmIndex
from cardlake.session import materialize

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as often as a word its form occurs.
FORM_RATIO = 10
#: Words that a block holds, about.
BLOCK_WORDS = 50_000
#: Words looked up at a time.
LOOKUP_WORDS = 10_000
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
# Latin letters of the first 256 code points and the two signs between them, as UTF-8.
_RUN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf]){%d,}" % LEAST_LETTERS)


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n) of all runs of 7 or more Latin letters in the texts, with only A-Z in lower case; NULL has none."""

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())],
                                          names=["word", "n"])

    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.large_binary()):
                counts.update(_RUN.findall((text.as_py() or b"").lower()))
                if len(counts) > COUNTED_WORDS:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    return documents.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Words:
    """Words side by side as code points."""

    def __init__(self, words: list[str]):
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self._ends = np.cumsum(self.sizes)

    def from_end(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The letter with ``place`` others behind it, or a delimiter where the word has no more."""
        at = self._ends[word] - place - 1
        return np.where(place < self.sizes[word], self.letters[np.maximum(at, 0)], DELIMITER)


def one_error_before(index: FmIndex, words: Words, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, number of an indexed word) for all pairs that differ by one letter before the last ``exact`` letters.

    Of several letters whose loss or addition gives the same pair, as in a double
    letter, only the first counts, so that each pair is found once.
    """
    word, (low, high) = np.arange(len(exact)), index.ends(len(exact))
    matched, found = 0, []
    while len(word):
        behind = matched >= exact[word]
        owner, low_, high_ = word[behind], low[behind], high[behind]
        own = words.from_end(owner, np.int64(matched))
        at, letter, lower, upper = index.branches(low_, high_)
        other = letter != own[at]
        at, lower, upper = at[other], lower[other], upper[other]
        replaced = own[at] != DELIMITER
        lost = (own != DELIMITER) & (own != words.from_end(owner, np.int64(matched + 1)))
        # A letter more than the word has, another letter than the word's, and one letter less.
        wrong = [(owner[at], np.full(len(at), matched), lower, upper),
                 (owner[at[replaced]], np.full(np.count_nonzero(replaced), matched + 1), lower[replaced], upper[replaced]),
                 (owner[lost], np.full(np.count_nonzero(lost), matched + 1), low_[lost], high_[lost])]
        found.append(_rest(index, words, *(np.concatenate(c) for c in zip(*wrong, strict=True))))
        more = matched < words.sizes[word]
        word, low, high = word[more], low[more], high[more]
        low, high = index.grow(low, high, words.from_end(word, np.int64(matched)))
        there = low < high
        word, low, high, matched = word[there], low[there], high[there], matched + 1
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


def _rest(index: FmIndex, words: Words, word: np.ndarray, done: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, number of an indexed word) where the letters before the last ``done`` ones match up to the word's begin."""
    found = []
    while len(word):
        low, high = index.grow(low, high, words.from_end(word, done))
        whole, there = done == words.sizes[word], low < high
        found.append((word[there & whole], low[there & whole]))
        on = there & ~whole
        word, done, low, high = word[on], done[on] + 1, low[on], high[on]
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


def _near_words(block: pa.Table, at_a_time: int) -> pa.Table:
    """(word, n, n_near, near) of a block's words: how many of its indexed ones are near, and the most frequent of them."""
    words, backwards = block["word"].to_pylist(), block["backwards"][0].as_py()
    turned = [w[::-1] for w in words] if backwards else words
    indexed = sorted(np.flatnonzero(block["indexed"].to_numpy()).tolist(), key=turned.__getitem__)
    entries = Words([turned[i] for i in indexed])
    index, indexed, counts = FmIndex(entries.letters, entries.sizes), np.array(indexed, np.int64), block["n"].to_numpy()
    order = np.empty(len(words), np.int64)
    order[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    n_near, best = np.zeros(len(words), np.int64), np.full(len(words), -1)
    for at in range(0, len(words), at_a_time):
        part = Words(turned[at: at + at_a_time])
        half = part.sizes // 2
        word, other = one_error_before(index, part, half if backwards else part.sizes - half)
        word, other = word + at, indexed[other]
        if backwards:  # those that share the second half too are found from there
            new = [not words[b].endswith(words[a][len(words[a]) // 2:]) for a, b in zip(word.tolist(), other.tolist(), strict=True)]
            word, other = word[new], other[new]
        n_near += np.bincount(word, minlength=len(words))
        ranked = np.lexsort((order[other], -counts[other], word))
        first = ranked[np.append(True, np.diff(word[ranked]) > 0)[: len(ranked)]]
        best[word[first]] = other[first]
    near = [None if b < 0 else {"less": -int(counts[b]), "word": words[b]} for b in best.tolist()]
    return pa.table({"word": block["word"], "n": block["n"], "n_near": n_near,
                     "near": pa.array(near, pa.struct({"less": pa.int64(), "word": pa.string()}))})


def _with_roots(words: DataFrame) -> DataFrame:
    """``words`` with the last form that each word's forms lead to; a word without a form is its own root."""
    step = materialize(words.where("form is not null").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        # A form occurs FORM_RATIO times as often as its word, so chains are short; each turn doubles the steps taken.
        further = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(step.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                       F.col("next").isNotNull().alias("moved")), "spelling-roots")
        step = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return words.join(step, "word", "left").withColumn("root", F.coalesce("root", "word"))


def variant_groups(counts: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the words of ``counts`` (word, n) with 7 letters and 2 occurrences or more.

    Two words are near if one letter was put in, left out or replaced; ``n_near``
    counts a word's near ones.  ``form`` is the most frequent of them (ties: the
    first in code-point order) if it occurs 10 times as often as the word, and
    ``form_n`` how often it does; both are NULL otherwise.  ``root`` is where the
    forms lead in the end.  Counts of repeated words add up; rows with NULL are
    left out; an empty table gives no rows.
    """
    words = counts.groupBy("word").agg(F.sum("n").alias("n")).where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT))
    words = materialize(words.select("word", F.col("n").cast("long")), "spelling-words")
    blocks = -(-words.count() // BLOCK_WORDS)
    turned = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
    rows = (words.withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True))))
            .withColumn("ending", F.substring(turned, -(LEAST_LETTERS // 2), LEAST_LETTERS // 2)))
    endings = (rows.groupBy("ending", "backwards").count()
               .select("ending", "backwards", F.ceil(F.col("count") / BLOCK_WORDS).cast("int").alias("parts")))
    rows = (rows.join(endings, ["ending", "backwards"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("indexed", F.pmod(F.xxhash64("word"), "parts") == F.col("part"))
            .withColumn("block", F.pmod(F.xxhash64("ending", "part"), F.lit(max(1, blocks)))))
    found = (rows.select("block", "backwards", "word", "n", "indexed").groupBy("block", "backwards")
             .applyInArrow(lambda rows: _near_words(rows, LOOKUP_WORDS), "word string, n long, n_near long, near struct<less:long,word:string>"))
    near = (found.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("near").alias("near"))
            .withColumn("near", F.when(-F.col("near.less") >= FORM_RATIO * F.col("n"), F.col("near"))))
    forms = near.select("word", F.col("near.word").alias("form"), "n", "n_near", (-F.col("near.less")).alias("form_n"))
    return _with_roots(materialize(forms, "spelling-forms")).select("word", "form", "root", "n", "n_near", "form_n")
