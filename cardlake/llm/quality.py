"""Quality rules: text statistics and a decision list learned from labels.

The list is an ordered series of threshold conjunctions, found by sequential
covering and kept readable; it runs as an ordinary Spark condition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.words import EXACT_WORDS, LINES, Spans, mix, spans, sums_by_text, text_slices

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines"]
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?.,;:"
REPEAT_WINDOW = 8
#: Labelled rows that the rules are learned from at most.
SAMPLE_ROWS = 50_000


def _is_in(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def _own_keys(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes in one text."""
    return mix(hashes + mix(texts.astype(np.uint64) + np.uint64(1)))


def _repeated_words(words: Spans, size: int) -> np.ndarray:
    """Per text, words inside a window of ``size`` words that the text has twice or more."""
    at, hashes = words.windows(size)
    texts = words.texts()
    _, inverse, counts = np.unique(_own_keys(hashes, texts[at]), return_inverse=True, return_counts=True)
    again = at[counts[inverse] > 1]
    steps = np.bincount(again, minlength=len(texts) + size + 1) - np.bincount(again + size, minlength=len(texts) + size + 1)
    covered = np.cumsum(steps)[: len(texts)] > 0
    return np.bincount(texts[covered], minlength=len(words.first) - 1)


def add_statistics(documents: DataFrame) -> DataFrame:
    """Add the columns of COUNTS to rows with a ``text``; a NULL text has none of anything.

    Words are runs of characters other than ASCII white space.  Existing columns
    of those names are replaced.
    """
    symbols, marks, upper = _is_in(SYMBOLS), _is_in(MARKS), _is_in(bytes(range(65, 91)))

    def run(batches):
        for batch, data, bounds in text_slices(batches):
            words = spans(data, bounds, EXACT_WORDS)
            in_word = (EXACT_WORDS != 0)[data]
            lines = spans(data, bounds, LINES)
            seen = np.concatenate([[0], np.cumsum(in_word, dtype=np.int64)])
            full = seen[lines.ends] > seen[lines.starts]
            line_texts = lines.texts()[full]
            _, first = np.unique(_own_keys(lines.hashes[full], line_texts), return_index=True)
            n_lines = np.bincount(line_texts, minlength=batch.num_rows)
            columns = [
                np.diff(words.first),
                sums_by_text(in_word & ((data & 0xC0) != 0x80), bounds),
                sums_by_text(symbols[data], bounds),
                n_lines - np.bincount(line_texts[first], minlength=batch.num_rows),
                _repeated_words(words, REPEAT_WINDOW),
                sums_by_text(upper[data], bounds),
                sums_by_text(marks[data], bounds),
                n_lines,
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c.astype(np.int64)) for c in columns)],
                                             names=[*batch.schema.names, *COUNTS])

    rest = documents.drop(*COUNTS)
    return rest.mapInArrow(run, rest.withColumns({c: F.lit(0).cast("long") for c in COUNTS}).schema)


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def shares() -> dict[str, Column]:
    """What the rules compare with thresholds, from the columns of COUNTS."""
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "words": F.col("n_words").cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "upper_share": share("n_upper", "word_chars"),
        "marks_per_word": share("n_marks", "n_words"),
        "words_per_line": share("n_words", "n_lines"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, x: np.ndarray, names: list[str]) -> np.ndarray:
        values = x[:, names.index(self.feature)]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, features: dict[str, Column]) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, x: np.ndarray, names: list[str]) -> np.ndarray:
    out = np.ones(len(x), bool)
    for condition in rule:
        out &= condition.holds(x, names)
    return out


def _grow(x: np.ndarray, bad: np.ndarray, names: list[str], longest: int) -> Rule:
    """Add the condition with the most information gained about bad rows until none is left that helps."""
    rule: Rule = ()
    for _ in range(longest):
        p, n = bad.sum(), (~bad).sum()
        if not p or not n:
            break
        best, gain = None, 1e-9
        for i, name in enumerate(names):
            for threshold in np.unique(np.quantile(x[:, i], np.linspace(0, 1, 65))):
                for above in (True, False):
                    held = x[:, i] > threshold if above else x[:, i] <= threshold
                    ph = (held & bad).sum()
                    if ph and (g := ph * (np.log2(ph / held.sum()) - np.log2(p / (p + n)))) > gain:
                        best, gain = Condition(name, above, float(threshold)), g
        if best is None:
            break
        held = best.holds(x, names)
        rule, x, bad = (*rule, best), x[held], bad[held]
    return rule


def learn_rules(x: np.ndarray, bad: np.ndarray, names: list[str], precision: float = 0.9, longest: int = 4,
                seed: int = 7) -> list[Rule]:
    """Conjunctions that find bad rows, most useful first.

    Each rule grows on two thirds of the rows that no earlier rule covers, and is
    cut back to the prefix that does best on the other third.  Learning ends when
    a rule's share of bad rows there falls below ``precision``.  No row, or rows of
    one class, give no rule.
    """
    rules: list[Rule] = []
    random = np.random.default_rng(seed)
    while bad.any() and not bad.all():
        growing = random.random(len(x)) < 2 / 3
        rule = _grow(x[growing], bad[growing], names, longest)
        held_x, held_bad = x[~growing], bad[~growing]

        def worth(part: Rule) -> tuple[float, int]:
            covered = _covers(part, held_x, names)
            p = (covered & held_bad).sum()
            return (2 * p - covered.sum()) / max(covered.sum(), 1), p

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())
        if not rule or (worth(rule)[0] + 1) / 2 < precision:
            break
        rules.append(rule)
        left = ~_covers(rule, x, names)
        x, bad = x[left], bad[left]
    return rules


def rules_from_labels(statistics: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn from at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 is bad); a NULL quality is no label.
    """
    features = shares()
    known = (statistics.join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
             .select(*(c.alias(n) for n, c in features.items()), "quality").toPandas())
    return learn_rules(known[list(features)].to_numpy(float), known["quality"].to_numpy() == 0, list(features))


def accepted(rules: list[Rule]) -> Column:
    """The decision list as a condition: the first rule that holds rejects, else the row is accepted."""
    features = shares()
    out = None
    for rule in rules:
        held = F.lit(True)
        for condition in rule:
            held = held & condition.column(features)
        out = F.when(held, False) if out is None else out.when(held, False)
    return F.lit(True) if out is None else out.otherwise(True)
