"""Spelling variants against brute force, on random words made up for the tests."""

from __future__ import annotations

import random

import pytest

from cardlake.llm import spelling


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_groups(counts: dict[str, int]) -> list[tuple]:
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    forms = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}
    out = []
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        out.append((word, forms.get(word), root, n, len(near[word]), counts.get(forms.get(word))))
    return sorted(out, key=lambda r: r[0])


def random_words(letters: str, count: int) -> dict[str, int]:
    pick = random.Random(letters)
    words = {"".join(pick.choice(letters) for _ in range(pick.randint(6, 10))) for _ in range(count)}
    return {w: pick.choice([1, 2, 3, 30, 300, 3000]) for w in sorted(words)}


# Few letters give many near words and double letters, also where the halves meet.
@pytest.mark.parametrize("letters, count, block_words", [("ab", 500, 100_000), ("ab", 500, 40), ("abé÷z", 800, 100_000)])
def test_groups_equal_brute_force(spark, monkeypatch, letters, count, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(spelling, "LOOKUP_WORDS", 150)
    counts = random_words(letters, count)
    found = spelling.variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect())) == brute_groups(counts)


def test_very_long_and_repeated_words_and_an_empty_table(spark):
    long = "xy" * 3000
    rows = [(long, 20), (long + "z", 2), ("letters", 1), ("letters", 1), (None, 5), ("", 9), ("sixsix", 9)]
    found = spelling.variant_groups(spark.createDataFrame(rows, "word string, n long")).collect()
    assert sorted((r.word, r.root, r.n, r.n_near) for r in found) == [("letters", "letters", 2, 0), (long, long, 20, 1), (long + "z", long, 2, 1)]
    assert spelling.variant_groups(spark.createDataFrame([], "word string, n long")).isEmpty()


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Straßen-Straßen STRASSEN école ÉCOLIERS écoliers", None, "", "wordsłwordsss \x00naïvement’naïvement", "a" * 100_000]
    found = spelling.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()
    assert {r.word: r.n for r in found} == {"straßen": 2, "strassen": 1, "Écoliers": 1, "écoliers": 1, "wordsss": 1, "naïvement": 2, "a" * 100_000: 1}
