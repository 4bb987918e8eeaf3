"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from rsvpflow.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words: list[str | None]) -> dict[str, tuple]:
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= 7 and n >= 2}
    others = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for word, found in others.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 10 * counts[word]:
            form[word] = best
    def root(word):
        return root(form[word]) if word in form else word
    return {w: (form.get(w), root(w), n, len(others[w]), counts.get(form.get(w))) for w, n in counts.items()}


def edited(word: str, draw: random.Random) -> str:
    at, letter = draw.randrange(len(word)), draw.choice("abéÀ÷")
    return draw.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def occurrences() -> list[str | None]:
    draw = random.Random(6)
    words = ["".join(draw.choices("abé", k=draw.randrange(7, 11))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa"]
    rows = []
    for word in words:
        rows += [word] * draw.choice([1, 2, 30, 300])
        rows += [v for v in (edited(word, draw) for _ in range(8)) for _ in range(draw.choice([1, 2, 3, 20]))]
    # A chain of forms, each ten times as frequent as the one before.
    for n, word in enumerate(["zzzzzzz", "zzzzzzzy", "zzzzzzyy", "zzzzzyyy"]):
        rows += [word] * (2 * 10**n)
    return rows + [None, "", "short"] * 3


def test_variants_equal_all_pairs(spark):
    words = spark.createDataFrame([(w, 1, "x") for w in occurrences()], "word STRING, n INT, near STRING").repartition(4)
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}
    assert got == expected(occurrences())
    assert got["zzzzzzz"][:2] == ("zzzzzzzy", "zzzzzyyy")
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_split_blocks_find_the_same_pairs(spark):
    counts = spelling.count_words(spark.createDataFrame([(w,) for w in occurrences()], "word STRING"))
    whole, split = ({tuple(r) for r in spelling.near_words(counts, most).collect()} for most in (10_000, 5))
    assert whole == split and len(whole) > 100
