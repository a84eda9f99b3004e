import random

import pytest

from tests.llm.rows import WORDS


@pytest.fixture(scope="module")
def odd_texts():
    """Copies, near copies, ties, nulls, empty, short and very long texts, and a repeated row."""
    pick = random.Random(5)
    base = [pick.choice(WORDS) for _ in range(120)]
    texts = [None, "", " \n\t", "one", "One  two", "one two", "a\x0bb c", "ünï cödé 😀 text here"]
    for changes in (0, 0, 1, 1, 2, 3, 6, 9, 20):
        words = list(base)
        for place in pick.sample(range(120), changes):
            words[place] = pick.choice(WORDS)
        texts.append(" ".join(words))
    texts += [" ".join(pick.choice(WORDS) for _ in range(n)) for n in (9, 10, 11, 30, 9000)]
    texts += [texts[-2] + " more", texts[-1].upper(), "x" * 30_000]
    rows = list(enumerate(texts))
    return [*rows, rows[9]]
