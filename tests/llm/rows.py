"""Small invented documents, with the odd cases every operator must bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, base string"


def documents(n: int = 60, seed: int = 1) -> list[tuple]:
    """Random prose with copies, edited copies, shared passages and odd texts."""
    rng = random.Random(seed)
    stock = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(stock, k=70))
    texts: list[str | None] = []
    for i in range(n):
        words = rng.choices(stock, k=rng.randint(20, 200))
        if i % 5 == 1:
            words[10:10] = [passage]
        if i % 7 == 3 and texts[-1]:
            words = texts[-1].split(" ")
            words[len(words) // 2] = "edited"
        texts.append(" ".join(words))
        if i % 6 == 5:
            texts.append(texts[-1])
    texts += [None, "", "   ", "\n\t", "one", "Two words", "tick tock " * 60, "ab" * 900]
    texts += ["  lead and\x0btrail \n" + passage + "\r\n", "ZERO width space " * 30, passage.upper()]
    rows = [
        (i * 3, text, None if i % 11 == 0 else "en", None if i % 13 == 0 else f"s{i % 3}", None, "x", "y")
        for i, text in enumerate(texts)
    ]
    return rows
