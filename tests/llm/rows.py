"""Small documents made up for the tests, odd rows included."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def make_docs(count: int = 120, seed: int = 1) -> list[tuple]:
    """Invented texts with repeats, near copies, NULLs, blanks, a very long text and a hot source."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \n\t ", "One", "  two  words ", "a b  c\x1c d", "Ünï ÉÉ x"]
    texts.append(" ".join(rng.choices(words, k=30_000)))
    while len(texts) < count:
        kind = rng.random()
        full = [t for t in texts[7:] if t]
        if kind < 0.2:
            texts.append(rng.choice(full))
        elif kind < 0.45:
            near = rng.choice(full[1:] or full).split(" ")
            near[rng.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
        else:
            texts.append(".\n".join(" ".join(rng.choices(words, k=rng.randint(1, 25))).capitalize() for _ in range(rng.randint(1, 8))))
    return [(i * 3 + 1, t, [None, "en", "de"][i % 3], None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 5}",
             None if t is None else len(t), "own") for i, t in enumerate(texts)]
