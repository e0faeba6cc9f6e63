"""Small invented texts shared by the corpus tests, and plain word splitting to check against."""

import random
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, row string"


def texts(seed: int = 1) -> list[tuple]:
    """Made-up documents with copies, shared passages, empty, null and long texts; ``row`` clashes with inner names."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 9))) for _ in range(400)]
    line = lambda: " ".join(pick.choices(vocabulary, k=pick.randint(4, 12)))
    text = lambda n: "\n".join(line() for _ in range(n))
    shared, copied = text(12), text(20)
    found = [text(pick.randint(1, 15)) for _ in range(20)]
    found += [f"{text(2)}\n{shared}\n{text(3)}" for _ in range(5)] + [copied] * 4 + [copied.replace("a", "e", 2)]
    found += ["", None, " \n\t ", "x", "same " * 60, "ab" * 700, text(400)]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "r") for i, t in enumerate(found)]
    return [*rows, (None, copied, None, None, None), rows[3], rows[3]]
