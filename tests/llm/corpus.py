"""Small corpora of invented words for the tests, odd rows included, and plain versions of the operators."""

from __future__ import annotations

import random
import re
from collections import Counter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n int, key string, text_a string"


def words(text: str | None) -> list[str]:
    return re.findall("[^\\x20\\x09-\\x0D]+", text or "")


def shingles(text: str | None) -> Counter:
    w = words(text)
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def texts() -> list[str | None]:
    """Invented texts: plain ones, exact and near copies, shared passages and lines, and odd ones."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(2, 7))) for _ in range(900)]
    line = lambda n: " ".join(draw.choices(vocabulary, k=n))
    plain = ["\n".join(line(draw.randint(3, 40)) for _ in range(6)) for _ in range(25)]
    passage, common = line(70), line(12)
    out: list[str | None] = [*plain, plain[3], plain[3], f"{line(30)} {passage} {line(9)}", f"{passage} {line(40)}", f"{line(8)}\n{passage}"]
    for i in range(6):
        edited = plain[7].split(" ")
        edited[draw.randrange(len(edited))] = f"new{i}"
        out.append(" ".join(edited))
    out += [f"{common}\n{line(20)}", f"{line(20)}\n{common} more", f"\n\n{common}\n", line(9000)]
    return [*out, None, "", " \t\n", "one", "two words", "two  words", "<|endoftext|> a  <|endoftext|>", "x\x01 y\x0bz", "x " * 300]


def rows() -> list[tuple]:
    """``texts`` as documents; the extra columns have names that operators use themselves."""
    known = texts()
    out = [(3 * i, t, "xx", [None, "b", "a", "é"][i % 4], len(t or ""), i, "k", "t") for i, t in enumerate(known)]
    return [*out, (None, known[0], None, None, None, None, None, None)]
