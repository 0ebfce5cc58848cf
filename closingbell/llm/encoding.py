"""Token ids of whole texts with a public tokenizer file; frequent words are encoded once per process.

Both supported pre-tokenizers split at white space, so a text's ids are those of its
words and white space, one after the other.  Texts that hold a special token's string or
certain control characters go through the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

MARK = "\x01"
#: Three white-space characters in a row, or two at the end, may share a token; fewer never do.
LONG_SPACE = re.compile("\\s\\s(?:\\s|\\Z)").search
#: The characters with the Unicode property White_Space.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORDS = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]").findall
#: Both pre-tokenizers end a piece between a Latin letter and an ASCII sign or digit.  The dotted
#: capital I is left out, as its lower case ends in a mark.
SIGNS = "".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalpha())
LETTERS = frozenset(c for c in map(chr, range(0x41, 0x180)) if c.isalpha() and c != "\u0130")
#: Words a Python process remembers, the first it meets: about 60 MB.  Others are encoded for each batch.
MOST_WORDS = 250_000


class WordEncoder:
    """Little-endian unsigned 32-bit ids of texts, as the tokenizer gives them without added tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.drops_space = np.array_equal(self._whole("a  b"), self._whole("a b"))
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kept_whole = [*special, MARK, *"\x1c\x1d\x1e\x1f"]
        (self.mark,) = self._whole(MARK)
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def odd(self, text: str) -> bool:
        """Whether a text has to go through the tokenizer whole; plain searches are far faster than one pattern."""
        return any(x in text for x in self.kept_whole)

    def _split(self, text: str) -> list[str]:
        """The words of a text.  Where space counts, a word has one before it unless it starts with a mark."""
        if self.drops_space:
            return text.split()
        if LONG_SPACE(text):
            return [w[1:] if w[0] == " " else MARK + w for w in WORDS(text)]
        return (MARK + text).replace("\n", f" {MARK}\n {MARK}").split(" ")

    def _ids_of(self, words: set[str]) -> dict[str, bytes]:
        """Ids of new words; the signs that follow a word are encoded apart from it, as fewer words are new without them."""
        known, whole, cut, mark = self.known, set(), [], "" if self.drops_space else MARK
        for w in words:
            head = w.rstrip(SIGNS)
            if len(head) < len(w) and head[-1:] in LETTERS:
                tail = mark + w[len(head) :]
                cut.append((w, head, tail))
                whole.update((head, tail))
            else:
                whole.add(w)
        found = self._encoded([w for w in whole if w not in known])
        for w, head, tail in cut:
            found[w] = (known.get(head) or found[head]) + (known.get(tail) or found[tail])
        return found

    def _encoded(self, words: list[str]) -> dict[str, bytes]:
        """Encode words, those after a space many in one text: no token joins a mark with what stands beside it."""
        joined = words if self.drops_space else [w for w in words if w and w[0] != MARK]
        alone = [] if self.drops_space else [w for w in words if not w or w[0] == MARK]
        encoded = self.tokenizer.encode_batch_fast([w[1:] if w else " " for w in alone], add_special_tokens=False)
        found = {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(alone, encoded)}
        groups = [joined[at : at + 64] for at in range(0, len(joined), 64)]
        after = f" {MARK}" if self.drops_space else MARK
        texts = ["".join([f" {w}{after}" for w in g]) for g in groups]
        for g, e in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            raw, at = ids.tobytes(), 0
            for w, end in zip(g, (4 * np.flatnonzero(ids == self.mark)).tolist(), strict=True):
                found[w] = raw[at:end]
                at = end + 4
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        words, ends = [], []
        for text in texts:
            if text and not self.odd(text):
                words += self._split(text)
            ends.append(len(words))
        ids = list(map(self.known.get, words))
        missing = [i for i, x in enumerate(ids) if x is None]
        new = self._ids_of({words[i] for i in missing})
        for i in missing:
            ids[i] = new[words[i]]
        if len(self.known) < MOST_WORDS:
            self.known.update(new)
        starts = [0, *ends[:-1]]
        return [self._whole(t).tobytes() if t and self.odd(t) else b"".join(ids[a:b]) for t, a, b in zip(texts, starts, ends)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each file and Python process."""
    return WordEncoder(path)
