"""Token ids of whole texts by a public byte-level BPE tokenizer.

The tokenizer first cuts a text into short words and then encodes each word on
its own. A corpus has far fewer distinct words than words, so
:class:`WordEncoder` finds the cuts with array operations, merges the bytes of
each word by the tokenizer's ranks the first time it appears, and looks the rest
up. The ids are those that the ``tokenizers`` library gives for the whole text.
Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import json
import os
import unicodedata
from itertools import chain

import numpy as np

from flightlens.llm.arrays import PIECE, scramble, span_hashes

SPACE, LETTER, NUMBER, OTHER = range(4)
WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")
#: Words an encoder remembers before it starts anew, which bounds its memory.
REMEMBERED = 500_000

_classes: np.ndarray | None = None


def character_classes() -> np.ndarray:
    """White space, letter, number or other, for every code point."""
    global _classes
    if _classes is None:
        kinds = {"L": LETTER, "N": NUMBER}
        table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)), np.uint8, 0x110000)
        table[WHITE] = SPACE
        _classes = table
    return _classes


def word_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Flags the code points at which a byte-level BPE tokenizer starts a word.

    Words are runs of letters, of numbers or of other characters, each with one
    space before it if there is one; English endings such as 's; and white space,
    which leaves its last character to the word that follows.
    """
    kind = character_classes()[codes]
    n = len(codes)
    edge = np.zeros(n + 1, bool)
    edge[text_starts] = True
    edge[n] = True
    before = np.concatenate([[OTHER], kind[:-1]])
    start = edge[:-1] | (kind != before)
    space = kind == SPACE
    last = space & ~np.concatenate([space[1:], [False]]) & ~edge[1:]  # white space before another word of its text
    start |= last
    joined = np.flatnonzero(last & (codes == 0x20)) + 1
    start[joined] = False
    quotes = np.flatnonzero((codes == 0x27) & start)
    for ending in ENDINGS:
        k = len(ending)
        at = quotes[quotes + k < n]
        for i, letter in enumerate(ending, 1):
            at = at[(codes[at + i] == ord(letter)) & ~edge[at + i]]
        start[at + 1] = False
        after = at + 1 + k
        start[after[after < n]] = True
    return start


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def word_merger(saved: dict):
    """A function from a word to its ids, or None unless the vocabulary lists merges in order of their ids."""
    import tiktoken

    model, special = saved["model"], {t["content"] for t in saved.get("added_tokens", [])}
    if model.get("type") != "BPE" or model.get("ignore_merges") or model.get("dropout"):
        return None
    merged = [model["vocab"].get("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
    letters = byte_letters()
    words = {w: i for w, i in model["vocab"].items() if w not in special}
    if None in merged or merged != sorted(merged) or len(words) != len(merged) + 256 or not set("".join(words)) <= set(letters):
        return None
    ranks = {bytes(letters[c] for c in w): i for w, i in words.items()}
    return tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class WordEncoder:
    """Encodes texts with the byte-level BPE tokenizer saved at ``path``."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        saved = json.loads(self.library.to_str())
        self.special = [t["content"] for t in saved.get("added_tokens", [])]
        splits = saved.get("pre_tokenizer") or {}
        self.by_word = (splits.get("type") == "ByteLevel" and not splits.get("add_prefix_space")
                        and splits.get("use_regex", True) and not saved.get("normalizer"))
        self.merge = self.by_word and word_merger(saved) or self._merge_in_library
        self._forget()

    def _merge_in_library(self, word: str) -> list[int]:
        return self.library.encode(word, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.places: dict[int, int] = {}
        self.flat = np.zeros(1 << 20, np.uint32)
        self.spans = np.zeros((REMEMBERED + 1, 2), np.int64)
        self.used = 0

    def _learn(self, keys: list[int], new: list[str]) -> None:
        encoded = list(map(self.merge, new))
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum()))
        if self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros(max(len(self.flat), len(ids)), np.uint32)])
        self.flat[self.used:self.used + len(ids)] = ids
        n = len(self.places)
        self.spans[n:n + len(keys), 0] = self.used + np.cumsum(lengths) - lengths
        self.spans[n:n + len(keys), 1] = lengths
        self.places.update(zip(keys, range(n, n + len(keys))))
        self.used += len(ids)

    def _encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts together, and how many each has."""
        whole = "".join(texts)
        if not whole:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends_of_texts = np.cumsum([len(t) for t in texts])
        begins = np.concatenate([[0], ends_of_texts[:-1]])
        starts = np.flatnonzero(word_starts(codes, begins[begins < len(codes)]))
        ends = np.append(starts[1:], len(codes))
        hashes = span_hashes(scramble(codes + np.uint64(1)), starts, ends)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self.places) + len(keys) > REMEMBERED:
            self._forget()
            if len(keys) > REMEMBERED:
                self.spans = np.zeros((len(keys) + 1, 2), np.int64)
        places = self.places
        new = [i for i, key in enumerate(keys) if key not in places]
        if new:
            self._learn([keys[i] for i in new], [whole[starts[j]:ends[j]] for j in first[new].tolist()])
        spans = self.spans[np.fromiter(map(places.__getitem__, keys), np.int64, len(keys))][which]
        lengths = spans[:, 1]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.flat[np.arange(total[-1]) + np.repeat(spans[:, 0] - total[:-1], lengths)]
        return ids, np.diff(np.concatenate([[0], total[np.searchsorted(starts, ends_of_texts)]]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without begin or end tokens."""
        found: list[np.ndarray | None] = [None] * len(texts)
        waiting: list[int] = []
        size = 0

        def flush() -> None:
            ids, counts = self._encode_words([texts[i] for i in waiting])
            for i, part in zip(waiting, np.split(ids, np.cumsum(counts)[:-1])):
                found[i] = part
            waiting.clear()

        for i, text in enumerate(texts):
            if not self.by_word or any(s in text for s in self.special):
                found[i] = np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
            elif len(text) > PIECE:
                found[i] = np.concatenate([self._encode_words([part])[0] for part in parts(text)])
            else:
                if size + len(text) > PIECE and waiting:
                    flush()
                    size = 0
                waiting.append(i)
                size += len(text)
        if waiting:
            flush()
        return found


def parts(text: str, limit: int = PIECE) -> list[str]:
    """A long text cut where a word ends whatever follows: between a letter and a space with a letter after it."""
    cuts = [0]
    while len(text) - cuts[-1] > limit:
        at = cuts[-1] + limit
        while at < len(text) - 1 and not (text[at] == " " and text[at - 1].isalpha() and text[at + 1].isalpha()):
            at += 1
        if at >= len(text) - 1:
            break
        cuts.append(at)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The process's encoder for the tokenizer at ``path``; a task reads the file once."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
