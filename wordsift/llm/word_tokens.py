"""Token ids of a byte-level BPE tokenizer, encoded word by word.

The tokenizer first cuts a text with a pattern in which no match goes from a
character that isn't white space to one that is.  So a text may be cut
wherever white space begins, and the ids of the parts, joined, are the ids of
the text.  Most words of a corpus repeat, so each worker keeps the ids of the
words it has met, up to a fixed number of words.

The file is one of the ``tokenizers`` library.  ``tiktoken`` gives the same ids
for it several times faster, and does the encoding here.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken

# White space as the tokenizer's pattern sees it (Unicode's White_Space).
WHITE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
# The split pattern of byte-level BPE tokenizers of this kind.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_WORDS = 600_000


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(tokenizer_json: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level BPE file.

    Only files whose merges stand in the order of their ids are taken, since
    their ids alone say which pair to merge first.
    """
    spec = json.loads(tokenizer_json)
    model, plain = spec["model"], {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    merged = ["".join(m).replace(" ", "") for m in model["merges"]]
    vocabulary, special = model["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
    in_order = [vocabulary.get(m) for m in merged] == [*range(256, 256 + len(merged))]
    if not in_order or spec["normalizer"] or not plain.items() <= (spec["pre_tokenizer"] or {}).items():
        raise ValueError("the tokenizer must be a plain byte-level BPE with merges in the order of their ids")
    byte_of = byte_characters()
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
    return tiktoken.Encoding("file", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens=special)


class WordTokens:
    """Encodes texts with one tokenizer; ids are unsigned 32-bit integers, four bytes each."""

    def __init__(self, tokenizer_json: str, most_words: int = MOST_WORDS):
        self.tokenizer = read_vocabulary(tokenizer_json)
        self.n_bytes = np.array([len(self.tokenizer.decode_single_token_bytes(i)) for i in range(self.tokenizer.n_vocab)])
        self.most_words = most_words
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return self.tokenizer.encode_to_numpy(text, allowed_special="all").tobytes()

    def learn(self, words: set[str]) -> None:
        """Keep the ids of words that follow a space, encoding all new ones as one text."""
        if len(self.known) + len(words) > self.most_words:
            self.known.clear()
        new = list(words.difference(self.known))
        for word in [w for w in new if w[-1:] in WHITE]:  # the next word's space would join its white space
            self.known[word] = self.encode(" " + word)
        if new := [w for w in new if w[-1:] not in WHITE]:
            ids = self.tokenizer.encode_to_numpy(" " + " ".join(new), allowed_special="all")
            word_ends = np.cumsum([len(w.encode()) + 1 for w in new])
            cuts = [0, *(4 * (np.searchsorted(np.cumsum(self.n_bytes[ids]), word_ends) + 1)).tolist()]
            all_ids = ids.tobytes()
            self.known.update((w, all_ids[a:b]) for w, a, b in zip(new, cuts, cuts[1:]))

    def parts(self, texts: list[str]) -> Iterator[tuple[list[str], list[bytes]]]:
        """For each text its words with the white space before them, and the ids of each.

        Words after a single space come without that space.
        """
        plain = [not any(w + " " in text for w in WHITE) for text in texts]
        split = [text.split(" ") if p else WORD.findall(text) for text, p in zip(texts, plain)]
        self.learn({w for words, p in zip(split, plain) if p for w in words[1:]})
        for words, p in zip(split, plain):
            if p:
                yield words, [self.encode(words[0]), *map(self.known.__getitem__, words[1:])]
            else:
                yield words, [self.encode(w) for w in words]

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        return (b"".join(ids) for _, ids in self.parts(texts))


@lru_cache(maxsize=2)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """The encoder of this Python process for a tokenizer file's content."""
    return WordTokens(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, read where the job is planned; executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
