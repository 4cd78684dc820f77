"""Token ids of texts under a public byte-pair vocabulary with word ends."""

from __future__ import annotations

import functools
import itertools
import json
import re
import unicodedata

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

_END, _GAP = "\x01", "\x02"
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Python splits at four separators that the vocabulary does not take for white space.
_ODD, _SPACES = re.compile("[\x1c-\x1f]"), re.compile(r"[^\S\x1c-\x1f]+")
_REMEMBERED = 200_000


def _bytes_of_letters() -> dict[str, int]:
    """The byte each letter of a byte-level vocabulary stands for: visible ones for themselves, the rest from 256 up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class WordTokenizer:
    """The ids that the ``tokenizers`` library gives, word by word and remembered.

    The vocabulary drops white space, so a text's ids are those of its words in
    turn.  Frequent words are looked up.  New ones go through the same merges
    in ``tiktoken``, which is several times faster: the end of a word becomes a
    byte of its own there.  Words with marks that the library treats by itself
    go through the library.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters = _bytes_of_letters()
        special = set(self.library.get_added_tokens_decoder())
        ranks = {}
        for word, number in vocabulary.items():
            if number not in special:
                end = word.endswith("</w>")
                ranks[bytes(letters[c] for c in (word[:-4] if end else word)) + _END.encode() * end] = number
        self.merges = tiktoken.Encoding("words", pat_str=rf"[^\s{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={})
        self.gap = ranks[(_GAP + _END).encode()]
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words without white space, as little-endian 32-bit numbers."""
        odd = [w for w in words if _END in w or _GAP in w or "<|" in w or "Σ" in w or "İ" in w]
        found = {w: np.array(self.library.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in odd}
        # ASCII letters are one piece as they stand; other words are normalized and cut first.
        whole = [w for w in words if w.isascii() and w.isalpha()]
        found |= self._merged(whole, f"{_END} {_GAP}{_END} ".join(whole).lower() + _END)
        rest = [w for w in words if not (w.isascii() and w.isalpha()) and w not in found]
        text = unicodedata.normalize("NFC", f" {_GAP} ".join(rest)).lower()
        return found | self._merged(rest, _PIECES.sub(rf"\g<0>{_END}", text))

    def _merged(self, words: list[str], pieces: str) -> dict[str, bytes]:
        """Ids of words, given their pieces in turn with a gap between words."""
        if not words:
            return {}
        ids = np.array(self.merges.encode_ordinary(pieces), "<u4")
        cuts = [-4, *(4 * np.flatnonzero(ids == self.gap)).tolist(), 4 * len(ids)]
        data = ids.tobytes()
        return {w: data[a + 4 : b] for w, a, b in zip(words, cuts, cuts[1:])}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of texts, as little-endian 32-bit numbers."""
        split = [_SPACES.split(t) if _ODD.search(t) else t.split() for t in texts]
        words = list(itertools.chain.from_iterable(split))
        found = list(map(self.known.get, words))
        missing = [k for k, ids in enumerate(found) if ids is None]
        new = self.learn(list({words[k] for k in missing}))
        for k in missing:
            found[k] = new[words[k]]
        if len(self.known) < _REMEMBERED:
            self.known |= new
        rest = iter(found)
        return [b"".join(itertools.islice(rest, len(own))) for own in split]


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with its words while the process lasts."""
    return WordTokenizer(path)
