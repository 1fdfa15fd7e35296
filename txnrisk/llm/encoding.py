"""Token ids of whole texts, with the work on repeated words done once.

The split patterns of byte-pair tokenizers end a token after a word that is
followed by white space or punctuation, after punctuation followed by white
space, and before a single space between visible characters.  So a text can be
cut there, and every piece can be encoded by itself and remembered; running text
consists mostly of words seen before.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Sequence

import numpy as np

# Letters that are letters in every version of Unicode and that normalizing and
# lower-casing leave single letters.
_LETTER = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]"
_PIECES = re.compile(
    rf" ?{_LETTER}++(?=[ \n.,!?;:]|\Z)"  # a word
    r"|[.,!?;:]++(?=[ \n]|\Z)"  # closing punctuation
    r"|\n(?=\S)"  # a single line break
    r"|\s*+\S*+(?:(?! \S)\s++\S*+)*+"  # anything else, up to a single space
)


# Texts are taken a few at a time, while their pieces are in the processor's cache.
AT_ONCE = 20


class TextEncoder:
    """Encodes texts with one tokenizer file of the ``tokenizers`` library.

    The result equals ``encode(text, add_special_tokens=False).ids`` with
    special tokens' strings read as ordinary text.  ``dtype`` is the smallest
    unsigned type that holds every id.  ``max_pieces`` pieces of text are
    remembered, and as many older ones, of which those that occur again stay.
    """

    def __init__(self, path: str, max_pieces: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")
        # A tokenizer that ignores case gets A-Z in lower case, so that more words
        # are known ones.
        same = self.tokenizer.encode("A", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids
        self.folded = (lambda text: text.encode().lower().decode()) if same else str
        self.max_pieces = max_pieces
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def token_bytes(self) -> np.ndarray:
        """How many bytes of text each id of a byte-level tokenizer covers."""
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            widths[i] = len(token)  # these vocabularies spell each byte as one character
        return widths

    def encode_batch(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of every text, whole."""
        out = []
        for at in range(0, len(texts), AT_ONCE):
            out += self._encode(texts[at : at + AT_ONCE])
        return out

    def _encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        known = self.known
        pieces = [_PIECES.findall(self.folded(text)) for text in texts]
        ids = [list(map(known.get, own)) for own in pieces]
        gaps = [[i for i, x in enumerate(found) if x is None] if None in found else () for found in ids]
        unseen = {own[i] for own, at in zip(pieces, gaps) for i in at}
        fresh = {x: self.older[x] for x in unseen if x in self.older}
        new = list(unseen.difference(fresh))
        encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        fresh.update((x, array(self.dtype.char, y.ids).tobytes()) for x, y in zip(new, encoded))
        for own, found, at in zip(pieces, ids, gaps):
            for i in at:
                found[i] = fresh[own[i]]
        known.update(fresh)
        if len(known) > self.max_pieces:
            self.known, self.older = {}, known
        return [np.frombuffer(b"".join(found), self.dtype) for found in ids]


_ENCODERS: dict[str, TextEncoder] = {}


def text_encoder(path: str) -> TextEncoder:
    """This process's encoder of a tokenizer file, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
