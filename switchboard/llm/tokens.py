"""Token ids of whole texts from a tokenizer file."""

from __future__ import annotations

import os
import string
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
# Words whose ids a worker learns before it forgets all that it hasn't met since the last time, so memory stays bounded.
KNOWN_WORDS = 500_000
# A character that is a token of its own between blanks.  It parts words with signs that are encoded in one call.
MARK = "\x01"
# Signs that are parted from the letters before them, however many follow each other.
SIGNS = string.punctuation


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


# Covers what the encoder does itself; a tokenizer that treats any of it otherwise is refused.
PROBE = "Stra\u00dfe, E\u0301t\u00e9 \u0130zmir\tA\u03a3 don't 12,5 a.b... (x) wow!!! x_$^ end."


def normal_form(text: str) -> str:
    """Composed characters in lower case, each on its own (a final sigma is no exception)."""
    text = unicodedata.normalize("NFC", text)
    return "".join(map(str.lower, text)) if "\u03a3" in text else text.lower()


class TextEncoder:
    """Encode texts with a tokenizer that composes characters, ignores case, drops white space and parts letters from signs.

    A text's ids are then those of its words in turn.  Each word goes through
    the tokenizer once for each worker, without the signs after it; texts
    repeat most of their words.
    """

    def __init__(self, path: str):
        whole = Tokenizer.from_file(path)
        self.size = whole.get_vocab_size()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.normalizer = None  # texts come in normal form
        self.tokenizer.model._resize_cache(0)  # no word comes twice
        # Ids that only the last piece of a word can have, if the tokenizer has such.
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.closing = np.zeros(self.size, dtype=bool)
        self.closing[[i for piece, i in vocabulary.items() if suffix and piece.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.mark = self._encode(MARK)
        if len(self.mark) != 1 or self.encode([PROBE], None)[0] != np.array(
                whole.encode(PROBE, add_special_tokens=False).ids, dtype="<u4").tobytes():
            raise ValueError(f"{path} is not a tokenizer of lower-case words")

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _words(self, words: list[str], parted: bool) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids: ``parted`` by marks, or words of letters alone, which end where a closing id stands."""
        ids = self._encode((f" {MARK} " if parted else " ").join(words))
        if parted:
            ends = np.append(np.flatnonzero(ids == self.mark[0]), len(ids))
        else:
            ends = np.flatnonzero(self.closing[ids]) + 1
            if len(ends) != len(words):  # the tokenizer has no closing ids or takes a letter for a sign
                return self._words(words, True)
        raw = ids.tobytes()
        starts = [0, *((ends[:-1] + parted) * 4).tolist()]
        return zip(words, (raw[a:b] for a, b in zip(starts, (ends * 4).tolist())))

    def _learn(self, words: set[str]) -> None:
        letters = {w: w.rstrip(SIGNS) for w in words if not w.isalpha()}
        ended = [(w, some, w[len(some):]) for w, some in letters.items() if some.isalpha() and some != w]
        new = words.difference([w for w, _, _ in ended]).union([some for _, some, _ in ended], {signs for _, _, signs in ended})
        new = new.difference(self.known)
        again = {w: self.before[w] for w in new if w in self.before}
        self.known.update(again)
        new = [w for w in new if w not in again]
        self.known.update(self._words([w for w in new if w.isalpha()], False))
        self.known.update(self._words([w for w in new if not w.isalpha() and MARK not in w], True))
        self.known.update((w, self._encode(w).tobytes()) for w in new if MARK in w)
        self.known.update((w, self.known[some] + self.known[signs]) for w, some, signs in ended)

    def encode(self, texts: Iterable[str | None], end_id: int | None = END_ID) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text, with ``end_id`` after them; a null text is empty."""
        plain = pa.array([normal_form(text or "").replace("\n", " ") for text in texts], pa.large_string())
        split = pc.split_pattern(plain, " ")
        words = split.flatten().dictionary_encode()
        each = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_WORDS:
            self.before, self.known = self.known, {}
        if new := set(each).difference(self.known):
            self._learn(new)
        # The ids of all words in turn; a text's own lie between those of its first word and of the next text's.
        ids = pa.array(list(map(self.known.__getitem__, each)), pa.large_binary()).take(words.indices)
        _, places, raw = ids.buffers()
        ends = np.frombuffer(places, dtype=np.int64)[split.offsets.to_numpy()].tolist() if len(ids) else []
        end = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()
        return [raw[a:b].to_pybytes() + end for a, b in pairwise(ends)]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file."""
    return TextEncoder(path)
