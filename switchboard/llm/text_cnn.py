"""A small convolutional text classifier in numpy.

Words become hashed embeddings, the sum of a vector for the word and one for
each of its beginnings, so that an unseen form of a known stem is understood.
Filters of several widths slide over the words, each keeps its highest
response (max pooling), and a linear layer turns those into one score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

BUCKETS = 1 << 16
STEMS = (4, 5, 6)
SIZE = 16
WIDTHS = (1, 2, 3)
FILTERS = 16
WORD = re.compile(r"\w+")
# Words whose filter responses a worker keeps; beyond that it starts anew.
KNOWN_WORDS = 100_000
# Characters of text that are scored at once.
PORTION = 500_000
# Embedding rows that are exchanged together when models are merged.
BLOCK = 1 << 12

#: Frequent function words that tell languages apart.
FUNCTION_WORDS = {
    "en": "the of and to in that is was for it with as on be by are this from at or",
    "fr": "le les et des du un une dans est qui que pour pas sur au avec ce plus par ou",
    "de": "der die und das den von zu mit sich des auf ist im dem nicht ein eine als auch für",
    "es": "el los y del se las por un una con no para su al lo como más pero sus o",
}
LANGUAGES = tuple(FUNCTION_WORDS)


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def word_features(words: Sequence[str]) -> np.ndarray:
    """Embedding rows of each word and its stems; row 0 is empty."""
    hashes = np.empty((len(words), 1 + len(STEMS)), dtype=np.uint32)
    hashes[:, 0] = [zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words]
    for column, n in enumerate(STEMS, 1):
        hashes[:, column] = [zlib.crc32(w[:n].encode("utf-8", "surrogatepass"), n) for w in words]
    rows = 1 + hashes % (BUCKETS - 1)
    rows[:, 1:][np.array([len(w) for w in words])[:, None] < np.array(STEMS)] = 0
    return rows


_FUNCTION_SETS = [frozenset(words.split()) for words in FUNCTION_WORDS.values()]


class WordTable:
    """Numbers words in turn and keeps their embedding rows, so that each word is hashed once."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {"": 0}
        # Zeros take no memory until they are written, so that the table need not grow by copying.
        self.features = np.zeros((KNOWN_WORDS + PORTION, 1 + len(STEMS)), dtype=np.int32)

    def learn(self, split: Sequence[list[str]]) -> list[str]:
        """Add the words that are new and return them."""
        new = list(set().union(*split).difference(self.known))
        first = len(self.known)
        self.known.update(zip(new, range(first, first + len(new))))
        while len(self.features) < len(self.known):
            self.features = np.concatenate([self.features, np.zeros_like(self.features)])
        if new:
            self.features[first : len(self.known)] = word_features(new)
        return new

    def rows(self, words: list[str]) -> np.ndarray:
        return self.features[np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))]


@dataclass
class TextCNN:
    """Weights of the classifier and its thresholds (on the raw score) by language, the last for all others.

    ``seen`` and ``seen_rows`` are the sums of squared gradients by which
    training slows down; they go on from one call to the next.
    """

    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: (width, SIZE, FILTERS)
    biases: list[np.ndarray]
    output: np.ndarray
    offset: np.ndarray  # one number
    seen: list[np.ndarray]
    seen_rows: np.ndarray
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES) + 1))

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> TextCNN:
        embeddings = rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
        embeddings[0] = 0
        filters = [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        biases = [np.zeros(FILTERS, np.float32) for _ in WIDTHS]
        output = rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        return cls(embeddings, filters, biases, output, np.zeros(1, np.float32),
                   [np.full_like(p, 1e-3) for p in (*filters, *biases, output)], np.full(BUCKETS, 1e-3, dtype=np.float32))

    def train(self, documents: Sequence[np.ndarray], labels: np.ndarray, weights: np.ndarray, rng: np.random.Generator,
              rate: float = 0.01) -> None:
        """One step of Adagrad against the weighted log loss of a batch of documents (embedding rows of each word)."""
        dense = [*self.filters, *self.biases, self.output]
        gap = np.zeros((max(WIDTHS), 1 + len(STEMS)), dtype=np.int32)
        parts = [part for words in documents for part in (words, gap)]
        ends = np.cumsum([len(p) for p in parts])[1::2]
        starts = np.concatenate([[0], ends[:-1]])
        features = np.concatenate(parts)
        words = self.embeddings[features[:, 0]]
        for stem in range(1, features.shape[1]):
            words += self.embeddings[features[:, stem]]
        at, pooled = [], []
        for bank, bias, width in zip(self.filters, self.biases, WIDTHS):
            response = sum(bank[o].T @ words[o : len(words) - width + 1 + o].T for o in range(width))
            top = np.stack([s + response[:, s : e - width + 1].argmax(axis=1) for s, e in zip(starts, ends)])
            at.append(top)
            pooled.append(response[np.arange(FILTERS), top] + bias)
        pooled = np.concatenate(pooled, axis=1)
        # Dropping half of the filters at random makes each of them learn something of use.
        active = np.maximum(pooled, 0) * (rng.random(pooled.shape) < 0.5) * 2
        score = active @ self.output + self.offset
        error = weights * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels)
        back = (error[:, None] * self.output * (active > 0) * 2).astype(np.float32)
        gradients, rows, row_gradients = [], [], []
        for k, (bank, top, width) in enumerate(zip(self.filters, at, WIDTHS)):
            mine = back[:, k * FILTERS : (k + 1) * FILTERS]
            gradients.append(np.stack([np.einsum("bfd,bf->df", words[top + o], mine) for o in range(width)]))
            for o in range(width):
                rows.append(features[top + o].reshape(-1, 1 + len(STEMS)))
                row_gradients.append((mine[:, :, None] * bank[o].T).reshape(-1, SIZE))
        gradients += [back[:, k * FILTERS : (k + 1) * FILTERS].sum(axis=0) for k in range(len(WIDTHS))]
        gradients.append(active.T @ error)
        for values, gradient, total in zip(dense, gradients, self.seen):
            total += gradient**2
            values -= rate * gradient / np.sqrt(total)
        self.offset -= rate * error.sum()
        touched, place = np.unique(np.concatenate(rows), return_inverse=True)
        change = np.zeros((len(touched), SIZE), dtype=np.float32)
        np.add.at(change, place.reshape(-1), np.repeat(np.concatenate(row_gradients), 1 + len(STEMS), axis=0))
        self.seen_rows[touched] += (change**2).mean(axis=1)
        self.embeddings[touched] -= 5 * rate * change / np.sqrt(self.seen_rows[touched])[:, None]
        self.embeddings[0] = 0

    def _dense(self) -> list[np.ndarray]:
        return [*self.filters, *self.biases, self.output, self.offset, *self.seen]

    def blocks(self) -> list[np.ndarray]:
        """All that training changes, as tables: one row with the small weights, then the embeddings with their sums."""
        rows = np.column_stack([self.embeddings, self.seen_rows])
        return [np.concatenate([p.ravel() for p in self._dense()])[None], *np.split(rows, BUCKETS // BLOCK)]

    def with_blocks(self, blocks: Sequence[np.ndarray]) -> TextCNN:
        """A model with the contents of ``blocks``."""
        rows = np.concatenate(blocks[1:])
        shapes = [p.shape for p in self._dense()]
        cuts = np.cumsum([p.size for p in self._dense()])[:-1]
        dense = [part.reshape(shape).copy() for part, shape in zip(np.split(blocks[0][0], cuts), shapes)]
        n = len(WIDTHS)
        return TextCNN(rows[:, :SIZE].copy(), dense[:n], dense[n : 2 * n], dense[2 * n], dense[2 * n + 1], dense[2 * n + 2 :],
                       rows[:, SIZE].copy(), self.thresholds.copy())


def portions(texts: Sequence[str | None], most: int = PORTION) -> Iterator[list[str | None]]:
    """The texts in turn, as many at once as ``most`` characters hold, or a single longer one."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text or "") > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text or "")
    if held:
        yield held


class Scorer:
    """Raw scores of whole texts; each word's response to every filter column is worked out once."""

    def __init__(self, model: TextCNN):
        self.model = model
        self.columns = np.concatenate([bank.transpose(1, 0, 2).reshape(SIZE, -1) for bank in model.filters], axis=1)
        self._forget()

    def _forget(self) -> None:
        self.table = WordTable()
        self.responses = np.zeros((len(self.table.features), self.columns.shape[1]), dtype=np.float32)
        # For each function word, in which languages it is one.
        self.table.learn([list(common) for common in _FUNCTION_SETS])
        self.common = np.array([[w in common for common in _FUNCTION_SETS] for w in self.table.known], dtype=np.int64)
        self._respond(0)

    def _respond(self, first: int) -> None:
        while len(self.responses) < len(self.table.known):
            self.responses = np.concatenate([self.responses, np.zeros_like(self.responses)])
        features = self.table.features[first : len(self.table.known)]
        self.responses[first : len(self.table.known)] = self.model.embeddings[features].sum(axis=1) @ self.columns

    def _languages(self, places: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Place in LANGUAGES of the language with most function words in each text, or -1."""
        at = np.flatnonzero(places < len(self.common))
        text = np.searchsorted(ends, at, side="right")
        hits = np.stack([np.bincount(text, weights=here, minlength=len(ends))[: len(ends)] for here in self.common[places[at]].T], axis=1)
        return np.where(hits.any(axis=1), hits.argmax(axis=1), -1)

    def score(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Raw score and language of each text."""
        split = [words_of(t) for t in texts]
        if len(self.table.known) > KNOWN_WORDS:
            self._forget()
        first = len(self.table.known)
        if self.table.learn(split):
            self._respond(first)
        gap = [0] * max(WIDTHS)
        known = self.table.known.__getitem__
        places = np.array([i for words in split for i in (*map(known, words), *gap)])
        ends = np.cumsum([len(words) + len(gap) for words in split])
        starts = np.concatenate([[0], ends[:-1]])
        places = np.append(places, gap)
        pooled, column = [], 0
        for bias, width in zip(self.model.biases, WIDTHS):
            total = 0
            for o in range(width):
                total = total + self.responses[places[o : ends[-1] + o], column : column + FILTERS]
                column += FILTERS
            total[ends[:, None] - np.arange(1, width)] = -np.inf  # these would reach into the next text
            pooled.append(np.maximum.reduceat(total, starts) + bias)
        raw = np.maximum(np.concatenate(pooled, axis=1), 0) @ self.model.output + self.model.offset
        return raw, self._languages(places[: ends[-1]], ends)
