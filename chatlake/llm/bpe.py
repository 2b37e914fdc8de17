"""Encode texts with a byte-pair vocabulary file, and decode them again.

Words are merged many at a time. Each row of a matrix holds a word's parts, a
second matrix the merge ranks of neighbouring parts. A step finds the smallest
rank in each row, deletes that boundary and looks up the two ranks beside it.
Since every row loses one part, rows with equally many parts stay together.
Scanning takes the square of a word's length, so long words are merged one by
one: a heap gives the smallest rank, and links lead to the neighbouring parts.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from chatlake.llm.arrays import slices

# Distinct chunks between white space whose tokens a task remembers.
MEMORY = 800_000
# Bytes from which a word counts as long.
LONG_WORD = 500
_NEVER = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordBpe:
    """A tokenizer file whose pieces carry a mark at the end of a word.

    ``encode`` and ``decode`` give what the tokenizers library gives for the
    same file without added special tokens.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.normalizer = Tokenizer.from_str(definition).normalizer
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {name.encode(): i.to_bytes(4, "little") for name, i in special.items()}
        names = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.special_pattern = re.compile(b"(" + b"|".join(names) + b")") if names else None
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.names = {i: name for name, i in [*vocab.items(), *special.items()]}
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + end] for c in letters])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], _NEVER), np.append(order, _NEVER)
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        self.rank_of = dict(zip(self.keys.tolist(), self.ranks.tolist()))
        self.known: dict[bytes, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], _NEVER)

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word, as little-endian 32-bit numbers."""
        found: list[bytes] = [b""] * len(words)
        lengths = np.array([len(w) for w in words])
        parts = ranks = None
        rows = np.zeros(0, np.int64)
        for length in sorted(set(lengths.tolist()), reverse=True):
            # Words now being merged shrink until words of the next length join.
            while len(rows) and parts.shape[1] > length:
                parts, ranks, rows = self._step(parts, ranks, rows, found)
            new = np.flatnonzero(lengths == length)
            octets = np.frombuffer(b"".join([words[i] for i in new]), np.uint8).reshape(-1, length)
            fresh = self.inner[octets]
            fresh[:, -1] = self.last[octets[:, -1]]
            fresh_ranks = self._rank(fresh[:, :-1], fresh[:, 1:])
            parts = fresh if not len(rows) else np.concatenate((parts, fresh))
            ranks = fresh_ranks if not len(rows) else np.concatenate((ranks, fresh_ranks))
            rows = np.concatenate((rows, new))
        while len(rows):
            parts, ranks, rows = self._step(parts, ranks, rows, found)
        return found

    def _step(self, parts: np.ndarray, ranks: np.ndarray, rows: np.ndarray, found: list[bytes]):
        """Finish rows without a merge; delete one boundary in each of the others."""
        n, length = parts.shape
        at = ranks.argmin(axis=1) if length > 1 else np.zeros(n, np.int64)
        rank = ranks[np.arange(n), at] if length > 1 else np.full(n, _NEVER)
        done = rank == _NEVER
        if done.any():
            data, width = parts[done].astype("<u4").tobytes(), 4 * length
            for k, row in enumerate(rows[done].tolist()):
                found[row] = data[k * width : (k + 1) * width]
            parts, ranks, rows = parts[~done], ranks[~done], rows[~done]
            at, rank = at[~done], rank[~done]
            if not len(rows):
                return parts, ranks, rows
        n = len(rows)
        each = np.arange(n)
        parts[each, at] = self.merged[rank]
        stay = np.ones((n, length), bool)
        stay[each, at + 1] = False
        parts = parts[stay].reshape(n, length - 1)
        stay = np.ones((n, length - 1), bool)
        stay[each, at] = False
        ranks = ranks[stay].reshape(n, length - 2)
        left, right = np.flatnonzero(at > 0), np.flatnonzero(at < length - 2)
        ranks[left, at[left] - 1] = self._rank(parts[left, at[left] - 1], parts[left, at[left]])
        ranks[right, at[right]] = self._rank(parts[right, at[right]], parts[right, at[right] + 1])
        return parts, ranks, rows

    def _merge_long(self, word: bytes) -> bytes:
        """The token ids of one long word; of equal ranks the leftmost is merged first."""
        octets, n = np.frombuffer(word, np.uint8), len(word)
        ids = self.inner[octets]
        ids[-1] = self.last[octets[-1]]
        ranks = [*self._rank(ids[:-1], ids[1:]).tolist(), _NEVER]
        ids = ids.tolist()
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(rank, at) for at, rank in enumerate(ranks) if rank != _NEVER]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            if ranks[at] != rank:
                continue  # one of the two parts has changed since
            gone = after[at]
            ids[at], ids[gone], ranks[gone] = int(self.merged[rank]), None, _NEVER
            after[at] = after[gone]
            if after[at] < n:
                before[after[at]] = at
            for left in (before[at], at):
                if left < 0:
                    continue
                right = after[left]
                ranks[left] = self.rank_of.get((ids[left] << 32) | ids[right], _NEVER) if right < n else _NEVER
                if ranks[left] != _NEVER:
                    heapq.heappush(heap, (ranks[left], left))
        return np.array([i for i in ids if i is not None], "<u4").tobytes()

    def _learn(self, chunks: list[bytes]) -> None:
        """Remember the tokens of chunks of text without white space.

        No piece of the split pattern holds white space and no character
        composes with it, so a chunk's tokens don't depend on its neighbours.
        """
        plain = [chunk for chunk in chunks if chunk.isalpha()]  # ASCII letters: one piece
        other = [chunk for chunk in chunks if not chunk.isalpha()]
        texts = [
            chunk.decode().lower()
            if chunk.isascii()
            else self.normalizer.normalize_str(chunk.decode("utf-8", "replace"))
            for chunk in other
        ]
        pieces = ["\n".join(self.pattern.findall(text)).encode().split(b"\n") for text in texts]
        words = {*map(bytes.lower, plain), *(word for own in pieces for word in own if word)}
        short = [word for word in words if len(word) < LONG_WORD]
        tokens = dict(zip(short, self._merge(short)))
        tokens |= {word: self._merge_long(word) for word in words if len(word) >= LONG_WORD}
        tokens[b""] = b""
        self.known |= zip(plain, map(tokens.__getitem__, map(bytes.lower, plain)))
        self.known |= zip(other, [b"".join(map(tokens.__getitem__, own)) for own in pieces])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The token ids of UTF-8 texts, each as little-endian 32-bit numbers."""
        parts = [self.special_pattern.split(text) if self.special_pattern else [text] for text in texts]
        split = [[part.split() for part in own[::2]] for own in parts]
        chunks = {chunk for own in split for part in own for chunk in part}
        unknown = [chunk for chunk in chunks if chunk not in self.known]
        if len(self.known) + len(unknown) > MEMORY:
            self.known, unknown = {}, list(chunks)
        self._learn(unknown)
        known = self.known.__getitem__
        encoded = []
        for own, part_chunks in zip(parts, split):
            ids = [b"".join(map(known, chunk)) for chunk in part_chunks]
            # Special tokens stand between the parts.
            marks = [self.special[mark] for mark in own[1::2]] + [b""]
            encoded.append(b"".join([x for pair in zip(ids, marks) for x in pair]))
        return encoded

    def decode(self, ids: bytes) -> str:
        """The tokens' names, joined by spaces: the file names no other decoder."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _loaded(definition: str) -> WordBpe:
    """One encoder per worker process, which keeps its memory between tasks."""
    return WordBpe(definition)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_tokens, ids (little-endian 32-bit numbers) and decoded, per row.

    The vocabulary is read once on the driver and broadcast: its size doesn't
    depend on the data. Null texts count as empty and have no tokens; repeated
    rows are encoded alike; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(definition.value)
        for batch, texts in slices(batches):
            ids = bpe.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([bpe.decode(i) for i in ids], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary, decoded string"
    )
