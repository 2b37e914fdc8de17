"""Find text windows that occur more than once in a corpus, wherever they start.

A window is a fixed number of neighbouring units (words or bytes). Its minimiser
is the smallest hash among the short spans inside it, so equal windows have
equal minimisers, and neighbouring windows mostly share one.

1. Every document reports its minimisers. One that occurs once in the corpus
   can't belong to a repeated window, so its windows are settled at once.
2. For the others, neighbouring windows that share a minimiser travel together
   as one packed piece of text to the minimiser's bucket. Equal pieces are
   merged on the way, so a passage with a million copies arrives once per task.
3. Each bucket sorts its windows and returns those to be spared (the first, or
   the only one of its kind). What is suspect and not spared is removed.

A minimiser with more than ``CROWDED`` occurrences is split by a second one. A
short string in very many documents can supply both, so a bucket may still hold
more than ``LARGE_BUCKET`` bytes of different text. No task takes such a bucket:
its windows are counted by a cryptographic digest of their text in an ordinary
aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.arrays import PrefixHash, mix, slices, sliding, split_groups, whole_groups, word_bounds
from chatlake.llm.storage import stored

CROWDED = 20_000
LARGE_BUCKET = 4 << 20
_OTHER_BASE = 0xC2B2AE3D27D4EB4F
_SECOND = np.uint64(0xD6E8FEB86659FD93)

# Takes pieces, their numbers of occurrences, buckets, and first occurrences
# (document, start). Returns the piece and the offset in it of spared windows.
Spare = Callable[..., tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Windows:
    """What a window is: ``length`` units, told apart by spans of ``span`` units."""

    length: int
    span: int
    words: bool

    @property
    def spans(self) -> int:
        return self.length - self.span + 1


class Slice:
    """Units, span hashes and minimisers of some documents."""

    def __init__(self, texts: list[bytes], windows: Windows) -> None:
        if windows.words:
            self.bytes, self.starts, self.ends, self.bounds = word_bounds(texts)
            letters = PrefixHash(self.bytes)
            self.values = mix(letters.spans(self.starts, self.ends))
        else:
            self.bytes = np.frombuffer(b"".join(texts), np.uint8)
            self.bounds = np.cumsum([0, *map(len, texts)])
            self.values = self.bytes
        self.windows = windows
        self.hashes = PrefixHash(self.values)
        self.whole = self._whole_windows(max(0, len(self.values) - windows.length + 1))

    @cached_property
    def grams(self) -> np.ndarray:
        return mix(self.hashes.grams(self.windows.span)) | np.uint64(1)

    @cached_property
    def least(self) -> np.ndarray:
        """Each window's minimiser."""
        return sliding(self.grams, self.windows.spans, np.minimum)

    def _whole_windows(self, n: int) -> np.ndarray:
        """False for windows that run into the next document."""
        whole = np.ones(n, bool)
        for end in self.bounds[1:-1]:
            whole[max(0, end - self.windows.length + 1) : end] = False
        return whole

    def documents(self, units: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, units, side="right") - 1

    def contents(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent 64-bit hashes of the windows ``at``."""
        to = at + self.windows.length
        return self.hashes.spans(at, to), PrefixHash(self.values, _OTHER_BASE).spans(at, to)

    def texts(self, at: np.ndarray) -> Iterator[bytes]:
        """The text of each of the windows ``at``."""
        last = at + self.windows.length
        begin, end = (self.starts[at], self.ends[last - 1]) if self.windows.words else (at, last)
        data = self.bytes.tobytes()
        return (data[a:b] for a, b in zip(begin.tolist(), end.tolist()))

    def minimisers(self) -> np.ndarray:
        """Positions of spans that are the smallest of some whole window."""
        if not len(self.least):
            return np.zeros(0, np.int64)
        margin = np.zeros(self.windows.spans - 1, np.uint64)
        least = np.where(self.whole, self.least, np.uint64(0))
        most = sliding(np.concatenate((margin, least, margin)), self.windows.spans, np.maximum)
        return np.flatnonzero(most == self.grams)

    def buckets(self, crowded: np.ndarray) -> np.ndarray:
        """Each window's bucket: its minimiser, combined with a second if crowded."""
        if not len(crowded) or not len(self.least):
            return self.least
        split = np.isin(self.least, crowded)
        if not split.any():
            return self.least
        second = sliding(mix(self.grams * _SECOND), self.windows.spans, np.minimum)
        return np.where(split, self.least ^ second, self.least)


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def _runs(keys: list[np.ndarray], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of neighbours ``at`` with equal ``keys``."""
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.concatenate(([True], np.diff(at) != 1))
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(at)))


def _minimisers(windows: Windows) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            part = Slice(texts, windows)
            at = part.minimisers()
            owner, value = part.documents(at), part.grams[at]
            order = np.lexsort((value, owner))
            owner, value = owner[order], value[order]
            new = np.ones(len(order), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
            first = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(owner[first])),
                    pa.array(_signed(value[first])),
                    pa.array(np.diff(np.append(first, len(order)))),
                ],
                ["doc_id", "minimiser", "n"],
            )

    return find


def _suspects(part: Slice, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Whole windows whose minimiser occurs elsewhere, and all windows' buckets."""
    repeated = batch.column("minimisers")
    crowded = batch.column("crowded").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    mark = np.zeros(len(part.least), bool)
    for i in range(batch.num_rows):
        own = repeated[i].values
        if own is None or not len(own):
            continue
        low, high = part.bounds[i], max(part.bounds[i], part.bounds[i + 1] - part.windows.length + 1)
        mark[low:high] = np.isin(part.least[low:high], own.to_numpy(zero_copy_only=False).view(np.uint64))
    return np.flatnonzero(mark & part.whole), part.buckets(crowded.view(np.uint64))


def _pieces(windows: Windows) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            part = Slice(texts, windows)
            at, buckets = _suspects(part, batch)
            owner = part.documents(at)
            first, length = _runs([buckets[at], owner], at)
            begin = at[first]
            end = begin + length + windows.length - 1
            data = part.bytes.tobytes()
            if windows.words:
                cuts = zip(part.starts[begin].tolist(), part.ends[end - 1].tolist())
                packed = [b" ".join(data[a:b].split()) for a, b in cuts]
            else:
                packed = [data[a:b] for a, b in zip(begin.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(_signed(buckets[begin])),
                    pa.array(packed, pa.binary()),
                    batch.column("doc_id").take(pa.array(owner[first])),
                    pa.array(begin - part.bounds[owner[first]]),
                ],
                ["bucket", "piece", "doc_id", "start"],
            )

    return cut


def _spared(spare: Spare, windows: Windows) -> Callable:
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in split_groups(whole_groups(batches, "bucket"), "bucket", "piece"):
            doc = table.column("doc_id").to_numpy()
            start = table.column("start").to_numpy()
            pieces = table.column("piece").to_pylist()
            piece, offset = spare(
                Slice(pieces, windows),
                table.column("bucket").to_numpy(),
                table.column("copies").to_numpy(),
                doc,
                start,
            )
            order = np.lexsort((offset, piece))
            piece, offset = piece[order], offset[order]
            first, length = _runs([piece], offset)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc[piece[first]]),
                    pa.array(start[piece[first]] + offset[first]),
                    pa.array(length),
                ],
                ["doc_id", "start", "n"],
            )

    return settle


def _digests(windows: Windows) -> Callable:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, pieces in slices(batches, "piece"):
            part = Slice(pieces, windows)
            at = np.flatnonzero(part.whole)
            piece = part.documents(at)
            digests = [hashlib.blake2b(text, digest_size=20).digest() for text in part.texts(at)]
            start = batch.column("start").to_numpy()[piece] + at - part.bounds[piece]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(digests, pa.binary()),
                    batch.column("copies").take(pa.array(piece)),
                    batch.column("doc_id").take(pa.array(piece)),
                    pa.array(start),
                ],
                ["digest", "copies", "doc_id", "start"],
            )

    return measure


def _large_buckets(pieces: DataFrame, large: int) -> DataFrame:
    """Buckets with more than ``large`` bytes of different pieces."""
    sizes = pieces.select("bucket", F.xxhash64("piece").alias("content"), F.length("piece").alias("size"))
    return stored(
        sizes.distinct().groupBy("bucket").agg(F.sum("size").alias("size")).where(F.col("size") > large)
        .select("bucket"),
        "large-buckets",
    )


def _removal(windows: Windows) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches):
            touched = np.array([x.is_valid for x in batch.column("minimisers")])
            part = Slice(texts, windows) if touched.any() else None
            n_units, n_removed, kept, spans = [], [], [], []
            gone = np.zeros(0, bool)
            if part is not None:
                at, _ = _suspects(part, batch)
                lost = np.zeros(len(part.values) + 1, bool)
                lost[at] = True
                for i, own in enumerate(batch.column("spared")):
                    for piece in own.as_py() or ():
                        begin = part.bounds[i] + piece["start"]
                        lost[begin : begin + piece["n"]] = False
                edge = np.zeros(len(lost) + windows.length, np.int64)
                at = np.flatnonzero(lost)
                edge[at] += 1
                edge[at + windows.length] -= 1
                gone = np.cumsum(edge)[: len(part.values)] > 0
            for i, text in enumerate(texts):
                if part is None or not touched[i]:
                    words = text.split() if windows.words else None
                    n_units.append(len(text) if words is None else len(words))
                    kept.append(text if words is None else b" ".join(words))
                    n_removed.append(0)
                    spans.append([])
                    continue
                low, high = part.bounds[i], part.bounds[i + 1]
                own = gone[low:high]
                edges = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])))).reshape(-1, 2)
                if windows.words:
                    left = [w for w, g in zip(text.split(), own.tolist()) if not g]
                    kept.append(b" ".join(left))
                else:
                    kept.append(part.bytes[low:high][~own].tobytes())
                n_units.append(int(high - low))
                n_removed.append(int(own.sum()))
                spans.append([{"start": int(a), "stop": int(b)} for a, b in edges])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n_units, pa.int64()),
                    pa.array(n_removed, pa.int64()),
                    pa.array(kept, pa.binary()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                ],
                ["doc_id", "n_units", "n_removed", "kept", "removed"],
            )

    return remove


def remove_repeats(
    docs: DataFrame,
    windows: Windows,
    spare: Spare,
    spare_first: bool,
    crowded: int = CROWDED,
    large: int = LARGE_BUCKET,
) -> DataFrame:
    """Remove every unit covered by a suspect window that ``spare`` doesn't spare.

    ``spare_first`` states the same choice for windows counted by digest: the first
    of equal windows is spared, or else only one that has no equal.

    Returns one row per document: doc_id, n_units, n_removed, kept (bytes) and
    removed (spans in units). Null texts are empty. Rows with a null doc_id are
    returned whole and don't count as occurrences; rows that repeat a doc_id
    must repeat its text, and are then treated alike. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    named = texts.where(F.col("doc_id").isNotNull())
    found = stored(
        named.mapInArrow(_minimisers(windows), "doc_id long, minimiser long, n long"), "minimisers"
    )
    repeated = found.groupBy("minimiser").agg(F.sum("n").alias("total")).where("total > 1")
    suspects = stored(
        found.join(repeated, "minimiser")
        .groupBy("doc_id")
        .agg(
            F.collect_set("minimiser").alias("minimisers"),
            F.collect_set(F.when(F.col("total") > crowded, F.col("minimiser"))).alias("crowded"),
        ),
        "suspects",
    )
    def cut(marked: DataFrame) -> DataFrame:
        return named.join(marked, "doc_id").mapInArrow(
            _pieces(windows), "bucket long, piece binary, doc_id long, start long"
        )

    def merged(marked: DataFrame) -> DataFrame:
        return (
            cut(marked)
            .groupBy("bucket", "piece")
            .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first"))
            .select("bucket", "piece", "copies", "first.*")
        )

    split = suspects.where(F.size("crowded") > 0)
    too_large = _large_buckets(cut(split), large)
    any_large = not too_large.isEmpty()
    grouped = merged(suspects)
    if any_large:
        grouped = grouped.join(too_large, "bucket", "left_anti")
    spared = (
        grouped.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_spared(spare, windows), "doc_id long, start long, n long")
    )
    if any_large:
        counted = (
            merged(split)
            .join(too_large, "bucket", "left_semi")
            .mapInArrow(
                _digests(windows), "digest binary, copies long, doc_id long, start long"
            )
            .groupBy("digest")
            .agg(F.sum("copies").alias("total"), F.min(F.struct("doc_id", "start")).alias("first"))
        )
        chosen = counted if spare_first else counted.where("total = 1")
        spared = spared.unionByName(chosen.select("first.*", F.lit(1).cast("long").alias("n")))
    spared = spared.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spared"))
    marks = suspects.join(stored(spared, "spared"), "doc_id", "left")
    return texts.join(marks, "doc_id", "left").mapInArrow(
        _removal(windows),
        "doc_id long, n_units long, n_removed long, kept binary,"
        " removed array<struct<start long, stop long>>",
    )
