"""SentencePiece BPE encoding with seeded merge dropout.

Candidate merges wait in an agenda, best score first. Each one that comes
up is skipped with a given chance, drawn by a hash of the document's key,
the place of the unit (about a word) in the text and the turn of the merge.
So a word varies from place to place, and one key always gives the same ids.
All segmentations decode to the same text. With a chance of 0 the result is
the model's own.

What a unit becomes depends on the turns skipped alone. Results are
remembered by unit and skipped turns, which changes no draw.
"""

from __future__ import annotations

import bisect
import heapq
import re
import zlib
from collections.abc import Collection, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.text import mix, pieces

SPACE = "▁"
CACHED = 1_000_000  # segmentations remembered
SHORT = 40  # characters up to which units are merged many at a time
_ROWS = 8_192
_BLOCK = 1 << 20  # characters of text held in units at once
# No piece has a space after another character, a line feed, or a comma or full stop after a letter.
_UNIT = re.compile(r" *[^ \n.,]*[A-Za-zÀ-ÖØ-öø-ÿ](?=[.,])| *[^ \n]+|\n| +")


class MergeDropout:
    """Encoder for one model; the key of a text seeds its draws."""

    def __init__(self, model: bytes, dropout: float):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.none = sp.get_piece_size()
        self.dropout = dropout
        self.ids: dict[str, int] = {}
        self.bytes, self.text = [b""] * 256, []
        self.scores = np.full(size + 1, np.inf)
        for i in range(size):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i.to_bytes(4, "little")
                self.text.append(bytes([int(piece[3:5], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i):
                self.text.append(b"")
            else:
                self.ids[piece], self.scores[i] = i, -sp.get_score(i)
                self.text.append(piece.replace(SPACE, " ").encode())
        self.score = {piece: float(self.scores[i]) for piece, i in self.ids.items()}
        self.of_char = np.full(0x110000, size, np.int32)
        pairs = {}
        for piece, i in self.ids.items():
            if len(piece) == 1 and piece != SPACE:
                self.of_char[ord(piece)] = i
            for cut in range(1, len(piece)):
                a, b = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a * (size + 1) + b] = i
        self.of_char[ord(" ")] = self.ids.get(SPACE, size)
        self.pairs = np.array(sorted(pairs) + [2**62])
        self.merged = np.array([pairs[p] for p in self.pairs[:-1].tolist()] + [size])
        self._forget()

    def _forget(self) -> None:
        """Start without remembered segmentations. Number 0 stands for long units."""
        self.first: dict[str, int] = {}  # unit: its segmentation with no merge skipped
        self.then: dict[int, int] = {}  # segmentation and one more turn skipped: the next segmentation
        self.units, self.skips, self.found = [""], [()], [b""]
        self.turns = np.zeros(1, np.uint8)

    def _until_skip(self, seeds: np.ndarray, n) -> np.ndarray:
        """How many merges are made between the skips ``n`` - 1 and ``n``: as
        many as if each merge were drawn by itself."""
        h = mix(seeds + np.asarray(n, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        chance = ((h >> np.uint64(11)) + np.uint64(1)) * 2.0**-53
        return (np.log(chance) / np.log1p(-min(self.dropout, 1 - 2**-53))).clip(max=2**31).astype(np.int64)

    def segment(self, unit: str, skips: Collection[int] = ()) -> tuple[bytes, int]:
        """Ids of one unit of any length as little-endian 32-bit integers, and
        how many merges had a turn. Those whose turn is in ``skips`` are left out."""
        # SPACE stands for a blank; where the text has it, a line feed keeps it from merging.
        part: list[str | None] = [*unit.replace(SPACE, "\n").replace(" ", SPACE)]
        size, score, push = len(part), self.score.get, heapq.heappush
        left, right = [*range(-1, size - 1)], [*range(1, size + 1)]
        agenda: list[tuple[float, int, int, str]] = []
        for i in range(size - 1):
            merged = part[i] + part[i + 1]
            if (found := score(merged)) is not None:
                agenda.append((found, i, i + 1, merged))
        heapq.heapify(agenda)
        turn = -1
        while agenda:
            _, i, j, merged = heapq.heappop(agenda)
            if right[i] != j or part[i] is None or part[j] is None or part[i] + part[j] != merged:
                continue
            turn += 1
            if turn in skips:
                continue
            part[i], part[j] = merged, None
            before, after = left[i], right[j]
            right[i] = after
            if after < size:
                left[after] = i
                if (found := score(merged + part[after])) is not None:
                    push(agenda, (found, i, after, merged + part[after]))
            if before >= 0 and (found := score(part[before] + merged)) is not None:
                push(agenda, (found, before, i, part[before] + merged))
        ids = []
        for i, p in enumerate(part):
            if p in self.ids:
                ids.append(self.ids[p].to_bytes(4, "little"))
            elif p is not None:  # a character without a piece
                ids += [self.bytes[b] for b in unit[i].encode()]
        return b"".join(ids), turn + 1

    def _merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The piece that each pair of neighbours makes, or ``none``."""
        pair = a.astype(np.int64) * (self.none + 1) + b
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], self.none)

    def segment_short(self, units: list[str], skips: list[tuple[int, ...]]) -> list[tuple[bytes, int]]:
        """What ``segment`` gives for each of many short units. Each has a row
        with the scores of its pairs of neighbours as its agenda, and every
        pass takes the best merge of each row."""
        none, lengths = self.none, np.array([len(u) for u in units])
        n, width = len(units), int(lengths.max())
        inside = np.arange(width) < lengths[:, None]
        # Two more columns stand for the ends of a unit: the last one is left of column 0.
        part = np.full((n, width + 2), none)
        part[:, :width][inside] = self.of_char[np.frombuffer("".join(units).encode("utf-32-le"), "<u4")]
        plain = ~((part[:, :width] == none) & inside).any(axis=1)
        left = np.tile(np.arange(-1, width + 1), (n, 1))
        right = left + 2
        merged = np.full((n, width + 2), none)
        merged[:, :width] = self._merge(part[:, :width], part[:, 1 : width + 1])
        score = self.scores[merged]
        skipped = np.zeros((n, 3 * width), bool)  # a unit has fewer turns than that
        skipped[np.repeat(np.arange(n), [*map(len, skips)]), np.fromiter(chain(*skips), np.int64)] = True
        rows, turn, turns = np.flatnonzero(plain), 0, np.zeros(n, np.int64)
        while len(rows):
            at = (score if len(rows) == n else score[rows]).argmin(axis=1)
            more = score[rows, at] < np.inf
            rows, at = rows[more], at[more]
            out = skipped[rows, turn]
            score[rows[out], at[out]] = np.inf
            r, i = rows[~out], at[~out]
            new = merged[r, i]
            turn += 1
            turns[rows] = turn
            j, before = right[r, i], left[r, i]
            after = right[r, j]
            part[r, i], part[r, j], score[r, j] = new, none, np.inf
            right[r, i], left[r, after] = after, i
            for place, a, b in ((i, new, part[r, after]), (before, part[r, before], new)):
                merged[r, place] = found = self._merge(a, b)
                score[r, place] = self.scores[found]
        whole = part[:, :width] != none
        ids = part[:, :width][whole].astype("<i4").tobytes()
        ends = (4 * whole.sum(axis=1).cumsum()).tolist()
        found = [(ids[a:b], t) for a, b, t in zip([0, *ends], ends, turns.tolist())]
        for i in np.flatnonzero(~plain).tolist():
            found[i] = self.segment(units[i], skips[i])
        return found

    def _learn(self, units: list[str], skips: list[tuple[int, ...]]) -> range:
        """Segment short units, sorted by length, and remember them; returns their numbers."""
        known, turns = len(self.found), [self.turns]
        for i in range(0, len(units), _ROWS):
            ids, n = zip(*self.segment_short(units[i : i + _ROWS], skips[i : i + _ROWS]))
            self.found += ids
            turns.append(np.array(n, np.uint8))
        self.units += units
        self.skips += skips
        self.turns = np.concatenate(turns)
        return range(known, len(self.found))

    def _drop(self, number: np.ndarray, seeds: np.ndarray) -> None:
        """Replace segmentations without skips by those with the skips drawn."""
        at, n = np.arange(len(number)), 0
        turn = self._until_skip(seeds, 0)
        while True:
            more = turn < self.turns[number[at]]
            at, turn, n = at[more], turn[more], n + 1
            if not len(at):
                return
            steps, of = np.unique(number[at] << 8 | turn, return_inverse=True)
            steps = steps.tolist()
            new = sorted((s for s in steps if s not in self.then), key=lambda s: len(self.units[s >> 8]))
            skips = [(*self.skips[s >> 8], s & 255) for s in new]
            self.then.update(zip(new, self._learn([self.units[s >> 8] for s in new], skips)))
            number[at] = np.array([self.then[s] for s in steps])[of]
            turn = turn + 1 + self._until_skip(seeds[at], n)

    def encode_all(self, texts: list[str], keys: list[int]) -> Iterator[bytes]:
        """Ids of each text under its key. New units are segmented together, a
        block of texts at a time."""
        ends = np.cumsum([len(t) for t in texts]) // _BLOCK
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if len(self.found) > CACHED:
                self._forget()
            parts = [_UNIT.findall(" " + t) for t in texts[a:b]]
            units, sizes = [*chain(*parts)], np.array([*map(len, parts)], np.int64)
            stops = sizes.cumsum()
            new = sorted(set(units).difference(self.first), key=len)
            short = bisect.bisect_right(new, SHORT, key=len)
            self.first.update(zip(new[:short], self._learn(new[:short], [()] * short)))
            self.first.update(dict.fromkeys(new[short:], 0))
            number = np.fromiter(map(self.first.__getitem__, units), np.int64, len(units))
            if self.dropout:
                place = np.arange(len(units)) - np.repeat(stops - sizes, sizes)
                seeds = mix(np.repeat(mix(np.array(keys[a:b], np.int64).view(np.uint64)), sizes) + place.astype(np.uint64))
                self._drop(number, seeds)
            ids = [*map(self.found.__getitem__, number.tolist())]
            for i in np.flatnonzero(number == 0).tolist():
                turns = np.arange(3 * len(units[i]) if self.dropout else 0)
                skips = (self._until_skip(seeds[i], turns) + 1).cumsum() - 1 if self.dropout else turns
                ids[i], _ = self.segment(units[i], {*skips[skips < len(turns)].tolist()})
            for unit in new[short:]:  # long units are not worth their memory
                del self.first[unit]
            for size, stop in zip(sizes.tolist(), stops.tolist()):
                yield b"".join(ids[stop - size : stop])

    def encode(self, text: str, key: int = 0) -> bytes:
        return next(self.encode_all([text], [key]))

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids))[1:].decode()


_encoders: dict[tuple[int, float], MergeDropout] = {}


def encode_documents(docs: DataFrame, model_file: str, *, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Encode every document (doc_id, text) under a key of its own, a hash of
    the document and ``seed``.

    Returns (doc_id, key, ids, n_ids, lossless), one row per input row;
    lossless says whether the ids decode to the text. A NULL text counts as
    empty and gives the id of a single blank. Repeated rows are encoded alike.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = (zlib.crc32(shared.value), dropout)
        if name not in _encoders:
            _encoders[name] = MergeDropout(shared.value, dropout)
        encoder = _encoders[name]
        for batch in batches:
            keys = batch.column(1).to_pylist()
            for first, part in pieces(batch.column(2)):
                texts = part.to_pylist()
                found = list(encoder.encode_all(texts, keys[first : first + len(texts)]))
                good = [encoder.decode(np.frombuffer(ids, "<i4").tolist()) == text for ids, text in zip(found, texts)]
                n = np.array([len(ids) // 4 for ids in found])
                offsets = pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32))
                ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), batch.column(1).slice(first, len(part)), ids, pa.array(n), pa.array(good)],
                    ["doc_id", "key", "ids", "n_ids", "lossless"],
                )

    key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")
    rows = docs.select("doc_id", key, F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, key long, ids array<int>, n_ids long, lossless boolean")
