"""Packing of tokenized documents into sequences of fixed length.

A grouping genetic algorithm whose genes are whole sequences. Crossover
takes well-filled sequences of one parent into the other, removes the
sequences that hold a document twice, and puts the documents this
displaces back by best fit. Documents are dealt into lots of bounded
size. Several islands evolve each lot in tasks of their own and hand
their best packing to the next island between rounds.
"""

from __future__ import annotations

import functools
import json
import os
import random
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clickmart.llm import text
from clickmart.llm.flow import stored

LOT = 8192
BATCH_BYTES = 12_000_000  # texts whose words are encoded together
MARKS = b"!#$%&*,.:;?"
LETTERS = re.compile("(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+".encode("latin-1")).fullmatch  # a-z and ß to ÿ in UTF-8
PIECES = "number long, doc_id long, piece int, start long, length long, ids_crc32 long"


class Merges:
    """Byte-pair merges of many words at once.

    Words of one length form a matrix. Each turn merges, in every row, the
    first of the pairs that come earliest in the model's list, and hands
    the row on to the words that are one shorter.
    """

    def __init__(self, tokenizer: str):
        model = json.loads(tokenizer)["model"]
        vocabulary, pairs = model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size = max(vocabulary.values()) + 1
        self.keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs])
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        # Hash tables of ever fewer pairs: each holds what the one before had no free slot for.
        self.tables, left = [], np.arange(len(pairs))
        while len(left):
            table = np.full(1 << max(8, (16 * len(left)).bit_length()), len(pairs))
            slot = self._slots(self.keys[left], table)
            table[slot] = left
            self.tables.append(table)
            left = left[table[slot] != left]
        self.keys = np.append(self.keys, -1)
        letter = ByteLevel(add_prefix_space=False, use_regex=False)
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for c in map(chr, range(256)):  # every byte that occurs in the characters that encode() is given
            for byte, sign in zip(c.encode(), letter.pre_tokenize_str(c)[0][0]):
                self.inner[byte], self.last[byte] = vocabulary[sign], vocabulary[sign + model["end_of_word_suffix"]]

    @staticmethod
    def _slots(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
        return (keys * 0x9E3779B97F4A7 >> 20) & (len(table) - 1)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each pair in the list of merges, or the list's length."""
        found = np.full(keys.shape, len(self.merged))
        for table in self.tables:
            place = table[self._slots(keys, table)]
            found = np.where(self.keys[place] == keys, place, found)
        return found

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids (little-endian, 4 bytes each) of words of the letters a-z and ß to ÿ."""
        lengths = np.array([len(w) for w in words], np.int64)
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        out = [b""] * len(words)
        rows, number = np.zeros((0, lengths[0] if len(words) else 0), np.int64), np.zeros(0, np.int64)
        for length in range(rows.shape[1], 0, -1):
            new = order[slice(*np.searchsorted(-lengths, [-length, -length + 1]))]
            letters = np.frombuffer(b"".join([words[n] for n in new.tolist()]), np.uint8).reshape(-1, length)
            rows = np.vstack([rows, np.hstack([self.inner[letters[:, :-1]], self.last[letters[:, -1:]]])])
            number = np.concatenate([number, new])
            first, best = np.zeros(len(rows), np.int64), np.full(len(rows), len(self.merged))
            if length > 1:
                place = self.places(rows[:, :-1] * self.size + rows[:, 1:])
                first = place.argmin(axis=1)
                best = place[np.arange(len(rows)), first]
            done = best == len(self.merged)
            ids = rows[done].astype("<u4").tobytes()
            for i, n in enumerate(number[done].tolist()):
                out[n] = ids[i * 4 * length : (i + 1) * 4 * length]
            rows, number, first, best = rows[~done], number[~done], first[~done], best[~done]
            rows[np.arange(len(rows)), first] = self.merged[best]
            rows = rows[np.arange(length) != first[:, None] + 1].reshape(len(rows), length - 1)
        return out


class TextIds:
    """Token ids of whole texts. The tokenizer splits at white space before
    it merges, so a text's ids are those of its words in a row, and each
    different word of a batch of texts is encoded once."""

    def __init__(self, tokenizer: str):
        self.tokenizer, self.merges = Tokenizer.from_str(tokenizer), Merges(tokenizer)
        self.other = functools.lru_cache(100_000)(self.encode_one)

    def encode_one(self, word: bytes) -> bytes:
        return np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Most words are letters with a few marks at most, which the
        tokenizer lower-cases and splits off."""
        stems = [w.rstrip(MARKS) for w in words]
        lower = b" ".join(stems).decode().lower().encode().split(b" ")
        plain = [LETTERS(w) is not None for w in lower]
        different = list({w for w, p in zip(lower, plain) if p})
        merged = dict(zip(different, self.merges.encode(different)))
        return [
            self.other(word) if not p else merged[low] if len(stem) == len(word) else merged[low] + self.other(word[len(stem) :])
            for word, stem, low, p in zip(words, stems, lower, plain)
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts and ends."""
        data, offsets = text.column_bytes(texts)
        starts, ends, bounds = text.word_bounds(data, offsets)
        if not len(starts):
            return np.zeros(0, "<u4"), np.zeros(len(texts) + 1, np.int64)
        _, first, word = np.unique(text.hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        ids = self.encode_words([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
        lengths = np.array([len(i) // 4 for i in ids])
        at = np.concatenate([[0], np.cumsum(lengths[word])])
        source = np.repeat((np.cumsum(lengths) - lengths)[word] - at[:-1], lengths[word])
        return np.frombuffer(b"".join(ids), "<u4")[source + np.arange(at[-1])], at[bounds]


_loaded: dict[int, TextIds] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize every text, close it with ``end_id``, and cut what is longer
    than ``length`` tokens into pieces: one row per piece, without the ids.
    ``number`` tells apart pieces of repeated rows."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(shared.value.encode())
        if key not in _loaded:
            _loaded[key] = TextIds(shared.value)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for at, texts in text.pieces_of_bytes(batch.column(1), BATCH_BYTES):
                ids, bounds = _loaded[key].encode(texts)
                for doc_id, a, b in zip(batch.column(0).slice(at, len(texts)).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = ids[a:b].tobytes() + end
                    for i, start in enumerate(range(0, len(own), 4 * length)):
                        part = own[start : start + 4 * length]
                        rows.append((number, doc_id, i, start // 4, len(part) // 4, zlib.crc32(part)))
                        number += 1
            if rows:
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["number", "doc_id", "piece", "start", "length", "ids_crc32"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def best_fit(items: Iterable[int], sizes: list[int], bins: list[list[int]], capacity: int) -> None:
    """Put each item in the fullest bin with room for it, or a new one.

    ``full`` marks by bits which amounts of room exist, so the tightest is
    the lowest bit from the item's size on."""
    rooms: dict[int, list[list[int]]] = {}
    free = 0

    def offer(room: int, b: list[int]) -> None:
        nonlocal free
        rooms.setdefault(room, []).append(b)
        free |= 1 << room

    for b in bins:
        offer(capacity - sum(sizes[i] for i in b), b)
    for i in items:
        fits = free >> sizes[i]
        if fits:
            room = sizes[i] + (fits & -fits).bit_length() - 1
            b = rooms[room].pop()
            if not rooms[room]:
                free ^= 1 << room
        else:
            room, b = capacity, []
            bins.append(b)
        b.append(i)
        offer(room - sizes[i], b)


def crossover(a: list[list[int]], b: list[list[int]], sizes: list[int], capacity: int, rng: random.Random) -> list[list[int]]:
    """A copy of ``a`` with some of the best-filled bins of ``b``."""
    filled = sorted(b, key=lambda x: -sum(sizes[i] for i in x))
    best = filled[: max(1, len(filled) // 2)]
    taken = [list(x) for x in rng.sample(best, max(1, len(best) // 3))]
    moved = {i for x in taken for i in x}
    whole, displaced = taken, []
    for x in a:
        if moved.isdisjoint(x):
            whole.append(list(x))
        else:
            displaced += [i for i in x if i not in moved]
    for _ in range(min(3, len(whole) - len(taken))):  # mutation: open a few bins
        displaced += whole.pop(rng.randrange(len(taken), len(whole))) if len(whole) > len(taken) else []
    best_fit(sorted(displaced, key=lambda i: -sizes[i]), sizes, whole, capacity)
    return whole


def evolve(sizes: list[int], capacity: int, start: list[list[list[int]]], seed: int, generations: int, population: int = 12) -> list[list[int]]:
    """The best packing found; stops at the fewest bins that could do."""
    rng = random.Random(seed)
    least = -(-sum(sizes) // capacity)
    fitness = lambda p: (len(p), -sum(sum(sizes[i] for i in b) ** 2 for b in p))
    people = list(start)
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    while len(people) < population and (not people or min(map(len, people)) > least):
        bins: list[list[int]] = []
        best_fit(order, sizes, bins, capacity)
        people.append(bins)
        order = sorted(range(len(sizes)), key=lambda i: -sizes[i] * rng.uniform(0.8, 1.0))
    people.sort(key=fitness)
    for _ in range(generations):
        if len(people[0]) <= least:
            break
        a, b = rng.sample(people, 2)
        people = sorted([*people, crossover(a, b, sizes, capacity, rng)], key=fitness)[:population]
    return people[0]


def _to_bins(plan: np.ndarray) -> list[list[int]]:
    bins: list[list[int]] = [[] for _ in range(int(plan.max()) + 1)]
    for i, b in enumerate(plan.tolist()):
        bins[b].append(i)
    return bins


def _evolve_lots(capacity: int, generations: int, seed: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = [_to_bins(np.frombuffer(p, np.int32)) for p in {row["plan"], row["migrant"]} - {None}]
                own = hash((seed, row["lot"], row["island"]))
                bins = evolve(row["sizes"], capacity, start, own, generations)
                plan = np.zeros(len(row["sizes"]), np.int32)
                for b, items in enumerate(bins):
                    plan[items] = b
                row |= {"plan": plan.tobytes(), "bins": len(bins)}
                del row["migrant"]
                yield pa.RecordBatch.from_pylist([row], pa.schema([
                    ("lot", pa.int64()), ("island", pa.int32()), ("sizes", pa.list_(pa.int32())), ("plan", pa.binary()), ("bins", pa.int32()),
                ]))

    return run


def _places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lot, item, bin, offset) of every item of the chosen packings."""
    for batch in batches:
        for row in batch.to_pylist():
            plan, sizes = np.frombuffer(row["plan"], np.int32), np.array(row["sizes"], np.int64)
            order = np.argsort(plan, kind="stable")
            ends = np.cumsum(sizes[order])
            first = np.searchsorted(plan[order], plan[order])
            offset = np.zeros(len(plan), np.int64)
            offset[order] = ends - sizes[order] - (ends - sizes[order])[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(plan), row["lot"])), pa.array(np.arange(len(plan), dtype=np.int32)), pa.array(plan), pa.array(offset)],
                ["lot", "item", "bin", "offset"],
            )


def pack_documents(
    docs: DataFrame, *, tokenizer_file: str | None = None, length: int = 2048,
    islands: int = 3, rounds: int = 2, generations: int = 30,
) -> DataFrame:
    """Pack all documents (doc_id, text) into few sequences of ``length`` tokens.

    ``tokenizer_file`` defaults to word_bpe_49k.json in TOKENIZER_DIR. Each
    text is closed by the id 0, so a NULL or empty text is one token. Returns
    one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset. Repeated rows are packed as documents of their own.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(token_pieces(docs, tokenizer_file, length))
    whole = pieces.where(F.col("length") == length).select(
        "*", (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rest = pieces.where(F.col("length") < length)
    lots = max(1, -(-rest.count() // LOT))
    rank = F.row_number().over(Window.partitionBy("lot").orderBy("number")) - 1
    dealt = stored(rest.withColumn("lot", F.pmod(F.xxhash64("number"), F.lit(lots))).withColumn("item", rank))
    size = F.transform(F.array_sort(F.collect_list(F.struct("item", "length"))), lambda x: x["length"].cast("int"))
    state = stored(
        dealt.groupBy("lot").agg(size.alias("sizes"))
        .select("lot", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), "sizes", F.lit(None).cast("binary").alias("plan"))
    )
    migrant = F.lit(None).cast("binary")
    for r in range(rounds):
        ready = state.select("lot", "island", "sizes", "plan", migrant.alias("migrant")) if r == 0 else state.drop("bins").join(
            state.select("lot", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("plan").alias("migrant")), ["lot", "island"]
        )
        state = stored(
            ready.repartition(lots * islands, "lot", "island")
            .mapInArrow(_evolve_lots(length, generations, r), "lot long, island int, sizes array<int>, plan binary, bins int")
        )
    best = state.groupBy("lot").agg(F.min_by(F.struct("sizes", "plan"), F.struct("bins", "island")).alias("best"))
    places = best.select("lot", "best.*").mapInArrow(_places, "lot long, item int, bin int, offset long")
    packed = dealt.join(places, ["lot", "item"]).withColumn("sequence_id", F.shiftleft("lot", 32) + F.col("bin"))
    return whole.unionByName(packed.select(*whole.columns)).drop("number")
