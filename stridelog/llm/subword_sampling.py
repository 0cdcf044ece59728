"""SentencePiece encoding with several distinct segmentations of each text.

A text has one segmentation for each path through the lattice of vocabulary
pieces.  Adding Gumbel noise to the log-probabilities of all paths and taking
the k largest draws k paths without replacement.  The search for them is best
first: a sampled path carries the largest value, and every decision on it leaves
a block of paths that turn off there, whose largest value is drawn below the
path's own.  The best block is opened next.  Only the paths that are returned are
ever written out.

The model is a merge table without probabilities, so pieces are weighted by
their rank (Zipf's law).  No piece crosses the start of a word or a line break,
so lattices are built once for each distinct word of many texts.  All random
numbers are hashes of the row's key and the place in the text: a row is sampled
alike in every run and partitioning.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Stands for a SPACE sign in the text itself; it cannot occur in valid text.
LITERAL = "\udfff"
_WORDS = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
# Characters of texts that share the lattices of their words, and of those sampled together.
SHARED = 2_000_000
SLICE = 500_000
# Constants of splitmix64.
STEP, MIX = 0x9E3779B97F4A7C15, ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_64_BITS = 2 ** 64 - 1


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def uniform(keys: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) that depend on the keys and counters alone (splitmix64)."""
    z = counters.astype(np.uint64)
    z += np.uint64(1)
    z *= np.uint64(STEP)
    z += keys
    for shift, factor in MIX:
        z ^= z >> np.uint64(shift)
        z *= np.uint64(factor)
    z ^= z >> np.uint64(31)
    z >>= np.uint64(11)
    return z * 2.0 ** -53


def uniform_number(key: int, counter: int) -> float:
    """The same for one key and counter."""
    z = key + (counter + 1) * STEP & _64_BITS
    for shift, factor in MIX:
        z = (z ^ z >> shift) * factor & _64_BITS
    return ((z ^ z >> 31) >> 11) * 2.0 ** -53


class Vocabulary:
    """Pieces of a model as a trie, with their log-probabilities.

    A node's child by a character stands at the node's ``base`` plus the number of
    the character, if ``parent`` there is the node."""

    def __init__(self, model: str):
        sp = SentencePieceProcessor(model_file=model)
        size = sp.get_piece_size()
        self.byte_ids = {int(sp.id_to_piece(i)[3:5], 16): i for i in range(size) if sp.is_byte(i)}
        self.bytes_of = [b""] * size
        for value, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([value])
        ranks = np.arange(2, size + 2)
        weights = -np.log(ranks) - np.log((1 / ranks).sum())
        self.byte_weight = weights[-1]
        children: list[dict[int, int]] = [{}]  # of each node, by character
        ends: dict[int, tuple[int, float]] = {}
        normal = [i for i in range(size) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        for rank, i in enumerate(normal):
            piece = sp.id_to_piece(i)
            if len(_WORDS.findall(piece)) != 1:
                raise ValueError(f"piece {piece!r} crosses the start of a word")
            self.bytes_of[i] = piece.replace(SPACE, " ").encode()
            node = 0
            for c in piece:
                if (child := children[node].get(ord(c))) is None:
                    child = children[node][ord(c)] = len(children)
                    children.append({})
                node = child
            ends[node] = i, weights[rank]
        chars = Counter(c for several in children for c in several)
        number = {c: n for n, (c, _) in enumerate(chars.most_common(), 1)}
        self.number = np.zeros(0x110000, np.int32)
        self.number[list(number)] = list(number.values())
        # Nodes with several children come first, each behind the one before; the rest fill the gaps.
        taken, place, base = bytearray(len(number) + 2), [0] * len(children), [0] * len(children)
        taken[0] = 1
        several = sorted((n for n, c in enumerate(children) if len(c) > 1), key=lambda n: -len(children[n]))
        for group in several, [n for n, c in enumerate(children) if len(c) == 1]:
            at = 1
            for node in group:
                steps = sorted(map(number.get, children[node]))
                at = taken.index(0, max(at, steps[0]) if len(steps) > 1 else at)
                while any(taken[at - steps[0] + n] for n in steps):
                    at = taken.index(0, at + 1)
                base[node] = at - steps[0]
                for c, child in children[node].items():
                    place[child] = base[node] + number[c]
                    taken[place[child]] = 1
                taken.extend(bytes(max(0, base[node] + steps[-1] + len(number) + 2 - len(taken))))
        size = len(taken)
        self.base, self.parent = np.zeros(size, np.int32), np.full(size + len(number) + 1, -1, np.int32)
        self.base[place] = base
        for node, several in enumerate(children):
            for child in several.values():
                self.parent[place[child]] = place[node]
        self.piece, self.weight = np.full(size, -1, np.int32), np.zeros(size)
        for node, (i, w) in ends.items():
            self.piece[place[node]], self.weight[place[node]] = i, w
        self.spelling = pa.array(self.bytes_of, pa.large_binary())


@lru_cache(maxsize=2)
def vocabulary(model: str) -> Vocabulary:
    return Vocabulary(model)


class Lattice:
    """Pieces that can stand at each character of some words.

    Edges are sorted by the character they start at.  ``chance`` is an edge's
    probability among those of its character, given that the rest of the word is
    sampled too, ``since`` the sum of those before it and ``others`` that of all others."""

    def __init__(self, words: list[str], vocab: Vocabulary):
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.word_end = np.cumsum(lengths)
        self.word_start = self.word_end - lengths
        ends = np.repeat(self.word_end.astype(np.int32), lengths)
        starts, stops, pieces, weights = [], [], [], []
        start = at = np.arange(len(codes), dtype=np.int32)
        node, numbers = np.zeros(len(codes), np.int32), vocab.number[codes]
        while len(at):
            child = vocab.base[node] + numbers[at]
            known = np.flatnonzero(vocab.parent[child] == node)
            start, at, node = start[known], at[known] + 1, child[known]
            piece = vocab.piece[node]
            whole = np.flatnonzero(piece >= 0)
            starts.append(start[whole])
            stops.append(at[whole])
            pieces.append(piece[whole])
            weights.append(vocab.weight[node[whole]])
            more = np.flatnonzero(at < ends[start])
            start, at, node = start[more], at[more], node[more]
        # Characters without a piece are spelled in bytes; -1 marks more than one.
        has_piece = np.zeros(len(codes), bool)
        has_piece[starts[0]] = True
        spelled = np.flatnonzero(~has_piece)
        code = np.where(codes[spelled] == ord(LITERAL), ord(SPACE), codes[spelled])
        size = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        single = np.array([vocab.byte_ids.get(b, -1) for b in range(128)])
        starts.append(spelled.astype(np.int32))
        stops.append(spelled.astype(np.int32) + 1)
        weights.append(size * vocab.byte_weight)
        pieces.append(np.where(size == 1, single[np.minimum(code, 127)], -1).astype(np.int32))
        first = np.concatenate(starts)
        order = np.argsort(first, kind="stable")
        first, self.stop = first[order], np.concatenate(stops)[order]
        self.piece, weight = np.concatenate(pieces)[order], np.concatenate(weights)[order]
        self.codes, self.start = codes, first
        self.first_edge = np.concatenate(([0], np.cumsum(np.bincount(first, minlength=len(codes)))))
        # Log-probability of all ways to finish a word, from its end backwards.
        # What follows a word's last character is the last entry, which stays zero.
        rest = np.zeros(len(codes) + 1)
        left = (ends - np.arange(len(codes)))
        by_left = np.argsort(left.astype(np.min_scalar_type(left.max(initial=0))), kind="stable")
        bounds = np.searchsorted(left[by_left], np.arange(1, int(left.max(initial=0)) + 2))
        is_end = np.zeros(len(codes) + 1, bool)
        is_end[self.word_end] = True
        after = np.where(is_end[self.stop], len(codes), self.stop)
        for a, b in zip(bounds[:-1], bounds[1:]):
            chars = by_left[a:b]
            counts = self.first_edge[chars + 1] - self.first_edge[chars]
            offsets = np.cumsum(counts) - counts
            edges = np.arange(counts.sum()) + np.repeat(self.first_edge[chars] - offsets, counts)
            value = weight[edges] + rest[after[edges]]
            rest[chars] = np.logaddexp.reduceat(value, offsets)
        self.log_chance = weight + rest[after] - rest[first]
        self.chance = np.exp(self.log_chance)
        self.others = np.where((np.diff(self.first_edge) == 1)[first], 0.0, 1.0 - self.chance)
        self.since = np.zeros(len(first))
        self.last_edge = self.first_edge[1:] - 1
        edge, last = self.first_edge[:-1], self.last_edge
        while len(edge):
            more = edge < last
            edge, last = edge[more] + 1, last[more]
            self.since[edge] = self.since[edge - 1] + self.chance[edge - 1]

    def draw(self, char: np.ndarray, u: np.ndarray) -> np.ndarray:
        """An edge at each of the given characters, picked by numbers in [0, 1)."""
        edge = self.last_edge[char]
        early = np.flatnonzero(u < self.since[edge])
        while len(early):
            edge[early] -= 1
            early = early[u[early] < self.since[edge[early]]]
        return edge

    def draw_one(self, char: int, u: float) -> int:
        edge = int(self.last_edge[char])
        while u < self.since[edge]:
            edge -= 1
        return edge


def _sample(lattice: Lattice, word: np.ndarray, place: np.ndarray, key: np.ndarray, size: int) -> np.ndarray:
    """One sampled path through each word; edges stand at the places in the
    text where they start, and -1 elsewhere."""
    out = np.full(size, -1, np.int32)
    char = lattice.word_start[word]
    shift, end = place - char, lattice.word_end[word]
    while len(char):
        edge = lattice.draw(char, uniform(key, char + shift))
        out[char + shift] = edge
        char = lattice.stop[edge]
        open_ = char < end
        char, shift, end, key = char[open_], shift[open_], end[open_], key[open_]
    return out


class _Path:
    """A sampled path with the blocks of paths that turn off it from decision ``since`` on.

    A block's value is kept as exp(-value), which is the parent's plus an
    exponential number over the block's probability."""

    def __init__(self, places: np.ndarray, edges: np.ndarray, since: int, value: float, key: int):
        self.places, self.edges, self.since, self.value, self.key = places, edges, since, value, key
        self.turned: dict[int, list[int]] = {}

    def turn(self, lattice: Lattice, at: int, value: float) -> int:
        """Another edge at decision ``at``, leaving the block to those still unused."""
        char = lattice.start[self.edges[at]]
        used = self.turned.setdefault(at, [int(self.edges[at])])
        edges = np.array([e for e in range(lattice.first_edge[char], lattice.first_edge[char + 1]) if e not in used])
        chance = np.cumsum(lattice.chance[edges])
        u, noise = (uniform_number(self.key, (len(used) + n << 40) + int(self.places[at])) for n in (0, 100))
        edge = int(edges[min(np.searchsorted(chance, u * chance[-1], side="right"), len(edges) - 1)])
        used.append(edge)
        left = float(lattice.chance[edges].sum() - lattice.chance[edge]) if len(edges) > 1 else 0.0
        with np.errstate(over="ignore"):
            self.blocks[at] = value - np.log1p(-noise) * np.exp(-self.before[at]) / left if left > 1e-15 else np.inf
        return edge


def _open_blocks(lattice: Lattice, paths: list[_Path]) -> None:
    """Gives paths of many texts their log-probabilities and the values of their blocks."""
    logs, start = lattice.log_chance[np.concatenate([p.edges for p in paths])], 0
    for p in paths:
        own = logs[start:start + len(p.edges)]
        start += len(own)
        total = own.cumsum()
        p.log_prob = float(total[-1])
        # All blocks further on together have a chance below exp(-45), and noise is never
        # so small that one of them could come next.
        near = 1 + int((-total).searchsorted(45.0))
        p.before = total[:near] - own[:near]
    sizes = [len(p.before) for p in paths]
    others = lattice.others[np.concatenate([p.edges[:n] for p, n in zip(paths, sizes)])]
    places = np.concatenate([p.places[:n] for p, n in zip(paths, sizes)])
    noise = -np.log(1.0 - uniform(np.repeat(np.array([p.key for p in paths], np.uint64), sizes), places + (1 << 52)))
    values = np.repeat([p.value for p in paths], sizes)
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        blocks = np.where(others > 1e-12, values + noise * np.exp(-np.concatenate([p.before for p in paths])) / others, np.inf)
    start = 0
    for p, n in zip(paths, sizes):
        p.blocks = blocks[start:start + n]
        p.blocks[:p.since] = np.inf
        start += n


def _next_path(lattice: Lattice, paths: list[_Path], fresh: np.ndarray, key: int) -> _Path | None:
    """The best path of a text besides the given ones, if there is one.  ``fresh`` is
    a new path through the whole text, which it follows from the next word on."""
    source = min(paths, key=lambda p: p.blocks.min())
    at = int(source.blocks.argmin())
    value = float(source.blocks[at])
    if not np.isfinite(value):
        return None
    place, edge = int(source.places[at]), source.turn(lattice, at, value)
    new_places, new_edges = [place], [edge]
    word_end = lattice.word_end[lattice.word_end.searchsorted(lattice.start[edge], side="right")]
    while (char := lattice.stop[edge]) < word_end:
        place += int(char - lattice.start[edge])
        edge = lattice.draw_one(char, uniform_number(key, place + (1 << 51)))
        new_places.append(place)
        new_edges.append(edge)
    place += int(word_end - lattice.start[edge])
    tail = np.flatnonzero(fresh[place:] >= 0) + place
    return _Path(np.concatenate([source.places[:at], new_places, tail]),
                 np.concatenate([source.edges[:at], new_edges, fresh[tail]]), at + 1, value, key)


def _distinct_paths(lattice: Lattice, samples: list[list[np.ndarray]], keys: list[list[int]]) -> Iterator[list[tuple[np.ndarray, float, float]]]:
    """Edges, log-probability and log inclusion probability of each text's paths.
    ``samples`` holds, for each path to return, a fresh one through every whole text."""
    found = []
    for sample, key in zip(samples[0], keys[0]):
        places = np.flatnonzero(sample >= 0)
        found.append([_Path(places, sample[places], 0, -float(np.log1p(-uniform_number(key, 1 << 50))), key)])
    fresh = [paths[0] for paths in found]
    for several, round_keys in zip(samples[1:], keys[1:]):
        if not fresh:
            break
        _open_blocks(lattice, fresh)
        fresh = []
        for paths, sample, key in zip(found, several, round_keys):
            if path := _next_path(lattice, paths, sample, key):
                paths.append(path)
                fresh.append(path)
    if fresh:
        _open_blocks(lattice, fresh)
    for paths in found:
        # Probability of a value above the largest one left out.
        value = min(float(p.blocks.min()) for p in paths)
        gaps = [p.log_prob + math.log(value) if math.isfinite(value) else math.inf for p in paths]
        yield [(p.edges, p.log_prob, gap if gap < -30 else float(np.log(-np.expm1(-np.exp(min(gap, 50.0))))))
               for p, gap in zip(paths, gaps)]


def _ids(lattice: Lattice, edges: np.ndarray, vocab: Vocabulary) -> np.ndarray:
    ids = lattice.piece[edges]
    if (ids >= 0).all():
        return ids
    out: list[int] = []
    for edge, i in zip(edges.tolist(), ids.tolist()):
        char = chr(lattice.codes[lattice.start[edge]])
        out += [i] if i >= 0 else [vocab.byte_ids[b] for b in (SPACE if char == LITERAL else char).encode()]
    return np.array(out, np.int32)


def sample_texts(texts: list[str | None], keys: np.ndarray, vocab: Vocabulary, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to ``k`` distinct segmentations of each text, best first, as (piece ids,
    log-probability, log inclusion probability).  Null and empty texts have one, without pieces."""
    numbers: dict[str, int] = defaultdict(count().__next__)  # a new word gets the next number
    marked = [SPACE + t.replace(SPACE, LITERAL).replace(" ", SPACE) if t else "" for t in texts]
    word = [np.fromiter(map(numbers.__getitem__, _WORDS.findall(m)), np.int64) for m in marked]
    if not numbers:
        return [[(np.array([], np.int32), 0.0, 0.0)] for _ in texts]
    lattice = Lattice(list(numbers), vocab)
    rounds = [keys.astype(np.uint64) + np.uint64(r * 0xD1342543DE82EF95 % 2 ** 64) for r in range(k)]
    lengths = [len(m) for m in marked]
    return [several for a, b in _slices(lengths, SLICE)
            for several in _sample_slice(lattice, word[a:b], lengths[a:b], [r[a:b] for r in rounds], vocab)]


def _sample_slice(lattice: Lattice, word: list[np.ndarray], sizes: list[int], rounds: list[np.ndarray], vocab: Vocabulary) -> Iterator[list[tuple[np.ndarray, float, float]]]:
    """The segmentations of each text, given as numbers of words and its length with the first SPACE."""
    owner, words = [len(w) for w in word], np.concatenate(word)
    lengths = (lattice.word_end - lattice.word_start)[words]
    places = np.cumsum(lengths) - lengths
    ends = np.cumsum(sizes)
    starts = np.repeat(ends - sizes, owner)
    by_word = np.argsort(words, kind="stable")
    samples = []
    for r in rounds:
        # Random numbers count from the text's own start, wherever it stands in the slice.
        own = np.repeat(r, owner)[by_word] - starts[by_word].astype(np.uint64) * np.uint64(STEP)
        samples.append(_sample(lattice, words[by_word], places[by_word], own, int(ends[-1])))
    full = [(i, b - size, b) for i, (b, size) in enumerate(zip(ends.tolist(), sizes)) if size]
    found = _distinct_paths(lattice, [[s[a:b] for _, a, b in full] for s in samples], [[int(r[i]) for i, _, _ in full] for r in rounds])
    for size in sizes:
        yield [(_ids(lattice, edges, vocab), p, q) for edges, p, q in next(found)] if size else [(np.array([], np.int32), 0.0, 0.0)]


def _slices(lengths: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts with up to so many characters together; a longer text stands alone."""
    start = size = 0
    for i, n in enumerate(lengths):
        if size and size + n > most:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(lengths):
        yield start, len(lengths)


def _encode_batch(batch: pa.RecordBatch, vocab: Vocabulary, samples: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``encode_samples`` for a batch of ids, seeds and texts."""
    ids, seeds, texts = batch.columns
    for a, b in _slices(pc.fill_null(pc.utf8_length(texts), 0).to_pylist(), SHARED):
        found = sample_texts(texts[a:b].to_pylist(), seeds[a:b].to_numpy(), vocab, samples)
        flat = [(a + i, n, *one) for i, several in enumerate(found) for n, one in enumerate(several, 1)]
        rows, number, pieces, log_prob, log_inclusion = zip(*flat)
        rows, offsets = pa.array(rows), np.concatenate(([0], np.cumsum([len(p) for p in pieces]))).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, np.concatenate(pieces))
        yield pa.RecordBatch.from_arrays(
            [ids.take(rows), pa.array(number, pa.int32()), lists, pa.array(log_prob), pa.array(log_inclusion), spells(lists, texts.take(rows), vocab)],
            [batch.schema.names[0], "sample", "pieces", "log_prob", "log_inclusion", "is_exact"])


def encode_samples(docs: DataFrame, model: str | None = None, samples: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, sample, pieces, log_prob, log_inclusion, is_exact): up to ``samples``
    distinct segmentations of every text, numbered from 1, with the logarithms of
    a segmentation's probability and of that to be among the samples.  Every one is
    decoded again, and ``is_exact`` tells whether that gives the text.

    Rows are seeded by ``id_col``, so equal rows are sampled alike.  Texts with
    fewer segmentations return them all; null and empty texts return one without pieces."""
    path = model or default_model()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(path)
        for batch in batches:
            yield from _encode_batch(batch, vocab, samples)

    read = docs.select(F.col(id_col), F.xxhash64(id_col).alias("_seed"), F.col(text_col))
    kind = read.schema[id_col].dataType.simpleString()
    return read.mapInArrow(encode, f"`{id_col}` {kind}, sample int, pieces array<int>, log_prob double, log_inclusion double, is_exact boolean")


def spells(lists: pa.ListArray, texts: pa.Array, vocab: Vocabulary) -> pa.Array:
    """Whether each list of piece ids gives its text, byte for byte; no pieces give a null or empty one."""
    space, nothing = (pa.scalar(b, pa.large_binary()) for b in (b" ", b""))
    spelled = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, vocab.spelling.take(lists.values)), nothing)
    texts = pc.fill_null(texts.cast(pa.large_binary()), nothing)
    return pc.equal(spelled, pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing)))


def decode_pieces(ids: list[int], vocab: Vocabulary) -> str:
    return b"".join(map(vocab.bytes_of.__getitem__, ids))[1:].decode("utf-8", "replace")


def decode(pieces: Column, model: str | None = None) -> Column:
    """The text that a list of piece ids spells; null for null."""
    path = model or default_model()

    def texts(lists: pd.Series) -> pd.Series:
        vocab = vocabulary(path)
        return lists.map(lambda ids: None if ids is None else decode_pieces(ids, vocab))
    return F.pandas_udf(texts, "string")(pieces)
