"""Sampled SentencePiece segmentations without repeats, and their decoding.

A text can be cut into pieces of a vocabulary in very many ways. Each way has a
probability: the product over its pieces, where a piece weighs by its rank in
the vocabulary after Zipf's law. ``sample_segmentations`` draws the ``samples``
segmentations with the largest Gumbel-perturbed log probabilities, which is a
sample without replacement.

The perturbed values are never made for all segmentations. The search is best
first over the lattice of pieces: a set of segmentations with a common start has
one perturbed maximum, the step that leads to the maximum inherits it, and the
other steps from the same place wait with a maximum drawn below it. The best
waiting set gives the next segmentation. Sets are bounded by their exact
probability, which a backward pass over the lattice yields.

Pieces never join characters across the start of a space, so a text is a chain
of units (spaces and the word after them), and the lattice is built once for
each different unit of a batch. All draws are hashes of the row's key, so
reruns and other batch sizes give the same samples.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

BATCH_CHARS = 1 << 18
BLOCK_CHARS = 1 << 15  # what one pass over the lattice works on stays in a core's cache
_SPACE = 0x2581
_LITERAL = 0x110000  # stands for a space mark that is part of the text
_BASE = 0x9E3779B97F4A7C15
_GOLDEN = np.uint64(_BASE)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _stir(value: np.ndarray, key: np.ndarray | int) -> np.ndarray:
    return _scramble((value ^ np.asarray(key, np.uint64)) * _GOLDEN + np.uint64(1))


def _uniform(keys: np.ndarray, number: int) -> np.ndarray:
    """Numbers between 0 and 1, both excluded, that depend on the keys and the number only."""
    return _fraction(_stir(_stir(np.uint64(0), keys), number))


def _fraction(value: np.ndarray) -> np.ndarray:
    return (value >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 + 2.0 ** -54


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Vocabulary:
    """The pieces of a model, found by the hash of their characters."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.vocab_size()
        self.size = size
        self.byte_ids = np.full(256, -1)
        pieces, ids, ranks, spelling = [], [], [], [b""] * size
        for i in range(size):
            text = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.byte_ids[int(text[3:5], 16)] = i
                spelling[i] = bytes([int(text[3:5], 16)])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                pieces.append(text)
                spelling[i] = text.replace(chr(_SPACE), " ").encode("utf-8")
                ids.append(i)
                ranks.append(min(size, max(0.0, -processor.get_score(i))))
        if (self.byte_ids < 0).any():
            raise ValueError("the model needs byte pieces, so that every text can be written")
        self.ends_at_lines = not any("\n" in p and len(p) > 1 for p in pieces)
        self.spelling = np.frombuffer(b"".join(spelling), np.uint8)
        self.spelling_end = np.cumsum([len(s) for s in spelling])
        weight = 1 / (np.array(ranks) + 2)
        self.total = weight.sum()
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        lengths = np.array([len(p) for p in pieces])
        starts = np.cumsum(lengths) - lengths
        sums, down = self.sums(codes)
        # A constant factor per character changes no probability and keeps the sums near 1.
        self.weight = np.exp(np.log(weight / self.total) + 3.0 * lengths)
        # Every start of a piece has an entry too, so that a search can end where no piece goes on.
        piece = np.repeat(np.arange(len(pieces)), lengths)
        upto = np.arange(len(codes)) + 1
        hashes = (sums[upto] - sums[starts[piece]]) * down[starts[piece]]
        whole = upto == (starts + lengths)[piece]
        order = np.lexsort((~whole, hashes))
        order = order[np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0]
        self.hashes, self.piece = hashes[order], np.where(whole, piece, -1)[order]
        self.ids = np.array(ids, np.int32)
        # Tables by the leading bits of the scrambled hash; what collides goes to the next table.
        self.tables, left = [], np.arange(len(order))
        while len(left):
            slot = self.slot(self.hashes[left], len(self.tables))
            _, first = np.unique(slot, return_index=True)
            table = np.full(1 << 18, -1, np.int32)
            table[slot[first]] = left[first]
            self.tables.append(table)
            left = np.delete(left, first)

    @staticmethod
    def slot(hashes: np.ndarray, table: int) -> np.ndarray:
        return ((hashes * np.uint64(0xD6E8FEB86659FD93 + 2 * table)) >> np.uint64(46)).astype(np.int64)

    @staticmethod
    def sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Running sums from which the hash of any stretch follows, and the factors for its start."""
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_scramble(codes.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(codes) + 1)[:-1], out=sums[1:])
        return sums, _powers(pow(_BASE, -1, 1 << 64), len(codes) + 1)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts that lists of pieces stand for; ``ids`` has the lists one after another, ``counts`` their sizes."""
        end = self.spelling_end[ids]
        start = np.where(ids > 0, self.spelling_end[ids - 1], 0)
        ends = np.concatenate([[0], np.cumsum(end - start)])[np.concatenate([[0], np.cumsum(counts)])]
        filled = counts > 0
        # The space that stands before every text is no part of it.
        data = np.delete(self.spelling[_spans(start, end)], ends[:-1][filled])
        ends[1:] -= np.cumsum(filled)
        return pa.StringArray.from_buffers(len(counts), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are the start of a piece, and the number of the piece that each of those is (-1: none)."""
        entry = np.full(len(hashes), -1, np.int32)
        open_ = np.arange(len(hashes))
        for i, table in enumerate(self.tables):
            found = table[self.slot(hashes[open_], i)]
            taken = found >= 0  # an empty slot means that no later table has the hash either
            open_, found = open_[taken], found[taken]
            same = self.hashes[found] == hashes[open_]
            entry[open_[same]] = found[same]
            open_ = open_[~same]
        known = np.flatnonzero(entry >= 0)
        return known, self.piece[entry[known]]


class Lattice:
    """The steps that lead from each place of each unit to a later one, with exact probabilities.

    A place is a character. The steps from ``place`` are the entries from
    ``first[place]`` up to ``first[place + 1]``: ``piece`` is the id, ``reach``
    the number of characters, ``chance`` the probability and ``upto`` the sum of
    the probabilities of the steps from this place so far.
    """

    def __init__(self, codes: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary):
        codes[codes == _SPACE] = _LITERAL
        codes[codes == 32] = _SPACE
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        count = len(codes)
        sums, down = vocabulary.sums(codes)
        room = np.repeat(self.ends, lengths) - np.arange(count)
        single = np.zeros(count, bool)
        at, steps, n = np.arange(count), [], 0
        while len(at):
            n += 1
            known, piece = vocabulary.find((sums[at + n] - sums[at]) * down[at])
            at = at[known]
            hit, piece = at[piece >= 0], piece[piece >= 0]
            steps.append((hit, n, vocabulary.ids[piece], vocabulary.weight[piece]))
            if n == 1:
                single[hit] = True
            at = at[room[at] > n]
        steps.append(self._bytes(codes, np.flatnonzero(~single), vocabulary))
        self.options = np.zeros(count, np.int64)
        for at, *_ in steps:
            self.options[at] += 1
        self.first = np.concatenate([[0], np.cumsum(self.options)])
        self.place = np.repeat(np.arange(count), self.options)
        self.reach, self.piece = np.empty(len(self.place), np.int64), np.empty(len(self.place), np.int32)
        weight = np.empty(len(self.place))
        # Steps come by their length: each goes behind the shorter ones from the same place.
        free = self.first[:-1].copy()
        for at, n, piece, each in steps:
            slot = free[at]
            self.reach[slot], self.piece[slot], weight[slot] = n, piece, each
            free[at] += 1
        self._chances(weight, count)

    def _bytes(self, codes: np.ndarray, missing: np.ndarray, vocabulary: Vocabulary) -> tuple:
        """Characters without a piece are written as their UTF-8 bytes; ids from ``size`` on point to ``spelled``."""
        self.spelled: list[list[int]] = []
        kinds, kind = np.unique(codes[missing], return_inverse=True)
        ids, weights = np.zeros(len(kinds), np.int32), np.zeros(len(kinds))
        for i, code in enumerate(kinds):
            data = chr(_SPACE if code == _LITERAL else code).encode("utf-8")
            weights[i] = np.exp(3.0) * (vocabulary.size * vocabulary.total) ** -float(len(data))
            if len(data) == 1:
                ids[i] = vocabulary.byte_ids[data[0]]
            else:
                ids[i] = vocabulary.size + len(self.spelled)
                self.spelled.append(vocabulary.byte_ids[list(data)].tolist())
        return missing, 1, ids[kind], weights[kind]

    def _chances(self, weight: np.ndarray, count: int) -> None:
        """The probability of each step: stretches between places that no piece crosses do not depend on each other."""
        wide = self.reach > 1
        crossed = np.cumsum(np.bincount(self.place[wide] + 1, minlength=count + 1)
                            - np.bincount(self.place[wide] + self.reach[wide], minlength=count + 1))
        closed = np.flatnonzero(crossed == 0)  # 0 and count are always closed
        sizes = np.diff(closed)
        self.chance = np.empty(len(weight))
        cuts = [0, *(np.flatnonzero(np.diff(closed[:-1] // BLOCK_CHARS)) + 1), len(sizes)]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if begin < end:
                part = slice(self.first[closed[begin]], self.first[closed[end]])
                self.chance[part] = _stretch_chances(
                    sizes[begin:end], self.place[part] - closed[begin], self.reach[part], weight[part])
        options = self.options
        running = np.concatenate([[0.0], np.cumsum(self.chance)])
        self.upto = running[1:] - np.repeat(running[self.first[:-1]], options)
        self.upto[self.first[1:] - 1] = 1.0
        self.log_chance = np.log(self.chance)
        with np.errstate(divide="ignore"):
            others = np.where(options[self.place] > 1, np.maximum(1 - self.chance, 1e-300), 0)
            self.log_others = np.log(others)


def _stretch_chances(sizes: np.ndarray, place: np.ndarray, reach: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Backward sums of weights over stretches of ``sizes`` characters; the share that each step has in its place's sum.

    Places are laid out by their distance from the end of their stretch, longest
    stretches first: those at one distance lie side by side, and so do the places
    that their steps of one length lead to.
    """
    count, longest = sizes.sum(), reach.max()
    rank = np.empty(len(sizes), np.int64)
    rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
    members = np.cumsum(np.bincount(sizes)[::-1])[::-1]  # stretches of at least so many characters
    members[0] = 0
    base = np.cumsum(members) - members
    distance = np.repeat(np.cumsum(sizes), sizes) - np.arange(count)
    entry = (reach - 1) * count + (base[distance] + np.repeat(rank, sizes))[place]
    table = np.zeros((longest, count))
    table.reshape(-1)[entry] = weight
    total = np.empty(count)
    for far in range(1, len(members)):
        at, width = base[far], members[far]
        here = table[:min(far, longest), at:at + width]
        for n in range(1, min(far - 1, longest) + 1):
            here[n - 1] *= total[base[far - n]:base[far - n] + width]
        sums = here[0] + here[1:].sum(axis=0)
        here /= sums
        total[at:at + width] = sums
        if far % 32 == 0:  # only ratios matter to the places before
            for n in range(min(far, longest)):
                total[base[far - n]:base[far - n] + width] /= sums
    return table.reshape(-1)[entry]


@dataclass
class _Path:
    """One segmentation of each text of a batch: its steps in order, text by text."""

    text: np.ndarray
    unit: np.ndarray
    step: np.ndarray
    before: np.ndarray  # log probability of all steps before this one
    tried: np.ndarray  # bit i: the i-th step from this place has been followed
    waiting: np.ndarray  # perturbed maximum of the steps not yet followed


class Sampler:
    """Draws segmentations for a batch of texts, all texts at once."""

    def __init__(self, texts: list[str], keys: np.ndarray, vocabulary: Vocabulary):
        self.count, self.keys = len(texts), keys.astype(np.int64).view(np.uint64)
        codes = np.frombuffer("".join([" " + t if t else "" for t in texts]).encode("utf-32-le"), "<u4")
        lengths = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        begins = np.cumsum(lengths) - lengths
        opens = codes == 32  # a unit opens at a space that follows no other space of its text
        opens[1:] &= codes[:-1] != 32
        opens[begins[lengths > 0]] = True
        if vocabulary.ends_at_lines:  # then line feeds are units too, and lines share more words
            feed = codes == 10
            opens |= feed
            opens[1:] |= feed[:-1]
        start = np.flatnonzero(opens)
        size = np.diff(start, append=len(codes))
        sums, down = vocabulary.sums(codes)
        _, first, self.unit_type = np.unique((sums[start + size] - sums[start]) * down[start],
                                             return_index=True, return_inverse=True)
        self.lattice = Lattice(codes[_spans(start[first], (start + size)[first])], size[first], vocabulary)
        counts = np.bincount(np.searchsorted(begins + lengths, start, side="right"), minlength=self.count)
        self.unit_text = np.repeat(np.arange(self.count), counts)
        within = np.arange(len(self.unit_text)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.unit_keys = _stir(np.uint64(0), _scramble(self.keys[self.unit_text] + within.astype(np.uint64) * _GOLDEN))

    def _walk(self, units: np.ndarray, places: np.ndarray, nth: int) -> tuple[np.ndarray, np.ndarray]:
        """Draw steps from ``places`` to the end of each unit; (unit, step) in text order."""
        lattice = self.lattice
        ends, keys = lattice.ends[self.unit_type[units]], self.unit_keys[units]
        active = np.flatnonzero(places < ends)
        at, ends, keys = places[active], ends[active], keys[active]
        parts, taken = [], np.zeros(len(units), np.int64)
        while len(active):
            draw = _fraction(_stir(keys, len(parts) * 64 + nth))
            step = lattice.first[at]
            more = np.flatnonzero(lattice.upto[step] <= draw)
            while len(more):
                step[more] += 1
                more = more[lattice.upto[step[more]] <= draw[more]]
            parts.append((active, step))
            taken[active] += 1
            at = at + lattice.reach[step]
            going = np.flatnonzero(at < ends)
            active, at, ends, keys = active[going], at[going], ends[going], keys[going]
        begin = np.cumsum(taken) - taken
        steps = np.empty(taken.sum(), np.int64)
        for turn, (which, step) in enumerate(parts):
            # A unit that takes part in a turn has taken part in all turns before.
            steps[begin[which] + turn] = step
        return np.repeat(units, taken), steps

    def _below(self, mass: np.ndarray, bound: np.ndarray, draw: np.ndarray) -> np.ndarray:
        """The perturbed maximum of a set with log probability ``mass``, given that it is below ``bound``."""
        with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
            return np.where(mass > -np.inf, mass - np.log(np.exp(mass - bound) - np.log(draw)), -np.inf)

    def _path(self, unit: np.ndarray, step: np.ndarray, shared: np.ndarray, bound: np.ndarray, nth: int) -> _Path:
        """``shared``: how many leading steps of each text belong to earlier paths, with what waits there."""
        lattice, text = self.lattice, self.unit_text[unit]
        sums = np.concatenate([[0.0], np.cumsum(lattice.log_chance[step])])
        counts = np.bincount(text, minlength=self.count)
        first = np.cumsum(counts) - counts
        before = sums[:-1] - np.repeat(sums[first], counts)
        number = np.arange(len(text)) - np.repeat(first, counts)
        draw = _uniform(np.repeat(self.keys, counts) + number.astype(np.uint64) * _GOLDEN, 64 * nth + 63)
        waiting = self._below(before + lattice.log_others[step], np.repeat(bound, counts), draw)
        waiting[number < np.repeat(shared, counts)] = -np.inf
        return _Path(text, unit, step, before, np.left_shift(1, step - lattice.first[lattice.place[step]]), waiting)

    def draw(self, samples: int) -> Iterator[tuple[np.ndarray, _Path | None, np.ndarray]]:
        """(texts, path, log probability) for each sample; at last the largest value that still waits."""
        everything = np.arange(len(self.unit_type))
        value = -np.log(-np.log(_uniform(self.keys, 62)))
        walked = self._walk(everything, self.lattice.starts[self.unit_type], 0)
        paths = [self._path(*walked, np.zeros(self.count, np.int64), value, 0)]
        alive = np.ones(self.count, bool)
        for nth in range(1, samples + 1):
            path = paths[-1]
            yield alive, path, np.bincount(path.text, self.lattice.log_chance[path.step], self.count)
            best, where = self._next(paths)
            if nth == samples:
                yield alive, None, best
                return
            alive = best > -np.inf
            paths.append(self._branch(paths, alive, best, where, nth))

    def _next(self, paths: list[_Path]) -> tuple[np.ndarray, list[np.ndarray]]:
        """For each text the largest waiting value, and for each path where it has it (-1: not there)."""
        best = np.full(self.count, -np.inf)
        for path in paths:
            np.maximum.at(best, path.text, path.waiting)
        where = []
        for path in paths:
            place = np.full(self.count, -1)
            hit = np.flatnonzero((path.waiting == best[path.text]) & (path.waiting > -np.inf))
            place[path.text[hit]] = hit
            where.append(place)
        return best, where

    def _branch(self, paths: list[_Path], alive: np.ndarray, bound: np.ndarray, where: list[np.ndarray],
                nth: int) -> _Path:
        """Follow the best waiting set of each text: an untried step at its place, then on to the end."""
        lattice = self.lattice
        options = np.arange(lattice.options.max(initial=1))
        kept, shared = [], np.zeros(self.count, np.int64)
        open_unit = np.full(self.count, -1)
        chosen_unit, chosen_place = [], []
        for path, place in zip(paths, where):
            texts = np.flatnonzero(alive & (place >= 0) & (open_unit < 0))
            at = place[texts]
            node = lattice.place[path.step[at]]
            option = np.minimum(lattice.first[node][:, None] + options, len(lattice.chance) - 1)
            chance = np.where(options < lattice.options[node][:, None], lattice.chance[option], 0)
            chance[(path.tried[at][:, None] >> options) & 1 == 1] = 0
            total = np.cumsum(chance, axis=1)
            draw = _uniform(self.keys[texts], 64 * nth + 61) * total[:, -1]
            pick = np.minimum((total <= draw[:, None]).sum(axis=1), lattice.options[node] - 1)
            step = lattice.first[node] + pick
            path.tried[at] |= np.left_shift(1, pick)
            rest = total[:, -1] - chance[np.arange(len(texts)), pick]
            spent = np.bitwise_count(path.tried[at]) >= lattice.options[node]
            mass = np.where(spent, -np.inf, path.before[at] + np.log(np.maximum(rest, 1e-300)))
            path.waiting[at] = self._below(mass, bound[texts], _uniform(self.keys[texts], 64 * nth + 60))
            first = np.searchsorted(path.text, texts)
            shared[texts] = at - first + 1
            index = _spans(first, at)
            kept += [(path.unit[index], path.step[index]), (path.unit[at], step)]
            open_unit[texts] = path.unit[at]
            chosen_unit.append(path.unit[at])
            chosen_place.append(node + lattice.reach[step])
        later = np.flatnonzero(alive[self.unit_text] & (np.arange(len(self.unit_text)) > open_unit[self.unit_text]))
        kept.append(self._walk(np.concatenate([*chosen_unit, later]), np.concatenate(
            [*chosen_place, lattice.starts[self.unit_type[later]]]), nth))
        unit, step = (np.concatenate(c) for c in zip(*kept))
        order = np.argsort(unit * (len(lattice.place) + 1) + step, kind="stable")  # steps ascend with their place
        return self._path(unit[order], step[order], shared, bound, nth)


def _spans(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` up to its ``end``, the end excluded."""
    counts = end - first
    if not counts.sum():
        return np.zeros(0, np.int64)
    ends = np.cumsum(counts)
    return np.arange(ends[-1]) - np.repeat(ends - counts - first, counts)


def _pieces(sampler: Sampler, path: _Path, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts and how many each has, with spelled characters written out."""
    ids = sampler.lattice.piece[path.step]
    text, long = path.text, ids >= vocabulary.size
    if not long.any():
        return ids, np.bincount(text, minlength=sampler.count)
    spelled = sampler.lattice.spelled
    sizes = np.ones(len(ids), np.int64)
    sizes[long] = [len(spelled[i]) for i in ids[long] - vocabulary.size]
    out = np.repeat(ids, sizes)
    out[np.repeat(long, sizes)] = [b for i in ids[long] - vocabulary.size for b in spelled[i]]
    return out, np.bincount(np.repeat(text, sizes), minlength=sampler.count)


def segment(texts: list[str], keys: np.ndarray, vocabulary: Vocabulary, samples: int) -> list[tuple]:
    """(text number, sample number, ids, sizes, log probability, log inclusion) arrays, one entry per sample."""
    sampler = Sampler(texts, keys, vocabulary)
    drawn = list(sampler.draw(samples))
    mark = drawn.pop()[2]
    out = []
    for nth, (alive, path, log_probability) in enumerate(drawn, 1):
        ids, sizes = _pieces(sampler, path, vocabulary)
        which = np.flatnonzero(alive)
        with np.errstate(over="ignore", divide="ignore"):
            # The chance to be among the samples, given the first value that was not drawn.
            gap = np.minimum(log_probability - mark, 700.0)
            inclusion = np.where(gap < -30, gap, np.log(-np.expm1(-np.exp(gap))))
        out.append((which, nth, ids, sizes[which], log_probability[which], inclusion[which]))
    return out


def sample_segmentations(docs: DataFrame, model_file: str, samples: int = 2, id_col: str = "doc_id",
                         text_col: str = "text", seed_cols: Sequence[str] = (), decode: bool = False) -> DataFrame:
    """(id, sample, pieces, log_probability, log_inclusion) for each row and drawn segmentation.

    ``pieces`` are the ids of a SentencePiece model with byte pieces, whose file
    is read where the query is built. Samples of a row differ from each other
    and are numbered by falling perturbed value; a text with fewer ways to be
    written has fewer rows. NULL and empty texts have one row without pieces.
    ``log_inclusion`` is the log of the chance that a sample of this size holds
    the segmentation. Rows with the same id, text and ``seed_cols`` get the same
    samples: with a column that numbers the copies of a row, each copy is drawn
    on its own, so only short texts, which have few likely ways, repeat samples.

    With ``decode`` the text that the pieces stand for is returned as
    ``decoded``. A text is searched as a whole, which takes about 100 bytes of a
    worker's memory for each of its characters.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    id_field = docs.select(id_col).schema[0]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model)
        for batch in batches:
            lengths = pc.utf8_length(batch.column("text")).to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // BATCH_CHARS)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(begin, end - begin)
                texts = part.column("text").to_pylist()
                for which, nth, ids, counts, log_probability, inclusion in segment(
                        texts, part.column("key").to_numpy(), vocabulary, samples):
                    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                    columns = {"id": part.column("id").take(pa.array(which)),
                               "sample": pa.array(np.full(len(which), nth, np.int32)),
                               "pieces": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32))),
                               "log_probability": pa.array(log_probability), "log_inclusion": pa.array(inclusion)}
                    if decode:
                        columns["decoded"] = vocabulary.decode(ids, counts)
                    yield pa.record_batch(columns)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.xxhash64(id_col, text_col, *seed_cols).alias("key"))
    columns = (f"id {id_field.dataType.simpleString()}, sample int, pieces array<int>, log_probability double, "
               "log_inclusion double" + ", decoded string" * decode)
    return rows.mapInArrow(compute, columns).withColumnRenamed("id", id_col)


def decode_pieces(pieces: Column, model_file: str) -> Column:
    """The text that a list of piece ids stands for."""
    with open(model_file, "rb") as file:
        model = file.read()

    @pandas_udf("string")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for rows in batches:
            yield rows.map(lambda ids: None if ids is None else processor.decode(ids.tolist()))

    return compute(pieces)
