"""Removal of passages that an earlier document already holds, byte by byte.

A byte goes when some string of ``length`` bytes over it also starts in a
document with a smaller id. A suffix array of the corpus would show this: equal
strings stand side by side in it. Sorting a suffix for every byte would move
each text dozens of times, so the array is thinned without losing a match:

* Of the 16-byte grams in a window of ``length`` bytes the one with the smallest
  hash is the window's anchor. Equal windows have equal anchors, so it is enough
  to compare windows at equal anchors. Neighbouring windows share an anchor and
  form a run of about 17.
* Runs are first compared as wholes, by hashes. Where the whole run stands in an
  earlier document, its windows are settled, and so they are where its anchor
  occurs nowhere else. That leaves mostly the edges of repeated passages.
* The remaining suffixes are range-partitioned by their leading bytes, with
  splitters taken from a sample. Each range is sorted by multikey sort, eight
  bytes at a time within ties, and equal strings find their earliest document.
  Splitters cut between leading grams, so equal strings never lie on both sides.

Documents travel in blocks. A block asks once for a string however many of its
documents hold it, so a passage in a third of all documents does not pile up in
one place; anchors with very many different surroundings are spread by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

BLOCK_BYTES = 4 << 20
RANGE_BYTES = 4 << 20
GRAM = 16
#: More different runs than this at one anchor are spread by window.
CROWDED = 64
SPLITTER_TEXTS = 2_000
_STEP = 1 << 18
_UNIQUE, _EARLIER, _OPEN, _SPREAD = range(4)
_BASE = 0x9E3779B97F4A7C15
_ROWS = "place long, block long, keys binary, more binary, ids binary"


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


@dataclass
class Runs:
    """Runs of windows with a common anchor, in text order."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    gram: np.ndarray
    whole: np.ndarray
    doc: np.ndarray


class Scanner:
    """Finds the runs of a block of texts."""

    def __init__(self, length: int):
        self.length, size = length, _STEP + 2 * length
        self.up, self.down = _powers(_BASE, size + 1), _powers(pow(_BASE, -1, 1 << 64), size + 1)
        self.symbols = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

    def runs(self, data: np.ndarray, doc: np.ndarray) -> Runs:
        """``data`` holds the bytes of all texts, ``doc`` the text that each byte belongs to."""
        parts = [self._part(data, doc, at) for at in range(0, len(data) - self.length + 1, _STEP)]
        columns = zip(*parts) if parts else [np.zeros(0, t) for t in ("i8", "i8", "i8", "u8", "u8", "i8")]
        return Runs(*[np.concatenate(c) if parts else c for c in columns])

    def _part(self, data: np.ndarray, doc: np.ndarray, at: int) -> tuple[np.ndarray, ...]:
        windows = min(_STEP, len(data) - self.length - at + 1)
        piece = data[at:at + windows + self.length - 1]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(self.symbols[piece] * self.up[:len(piece)], out=sums[1:])
        grams = _scramble((sums[GRAM:] - sums[:-GRAM]) * self.down[:len(piece) - GRAM + 1])
        # The low bits carry the position: the minimum also tells where it is, the leftmost of equals.
        low = np.uint64((1 << 20) - 1)
        least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        span, width = 1, self.length - GRAM + 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        anchor = (least & low).astype(np.int64)
        owner = doc[at:at + windows]
        inside = owner == doc[at + self.length - 1:at + self.length - 1 + windows]
        cut = np.flatnonzero((anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])) + 1
        first, last = np.concatenate([[0], cut]), np.concatenate([cut, [windows]]) - 1
        first, last = first[inside[first]], last[inside[first]]
        anchor = anchor[first]
        shape = ((anchor - first) * self.length + last - first).astype(np.uint64)
        whole = _scramble((sums[last + self.length] - sums[first]) * self.down[first]) + _scramble(shape + np.uint64(1))
        # Anchors have small hashes; hashed again they spread evenly over the ranges that compare them.
        return (first + at, last + at, anchor + at, _scramble(grams[anchor] + np.uint64(1)), whole,
                owner[first].astype(np.int64))


class Block:
    """The texts of one block by ascending id, and what they have to ask about."""

    def __init__(self, table: pa.Table, scanner: Scanner):
        ids = table["id"].to_numpy()
        texts = [t or b"" for t in table["text"].cast(pa.large_binary()).to_pylist()]
        self.order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.table, self.scanner = table, scanner
        self.ids = ids[self.order]
        self.sizes = np.array([len(texts[i]) for i in self.order], np.int64)
        self.data = np.frombuffer(b"".join(texts[i] for i in self.order), np.uint8)
        self.runs = scanner.runs(self.data, np.repeat(np.arange(len(ids), dtype=np.int32), self.sizes))
        self.run_ids = self.ids[self.runs.doc]
        self._classes()

    def _classes(self) -> None:
        """Equal runs form a class; the first of it has the smallest id of this block."""
        runs = self.runs
        order = np.lexsort((runs.whole, runs.gram))  # stable, and runs are in order of id
        gram, whole = runs.gram[order], runs.whole[order]
        new_gram = np.ones(len(order), bool)
        new_gram[1:] = gram[1:] != gram[:-1]
        new = new_gram.copy()
        new[1:] |= whole[1:] != whole[:-1]
        self.class_of = np.empty(len(order), np.int64)
        self.class_of[order] = np.cumsum(new) - 1
        self.heads = order[new]
        kinds = np.add.reduceat(new, np.flatnonzero(new_gram)) if len(order) else np.zeros(0, int)
        self.crowded = (kinds[np.cumsum(new_gram) - 1] > CROWDED)[new] if len(order) else np.zeros(0, bool)
        # A crowded anchor only announces itself, with 0 for the run.
        leads = new_gram[new]
        self.asked = ~self.crowded | leads

    def questions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        heads = self.heads[self.asked]
        return (self.runs.gram[heads], np.where(self.crowded[self.asked], np.uint64(0), self.runs.whole[heads]),
                self.run_ids[heads])

    def settle(self, answers: np.ndarray) -> None:
        """Take in what is known of each class."""
        state = np.full(len(self.heads), _SPREAD, np.uint8)
        state[self.asked] = answers
        state[self.crowded] = _SPREAD
        self.removed = (state[self.class_of] == _EARLIER) | (self.run_ids > self.run_ids[self.heads][self.class_of])
        self.open = self.heads[state == _OPEN]
        # Runs that repeat the first of their class under the same id share its fate window by window.
        head = self.heads[self.class_of]
        self.followers = np.flatnonzero(~self.removed & (state[self.class_of] >= _OPEN) & (head != np.arange(len(head))))
        spread = self.heads[state == _SPREAD]
        self.single = np.sort(_expand(self.runs.first[spread], self.runs.last[spread]))

    def suffixes(self, splitters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(range, number of windows, ids, bytes, positions) of the windows still to compare, range by range."""
        length, runs = self.scanner.length, self.runs
        doc_of = np.repeat(np.arange(len(self.ids)), self.sizes)
        single = self.single
        if len(single):  # one question for equal windows; positions ascend by id, so the first is the earliest
            rows = sliding_window_view(self.data, length)[single]
            group = equal_rows(rows)
            _, lead, self.single_class = np.unique(group, return_index=True, return_inverse=True)
            single = single[lead]
        self.single_heads = single
        first = np.concatenate([runs.first[self.open], single])
        last = np.concatenate([runs.last[self.open], single])
        key = np.concatenate([runs.anchor[self.open], single])
        if not len(first):
            return
        leading = np.ascontiguousarray(sliding_window_view(self.data, GRAM)[key]).view(f"S{GRAM}").ravel()
        place = np.searchsorted(splitters, leading, side="right") if len(splitters) else np.zeros(len(first), int)
        order = np.argsort(place, kind="stable")
        for which in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
            begin, end = first[which], last[which]
            yield (int(place[which[0]]), (end - begin + 1).astype(np.uint8), self.ids[doc_of[begin]],
                   self.data[_expand(begin, end + length - 1)], _expand(begin, end))

    def removed_bytes(self, splitters: np.ndarray, answers: np.ndarray) -> np.ndarray:
        """Marks the bytes to remove; ``answers`` has a bit for each window of ``suffixes``."""
        length = self.scanner.length
        edges = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(edges, self.runs.first[self.removed], 1)
        np.add.at(edges, self.runs.last[self.removed] + length, -1)
        asked = [positions for *_, positions in self.suffixes(splitters)]
        hit = np.concatenate(asked)[answers.astype(bool)] if asked else np.zeros(0, np.int64)
        if len(self.single):
            # Equal windows of one block: those in documents after the first are repeats as well.
            gone = np.isin(self.single_heads, hit)
            doc_of = np.repeat(np.arange(len(self.ids)), self.sizes)
            own = self.ids[doc_of[self.single]]
            earliest = self.ids[doc_of[self.single_heads]][self.single_class]
            hit = np.concatenate([hit, self.single[gone[self.single_class] | (own > earliest)]])
        marked = np.zeros(len(self.data), bool)
        marked[hit] = True
        leaders = self.heads[self.class_of[self.followers]]
        same = marked[_expand(self.runs.first[leaders], self.runs.last[leaders])]
        hit = np.concatenate([hit, _expand(self.runs.first[self.followers], self.runs.last[self.followers])[same]])
        np.add.at(edges, hit, 1)
        np.add.at(edges, hit + length, -1)
        return np.cumsum(edges[:-1]) > 0


def _expand(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` to its ``last``, one after the other."""
    counts = last - first + 1
    if not len(counts):
        return np.zeros(0, np.int64)
    ends = np.cumsum(counts)
    return np.arange(ends[-1]) - np.repeat(ends - counts - first, counts)


def equal_rows(rows: np.ndarray) -> np.ndarray:
    """A number for each row of bytes, the same for equal rows: multikey sort, eight bytes at a time."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, :rows.shape[1]] = rows
    words = padded.view(">u8")
    group, tied, used = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
    for word in words.T:
        value = word[tied].astype(np.uint64)
        order = np.lexsort((value, group[tied]))
        tied, value = tied[order], value[order]
        before = group[tied]
        new = np.ones(len(tied), bool)
        new[1:] = (before[1:] != before[:-1]) | (value[1:] != value[:-1])
        number = np.cumsum(new)
        group[tied] = used + number
        used += len(tied) + 1
        tied = tied[np.bincount(number)[number] > 1]  # only ties need the next bytes
        if not len(tied):
            break
    return group


def _pack(values: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane, which compresses well in a shuffle."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(cells: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    return [np.ascontiguousarray(np.frombuffer(c, np.uint8).reshape(8, -1).T).view(kind).ravel()
            for c in cells.to_pylist()]


def _rows(rows: list[tuple]) -> pa.Table:
    names = ["place", "block", "keys", "more", "ids"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names=names)


def _answers(table: pa.Table, answers: np.ndarray, sizes: list[int]) -> pa.Table:
    cut = np.split(answers.astype(np.uint8), np.cumsum(sizes)[:-1])
    return pa.table({"place": table["place"], "block": table["block"], "answers": pa.array([a.tobytes() for a in cut], pa.binary())})


def _in_order(table: pa.Table) -> np.ndarray:
    cells = table.sort_by("place")["answers"].to_pylist()
    return np.frombuffer(b"".join(cells), np.uint8)


def _compare_runs(table: pa.Table) -> pa.Table:
    """For each asked run: is it in an earlier document, alone with its anchor, or still open?"""
    grams, wholes, ids = _unpack(table["keys"], "<u8"), _unpack(table["more"], "<u8"), _unpack(table["ids"], "<i8")
    sizes = [len(g) for g in grams]
    gram, whole, doc = np.concatenate(grams), np.concatenate(wholes), np.concatenate(ids)
    order = np.lexsort((doc, whole, gram))
    g, w, d = gram[order], whole[order], doc[order]
    new_gram = np.ones(len(order), bool)
    new_gram[1:] = g[1:] != g[:-1]
    new = new_gram.copy()
    new[1:] |= w[1:] != w[:-1]
    starts = np.flatnonzero(new_gram)
    at = np.cumsum(new_gram) - 1
    kinds = np.add.reduceat(new, starts)[at]
    crowded = (np.logical_or.reduceat(w == 0, starts))[at] | (kinds > CROWDED * CROWDED)
    earliest = d[np.flatnonzero(new)][np.cumsum(new) - 1]
    state = np.where(crowded, _SPREAD, np.where(kinds > 1, _OPEN, _UNIQUE))
    state[(d > earliest) & (w != 0)] = _EARLIER
    answers = np.empty(len(order), np.uint8)
    answers[order] = state
    return _answers(table, answers, sizes)


def _compare_suffixes(table: pa.Table, length: int) -> pa.Table:
    """For each window of a range: does an earlier document hold the same string?"""
    if table["place"][0].as_py() < 0:  # a block's own notes pass through
        return pa.table({"place": table["place"], "block": table["block"], "answers": table["keys"]})
    counts = [np.frombuffer(c, np.uint8).astype(np.int64) for c in table["more"].to_pylist()]
    ids = np.concatenate(_unpack(table["ids"], "<i8"))
    data = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint8)
    count = np.concatenate(counts)
    begin = np.concatenate([[0], np.cumsum(count + length - 1)[:-1]])
    group = equal_rows(sliding_window_view(data, length)[_expand(begin, begin + count - 1)])
    owner = np.repeat(ids, count)
    earliest = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, group, owner)
    return _answers(table, earliest[group] < owner, [int(c.sum()) for c in counts])


def _splitters(texts: DataFrame, scanner: Scanner, ranges: int) -> np.ndarray:
    """Leading bytes that cut the suffixes into about equal ranges, from stretches of sampled texts."""
    middle = F.greatest(F.lit(1), F.floor(F.length("text") / 2).cast("int") - 512)
    stretches = texts.select(F.substring(F.col("text").cast("string"), middle, F.lit(1024)).alias("text"))
    share = min(1.0, SPLITTER_TEXTS / max(1, texts.count()))
    rows = stretches.sample(share, seed=1).collect() if ranges > 1 else []
    texts_ = [(r["text"] or "").encode("utf-8") for r in rows]
    data = np.frombuffer(b"".join(texts_), np.uint8)
    runs = scanner.runs(data, np.repeat(np.arange(len(texts_)), [len(t) for t in texts_]))
    if not len(runs.first):
        return np.zeros(0, f"S{GRAM}")
    leading = np.sort(np.ascontiguousarray(sliding_window_view(data, GRAM)[runs.anchor]).view(f"S{GRAM}").ravel())
    return np.unique(leading[np.arange(1, ranges) * len(leading) // ranges])


def whole_characters(text: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` marks bytes of a UTF-8 text; the result marks all bytes of every character that it touches."""
    leads = (text & 0xC0) != 0x80
    leads[:1] = True
    starts = np.flatnonzero(leads)
    return np.logical_or.reduceat(gone, starts)[np.cumsum(leads) - 1] if len(starts) else gone


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   keep: list[str] | None = None, characters: bool = False) -> DataFrame:
    """One row per document: ``row`` (a struct of the ``keep`` columns), ``id``, ``kept``, ``starts`` and ``ends``.

    ``kept`` has the UTF-8 bytes that stay, ``starts`` and ``ends`` the removed
    spans as byte offsets, the end excluded. With ``characters`` a span that
    begins or ends inside a character takes all of it. Texts are compared as they come in,
    not as they are left. NULL texts count as empty. Rows with equal ids do not
    remove each other's text; a row with a NULL id comes neither before nor
    after any other, so it stays whole and removes nothing.
    """
    if length <= GRAM or length >= 200:
        raise ValueError(f"length must be above {GRAM} and below 200")
    columns = keep if keep is not None else [c for c in docs.columns if c != text_col]
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks, ranges = int(size // BLOCK_BYTES) + 1, int(size // RANGE_BYTES) + 1
    texts = docs.select(row.alias("row"), F.col(id_col).cast("long").alias("id"),
                        F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    splitters = _splitters(texts, Scanner(length), ranges)
    named = texts.where("id IS NOT NULL").withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))

    def ask_runs(table: pa.Table) -> pa.Table:
        gram, whole, ids = Block(table, Scanner(length)).questions()
        place = ((gram >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(place)) + 1
        number = table["block"][0].as_py()
        return _rows([(int(p[0]), number, _pack(g), _pack(w), _pack(i)) for p, g, w, i in zip(
            *[np.split(x, cuts) for x in (place, gram, whole, ids)]) if len(p)])

    def ask_suffixes(table: pa.Table, answers: pa.Table) -> pa.Table:
        block, number, known = Block(table, Scanner(length)), table["block"][0].as_py(), _in_order(answers)
        block.settle(known)
        return _rows([(-1 - number, number, known.tobytes(), b"", b""), *(
            (place, number, data.tobytes(), counts.tobytes(), _pack(ids))
            for place, counts, ids, data, _ in block.suffixes(splitters))])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        block, own = Block(table, Scanner(length)), pa.compute.less(answers["place"], 0)
        block.settle(_in_order(answers.filter(own)))
        gone = block.removed_bytes(splitters, _in_order(answers.filter(pa.compute.invert(own))))
        kept, starts, ends = [], [], []
        for begin, size in zip(np.cumsum(block.sizes) - block.sizes, block.sizes):
            mask = gone[begin:begin + size]
            if characters and mask.any():
                mask = whole_characters(block.data[begin:begin + size], mask)
            edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))
            starts.append(edges[::2])
            ends.append(edges[1::2])
            kept.append(block.data[begin:begin + size][~mask].tobytes())
        rows = table.take(pa.array(block.order))
        return pa.table([rows["row"], rows["id"], pa.array(kept, pa.binary()), pa.array(starts, pa.list_(pa.int64())),
                         pa.array(ends, pa.list_(pa.int64()))], names=["row", "id", "kept", "starts", "ends"])

    answered = "place long, block long, answers binary"
    runs = named.groupBy("block").applyInArrow(ask_runs, _ROWS).groupBy("place").applyInArrow(_compare_runs, answered)
    suffixes = named.groupBy("block").cogroup(runs.groupBy("block")).applyInArrow(ask_suffixes, _ROWS)
    found = suffixes.groupBy("place").applyInArrow(lambda t: _compare_suffixes(t, length), answered)
    spans = ArrayType(LongType())
    out = StructType(texts.select("row", "id", F.col("text").alias("kept")).schema.fields
                     + [StructField("starts", spans), StructField("ends", spans)])
    cleaned = named.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(cut, out)
    none = F.array().cast("array<bigint>")
    return cleaned.unionByName(texts.where("id IS NULL").select(
        "row", "id", F.col("text").alias("kept"), none.alias("starts"), none.alias("ends")))


def without_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                    chars_col: str = "n_chars") -> DataFrame:
    """``docs`` with the repeated passages cut out of the text, all rows and columns in place.

    A character that is repeated in part goes as a whole. The column
    ``chars_col``, if there is one, is counted anew where text was removed.
    """
    cleaned = remove_repeats(docs, length, id_col, text_col, keep=docs.columns, characters=True)
    whole = F.size("starts") == 0
    cleaned = cleaned.withColumn("left", F.col("kept").cast("string"))
    changed = {text_col: F.col("left"), chars_col: F.length("left").cast("long")}
    return cleaned.select(*[
        (F.when(whole, F.col(f"row.`{c}`")).otherwise(changed[c]) if c in changed else F.col(f"row.`{c}`")).alias(c)
        for c in docs.columns])
