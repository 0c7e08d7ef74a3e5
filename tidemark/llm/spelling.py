"""Groups spelling variants: words that one inserted, deleted or replaced letter makes equal.

A word is a point with a coordinate for the count of each letter. One edit changes at most two
counts by one each, so the neighbours of a word lie within an L1 distance of two. K-d trees, one
for each length, split the points by "at least so many of a letter"; a range search leaves out
every box that is further away than the edit allows (one letter more, one less, or both, by the
two lengths). The letters of the few words left are then compared in order.

The upper levels of a length's tree are fitted on a sample and deal the words to cells of bounded
size. A word is sent to its own cell and, as a question, to all cells within reach, where a tree
over the cell's words answers it. Cells whose words all have the same letters are dealt further by hash.

Defined results: null words and those shorter or rarer than asked for are left out; equal words are one word with the sum of
their occurrences; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import LOWER, UPPER, materialised

_U = np.uint64
#: Words in a cell and in a leaf of its tree, sampled words for each cell, and questions answered together.
CELL, LEAF, SAMPLED, _ASKED = 16_384, 32, 64, 4096
#: Letters that words are made of, all of one byte in Latin-1.
LETTERS = "A-Za-zÀ-ÿ"


def words_of(text: Column, shortest: int = 1) -> Column:
    """All runs of letters of a text, at least ``shortest`` long, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """A row of 128 bits per word: "at least 1, 2, 3, 4 of a letter" for a-z, then up to 3 for eight groups of other letters.

    Bits that differ are a lower bound of the L1 distance, as higher counts aren't told apart.
    """
    out = np.zeros((len(letters), 2), _U)
    other = letters >= 128
    groups = [(letters == ord(c), 4) for c in LOWER] + [(other & (letters % 8 == g), 3) for g in range(8)]
    bit = 0
    for where, most in groups:
        count = where.sum(axis=1)
        for least in range(1, most + 1):
            out[:, bit // 64] |= (count >= least).astype(_U) << _U(bit % 64)
            bit += 1
    return out


def _missing(have: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Letters that ``wanted`` has and ``have`` has not."""
    return np.bitwise_count(wanted & ~have).sum(axis=-1, dtype=np.int64)


class Tree:
    """Splits points by the bit nearest to an even split, down to ``leaf`` points. Each node has its box: bits all points have, and any has.

    With ``open_box`` the boxes hold every point that the splits send there, not just those at hand.
    """

    def __init__(self, points: np.ndarray, leaf: float, open_box: bool = False):
        self.order = np.arange(len(points))
        self.nodes: list[list] = []
        todo = [(0, len(points), np.zeros(2, _U), np.full(2, ~_U(0)), -1, 0)]
        while todo:
            start, end, low, high, parent, side = todo.pop()
            rows = self.order[start:end]
            part = points[rows]
            if not open_box and end > start:
                low, high = np.bitwise_and.reduce(part), np.bitwise_or.reduce(part)
            if parent >= 0:
                self.nodes[parent][2 + side] = len(self.nodes)
            at = len(self.nodes)
            self.nodes.append([start, end, -1, -1, low, high, -1])
            if end - start <= leaf:
                continue
            bits = np.unpackbits(part.view(np.uint8), axis=1, bitorder="little")
            share = bits.mean(axis=0)
            bit = int(np.abs(share - 0.5).argmin())
            if not 0 < share[bit] < 1:
                continue
            has = bits[:, bit] == 1
            self.order[start:end] = np.concatenate([rows[~has], rows[has]])
            middle = end - int(has.sum())
            mask = np.zeros(2, _U)
            mask[bit // 64] = _U(1) << _U(bit % 64)
            self.nodes[at][6] = bit
            todo += [(start, middle, low, high & ~mask, at, 0), (middle, end, low | mask, high, at, 1)]

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point belongs to."""
        out, todo = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while todo:
            at, rows = todo.pop()
            bit = self.nodes[at][6]
            if bit < 0:
                out[rows] = at
                continue
            has = (points[rows, bit // 64] >> _U(bit % 64) & _U(1)).astype(bool)
            todo += [(self.nodes[at][2], rows[~has]), (self.nodes[at][3], rows[has])]
        return out

    def reach(self, asked: np.ndarray, more: int, less: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves with the questions that come within ``more`` added and ``less`` dropped letters of their boxes."""
        todo = [(0, np.arange(len(asked)))]
        while todo:
            at, rows = todo.pop()
            _, _, left, right, low, high, _ = self.nodes[at]
            x = asked[rows]
            rows = rows[(_missing(x, low) <= more) & (_missing(high, x) <= less)]
            if len(rows) and left >= 0:
                todo += [(left, rows), (right, rows)]
            elif len(rows):
                yield at, rows


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter, or by one more letter in ``b``."""
    width = a.shape[1]
    same = a == b[:, :width]
    if b.shape[1] == width:
        return same.sum(axis=1) == width - 1
    before = np.where(same.all(axis=1), width, same.argmin(axis=1))
    shifted = (a == b[:, 1:])[:, ::-1]
    after = np.where(shifted.all(axis=1), width, shifted.argmin(axis=1))
    return before + after >= width


def _letters(words: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8).reshape(-1, width)


_CELL_ROW = "length int, cell long, part int, asks boolean, word string, n long"


def _upper_trees(words: DataFrame) -> dict[int, tuple[Tree, dict[int, int]]]:
    """For each length with more than one cell's words: the tree that deals them, and in how many parts a cell comes if not in one."""
    sizes = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().where(F.col("count") > CELL).collect()}
    trees = {}
    for length, size in sizes.items():
        wanted = SAMPLED * -(-size // CELL)
        drawn = F.pmod(F.xxhash64(F.lit("sample"), "word"), F.lit(1 << 40)) < int(min(1, wanted / size) * (1 << 40))
        sample = words.where((F.length("word") == length) & drawn).select("word").toArrow().column("word").combine_chunks()
        tree = Tree(letter_counts(_letters(sample, length)), SAMPLED, open_box=True)
        parts = {at: -(-(node[1] - node[0]) // (2 * SAMPLED)) for at, node in enumerate(tree.nodes) if node[6] < 0 and node[1] - node[0] > 2 * SAMPLED}
        trees[length] = tree, parts
    return trees


def _deal(words: DataFrame) -> DataFrame:
    """Every word as a member of its cell and as a question to all cells of its own and the next length within reach."""
    trees = _upper_trees(words)

    def rows(length, cell, part, asks, taken):
        n = len(taken["word"])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, length), pa.int32()), pa.array(np.broadcast_to(cell, n), pa.int64()), pa.array(np.broadcast_to(part, n), pa.int32()),
             pa.array([asks] * n, pa.bool_()), taken["word"], taken["n"]], names=["length", "cell", "part", "asks", "word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                points, none = None, (None, {})
                if length in trees or length + 1 in trees:
                    points = letter_counts(_letters(own.column("word"), length))
                tree, parts = trees.get(length, none)
                cell = tree.cells(points) if tree else np.zeros(own.num_rows, np.int64)
                dealt = own.column("hash").to_numpy() % np.array([parts.get(c, 1) for c in cell.tolist()], np.int64)
                yield rows(length, cell, dealt, False, own)
                for other, less in ((length, 1), (length + 1, 0)):
                    tree, parts = trees.get(other, none)
                    for at, asking in tree.reach(points, 1, less) if tree else [(0, np.arange(own.num_rows))]:
                        for part in range(parts.get(at, 1)):
                            yield rows(other, at, part, True, own.take(pa.array(asking)))

    hashed = F.pmod(F.xxhash64("word"), F.lit(1 << 31))
    return words.select("word", "n", F.length("word").alias("length"), hashed.alias("hash")).mapInArrow(run, _CELL_ROW)


class _Cell:
    """The words of one cell and their tree."""

    def __init__(self, length: int, words: pa.Array, n: np.ndarray):
        self.length, self.words, self.n = length, words, n
        self.letters = _letters(words, length)
        points = letter_counts(self.letters)
        self.tree = Tree(points, LEAF)
        self.points = points[self.tree.order]

    def answer(self, words: pa.Array, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Near words of questions of one length, counted from both sides if the question is the shorter word."""
        width = len(words[0].as_py())
        letters, less = _letters(words, width), int(width == self.length)
        points, found = letter_counts(letters), []
        for at, rows in self.tree.reach(points, 1, less):
            start, end = self.tree.nodes[at][:2]
            apart = np.bitwise_count(points[rows, None] ^ self.points[None, start:end]).sum(axis=2, dtype=np.uint8)
            i, j = np.nonzero(apart <= 1 + less)
            i, j = rows[i], self.tree.order[start + j]
            near = one_edit_apart(letters[i], self.letters[j])
            found.append((i[near], j[near]))
        if found:
            i, j = map(np.concatenate, zip(*found))
            yield _tally(i, j, words, self.words, self.n)
            if not less:
                yield _tally(j, i, self.words, words, n)


def _tally(i: np.ndarray, j: np.ndarray, words: pa.Array, others: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    """For each word ``i`` the number of its near words ``j`` and the most frequent of them. ``others`` are sorted."""
    order = np.lexsort((j, -n[j], i))
    i, j = i[order], j[order]
    starts = np.flatnonzero(np.r_[True, i[1:] != i[:-1]]) if len(i) else np.empty(0, np.int64)
    best = j[starts]
    return pa.RecordBatch.from_arrays([words.take(pa.array(i[starts])), pa.array(np.diff(np.r_[starts, len(i)]), pa.int64()), pa.array(n[best], pa.int64()),
                                       others.take(pa.array(best))], names=["word", "near", "form_n", "form"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams cells, each with its words in front and the questions by length behind them."""
    at, held, cell = None, [], None
    for batch in batches:
        lengths, asks = batch.column("length").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        width = pc.utf8_length(batch.column("word")).to_numpy()
        key = np.stack([lengths, batch.column("cell").to_numpy(), batch.column("part").to_numpy(), asks, width])
        starts = np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(axis=0)])
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows]):
            part, here = batch.slice(start, end - start), tuple(key[:3, start])
            if here != at:
                at, held, cell = here, [], None
            if not asks[start]:
                held.append(part.select(["word", "n"]))
                continue
            if held and cell is None:
                members = pa.Table.from_batches(held).combine_chunks()
                cell = _Cell(int(here[0]), members.column("word").combine_chunks(), members.column("n").to_numpy())
            for some in range(0, part.num_rows, _ASKED) if held else ():
                asked = part.slice(some, _ASKED)
                yield from cell.answer(asked.column("word"), asked.column("n").to_numpy())


def _last_forms(forms: DataFrame) -> DataFrame:
    """(form, root): where forms lead that have a form themselves. Each turn doubles the steps taken, and only goes on with open ways."""
    steps = materialised(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = materialised(steps.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_open")))
        steps = further.select("word", "root")
        if further.where("_open").isEmpty():
            return steps


def spelling_forms(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Groups the words in ``words`` (word), one row for each occurrence, that are ``shortest`` letters long and occur ``least`` times.

    Per word: ``n`` occurrences, ``n_near`` words one edit away, ``form``, the most frequent of them if it is at least ``ratio``
    times as frequent (ties to the first in code-point order), with ``form_n`` occurrences, and ``root``, the end of the chain of forms.
    Words may hold the letters of ``LETTERS`` only.
    """
    counted = materialised(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    place = ["length", "cell", "part"]
    dealt = _deal(counted).repartition(*place).sortWithinPartitions(*place, "asks", F.length("word"), "word")
    found = dealt.mapInArrow(_search, "word string, near long, form_n long, form string")
    first = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    best = found.groupBy("word").agg(F.sum("near").alias("n_near"), first.alias("best"))
    frequent = -F.col("best.n") >= F.col("n") * ratio
    formed = materialised(counted.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, -F.col("best.n")).alias("form_n")))
    ways = _last_forms(formed.where("form is not null")).withColumnRenamed("root", "_root")
    return formed.join(ways, "word", "left").select("word", "form", F.coalesce("_root", "word").alias("root"), "n", "n_near", "form_n")
