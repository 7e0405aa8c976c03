"""Find stretches in which a text repeats the same words over and over, and cut them to one turn.

A run is a stretch of at least ``LEAST_TURNS`` turns of its smallest period that no neighbouring word
extends.  Word ids are compressed by Re-Pair: pairs of neighbours are replaced by new symbols,
frequent pairs first, until each piece of text is one symbol.  Every run crosses the boundary between
the two halves of the smallest symbol that covers it, so runs are looked for once for each distinct
symbol, only across that boundary, and then copied to all places the symbol stands for.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agripanel.llm.common import text_slices
from agripanel.llm.shingles import mix

LEAST_LENGTH = 6
LEAST_TURNS = 4
SLICE = 2_000_000
WORDS_AT_ONCE = 100_000
RUNS = "runs array<struct<start: long, length: long, period: long>>"
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def number_words(text: bytes, first: int) -> tuple[np.ndarray, list[bytes]]:
    """The id of each word of a text, counted from ``first`` on, and the distinct words in order of their ids."""
    numbers: dict[bytes, int] = {}
    parts, at = [np.empty(0, np.int64)], 0
    while at < len(text):  # a long text goes part by part, cut between words
        stop = at + SLICE
        while stop < len(text) and text[stop] not in b" \t\n\r\v\f":
            stop += 1
        words = text[at:stop].split()
        numbers.update(zip(dict.fromkeys(w for w in words if w not in numbers), count(first + len(numbers))))
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        at = stop
    return np.concatenate(parts), list(numbers)


def repeated_pieces(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions, piece of each) of the words that can lie in a run.

    Each two neighbours in a run stand side by side at least ``LEAST_TURNS`` - 1 times in their text.
    The text falls into pieces where they don't, and pieces of fewer than ``LEAST_LENGTH`` words hold no run.
    """
    if len(words) < LEAST_LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pairs = words[:-1] * (words.max() + 1) + words[1:]
    _, kind, often = np.unique(pairs, return_inverse=True, return_counts=True)
    cut = (often[kind] < LEAST_TURNS - 1) | (text[1:] != text[:-1])
    piece = np.append(0, np.cumsum(cut))
    kept = np.flatnonzero(np.bincount(piece)[piece] >= LEAST_LENGTH)
    return kept, piece[kept]


def pair_up(words: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair ``words`` until each piece is one symbol.

    Returns one (start, middle, end) for each new symbol, where it stands for these words, and one
    (symbol, start) for each place at which it stands.  In every turn, a pair is replaced wherever it is at least as
    frequent as the pairs that overlap it; a pair that stands once is never part of a frequent symbol.
    """
    symbols, starts, ends = words.copy(), np.arange(len(words)), np.arange(1, len(words) + 1)
    first_new = known = int(words.max(initial=-1)) + 1
    rules, places = [np.empty((0, 3), np.int64)], [np.empty((0, 2), np.int64)]
    while True:
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        if not len(inner):
            return np.concatenate(rules), np.concatenate(places)
        pairs, kind, often = np.unique(symbols[inner] * known + symbols[inner + 1], return_inverse=True, return_counts=True)
        rank = np.empty(len(pairs), np.int64)
        rank[np.lexsort((mix(pairs.view(np.uint64)), often))] = np.arange(len(pairs))
        ranks = np.full(len(symbols) + 1, -1)
        ranks[inner + 1] = rank[kind]
        peaks = np.flatnonzero((ranks[1:-1] >= ranks[:-2]) & (ranks[1:-1] >= ranks[2:]) & (ranks[1:-1] >= 0))
        # Neighbouring peaks are one pair of equal symbols, as in "a a a a": every second one is replaced.
        opens = np.append(True, np.diff(peaks) != 1)
        peaks = peaks[(np.arange(len(peaks)) - np.flatnonzero(opens)[np.cumsum(opens) - 1]) % 2 == 0]

        chosen = ranks[peaks + 1]
        used = np.zeros(len(pairs), bool)
        used[chosen] = True
        new = (np.cumsum(used) - 1)[chosen]
        rule = np.empty((int(used.sum()), 3), np.int64)
        rule[new] = np.stack([starts[peaks], ends[peaks], ends[peaks + 1]], axis=1)
        rules.append(rule)
        places.append(np.stack([new + known - first_new, starts[peaks]], axis=1))
        symbols[peaks], ends[peaks] = new + known, ends[peaks + 1]
        known += len(rule)
        left = np.ones(len(symbols), bool)
        left[peaks + 1] = False
        symbols, starts, ends, piece = symbols[left], starts[left], ends[left], piece[left]


def agreeing(words: np.ndarray, one: np.ndarray, other: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """For each pair of positions, how many words in a row are equal from there on (``step`` 1) or back (-1), up to ``most``."""
    equal = np.zeros(len(one), np.int64)
    going, width = np.flatnonzero(most > 0), 1
    while len(going):
        ahead = equal[going, None] + np.arange(width)
        inside = ahead < most[going, None]
        ahead = np.where(inside, ahead, 0) * step
        differ = ~inside | (words[one[going, None] + ahead] != words[other[going, None] + ahead])
        stop = differ.any(axis=1)
        equal[going] += np.where(stop, differ.argmax(axis=1), width)
        going = going[~stop]
        width = max(1, min(2 * width, 1024, 1_000_000 // max(1, len(going))))
    return equal


def crossing_runs(words: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """(symbol, start, end, period) of each run that crosses the middle of a symbol's words, as far as it lies in them.

    At least two turns of such a run lie on one side of the middle, so its period shows there as two equal
    stretches in a row.  Hashes find them, words confirm them; the shortest come first and rule out their multiples.
    """
    size = len(words)
    powers = np.cumprod(np.append(np.uint64(1), np.full(size, FACTOR)))
    sums = np.append(np.uint64(0), np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * powers[:-1]))
    order = np.argsort(words, kind="stable")
    keys, place = words[order] * size + order, np.empty(size, np.int64)
    place[order] = np.arange(size)

    start, middle, end = rules.T
    right = np.searchsorted(keys, words[middle] * size + middle + (end - middle) // 2, side="right") - place[middle] - 1
    left = place[middle - 1] - np.searchsorted(keys, words[middle - 1] * size + middle - 1 - (middle - start) // 2)
    found = []
    for side, many in ((1, right), (-1, left)):
        at = 0
        totals = np.cumsum(many)
        while at < len(rules):  # so many candidates at a time
            stop = max(at + 1, int(np.searchsorted(totals, (totals[at - 1] if at else 0) + 4_000_000, side="right")))
            rule = np.repeat(np.arange(at, stop), many[at:stop])
            nth = np.arange(len(rule)) - np.repeat(np.cumsum(many[at:stop]) - many[at:stop], many[at:stop]) + 1
            anchor = middle[rule] - (side < 0)
            period = np.abs(order[place[anchor] + side * nth] - anchor)
            a = middle[rule] - np.where(side > 0, 0, 2 * period)
            twice = (sums[a + period] - sums[a]) * powers[period] == sums[a + 2 * period] - sums[a + period]
            rule, period = rule[twice], period[twice]
            while len(rule):
                first = np.append(True, rule[1:] != rule[:-1])
                r, p = rule[first], period[first]
                a = middle[r] - (0 if side > 0 else 2 * p)
                stretch_end = a + p + agreeing(words, a, a + p, end[r] - a - p, 1)
                stretch_start = a - agreeing(words, a - 1, a + p - 1, a - start[r], -1)
                found.append(np.stack([r, stretch_start, stretch_end, p], axis=1))
                reach = (stretch_end - middle[r] if side > 0 else middle[r] - stretch_start)[np.cumsum(first) - 1]
                open_still = ~first & (2 * period > reach)
                rule, period = rule[open_still], period[open_still]
            at = stop
    runs = np.concatenate(found) if found else np.empty((0, 4), np.int64)
    return runs[runs[:, 2] - runs[:, 1] >= np.maximum(LEAST_LENGTH, LEAST_TURNS * runs[:, 3])]


def all_places(runs: np.ndarray, rules: np.ndarray, places: np.ndarray) -> np.ndarray:
    """(start, end, period) of each symbol's runs at every place where the symbol stands."""
    places = places[np.isin(places[:, 0], runs[:, 0])]
    places = places[np.argsort(places[:, 0], kind="stable")]
    begin, stop = np.searchsorted(places[:, 0], runs[:, 0]), np.searchsorted(places[:, 0], runs[:, 0], side="right")
    many = stop - begin
    run = np.repeat(runs, many, axis=0)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(many) - many, many)
    moved = places[np.repeat(begin, many) + nth, 1] - rules[run[:, 0], 0]
    return np.stack([run[:, 1] + moved, run[:, 2] + moved, run[:, 3]], axis=1)


def longest_only(runs: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) that lie in no longer one of the same period, by start, then period."""
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    if len(runs):
        lane = runs[:, 2] * (runs[:, 1].max() + 1)  # keeps the periods apart
        before = np.append(-1, np.maximum.accumulate(runs[:, 1] + lane)[:-1])
        runs = runs[runs[:, 1] + lane > before]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """(start, end, period) of all runs in the numbered words of several texts; ``text`` says whose each word is."""
    kept, piece = repeated_pieces(words, text)
    if not len(kept):
        return np.empty((0, 3), np.int64)
    rules, places = pair_up(words[kept], piece)
    runs = longest_only(all_places(crossing_runs(words[kept], rules), rules, places))
    return np.stack([kept[runs[:, 0]], kept[runs[:, 1] - 1] + 1, runs[:, 2]], axis=1)


def _joined(ids: np.ndarray, names: list[bytes], first: int) -> bytes:
    parts = (ids[at : at + WORDS_AT_ONCE] - first for at in range(0, len(ids), WORDS_AT_ONCE))
    return b" ".join(b" ".join(map(names.__getitem__, part.tolist())) for part in parts)


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return doc_id, ``runs`` (start, length and period in words, by start, then period) and ``collapsed`` for every row.

    ``collapsed`` holds the text's words, parted by single spaces, without those that any run repeats after its
    first turn.  Null texts and texts without words have no runs and collapse to an empty text; rows with the
    same id are all returned.  A very long text is worked on alone and takes about 150 bytes of memory for each word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1), SLICE):
                numbered, firsts, first = [], [], 0
                for text in texts.cast(pa.large_binary()).to_pylist():
                    numbered.append(number_words(text, first))
                    firsts.append(first)
                    first += len(numbered[-1][1])
                sizes = np.array([len(ids) for ids, _ in numbered])
                bounds = np.append(0, np.cumsum(sizes))
                words = np.concatenate([ids for ids, _ in numbered])
                runs = find_runs(words, np.repeat(np.arange(len(sizes)), sizes))
                again = np.zeros(len(words) + 1, np.int64)
                np.add.at(again, runs[:, 0] + runs[:, 2], 1)
                np.add.at(again, runs[:, 1], -1)
                kept = np.cumsum(again)[:-1] == 0
                collapsed = [_joined(words[a:b][kept[a:b]], names, k) for a, b, (_, names), k in zip(bounds, bounds[1:], numbered, firsts)]
                owner = np.searchsorted(bounds, runs[:, 0], side="right") - 1
                fields = [runs[:, 0] - bounds[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
                offsets = np.searchsorted(runs[:, 0], bounds).astype(np.int32)
                listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"]))
                ids = batch.column(0).slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([ids, listed, pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])
                at += len(texts)

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(run, f"doc_id long, {RUNS}, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with the most turns, fractions counted exactly; ties go to the smallest start, then period."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.get(runs, 0), better)


def run_digest(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its strongest run, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    return collapse_runs(docs).withColumn("best", strongest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
