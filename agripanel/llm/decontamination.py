"""Find benchmark passages inside documents by multi-pattern search.

Every run of ten consecutive benchmark words is a pattern.  The search works like
Wu and Manber's: a shift table over pairs of words says how far the next possible match
is, so most positions of a clean text are never looked at; where the shift is nought,
the last words select a bucket of patterns, and direct comparison confirms.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.llm.common import read_table, store

#: Upper-case letters become lower-case ones; all else below 0x80 but digits and letters parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
FOUND = "struct<n_words: bigint, n_hit: bigint, spans: array<int>, items: array<string>>"
FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8; none for a null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class WindowSearcher:
    """All windows of ``length`` words of some items; shorter items than that are not for this searcher."""

    SUFFIX = 4

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[list[bytes], int, str | None]]] = defaultdict(list)

    def add(self, words: list[bytes], item: str | None) -> None:
        last = self.length - 1
        for end in range(self.block - 1, len(words)):
            pair = tuple(words[end + 1 - self.block : end + 1])
            shift = max(0, last - end)  # later windows of the same item hold this pair nearer to their end
            self.shifts[pair] = min(shift, self.shifts.get(pair, shift))
            if end >= last:
                self.buckets[tuple(words[max(end + 1 - self.SUFFIX, end - last) : end + 1])].append((words, end, item))

    def search(self, words: list[bytes], found: Callable[[int, int, str | None], None]) -> None:
        """Call ``found(first word, word after the last, item)`` for every occurrence."""
        length, block, shifts, furthest = self.length, self.block, self.shifts, self.length - self.block + 1
        suffix, i, n = min(self.SUFFIX, length), length - 1, len(words)
        while i < n:
            shift = shifts.get(tuple(words[i + 1 - block : i + 1]), furthest)
            if shift:
                i += shift
                continue
            for pattern, end, item in self.buckets.get(tuple(words[i + 1 - suffix : i + 1]), ()):
                if words[i + 1 - length : i + 1] == pattern[end + 1 - length : end + 1]:
                    found(i + 1 - length, i + 1, item)
            i += 1


def searchers(items: list[tuple[str | None, list[bytes]]], window: int) -> list[WindowSearcher]:
    """A searcher for the windows of long items, and one for each length of shorter items."""
    by_length: dict[int, WindowSearcher] = {}
    for item, words in items:
        length = min(window, len(words))
        by_length.setdefault(length, WindowSearcher(length)).add(words, item)
    return list(by_length.values())


def benchmark_blocks(benchmark: DataFrame, window: int, most_words: int) -> Iterator[list[WindowSearcher]]:
    """The benchmark's searchers in blocks of about ``most_words`` words, so that each has a bounded size."""
    block, size = [], 0
    for item, text in benchmark.toLocalIterator():
        if words := words_of(text):
            block.append((item, words))
            size += len(words)
        if size >= most_words:
            yield searchers(block, window)
            block, size = [], 0
    yield searchers(block, window)


def passage_search(block: Broadcast) -> Callable[[Column, Column], Column]:
    """The column function that adds a block's occurrences to those found earlier."""

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        found = [_search(block.value, text.as_py(), before.as_py()) for text, before in zip(texts, earlier, strict=True)]
        return pa.array(found, FOUND_ARROW)

    return search


def find_passages(
    docs: DataFrame, benchmark: DataFrame, column: str, window: int = 10, most_words: int = 500_000,
    text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Add ``column``: what of the benchmark occurs in each text.

    It is a struct of n_words, n_hit (words inside any occurrence), spans (first word, word after the
    last, and so on, merged) and items (sorted ids with an occurring window).  An item of fewer than
    ``window`` words is one window.  Null texts have no words; items without an id mark words but
    are not listed.  A large benchmark is searched block after block, never held whole.
    """
    sc = docs.sparkSession.sparkContext
    items = benchmark.select(F.col(item_column).cast("string"), F.col(item_text_column))
    for number, block in enumerate(benchmark_blocks(items, window, most_words)):
        if number:
            docs = store(docs, "searched")
        search = passage_search(sc.broadcast(block))
        before = F.col(column) if number else F.lit(None).cast(FOUND)
        docs = docs.withColumn(column, search(F.col(text_column), before))
    return docs


def _search(block: list[WindowSearcher], text: str | None, earlier: dict | None) -> dict:
    words = words_of(text)
    spans = list(zip(*[iter(earlier["spans"])] * 2, strict=True)) if earlier else []
    items = set(earlier["items"]) if earlier else set()

    def found(start: int, stop: int, item: str | None) -> None:
        spans.append((start, stop))
        if item is not None:
            items.add(item)

    for searcher in block:
        searcher.search(words, found)
    merged: list[int] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1]:
            merged[-1] = max(merged[-1], stop)
        else:
            merged += (start, stop)
    return {"n_words": len(words), "n_hit": sum(merged[1::2]) - sum(merged[::2]), "spans": merged, "items": sorted(items)}


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and from which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"), "found")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
    )
