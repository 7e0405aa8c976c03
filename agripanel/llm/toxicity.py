"""Score texts for toxicity, disguised words included.

Insults are often written with digits and signs for letters, with spaces between letters or
with letters repeated.  Each such stretch is a noisy copy of an intended word: a lattice of the
letters that each character may stand for is decoded by the Viterbi algorithm under a character
language model of the whole corpus, and the restored text is scored by words and
word beginnings that labelled documents show to be toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.llm.common import held_out, labelled_sample, read_table, store, text_bytes, text_slices

#: Letters that digits and signs stand for.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SIGNS = "".join(map(re.escape, STANDS_FOR))
GAPS = r"[ .\-_*]"
NO_LETTERS = "".join(STANDS_FOR) + " .-_*"
LETTER = r"[^\W\d_]"
EITHER = rf"(?:{LETTER}|[{SIGNS}])"
DISGUISED = re.compile(
    rf"(?<![^\W_])(?<![{SIGNS}])(?:"
    rf"{EITHER}({GAPS})(?:{EITHER}\1)+{EITHER}(?![^\W_])"  # letters apart
    rf"|(?:{LETTER}+[{SIGNS}]|[{SIGNS}]+{LETTER}){EITHER}*"  # signs for letters
    rf"|{LETTER}*({LETTER})\2\2{LETTER}*)"  # letters repeated
)
#: The first two forms for Arrow's search, which has no back-references; these classes hold the same characters as ``LETTER``.
ANY_LETTER, ANY_SIGN = r"\p{L}\p{Nl}\p{No}", "".join(rf"\x{ord(sign):02x}" for sign in STANDS_FOR)
MAY_BE_DISGUISED = (
    rf"[{ANY_LETTER}][{ANY_SIGN}]|[{ANY_SIGN}][{ANY_LETTER}]"
    rf"|(?:^|[^\p{{L}}\p{{N}}])[{ANY_LETTER}{ANY_SIGN}](?:{GAPS}[{ANY_LETTER}{ANY_SIGN}]){{2}}(?:$|[^\p{{L}}\p{{N}}])"
)
#: Lower-cased letters and bytes beyond ASCII; all else parts words.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)
SLICE = 2_000_000
BEGINNINGS = (4, 5, 6)


def _runs(letters: np.ndarray) -> np.ndarray:
    """Each letter with the three before it in its word, as one number; spaces end a word."""
    one, two, three = (np.concatenate([np.full(k, 32, np.uint8), letters])[: len(letters)] for k in (1, 2, 3))
    two = np.where(one == 32, np.uint8(32), two)
    three = np.where(two == 32, np.uint8(32), three)
    runs = np.stack([letters, one, two, three], axis=1).view("<u4").reshape(-1)
    return runs[(letters != 32) | (one != 32)]


@dataclass
class LetterModel:
    """How likely each letter is after the three before it, from exact counts of the whole corpus."""

    runs: np.ndarray  # in ascending order
    until: np.ndarray  # how often all runs before each one occur together
    known: dict[tuple[bytes, bytes], float] = field(default_factory=dict)

    def cost(self, before: bytes, letter: str) -> float:
        """Minus the log-probability of a letter (its UTF-8 bytes) or of the word's end (a space)."""
        total = 0.0
        for byte in letter.encode():
            code = int.from_bytes(before, "big")
            key = (before, bytes([byte]))
            if key not in self.known:
                if len(self.known) > 200_000:
                    self.known.clear()
                first, run, after, last = self.until[np.searchsorted(self.runs, np.array([code << 8, code << 8 | byte, (code << 8 | byte) + 1, code + 1 << 8]))]
                self.known[key] = -float(np.log((after - run + 0.02) / (last - first + 0.02 * 40)))
            total += self.known[key]
            before = before[1:] + bytes([byte])
        return total


def learn_letters(docs: DataFrame, text_column: str = "text") -> LetterModel:
    """Count letter runs over all documents: some ten thousand for each language, however long the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0), SLICE):
                new, often = np.unique(_runs(LETTERS[text_bytes(texts)[0]]), return_counts=True)
                runs, place = np.unique(np.concatenate([runs, new]), return_inverse=True)
                counts = np.bincount(place, weights=np.concatenate([counts, often]), minlength=len(runs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(runs.astype(np.int64)), pa.array(counts)], names=["run", "n"])

    found = docs.select(text_column).mapInArrow(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    order = np.argsort(found["run"].to_numpy())
    return LetterModel(found["run"].to_numpy()[order], np.append(0, np.cumsum(found["n"].to_numpy()[order])))


class Restorer:
    """Replace disguised words by what they most likely stand for."""

    SIGN, DROP, DOUBLE = 0.7, 0.7, 9.0  # costs of reading a sign as a letter, of dropping a repetition and of dropping the second of two
    PART = 1.0  # cost of a new word among letters apart

    def __init__(self, letters: LetterModel):
        self.letters = letters
        self.restored: dict[str, str] = {}

    def restore(self, text: str) -> str:
        return DISGUISED.sub(lambda found: self.decode(found[0]), text.lower())

    def decode(self, word: str) -> str:
        """The best path through the lattice of ``word``; remembered, as disguises recur.

        Signs at the end may be letters ("a$$") or not ("trash!"), so such a word is also given without them.
        """
        if word not in self.restored:
            if len(self.restored) > 100_000:
                self.restored.clear()
            plain = word.rstrip(NO_LETTERS)
            readings = [self._decode(word)] if plain == word else [self.restore(plain), self._decode(word)] if plain else [word]
            self.restored[word] = " ".join(dict.fromkeys(readings))
        return self.restored[word]

    def _decode(self, word: str) -> str:
        characters = [c for c in word if not re.match(GAPS, c)]
        apart = len(characters) < len(word)
        paths: dict[tuple[bytes, str], tuple[float, str]] = {(b"   ", ""): (0.0, "")}
        for place, character in enumerate(characters):
            drop = self.DROP if characters[max(0, place - 2) : place + 3].count(character) > 2 else self.DOUBLE
            options = STANDS_FOR.get(character, character)
            extra = self.SIGN if character in STANDS_FOR else 0.0
            following: dict[tuple[bytes, str], tuple[float, str]] = {}
            if apart and place:
                cost, so_far = min((cost + self.letters.cost(before, " "), so_far) for (before, last), (cost, so_far) in paths.items() if last)
                paths[b"   ", ""] = (cost + self.PART, so_far + " ")
            for (before, last), (cost, so_far) in paths.items():
                steps = [((before, last), cost + drop, so_far)] if last and last in options else []
                for letter in options:
                    state = ((before + letter.encode())[-3:], letter)
                    steps.append((state, cost + extra + self.letters.cost(before, letter), so_far + letter))
                for state, total, spelled in steps:
                    if state not in following or total < following[state][0]:
                        following[state] = (total, spelled)
            paths = following
        return min((cost + self.letters.cost(before, " "), spelled) for (before, _), (cost, spelled) in paths.items())[1]


def disguised_texts(texts: pa.Array) -> np.ndarray:
    """Which lower-case texts may hold a disguised word: a sign beside a letter, a letter three times, or letters apart."""
    raw, bounds = text_bytes(texts)
    low = LETTERS[raw]
    found = np.zeros(len(raw) + 1, np.int64)
    found[1:-2] = (low[:-2] != 32) & (low[:-2] == low[1:-1]) & (low[1:-1] == low[2:]) if len(raw) > 2 else 0
    # Letters beyond ASCII take several bytes each, so whole letters are compared.
    first = np.flatnonzero(raw >= 0xC0)
    width = 2 + (raw[first] >= 0xE0) + (raw[first] >= 0xF0)
    padded = np.append(raw, np.zeros(3, np.uint8)).astype(np.uint32)
    code = sum(np.where(k < width, padded[first + k] << np.uint32(8 * k), 0) for k in range(4))
    thrice = (code[:-2] == code[1:-1]) & (code[1:-1] == code[2:]) & (first[2:] - first[:-2] == 2 * width[:-2])
    found[first[:-2][thrice] + 1] = 1
    marks = np.cumsum(found)
    return (marks[bounds[1:]] > marks[bounds[:-1]]) | pc.match_substring_regex(texts, MAY_BE_DISGUISED).to_numpy(zero_copy_only=False)


def restored_words(texts: pa.Array, restorer: Restorer) -> Iterator[set[bytes]]:
    """The distinct lower-case words of each text after restoring disguised ones."""
    table = LETTERS.tobytes()
    texts = pc.utf8_lower(texts)
    for text, disguised in zip(texts.to_pylist(), disguised_texts(texts), strict=True):
        yield set((restorer.restore(text) if disguised else text).encode().translate(table).split())


def clues_of(words: set[bytes]) -> set[bytes]:
    """The words themselves and, marked by a star, the beginnings of longer ones, which languages with endings need."""
    clues = set(words)
    for n in BEGINNINGS:
        clues.update([word[:n] + b"*" for word in words if len(word) > n])
    return clues


@dataclass
class ToxicityModel:
    """Counts of toxic and other documents for each clue, and how the strongest clues make a score."""

    letters: LetterModel
    clues: dict[bytes, tuple[int, int]]
    share: float
    weights: list[float]

    STRONGEST = 3

    def __post_init__(self):
        """Keep the clues that speak for toxicity, with their log-odds; no others can be among the strongest."""
        self.base = math.log(self.share / (1 - self.share))
        odds = {clue: self.log_odds(*counts) for clue, counts in self.clues.items()}
        self.odds = {clue: value for clue, value in odds.items() if value > self.base}

    def log_odds(self, toxic: int, other: int) -> float:
        p = (toxic + 4 * self.share) / (toxic + other + 4)
        return math.log(p / (1 - p))

    def strengths(self, clues: set[bytes], label: int | None = None) -> list[float]:
        """The log-odds of the strongest clues; with the document's own ``label`` it does not count for itself."""
        found = self.odds.keys() & clues
        if label is None:
            odds = [self.odds[clue] for clue in found]
        else:
            odds = [self.log_odds(toxic - label, other - 1 + label) for toxic, other in map(self.clues.get, found)]
        return sorted([*odds, *[self.base] * self.STRONGEST], reverse=True)[: self.STRONGEST]

    def score(self, clues: set[bytes]) -> float:
        total = sum(w * x for w, x in zip(self.weights, [1.0, *self.strengths(clues)], strict=True))
        return 1 / (1 + math.exp(-min(30.0, max(-30.0, total))))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights (the first is the constant) of a ridge-penalised logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights)), slope)
    return weights


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, most_documents: int = 10_000, id_column: str = "doc_id", text_column: str = "text"
) -> ToxicityModel | None:
    """Learn letters from all ``docs`` and clues from at most ``most_documents`` labelled ones outside the held-out fold.

    None without documents of both labels.
    """
    sc = docs.sparkSession.sparkContext
    letters = learn_letters(docs, text_column)
    shared = sc.broadcast(letters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(0), SLICE):
                clues = [list(clues_of(words)) for words in restored_words(texts, restorer)]
                yield pa.RecordBatch.from_arrays([pa.array(clues, pa.list_(pa.binary())), batch.column(1).slice(at, len(texts))], names=["clues", "label"])
                at += len(texts)

    sample = labelled_sample(docs, labels, "toxic", most_documents, id_column, text_column)
    sample = store(sample.mapInArrow(run, "clues array<binary>, label int"), "clues")
    sizes = {label: n for label, n in sample.groupBy("label").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return None
    shown = sample.select(F.explode("clues").alias("clue"), "label")
    often = shown.where("label = 1").groupBy("clue").count().where("count >= 3").select("clue")
    counted = shown.join(often, "clue").groupBy("clue").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    clues = {bytes(clue): (toxic, n - toxic) for clue, toxic, n in counted.collect()}  # as many as ``most_documents`` can show
    model = ToxicityModel(letters, clues, sizes[1] / (sizes[0] + sizes[1]), [0.0] * (ToxicityModel.STRONGEST + 1))
    given = sc.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(1).to_pylist()
            rows = [given.value.strengths(set(clues), label) for clues, label in zip(batch.column(0).to_pylist(), known, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], names=["x", "label"])

    weighed = sample.mapInArrow(weigh, "x array<double>, label int").toArrow()
    model.weights = fit_logistic(np.array(weighed["x"].to_pylist()), weighed["label"].to_numpy()).tolist()
    return model


def toxicity_scorer(spark: SparkSession, model: ToxicityModel | None) -> Callable[[Column], Column]:
    """The column function that gives whole texts a score from 0 to 1; null texts count as empty.

    Without a model nothing is known against any text and all score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer = Restorer(shared.value.letters) if shared.value else None
        for batch in batches:
            if restorer is None:
                yield pa.array(np.zeros(len(batch)))
                continue
            yield pa.array([shared.value.score(clues_of(words)) for texts in text_slices(batch, SLICE) for words in restored_words(texts, restorer)], pa.float64())

    return score


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, and which documents the model could not learn from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    score = toxicity_scorer(spark, learn_toxicity(docs, read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
