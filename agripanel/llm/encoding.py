"""Fast token ids for whole columns of text.

A byte-level BPE vocabulary never merges across the space between two words, so
the ids of a text are those of its pieces put together.  Natural text repeats its
words: each distinct piece goes through the tokenizer once per task, and whole
batches are then assembled with array operations.  Texts whose white space is not
plain (tabs, runs, odd separators) or that name special tokens go through the tokenizer as they are, as do
all texts under a tokenizer of another kind.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

BARE = "\x01"  # marks a piece that no space precedes
MARKS = ".,;:!?%$#&*|)"  # after a word, a run of these is a token group of its own
NOT_PLAIN = (
    r"^[ \n]|[ \n]$|[ \n][ \n]|[\x01\t\v\f\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}"
    r"\x{2000}-\x{200b}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"
)


class TextEncoder:
    """Encode Arrow string arrays to token ids.

    ``most_pieces`` bounds the remembered pieces; beyond it the memory starts afresh.
    The string of a special token inside a text gets that token's id, as in a plain call of the
    tokenizer; with ``special_as_text`` it is encoded as ordinary text, so that no text can forge a control id.
    """

    def __init__(self, tokenizer_path: str, special_as_text: bool = False, most_pieces: int = 400_000):
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.encode_special_tokens = special_as_text
        special = [] if special_as_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.not_plain = "|".join([NOT_PLAIN, *map(re.escape, special)])
        self.model = self.tokenizer.model
        self.most_pieces = most_pieces
        with open(tokenizer_path, encoding="utf-8") as f:
            config = json.load(f)
        splitter = config.get("pre_tokenizer") or {}
        self.by_pieces = (
            config["model"]["type"] == "BPE"
            and config.get("normalizer") is None
            and splitter.get("type") == "ByteLevel"
            and not splitter.get("add_prefix_space")
            and splitter.get("use_regex", True)
        )
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.n_bytes[number] = len(token)  # byte-level vocabularies write each byte as one character
        # Byte-level vocabularies write printable bytes as themselves, the rest from U+0100 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.as_written = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}
        self.space = chr(self.as_written[32])
        self._forget()

    def _forget(self) -> None:
        self.pieces = {"\n": self._ids("\n").tobytes(), BARE: b""}
        self.marks = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, number of ids of each text); null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not len(texts):
            return np.empty(0, "<u4"), np.empty(0, np.int64)
        if not self.by_pieces:
            return self._encode_whole(texts)
        plain = pc.invert(pc.match_substring_regex(texts, self.not_plain)).to_numpy(zero_copy_only=False)
        if plain.all():
            return self._encode_pieces(texts)
        ids, lengths = np.empty(len(texts), object), np.zeros(len(texts), np.int64)
        for chosen, encode in ((plain, self._encode_pieces), (~plain, self._encode_whole)):
            if chosen.any():
                flat, n = encode(texts.filter(pa.array(chosen)))
                ids[chosen] = _split(flat, n)
                lengths[chosen] = n
        return np.concatenate(ids), lengths

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [self._ids(text) for text in texts.to_pylist()]
        return np.concatenate(found), np.array([len(x) for x in found], np.int64)

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        marked = pc.replace_substring(texts, "\n", f" \n {BARE}")
        marked = pc.binary_join_element_wise(pa.scalar(BARE, pa.large_string()), marked, pa.scalar("", pa.large_string()))
        split = pc.split_pattern(marked, " ")
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.pieces) > self.most_pieces:
            self._forget()
        self._learn([p for p in distinct if p not in self.pieces])
        known = [self.pieces[p] for p in distinct]
        flat = np.frombuffer(b"".join(known), "<u4")
        size = np.fromiter(map(len, known), np.int64, len(known)) // 4
        start = np.cumsum(size) - size

        code = coded.indices.to_numpy(zero_copy_only=False)
        n = size[code]
        ends = np.cumsum(n)
        ids = flat[np.repeat(start[code] - (ends - n), n) + np.arange(ends[-1])]
        per_text = np.asarray(split.offsets.to_numpy(zero_copy_only=False), np.int64)
        per_text -= per_text[0]
        bounds = np.concatenate([[0], ends])[per_text]
        return ids, np.diff(bounds)

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces.

        A word with marks after it splits there, so its parts go straight to the BPE
        model; thousands of other pieces go through the tokenizer in one text, whose ids
        are then cut at the pieces' bytes.
        """
        mixed = {" ": [], "\n": []}
        for piece in pieces:
            bare = piece[0] == BARE
            word = piece.rstrip(MARKS)
            if not (word[1:] if bare else word).isalpha():
                mixed["\n" if bare else " "].append(piece)
                continue
            ids = self.pieces.get(word) or self._merge(word[1:] if bare else " " + word)
            if len(word) < len(piece):
                self.pieces[word] = ids
                marks = piece[len(word) :]
                ids += self.marks.get(marks) or self.marks.setdefault(marks, self._merge(marks))
            self.pieces[piece] = ids
        for lead, group in mixed.items():
            skip = lead == "\n"
            for at in range(0, len(group), 2_000):
                some = group[at : at + 2_000]
                text = "".join([lead + (p[1:] if skip else p) for p in some])
                ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
                ends = np.cumsum(pc.binary_length(pa.array(some)).to_numpy(zero_copy_only=False) + (0 if skip else 1))
                cuts = np.concatenate([[0], np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1])
                raw = ids.tobytes()
                for piece, a, b in zip(some, cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                    self.pieces[piece] = raw[4 * (a + skip) : 4 * b]

    def _merge(self, text: str) -> bytes:
        if text.isascii():  # printable, but for a leading space
            written = text.replace(" ", self.space)
        else:
            written = text.encode().decode("latin-1").translate(self.as_written)
        return array("I", [token.id for token in self.model.tokenize(written)]).tobytes()


def _split(flat: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    parts = np.empty(len(lengths), object)
    ends = np.cumsum(lengths)
    for i, (end, n) in enumerate(zip(ends.tolist(), lengths.tolist(), strict=True)):
        parts[i] = flat[end - n : end]
    return parts


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text, and the new lengths."""
    return np.insert(ids, np.cumsum(lengths), end_id).astype("<u4", copy=False), lengths + 1
