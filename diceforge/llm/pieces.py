"""SentencePiece encoding and decoding with a shared-prefix Viterbi search.

A text is cut into marked words, each with the spaces before it written as U+2581. The distinct words
of a batch are sorted, which lays them out as a trie in depth-first order, and the forward pass of a
word starts from what its predecessor left for their common prefix.

The vocabulary is one of byte-pair merges. Its segmentation is the path through the lattice of pieces
on which no two neighbouring pieces would have been merged otherwise; one such path leads to every
position. So the forward pass keeps one last piece per position instead of a sum of scores, and the
result is the library's own.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
MODEL_FILE = "piece_bpe_32k.model"
ROWS = 500  # handed back to Spark at a time, since ids take more room than text


class Pieces:
    """One vocabulary and the segmentations found so far."""

    LIMIT = 300_000  # words, and pairs of pieces, kept in memory
    BATCH_CHARS = 1_000_000  # texts are cut into words together up to this many characters

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [library.id_to_piece(i) for i in range(len(library))]
        plain = [not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i)) for i in range(len(names))]
        self.ids = {name: i for i, name in enumerate(names) if plain[i]}
        self.scores = {name: library.get_score(i) for name, i in self.ids.items()}
        self.endings: dict = {}  # the pieces as a trie from their last character to their first
        for name in self.ids:
            node = self.endings
            for char in reversed(name):
                node = node.setdefault(char, {})
            node[""] = name
        byte_ids = {int(name[3:5], 16): i for i, name in enumerate(names) if library.is_byte(i)}
        self.byte_ids = [byte_ids.get(b, library.unk_id()) for b in range(256)]
        self.data = [name.replace(MARK, " ").encode() if plain[i] else b"" for i, name in enumerate(names)]
        for value, i in byte_ids.items():
            self.data[i] = bytes([value])
        self.found: dict[str, bytes] = {}  # ids as 32-bit numbers
        self.apart: dict[tuple[str, str], bool] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """Merge neighbours until no pair is a piece: the best score first, the leftmost of equals."""
        while True:
            best = max(
                ((self.scores[pair], -i) for i in range(len(symbols) - 1) if (pair := symbols[i] + symbols[i + 1]) in self.scores),
                default=None,
            )
            if best is None:
                return symbols
            i = -best[1]
            symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the merges of both pieces' characters end in exactly these two; ``left`` may be empty."""
        if len(self.apart) >= self.LIMIT:
            self.apart.clear()
        known = self.apart[left, right] = self.merged([*left, *right]) == [left, right][not left :]
        return known

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """The pieces of each word, in sorted order of the words."""
        apart, endings = self.apart, self.endings
        before, last = "", [""]  # last[i]: the last piece of the first i characters
        for word in sorted(words):
            size, shared = len(word), 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, size + 1):
                node, start, fitting = endings, end, []
                while start and (node := node.get(word[start - 1])) is not None:
                    start -= 1
                    if "" in node:
                        fitting.append((last[start], node[""]))
                for pair in reversed(fitting):
                    alone = apart.get(pair)
                    if self.stay_apart(*pair) if alone is None else alone:
                        piece = pair[1]
                        break
                else:
                    piece = word[end - 1]  # a character outside the vocabulary
                last.append(piece)
            before, pieces = word, []
            while size:
                pieces.append(last[size])
                size -= len(last[size])
            yield word, pieces[::-1]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Piece ids of whole texts; none for a null or empty text."""
        batch, size = [], 0
        for text in texts:
            if batch and size + len(text or "") > self.BATCH_CHARS:
                yield from self._encode_batch(batch)
                batch, size = [], 0
            batch.append(text)
            size += len(text or "")
        yield from self._encode_batch(batch)

    def _encode_batch(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        if len(self.found) > self.LIMIT:
            self.found.clear()
        for word, pieces in self.segment(set().union(*split) - self.found.keys()):
            ids = [i for p in pieces for i in ([self.ids[p]] if p in self.ids else map(self.byte_ids.__getitem__, p.encode()))]
            self.found[word] = struct.pack(f"{len(ids)}i", *ids)
        return [np.frombuffer(b"".join(map(self.found.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids, without the space that encoding put in front."""
        text = b"".join(map(self.data.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(" ")


@cache
def _load(name: str) -> Pieces:
    with open(SparkFiles.get(name), "rb") as file:
        return Pieces(file.read())


class PieceCodec:
    """Encoding and decoding as columns. The model file is sent to every executor once."""

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        """``model_path`` defaults to the file of that kind in the folder named by TOKENIZER_DIR."""
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
        spark.sparkContext.addFile(path)
        self.name = os.path.basename(path)

    def encode(self, text: Column) -> Column:
        """Piece ids of the whole text; null for a null text, none for an empty one."""
        name = self.name

        @F.pandas_udf("array<int>")
        def encoded(texts: pd.Series) -> pd.Series:
            return pd.Series([None if t is None else ids for t, ids in zip(texts, _load(name).encode(texts))], dtype=object)

        return encoded.asNondeterministic()(text)

    def encode_and_check(self, text: Column) -> Column:
        """A struct column (``ids``, ``round_trip``): piece ids, and whether they decode to the text.

        Both are null for a null text. One pass needs half the workers of encoding and then decoding.
        """
        name = self.name

        @F.pandas_udf("ids array<int>, round_trip boolean")
        def checked(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            pieces = _load(name)
            for batch in batches:
                for start in range(0, len(batch), ROWS):
                    texts = batch.iloc[start : start + ROWS]
                    coded = zip(texts, pieces.encode(texts))
                    rows = ((None, None) if t is None else (ids, pieces.decode(ids.tolist()) == t) for t, ids in coded)
                    yield pd.DataFrame(rows, columns=["ids", "round_trip"], dtype=object)

        return checked.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The text of piece ids; null for null."""
        name = self.name

        @F.pandas_udf("string")
        def decoded(arrays: pd.Series) -> pd.Series:
            return pd.Series([None if a is None else _load(name).decode(a.tolist()) for a in arrays], dtype=object)

        return decoded.asNondeterministic()(ids)
