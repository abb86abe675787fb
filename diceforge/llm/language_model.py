"""A word-pair language model of a whole corpus, run as a weighted backoff automaton.

The automaton has a state for every word, the word read last, and one for no history. Every pair of words that
the corpus holds is an arc from the first word's state; a word that never followed fails over to the state of no
history, at the price of the state's backoff weight. One pass from left to right adds up log-probabilities.

No pair is too rare for the model, so it may be larger than any machine. Texts are therefore dealt into blocks.
Each block asks once for the counts of the words and pairs that it holds. Requests meet by hash, together with
the counts that the learning texts among the blocks contribute; answers go back, and each block builds its part of
the automaton and runs its texts through it. Words and pairs are known by hashes of 64 bits.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIOR = 2.0  # how many words' worth of evidence the single-word probabilities are, in every state
END = b" "  # the token that ends every text; no word has a space


class Keys(dict):
    """Hashes of words, remembered while there is room."""

    LIMIT = 1_000_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        key = self[word] = xxhash.xxh64_intdigest(word)
        return key


def tokens_of(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


@dataclass(frozen=True)
class Totals:
    """Facts about all learning tokens: how many, how many distinct, and how many of these occur once."""

    tokens: int
    types: int
    once: int

    @property
    def unseen(self) -> float:
        """Probability of a word that the corpus lacks; all such words share it."""
        return (self.once + 1) / (self.tokens + 2)

    def word_log(self, count: np.ndarray) -> np.ndarray:
        """Log10 probability of words, whatever comes before them."""
        seen = np.maximum(count, 1) / max(self.tokens, 1) * (1 - self.unseen)
        return np.log10(np.where(count > 0, seen, self.unseen))

    def add_one(self, count: np.ndarray) -> np.ndarray:
        """The plain estimate that the model is compared with."""
        return np.log10((count + 1) / (self.tokens + self.types + 1))


@dataclass(frozen=True)
class Automaton:
    """The states and arcs that a block of texts needs.

    ``word_log``: log10 probability of each word without history. ``arc_log``: that of each pair, where the corpus has the
    pair, otherwise not a number. ``backoff``: log10 weight of leaving each word's state without an arc.
    """

    word_log: np.ndarray
    arc_log: np.ndarray
    backoff: np.ndarray

    @classmethod
    def build(cls, totals: Totals, words: np.ndarray, pairs: np.ndarray, first: np.ndarray, second: np.ndarray) -> Automaton:
        """From the counts of words and pairs, and the words of each pair.

        In a word's state, the counts of its followers are joined by ``PRIOR`` words spread as without history, so the
        probabilities of all words add up to 1 in every state.
        """
        word_log = totals.word_log(words)
        arcs = (pairs + PRIOR * 10 ** word_log[second]) / (words[first] + PRIOR)
        return cls(word_log, np.log10(np.where(pairs > 0, arcs, np.nan)), np.log10(PRIOR / (words + PRIOR)))

    def run(self, states: np.ndarray, words: np.ndarray, arcs: np.ndarray) -> np.ndarray:
        """Log10 probability of every step: from a state, by an arc if there is one, or else through the failure arc."""
        step = self.arc_log[arcs]
        return np.where(np.isnan(step), self.backoff[states] + self.word_log[words], step)


@dataclass(frozen=True)
class Block:
    """Texts in one row of tokens, with the distinct words and pairs among them, by ascending hash."""

    lengths: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    token: np.ndarray  # of each token its place in ``words``
    state: np.ndarray  # the same for the token before it; a text starts after an end
    arc: np.ndarray  # the place of both in ``pairs``

    @classmethod
    def read(cls, texts: list[bytes | None]) -> Block:
        keys, lengths, hashes = Keys(), [], []
        for text in texts:
            tokens = tokens_of(text)
            lengths.append(len(tokens))
            hashes.append(np.fromiter(map(keys.__getitem__, tokens), np.uint64, len(tokens)))
        token_keys = np.concatenate(hashes)
        words, token = np.unique(token_keys, return_inverse=True)
        before = np.roll(token_keys, 1)  # the block's last token is an end
        pairs, arc = np.unique(_pair_keys(before, token_keys), return_inverse=True)
        return cls(np.array(lengths), words, pairs, token, np.roll(token, 1), arc)

    @property
    def keys(self) -> np.ndarray:
        return np.concatenate([self.words, self.pairs])


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def corpus_totals(docs: DataFrame, text_col: str = "text") -> Totals:
    """Count the words of all texts; null texts count as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, keys = Counter(), Keys()

        def flushed() -> pa.RecordBatch:
            words = np.fromiter((keys[word] for word in seen), np.uint64, len(seen)).view(np.int64)
            batch = pa.RecordBatch.from_arrays([pa.array(words), pa.array(list(seen.values()), pa.int64())], ["key", "c"])
            seen.clear()
            return batch

        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(tokens_of(text))
                if len(seen) > Keys.LIMIT:
                    yield flushed()
        yield flushed()

    words = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "key long, c long").groupBy("key").agg(F.sum("c").alias("c"))
    return Totals(*words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*"), F.count_if(F.col("c") == 1)).first())


def packed(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second bytes and so on, as small or ascending numbers then compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _requests(parts: int):
    """One row for each part of the hashes: which of a block's words and pairs lie in it, and their learning counts."""

    def of_block(block: pa.Table) -> pa.Table:
        read = Block.read(block.column("text").to_pylist())
        learns = np.repeat(block.column("learns").to_numpy(), read.lengths)
        counts = np.concatenate([
            np.bincount(read.token, learns, len(read.words)), np.bincount(read.arc, learns, len(read.pairs))
        ]).astype(np.int32)
        part = (read.keys % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        ends = np.cumsum(np.bincount(part, minlength=parts))
        present = np.flatnonzero(np.diff(ends, prepend=0))
        pieces = lambda values: [packed(piece) for piece in np.split(values[order], ends[:-1]) if len(piece)]
        number = block.column("block")[0].as_py()
        return pa.table({
            "part": pa.array(present, pa.int32()), "block": pa.array([number] * len(present), pa.int32()),
            "keys": pa.array(pieces(read.keys), pa.binary()), "counts": pa.array(pieces(counts), pa.binary()),
        })

    return of_block


def _answers(part: pa.Table) -> pa.Table:
    """Each block's words and pairs of one part of the hashes, counted over all blocks."""
    keys = [unpacked(k, np.uint64) for k in part.column("keys").to_pylist()]
    counts = np.concatenate([unpacked(c, np.int32) for c in part.column("counts").to_pylist()])
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(which, counts).astype(np.int64)[which]
    answers = [packed(piece) for piece in np.split(totals, np.cumsum([len(k) for k in keys])[:-1])]
    return part.select(["block", "part"]).append_column("totals", pa.array(answers, pa.binary()))


def _score(parts: int, totals: Totals):
    def of_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        read = Block.read(block.column("text").to_pylist())
        part = read.keys % np.uint64(parts)
        counts = np.empty(len(part), np.int64)
        answers = answers.sort_by("part").column("totals").to_pylist()
        counts[np.argsort(part, kind="stable")] = np.concatenate([unpacked(answer, np.int64) for answer in answers])
        words, pairs = np.split(counts, [len(read.words)])
        first, second = np.empty((2, len(pairs)), np.int64)
        first[read.arc], second[read.arc] = read.state, read.token
        steps = Automaton.build(totals, words, pairs, first, second).run(read.state, read.token, read.arc)
        starts = np.cumsum(read.lengths) - read.lengths
        per_text = lambda values: np.add.reduceat(values, starts)
        known = per_text((words > 0)[read.token].astype(np.int64))
        return pa.Table.from_arrays(
            [block.column("id"), pa.array(read.lengths), pa.array(known), pa.array(per_text(totals.add_one(words)[read.token])), pa.array(per_text(steps))],
            ["id", "n_tokens", "n_known", "base_score", "score"],
        )

    return of_block


def score_texts(
    docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 12 << 20
) -> tuple[DataFrame, Totals]:
    """Learn from the rows for which ``learns`` holds, and score every row's whole text.

    Null texts count as empty: they teach only that texts end. Repeated rows count and are scored each. To score new
    texts under a corpus, add them to it as rows that do not learn. Returns the corpus totals and a row per row of
    ``docs``: ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens that the corpus has), ``base_score`` (add-one
    word probabilities) and ``score`` (the model's log10 probability). A task holds about ``block_bytes`` of text.
    """
    learns = F.coalesce(learns, F.lit(False))
    totals = corpus_totals(docs.filter(learns), text_col)
    size = docs.agg(F.sum(F.octet_length(F.col(text_col)) + 1)).first()[0] or 0
    blocks = math.ceil(size / block_bytes) or 1
    texts = docs.select(
        F.col(id_col).alias("id"), learns.alias("learns"), F.col(text_col).cast("binary").alias("text"),
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).cast("int").alias("block"),
    )
    requests = texts.groupBy("block").applyInArrow(_requests(blocks), "part int, block int, keys binary, counts binary")
    answers = requests.groupBy("part").applyInArrow(_answers, "block int, part int, totals binary")
    id_type = texts.schema["id"].dataType.simpleString()
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(blocks, totals), f"id {id_type}, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", id_col), totals
