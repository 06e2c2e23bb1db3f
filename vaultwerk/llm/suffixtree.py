"""Language-model scores from a probabilistic suffix tree over words.

The root state predicts every word by its smoothed share of the training
tokens. Longer states are contexts of one to max(STEPS) - 1 preceding words.
Every context seen LEAST times enters the tree if its next words differ from
its parent's (the context without its first word) by a likelihood-ratio test.
A word is predicted by the longest suffix of its past that is a state; each
state's counts are smoothed by the estimate of the state above it, so
probabilities add up to one.

The tree grows with the corpus and is never held in one place. Documents are
coded in blocks. Each block asks for the corpus-wide counts of its distinct
word runs, then for the test's outcome on its distinct contexts.
Keys are hashed, so the load is even, and a common run costs one key per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultwerk.llm.arrowtext import bounded, mix, split_words, word_hashes
from vaultwerk.llm.stored import stored

# Text per block of documents that is coded and scored together.
BLOCK_BYTES = 12 << 20
# Times that a context must occur in the training texts.
LEAST = 2
# Lengths of the word runs (a context and its next word) that are counted
# together. A run is left out if counts of an earlier step show its context to be rare.
STEPS = ((1, 2), (3,), (4, 5))
# Log-likelihood (nats) a context must gain over its parent to be a state.
MIN_GAIN = 3.0
# Pseudo-count of the parent's distribution in each state.
PRIOR = 5.0
# The end of a text counts as one token; no word can hold a blank.
END = " "

# Gains are added up as whole numbers of this part of a nat, so their order does not matter.
GAIN_UNIT = 1 / 64

_CODED = "block long, ids array<long>, held_out array<boolean>, sizes binary, codes binary, words binary"
_ASKED = "block long, length int, part int, keys binary, data binary"
_ANSWERED = "block long, length int, part int, data binary, tokens long, words long"


def score_texts(docs: DataFrame, id_col: str, text_col: str, held_out: Column) -> DataFrame:
    """Score every text by a model learned from the rows that are not held out.

    Returns id, held_out, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (log10 probability by the root
    state alone) and score (by the whole tree). A null or empty text is its
    end mark alone. Repeated rows count and are scored each. An empty table
    gives an empty result; without training rows every word is unknown.
    """
    source = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    coded = stored(source.mapInArrow(_code_blocks, _CODED), "coded")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = _Block(pa.Table.from_batches([batch.slice(row, 1)]))
                yield from _questions(block.number, block.count_runs(0), parts).to_batches()

    def answered(questions: DataFrame) -> DataFrame:
        return stored(questions.groupBy("length", "part").applyInArrow(_add_up, _ANSWERED), "runs")

    def with_answers(use: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        told = answers.select("block", "length", "part", "data")
        return coded.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(use, schema)

    answers = answered(coded.mapInArrow(first, _ASKED))
    total, distinct = answers.filter("length = 1").select(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("tokens", "words"))).first()
    scale = total + 0.1 * (distinct + 1)

    def ask(step: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def asked(coded: pa.Table, answers: pa.Table) -> pa.Table:
            block = _Block(coded, answers, scale)
            return _questions(block.number, block.count_runs(step) if step < len(STEPS) else block.test_contexts(), parts)

        return asked

    for step in range(1, len(STEPS) + 1):
        answers = answers.unionByName(answered(with_answers(ask(step), _ASKED)))

    def score(coded: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(coded, answers, scale)
        chance = block.predict()
        add = lambda x: np.add.reduceat(x, np.cumsum(block.sizes) - block.sizes)
        return pa.table({
            "id": block.ids, "held_out": block.held_out, "n_tokens": block.sizes,
            "n_known": add((block.count > 0).astype(np.int64)), "train_tokens": np.full(len(block.sizes), total),
            "base_score": add(np.log10(block.base)), "score": add(np.log10(chance)),
        })

    return with_answers(
        score, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def _code_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Code the words of each block of texts; one row holds a block."""
    number = TaskContext.get().partitionId() << 24
    for batch in bounded(batches, "text", limit=BLOCK_BYTES):
        words = split_words(batch["text"])
        codes = np.insert(words.codes, words.starts[1:], len(words.vocabulary))
        hashes = word_hashes(pa.concat_arrays([words.vocabulary, pa.array([END], words.vocabulary.type)]))
        yield pa.RecordBatch.from_arrays([
            pa.array([number]), pa.array([batch["id"].to_pylist()], pa.list_(pa.int64())),
            pa.array([batch["held_out"].to_pylist()], pa.list_(pa.bool_())),
            *(pa.array([_pack(x)], pa.binary()) for x in (np.diff(words.starts) + 1, codes, _short(hashes))),
        ], ["block", "ids", "held_out", "sizes", "codes", "words"])
        number += 1


class _Block:
    """The tokens of one block of texts, with what the whole corpus says of them."""

    def __init__(self, coded: pa.Table, answers: pa.Table | None = None, scale: float = 1.0):
        row = coded.slice(0, 1).combine_chunks()
        self.number = row["block"][0].as_py()
        self.ids, self.held_out = (row[name].chunk(0).flatten() for name in ("ids", "held_out"))
        self.sizes = _unpack(row["sizes"][0].as_py())
        self.place = (np.arange(self.sizes.sum()) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)).astype(np.int32)
        self.learned = ~np.repeat(self.held_out.to_numpy(zero_copy_only=False), self.sizes)
        codes, words = _unpack(row["codes"][0].as_py()), _unpack(row["words"][0].as_py())
        self.hash = words.view(np.uint64)[codes]
        self.answers: dict[int, list] = {}
        if answers is not None:
            for told in answers.select(["length", "part", "data"]).sort_by("part").to_pylist():
                self.answers.setdefault(told["length"], []).append(told["data"])
            self.count = self._answer(1, words)[codes]
            self.base = (self.count + 0.1) / scale

    def _answer(self, kind: int, keys: np.ndarray) -> np.ndarray:
        """The corpus-wide number for each key, in the order in which the keys were asked for."""
        if not len(keys):
            return np.zeros(0, np.int64)
        return np.concatenate([_unpack(x) for x in self.answers[kind]])[np.unique(keys, return_inverse=True)[1]]

    def _runs(self, steps: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray | None]]:
        """For each length up to that step: keys of the runs ending at each token, tokens to count, counts if known."""
        keys, live = self.hash, np.ones(len(self.hash), bool)
        for step, lengths in enumerate(STEPS[: steps + 1]):
            for length in lengths:
                if length > 1:
                    keys = mix(_before(keys) * np.uint64(0x9E3779B97F4A7C15) + self.hash)
                    at = np.flatnonzero(_before(live) & (self.place >= length - 1))
                    live = live & _before(live)  # a run is rare if a part of it is
                else:
                    at = np.arange(len(keys))
                short = _short(keys) if length > 1 else keys.view(np.int64)
                count = None
                if step < steps:
                    count = self.count
                    if length > 1:
                        count = np.zeros(len(keys), np.int64)
                        count[at] = self._answer(length, short[at])
                yield length, short, at, count
            if step < steps:
                live = count >= LEAST

    def count_runs(self, step: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The block's runs of the step's lengths, and how often its training texts hold them."""
        for length, keys, at, count in self._runs(step):
            if count is None:
                yield length, *_add(keys[at], self.learned[at])

    def _contexts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each context length: the tokens after contexts that can be states, the contexts' keys and counts, the tokens' counts.

        A context that occurs as often as its parent has the same next words and is no state.
        """
        above = last = None
        for length, keys, _, count in self._runs(len(STEPS)):
            if last is not None:
                context, often = last
                able = (often >= LEAST) & (True if above is None else often < above)
                at = np.flatnonzero(_before(able) & (self.place >= length - 1))
                yield length - 1, at, context[at - 1], often[at - 1], count[at]
                above = often
            last = keys, count

    def test_contexts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """What each context gains over its parent on the block's training texts."""
        chance = self.base.copy()
        for depth, at, keys, often, count in self._contexts():
            here = (count + PRIOR * chance[at]) / (often + PRIOR)
            gain = np.where(self.learned[at], np.log(here / chance[at]), 0.0)
            yield -depth, *_add(keys, gain / GAIN_UNIT)
            chance[at] = here

    def predict(self) -> np.ndarray:
        """Probability of each token by the longest state that its past ends in."""
        chance = self.base.copy()
        for depth, at, keys, often, count in self._contexts():
            state = self._answer(-depth, keys) > 0
            at, often, count = at[state], often[state], count[state]
            chance[at] = (count + PRIOR * chance[at]) / (often + PRIOR)
        return chance


def _before(x: np.ndarray) -> np.ndarray:
    """Each token's value moved to the token after it."""
    return np.concatenate([np.zeros(1, x.dtype), x[:-1]])


def _short(keys: np.ndarray) -> np.ndarray:
    """56 bits of each hash: few enough to send, and runs that share a key stay rare."""
    return (keys >> np.uint64(8)).view(np.int64)


def _add(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the whole-number sums of their values."""
    keys, of = np.unique(keys, return_inverse=True)
    return keys, np.rint(np.bincount(of, values, len(keys))).astype(np.int64)


def _questions(block: int, found: Iterator[tuple[int, np.ndarray, np.ndarray]], parts: int) -> pa.Table:
    """Deal each length's keys into ranges, which are added up apart."""
    rows = []
    for length, keys, values in found:
        cuts = np.searchsorted(keys, [(part << 56) // parts for part in range(parts + 1)])
        for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a < b:
                rows.append((block, length, part, _pack(np.diff(keys[a:b], prepend=0)), _pack(values[a:b])))
    kinds = {"block": pa.int64(), "length": pa.int32(), "part": pa.int32(), "keys": pa.binary(), "data": pa.binary()}
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.table({name: pa.array(x, kind) for (name, kind), x in zip(kinds.items(), columns)})


def _add_up(asked: pa.Table) -> pa.Table:
    """Answer every block's keys with their sums over all blocks; for contexts, whether they pass the test."""
    keys = [np.cumsum(_unpack(x)) for x in asked["keys"].to_pylist()]
    _, of = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(of, np.concatenate([_unpack(x) for x in asked["data"].to_pylist()]))
    if asked["length"][0].as_py() < 0:
        total = total * GAIN_UNIT >= MIN_GAIN
    ends = np.cumsum([len(x) for x in keys])[:-1]
    # Sums and numbers of distinct keys stand in one row of each range.
    once = lambda x: pa.array([int(x), *[0] * (len(keys) - 1)], pa.int64())
    return pa.table({
        **{name: asked[name] for name in ("block", "length", "part")},
        "data": pa.array([_pack(x) for x in np.split(total[of].astype(np.int64), ends)], pa.binary()),
        "tokens": once(total.sum()), "words": once((total > 0).sum()),
    })


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed whole numbers, in as few bytes as the largest takes; equal places stand side by side."""
    numbers = numbers.astype(np.int64)
    signless = (numbers << 1) ^ (numbers >> 63)
    width = max(1, -(-int(signless.max(initial=0)).bit_length() // 8))
    planes = signless.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return bytes([width]) + len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    planes = pa.decompress(packed[9:], int.from_bytes(packed[1:9], "little"), "zstd", asbytes=True)
    planes = np.frombuffer(planes, np.uint8).reshape(packed[0], -1)
    wide = np.zeros((planes.shape[1], 8), np.uint8)
    wide[:, : len(planes)] = planes.T
    signless = wide.view(np.int64).ravel()
    return (signless >> 1) ^ -(signless & 1)
