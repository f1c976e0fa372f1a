"""Hidden Markov language model: trained by Baum-Welch, scored by the exact forward recursion.

Every word belongs to one of a fixed number of classes by its hash. Latent
states emit classes, and a class emits its words in proportion to their smoothed
corpus counts, so the states stay small enough for every executor while the
vocabulary may grow without bound:

    P(text) = P(class sequence) * product of P(word | class)

The corpus is read once, into blocks of documents whose words are numbers. Each
block sends its own vocabulary, cut into hash ranges, to be counted and gets the
corpus counts of just its words back. No task ever holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspine.llm.storage import packed, stored, summed
from revspine.llm.texts import LOWER, flat, over_texts, slices, span_hashes, words

BLOCK_BYTES = 6 << 20
CLASS_BITS = 13
CLASSES = 1 << CLASS_BITS
END, PADDING = CLASSES, CLASSES + 1  # the end of a text has a class of its own
STATES = 8
ROUNDS = 5
SEGMENT = 64  # tokens of a training sequence; scoring always runs over whole texts
SMOOTHING = 0.1

BLOCK = ("block long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, vocabulary binary, "
         "counts binary, tokens binary")


def class_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def word_blocks(documents: DataFrame) -> DataFrame:
    """Documents (``doc_id, text, held_out``) as blocks of numbered words.

    ``vocabulary`` has the block's distinct word hashes in order and ``counts``
    how often its training texts use them; ``tokens`` numbers them, and each
    text ends with the number behind the last word. Null texts are empty.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), 0
        ids, held, lengths, hashes, size = [], [], [], [], 0

        def block() -> pa.RecordBatch:
            vocabulary, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
            n, out = np.concatenate(lengths), np.concatenate(held)
            owner = np.repeat(np.arange(len(n)), n)
            tokens = np.full(len(numbers) + len(n), len(vocabulary), "<u4")
            tokens[np.arange(len(numbers)) + owner] = numbers
            counts = np.bincount(numbers[~out[owner]], minlength=len(vocabulary)).astype("<u4")
            press = zstandard.ZstdCompressor(level=1)
            return pa.RecordBatch.from_pydict({
                "block": pa.array([part << 32 | made], pa.int64()), "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "held_out": pa.array([out], pa.list_(pa.bool_())), "lengths": pa.array([n + 1], pa.list_(pa.int32())),
                "vocabulary": [vocabulary.tobytes()], "counts": [press.compress(counts.tobytes())],
                "tokens": [press.compress(np.ascontiguousarray(tokens.view(np.uint8).reshape(-1, 4).T).tobytes())]})

        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                data, bounds = flat(texts)
                data = LOWER[data]
                starts, ends, first = words(data, bounds)
                hashes.append(span_hashes(data, starts, ends)), lengths.append(np.diff(first))
                ids += batch["doc_id"].slice(at, len(texts)).to_pylist()
                held.append(batch["held_out"].slice(at, len(texts)).to_numpy(zero_copy_only=False))
                at, size = at + len(texts), size + len(data)
                if size >= BLOCK_BYTES:
                    yield block()
                    made, ids, held, lengths, hashes, size = made + 1, [], [], [], [], 0
        if ids:
            yield block()

    return over_texts(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                                       F.coalesce("held_out", F.lit(False)).alias("held_out")), build, BLOCK)


def expanded(counts: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(counts), "<u4")


def token_numbers(tokens: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(tokens), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view("<u4")


def corpus_counts(blocks: DataFrame) -> DataFrame:
    """Training counts over the corpus for every block's words, one row per block and hash range.

    ``counts`` follows the order of the block's vocabulary. ``words`` and
    ``tokens`` (distinct words and all words per class) stand in one row per range.
    """
    ranges = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = (1 << 64) // ranges + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([i * width for i in range(1, ranges)], np.uint64)
        for batch in batches:
            for row in batch.to_pylist():
                hashes, counts = np.frombuffer(row["vocabulary"], np.uint64), expanded(row["counts"])
                bounds = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
                spans = [(i, a, b) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array([i for i, _, _ in spans], pa.int32()), "block": pa.array([row["block"]] * len(spans), pa.int64()),
                    "hashes": pa.array([hashes[a:b].tobytes() for _, a, b in spans], pa.binary()),
                    "own": pa.array([counts[a:b].tobytes() for _, a, b in spans], pa.binary())})

    def count(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        hashes = np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in rows])
        distinct, number = np.unique(hashes, return_inverse=True)
        total = np.bincount(number, np.concatenate([np.frombuffer(r["own"], "<u4") for r in rows]), len(distinct)).astype("<u8")
        ends = np.cumsum([len(r["hashes"]) // 8 for r in rows])
        classes = class_of(distinct)
        first = [packed(np.bincount(classes, total > 0, CLASSES).astype("<i8"))], [packed(np.bincount(classes, total, CLASSES).astype("<i8"))]
        rest = [None] * (len(rows) - 1)
        return pa.table({
            "block": table["block"], "range": table["range"],
            "counts": pa.array([total[part].tobytes() for part in np.split(number, ends[:-1])], pa.binary()),
            "words": pa.array(first[0] + rest, pa.binary()), "tokens": pa.array(first[1] + rest, pa.binary())})

    return blocks.select("block", "vocabulary", "counts").mapInArrow(
        cut, "range int, block long, hashes binary, own binary").groupBy("range").applyInArrow(
        count, "block long, range int, counts binary, words binary, tokens binary")


@dataclass(frozen=True)
class HiddenMarkovModel:
    """``start`` (states), ``move`` (state to state) and ``emit`` (class by state, with a neutral last row)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def expectations(model: HiddenMarkovModel, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected moves and emissions of one class sequence, cut into segments that run side by side."""
    k = len(model.start)
    padded = np.full(-(-len(classes) // SEGMENT) * SEGMENT, PADDING, np.int64)
    padded[:len(classes)] = classes
    steps = padded.reshape(-1, SEGMENT).T.copy()
    emit, move = model.emit.astype(np.float32), model.move.astype(np.float32)
    forward = np.empty((SEGMENT, steps.shape[1], k), np.float32)
    scale = np.empty((SEGMENT, steps.shape[1], 1), np.float32)
    state = np.broadcast_to(model.start.astype(np.float32), forward[0].shape)
    for t in range(SEGMENT):
        state = (state if t == 0 else state @ move) * emit[steps[t]]
        scale[t] = state.sum(1, keepdims=True)
        state = forward[t] = state / scale[t]
    moves, emitted = np.zeros((k, k)), np.zeros((CLASSES + 2, k))
    behind = np.ones_like(forward[0])
    belief = np.empty_like(forward)
    for t in range(SEGMENT - 1, -1, -1):
        belief[t] = forward[t] * behind
        if t:
            ahead = emit[steps[t]] * behind / scale[t]
            moves += move * (forward[t - 1].T @ ahead)
            behind = ahead @ move.T
    flat_steps, flat_belief = steps.reshape(-1), belief.reshape(-1, k)
    for i in range(k):
        emitted[:, i] = np.bincount(flat_steps, flat_belief[:, i], CLASSES + 2)
    return moves, emitted


def block_classes(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Class of every token of a block, and each text's first token (one more at the end)."""
    by_number = np.append(class_of(np.frombuffer(row["vocabulary"], np.uint64)), END)
    return by_number[token_numbers(row["tokens"])], np.concatenate([[0], np.cumsum(row["lengths"])])


def first_guess(blocks: DataFrame, tokens: np.ndarray, seed: int = 11) -> HiddenMarkovModel:
    """States that lean to single documents of one block, so that training starts from real differences."""
    common = np.append(tokens + 1.0, [tokens.sum() / 100 + 1.0])
    common /= common.sum()
    emit = np.tile(common[:, None], (1, STATES))
    chosen = blocks.where(F.exists("held_out", lambda x: ~x)).agg(F.min("block")).first()[0]
    row = blocks.where(F.col("block") == chosen).collect()
    rng = np.random.default_rng(seed)
    if row:
        classes, bounds = block_classes(row[0])
        sizes = np.where(np.array(row[0]["held_out"]), 0, np.diff(bounds))
        long = np.argsort(-sizes, kind="stable")[:max(STATES, int((sizes > 200).sum()))]
        long = long[sizes[long] > 0]
        chosen: list[int] = []
        mixes = [np.bincount(classes[bounds[i]:bounds[i + 1]], minlength=CLASSES + 1) for i in rng.permutation(long)[:400]]
        mixes = [np.sqrt(m / m.sum()) for m in mixes]
        while len(chosen) < min(STATES, len(mixes)):  # each the least like those chosen before
            likeness = [max((float(m @ mixes[c]) for c in chosen), default=0.0) for m in mixes]
            chosen.append(int(np.argmin(likeness)))
        for i, c in enumerate(chosen):
            emit[:, i] = 0.5 * common + 0.5 * mixes[c] ** 2
    move = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(move, 0.9)
    return HiddenMarkovModel(np.full(STATES, 1 / STATES), move, np.vstack([emit, np.ones(STATES)]))


def train(blocks: DataFrame, tokens: np.ndarray, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Baum-Welch over all training texts; every round adds up the tasks' expected counts."""
    model = first_guess(blocks, tokens)
    prior = model.emit[:-1].mean(1, keepdims=True)
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel = model) -> Iterator[pa.RecordBatch]:
            moves, emitted, some = 0.0, 0.0, False
            for batch in batches:
                for i in range(len(batch)):
                    row = batch.slice(i, 1).to_pylist()[0]
                    classes, _ = block_classes(row)
                    learned = classes[np.repeat(~np.array(row["held_out"], bool), row["lengths"])]
                    if len(learned):
                        own = expectations(model, learned)
                        moves, emitted, some = moves + own[0], emitted + own[1], True
            if some:
                yield pa.RecordBatch.from_pydict({"moves": [packed(moves)], "emitted": [packed(emitted)]})

        found = summed(blocks.select("held_out", "lengths", "vocabulary", "tokens").mapInArrow(
            expect, "moves binary, emitted binary"), ["moves", "emitted"], "<f8")
        if not np.ndim(found[0]):
            break  # nothing to learn from
        moves, emitted = found[0].reshape(STATES, STATES) + 0.1, found[1].reshape(-1, STATES)[:-1]
        emit = emitted + 0.01 * len(prior) * prior
        use = emitted.sum(0) + 1
        model = HiddenMarkovModel(use / use.sum(), moves / moves.sum(1, keepdims=True),
                                  np.vstack([emit / emit.sum(0), np.ones(STATES)]))
    return model


def log_likelihood(model: HiddenMarkovModel, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Exact log probability of each text's class sequence, all texts side by side, the longest first."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), "right")
    state, total = np.tile(model.start, (len(order), 1)), np.zeros(len(order))
    for t, n in enumerate(running):
        state = (state[:n] if t == 0 else state[:n] @ model.move) * model.emit[classes[starts[:n] + t]]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def score_texts(documents: DataFrame) -> DataFrame:
    """Score every text, learning from those not ``held_out``.

    ``documents`` has ``doc_id, text, held_out``. Per document: ``n_tokens``
    (words and the end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (smoothed unigram) and ``score`` (the model), both log10
    probabilities of the whole text. A null text is empty: its end alone counts.
    """
    blocks = stored(word_blocks(documents), "word-blocks")
    counts = stored(corpus_counts(blocks), "word-counts")
    ends = blocks.select(F.explode("held_out").alias("x")).where(~F.col("x")).count()
    in_class, of_class = [np.zeros(CLASSES, np.int64) + x for x in summed(counts, ["words", "tokens"], "<i8")]
    distinct, everything = int(in_class.sum()) + (ends > 0), int(of_class.sum()) + ends
    model = train(blocks, of_class)

    def score(key: tuple, own: pa.Table, shared: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        parts = sorted(shared.select(["range", "counts"]).to_pylist(), key=lambda r: r["range"])
        known = np.append(np.frombuffer(b"".join(r["counts"] for r in parts), "<u8"), [ends]).astype(np.float64)
        kinds = class_of(np.frombuffer(row["vocabulary"], np.uint64))
        within = np.log10((known[:-1] + SMOOTHING) / (of_class[kinds] + SMOOTHING * (in_class[kinds] + 1)))
        plain = np.log10((known + SMOOTHING) / (everything + SMOOTHING * (distinct + 1)))
        numbers = token_numbers(row["tokens"])
        classes, bounds = block_classes(row)
        add = lambda values: np.add.reduceat(values[numbers], bounds[:-1])
        score = log_likelihood(model, classes, bounds) / np.log(10) + add(np.append(within, 0.0))
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()),
            "n_tokens": pa.array(row["lengths"], pa.int64()), "n_known": pa.array(add((known > 0).astype(np.int64)), pa.int64()),
            "train_tokens": pa.array([everything] * len(bounds[:-1]), pa.int64()), "base_score": add(plain), "score": score})

    return blocks.groupBy("block").cogroup(counts.select("block", "range", "counts").groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
