"""How toxic a text is, by a small recurrent network over overlapping windows.

Words enter the network twice: as known words, by a vector of their own, and as
characters, by the mean vector of their three-byte sequences, so that altered
and unseen words still count. A gated recurrent layer reads each window of
words in both directions, attention weighs its states, and their sum gives the
window's probability. A text is as toxic as its most toxic window.

Labels say only that some part of a text is toxic. Training therefore repeats
two steps: find the window of each text that scores highest, and fit the
network on these windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import read_table
from churnlens.llm.shingles import PUNCTUATION, portions, word_spans

# Words in a window, and from one window's start to the next.
WINDOW, STRIDE = 32, 16
WORD_SIZE, CHAR_SIZE, STATES = 16, 12, 8
# Character sequences share this many vectors.
SEQUENCES = 1 << 13
# Small samples are read several times a round, up to this many windows.
LEAST_WINDOWS = 6_000
# Windows that the network reads at once.
BATCH = 4_096


@dataclass
class Words:
    """The distinct words of some texts and where they stand.

    ``known`` is each word's row among the vocabulary, the last one for new
    words; ``sequences`` lists all words' character sequences, ``sizes`` how
    many each has. ``at`` gives the words of the texts, end to end.
    """

    known: np.ndarray
    sequences: np.ndarray
    sizes: np.ndarray
    at: np.ndarray
    counts: np.ndarray


def _lowered(texts: list[str | None]) -> list[bytes]:
    return [(text or "").lower().encode() for text in texts]


def read_words(texts: list[str | None], vocabulary: np.ndarray) -> Words:
    data, starts, ends, hashes, counts = word_spans(_lowered(texts), PUNCTUATION)
    distinct, first, at = np.unique(hashes, return_index=True, return_inverse=True)
    row = np.searchsorted(vocabulary, distinct)
    known = np.where(np.append(vocabulary, np.uint64(0))[row] == distinct, row, len(vocabulary))
    sizes = ends[first] - starts[first]
    place = np.repeat(starts[first] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    letters = np.where(PUNCTUATION[data], 0, data).astype(np.int64)
    before, after = np.where(place > 0, letters[place - 1], 0), letters[np.minimum(place + 1, len(data) - 1)]
    return Words(known, (before * 65_599 + letters[place] * 257 + after) * 40_503 % 1_000_003 % SEQUENCES, sizes, at, counts)


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word (among all) and number of words of every window.

    The last window of a text ends with it; short texts have one short window.
    """
    per_text = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(counts)), per_text)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = np.minimum(number * STRIDE, np.maximum(counts[owner] - WINDOW, 0))
    return owner, (np.cumsum(counts) - counts)[owner] + start, np.minimum(counts[owner], WINDOW)


def _gate(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """The network's parameters by name, with its forward and backward pass."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 5):
        draw = np.random.default_rng(seed)
        size = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.vocabulary = vocabulary
        self.values = {
            "words": draw.normal(0, 0.1, (len(vocabulary) + 1, WORD_SIZE)).astype(np.float32),
            "characters": draw.normal(0, 0.3, (SEQUENCES, CHAR_SIZE)).astype(np.float32),
            "in": size(WORD_SIZE + CHAR_SIZE, 6 * STATES),
            "bias": np.zeros(6 * STATES, dtype=np.float32),
            "forward": size(STATES, 3 * STATES),
            "backward": size(STATES, 3 * STATES),
            "attention": size(2 * STATES, 2 * STATES),
            "focus": np.zeros(2 * STATES, dtype=np.float32),
            "out": size(2 * STATES),
            "level": np.zeros(1, dtype=np.float32),
        }

    def inputs(self, words: Words) -> np.ndarray:
        """Each distinct word's vector: its own one beside the mean of its characters'."""
        starts = np.cumsum(words.sizes) - words.sizes
        characters = np.add.reduceat(self.values["characters"][words.sequences], starts, axis=0) if len(starts) else np.zeros((0, CHAR_SIZE), dtype=np.float32)
        return np.concatenate([self.values["words"][words.known], characters / words.sizes[:, None].astype(np.float32)], axis=1)

    @staticmethod
    def _read(x: np.ndarray, inside: np.ndarray, turn: np.ndarray, steps: range, trace: list | None) -> np.ndarray:
        """States after every word, in the order of ``steps``; outside the text they stay zero."""
        states = np.zeros((*x.shape[:2], STATES), dtype=x.dtype)
        state = np.zeros_like(states[0])
        for t in steps:
            turned = state @ turn
            gates = _gate(x[t, :, : 2 * STATES] + turned[:, : 2 * STATES])
            keep, reset = gates[:, :STATES], gates[:, STATES:]
            new = np.tanh(x[t, :, 2 * STATES :] + reset * turned[:, 2 * STATES :])
            if trace is not None:
                trace.append((t, state, keep, reset, new, turned[:, 2 * STATES :]))
            state = (new + keep * (state - new)) * inside[t]
            states[t] = state
        return states

    def forward(self, x: np.ndarray, sizes: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Probability of each window; ``x`` holds the words' shares in the gates, by place and window."""
        v, half = self.values, 3 * STATES
        inside = (np.arange(len(x))[:, None] < sizes).astype(np.float32)[:, :, None]
        left, right = ([], []) if trace is not None else (None, None)
        states = np.concatenate(
            [self._read(x[:, :, :half], inside, v["forward"], range(len(x)), left), self._read(x[:, :, half:], inside, v["backward"], range(len(x) - 1, -1, -1), right)], axis=2
        )
        looked = np.tanh(states @ v["attention"])
        focus = np.where(inside[:, :, 0] > 0, looked @ v["focus"], -np.inf)
        share = np.exp(focus - focus.max(axis=0))
        share /= share.sum(axis=0)
        context = np.einsum("tb,tbs->bs", share, states)
        if trace is not None:
            trace.update(inside=inside, left=left, right=right, states=states, looked=looked, share=share, context=context)
        return _gate(context @ v["out"] + v["level"])

    def gradients(self, x: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Of the mean log loss, by parameter past the input, and by ``x``."""
        v, trace = self.values, {}
        error = (self.forward(x, sizes, trace) - labels) / len(labels)
        states, looked, share = trace["states"], trace["looked"], trace["share"]
        by_context = error[:, None] * v["out"]
        by_share = np.einsum("bs,tbs->tb", by_context, states)
        by_focus = share * (by_share - (share * by_share).sum(axis=0))
        by_look = by_focus[:, :, None] * v["focus"] * (1 - looked**2)
        by_states = share[:, :, None] * by_context + by_look @ v["attention"].T
        found = {
            "out": trace["context"].T @ error,
            "level": error.sum(keepdims=True),
            "focus": np.einsum("tb,tbs->s", by_focus, looked),
            "attention": np.einsum("tbs,tbr->sr", states, by_look),
        }
        by_x = np.zeros_like(x)
        for name, steps, part, own in (("forward", trace["left"], 0, by_states[:, :, :STATES]), ("backward", trace["right"], 1, by_states[:, :, STATES:])):
            found[name], later = np.zeros_like(v[name]), 0
            for t, state, keep, reset, new, turned in reversed(steps):
                here = (own[t] + later) * trace["inside"][t]
                by_new = here * (1 - keep) * (1 - new**2)
                by_gates = np.concatenate([here * (state - new) * keep * (1 - keep), by_new * turned * reset * (1 - reset)], axis=1)
                by_turned = np.concatenate([by_gates, by_new * reset], axis=1)
                by_x[t, :, part * 3 * STATES : (part + 1) * 3 * STATES] = np.concatenate([by_gates, by_new], axis=1)
                found[name] += state.T @ by_turned
                later = here * keep + by_turned @ v[name].T
        return found, by_x

    def window_scores(self, words: Words, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        shares = self.inputs(words) @ self.values["in"] + self.values["bias"]
        scores = np.zeros(len(start), dtype=np.float32)
        for i in range(0, len(start), BATCH):
            begin, length = start[i : i + BATCH], size[i : i + BATCH]
            places = np.minimum(begin + np.arange(length.max())[:, None], len(words.at) - 1)
            scores[i : i + BATCH] = self.forward(shares[words.at[places]], length)
        return scores


def _fit_windows(network: Network, words: Words, start: np.ndarray, size: np.ndarray, labels: np.ndarray, memory: dict, draw: np.random.Generator, rate: float, batch: int = 64) -> None:
    """One pass of Adam over the given windows."""
    v = network.values
    sequence_starts = np.cumsum(words.sizes) - words.sizes
    order = draw.permutation(len(start))
    for i in range(0, len(order), batch):
        chosen = order[i : i + batch]
        places = np.minimum(start[chosen] + np.arange(size[chosen].max())[:, None], len(words.at) - 1)
        used, at = np.unique(words.at[places], return_inverse=True)
        at = at.reshape(places.shape)
        sizes = words.sizes[used]
        sequences = words.sequences[np.repeat(sequence_starts[used] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        part = Words(words.known[used], sequences, sizes, at, sizes)
        vectors = network.inputs(part)
        found, by_x = network.gradients((vectors @ v["in"] + v["bias"])[at], size[chosen], labels[chosen])
        by_word = np.zeros((len(used), by_x.shape[2]), dtype=np.float32)
        np.add.at(by_word, at.ravel(), by_x.reshape(-1, by_x.shape[2]))
        by_vector = by_word @ v["in"].T
        found |= {"in": vectors.T @ by_word, "bias": by_word.sum(axis=0), "words": np.zeros_like(v["words"]), "characters": np.zeros_like(v["characters"])}
        np.add.at(found["words"], part.known, by_vector[:, :WORD_SIZE])
        np.add.at(found["characters"], sequences, np.repeat(by_vector[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0))
        memory["step"] = step = memory.get("step", 0) + 1
        for name, slope in found.items():
            mean, square = memory.setdefault(name, (np.zeros_like(v[name]), np.zeros_like(v[name])))
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            v[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)


def train(texts: list[str], labels: np.ndarray, rounds: int = 8, vocabulary_size: int = 20_000, seed: int = 5) -> Network:
    """Fits the network on labelled texts; ``labels`` are 0 or 1.

    The vocabulary holds the most frequent words that stand in the texts three
    times or more.
    """
    _, _, _, hashes, _ = word_spans(_lowered(texts), PUNCTUATION)
    distinct, times = np.unique(hashes, return_counts=True)
    frequent = np.argsort(-times, kind="stable")[:vocabulary_size]
    network = Network(np.sort(distinct[frequent[times[frequent] >= 3]]), seed)
    words = read_words(texts, network.vocabulary)
    owner, start, size = windows(words.counts)
    if not len(owner):
        return network
    draw, memory, labels = np.random.default_rng(seed), {}, np.asarray(labels, dtype=np.float32)
    first = np.append(True, owner[1:] != owner[:-1])
    scores = draw.random(len(owner), dtype=np.float32)
    for turn in range(rounds):
        # The highest window of every text, and another one of texts without label.
        order = np.lexsort((-scores, owner))[first.nonzero()[0]]
        other = np.lexsort((draw.random(len(owner)), owner))[first.nonzero()[0]]
        chosen = np.append(order, other[labels[owner[other]] == 0])
        chosen = np.tile(chosen, max(1, LEAST_WINDOWS // len(chosen)))
        _fit_windows(network, words, start[chosen], size[chosen], labels[owner[chosen]], memory, draw, 0.01 if turn < rounds - 2 else 0.002)
        scores = network.window_scores(words, start, size)
    return network


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = 2_000, longest: int = 20_000) -> DataFrame:
    """``text`` and ``label`` of a bounded number of texts to fit the network on.

    At most ``per_label`` texts of each label, chosen by a hash of their id, and
    of these the ones with up to ``longest`` characters. Rows without id or
    label take no part; both tables have the columns ``id``, and ``label`` or
    ``text``.
    """
    known = labels.where("id is not null and label in (0, 1)").select("id", F.col("label").cast("int").alias("label"))
    draw = F.xxhash64(F.lit(11), "id")
    # Two times ``per_label`` ids: small enough for every task.
    chosen = known.where("label = 0").orderBy(draw).limit(per_label).union(known.where("label = 1").orderBy(draw).limit(per_label))
    return docs.join(F.broadcast(chosen), "id").where(F.char_length("text").between(1, longest)).select("id", "text", "label")


def score_texts(docs: DataFrame, network: Network) -> DataFrame:
    """``id``, ``score`` (0 to 1) and ``window`` of every row of ``docs`` (``id``, ``text``).

    ``window`` is the number of the word, from 0, at which the most toxic
    window starts (the first of equal ones). Null texts and texts without words
    score 0 and have no window.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in portions(texts):
                words = read_words(texts[part], shared.value.vocabulary)
                owner, start, size = windows(words.counts)
                scores = shared.value.window_scores(words, start, size)
                top = np.lexsort((start, -scores, owner))[np.append(True, owner[1:] != owner[:-1])[: len(owner)].nonzero()[0]]
                best = np.zeros(len(words.counts))
                best[owner[top]] = scores[top]
                window = np.full(len(words.counts), -1)
                window[owner[top]] = start[top] - (np.cumsum(words.counts) - words.counts)[owner[top]]
                yield pa.RecordBatch.from_arrays([batch.column("id")[part.start : part.stop], pa.array(best), pa.array(window, mask=window < 0)], names=["id", "score", "window"])

    return docs.select("id", "text").mapInArrow(run, f"id {kind}, score double, window long")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    held_out = F.crc32(F.col("id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    sample = labelled_sample(docs, labels.where(~held_out)).orderBy("id").toPandas()
    network = train(sample["text"].tolist(), sample["label"].to_numpy())
    found = score_texts(docs, network)
    return found.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "window")
