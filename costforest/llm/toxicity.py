"""Toxicity scores from a bidirectional gated recurrent network with attention.

A word enters the network as the sum of two learnt vectors: its own (for words
of the training sample) and the mean over its hashed character trigrams (for
any word).  Gated recurrent layers read every window of ``WINDOW`` words in
both directions, attention pools their states, and a document scores as its
worst window.  Windows overlap by half, so a passage of up to 17
words is seen whole.

Training and scoring are written in numpy.  The gate inputs of a word do not
depend on its neighbours and are kept per distinct word.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import chain, count, islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costforest.llm.batches import drop_tables, map_texts
from costforest.llm.holdout import bounded_sample, held_out

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WINDOW = 32
STRIDE = WINDOW // 2
BATCH = 128
#: Steps that each round of training takes at least, however few documents there are.
LEAST_STEPS = 150
HIDDEN = 8
INPUT = 12
TRIGRAMS = 1 << 12
#: Words of the training sample with a vector of their own, at most.
VOCABULARY = 10_000
#: Documents learnt from per label, at most (about).
SAMPLE = 1500
#: Distinct words whose gate inputs a task keeps before it starts afresh.
MAX_KNOWN = 300_000


def _words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Parameters by name; ``forward`` and ``gradients`` work on windows of word numbers."""

    def __init__(self, vocabulary: dict[str, int], seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        h = HIDDEN
        self.vocabulary = vocabulary
        # Word 0 is any word outside the vocabulary.
        self.p = {"words": 0.1 * rng.normal(size=(len(vocabulary) + 1, INPUT)).astype(np.float32),
                  "trigrams": 0.1 * rng.normal(size=(TRIGRAMS, INPUT)).astype(np.float32),
                  "attend": draw(2 * h, h), "query": draw(h), "out": draw(2 * h), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {f"in_{side}": draw(INPUT, 3 * h), f"add_{side}": np.zeros(3 * h, np.float32), f"back_{side}": draw(h, 3 * h)}
        self.p["words"][0] = 0
        self.shift = 0.0

    @staticmethod
    def trigrams(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hashed trigrams of all words, joined, and where each word's begin."""
        text = "".join([f"<{w}>" for w in words])
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        ends = np.cumsum([len(w) + 2 for w in words])
        mixed = codes.astype(np.uint32) * np.uint32(0x9E3779B1)
        mixed[1:] += codes[:-1] * np.uint32(0x85EBCA6B)
        mixed[2:] += codes[:-2] * np.uint32(0xC2B2AE35)
        inside = np.ones(len(codes), bool)
        first = np.concatenate([[0], ends[:-1]])
        inside[first] = inside[first + 1] = False
        return (mixed[inside] >> np.uint32(20)).astype(np.int64), first - 2 * np.arange(len(words))

    def embed(self, words: Sequence[str]) -> np.ndarray:
        grams, begin = self.trigrams(words)
        sizes = np.diff(np.append(begin, len(grams))).astype(np.float32)[:, None]
        own = self.p["words"][[self.vocabulary.get(w, 0) for w in words]]
        return own + np.add.reduceat(self.p["trigrams"][grams], begin, axis=0) / sizes

    def gate_inputs(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        return {side: vectors @ self.p[f"in_{side}"] + self.p[f"add_{side}"] for side in "fb"}

    def forward(self, gates: dict[str, np.ndarray], windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log-odds of each window; negative word numbers are padding.

        Arrays hold one feature a row and one window a column, which numpy works through fastest.
        """
        h, n, steps = HIDDEN, len(windows), windows.shape[1]
        at_step = np.ascontiguousarray(windows.T)
        real = (at_step >= 0).astype(np.float32)
        states = np.empty((steps, 2 * h, n), self.p["out"].dtype)
        for side, order, at in (("f", range(steps), slice(0, h)), ("b", range(steps - 1, -1, -1), slice(h, 2 * h))):
            now, back = np.zeros((h, n), np.float32), self.p[f"back_{side}"].T
            for t in order:
                x, u = gates[side][at_step[t]].T.copy(), back @ now
                zr = _sigmoid(x[:2 * h] + u[:2 * h])
                z, r = zr[:h], zr[h:]
                new = np.tanh(x[2 * h:] + r * u[2 * h:])
                before, now = now, (new + z * (now - new)) * real[t]
                states[t, at] = now
                if keep is not None:
                    keep[side, t] = before, u, z, r, new
        seen = np.tanh(self.p["attend"].T @ states)
        weight = np.where(real > 0, self.p["query"] @ seen, np.float32(-1e9))
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,thn->hn", weight, states)
        if keep is not None:
            keep |= {"states": states, "seen": seen, "weight": weight, "pooled": pooled, "real": real}
        return self.p["out"] @ pooled + self.p["bias"][0]

    def odds(self, gates: dict[str, np.ndarray], windows: np.ndarray) -> np.ndarray:
        """``forward`` in portions that stay in the processor's cache."""
        return np.concatenate([self.forward(gates, windows[i:i + 1024]) for i in range(0, len(windows), 1024)])

    def gradients(self, words: Sequence[str], windows: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        h, p, k = HIDDEN, self.p, {}
        grams, begin = self.trigrams(words)
        vectors = self.embed(words)
        odds = self.forward(self.gate_inputs(vectors), windows, k)
        d = (_sigmoid(odds) - label).astype(np.float32) / len(label)
        g = {"out": k["pooled"] @ d, "bias": d.sum(keepdims=True)}
        d_pooled = p["out"][:, None] * d
        d_weight = np.einsum("thn,hn->tn", k["states"], d_pooled)
        d_weight = k["weight"] * (d_weight - (k["weight"] * d_weight).sum(axis=0))
        g["query"] = np.einsum("thn,tn->h", k["seen"], d_weight)
        d_seen = d_weight[:, None] * p["query"][:, None] * (1 - k["seen"] ** 2)
        g["attend"] = (k["states"] @ d_seen.transpose(0, 2, 1)).sum(axis=0)
        d_states = k["weight"][:, None] * d_pooled + p["attend"] @ d_seen
        d_vectors = np.zeros_like(vectors)
        for side, order, at in (("f", range(windows.shape[1] - 1, -1, -1), slice(0, h)), ("b", range(windows.shape[1]), slice(h, 2 * h))):
            d_now, back = np.zeros((h, len(windows)), np.float32), p[f"back_{side}"]
            g[f"back_{side}"] = np.zeros_like(back)
            d_steps = np.zeros((windows.shape[1], len(windows), 3 * h), np.float32)
            for t in order:
                before, u, z, r, new = k[side, t]
                d_now = (d_now + d_states[t, at]) * k["real"][t]
                d_new = d_now * (1 - z) * (1 - new ** 2)
                d_z, d_r = d_now * (before - new) * z * (1 - z), d_new * u[2 * h:] * r * (1 - r)
                d_steps[t] = np.concatenate([d_z, d_r, d_new]).T
                d_u = np.concatenate([d_z, d_r, d_new * r])
                g[f"back_{side}"] += before @ d_u.T
                d_now = d_now * z + back @ d_u
            d_gate = summed(windows.T.ravel(), d_steps.reshape(-1, 3 * h), len(words))
            g[f"in_{side}"], g[f"add_{side}"] = vectors.T @ d_gate, d_gate.sum(axis=0)
            d_vectors += d_gate @ p[f"in_{side}"].T
        g["words"] = summed(np.array([self.vocabulary.get(w, 0) for w in words]), d_vectors, len(p["words"]))
        g["words"][0] = 0
        sizes = np.diff(np.append(begin, len(grams)))
        g["trigrams"] = summed(grams, np.repeat(d_vectors / sizes[:, None], sizes, axis=0), TRIGRAMS)
        return g


def summed(places: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows of each place from 0 to ``n``; rows at negative places are left out."""
    out = np.zeros((n, rows.shape[1]), rows.dtype)
    order = np.argsort(places, kind="stable")[(places < 0).sum():]
    if len(order):
        sorted_places = places[order]
        first = np.flatnonzero(np.diff(sorted_places, prepend=-1))
        out[sorted_places[first]] = np.add.reduceat(rows[order], first, axis=0)
    return out


def cut_windows(numbers: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over each document's word numbers, padded with -1, and each document's first window.

    Every document has at least one window.
    """
    blocks = np.maximum(1, -(-lengths // STRIDE))
    first = np.cumsum(blocks) - blocks
    laid = np.full((blocks.sum() + 1) * STRIDE, -1, numbers.dtype)
    laid[np.repeat(first * STRIDE - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(numbers))] = numbers
    laid = laid.reshape(-1, STRIDE)
    windows = np.concatenate([laid[:-1], laid[1:]], axis=1)
    last = first + blocks - 1
    windows[last, STRIDE:] = -1
    # The last block alone repeats the end of the window before it.
    keep = np.ones(len(windows), bool)
    keep[last[blocks > 1]] = False
    return windows[keep], first - (np.cumsum(blocks > 1) - (blocks > 1))


class Scorer:
    """Scores texts; gate inputs of words met before are kept."""

    def __init__(self, network: Network):
        self.network = network
        self._forget()

    def _forget(self) -> None:
        # A word gets the next number when it is first asked for.
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.gates = {side: np.zeros((1 << 12, 3 * HIDDEN), np.float32) for side in "fb"}

    def _numbers(self, docs: list[list[str]]) -> np.ndarray:
        if len(self.known) > MAX_KNOWN:
            self._forget()
        begin = len(self.known)
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(docs)), np.int64)
        new = list(islice(self.known, begin, None))
        if new:
            made = self.network.gate_inputs(self.network.embed(new))
            while len(self.gates["f"]) < len(self.known):
                self.gates = {s: np.concatenate([g, np.zeros_like(g)]) for s, g in self.gates.items()}
            for side in "fb":
                self.gates[side][begin:len(self.known)] = made[side]
        return numbers

    def window_odds(self, docs: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        numbers = self._numbers(docs)
        windows, first = cut_windows(numbers, np.array([len(d) for d in docs]))
        return self.network.odds(self.gates, windows), first

    def scores(self, texts: list[str]) -> np.ndarray:
        odds, first = self.window_odds([_words(t) for t in texts])
        return _sigmoid(np.maximum.reduceat(odds, first).astype(np.float64) - self.network.shift)


def train(texts: list[str], labels: Sequence[int], seed: int = 7, rounds: int = 3, epochs: int = 3) -> Network:
    """Fit a network to labelled documents whose toxic passages are not marked.

    Each round takes the windows that matter, toxic documents' most suspicious
    ones and clean documents' too, and learns to tell them apart.  The first
    round finds them by the words that toxic documents have and clean ones
    lack, later rounds by the network itself.  At last the log-odds are shifted
    so that 0.5 separates the documents best.
    """
    rng = np.random.default_rng(seed)
    toxic, shares = np.array(labels) == 1, [Counter(), Counter()]
    # Long documents are held as word numbers, which take less room than their words.
    number: dict[str, int] = defaultdict(count().__next__)
    docs = []
    for text, t in zip(texts, toxic):
        words = _words(text)
        shares[int(t)].update(set(words))
        docs.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
    vocabulary = {w: i + 1 for i, (w, k) in enumerate((shares[0] + shares[1]).most_common(VOCABULARY)) if k > 2}
    network = Network(vocabulary, seed)
    if toxic.all() or not toxic.any():
        network.p["out"][:] = 0
        network.shift = -4.0 if toxic.any() else 4.0
        return network
    n = [int((~toxic).sum()), int(toxic.sum())]
    # How many standard errors a word's share of the toxic documents lies above its share of the clean ones.
    weight = {}
    for w, i in vocabulary.items():
        share = (shares[0][w] + shares[1][w] + 1) / (n[0] + n[1] + 2)
        weight[w] = (shares[1][w] / n[1] - shares[0][w] / n[0]) / np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]))
        network.p["words"][i, 0] = np.clip(weight[w], -6, 6) / 3
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    names = list(number)
    windows, first = cut_windows(np.concatenate(docs), np.array([len(d) for d in docs]))
    owner = np.repeat(np.arange(len(docs)), np.diff(np.append(first, len(windows))))
    signal = np.append([weight.get(w, 0.0) for w in names], 0.0)
    merit = np.concatenate([signal[windows[i:i + 4096]].max(axis=1) for i in range(0, len(windows), 4096)])
    step = 0
    for turn in range(rounds):
        if turn:
            gates = network.gate_inputs(network.embed(names))
            merit = network.odds(gates, windows)
        order = np.lexsort((-merit, owner))
        place = np.arange(len(order)) - first[owner[order]]
        picked = order[place < np.where(toxic[owner[order]], 2, 1)]
        clean = np.flatnonzero(~toxic[owner])
        picked = np.concatenate([picked, rng.choice(clean, min(len(clean), 2 * n[1] + 500), replace=False)])
        for _ in range(max(epochs, -(-LEAST_STEPS * BATCH // len(picked)))):
            rng.shuffle(picked)
            for i in range(0, len(picked), BATCH):
                chosen = windows[picked[i:i + BATCH]]
                used, local = np.unique(chosen, return_inverse=True)
                local = local.reshape(chosen.shape)
                if used[0] < 0:
                    used, local = used[1:], local - 1
                if not len(used):
                    continue
                step += 1
                grads = network.gradients([names[u] for u in used], local, toxic[owner[picked[i:i + BATCH]]])
                for k, g in grads.items():
                    a, b = moment[k]
                    a += 0.1 * (g - a)
                    b += 0.001 * (g * g - b)
                    network.p[k] -= 0.01 * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    gates = network.gate_inputs(network.embed(names))
    odds = network.odds(gates, windows)
    worst = np.maximum.reduceat(odds, first)
    order = np.argsort(worst)
    # Errors if everything above the i-th document counts as toxic.
    errors = np.concatenate([[0], np.cumsum(toxic[order])]) + np.concatenate([np.cumsum(~toxic[order][::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())
    edge = np.concatenate([[worst[order[0]] - 2], (worst[order][1:] + worst[order][:-1]) / 2, [worst[order[-1]] + 2]])
    network.shift = float(np.median(edge[best]))
    return network


def fit(rows: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> Network:
    """Train on a bounded sample of the labelled rows that are not held out."""
    marked = labels.select(F.col(key).alias("label_key"), F.col(label).alias("label")).filter(F.col("label").isin(0, 1))
    chosen = bounded_sample(marked, "label", "label_key", sample)
    found = (rows.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
             .join(F.broadcast(chosen), F.col("key") == F.col("label_key")).select("label_key", "text", "label").toPandas())
    found = found.sort_values(["label_key", "text"])
    return train(list(found["text"]), list(found["label"]))


def score_toxicity(rows: DataFrame, network: Network, key: str | Sequence[str] = "doc_id", text: str = "text") -> DataFrame:
    """Score from 0 to 1 of every row's whole text, beside its key (one column or several); from 0.5 on a text counts as toxic.

    Null texts count as empty and get the score of a text without words;
    repeated rows each get a row; other columns are not read.
    """
    model = rows.sparkSession.sparkContext.broadcast(network)

    def make():
        drop_tables()
        scorer = Scorer(model.value)
        return lambda texts: {"score": scorer.scores(texts)}

    return map_texts(rows, text, [key] if isinstance(key, str) else key, "score double", make)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from labelled rows that are not held out."""
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    network = fit(documents, spark.read.parquet(os.path.join(folder, "labels.parquet")))
    return score_toxicity(documents, network).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
