"""A gated recurrent word model in numpy: forward pass, truncated backpropagation, scoring.

Words are numbered by frequency. The output is factored: first the class of the next
word, then the word within its class, so a prediction costs two small softmaxes. Many
documents advance together, each in its own lane; a lane's state passes from window to window
and starts anew with the next document.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

WORDS = 1024
CLASS_WORDS = 32
HIDDEN = 16
LANES = 512
WINDOW = 16
RATE = 0.05

END, RARE = 0, 1


def new_parameters(counts: np.ndarray) -> dict[str, np.ndarray]:
    """The same starting point for every trainer: words as likely as ``counts`` says, whatever stands before."""
    rng = np.random.default_rng(0)
    shapes = {"into": (WORDS, 3 * HIDDEN), "state": (3 * HIDDEN, HIDDEN), "classes": (WORDS // CLASS_WORDS, HIDDEN), "words": (WORDS, HIDDEN)}
    out = {name: rng.normal(0, 0.1, shape).astype(np.float32) for name, shape in shapes.items()}
    share = (counts + 1.0).reshape(-1, CLASS_WORDS)
    bias = {"class_bias": np.log(share.sum(axis=1) / share.sum()), "word_bias": np.log(share / share.sum(axis=1, keepdims=True)).reshape(-1)}
    return out | {name: x.astype(np.float32) for name, x in bias.items()}


class Lanes(NamedTuple):
    """Documents laid one after another in lanes; row t holds every lane's word at step t."""

    words: np.ndarray
    begins: np.ndarray  #: whether a document begins there
    length: np.ndarray  #: of each lane, longest first
    lane: np.ndarray  #: of each document
    start: np.ndarray  #: of each document in its lane


def lay_out(words: np.ndarray, first: np.ndarray) -> Lanes:
    """Spreads documents over lanes of about equal length; every document has a word at least, its end."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    lanes = min(LANES, len(size))
    heap = [(0, k) for k in range(lanes)]
    lane, start = np.empty(len(size), np.int64), np.empty(len(size), np.int64)
    for doc, n in zip(order.tolist(), size[order].tolist()):
        at, k = heap[0]
        lane[doc], start[doc] = k, at
        heapq.heapreplace(heap, (at + n, k))
    length = np.zeros(lanes, np.int64)
    for at, k in heap:
        length[k] = at
    rank = np.argsort(-length, kind="stable")
    place = np.empty(lanes, np.int64)
    place[rank] = np.arange(lanes)
    lane, length = place[lane], length[rank]
    table = np.zeros((int(length[0]), lanes), np.uint16)
    step = np.arange(len(words)) - np.repeat(first[:-1] - start, size)
    table[step, np.repeat(lane, size)] = words
    begins = np.zeros(table.shape, bool)
    begins[start, lane] = True
    return Lanes(table, begins, length, lane, start)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max()
    np.exp(np.maximum(scores, -80, out=scores), out=scores)
    scores /= (scores @ np.ones(scores.shape[1], np.float32))[:, None]
    return scores


def _sigmoid(x: np.ndarray, out: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x)); numpy's exp is much quicker than its tanh."""
    np.exp(np.negative(np.maximum(x, -80, out=x), out=x), out=x)
    x += 1
    return np.reciprocal(x, out=out)


def _output(p: dict, state: np.ndarray, target: np.ndarray, grads: dict | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log of each target's probability, for targets in ascending order; with ``grads`` also the slope of the state."""
    n, of_class = np.arange(len(target)), target // CLASS_WORDS
    chances = _softmax(state @ p["classes"].T + p["class_bias"])
    logs = np.log(chances[n, of_class])
    slope = None
    if grads is not None:
        chances[n, of_class] -= 1
        grads["classes"], grads["class_bias"] = chances.T @ state, chances.sum(axis=0)
        grads["words"], grads["word_bias"] = np.zeros_like(p["words"]), np.zeros_like(p["word_bias"])
        slope = chances @ p["classes"]
    edges = np.searchsorted(of_class, np.arange(WORDS // CLASS_WORDS + 1))
    for k in np.flatnonzero(np.diff(edges)):
        rows, words = slice(edges[k], edges[k + 1]), slice(k * CLASS_WORDS, (k + 1) * CLASS_WORDS)
        chances, inner = _softmax(state[rows] @ p["words"][words].T + p["word_bias"][words]), target[rows] - k * CLASS_WORDS
        logs[rows] += np.log(chances[n[: len(inner)], inner])
        if grads is not None:
            chances[n[: len(inner)], inner] -= 1
            grads["words"][words], grads["word_bias"][words] = chances.T @ state[rows], chances.sum(axis=0)
            slope[rows] += chances @ p["words"][words]
    return logs, slope


def _forward(p: dict, given: np.ndarray, going: np.ndarray, state: np.ndarray) -> tuple:
    """States after each step, and what backpropagation needs: earlier states, gates, new content and its recurrent part.

    Arrays are (step, unit, lane), so that each gate is one block of memory.
    """
    steps, lanes = given.shape
    into = p["into"].take(given.reshape(-1), axis=0).reshape(steps, lanes, -1).transpose(0, 2, 1).copy()
    before, after, fresh, recurrent = (np.empty((steps, HIDDEN, lanes), np.float32) for _ in range(4))
    gates = np.empty((steps, 2 * HIDDEN, lanes), np.float32)
    for t in range(steps):
        old = np.multiply(state, going[t], out=before[t])
        mixed = p["state"] @ old
        recurrent[t] = mixed[2 * HIDDEN :]
        mixed[: 2 * HIDDEN] += into[t, : 2 * HIDDEN]
        gate = _sigmoid(mixed[: 2 * HIDDEN], out=gates[t])
        content = gate[:HIDDEN] * recurrent[t]
        content += into[t, 2 * HIDDEN :]
        content *= 2
        new = _sigmoid(content, out=fresh[t])  # tanh(x) is 2 * sigmoid(2 * x) - 1
        new *= 2
        new -= 1
        state = np.subtract(old, new, out=after[t])
        state *= gate[HIDDEN:]
        state += new
    return after, before, gates, fresh, recurrent


def _backward(p: dict, slopes: np.ndarray, going: np.ndarray, before, gates, fresh, recurrent, grads: dict) -> np.ndarray:
    """Slopes of the inputs of each step; those of earlier windows are cut off."""
    into = np.empty((slopes.shape[0], 3 * HIDDEN, slopes.shape[2]), np.float32)
    mixed = np.empty_like(into)
    reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
    by_new = (1 - update) * (1 - fresh * fresh)
    by_reset = recurrent * reset * (1 - reset)
    by_update = (before - fresh) * update * (1 - update)
    back, later = p["state"].T.copy(), np.float32(0)
    for t in reversed(range(len(slopes))):
        slope = slopes[t] + later
        new = np.multiply(slope, by_new[t], out=into[t, 2 * HIDDEN :])
        np.multiply(new, by_reset[t], out=into[t, :HIDDEN])
        np.multiply(slope, by_update[t], out=into[t, HIDDEN : 2 * HIDDEN])
        mixed[t, : 2 * HIDDEN] = into[t, : 2 * HIDDEN]
        np.multiply(new, reset[t], out=mixed[t, 2 * HIDDEN :])
        later = (slope * update[t] + back @ mixed[t]) * going[t]
    grads["state"] = (mixed @ before.transpose(0, 2, 1)).sum(axis=0)
    return into


def _adapt(p: dict, memory: dict, name: str, grad: np.ndarray, rows=slice(None)) -> None:
    """A step against the slope, shorter for parameters that have moved much already."""
    memory[name][rows] += grad**2
    p[name][rows] -= RATE * grad / np.sqrt(memory[name][rows])


def run(p: dict[str, np.ndarray], docs: Lanes, train: bool) -> np.ndarray | None:
    """Learns from documents, changing ``p``, or returns the log probability of every step of every lane."""
    steps, lanes = docs.words.shape
    given = np.vstack([np.zeros((1, lanes), np.uint16), docs.words[:-1]])
    logs = None if train else np.zeros((steps, lanes), np.float32)
    memory = {name: np.full_like(x, 1e-9) for name, x in p.items()} if train else None
    state = np.zeros((HIDDEN, lanes), np.float32)
    for t in range(0, steps, WINDOW):
        active = int(np.searchsorted(-docs.length, -t))  # lanes that are longer than t come first
        part = slice(t, t + WINDOW), slice(0, active)
        going = (~docs.begins[part]).astype(np.float32)
        after, *kept = _forward(p, given[part], going, state[:, :active])
        state = after[-1]
        valid = (np.arange(t, min(t + WINDOW, steps))[:, None] < docs.length[:active]).reshape(-1)
        target = docs.words[part].reshape(-1)
        order = np.argsort(target, kind="stable")
        order = order[valid[order]]
        grads = {} if train else None
        found, slope = _output(p, after.transpose(0, 2, 1).reshape(-1, HIDDEN).take(order, axis=0), target[order].astype(np.int64), grads)
        if not train:
            flat = np.zeros(len(target), np.float32)
            flat[order] = found
            logs[part] = flat.reshape(-1, active)
            continue
        slopes = np.zeros((len(target), HIDDEN), np.float32)
        slopes[order] = slope
        slopes = slopes.reshape(-1, active, HIDDEN).transpose(0, 2, 1)
        into = _backward(p, slopes, going, *kept, grads).transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)
        source = given[part].reshape(-1)
        order = np.argsort(source, kind="stable")
        heads = np.flatnonzero(np.r_[True, np.diff(source[order]) > 0])
        for name, grad in grads.items():
            _adapt(p, memory, name, grad / len(found))
        _adapt(p, memory, "into", np.add.reduceat(into.take(order, axis=0), heads) / len(found), source[order][heads])
    return logs


def document_logs(docs: Lanes, logs: np.ndarray) -> np.ndarray:
    """The log probability of each document."""
    total = np.vstack([np.zeros((1, logs.shape[1])), np.cumsum(logs, axis=0, dtype=np.float64)])
    order = np.lexsort((docs.start, docs.lane))
    lane, start = docs.lane[order], docs.start[order]
    end = np.where(np.r_[lane[1:] != lane[:-1], True], docs.length[lane], np.r_[start[1:], 0])
    out = np.empty(len(order))
    out[order] = total[end, lane] - total[start, lane]
    return out
