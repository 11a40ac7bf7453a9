"""Language identification by a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Texts learned from for each language, and the passage taken from each.
ROWS_PER_LANGUAGE, PASSAGE = 400, 400
#: Parts of a language's labelled texts that are sampled apart.
BUCKETS = 64
#: Hidden units of each direction, and bytes that the network reads in one go.
UNITS, SPAN = 8, 128
#: Spans read side by side.
LANES = 2048
STEPS, BATCH, RATE = 300, 128, 0.02
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def read_spans(spans: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray, trace: list | None = None
               ) -> np.ndarray:
    """States (position, unit, lane) after each byte of the columns of ``spans``.

    The gates z and r and the candidate n come from the byte and the state h:
    the new state is n + z (h - n).
    """
    h = np.zeros((UNITS, spans.shape[1]), np.float32)
    states = np.empty((len(spans), *h.shape), np.float32)
    for t, byte in enumerate(spans):
        x, u = np.take(inputs, byte, axis=1), recurrent @ h
        gates = _sigmoid(x[:2 * UNITS] + u[:2 * UNITS])
        z, r = gates[:UNITS], gates[UNITS:]
        n = np.tanh(x[2 * UNITS:] + r * u[2 * UNITS:])
        if trace is not None:
            trace.append((h, u[2 * UNITS:], z, r, n))
        h = n + z * (h - n)
        states[t] = h
    return states


def _through_time(spans: np.ndarray, recurrent: np.ndarray, trace: list, outer: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and recurrent weights, given those of the states."""
    d_inputs, d_recurrent = np.zeros((3 * UNITS, 256), np.float32), np.zeros_like(recurrent)
    carried = np.zeros_like(outer[0])
    for t in range(len(spans) - 1, -1, -1):
        h, u, z, r, n = trace[t]
        dh = outer[t] + carried
        dn = dh * (1 - z) * (1 - n * n)
        dz, dr = dh * (h - n) * z * (1 - z), dn * u * r * (1 - r)
        du = np.concatenate([dz, dr, dn * r])
        d_recurrent += du @ h.T
        carried = dh * z + recurrent.T @ du
        one_hot = np.zeros((spans.shape[1], 256), np.float32)
        one_hot[np.arange(spans.shape[1]), spans[t]] = 1
        d_inputs += np.concatenate([dz, dr, dn]) @ one_hot
    return d_inputs, d_recurrent


def logits_of(spans: np.ndarray, weights: dict[str, np.ndarray], traces: tuple = (None, None)
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores (position, language, lane) of every byte, and the states of both directions."""
    ahead = read_spans(spans, weights["inputs_a"], weights["recurrent_a"], traces[0])
    back = read_spans(spans[::-1], weights["inputs_b"], weights["recurrent_b"], traces[1])[::-1]
    return weights["out_a"] @ ahead + weights["out_b"] @ back + weights["bias"], ahead, back


def _softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return e / e.sum(axis=axis, keepdims=True)


def train(texts: list[bytes], labels: list[int], n_labels: int, seed: int = 42) -> dict[str, np.ndarray]:
    """Weights learned by backpropagation through time; every position of a span has its label."""
    random = np.random.default_rng(seed)
    normal = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)
    weights = {"inputs_a": normal(3 * UNITS, 256), "recurrent_a": normal(3 * UNITS, UNITS),
               "inputs_b": normal(3 * UNITS, 256), "recurrent_b": normal(3 * UNITS, UNITS),
               "out_a": normal(n_labels, UNITS), "out_b": normal(n_labels, UNITS),
               "bias": np.zeros((n_labels, 1), np.float32)}
    moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in weights.items()}
    length = SPAN // 2
    for step in range(1, STEPS + 1):
        chosen = random.integers(0, len(texts), BATCH)
        spans = np.zeros((length, BATCH), np.uint8)
        for lane, i in enumerate(chosen):
            start = random.integers(0, max(1, len(texts[i]) - length + 1))
            own = texts[i][start:start + length]
            spans[:len(own), lane] = np.frombuffer(own, np.uint8)
        traces: tuple[list, list] = ([], [])
        logits, ahead, back = logits_of(spans, weights, traces)
        error = _softmax(logits, 1)
        error[:, np.array(labels)[chosen], np.arange(BATCH)] -= 1
        error *= (spans > 0)[:, None] / np.float32(spans.size)
        grads = {"out_a": np.einsum("tkb,thb->kh", error, ahead, optimize=True),
                 "out_b": np.einsum("tkb,thb->kh", error, back, optimize=True),
                 "bias": error.sum(axis=(0, 2))[:, None]}
        grads["inputs_a"], grads["recurrent_a"] = _through_time(
            spans, weights["recurrent_a"], traces[0], weights["out_a"].T @ error)
        grads["inputs_b"], grads["recurrent_b"] = _through_time(
            spans[::-1], weights["recurrent_b"], traces[1], (weights["out_b"].T @ error)[::-1])
        rate = RATE * (1 - step / (STEPS + 1))
        for name, g in grads.items():  # Adam
            mean, square = moments[name]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            weights[name] -= (rate * (mean / (1 - 0.9 ** step))
                              / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return weights


def pooled(texts: list[bytes], weights: dict[str, np.ndarray]) -> np.ndarray:
    """Each text's mean probabilities over all of its positions; rows of zeros for empty texts.

    Texts are read whole, in spans of ``SPAN`` bytes that start afresh.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    n_spans = -(-sizes // SPAN)
    owner = np.repeat(np.arange(len(texts)), n_spans)
    whole = np.frombuffer(b"".join([t.ljust(n * SPAN, b"\0") for t, n in zip(texts, n_spans.tolist())]),
                          np.uint8).reshape(-1, SPAN)
    filled = np.minimum(sizes[owner] - SPAN * (np.arange(len(owner)) - (np.cumsum(n_spans) - n_spans)[owner]),
                        SPAN)
    sums = np.zeros((len(texts), len(weights["bias"])))
    for at in range(0, len(whole), LANES):
        spans = np.ascontiguousarray(whole[at:at + LANES].T)
        e = np.exp(logits_of(spans, weights)[0])
        e *= (np.arange(SPAN)[:, None] < filled[at:at + LANES])[:, None] / e.sum(axis=1, keepdims=True)
        np.add.at(sums, owner[at:at + LANES], e.sum(axis=0).T)
    return sums / np.maximum(sizes, 1)[:, None]


def _held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_languages(docs: DataFrame, seed: int = 42, texts_each: int = ROWS_PER_LANGUAGE,
                  passage: int = PASSAGE) -> tuple[list[str], dict[str, np.ndarray]]:
    """Languages, and weights learned from a sample of the labelled texts that are not held out.

    Held out are the documents whose id, as text, has a CRC-32 of 2 modulo 4.
    The sample is bounded: ``texts_each`` texts of each language, and of each
    a ``passage`` of so many characters at a place that its hash picks.  A
    language's texts are dealt to buckets, which are cut to that size before
    they meet, so one language may fill the table.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    start = F.pmod(order, F.greatest(F.length("text") - passage, F.lit(1))) + 1
    rows = (docs.filter(~_held_out() & F.col("lang").isNotNull() & (F.length("text") > 0))
            .select("lang", "doc_id", F.expr("text").substr(start.cast("int"), F.lit(passage)).alias("passage"))
            .withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
            .withColumn("bucket", F.pmod(F.hash("order"), F.lit(BUCKETS))))
    for key in (["lang", "bucket"], ["lang"]):
        rows = rows.withColumn("n", F.row_number().over(
            Window.partitionBy(*key).orderBy("order", "passage"))).filter(F.col("n") <= texts_each)
    rows = rows.orderBy("lang", "n").collect()
    languages = sorted({row["lang"] for row in rows})
    number = {lang: i for i, lang in enumerate(languages)}
    texts, labels = [r["passage"].encode() for r in rows], [number[r["lang"]] for r in rows]
    return languages, train(texts, labels, len(languages), seed) if rows else {}


def predict_languages(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The language of each text: ``document`` (``columns`` of the input, all by default),
    ``held_out``, ``lang_pred`` and ``score``.

    Learns from ``docs`` itself (``doc_id``, ``text`` and ``lang``), see
    :func:`fit_languages`; predictions read the text alone.  The network gives
    every byte of the whole text its probabilities; their means decide, and
    the largest is the ``score``.  Texts that are null or have no letter are
    ``und`` with score 0, and so is every text if nothing is labelled.
    """
    languages, weights = fit_languages(docs)
    inputs = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("document"),
                         _held_out().alias("held_out"), "text")
    kind = inputs.schema["document"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = pc.fill_null(part["text"], "").to_pylist()
                lettered = [bool(languages) and any(map(str.isalpha, t)) for t in texts]
                found = pooled([t.encode() if ok else b"" for t, ok in zip(texts, lettered)],
                               weights) if any(lettered) else np.zeros((len(texts), 1))
                yield pa.RecordBatch.from_arrays([
                    part["document"], part["held_out"],
                    pa.array([languages[i] if ok else UNKNOWN
                              for i, ok in zip(found.argmax(axis=1).tolist(), lettered)], pa.string()),
                    pa.array(np.minimum(found.max(axis=1), 1.0))],
                    ["document", "held_out", "lang_pred", "score"])

    return inputs.mapInArrow(
        predict, f"document {kind}, held_out boolean, lang_pred string, score double")


def keep_identified(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """``docs`` whose language is recognised with at least ``least_score``, in the same columns."""
    return predict_languages(docs).filter(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select("document.*")
