"""Text quality by a small convolutional network over bytes.

Bytes are embedded, filters of ``BLOCKS * STEP`` bytes slide over the whole text
by ``STEP`` bytes, each filter keeps its strongest response, and a logistic unit
combines these into one probability.  Training and scoring are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.folds import fold
from pulseboard.llm.storage import read_table, staged
from pulseboard.llm.text import text_bytes

STEP, BLOCKS, WIDTH, FILTERS = 4, 3, 8, 32
PART_BLOCKS = 1 << 14
SAMPLE_PER_LABEL = 1500
SAMPLE_TEXT_BYTES = 16_384
Model = dict[str, np.ndarray]


def blocks_of(data: np.ndarray) -> np.ndarray:
    """Bytes as rows of STEP, padded with zeros by a filter's length so that
    every byte is seen by every part of a filter."""
    edge = (BLOCKS - 1) * STEP
    padded = np.zeros(edge + -(-len(data) // STEP) * STEP + edge, np.uint8)
    padded[edge:edge + len(data)] = data
    return padded.reshape(-1, STEP)


def responses(model: Model, blocks: np.ndarray) -> np.ndarray:
    """Filter outputs (windows x FILTERS) over consecutive blocks."""
    seen = model["embed"][blocks].reshape(len(blocks), -1)
    parts = seen @ model["filters"]
    n = len(blocks) - BLOCKS + 1
    return sum(parts[k:k + n, k * FILTERS:(k + 1) * FILTERS] for k in range(BLOCKS))


def pooled(model: Model, data: np.ndarray) -> np.ndarray:
    """Each filter's strongest response over the whole text (0 at least)."""
    best = np.zeros(FILTERS, np.float32)
    blocks = blocks_of(data)
    for at in range(0, len(blocks) - BLOCKS + 1, PART_BLOCKS):  # a part's last windows reach into the next part
        seen = blocks[at:at + PART_BLOCKS + BLOCKS - 1]
        np.maximum(best, responses(model, seen).max(axis=0) + model["shift"], out=best)
    return best


def probability(model: Model, data: np.ndarray) -> float:
    z = float(pooled(model, data) @ model["combine"] + model["bias"][0])
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(texts: list[bytes], labels: np.ndarray, weights: np.ndarray, epochs: int = 14, seed: int = 3) -> Model:
    """Fit by Adam on minibatches of 16; only the windows that won the pooling get a gradient."""
    rng = np.random.default_rng(seed)
    shapes = {"embed": (256, WIDTH), "filters": (STEP * WIDTH, BLOCKS * FILTERS), "shift": (FILTERS,), "combine": (FILTERS,), "bias": (1,)}
    scale = {"embed": 0.5, "filters": 0.15, "shift": 0.0, "combine": 0.1, "bias": 0.0}
    model = {k: (rng.standard_normal(s) * scale[k]).astype(np.float32) for k, s in shapes.items()}
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    blocks = [blocks_of(np.frombuffer(t, np.uint8)) for t in texts]
    step, filter_ids = 0, np.arange(FILTERS)
    for epoch in range(epochs):
        rate = 0.004 * (1 - epoch / epochs) + 0.0002
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 16)):
            grad = {k: np.zeros_like(v) for k, v in model.items()}
            for i in batch:
                out = responses(model, blocks[i]) + model["shift"]
                won = out.argmax(axis=0)
                top = np.maximum(out[won, filter_ids], 0)
                error = weights[i] * (1 / (1 + np.exp(-np.clip(top @ model["combine"] + model["bias"][0], -30, 30))) - labels[i])
                back = np.where(top > 0, error * model["combine"], 0).astype(np.float32)
                grad["combine"] += error * top
                grad["bias"] += error
                grad["shift"] += back
                for k in range(BLOCKS):
                    window = blocks[i][won + k]
                    seen = model["embed"][window].reshape(FILTERS, -1)
                    part = slice(k * FILTERS, (k + 1) * FILTERS)
                    grad["filters"][:, part] += (seen * back[:, None]).T
                    np.add.at(grad["embed"], window, (model["filters"][:, part].T * back[:, None]).reshape(FILTERS, STEP, WIDTH))
            step += 1
            for k, g in grad.items():
                g /= len(batch)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                model[k] -= rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Learn from a bounded sample of labelled documents.

    Of the documents with up to ``SAMPLE_TEXT_BYTES`` bytes of text,
    ``SAMPLE_PER_LABEL`` of each label are taken by hash.  Rows are weighted
    so that the sample stands for the labels' true shares.  A document with
    several labels counts with the lowest.  None if no label is known.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    shares = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    by_hash = F.xxhash64("doc_id")
    short = docs.where(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    known = staged(known.join(short.select("doc_id"), "doc_id", "left_semi"), "labelled")
    sample = None
    for quality in sorted(shares):
        part = known.where(F.col("quality") == quality).orderBy(by_hash, "doc_id").limit(SAMPLE_PER_LABEL)
        sample = part if sample is None else sample.unionByName(part)
    if sample is None:
        return None
    rows = short.select("doc_id", "text").join(F.broadcast(sample), "doc_id").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.doc_id, r.text))
    y = np.array([r.quality for r in rows], np.float32)
    counts = {q: max(int((y == q).sum()), 1) for q in (0, 1)}
    weights = np.array([shares[int(q)] / counts[int(q)] for q in y])
    texts, weights = [r.text.encode() for r in rows], weights / weights.mean()
    # An excerpt of a good text is good too: teaches that short does not mean bad.
    cut = [i for i in range(0, len(texts), 4) if y[i] == 1]
    texts += [texts[i][:20 + i % 180] for i in cut]
    return train(texts, np.append(y, y[cut]), np.append(weights, weights[cut] / 4).astype(np.float32))


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``score`` to (doc_id, text, ...) rows and drop the text.

    The score is the probability that the text is good; null and empty texts
    get the network's answer to no input.  Without a model every score is 0.5.
    """
    kept = [c for c in docs.columns if c not in ("text", "score")]
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shipped.value
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            scores = [0.5 if net is None else probability(net, data[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(scores, pa.float64())],
                                             names=[*kept, "score"])

    return docs.select(*kept, "text").mapInArrow(run, docs.select(kept).schema.add("score", "double"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
