"""Text quality by attention-based multiple-instance learning.

Only whole documents have labels, but junk often fills just a part of one. A
document is therefore a bag of passages. Each passage is encoded as a histogram
of neighbouring byte classes and as the share of bytes that repeat; gated attention, learned from the documents'
labels, weighs the passages, and the weighted sum is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.textbytes import slices, small_batches

PASSAGE_BYTES = 512
#: Labelled documents to learn from at most, drawn by a hash of their ids.
TRAINING_DOCUMENTS = 4000
#: Bytes of text to learn from at most; their encodings take twice that.
TRAINING_BYTES = 64 << 20
HIDDEN, STEPS, RATE, DECAY, SEED = 16, 120, 0.03, 1e-4, 7

#: Bytes in 16 classes: 0 other control bytes, 1 space, 2 line break, 3 lower case, 4 upper case, 5 digit,
#: 6 to 13 groups of punctuation, 14 and 15 beyond ASCII.
CLASSES = np.zeros(256, np.int32)
for _number, _members in enumerate((b" \t", b"\n\r", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789",
                                    b".", b",;:", b"!", b"?'\"-", b"*#%$", b"&@", b"|/\\_~^=+`", b"()[]{}<>"), 1):
    CLASSES[list(_members)] = _number
CLASSES[128:192], CLASSES[192:] = 14, 15
#: How far back a byte is compared, to notice words said over and over.
LAGS = range(3, 15)
PAIRS = 256
FEATURES = PAIRS + 1


def encode_passages(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encodings of all passages of the texts in ``data``, and where each text's passages start.

    An empty text is one empty passage.
    """
    count = np.maximum(1, -(-np.diff(at) // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(count)])
    sizes = np.full(first[-1], PASSAGE_BYTES)
    sizes[first[1:] - 1] = np.diff(at) - (count - 1) * PASSAGE_BYTES
    passage = np.repeat(np.arange(len(sizes)), sizes)
    kinds = CLASSES[data]
    pairs = 16 * kinds[:-1] + kinds[1:]
    inside = passage[1:] == passage[:-1]
    counts = np.bincount((passage[1:] * PAIRS + pairs)[inside], minlength=len(sizes) * PAIRS)
    encoded = np.zeros((len(sizes), FEATURES), np.float32)
    encoded[:, :PAIRS] = counts.reshape(-1, PAIRS)
    for lag in LAGS:
        again = np.flatnonzero(data[lag:] == data[:-lag]) + lag
        again = again[passage[again] == passage[again - lag]]
        encoded[:, PAIRS] = np.maximum(encoded[:, PAIRS], np.bincount(passage[again], minlength=len(sizes)))
    encoded /= np.maximum(1, sizes - 1)[:, None]
    return np.sqrt(encoded, out=encoded), first


@dataclass
class AttentionModel:
    """Gated attention over passages with a logistic score of their weighted sum."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]  # of tanh and gate, of attention, of the score with its bias

    def forward(self, passages: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        value, gate, attention, score = self.weights
        x = (passages - self.mean) / self.scale
        t, g = np.tanh(x @ value), 1 / (1 + np.exp(-np.clip(x @ gate, -30, 30)))
        raw, bag = (t * g) @ attention, np.repeat(np.arange(len(first) - 1), np.diff(first))
        e = np.exp(raw - np.maximum.reduceat(raw, first[:-1])[bag])
        a = e / np.add.reduceat(e, first[:-1])[bag]
        z = np.add.reduceat(a[:, None] * x, first[:-1], axis=0)
        p = 1 / (1 + np.exp(-np.clip(z @ score[:-1] + score[-1], -30, 30)))
        return x, t, g, bag, a, z, p

    def score(self, passages: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document."""
        return self.forward(passages, first)[-1]


def fit(passages: np.ndarray, first: np.ndarray, labels: np.ndarray) -> AttentionModel:
    """Learn all weights from document labels alone, by Adam over all documents at once."""
    random = np.random.default_rng(SEED)
    mean, scale = passages.mean(axis=0), passages.std(axis=0) + 0.02
    shapes = ((FEATURES, HIDDEN), (FEATURES, HIDDEN), (HIDDEN,), (FEATURES + 1,))
    model = AttentionModel(mean, scale, [random.normal(0, 0.05, s).astype(np.float32) for s in shapes])
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights]
    for step in range(1, STEPS + 1):
        x, t, g, bag, a, z, p = model.forward(passages, first)
        _, _, attention, score = model.weights
        error = ((p - labels) / len(labels)).astype(np.float32)
        # Of the attention logits: a softmax within each document.
        pull = a * (((x @ score[:-1]) - (z @ score[:-1])[bag]) * error[bag])
        inner = pull[:, None] * attention
        gradients = (x.T @ (inner * g * (1 - t * t)), x.T @ (inner * t * g * (1 - g)), (t * g).T @ pull, np.append(z.T @ error, error.sum()))
        for weight, (m, v), gradient in zip(model.weights, moments, gradients):
            gradient = gradient + DECAY * weight
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient * gradient - v)
            weight -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def train(
    documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, most_bytes: int = TRAINING_BYTES
) -> AttentionModel:
    """Fit a model to the ``label`` (0 or 1) that ``labels`` gives for some ``doc_id``.

    Learns from at most ``most`` labelled documents, and of these only from as
    many as have ``most_bytes`` of text together. Rows without an id or a label
    are left out. Without any, every document scores one half.
    """
    sample = (
        labels.select("doc_id", "label").where("doc_id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    # Only numbers of the few sampled documents reach the window.
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    before = F.sum("size").over(Window.orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    fitting = labelled.select("doc_id", size.alias("size")).withColumn("sum", before).where(F.col("sum") <= most_bytes)
    largest = fitting.agg(F.max("size")).first()[0] if sample.take(1) else None
    encoded = labelled.where(size <= F.lit(largest)).select("label", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in slices(batches, "text"):
            passages, first = encode_passages(data, at)
            bags = [passages[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([rows.column(0).cast(pa.int32()), pa.array(bags, pa.binary())], ["label", "passages"])

    rows = encoded.transform(small_batches).mapInArrow(encode, "label int, passages binary").toArrow().sort_by([("label", "ascending"), ("passages", "ascending")]) \
        if largest is not None else None
    if rows is None or not rows.num_rows:
        nothing = [np.zeros(s, np.float32) for s in ((FEATURES, HIDDEN), (FEATURES, HIDDEN), (HIDDEN,), (FEATURES + 1,))]
        return AttentionModel(np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32), nothing)
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows["passages"].to_pylist()]
    return fit(np.concatenate(bags), np.cumsum([0, *map(len, bags)]), rows["label"].to_numpy().astype(np.float32))


def with_quality(documents: DataFrame, model: AttentionModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability that a document has label 1; null texts count as empty.

    A column of that name is replaced.
    """
    documents = documents.drop(score)
    schema = documents.withColumn(score, F.lit(0.0)).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in slices(batches, text):
            found = model.score(*encode_passages(data, at)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found)], [*rows.schema.names, score])

    return documents.transform(small_batches).mapInArrow(add, schema)


def is_held_out(key: str = "doc_id"):
    """True for the third of ids that is kept from training to measure accuracy."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def trained_on_folder(spark: SparkSession, folder: str) -> AttentionModel:
    """A model of ``labels.quality`` under ``folder``, learned without the held-out third."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out())
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return train(documents, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document under ``folder``: its score and the label it predicts."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = with_quality(documents, trained_on_folder(spark, folder))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
