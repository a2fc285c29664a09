"""Toxicity scores from a linear-chain conditional random field over words.

Documents are labelled as a whole, so word labels are derived first: a word is
toxic where it stands in a toxic document and is far more frequent in toxic
than in clean ones.  A two-state chain is fitted to these labelled words.  For
a new text, forward-backward gives every word's probability of being toxic;
the words with a high one are the offending spans, and their sum, calibrated
on the labelled documents, is the score.

Words outside the learnt lexicon all have the same potential.  A run of them
is one power of the chain's step matrix, so only lexicon words cost time and
the result is the same as stepping through the whole text.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemix.llm.staging import read_table, record_rows, text_or_empty

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 8000
#: Score from which a document counts as toxic.
THRESHOLD = 0.3
#: Word probability from which a word is reported as a span.
SPAN_THRESHOLD = 0.5
#: A lexicon entry is in at least this many toxic documents, and this share of them, and has at
#: least this log ratio.
LEAST_DOCUMENTS, LEAST_SHARE, LEAST_RATIO = 4, 0.03, 2.0
#: Lengths of word beginnings that may be lexicon entries, to catch inflected and compound forms.
STEMS = range(4, 9)
#: Words whose ratios a worker remembers; it starts afresh beyond that.
CACHED_WORDS = 500_000

WORD = re.compile(r"\w+")


def entries_of(word: str) -> list[str]:
    """Lexicon entries that a word can match: itself and, marked ``*``, its shorter beginnings."""
    return [word, *(word[:k] + "*" for k in STEMS if k < len(word))]


class WordRatios(dict):
    """Log ratio of each word: the highest of its lexicon entries, 0 without any."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ratio = max(self.lexicon.get(e, 0.0) for e in entries_of(word))
        return ratio


@dataclass
class ToxicityModel:
    """Chain potentials, lexicon and calibration.

    ``step[i, j]`` is the weight of going from state i to state j, 1 being
    toxic; a lexicon word multiplies state 1 by its own factor.
    """

    lexicon: dict[str, float]
    step: np.ndarray = field(default_factory=lambda: np.array([[0.99, 0.01], [0.9, 0.1]]))
    slope: float = 1.0
    bias: float = 0.0
    calibration: tuple[float, float] = (-3.0, 6.0)

    def __post_init__(self) -> None:
        self.ratios = WordRatios(self.lexicon)

    def _runs(self, gaps: np.ndarray) -> np.ndarray:
        """The step matrix to the power of each gap, scaled to a largest entry of 1."""
        values, vectors = np.linalg.eig(self.step)
        powers = (values / np.abs(values).max())[None, :] ** gaps[:, None]
        runs = np.einsum("ij,nj,jk->nik", vectors, powers, np.linalg.inv(vectors)).real
        return np.maximum(runs, 0) / runs.max(axis=(1, 2), keepdims=True)

    def marginals(self, positions: Sequence[int], factors: Sequence[float], length: int) -> np.ndarray:
        """Probability of state 1 at the given word positions of a text of ``length`` words."""
        at = np.array([-1, *positions, length - 1])
        runs = self._runs(np.diff(at).astype(float))
        forward, backward = [np.array([1.0, 0.0])], [np.ones(2)]
        for run, factor in zip(runs, factors):
            state = forward[-1] @ run * (1.0, factor)
            forward.append(state / state.sum())
        for run, factor in zip(runs[:0:-1], [1.0, *factors[:0:-1]]):
            state = run @ (backward[-1] * (1.0, factor))
            backward.append(state / state.sum())
        both = np.array(forward[1:]) * np.array(backward[1:])[::-1]
        return both[:, 1] / both.sum(axis=1)

    def read(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Score of a text and its toxic spans (start, end, probability)."""
        lower = text.lower() if len(text.lower()) == len(text) else text
        ratios = list(map(self.ratios.__getitem__, WORD.findall(lower)))
        if not any(ratios):
            return self._score(0.0), []
        hits = [(i, m, r) for i, (m, r) in enumerate(zip(WORD.finditer(lower), ratios)) if r]
        factors = [float(np.exp(self.slope * r + self.bias)) for _, _, r in hits]
        inside = self.marginals([i for i, _, _ in hits], factors, len(ratios))
        spans = [(m.start(), m.end(), float(p)) for (_, m, _), p in zip(hits, inside) if p >= SPAN_THRESHOLD]
        return self._score(float(inside.sum())), spans

    def _score(self, expected: float) -> float:
        """Probability that a document with this expected number of toxic words is toxic."""
        base, gain = self.calibration
        return float(1 / (1 + np.exp(-(base + gain * np.log1p(expected)))))


def lexicon_of(texts: Sequence[str], toxic: Sequence[int]) -> dict[str, float]:
    """Log ratio of document frequencies of the entries that mark toxic documents."""
    counts = Counter(), Counter()
    sizes = [toxic.count(0) + 1, toxic.count(1) + 1]
    for text, label in zip(texts, toxic):
        counts[label].update({e for word in set(WORD.findall(text.lower())) for e in entries_of(word)})
    least = max(LEAST_DOCUMENTS, LEAST_SHARE * sizes[1])
    ratios = {e: float(np.log((n + 0.5) / sizes[1]) - np.log((counts[0][e] + 0.5) / sizes[0]))
              for e, n in counts[1].items() if n >= least}
    return {e: r for e, r in ratios.items() if r >= LEAST_RATIO}


def fit_toxicity(texts: Sequence[str], toxic: Sequence[int], rounds: int = 200) -> ToxicityModel:
    """Fit the chain on labelled documents.

    With word labels known, the most likely steps are their relative counts;
    the word potentials follow by gradient ascent on the labelled words'
    likelihood, and the calibration on the documents' labels.
    """
    toxic = list(toxic)
    model = ToxicityModel(lexicon_of(texts, toxic))
    if not model.lexicon or len(set(toxic)) < 2:
        share = (sum(toxic) + 1) / (len(toxic) + 2)
        return ToxicityModel({}, calibration=(float(np.log(share / (1 - share))), 0.0))
    steps, ratios, marks = np.ones((2, 2)), [], []
    for text, label in zip(texts, toxic):
        found = np.array([model.ratios[w] for w in WORD.findall(text.lower())])
        states = (found > 0).astype(int) * int(label)
        np.add.at(steps, (states[:-1], states[1:]), 1)
        ratios.append(found[found > 0])
        marks.append(np.full(len(ratios[-1]), float(label)))
    model.step = steps / steps.sum(axis=1, keepdims=True)
    prior = np.log(model.step[0, 1] / model.step[0, 0])
    x, y = np.concatenate(ratios), np.concatenate(marks)
    for _ in range(rounds):
        error = y - 1 / (1 + np.exp(-(prior + model.slope * x + model.bias)))
        model.slope += 0.1 * float((error * x).mean())
        model.bias += 0.5 * float(error.mean())
    model.calibration = _calibrate(model, texts, np.array(toxic, float))
    return model


def _calibrate(model: ToxicityModel, texts: Sequence[str], toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on the expected number of toxic words."""
    model.calibration = (0.0, 1.0)  # the log odds of a score are then the regressor itself
    odds = np.array([model.read(t)[0] for t in texts])
    features = np.stack([np.ones_like(odds), np.log(odds / (1 - odds))], axis=1)
    weight = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ weight))
        curvature = (features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2)
        weight += np.linalg.solve(curvature, features.T @ (toxic - p) - 1e-2 * weight)
    return float(weight[0]), float(weight[1])


def training_sample(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Rows (text, toxic) of up to ``limit`` labelled texts, in a fixed pseudo-random order of their ids."""
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    # The chosen ids are at most ``limit`` rows, so they can go to every task.
    texts = docs.select("doc_id", "text").where("text is not null")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic").limit(limit)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans``, array of (start, end, probability).

    Only ``text`` is read.  Null and empty texts get the score of a text
    without toxic words.  Repeated rows each get their own score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chain = shared.value
        for batch in batches:
            rows = [chain.read(text) for text in batch.to_pylist()]
            yield pa.StructArray.from_arrays([
                pa.array([s for s, _ in rows], pa.float64()),
                pa.array([[dict(zip(("start", "end", "probability"), x)) for x in spans] for _, spans in rows],
                         pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])))],
                names=["score", "spans"])

    scored = F.arrow_udf(read, "score double, spans array<struct<start:bigint,end:bigint,probability:double>>")
    return (docs.withColumn("_toxicity", scored(text_or_empty()))
            .withColumns({"toxicity": F.col("_toxicity.score"), "toxic_spans": F.col("_toxicity.spans")})
            .drop("_toxicity"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fitted_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model fitted on labelled documents that are not held out.

    One task holds the bounded sample and fits it; only the model comes back.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(record_rows(batches))
        model = fit_toxicity([text for text, _ in rows], [toxic for _, toxic in rows])
        yield pa.record_batch([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    sample = training_sample(docs, labels.where(~held_out(F.col("doc_id"))))
    fitted = sample.repartition(1).mapInArrow(fit, "model binary").collect()
    return pickle.loads(fitted[0].model) if fitted else fit_toxicity([], [])


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    # The rows travel as one column, so that their own columns may have any name.
    scored = score_toxicity(docs.select("text", F.struct("*").alias("_row")), fitted_model(docs, labels))
    return scored.where(F.col("toxicity") < threshold).select("_row.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labels that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fitted_model(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
