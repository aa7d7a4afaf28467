"""Score texts for toxicity after learning from confirmed toxic examples only.

Few corpora have reliable negative labels, so the classifier learns from
positive and unlabelled texts: the risk on negatives is what the unlabelled
texts show minus the share that toxic ones contribute at the class prior. An
estimate below zero means overfitting, and its gradient is then reversed
(non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.rows import column, packed, unpacked
from larder.llm.words import words_of
from larder.sources.storage import run_folder

SLOT_BITS = 22
#: Beginnings of words, in bytes, let inflected forms share what was learnt.
BEGINNINGS = (4, 5, 6, 7, 8)
SAMPLE_SCHEMA = "toxic boolean, slots array<int>"


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of a logistic model over hashed words and word beginnings."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per block: first and last row, then the text and the slot of every feature."""
    shift = np.uint64(64 - SLOT_BITS)
    for words in words_of(texts, fold_case=True, letters=True, beginnings=BEGINNINGS):
        rows = [words.row, *[words.row[at] for at, _ in words.beginnings]]
        slots = [(h >> shift).astype(np.int32) for h in (words.hash, *[h for _, h in words.beginnings])]
        yield words.first, words.last, np.concatenate(rows), np.concatenate(slots)


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, rows, slots in _features(batch.column("text")):
            pairs = np.unique((rows.astype(np.int64) << 32) | slots)
            bounds = np.searchsorted(pairs >> 32, np.arange(last - first + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(first, last - first), lists], names=["toxic", "slots"])


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each slot occurs, per batch."""
    for batch in batches:
        toxic, lists = batch.column("toxic").to_numpy(zero_copy_only=False), batch.column("slots")
        of_toxic = np.repeat(toxic, np.diff(lists.offsets.to_numpy()))
        slots, at = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        counts = [np.bincount(at[which], minlength=len(slots)) for which in (of_toxic, ~of_toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(slots), *map(pa.array, counts)], names=["slot", "in_toxic", "in_other"])


def _only(useful: np.ndarray):
    """Keep the slots in ``useful``, as places in that array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("slots")
            slots = lists.flatten().to_numpy()
            at = np.minimum(np.searchsorted(useful, slots), len(useful) - 1)
            kept = useful[at] == slots
            ends = np.append(0, np.cumsum(kept))[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at[kept], pa.int32()))], names=["toxic", "slots"])

    return run


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    id: str = "doc_id",
    text: str = "text",
    max_toxic: int = 4000,
    max_unlabelled: int = 12000,
) -> ToxicityModel:
    """Fit a model on documents named in ``toxic_ids`` (one column) and a sample of all ``docs``.

    ``prior`` is the share of toxic texts among all. At most ``max_toxic`` and
    ``max_unlabelled`` documents, those with the smallest hashed ids, are
    used. Their features are counted by the tasks, and only those that toxic
    texts favour reach the driver. Without any toxic example every score is
    the prior.
    """

    def sample(ids: DataFrame, most: int, toxic: bool) -> DataFrame:
        key = column(ids.columns[0])
        return ids.select(key.alias("sampled")).filter("sampled is not null").orderBy(F.xxhash64("sampled"), "sampled").limit(most).withColumn("toxic", F.lit(toxic))

    chosen = sample(toxic_ids, max_toxic, True).unionByName(sample(docs.select(column(id)), max_unlabelled, False))
    texts = docs.select(column(id).alias("id"), F.lower(column(text)).alias("text"))
    rows = texts.join(F.broadcast(chosen), F.col("id") == F.col("sampled")).select("text", "toxic")
    path = f"{run_folder(docs.sparkSession, 'toxicity')}/samples"
    rows.mapInArrow(_feature_lists, SAMPLE_SCHEMA).write.parquet(path)
    samples = docs.sparkSession.read.schema(SAMPLE_SCHEMA).parquet(path)
    n_toxic, n_other = samples.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    base = float(np.log(prior / (1 - prior))) if 0 < prior < 1 else -5.0
    nothing = ToxicityModel(np.zeros(0, np.int32), np.zeros(0, np.float32), base)
    if not n_toxic or not n_other:
        return nothing
    counts = samples.mapInArrow(_slot_counts, "slot int, in_toxic long, in_other long").groupBy("slot").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_other").alias("in_other"))
    favoured = (F.col("in_toxic") >= max(3, n_toxic / 500)) & (F.col("in_toxic") / n_toxic > 2 * F.col("in_other") / n_other)
    useful = np.sort(counts.filter(favoured).select("slot").toArrow().column("slot").to_numpy())
    if not len(useful):
        return nothing
    found = samples.mapInArrow(_only(useful), SAMPLE_SCHEMA).toArrow()
    lists = found.column("slots").combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    toxic = found.column("toxic").to_numpy().astype(bool)
    rows_ = np.repeat(np.arange(len(toxic)), np.diff(lists.offsets.to_numpy()))
    values = _fit(rows_, lists.flatten().to_numpy(), toxic, len(useful), prior, base)
    return ToxicityModel(useful.astype(np.int32), values[:-1].astype(np.float32), float(values[-1]))


def _fit(rows: np.ndarray, at: np.ndarray, toxic: np.ndarray, n_features: int, prior: float, base: float, steps: int = 400, decay: float = 1e-4) -> np.ndarray:
    """Minimise the non-negative risk by Adam; returns a weight per feature, then the bias."""
    n_toxic, n_other = toxic.sum(), (~toxic).sum()
    values = np.zeros(n_features + 1)
    values[-1] = base
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        z = np.bincount(rows, weights=values[at], minlength=len(toxic)) + values[-1]
        chance = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        negative_loss = np.logaddexp(0, z)
        excess = negative_loss[~toxic].mean() - prior * negative_loss[toxic].mean()
        as_negative = np.where(toxic, -prior * chance / n_toxic, chance / n_other)
        as_positive = np.where(toxic, prior * (chance - 1) / n_toxic, 0.0)
        slope = as_positive + as_negative if excess >= 0 else -as_negative
        gradient = np.append(np.bincount(at, weights=slope[rows], minlength=n_features) + decay * values[:-1], slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        values -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    # The prior also says how many unlabelled texts should come out as toxic.
    z = np.bincount(rows, weights=values[at], minlength=len(toxic)) + values[-1]
    levels, counts = np.unique(z[~toxic], return_counts=True)
    share = np.cumsum(counts[::-1])[::-1] / n_other
    cut = int(np.abs(share - prior).argmin())
    values[-1] -= (levels[cut] + levels[max(0, cut - 1)]) / 2
    return values


def _scores(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << SLOT_BITS, dtype=np.float32)
        weights[model.slots] = model.weights
        known = np.zeros(1 << SLOT_BITS, dtype=bool)
        known[model.slots] = True
        for batch in batches:
            total = np.full(len(batch), model.bias)
            for first, last, rows, slots in _features(batch.column("text")):
                hit = known[slots]
                pairs = np.unique((rows[hit].astype(np.int64) << 32) | slots[hit])
                total[first:last] += np.bincount(pairs >> 32, weights=weights[pairs & 0xFFFFFFFF], minlength=last - first)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], names=["row", "toxicity"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1; from 0.5 on a text is more likely toxic than not.

    Each text is scored whole, by the presence of words, so repeating one does
    not count more. NULL and empty texts get the model's base rate. Repeated
    rows get equal scores.
    """
    source = packed(docs, text=F.lower(column(text)))
    scored = source.mapInArrow(_scores(model), source.select("row").schema.add("toxicity", "double"))
    return unpacked(scored, docs.columns, toxicity=F.col("toxicity"))
