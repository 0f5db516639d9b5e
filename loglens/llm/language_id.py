"""Language identification: multinomial naive Bayes over hashed character n-grams.

Character sequences of one to three characters are hashed into a fixed number
of buckets. Training counts buckets per language over all labelled texts, in
parallel, and sums the counts; the model is a matrix of log probabilities of
one row a bucket and one column a language. It is broadcast, and every task
scores a batch of texts at once from the sparse matrix of their n-gram counts.
Where there are very many languages, the matrix is made and used in groups of
columns, so that its size stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.lineage import cut_lineage

BUCKETS = 1 << 15
#: Languages scored together; their matrix takes 64 MB.
GROUP = 256
#: Characters that are hashed at once, and texts that are scored at once.
CHUNK, TEXTS = 1 << 18, 64
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``log_p[b, k]``: log probability of bucket ``b`` in text of ``languages[k]``."""

    languages: list[str]
    log_p: np.ndarray


def _ngrams(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all n-grams of a text, in chunks."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(chars), CHUNK):
        one = chars[start : start + CHUNK + 2] * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + one[1:]
        three = (two[:-1] ^ (two[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + one[2:]
        for grams in (one, two, three):
            yield ((grams[:CHUNK] * np.uint32(0x27D4EB2F)) >> np.uint32(17)).astype(np.intp)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for grams in _ngrams(text):
                own += np.bincount(grams, minlength=BUCKETS)
    for lang, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.record_batch({"lang": pa.array([lang] * len(used), pa.string()), "bucket": used.astype(np.int32), "n": own[used]})


def train(labelled: DataFrame) -> list[LanguageModel]:
    """Models of all rows of ``labelled`` that have a ``lang`` and a ``text``,
    each of up to GROUP languages in alphabetical order."""
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("lang").cast("string").alias("lang"), "text")
    counts = cut_lineage(rows.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    # Texts without a character give no counts, but are examples of their language all the same.
    languages = sorted(r["lang"] for r in rows.select("lang").distinct().toLocalIterator())
    models = []
    for start in range(0, len(languages), GROUP):
        own = languages[start : start + GROUP]
        seen = counts.where(F.col("lang").between(own[0], own[-1])).toPandas()  # at most BUCKETS rows a language
        matrix = np.full((BUCKETS, len(own)), 0.5)
        place = {lang: k for k, lang in enumerate(own)}
        matrix[seen["bucket"].to_numpy(np.intp), seen["lang"].map(place).to_numpy(np.intp)] += seen["n"].to_numpy()
        models.append(LanguageModel(own, np.log(matrix / matrix.sum(axis=0))))
    return models


def _log_likelihoods(texts: list[str], log_p: np.ndarray) -> np.ndarray:
    """Of each text in each language, from the counts of its n-grams."""
    counts = np.zeros((len(texts), BUCKETS), np.int64)
    for own, text in zip(counts, texts, strict=True):
        for grams in _ngrams(text):
            own += np.bincount(grams, minlength=BUCKETS)
    text, bucket = counts.nonzero()
    weighted = log_p[bucket] * counts[text, bucket][:, None]
    return np.stack([np.bincount(text, column, len(texts)) for column in weighted.T], axis=1)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


_SCORED = "doc_id long, text string, lang_pred string, best double, total double"


def _score(shared: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds a model's languages to what earlier ones found: ``best`` is the
    largest log likelihood so far, ``total`` the sum of all relative to it."""
    model = shared.value
    for batch in batches:
        labels, best, total = batch["lang_pred"].to_pylist(), *(batch[c].to_numpy(zero_copy_only=False).copy() for c in ("best", "total"))
        for start in range(0, batch.num_rows, TEXTS):
            texts = batch["text"].slice(start, TEXTS).to_pylist()
            rows = [k for k, text in enumerate(texts) if _has_letter(text)]
            found = _log_likelihoods([texts[k] for k in rows], model.log_p)
            for k, own in zip(rows, found, strict=True):
                k, top = k + start, int(own.argmax())
                most = max(best[k], own[top])
                total[k] = total[k] * np.exp(best[k] - most) + np.exp(own - most).sum()
                if own[top] > best[k]:
                    labels[k] = model.languages[top]
                best[k] = most
        yield pa.record_batch([batch["doc_id"], batch["text"], pa.array(labels, pa.string()), pa.array(best), pa.array(total)], names=[c.split()[0] for c in _SCORED.split(", ")])


def identify(docs: DataFrame, models: list[LanguageModel]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the posterior probability of
    that language, all languages being equally likely beforehand).

    Only doc_id and text are read. A NULL text, a text without a letter, or
    models without languages give ``und`` with score 0. Ties go to the first
    language in alphabetical order.
    """
    scored = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.lit(UNKNOWN).alias("lang_pred"),
        F.lit(float("-inf")).alias("best"), F.lit(0.0).alias("total"),
    )
    for model in models:
        scored = scored.mapInArrow(partial(_score, docs.sparkSession.sparkContext.broadcast(model)), _SCORED)
    return scored.select("doc_id", "lang_pred", F.when(F.col("total") > 0, 1 / F.col("total")).otherwise(0.0).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, which training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
