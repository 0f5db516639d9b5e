"""URL filtering by site rules and character language models.

Rules allow or block a host with its subdomains, from a path on; the longest
rule that fits a URL decides. URLs without a rule are judged by how they read:
one language model is learned from the URLs that rules allow and one from those
that they block, and a URL is blocked if the difference of its mean log
likelihoods is on the blocked side of a threshold.

The models are Markov models of variable order: each character is predicted
from the longest context before it that was seen in training, smoothed with the
shorter ones. Character sequences are counted over all URLs with a rule, in a
hashed table of fixed size, so the models do not grow with the data. A tenth of
these URLs is left out of the counts and sets the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest character sequence that is counted: a character and up to ORDER - 1 before it.
ORDER = 6
#: Hashed counters for each length of sequence: 2 models of 6 lengths take 12 MB.
BUCKETS = 1 << 18
#: Weight of the prediction from the next shorter context, in characters seen.
SMOOTHING = 2.0
#: Score steps per unit in which the threshold is searched, and the largest score told apart.
STEPS, MOST = 256, 16
ALLOW, BLOCK = "allow", "block"


@dataclass
class UrlModel:
    """``counts[verdict, length - 1, bucket]``: how often character sequences
    occur in URLs that rules allow (0) or block (1); URLs of a lower score than
    ``threshold`` are blocked. Without URLs of both kinds there are no counts,
    and everything is allowed."""

    counts: np.ndarray | None
    threshold: float = 0.0


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The rule (verdict, rule) that decides, as a struct of its two parts, or NULL.

    A rule is a host, and a path from its first ``/`` on. Among equally long
    rules that fit, the one with the longer host wins.
    """
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1].find("/"))):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _sequences(urls: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the character sequences of each length that end at each byte
    of the URLs (-1 where a URL is too short), the URL of each byte, and the
    number of URLs. Each URL gets a byte before and after it."""
    urls = pc.binary_join_element_wise("\x02", pc.fill_null(urls, ""), "\x03", "")
    sizes = pc.binary_length(urls).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer("".join(urls.to_pylist()).encode("utf-8", "surrogatepass"), np.uint8)
    url = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(data)) - (np.cumsum(sizes) - sizes)[url]
    buckets, hashes = np.full((ORDER, len(data)), -1), np.zeros(len(data), np.uint64)
    for k in range(ORDER):
        # One more character in front of the sequence.
        before = np.concatenate([np.zeros(k, np.uint64), data[: len(data) - k]]).astype(np.uint64)
        hashes = (hashes ^ (before + np.uint64(1 + k * 256))) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        buckets[k] = np.where(place >= k, ((hashes * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(46)).astype(np.int64), -1)
    return buckets, url, sizes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, ORDER, BUCKETS), np.int64)
    for batch in batches:
        blocked = batch["blocked"].to_numpy(zero_copy_only=False).astype(int)
        buckets, url, _ = _sequences(batch["url"])
        for kind in (0, 1):
            for k in range(ORDER):
                here = buckets[k][(blocked[url] == kind) & (buckets[k] >= 0)]
                counts[kind, k] += np.bincount(here, minlength=BUCKETS)
    counts = counts.ravel()
    used = np.flatnonzero(counts)
    yield pa.record_batch({"counter": used, "n": counts[used]})


def _log_likelihood(counts: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Of each byte, given the bytes before it."""
    chance = np.full(buckets.shape[1], 1 / 256)
    for k in range(ORDER):
        seen = np.where(buckets[k] >= 0, counts[k][buckets[k]], 0)
        if k == 0:
            context = counts[0].sum()
        else:  # the sequence that ended one byte earlier
            shorter = np.concatenate([[-1], buckets[k - 1][:-1]])
            context = np.where((buckets[k] >= 0) & (shorter >= 0), counts[k - 1][shorter], 0)
        # Equal buckets of different sequences may count more characters than contexts.
        longer = (seen + SMOOTHING * chance) / (np.maximum(context, seen) + SMOOTHING)
        chance = np.where(buckets[k] >= 0, longer, chance)
    return np.log(chance)


def scores(urls: pa.Array, counts: np.ndarray) -> np.ndarray:
    """By how much better allowed URLs explain each URL than blocked ones do, in nats a character."""
    buckets, url, sizes = _sequences(urls)
    difference = _log_likelihood(counts[0], buckets) - _log_likelihood(counts[1], buckets)
    return np.bincount(url, difference, len(sizes)) / sizes


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of bounded text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch["url"]), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) >> 20, prepend=-1))
        for start, end in zip(cuts, [*cuts[1:], batch.num_rows], strict=True):
            yield batch.slice(int(start), int(end - start))


def train(judged: DataFrame) -> UrlModel:
    """The model of ``judged``: ``url`` and whether it is ``blocked``."""
    spark = judged.sparkSession
    left_out = F.pmod(F.xxhash64("url"), F.lit(10)) == 0
    counts = np.zeros(2 * ORDER * BUCKETS, np.float32)
    found = judged.where(~left_out).mapInArrow(lambda x: _count(_parts(x)), "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape(2, ORDER, BUCKETS)
    if not counts[0].any() or not counts[1].any():
        return UrlModel(None)
    shared = spark.sparkContext.broadcast(counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            step = np.clip(np.round(scores(batch["url"], shared.value) * STEPS), -MOST * STEPS, MOST * STEPS).astype(np.int32)
            yield pa.record_batch([pa.array(step), batch["blocked"]], names=["step", "blocked"])

    steps = judged.where(left_out).mapInArrow(score, "step int, blocked boolean").groupBy("step").agg(
        F.count_if("blocked").alias("blocked"), F.count_if(~F.col("blocked")).alias("allowed"),
    ).orderBy("step").toPandas()  # at most 2 * MOST * STEPS + 1 rows
    blocked, allowed = steps["blocked"].to_numpy(float), steps["allowed"].to_numpy(float)
    if not blocked.sum() or not allowed.sum():
        return UrlModel(counts)
    # Where most blocked URLs lie below and most allowed ones above, each kind counting as a whole.
    right = np.concatenate([[0], blocked.cumsum()]) / blocked.sum() + np.concatenate([allowed[::-1].cumsum()[::-1], [0]]) / allowed.sum()
    best = np.flatnonzero(right == right.max())
    edges = np.concatenate([steps["step"][:1] - 1, steps["step"], steps["step"][-1:] + 1]) / STEPS
    return UrlModel(counts, float(np.mean([edges[best[0]] + edges[best[0] + 1], edges[best[-1]] + edges[best[-1] + 1]]) / 2))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the one that decided, or NULL),
    ``verdict`` (allow or block) and ``score`` (NULL where a rule decided or
    there is no model) of every page.

    Only page_id and url are read. A URL without ``://``, or a NULL one, has an
    empty host and path, fits no rule and is judged as it stands (NULL like an
    empty one). Equal URLs get equal verdicts. An empty table gives no rows.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    # Models read what follows the scheme.
    text = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "").alias("url")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"), text)
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    model = train(rows.where("found IS NOT NULL").select("url", (F.col("found.verdict") == BLOCK).alias("blocked")))
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in _parts(batches):
            by_rule = batch["verdict"]
            free = by_rule.is_null().to_numpy(zero_copy_only=False)
            score = np.zeros(batch.num_rows)
            if model.counts is not None and free.any():
                score[free] = scores(batch["url"].filter(pa.array(free)), model.counts)
            own = pa.array(np.where(score < model.threshold, BLOCK, ALLOW) if model.counts is not None else [ALLOW] * len(score), pa.string())
            verdict = pc.if_else(pa.array(free), own, by_rule)
            yield pa.record_batch([*(batch[c] for c in ("page_id", "host", "path", "rule")), verdict, pa.array(score, mask=~free | (model.counts is None))], names=["page_id", "host", "path", "rule", "verdict", "score"])

    flat = rows.select("page_id", "host", "path", "url", "found.rule", "found.verdict")
    return flat.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string, score double")
