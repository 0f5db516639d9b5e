"""License scan with a positional index of rare words.

Licences are known as passages of words (``license_texts``). The document
frequency of their words is counted over the whole corpus; each passage is
indexed under its rarest words, with their positions. A file's words are looked
up in that index: hits that agree on where a passage would start are a
candidate, which counts if the passage's key phrase stands at that place. A
licence is found if all its passages are. Versions that share most of their text
are told apart by the passages that only one has. The score is the share of the
words found in place.

Three labels (``mit``, ``apache-2``, ``cc-by-nc``) are also given wherever
their base phrase stands, whatever the index says.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.license_texts import LICENSES

#: Phrases that give a label wherever they stand.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: All passages, each once.
PASSAGES = list(dict.fromkeys(p for _, passages in LICENSES for p in passages))
#: Words under which each passage is indexed, and how many of them must agree on a place.
RARE_WORDS, AGREEING = 3, 2
#: Share of a passage's words that must be found in place.
LEAST_SCORE = 0.6

# On UTF-8 bytes lower() changes A-Z alone, and every other character is made of bytes from 0x80.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = {w for passage, _ in PASSAGES for w in _words(passage)}
    found: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"].to_pylist():
            found.update(known.intersection(_words(text)))
    yield pa.record_batch({"word": pa.array([w.decode() for w in found], pa.string()), "n": pa.array(list(found.values()), pa.int64())})


def rare_word_index(docs: DataFrame) -> dict[bytes, list[tuple[int, int]]]:
    """For the rarest words of each passage in this corpus: (passage, position)."""
    counts = docs.select("text").mapInArrow(_frequencies, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequency = {r["word"].encode(): r["n"] for r in counts.collect()}  # at most the words of PASSAGES
    index = defaultdict(list)
    for k, (passage, _) in enumerate(PASSAGES):
        words = _words(passage)
        for word in sorted(set(words), key=lambda w: (frequency.get(w, 0), w))[:RARE_WORDS]:
            index[word] += [(k, i) for i, w in enumerate(words) if w == word]
    return dict(index)


def _find(words: list[bytes], phrase: list[bytes], among: list[int]) -> list[int]:
    return [i for i in among if words[i : i + len(phrase)] == phrase]


def _licences(found: dict[int, float]) -> dict[str, float]:
    """Label and score of the licences whose passages were all ``found``,
    without those whose passages another one holds with more besides."""
    whole = [(label, {PASSAGES.index(p) for p in passages}) for label, passages in LICENSES]
    whole = [(label, own) for label, own in whole if own <= found.keys()]
    labels: dict[str, float] = {}
    for label, own in whole:
        if not any(own < other for _, other in whole):
            labels[label] = max(labels.get(label, 0.0), sum(found[k] for k in own) / len(own))
    return labels


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_base`` (places of the
    base phrases), ``first_word`` and ``last_word`` (the smallest and largest
    start among them, else NULL), ``base_labels``, ``labels`` and ``score``
    (of the best licence; 1 if only a base phrase was found, 0 without labels).

    Only doc_id and text are read; NULL text counts as empty. Labels are
    distinct, sorted and joined by commas, empty if there are none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rare_word_index(docs))
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        base = [(_words(p), label) for p, label in BASE_PHRASES.items()]
        passages = [(_words(passage), _words(key)) for passage, key in PASSAGES]
        looked_up = {*index, *(p[0] for p, _ in base)}
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = _words(text)
                places = defaultdict(list)
                if not looked_up.isdisjoint(words):
                    for i, w in enumerate(words):
                        if w in looked_up:
                            places[w].append(i)
                starts, base_labels, in_file = [], set(), {}
                for phrase, label in base:
                    if found := _find(words, phrase, places[phrase[0]]):
                        starts += found
                        base_labels.add(label)
                votes = Counter((k, i - at) for w, postings in index.items() for i in places[w] for k, at in postings)
                for (k, start), n in votes.items():
                    passage, key = passages[k]
                    if n < min(AGREEING, len(passage)):
                        continue
                    here = range(max(start, 0), max(start, 0) + len(passage))
                    in_place = sum(0 <= start + j < len(words) and words[start + j] == w for j, w in enumerate(passage)) / len(passage)
                    if in_place >= LEAST_SCORE and _find(words, key, here):
                        in_file[k] = max(in_file.get(k, 0.0), in_place)
                labels = _licences(in_file) if in_file else {}
                score = max(labels.values(), default=1.0 if base_labels else 0.0)
                join = lambda x: ",".join(sorted(x))
                out.append((doc_id, len(words), len(starts), min(starts, default=None), max(starts, default=None), join(base_labels), join(base_labels | labels.keys()), score))
            columns = list(zip(*out, strict=True)) or [()] * 8
            kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[x.split()[0] for x in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, schema)
