"""SentencePiece encoding and decoding with the ``tokenizers`` library.

The model file is parsed as a protobuf and rebuilt as a ``tokenizers``
pipeline: its normaliser, the ``▁`` marker for spaces, its merge order (BPE
models) or piece scores (unigram models), and byte fallback. No piece has a
``▁`` after another character, so a text's tokens are those of its words with
the spaces before them. Each batch's new words are encoded as one text with a
BPE model, compared with what the SentencePiece library itself returns, and put
back in place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
#: Words whose tokens a task remembers; beyond it the memory starts anew.
REMEMBERED = 200_000
#: Rows read together, and new words encoded together: a call costs more than a word, a long text more than its words.
ROWS, WORDS = 250, 256
_WORD = re.compile(f"{MARK}+[^{MARK}]*")


def read_model(model: bytes) -> sentencepiece_model_pb2.ModelProto:
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    return proto


def build_tokenizer(model: bytes) -> Tokenizer:
    """The ``tokenizers`` equivalent of a serialised SentencePiece model."""
    proto = read_model(model)
    pieces, spec = proto.pieces, proto.normalizer_spec
    unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
    if proto.trainer_spec.model_type == BPE:
        ids = {p.piece: i for i, p in enumerate(pieces)}
        score = {p.piece: p.score for p in pieces if p.type in (NORMAL, USER_DEFINED)}
        merges = sorted(
            (-s, ids[p[:i]], ids[p[i:]], p[:i], p[i:])
            for p, s in score.items() for i in range(1, len(p)) if p[:i] in score and p[i:] in score
        )
        core = models.BPE(ids, [m[3:] for m in merges], unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=proto.trainer_spec.byte_fallback)
    elif proto.trainer_spec.model_type == UNIGRAM:
        # A space never occurs after normalising, so control pieces with one match no text.
        vocabulary = [(" " + p.piece if p.type == CONTROL else p.piece, p.score) for p in pieces]
        core = models.Unigram(vocabulary, unknown, proto.trainer_spec.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    out = Tokenizer(core)
    out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    out.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *([decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix else [])])
    return out


class Codec:
    """Encodes and decodes batches of texts in one task."""

    def __init__(self, model: bytes):
        proto = read_model(model)
        spec = proto.normalizer_spec
        self.tokenizer = build_tokenizer(model)
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Words can be encoded one by one if no piece runs into the next word and normalising looks at no neighbours.
        self.by_word = spec.add_dummy_prefix and not spec.remove_extra_whitespaces and not spec.precompiled_charsmap and not any(
            MARK in p.piece.lstrip(MARK) for p in proto.pieces if p.type in (NORMAL, USER_DEFINED)
        )
        if self.by_word:
            self.tokenizer.normalizer = None  # encode() sets the markers itself, once a text
        # BPE merges look at no other word, so many words can be encoded as one text. With the marker among the pieces,
        # each word starts with a marked one. Unigram scores add up over a text, where rounding could change the ids.
        self.joined = self.by_word and proto.trainer_spec.model_type == BPE and any(p.piece == MARK and p.type == NORMAL for p in proto.pieces)
        self.marked = np.array([p.piece[:1] == MARK for p in proto.pieces])
        self.blank = np.array([p.piece.strip(MARK) == "" for p in proto.pieces])
        self.prefix = spec.add_dummy_prefix
        self.bytes = [
            bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else b"" if p.type == CONTROL else p.piece.replace(MARK, " ").encode()
            for p in proto.pieces
        ]
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()

    def _learn(self, parts: set[str]) -> None:
        unknown = parts.difference(self.known)
        if self.joined:
            ends = {p for p in unknown if p[-1] == MARK}  # spaces at a text's end would run into the next word
            self._encode_each(list(ends))
            unknown -= ends
        new, encode = list(unknown), self._encode_joined if self.joined else self._encode_each
        for start in range(0, len(new), WORDS):
            encode(new[start : start + WORDS])

    def _encode_joined(self, new: list[str]) -> None:
        """Encodes words as one text, or each by itself if SentencePiece gives other ids for it."""
        text = "".join(new)
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        if found != self.reference.encode(text[1:].replace(MARK, " ")):
            self._encode_each(new)
            return
        ids = np.array(found, np.int32)
        starts = self.marked[ids]
        starts[1:] &= ~self.blank[ids[:-1]]
        cuts = [*(np.flatnonzero(starts) * ids.itemsize).tolist(), ids.nbytes]
        data = ids.tobytes()
        self.known.update(zip(new, (data[a:b] for a, b in pairwise(cuts)), strict=True))

    def _encode_each(self, new: list[str]) -> None:
        plain = [p[1:].replace(MARK, " ") for p in new] if self.by_word else new
        for part, own, reference in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), self.reference.encode(plain), strict=True):
            ids = own.ids
            if self.by_word and part == MARK:  # a space at a text's end
                reference = [self.reference.piece_to_id(MARK)]
            self.known[part] = np.array(ids, np.int32).tobytes()
            if ids != reference:
                self.differing.add(part)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, bool]]:
        """Token ids of each text, and whether SentencePiece gives the same."""
        if len(self.known) > REMEMBERED:
            self.known, self.differing = {}, set()
        split = [(_WORD.findall(MARK + t.replace(" ", MARK)) if self.by_word else [t]) if t else [] for t in texts]
        self._learn(set().union(*split))
        known, differing = self.known, self.differing
        return [(np.frombuffer(b"".join(map(known.__getitem__, parts)), np.int32), not differing or differing.isdisjoint(parts)) for parts in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``token_ids``, ``n_tokens``, ``same_as_reference`` (the
    SentencePiece library gives the same ids) and ``decoded_equal`` (decoding
    the ids gives the text back).

    ``model_path`` is read by Spark, so it may be on any file system. Only
    doc_id and text are read. NULL text gives NULL ids, 0 tokens and true for
    both checks; an empty text gives no ids. The strings of control pieces in a
    text are ordinary text. ``decoded_equal`` is false where the model's
    normaliser changes the text, or the text holds ``▁`` itself.
    """
    spark = docs.sparkSession
    model = spark.read.format("binaryFile").load(model_path).select("content").first()["content"]
    shared = spark.sparkContext.broadcast(bytes(model))
    schema = "doc_id long, token_ids array<int>, n_tokens long, same_as_reference boolean, decoded_equal boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                texts = batch["text"].to_pylist()
                encoded = codec.encode([t or "" for t in texts])
                sizes = np.array([len(ids) for ids, _ in encoded], np.int64)
                ends = np.concatenate([[0], sizes.cumsum()]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([ids for ids, _ in encoded])), mask=pa.array([t is None for t in texts]))
                same = [same for _, same in encoded]
                back = [codec.decode(ids) == (t or "") for t, (ids, _) in zip(texts, encoded, strict=True)]
                yield pa.record_batch([batch["doc_id"], ids, pa.array(sizes), pa.array(same), pa.array(back)], names=[x.split()[0] for x in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def decode_documents(tokens: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``token_ids`` (NULL ids: NULL)."""
    spark = tokens.sparkSession
    model = spark.read.format("binaryFile").load(model_path).select("content").first()["content"]
    shared = spark.sparkContext.broadcast(bytes(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            texts = [None if ids is None else codec.decode(np.array(ids, np.int32)) for ids in batch["token_ids"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())})

    return tokens.select(F.col("doc_id").cast("long").alias("doc_id"), "token_ids").mapInArrow(run, "doc_id long, text string")
