"""Encode and decode texts with a SentencePiece model on the ``tokenizers`` library.

The model file is parsed and its parts are rebuilt: normaliser, the marker that stands
for a blank, unigram scores or merge order, and byte fallback.  The rebuilt tokenizer
encodes whole batches.  Each task uses one thread: Spark runs as many tasks as there are cores.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

BLANK = "▁"
BATCH_BYTES = 1 << 21
UNITS = 1 << 12     # words or texts encoded at a time; what the tokenizer returns for each is much larger than its ids


def build_tokenizer(model: bytes) -> Tokenizer:
    """Rebuild the tokenizer that a serialised SentencePiece model describes."""
    spec = proto.ModelProto.FromString(model)
    kind, norm = spec.trainer_spec.model_type, spec.normalizer_spec
    unknown = next(i for i, p in enumerate(spec.pieces) if p.type == p.UNKNOWN)
    fallback = spec.trainer_spec.byte_fallback
    if kind == spec.trainer_spec.UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in spec.pieces], unknown, fallback)
    elif kind == spec.trainer_spec.BPE:
        core = models.BPE({p.piece: i for i, p in enumerate(spec.pieces)}, _merges(spec), byte_fallback=fallback,
                          unk_token=spec.pieces[unknown].piece, fuse_unk=True)
    else:
        raise ValueError("only unigram and BPE models are supported")
    out = Tokenizer(core)
    steps = [normalizers.Precompiled(norm.precompiled_charsmap)] if norm.precompiled_charsmap else []
    if norm.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if norm.add_dummy_prefix:
        steps.append(normalizers.Replace(Regex(r"\A(?=[\s\S])"), " "))
    steps.append(normalizers.Replace(" ", BLANK))
    out.normalizer = normalizers.Sequence(steps)
    if not any(re.search(f"[^{BLANK}]{BLANK}", p.piece) for p in spec.pieces):
        # no piece runs over a word's start, so words can be encoded, and cached, one by one
        out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{BLANK}*[^{BLANK}]+|{BLANK}+"), "isolated")
    tail = [decoders.Strip(content=" ", left=1)] if norm.add_dummy_prefix else []
    out.decoder = decoders.Sequence([decoders.Replace(BLANK, " "), decoders.ByteFallback(), decoders.Fuse(), *tail])
    return out


def _merges(spec: proto.ModelProto) -> list[tuple[str, str]]:
    """Merge order of a BPE model: each piece's splits into two pieces, best score first."""
    rank = {p.piece: -p.score for p in spec.pieces if p.type == p.NORMAL}
    found = [(rank[piece], rank[piece[:i]], rank[piece[i:]], piece[:i], piece[i:])
             for piece in rank for i in range(1, len(piece)) if piece[:i] in rank and piece[i:] in rank]
    return [(a, b) for *_, a, b in sorted(found, key=lambda m: m[:3])]


def encode_texts(docs: DataFrame, model: bytes, parity: bool = True) -> DataFrame:
    """Token ids of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``token_ids``, ``n_tokens``, ``round_trip`` (decoding the ids gives
    the text back) and, with ``parity``, ``same_ids`` (the SentencePiece library gives the
    same ids).  A null text is an empty one and has no tokens; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(shared.value, parity)
        for batch in batches:
            for part in _parts(batch):
                ids, back, same = codec.encode(pc.fill_null(part.column("text"), ""))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pc.list_value_length(ids).cast(pa.int64()),
                                                  back, same], ["doc_id", "token_ids", "n_tokens", "round_trip", "same_ids"])

    out = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean, same_ids boolean")
    return out if parity else out.drop("same_ids")


class _Codec:
    """Encodes batches.  Where no piece runs over a word's start, the distinct words of a
    batch are encoded once and put together; texts with odd blanks go in whole."""

    def __init__(self, model: bytes, parity: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = build_tokenizer(model)
        self.original = SentencePieceProcessor(model_proto=model) if parity else None
        norm = proto.ModelProto.FromString(model).normalizer_spec
        self.by_word = bool(self.tokenizer.pre_tokenizer and norm.add_dummy_prefix and not norm.precompiled_charsmap)
        self.words = build_tokenizer(model)
        if self.by_word:  # one word at a time needs no splitting, only its marker
            self.words.pre_tokenizer, self.words.normalizer = None, normalizers.Prepend(BLANK)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Ids, whether they decode to the text, whether the original library agrees."""
        odd = pc.match_substring_regex(texts, f"^ | $|  |{BLANK}|^$") if self.by_word else pa.array([True] * len(texts))
        plain = pc.split_pattern(texts.filter(pc.invert(odd)), " ")
        words = plain.flatten().dictionary_encode()
        distinct, others = words.dictionary.to_pylist(), texts.filter(odd).to_pylist()
        found = [self._encoded(tokenizer, units[at:at + UNITS]) for tokenizer, units in ((self.words, distinct), (self.tokenizer, others))
                 for at in range(0, len(units), UNITS)]
        ids = pa.chunked_array([part for part, _, _ in found], pa.list_(pa.int32())).combine_chunks()
        back, same = (np.concatenate([np.empty(0, bool), *[part[i] for part in found]]) for i in (1, 2))
        # number the units of each text: its words, or the text itself
        whole = odd.to_numpy(zero_copy_only=False)
        per = np.ones(len(texts), dtype=np.int64)
        per[~whole] = pc.list_value_length(plain).to_numpy()
        unit = np.empty(per.sum(), dtype=np.int64)
        from_whole = np.repeat(whole, per)
        unit[~from_whole] = words.indices.to_numpy()
        unit[from_whole] = len(words.dictionary) + np.arange(whole.sum())
        starts = np.append(0, np.cumsum(per))

        tokens = ids.take(pa.array(unit))
        sizes = np.append(0, np.cumsum(pc.list_value_length(tokens).to_numpy()))
        joined = pa.ListArray.from_arrays(pa.array(sizes[starts].astype(np.int32)), tokens.flatten())

        def every(ok: np.ndarray) -> pa.Array:
            return pa.array(np.logical_and.reduceat(ok[unit], starts[:-1]) if len(texts) else ok[:0])

        return joined, every(back), every(same)

    def _encoded(self, tokenizer: Tokenizer, units: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        back = np.array([a == b for a, b in zip(units, self.tokenizer.decode_batch(ids, skip_special_tokens=False))], bool)
        same = np.array([a == b for a, b in zip(ids, self.original.encode(units, num_threads=1))], bool) if self.original else back
        return pa.array(ids, pa.list_(pa.int32())), back, same


def decode_ids(rows: DataFrame, model: bytes) -> DataFrame:
    """Texts of ``rows`` (``doc_id``, ``token_ids``); null ids give a null text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = build_tokenizer(shared.value)
        for batch in batches:
            ids = batch.column("token_ids").to_pylist()
            texts = tokenizer.decode_batch([x or [] for x in ids], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([None if x is None else t for x, t in zip(ids, texts)], pa.string())],
                ["doc_id", "text"])

    return rows.select(F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")).mapInArrow(
        decode, "doc_id long, text string")


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with a bounded number of bytes (or one text)."""
    per = max(1, int(BATCH_BYTES * batch.num_rows / max(1, batch.nbytes)))
    for start in range(0, batch.num_rows, per):
        yield batch.slice(start, per)
