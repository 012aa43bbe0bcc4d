"""Byte-level BPE through sentencepiece.

A vocabulary of byte strings with ranks is written straight into a
sentencepiece BPE model: each byte becomes one printable character, each piece
scores its negative rank, and normalisation is the identity. sentencepiece
joins the best-scored pair first, so it repeats the merges that the ranks mean.
Texts are cut by the split pattern first and each part is encoded alone.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerscope.llm.words import text_groups

#: Contractions, letters, digits, other signs with a leading space, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Parts of texts whose ids a worker remembers before it starts afresh.
REMEMBERED_PARTS = 500_000

_NORMAL, _UNKNOWN = 1, 2
_BPE = 2


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one line for each piece, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


#: One character from U+0100 to U+01FF for each byte.
_CHARACTERS = {b: chr(0x100 + b) for b in range(256)}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, 32-bit float or small integer."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """The serialised model; the id of a piece is its rank, so ranks must run from 0 without a gap."""
    pieces = sorted(ranks, key=ranks.__getitem__)
    if [ranks[p] for p in pieces] != list(range(len(pieces))):
        raise ValueError("ranks must run from 0 without a gap")
    model = [_field(1, _field(1, p.decode("latin-1").translate(_CHARACTERS).encode()) + _field(2, -float(i)) + _field(3, _NORMAL)) for i, p in enumerate(pieces)]
    model.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN)))
    trainer = _field(3, _BPE) + _field(4, len(pieces) + 1)
    as_it_is = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(model) + _field(2, trainer) + _field(3, as_it_is)


class _PartIds(dict):
    """Ids, as 32-bit integers, of the parts of texts met so far."""

    def __init__(self, codec: ByteBpe):
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=codec.model)
        self.pieces = {piece: np.array([i], dtype=np.int32).tobytes() for i, piece in enumerate(codec.pieces)}

    def learn(self, parts: set[str]) -> None:
        """Encode parts together; one that is a piece itself needs no merges."""
        if len(self) > REMEMBERED_PARTS:
            self.clear()
        new = [(part, part.encode()) for part in parts if part not in self]
        self.update((part, self.pieces[raw]) for part, raw in new if raw in self.pieces)
        longer = [(part, raw) for part, raw in new if raw not in self.pieces]
        if longer:
            # No UTF-8 text has the byte 255.
            mapped = b"\xff".join([raw for _, raw in longer]).decode("latin-1").translate(_CHARACTERS).split(_CHARACTERS[0xFF])
            for (part, _), ids in zip(longer, self.processor.encode(mapped, num_threads=1), strict=True):
                self[part] = struct.pack(f"<{len(ids)}i", *ids)


_encoders: dict[tuple[int, str], tuple[_PartIds, regex.Pattern]] = {}


class ByteBpe:
    """Encoder and decoder for one vocabulary; ships to the executors as plain data."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.model = sentencepiece_model(ranks)
        self.pieces = sorted(ranks, key=ranks.__getitem__)
        self.pattern = pattern

    def _encoder(self) -> tuple[_PartIds, regex.Pattern]:
        key = (hash(self.model), self.pattern)
        if key not in _encoders:
            _encoders[key] = _PartIds(self), regex.compile(self.pattern)
        return _encoders[key]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; no text is read as a special token."""
        known, pattern = self._encoder()
        parts = [pattern.findall(text) for text in texts]
        known.learn(set().union(*parts))
        return [np.frombuffer(b"".join(map(known.__getitem__, p)), dtype=np.int32) for p in parts]

    def forget(self) -> None:
        """Free the parts of texts met so far; their ids are worked out again when needed."""
        self._encoder()[0].clear()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def load(path: str | None = None) -> ByteBpe:
    """Codec for a rank file; by default the multilingual one in ``TOKENIZER_DIR``."""
    return ByteBpe(read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


def encode(docs: DataFrame, codec: ByteBpe, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """Columns ``key`` and ``token_ids`` for every row; a null or empty text has an empty list.

    With ``decoded`` there is a further column of that name: the bytes that the ids stand for,
    decoded in the same task. Other columns are left out; repeated rows and null keys stay as they are.
    """
    names = ["key", "token_ids", "decoded"][: 2 + decoded]

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch, "text"):
                ids = codec.encode([t or "" for t in group.column("text").to_pylist()])
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                flat = pa.array(np.concatenate(ids), pa.int32())
                columns = [group.column("key"), pa.ListArray.from_arrays(offsets, flat)]
                if decoded:
                    columns.append(pa.array([codec.decode(x.tolist()) for x in ids], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)
        codec.forget()  # the worker goes on to other tasks, which need the memory

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(tokens, f"key {kind}, token_ids array<int>{', decoded binary' * decoded}").withColumnRenamed("key", key)


def decode(tokens: DataFrame, codec: ByteBpe) -> DataFrame:
    """The rows with a further column ``decoded``: the bytes that ``token_ids`` stand for.

    A null list decodes to no bytes. An input column named ``decoded`` is replaced.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Row by row, as a batch of token ids as Python integers would take much memory.
            decoded = [codec.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    rows = tokens.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(texts, f"{fields}, decoded binary")


def round_trip_digest(docs: DataFrame, codec: ByteBpe) -> DataFrame:
    """Per document: number of tokens, digest of the ids and digest of the text decoded from them."""
    rows = encode(docs, codec, decoded=True)
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return rows.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
