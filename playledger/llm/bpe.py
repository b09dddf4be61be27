"""Byte-pair encoding and decoding of whole corpora.

A pair of neighbouring bytes that no vocabulary token holds can never end up inside one
token, so the text may be cut there and the fragments encoded on their own. Text falls into
word-sized fragments this way, with or without spaces. Most of them recur: each distinct one is
encoded once per slice of text and its ids are copied to every place where it stands.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playledger.llm.common import find_package_on_workers

#: Text bytes that are encoded at a time; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
#: New fragments are given to the tokenizer so many bytes at a time: it needs about a hundred times as much memory.
CALL_BYTES = 1 << 16
#: Distinct fragments whose ids a worker remembers, about 200 bytes each, before it starts afresh.
CACHED_FRAGMENTS = 300_000
WHITE = b" \t\n\x0b\x0c\r"
APOSTROPHE = 0x27
#: The last byte but one of white space outside ASCII (and of some other characters).
WIDE_SPACE = np.isin(np.arange(256), (0xC2, 0x80, 0x81, 0x9A))


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON, which travels to the executors with the job (a few MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}


class Codec:
    """A byte-level BPE vocabulary with the cuts that it forces."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec, byte_of = json.loads(tokenizer_json), _byte_of_char()
        pieces = {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        pieces |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.pieces = pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.large_binary())
        self.piece_bytes = np.diff(np.frombuffer(self.pieces.buffers()[1], np.int64))
        self.known: dict[bytes, bytes] = {}
        #: forced[a, b]: no token holds byte a followed by byte b.
        self.forced = np.ones((256, 256), bool)
        for piece in pieces.values():
            self.forced[list(piece[:-1]), list(piece[1:])] = False
        # The pre-tokenizer splits text into runs of letters, digits or signs before any pair is
        # merged. A run that is cut goes on as the same kind of run, but for two cases in which it
        # looks at the neighbours: after white space, and at an apostrophe ('s, 're). Those places,
        # and the middle of a character, are never cut.
        byte = np.arange(256)
        self.forced &= ((byte > 0x20) & (byte != APOSTROPHE))[:, None]
        self.forced &= ((byte & 0xC0 != 0x80) & (byte != APOSTROPHE))[None, :]

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Positions (over 0) before which ``data`` may be cut."""
        at = np.flatnonzero(self.forced[data[:-1], data[1:]]) + 1
        return at[~((data[at - 1] >= 0x80) & WIDE_SPACE[data[np.maximum(at - 2, 0)]])]

    def encode_fragments(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all fragments in a row, and where each fragment's ids end."""
        if len(self.known) > CACHED_FRAGMENTS:
            self.known.clear()
        self._learn([f for f in fragments if f not in self.known])
        found = [self.known[f] for f in fragments]
        return np.frombuffer(b"".join(found), np.int32), np.cumsum([len(x) // 4 for x in found], dtype=np.int64)

    def _learn(self, fragments: list[bytes]) -> None:
        """Encode new fragments, many in one call.

        Fragments that end visibly cut themselves off from a next one that starts with white space.
        Others are kept apart by a line break, which is a token of its own between visible characters.
        """
        spaced, solid, rest = [], [], []
        for f in fragments:
            visible = 0x20 < f[-1] < 0x7F or (f[-1] >= 0x80 and not WIDE_SPACE[f[-2]])
            (rest if not visible else spaced if f[0] in WHITE else solid if 0x20 < f[0] < 0x7F else rest).append(f)
        self._learn_joined(spaced, b"")
        self._learn_joined(solid, b"\n")
        for part in _slices(rest, np.array([len(f) for f in rest]), CALL_BYTES):
            done = self.tokenizer.encode_batch_fast([f.decode() for f in rest[part]], add_special_tokens=False)
            self.known.update((f, np.array(x.ids, np.int32).tobytes()) for f, x in zip(rest[part], done, strict=True))

    def _learn_joined(self, fragments: list[bytes], between: bytes) -> None:
        """Encode fragments that don't affect each other with ``between`` (no or one token) after each."""
        extra = len(between)
        for part in _slices(fragments, np.array([len(f) + extra for f in fragments]), CALL_BYTES):
            joined = fragments[part]
            text = b"".join(f + between for f in joined).decode()
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
            ends = np.searchsorted(np.cumsum(self.piece_bytes[ids]), np.cumsum([len(f) + extra for f in joined])) + 1
            raw, ends = ids.tobytes(), (ends * 4).tolist()
            self.known.update((f, raw[a : b - 4 * extra]) for f, a, b in zip(joined, [0, *ends[:-1]], ends, strict=True))

    def encode(self, texts: pa.Array) -> pa.Array:
        """One list of ids per text."""
        texts = pa.concat_arrays([texts])  # drops an offset into a larger buffer
        ends = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        if not len(data):
            return pa.array([[]] * len(texts), pa.large_list(pa.int32()))
        edges = np.sort(np.concatenate([self.cuts(data), ends]))
        edges = edges[np.diff(edges, prepend=-1) > 0]
        parts = [self._encode_slice(data, edges[p.start : p.stop + 1]) for p in _slices(edges[1:], np.diff(edges), SLICE_BYTES)]
        until = np.concatenate([[0], np.cumsum(np.concatenate([lengths for _, lengths in parts]), dtype=np.int64)])
        return pa.LargeListArray.from_arrays(until[np.searchsorted(edges, ends)], np.concatenate([ids for ids, _ in parts]))

    def _encode_slice(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the fragments between ``edges``, and how many each fragment has."""
        fragments = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)]
        ).dictionary_encode()
        ids, stops = self.encode_fragments(fragments.dictionary.to_pylist())
        starts, which = np.concatenate([[0], stops[:-1]]), fragments.indices.to_numpy()
        lengths = (stops - starts)[which]
        before = np.cumsum(lengths) - lengths
        # Where each output id comes from: its fragment's start plus its place in the fragment.
        source = np.repeat(starts[which] - before, lengths) + np.arange(lengths.sum())
        return ids[source], lengths.astype(np.int32)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; bytes that aren't UTF-8 become U+FFFD."""
        data = self.pieces.take(ids.flatten())
        data = pa.concat_arrays([data])
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        until = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.frombuffer(data.buffers()[1], np.int64)[until] if len(data) else np.zeros(len(until), np.int64)
        texts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(ids), [None, pa.py_buffer(ends), data.buffers()[2] or pa.py_buffer(b"")]
        )
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.large_string())


@functools.lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> Codec:
    """One codec per worker process."""
    return Codec(tokenizer_json)


def _slices(column: pa.Array | list, sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Neighbouring rows that hold about ``most`` together."""
    part = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(column)]
    return (slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True) if a < b)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``ids`` from ``doc_id`` and ``text``."""
    bpe = codec(tokenizer_json)
    for batch in batches:
        texts = batch.column("text").cast(pa.large_string()).fill_null("")
        sizes = pc.binary_length(texts).to_numpy()
        for part in _slices(texts, sizes, SLICE_BYTES):
            ids = bpe.encode(texts[part]).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part], ids], ["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``ids`` and ``text`` from ``doc_id`` and ``ids``."""
    bpe = codec(tokenizer_json)
    for batch in batches:
        ids = batch.column("ids")
        for part in _slices(ids, ids.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES // 4):
            text = bpe.decode(ids[part]).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[part], ids[part], text], ["doc_id", "ids", "text"])


def _id_type(rows: DataFrame) -> str:
    return rows.schema["doc_id"].dataType.simpleString()


def encode_documents(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text, in one pass without a shuffle.

    The ids are those that the tokenizer gives for the uncut text, special tokens written out
    in a text included. A null or empty text has no ids. Every row gives one row, whatever its
    id. No documents give no rows.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = find_package_on_workers(documents.select("doc_id", "text"))
    return rows.mapInArrow(lambda b: _encoded(b, shipped.value), f"doc_id {_id_type(documents)}, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, the decoded text with special tokens written out.

    Null or no ids give an empty text.
    """
    shipped = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = find_package_on_workers(encoded.select("doc_id", "ids"))
    return rows.mapInArrow(lambda b: _decoded(b, shipped.value), f"doc_id {_id_type(encoded)}, ids array<int>, text string")


def round_trip(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``: each text encoded and decoded again.

    The same as ``decode_documents`` after ``encode_documents``, but both steps share one Python
    worker and one vocabulary per task.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = find_package_on_workers(documents.select("doc_id", "text"))
    return rows.mapInArrow(
        lambda b: _decoded(_encoded(b, shipped.value), shipped.value), f"doc_id {_id_type(documents)}, ids array<int>, text string"
    )
