"""Document packing into training sequences with bounded-space online best-fit bin packing.

A packer keeps a bounded number of sequences open, indexed by free space in a bitset. Each piece
goes to the open sequence with the tightest fit. If none fits and the limit is reached, the fullest
sequence is closed before a new one is opened (Csirik and Johnson, 2001).

Pieces are hash-partitioned into streams, each with its own packer and a fixed sort order, so task
retries are deterministic. Each stream is processed in waves of roughly ``open_sequences``
documents, sorted by descending piece length. This reduces padding from about 1% to under 0.2%.
"""

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyworks.llm.arrays import local_indices
from tallyworks.llm.memory import release_freed_memory
from tallyworks.llm.tokens import TextEncoder, default_tokenizer_file
from tallyworks.session import get_shuffle_partitions

CAPACITY = 1_024
END_OF_DOCUMENT = 2
OPEN_SEQUENCES = 2_048
DOCUMENTS_PER_STREAM = 8_192

_DOCUMENTS_PER_BATCH = 1_000


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    keep_ids: bool = True,
) -> DataFrame:
    """Split documents with ``cut_into_pieces``, add ``ids_crc32``, and pack with ``pack_pieces``.

    If ``keep_ids`` is false, only the layout is returned and token ids are not shuffled.
    """
    pieces = cut_into_pieces(docs, tokenizer_file, capacity).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack_pieces(
        pieces if keep_ids else pieces.drop("ids"), docs.count(), capacity
    )


def cut_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise ``text``, append ``eos_token_id``, and split into pieces of at most ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``, with ``ids`` as little-endian unsigned 32-bit
    integers. Only a document's first piece can be partial. Null or empty text yields just the EOS
    token. Each row is treated as a separate document, even if its id is null or duplicated.

    ``tokenizer_file`` is read on the driver and broadcast; its size is bounded by the vocabulary.
    """
    encoder = TextEncoder(tokenizer_file or default_tokenizer_file())
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        _PickleByValue(encoder)
    )
    eos_bytes = eos_token_id.to_bytes(4, "little")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        for batch in batches:
            encoded = broadcast_encoder.value.encode(batch["text"])
            for batch_start in range(0, len(batch), _DOCUMENTS_PER_BATCH):
                doc_ids = batch["doc_id"].slice(batch_start, _DOCUMENTS_PER_BATCH)
                documents = [
                    next(encoded).tobytes() + eos_bytes for _ in range(len(doc_ids))
                ]
                yield _build_piece_batch(doc_ids, documents, capacity)
            release_freed_memory()

    texts = docs.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    piece_fields = StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary"
    )
    return texts.mapInArrow(
        tokenize_and_split, StructType([texts.schema["doc_id"], *piece_fields])
    )


def pack_pieces(
    pieces: DataFrame,
    n_documents: int,
    capacity: int = CAPACITY,
    open_sequences: int = OPEN_SEQUENCES,
    documents_per_stream: int = DOCUMENTS_PER_STREAM,
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows of ``(doc_id, piece, length)``.

    Every row gets a distinct position, including duplicates and null ids. Ties between equally full
    sequences go to the most recently used. A null length, or one outside 1 to ``capacity``, fails
    the job. ``n_documents`` sizes streams and waves, as a document has at most one partial piece.
    """
    if open_sequences < 1:
        raise ValueError("open_sequences must be at least 1")
    n_streams = max(1, math.ceil(n_documents / documents_per_stream))
    n_waves = max(1, math.ceil(n_documents / n_streams / open_sequences))
    piece_hash = xxhash64("doc_id", "piece", "length").alias("lot")
    hashed = pieces.select(struct("*").alias("row"), piece_hash, "length")
    wave = pmod(xxhash64("lot"), lit(n_waves))
    streams = (
        hashed.withColumn("stream", pmod("lot", lit(n_streams)).cast("int"))
        .repartitionById(
            min(n_streams, get_shuffle_partitions(pieces.sparkSession)), "stream"
        )
        .sortWithinPartitions("stream", wave, desc("length"), "lot")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, packer = None, None
        for batch in batches:
            placements = np.zeros((2, len(batch)), np.int64)
            records = zip(
                batch["stream"].to_pylist(), batch["length"].to_pylist(), strict=True
            )
            for index, (stream, length) in enumerate(records):
                if stream != current_stream:
                    current_stream = stream
                    packer = BestFit(capacity, open_sequences)
                sequence, offset = packer.place(length)
                placements[:, index] = sequence * n_streams + stream, offset
            yield pa.record_batch(
                [batch["row"], *placements], ["row", "sequence_id", "offset"]
            )

    schema = (
        StructType([hashed.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    row = col("row").withField("sequence_id", col("sequence_id"))
    packed_row = row.withField("offset", col("offset")).alias("row")
    return streams.mapInArrow(pack_partition, schema).select(packed_row).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``.

    The size of each group is bounded by the sequence capacity.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


class BestFit:
    """An online best-fit packer with at most ``max_open`` open sequences, numbered from 0."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._with_room: dict[int, list[int]] = {}
        # Bit r is set while some open sequence has exactly r tokens of free space.
        self._rooms = 0
        self._n_open = self._n_started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece of ``length`` tokens to a sequence and return ``(sequence, offset)``."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {self._capacity}"
            )
        if fit_mask := self._rooms >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            sequence = self._take(free_space)
        else:
            if self._n_open == self._max_open and length < self._capacity:
                self._take(_lowest_set_bit(self._rooms))
            free_space = self._capacity
            sequence = self._n_started
            self._n_started += 1
        if free_space > length:
            self._with_room.setdefault(free_space - length, []).append(sequence)
            self._rooms |= 1 << (free_space - length)
            self._n_open += 1
        return sequence, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        sequences = self._with_room[free_space]
        if len(sequences) == 1:
            self._rooms ^= 1 << free_space
        self._n_open -= 1
        return sequences.pop()


class _PickleByValue:
    """Unpickles as the given object, even on an executor that cannot import its class."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _build_piece_batch(
    doc_ids: pa.Array, documents: list[bytes], capacity: int
) -> pa.RecordBatch:
    n_tokens = np.array([len(ids) // 4 for ids in documents])
    n_pieces = -(-n_tokens // capacity)
    doc_idx = np.repeat(np.arange(len(documents)), n_pieces)
    piece_idx = local_indices(n_pieces)
    stops = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
    starts = (stops - capacity).clip(0)
    spans = zip(
        doc_idx.tolist(), (4 * starts).tolist(), (4 * stops).tolist(), strict=True
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": stops - starts,
            "ids": [documents[index][start:stop] for index, start, stop in spans],
        }
    )
