"""Block-based pipeline shared by both exact substring deduplication operators.

Texts are shuffled once into blocks of a few megabytes, and every pass reuses that shuffle output.
In a *lookup*, each block emits a request per distinct key, Spark groups the requests by key, and
responses are routed back to the requesting blocks. This pre-aggregation limits skew: even a passage
that makes up a third of the corpus adds only one request per block to its group.

There is a request for every few words, so requests with the same sender and destination are packed
into one row. The pipeline is a single deterministic plan, so Spark can recompute lost partitions.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyworks.llm.arrays import sizes_to_offsets, merge_ranges, make_records
from tallyworks.llm.hashing import avalanche
from tallyworks.operators.placement import group_round_robin

BLOCK_BYTES = 4 * 2**20

# Half-open ranges of positions in a block's concatenated texts.
RANGE_DTYPE = np.dtype([("start", "u4"), ("stop", "u4")])
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"

_MESSAGE_SCHEMA = "destination bigint, sender bigint, is_answer boolean, records binary"


class Block(NamedTuple):
    """Distinct documents with non-null ids, sorted by id and text."""

    ids: np.ndarray
    texts: list[bytes]


class Lookup(NamedTuple):
    """One request/response round between the blocks and the key groups.

    ``ask`` takes a block and the previous lookup's responses, if any. It returns requests, which
    have an unsigned 64-bit ``key``, and the responses the block can resolve locally. ``judge``
    takes all requests for a set of keys and returns which ones get a response, and the responses.
    ``question`` and ``answer`` are the dtypes of the request and response records.
    """

    ask: Callable[..., tuple[np.ndarray, np.ndarray]]
    judge: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    question: np.dtype
    answer: np.dtype


class Rewrite(NamedTuple):
    """The final pass, which rewrites texts using the position ranges from the last lookup.

    ``sizes`` returns the number of positions in each text. ``apply`` takes a text, its size and the
    starts and stops of its ranges, and returns the fields of ``schema``, the new ``text`` first.
    """

    sizes: Callable[[list[bytes]], list[int]]
    apply: Callable[[bytes, int, np.ndarray, np.ndarray], tuple]
    schema: str


def to_range_records(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Merge one block's ranges into a minimal array of ``RANGE_DTYPE`` records."""
    return make_records(RANGE_DTYPE, *merge_ranges(starts, stops))


def rewrite_in_blocks(
    docs: DataFrame, lookups: Sequence[Lookup], rewrite: Rewrite, block_bytes: int
) -> DataFrame:
    """Run the lookups in order, then merge the output of ``rewrite`` into each row of ``docs``."""
    n_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 64)).first()[0] or 0
    )
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(n_cores, math.ceil(n_bytes / block_bytes))

    # Nest the passthrough columns in a struct to avoid name collisions with internal columns.
    rows = docs.select(
        col("doc_id").cast("bigint"),
        col("text").cast("binary"),
        struct("*").withField("text", col("text").isNotNull()).alias("row"),
    )
    doc_hash = xxhash64(coalesce("doc_id", xxhash64("text")))
    blocks = group_round_robin(rows, pmod(doc_hash, lit(n_blocks)))

    responses, response_dtype = None, None
    for lookup in lookups:
        requests = _emit_requests(blocks, responses, response_dtype, lookup, n_blocks)
        responses = _group_by_destination(
            _resolve_requests(_group_by_destination(requests), lookup)
        )
        response_dtype = lookup.answer

    rewrite_schema = StructType.fromDDL(rewrite.schema)
    schema = StructType([rows.schema["row"]]).add("new", rewrite_schema)
    rewritten = blocks.cogroup(responses).applyInArrow(
        _make_rewriter(rewrite, rewrite_schema), schema
    )
    merged_row = col("row").withField("text", when(col("row.text"), col("new.text")))
    for name in rewrite_schema.names[1:]:
        merged_row = merged_row.withField(name, col("new")[name])
    return rewritten.select(merged_row.alias("row")).select("row.*")


def _group_by_destination(messages: DataFrame) -> GroupedData:
    return group_round_robin(messages, col("destination"))


def _emit_requests(
    blocks: GroupedData,
    responses: GroupedData | None,
    response_dtype: np.dtype | None,
    lookup: Lookup,
    n_groups: int,
) -> DataFrame:
    def build_messages(rows: pa.Table, *prior_responses: np.ndarray) -> pa.Table:
        block_id = rows["group"][0].as_py()
        documents = _distinct(_extract_documents(rows))
        ids = np.array([doc_id for doc_id, _ in documents], np.int64)
        requests, local_responses = lookup.ask(
            Block(ids, [text for _, text in documents]), *prior_responses
        )
        request_messages = _pack_messages(
            requests, avalanche(requests["key"]) % n_groups, block_id, is_answer=False
        )
        local_messages = _pack_messages(
            local_responses,
            np.full(len(local_responses), block_id),
            block_id,
            is_answer=True,
        )
        return pa.concat_tables([request_messages, local_messages])

    if responses is None:
        return blocks.applyInArrow(lambda rows: build_messages(rows), _MESSAGE_SCHEMA)
    return blocks.cogroup(responses).applyInArrow(
        lambda rows, messages: build_messages(
            rows, _unpack_messages(messages, response_dtype)
        ),
        _MESSAGE_SCHEMA,
    )


def _resolve_requests(groups: GroupedData, lookup: Lookup) -> DataFrame:
    def resolve_group(messages: pa.Table) -> pa.Table:
        request_messages = messages.filter(pc.invert(messages["is_answer"]))
        record_counts = (
            pc.binary_length(request_messages["records"]).to_numpy()
            // lookup.question.itemsize
        )
        senders = np.repeat(request_messages["sender"].to_numpy(), record_counts)
        answered, responses = lookup.judge(
            _unpack_messages(request_messages, lookup.question)
        )
        response_messages = _pack_messages(
            responses, senders[answered], messages["group"][0].as_py(), is_answer=True
        )
        forwarded = messages.filter(messages["is_answer"]).select(
            response_messages.column_names
        )
        return pa.concat_tables(
            [response_messages, forwarded.cast(response_messages.schema)]
        )

    return groups.applyInArrow(resolve_group, _MESSAGE_SCHEMA)


def _make_rewriter(
    rewrite: Rewrite, rewrite_schema: StructType
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    result_type = to_arrow_type(rewrite_schema)

    def rewrite_block(rows: pa.Table, messages: pa.Table) -> pa.Table:
        range_records = _unpack_messages(messages, RANGE_DTYPE)
        documents = _extract_documents(rows)
        starts, stops = ranges = np.array(
            merge_ranges(range_records["start"], range_records["stop"]), np.int64
        )
        # Documents with a null id come after the block's last position, so they get no ranges.
        ordered_docs = [
            *_distinct(documents),
            *{doc for doc in documents if doc[0] is None},
        ]
        sizes = rewrite.sizes([text for _, text in ordered_docs])
        offsets = sizes_to_offsets(sizes)
        start_indices = np.searchsorted(stops, offsets, "right")
        stop_indices = np.searchsorted(starts, offsets)
        results = {}
        for i, (document, size) in enumerate(zip(ordered_docs, sizes, strict=True)):
            doc_ranges = (
                ranges[:, start_indices[i] : stop_indices[i + 1] if size else 0]
                - offsets[i]
            )
            results[document] = rewrite.apply(
                document[1], size, *doc_ranges.clip(0, size)
            )
        rewritten = pa.array([results[document] for document in documents], result_type)
        return pa.table({"row": rows["row"], "new": rewritten})

    return rewrite_block


def _extract_documents(rows: pa.Table) -> list[tuple[int | None, bytes]]:
    texts = [text or b"" for text in rows["text"].to_pylist()]
    return list(zip(rows["doc_id"].to_pylist(), texts, strict=True))


def _distinct(documents: Iterable[tuple[int | None, bytes]]) -> list[tuple[int, bytes]]:
    return sorted({document for document in documents if document[0] is not None})


def _pack_messages(
    records: np.ndarray, destinations: np.ndarray, sender: int, is_answer: bool
) -> pa.Table:
    """Serialize records into one message row per destination.

    Fully vectorized, because in a large corpus nearly every record has a different destination.
    """
    order = np.argsort(destinations)
    unique_destinations, first_indices = np.unique(
        destinations[order], return_index=True
    )
    offsets = np.append(first_indices, len(records)).astype(np.int64) * records.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.take(order).tobytes())]
    payloads = pa.Array.from_buffers(
        pa.large_binary(), len(unique_destinations), buffers
    )
    return pa.table(
        {
            "destination": unique_destinations.astype(np.int64),
            "sender": np.full(len(payloads), sender, np.int64),
            "is_answer": np.full(len(payloads), is_answer),
            "records": payloads.cast(pa.binary()),
        }
    )


def _unpack_messages(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    payloads = messages["records"].cast(pa.large_binary()).combine_chunks()
    payload_list = pa.LargeListArray.from_arrays([0, len(payloads)], payloads)
    (concatenated,) = pc.binary_join(payload_list, pa.scalar(b"", payloads.type))
    return np.frombuffer(concatenated.as_buffer(), dtype)
