"""Pack tokenised documents into training sequences, splitting only documents that exceed the sequence length.

Chunks are aggregated into a length histogram, which has at most ``capacity`` entries regardless of corpus size.
Bin completion turns the histogram into packing patterns, and a join assigns the n-th chunk of each length to the
n-th slot of that length. Packing is therefore global, so partitioning adds no partially filled sequences.
"""

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import (
    lengths_to_offsets,
    pack_segments,
    iter_text_slices,
    configure_arrow_batch_size,
)
from gleanery.llm.bin_completion import PatternRun, pack_lengths
from gleanery.llm.columns import nest_columns, text_or_empty, unnest_columns
from gleanery.llm.token_ids import Encoder
from gleanery.operators.partitioning import get_salt_bucket_count
from gleanery.operators.sequences import with_running_total
from gleanery.sources.scratch import materialize

_CHUNK_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "n_places",
    "first_sequence",
    "per_sequence",
    "lead",
)

# Slices are hash-partitioned, so the load is only balanced if each task receives many of them.
_SLICES_PER_TASK = 64


def tokenize_and_chunk(
    docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenise each row, append ``end_id``, and split into chunks of ``capacity`` tokens; the first may be shorter.

    Each chunk has ``doc_id``, a zero-based index ``piece``, its ``start`` offset in the document, its ``length``, and
    ``token_ids`` as little-endian unsigned 32-bit integers. Null or empty text yields one chunk with only ``end_id``.
    The vocabulary file is read on the driver.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has a single core, so the tokenizer's own threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(vocabulary.value)
            for row_slice, texts in iter_text_slices(batch["text"]):
                ids, offsets = encoder.encode(texts)
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    terminated_ids,
                    np.diff(offsets) + 1,
                    capacity,
                )

    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(tokenize_batches, _CHUNK_SCHEMA)


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_index = np.arange(len(doc_index)) - lengths_to_offsets(n_chunks)[doc_index]
    end = doc_lengths[doc_index] - (n_chunks[doc_index] - 1 - chunk_index) * capacity
    start = np.maximum(end - capacity, 0)
    token_ids = pack_segments(ids.astype("<u4", copy=False), end - start)
    columns = [
        doc_ids.take(doc_index),
        chunk_index.astype(np.int32),
        start,
        end - start,
        token_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "token_ids"])


def pack_chunks(
    chunks: DataFrame, capacity: int = 1024, search_steps: int = 1_000_000
) -> DataFrame:
    """Add zero-based, contiguous ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Every row gets its own slot, including duplicates. The result never uses more sequences than best-fit decreasing
    would on the whole input. Chunks of equal length are assigned to slots in order of a hash of their ids.
    Extra columns are materialized and shuffled too, so drop any that are not needed. Raises ``ValueError`` if a
    length is outside 1 to ``capacity``, which never happens for the output of ``tokenize_and_chunk``.
    """
    sort_hash = F.xxhash64("doc_id", "piece")
    chunks = materialize(
        nest_columns(chunks, length=F.coalesce("length", F.lit(0)), draw=sort_hash),
        "pieces",
    )
    histogram = dict(chunks.groupBy("length").count().take(capacity + 1))
    # The capacity and search budget bound the number of packing patterns, and hence the size of this table.
    placements = chunks.sparkSession.createDataFrame(
        _build_placement_table(pack_lengths(histogram, capacity, search_steps))
    )

    slice_index = _length_slice_index(
        histogram, capacity, _SLICES_PER_TASK * get_salt_bucket_count(chunks)
    )
    ranked = with_running_total(
        chunks.withColumn("one", F.lit(1)), ["length"], ["draw"], slice_index, "one"
    )
    joined = ranked.join(F.broadcast(placements), "length").withColumn(
        "nth", F.expr("running_total - 1 - first_rank")
    )
    return unnest_columns(
        joined.filter("nth >= 0 AND nth < n_places"),
        sequence_id=F.expr("first_sequence + nth DIV per_sequence"),
        offset=F.expr("lead + nth % per_sequence * length"),
    )


def _length_slice_index(
    histogram: Mapping[int, int], capacity: int, n_slices: int
) -> Column:
    """Return a slice index that range-partitions the chunks of each ``length`` by the ``draw`` hash.

    Each length gets a share of ``n_slices`` proportional to its token count, and at least one slice.
    This handles skew: most chunks may have the same length, too many for a single task to rank.
    """
    token_counts = np.array(
        [length * histogram.get(length, 0) for length in range(capacity + 1)]
    )
    slice_counts = np.ceil(token_counts / max(token_counts.sum(), 1) * n_slices).astype(
        np.int64
    )
    return F.shiftright(
        (F.shiftright("draw", 32) + (1 << 31))
        * F.lit(slice_counts)[F.col("length").cast("int")],
        32,
    )


def _build_placement_table(runs: list[PatternRun]) -> pa.Table:
    """Build one row per pattern run and chunk length, mapping a range of chunk ranks to sequences and offsets."""
    placements = []
    n_placed = Counter()
    first_sequence = 0
    for pattern, n_sequences in runs:
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            placements.append(
                (
                    length,
                    n_placed[length],
                    per_sequence * n_sequences,
                    first_sequence,
                    per_sequence,
                    offset,
                )
            )
            n_placed[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    # A DataFrame built from Arrow stays in the JVM, whereas a list would start a second set of Python workers.
    return pa.table(
        dict(
            zip(
                _PLACEMENT_COLUMNS,
                np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T,
            )
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
