"""Cross-document passage deduplication using prefix doubling (Karp, Miller and Rosenberg, 1972).

A window can occur in two documents only if both of its halves do. All short windows are therefore compared first,
and each later level combines two repeated windows into a candidate of twice the length, until none remain. The
second level's window length determines what is removed; higher levels measure the length of the duplicates.

Repeated windows from the first level are merged into passages. Identical passages have identical windows at every
level, so only the one with the smallest id, the original, goes through prefix doubling.

Each level is a request/response shuffle. Documents are partitioned into blocks, and each block sends requests only
for its distinct windows, so a passage shared by a third of all documents does not become a hot key. Requests are
hash-partitioned into buckets. Blocks and buckets have a fixed size; only their number grows with the input.
"""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.batches import (
    EncodedSegments,
    lengths_to_offsets,
    pack_segments,
    find_run_starts,
    split_words,
    unpack_segments,
)
from gleanery.llm.columns import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    nest_columns,
    row_key,
    text_or_empty,
    unnest_columns,
)
from gleanery.sources.scratch import (
    IterationCheckpoint,
    materialize,
    eager_shuffle_cleanup,
)

_BYTES_PER_WORD = 6
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
_PASSAGE_SCHEMA = (
    f"document {_KEY_TYPE}, first_word bigint, n_words bigint, text string"
)
_CANDIDATE_SCHEMA = (
    f"key {_KEY_TYPE}, starts binary, names binary, copied {_SPANS_TYPE}"
)
_PACKET_SCHEMA = "sender int, receiver int, records binary"
_WORD_AND_SPACE_RE = re.compile(f"{WORD_PATTERN}[{WHITESPACE_CHARS}]*")

# The first level is only a prefilter and tolerates false positives, so it sends half of each hash and no owner.
_CANDIDATE_DTYPE = np.dtype([("name", "<u4")])
_CLAIM_DTYPE = np.dtype([("name", "<u8"), ("owner", "<i8")])


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    max_words: int | None = None,
    windows_per_task: int = 1_000_000,
) -> DataFrame:
    """Remove from ``text`` every window of ``window_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, compared exactly, and removed with their trailing whitespace. Windows are
    matched against the unmodified input. Repeats within a document or between rows with the same id are kept, and
    rows with a null id are neither modified nor matched against. Null text stays null. Adds three columns:
    ``removed``, the removed word spans (``start``, ``end`` exclusive); ``n_removed``; and ``longest_copy``, the
    largest window length at which a duplicate was found, or 0.

    ``max_words`` stops the doubling early, which affects only ``longest_copy``. Windows are compared by hash; the
    collision probability per window is about ``windows_per_task`` in 2^64, regardless of corpus size. A task needs
    about 200 bytes per window. The shuffle is efficient as long as each block has several requests per bucket, so
    for a terabyte or more, raise ``windows_per_task`` to about four times the square root of the corpus word count.
    """
    duplicates = _find_duplicate_passages(
        docs, window_words, max(max_words or math.inf, window_words), windows_per_task
    )
    df = nest_columns(docs, key=row_key()).join(duplicates, "key", "left")
    df = df.withColumn("removed", F.coalesce("removed", F.array().cast(_SPANS_TYPE)))
    cleaned_text = F.arrow_udf(_remove_spans, "string")(
        F.expr("if(size(removed) > 0, row.text, NULL)"), "removed"
    )
    return unnest_columns(
        df,
        text=F.coalesce(cleaned_text, "row.text"),
        removed=F.col("removed"),
        n_removed=F.expr(
            "aggregate(removed, 0L, (n, span) -> n + span.end - span.start)"
        ),
        longest_copy=F.coalesce("longest_copy", F.lit(0)),
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def clean_text(text: str, spans: list[dict]) -> str:
        words = _WORD_AND_SPACE_RE.findall(text)
        for span in spans:
            words[span["start"] : span["end"]] = [""] * (span["end"] - span["start"])
        return text[: _WORD_AND_SPACE_RE.search(text).start()] + "".join(words)

    cleaned = (
        clean_text(text.as_py(), spans.as_py()) if text.is_valid else None
        for text, spans in zip(texts, removed)
    )
    return pa.array(cleaned, pa.string(), size=len(texts))


def _window_lengths(window_words: int, max_words: float) -> list[int]:
    """Return each level's window length (e.g. 13, 26, 52, ...), up to ``max_words`` or the maximum text length."""
    return [
        window_words << n
        for n in range(31)
        if window_words << n <= min(max_words, 2**30)
    ]


def _choose_task_count(
    spark: SparkSession, n_windows: int, windows_per_task: int
) -> int:
    """Return the task count, spreading small levels over idle cores as long as each gets 1/20 of a full task."""
    n_full_tasks = n_windows / windows_per_task
    return math.ceil(
        max(n_full_tasks, min(20 * n_full_tasks, spark.sparkContext.defaultParallelism))
    )


def _find_duplicate_passages(
    docs: DataFrame, window_words: int, max_words: float, windows_per_task: int
) -> DataFrame:
    """Return ``key``, ``removed`` and ``longest_copy`` for each document that has words to remove."""
    with eager_shuffle_cleanup(docs.sparkSession):
        passages = materialize(
            _find_candidate_passages(docs, window_words, windows_per_task), "passages"
        )
        originals = passages.groupBy("text", "n_words").agg(
            F.min("doc_id").alias("doc_id")
        )
        originals = materialize(
            originals.select(row_key().alias("key"), "text", "n_words"),
            "original-passages",
        )
    lengths = _window_lengths(window_words, max_words)
    joined = passages.join(
        _run_prefix_doubling(originals, lengths, windows_per_task), "key", "left"
    )

    # A non-original passage occurs verbatim under a smaller id, so all of its windows are duplicates.
    full_span = F.array(F.struct(F.lit(0), "n_words")).cast(_SPANS_TYPE)
    longest_window = F.array_max(
        F.filter(F.lit(lengths), lambda length: length <= F.col("n_words"))
    )
    spans = joined.select(
        F.col("document").alias("key"),
        "first_word",
        F.inline(F.coalesce("removed", full_span)),
        F.coalesce("longest_copy", longest_window).alias("length"),
    )
    doc_spans = spans.groupBy("key").agg(
        F.expr(
            "sort_array(collect_set(struct(first_word + start AS start, first_word + end AS end))) AS spans"
        ),
        F.max("length").alias("longest_copy"),
    )
    return doc_spans.select(
        "key", _merge_overlapping_spans(F.col("spans")).alias("removed"), "longest_copy"
    )


def _find_candidate_passages(
    docs: DataFrame, window_words: int, windows_per_task: int
) -> DataFrame:
    """Return passages that may contain a repeated window, with their offset in ``document`` and their own ``key``."""
    df = docs.where("doc_id IS NOT NULL").select(
        row_key().alias("key"), text_or_empty().alias("text")
    )
    n_windows = (
        df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD + 1
    # The two halves of an odd-length window overlap on the middle word.
    half_length = math.ceil(window_words / 2)
    level = _DoublingLevel(
        half_length,
        0,
        _CANDIDATE_DTYPE,
        _choose_task_count(docs.sparkSession, n_windows, windows_per_task),
    )
    return (
        level.passages(df, window_words)
        .select("*", "document.doc_id")
        .withColumn("key", row_key())
    )


def _run_prefix_doubling(
    originals: DataFrame, lengths: list[int], windows_per_task: int
) -> DataFrame:
    """Return ``key``, ``removed`` and ``longest_copy`` for every original (no spans and 0 if it has no duplicates)."""
    spark = originals.sparkSession
    df = originals.select("key", "text")
    n_windows = originals.agg(F.sum("n_words")).first()[0]
    level_results = [
        df.selectExpr(
            "key", "int(NULL) AS length", f"cast(NULL AS {_SPANS_TYPE}) AS copied"
        )
    ]
    checkpoint = IterationCheckpoint("repeated-windows")
    prev_length = 0
    for length in lengths:
        if not n_windows:
            break
        level = _DoublingLevel(
            length,
            prev_length,
            _CLAIM_DTYPE,
            _choose_task_count(spark, n_windows, windows_per_task),
        )
        with eager_shuffle_cleanup(spark):
            repeated, n_windows = checkpoint.advance(
                level.survivors(df), F.expr("sum(length(names) DIV 8)")
            )
        duplicates = repeated.where("size(copied) > 0").select(
            "key", F.lit(length).alias("length"), "copied"
        )
        level_results.append(materialize(duplicates, "copies"))
        df, prev_length = repeated.drop("copied"), length
    grouped = reduce(DataFrame.union, level_results).groupBy("key")
    removed = F.expr("coalesce(min_by(copied, length), array()) AS removed")
    return grouped.agg(removed, F.expr("coalesce(max(length), 0) AS longest_copy"))


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["end"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["end"] < F.get(spans, i + 1)["start"]),
    )
    return F.arrays_zip(first_spans["start"], last_spans["end"]).cast(_SPANS_TYPE)


@dataclass(frozen=True)
class _DoublingLevel:
    """Compares all candidate windows of one length, built from text or from windows of the ``previous`` length.

    Within a block, a window's position is its row index shifted left by 32 bits plus the index of its first word.
    Its fingerprint (``name`` in records, ``names`` in rows) is a 64-bit hash of its words.
    """

    length: int
    previous: int
    record: np.dtype
    n_tasks: int

    @property
    def finds_owners(self) -> bool:
        """Whether this level computes each window's owner, the smallest document id that contains it."""
        return "owner" in self.record.names

    def passages(self, df: DataFrame, min_words: int) -> DataFrame:
        """Return the passages of at least ``min_words`` words in which every window also occurs in another row."""
        return self._exchange(
            df,
            lambda block, responses: self._cut_out(block, responses, min_words),
            _PASSAGE_SCHEMA,
        )

    def survivors(self, df: DataFrame) -> DataFrame:
        """Return each row's windows that also occur in another row, and the spans of those owned by a smaller id."""
        return self._exchange(
            df, lambda block, responses: self._sift(block, responses), _CANDIDATE_SCHEMA
        )

    def _exchange(
        self,
        df: DataFrame,
        finalize: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run the request/response shuffle and apply ``finalize`` to each block and its responses."""

        def group_by_partition(data: DataFrame, id_col: str) -> GroupedData:
            # One group per task. Hash partitioning so few ids would give some tasks many groups and others none.
            return data.repartitionById(self.n_tasks, id_col).groupBy(id_col)

        blocks = group_by_partition(
            df.withColumn(
                "block", F.pmod(F.xxhash64("key"), F.lit(self.n_tasks)).cast("int")
            ),
            "block",
        )
        requests = group_by_partition(
            blocks.applyInArrow(lambda block: self._ask(block), _PACKET_SCHEMA),
            "receiver",
        )
        responses = group_by_partition(
            requests.applyInArrow(lambda bucket: self._answer(bucket), _PACKET_SCHEMA),
            "receiver",
        )
        return blocks.cogroup(responses).applyInArrow(finalize, schema)

    def _ask(self, block: pa.Table) -> pa.Table:
        """Emit one request per distinct window, or two if the window occurs in multiple rows of the block."""
        positions, left, right = self._candidates(block)
        fingerprints = _combine_hashes(left, right)
        order = np.argsort(fingerprints)
        run_starts = find_run_starts(fingerprints[order])
        rows = positions[order] >> 32
        requests = np.empty(len(run_starts), self.record)
        requests["name"] = fingerprints[order[run_starts]]
        if self.finds_owners:
            requests["owner"] = np.minimum.reduceat(
                _get_doc_ids(block)[rows], run_starts
            )
        counts = 1 + (
            np.minimum.reduceat(rows, run_starts)
            != np.maximum.reduceat(rows, run_starts)
        )
        # A second hash selects the bucket, so fingerprints only need to be unique within a bucket.
        buckets = (
            _combine_hashes(right[order[run_starts]], ~left[order[run_starts]])
            % self.n_tasks
        )
        return _pack_by_receiver(
            block["block"][0], buckets.repeat(counts), requests.repeat(counts)
        )

    def _answer(self, bucket: pa.Table) -> pa.Table:
        """Respond to requests whose fingerprint occurs more than once, with the smallest owner among them."""
        requests, sizes = unpack_segments(bucket["records"], self.record)
        order = np.argsort(requests["name"])
        requests = requests[order]
        senders = bucket["sender"].to_numpy().repeat(sizes)[order]
        run_starts = find_run_starts(requests["name"])
        counts = np.diff(run_starts, append=len(requests))
        if self.finds_owners:
            requests["owner"] = np.minimum.reduceat(
                requests["owner"], run_starts
            ).repeat(counts)
        is_repeated = (counts > 1).repeat(counts)
        return _pack_by_receiver(
            bucket["receiver"][0], senders[is_repeated], requests[is_repeated]
        )

    def _look_up(
        self, fingerprints: np.ndarray, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the fingerprints that have a response, and the matching response records."""
        records, _ = unpack_segments(responses["records"], self.record)
        unique_fingerprints, first_indices = np.unique(
            records["name"], return_index=True
        )
        indices = pd.Index(unique_fingerprints).get_indexer(
            fingerprints.astype(unique_fingerprints.dtype)
        )
        return indices >= 0, records[first_indices[indices[indices >= 0]]]

    def _cut_out(
        self, block: pa.Table, responses: pa.Table, min_words: int
    ) -> pa.Table:
        """Return one row per run of repeated windows covering at least ``min_words`` words, joined by single spaces."""
        words = _words(block)
        positions, left, right = self._all_windows(words)
        positions = positions[self._look_up(_combine_hashes(left, right), responses)[0]]
        run_starts = find_run_starts(positions - np.arange(len(positions)))
        n_words = np.diff(run_starts, append=len(positions)) + self.length - 1
        positions = positions[run_starts][n_words >= min_words]
        n_words = n_words[n_words >= min_words]

        rows = positions >> 32
        starts = positions & 0xFFFFFFFF
        offsets = lengths_to_offsets(n_words)
        word_indices = np.arange(offsets[-1]) + (
            words.borders[rows] + starts - offsets[:-1]
        ).repeat(n_words)
        word_lists = pa.ListArray.from_arrays(
            offsets, words.distinct.cast(pa.string()).take(words.codes[word_indices])
        )
        texts = pc.binary_join(word_lists, " ")
        return pa.table(
            {
                "document": block["key"].take(rows),
                "first_word": starts,
                "n_words": n_words,
                "text": texts,
            }
        )

    def _sift(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Keep the candidate windows that have a response, dropping rows that have none."""
        positions, left, right = self._candidates(block)
        fingerprints = _combine_hashes(left, right)
        is_repeated, matches = self._look_up(fingerprints, responses)
        positions = positions[is_repeated]
        fingerprints = fingerprints[is_repeated]
        duplicate_positions = positions[
            matches["owner"] < _get_doc_ids(block)[positions >> 32]
        ]

        rows, n_windows = np.unique(positions >> 32, return_counts=True)
        return pa.table(
            {
                "key": block["key"].take(rows),
                "starts": pack_segments(positions.astype("<u4"), n_windows),
                "names": pack_segments(fingerprints.astype("<u8"), n_windows),
                "copied": self._covered_spans(duplicate_positions, rows),
            }
        )

    def _candidates(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted positions of a block's candidates, and two hashes that together cover each one's words."""
        if not self.previous:
            return self._all_windows(_words(block))
        starts, n_windows = unpack_segments(block["starts"], "<u4")
        fingerprints, _ = unpack_segments(block["names"], "<u8")
        positions = np.arange(len(block)).repeat(n_windows) << 32 | starts
        # Every window between the two halves of a repeated window is also repeated.
        step = self.length - self.previous
        left_indices = np.flatnonzero(positions[step:] - positions[:-step] == step)
        return (
            positions[left_indices],
            fingerprints[left_indices],
            fingerprints[left_indices + step],
        )

    def _all_windows(
        self, words: EncodedSegments
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = words.text_numbers()
        hashes = words.hashes()
        n_starts = max(len(rows) - self.length + 1, 0)
        half_hashes = [np.zeros(n_starts, np.uint64)] * 2
        for shift in range(self.length):
            half_hashes[shift % 2] = _mix64(
                half_hashes[shift % 2] + hashes[shift : shift + n_starts]
            )
        starts = np.flatnonzero(rows[:n_starts] == rows[self.length - 1 :])
        return (
            rows[starts] << 32 | starts - words.borders[rows[starts]],
            half_hashes[0][starts],
            half_hashes[1][starts],
        )

    def _covered_spans(self, positions: np.ndarray, rows: np.ndarray) -> pa.ListArray:
        """Return, for each of ``rows``, the word spans covered by the windows at ``positions``."""
        has_gap = np.diff(positions) > self.length
        starts = np.concatenate([positions[:1], positions[1:][has_gap]])
        ends = np.concatenate([positions[:-1][has_gap], positions[-1:]]) + self.length
        spans = pa.StructArray.from_arrays(
            [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.append(np.searchsorted(starts >> 32, rows), len(starts)), spans
        )


def _words(block: pa.Table) -> EncodedSegments:
    return split_words(block["text"].combine_chunks().cast(pa.large_string()))


def _get_doc_ids(block: pa.Table) -> np.ndarray:
    return pc.struct_field(block["key"], "doc_id").to_numpy()


def _pack_by_receiver(
    sender: pa.Scalar, receivers: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack the records into one row per receiver, which is much cheaper to shuffle than one row per record."""
    receiver_ids, sizes = np.unique(receivers, return_counts=True)
    payloads = pack_segments(records[np.argsort(receivers)], sizes)
    return pa.table(
        {
            "sender": pa.repeat(sender, len(sizes)),
            "receiver": receiver_ids.astype("i4"),
            "records": payloads,
        }
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _mix64(first + _mix64(second))
