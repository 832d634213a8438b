"""Exact substring deduplication by suffix sorting over a prefix-free parse.

Identical passages are adjacent in suffix order and share the trigger that ends their first phrase.
Suffixes can therefore be sorted per trigger, using about one row per 23 bytes, not one per byte:

1. Each phrase is identified by a fingerprint (``name``) of its bytes and the bytes that follow, and
   deduplicated to its first occurrence: within each task, then across tasks. Every suffix of a later
   occurrence is a duplicate, which resolves most of a repetitive corpus. A trigger with only one
   distinct fingerprint needs no further comparison.
2. Bytes are fetched only for triggers with multiple fingerprints. For each block of triggers, the
   distinct phrases are sorted into a dictionary and the parse is sorted by their ranks. Combining
   the two gives the suffix order, and from it the exact boundaries of each duplicate span.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.batches import (
    GOLDEN,
    as_bytes,
    split_batches,
    from_bytes,
    offsets_from_sizes,
    run_starts,
    mix64,
)
from forecourt.llm.columns import bind, text_or_empty
from forecourt.llm.prefix_free import PrefixFreeParser
from forecourt.llm.recent_phrases import RecentPhraseCache
from forecourt.operators.frames import null_safe_join, prepare_skew_join
from forecourt.sources.scratch import materialize, releasing_shuffles

Batches = Iterator[pa.RecordBatch]

_DOCUMENT_KEY = ["doc_id", "variant"]
_SPAN_COLUMNS = [*_DOCUMENT_KEY, "start", "end"]
_SPAN_SCHEMA = "doc_id long, variant long, start int, end int"
_MAX_DOC_ID = 2**63 - 1
_CHUNK_BYTES = 1 << 18
_BATCH_BYTES = 1 << 21
_CACHED_BATCHES = 16


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, block_phrases: int = 50_000
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or the same document and a smaller offset. Returns, per row,
    ``doc_id``, ``n_bytes``, the maximal ``removed`` ranges and the ``kept`` bytes, which are
    binary because a range may end inside a UTF-8 character. Other columns are ignored.

    A trigger with more than ``block_phrases`` distinct contexts is processed with a shuffle instead
    of in a single task, with the same result. Nothing is removed from null or short texts. Null ids
    sort last. Duplicate rows count as one document and share its result; different texts with the
    same id are ordered by hash. Texts are never truncated, and empty input returns no rows.
    """
    parser = PrefixFreeParser(min_bytes)
    has_duplicate_ids = not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    variant = xxhash64(text_or_empty()) if has_duplicate_ids else lit(0).cast("long")
    rows = docs.select(
        col("doc_id").cast("long"),
        variant.alias("variant"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    texts = rows.dropDuplicates(_DOCUMENT_KEY) if has_duplicate_ids else rows

    with releasing_shuffles(docs.sparkSession):
        shared = materialize(_shared_phrases(_parse(texts, parser)))
    candidates = _with_phrase_bytes(shared.filter("NOT repeated"), texts, block_phrases)
    spans = (
        shared.filter("repeated")
        .select(*_SPAN_COLUMNS)
        .unionByName(_repeats_in_blocks(candidates.filter("NOT crowded"), parser))
        .unionByName(_repeats_by_shuffle(candidates.filter("crowded"), min_bytes))
    )
    spans_by_doc = spans.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    return null_safe_join(rows, spans_by_doc, _DOCUMENT_KEY, "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary",
    )


def _parse(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return one row per phrase. Long texts are parsed in overlapping chunks to bound memory."""
    last_start = length("bytes") - parser.depth
    offsets = when(last_start >= 0, sequence(lit(0), last_start, lit(_CHUNK_BYTES)))
    chunk = substring("bytes", col("offset") + 1, _CHUNK_BYTES + parser.depth - 1)
    chunks = texts.withColumn("offset", explode(offsets)).withColumn("bytes", chunk)
    sorted_chunks = chunks.sortWithinPartitions(
        asc_nulls_last("doc_id"), "variant", "offset"
    )
    return sorted_chunks.mapInArrow(
        partial(_parse_batches, parser),
        f"trigger long, name long, {_SPAN_SCHEMA}, salt long",
    )


def _parse_batches(parser: PrefixFreeParser, batches: Batches) -> Batches:
    """Parse chunks that arrive in corpus order and deduplicate their phrases within the task.

    A run of previously seen phrases collapses into one row with a null ``name``. Two fingerprints
    prove that a trigger has multiple contexts, so only its first two need to share a partition with
    those from other tasks. The rest get a ``salt`` that groups them only with their own duplicates.
    """
    cache = RecentPhraseCache(_CACHED_BATCHES)
    for batch in split_batches(batches, _BATCH_BYTES, "bytes"):
        phrases = parser.parse(*as_bytes(batch["bytes"]))
        ordinal = cache.enter(phrases.trigger, phrases.name)
        is_start = (ordinal > 0) | run_starts(phrases.row, ordinal)
        row = phrases.row[is_start]
        fingerprint = phrases.name[is_start]
        ordinal = ordinal[is_start]
        offset = batch["offset"].to_numpy()[row]
        start = phrases.start[is_start] + offset
        end = phrases.end[np.roll(is_start, -1)] + offset

        ids = batch["doc_id"].take(row)
        position = ids.fill_null(_MAX_DOC_ID).to_numpy().view(
            np.uint64
        ) * GOLDEN + start.view(np.uint64)
        salt = (
            np.where(ordinal == 0, mix64(position).view(np.int64), fingerprint) >> 40
            | 1
        )
        yield pa.record_batch(
            {
                "trigger": phrases.trigger[is_start],
                "name": pa.array(fingerprint, mask=ordinal == 0),
                "doc_id": ids,
                "variant": batch["variant"].take(row),
                "start": start.astype(np.int32),
                "end": end.astype(np.int32),
                "salt": np.where((ordinal == 1) | (ordinal == 2), 0, salt),
            }
        )


def _shared_phrases(phrases: DataFrame) -> DataFrame:
    """Return fully ``repeated`` phrases, plus those whose trigger has multiple fingerprints."""
    window = Window.partitionBy("trigger", "salt").orderBy(
        "name", asc_nulls_last("doc_id"), "variant", "start"
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fingerprints_differ = F.min("name").over(full_window) != F.max("name").over(
        full_window
    )
    is_duplicate = isnull("name") | lag("name").over(window).eqNullSafe(col("name"))
    flagged = phrases.select(
        *_SPAN_COLUMNS,
        "trigger",
        is_duplicate.alias("repeated"),
        ((col("salt") != 0) | fingerprints_differ).alias("branches"),
    )
    return flagged.filter("repeated OR branches").select(
        *_SPAN_COLUMNS,
        "repeated",
        when(~col("repeated"), col("trigger")).alias("trigger"),
    )


def _with_phrase_bytes(
    phrases: DataFrame, texts: DataFrame, block_phrases: int
) -> DataFrame:
    """Add each phrase's ``bytes`` and a ``crowded`` flag for triggers too skewed for one task."""
    skewed_triggers = (
        phrases.groupBy("trigger").count().filter(col("count") > block_phrases)
    )
    with_counts = phrases.join(materialize(skewed_triggers), "trigger", "left")
    flagged = with_counts.withColumn("crowded", isnotnull("count"))
    phrases_by_doc = flagged.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(struct("trigger", "crowded", "start", "end")).alias("phrases")
    )
    with_bytes = bind(
        col("bytes"),
        lambda text: transform(
            "phrases",
            lambda span: span.withField(
                "bytes", text.substr(span.start + 1, span.end - span.start)
            ),
        ),
    )
    return null_safe_join(texts, phrases_by_doc, _DOCUMENT_KEY, "inner").select(
        *_DOCUMENT_KEY, inline(with_bytes)
    )


def _repeats_in_blocks(phrases: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    def find_duplicate_spans(batches: Batches) -> Batches:
        for block in _rebatch_by_trigger(batches):
            block = block.sort_by(
                [(name, "ascending") for name in (*_DOCUMENT_KEY, "start")]
            )
            start, end = parser.repeats(*as_bytes(block["bytes"]))
            offset = block["start"].to_numpy()
            bounds = [pa.array(offset + bound, pa.int32()) for bound in (start, end)]
            spans = pa.record_batch(
                [block["doc_id"], block["variant"], *bounds], _SPAN_COLUMNS
            )
            yield spans.filter(start < end)

    by_trigger = phrases.drop("crowded", "end").repartition("trigger")
    return by_trigger.sortWithinPartitions("trigger").mapInArrow(
        find_duplicate_spans, _SPAN_SCHEMA
    )


def _repeats_by_shuffle(phrases: DataFrame, depth: int) -> DataFrame:
    """Find duplicate spans for skewed triggers, shuffling by suffix to distribute the work."""
    start = col("start") + col("skip")
    suffixes = phrases.withColumn(
        "skip", explode(sequence(lit(0), length("bytes") - depth))
    ).select(
        *_DOCUMENT_KEY,
        start.alias("start"),
        (start + depth).alias("end"),
        substring("bytes", col("skip") + 1, depth).alias("suffix"),
    )
    position = struct(
        coalesce("doc_id", lit(_MAX_DOC_ID)).alias("id"), "variant", "start"
    )
    first_seen = suffixes.groupBy("suffix").agg(
        F.min(position).alias("first"), count("*").alias("n")
    )
    repeated = suffixes.join(prepare_skew_join(first_seen.filter("n > 1")), "suffix")
    return repeated.filter(position > col("first")).select(*_SPAN_COLUMNS)


def _rebatch_by_trigger(batches: Batches) -> Batches:
    """Rebatch input that is sorted by trigger so that no trigger spans two batches."""
    buffer = []
    for batch in batches:
        triggers = batch["trigger"].to_numpy()
        if last_start := int(np.searchsorted(triggers, triggers[-1])):
            yield pa.concat_batches([*buffer, batch.slice(0, last_start)])
            buffer = []
        buffer.append(batch.slice(last_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _remove_spans(batches: Batches) -> Batches:
    """Merge each text's overlapping or adjacent spans and keep the bytes outside them."""
    for batch in split_batches(batches, _BATCH_BYTES, "bytes"):
        data, offsets = as_bytes(batch["bytes"])
        spans, row = (
            batch["spans"].flatten(),
            batch["spans"].value_parent_indices().to_numpy(),
        )
        start, end = (
            spans.field(bound).to_numpy() + offsets[row] for bound in ("start", "end")
        )
        order = np.argsort(start)
        row, start, end = row[order], start[order], np.maximum.accumulate(end[order])
        is_start = run_starts(row) | (start > np.roll(end, 1))
        row, start, end = row[is_start], start[is_start], end[np.roll(is_start, -1)]

        run_lengths = np.diff(
            np.stack([start, end], axis=1).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        span_offsets = np.searchsorted(row, np.arange(len(batch) + 1))
        kept_offsets = offsets - offsets_from_sizes(end - start)[span_offsets]
        bounds = [start - offsets[row], end - offsets[row]]
        ranges = pa.StructArray.from_arrays(bounds, ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), ranges
                ),
                "kept": from_bytes(kept_bytes, kept_offsets).cast(batch["bytes"].type),
            }
        )
