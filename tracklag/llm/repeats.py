"""Exact substring deduplication: find and remove passages that are repeated in a corpus.

A whole corpus is too large to index in one task, so identical substrings are co-located first. A
*window* is a substring of the minimum repeat length, and its *anchor* (minimizer) is the minimum
hash of its shorter substrings, so identical windows have the same anchor. Consecutive windows with
the same anchor form a *segment*. Segments are partitioned into shards by anchor, each shard gets a
run-length Burrows-Wheeler index, and the index's matching statistics identify the repeats.

Only hashes and positions are shuffled for a segment whose anchor occurs once. Segments are
deduplicated by anchor and 64-bit digest, so only one copy of each is shuffled. Skewed anchors with
many distinct segments are split by re-segmenting with a larger anchor size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    octet_length,
    size,
    struct,
    when,
)

from tracklag.llm import arrays
from tracklag.llm.frames import (
    ROW_KEY,
    make_arrow_udf,
    pack_keyed_rows,
    map_batches,
    row_key,
    unpack_rows,
    sanitize_text,
)
from tracklag.llm.run_index import RunLengthIndex
from tracklag.session import Materializer, materialize, temporary_steps

SHARD_BYTES = 1 << 18
# Maximum fraction of a shard per anchor. Having many anchors per shard keeps tasks balanced.
_ANCHOR_FRACTION = 1 / 8
_HASH_BATCH_SIZE = 1 << 15

_ROW_KEY_SCHEMA = "key_high long, key_low long"
_SEGMENT_KEY = ["anchor", "digest"]


def mark_repeats(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add the `spans` of `text` covered by repeated substrings of at least `min_bytes` bytes.

    Spans are sorted, maximal UTF-8 byte ranges, each with a `start` and an exclusive `end`. Every
    occurrence is marked, including overlapping ones within a text, and matches never cross text
    boundaries. Also adds `kept_bytes`, the remaining bytes concatenated, and `kept_text`, which
    also omits characters split by a span boundary. Existing columns with these names are replaced.

    Null or short texts have no spans, and nulls are preserved in `kept_text`. Each row counts
    separately regardless of `doc_id`, so the entire text of a duplicate row counts as repeated.
    `shard_bytes` sets the size of each index and does not affect the result.
    """
    if not (0 < min_bytes <= SHARD_BYTES // 4 and 0 < shard_bytes <= SHARD_BYTES):
        raise ValueError(
            f"min_bytes goes up to {SHARD_BYTES // 4}, shard_bytes to {SHARD_BYTES}"
        )
    texts = docs.select(*row_key(), sanitize_text().cast("binary").alias("text"))
    anchor_sizes = sorted(
        {max(1, min_bytes // 4), min_bytes - min_bytes // 8, min_bytes}
    )
    with temporary_steps(docs.sparkSession) as save:
        spans = materialize(
            _find_repeated_spans(texts, min_bytes, anchor_sizes, shard_bytes, save)
        )

    marked = pack_keyed_rows(docs).join(spans, ROW_KEY, "left")
    text = sanitize_text("row.text").cast("binary")
    remainder = make_arrow_udf(_cut_out, "bytes binary, text string")(
        when(col("spans").isNotNull(), text), "spans"
    )
    return unpack_rows(
        marked.withColumn("rest", remainder),
        spans=coalesce("spans", array()),
        kept_bytes=coalesce("rest.bytes", text),
        kept_text=coalesce("rest.text", "row.text"),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Replace each document's `text` with the `kept_text` from `mark_repeats`.

    Rows whose text is removed entirely are dropped. For partially removed text, `n_chars` is
    recomputed if the column exists. All other values are unchanged.
    """
    packed = docs.select("doc_id", "text", struct("*").alias("document"))
    has_repeats = size("spans") > 0
    document = col("document")
    deduplicated = document.withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        deduplicated = deduplicated.withField("n_chars", n_chars)
    is_full_repeat = get("spans", 0)["end"] - get("spans", 0)["start"] == octet_length(
        "text"
    )
    return (
        mark_repeats(packed, min_bytes)
        .filter(~(has_repeats & is_full_repeat))
        .select(when(has_repeats, deduplicated).otherwise(document).alias("document"))
        .select("document.*")
    )


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_sizes: list[int],
    shard_bytes: int,
    save: Materializer,
) -> DataFrame:
    """Return the maximal `spans` of repeated windows per row key, omitting texts with none."""
    anchor_size, *larger_sizes = anchor_sizes
    schema = f"{_ROW_KEY_SCHEMA}, start int, length int, anchor long, digest long"
    bounds = save(
        map_batches(
            texts, _cut_segments, schema, window=window, anchor_size=anchor_size
        )
    )
    shared_anchors = save(
        bounds.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    locations = save(bounds.join(shared_anchors, "anchor", "left_semi"))
    segments = save(_deduplicate_segments(texts, locations))

    bytes_per_anchor = segments.groupBy("anchor").agg(F.sum("length").alias("load"))
    skewed_anchors = save(
        bytes_per_anchor.filter(col("load") > shard_bytes * _ANCHOR_FRACTION)
    )
    if not larger_sizes or skewed_anchors.isEmpty():
        spans = save(_search_shards(segments, window, shard_bytes))
    else:
        # Identical windows share an anchor, so skewed anchors can be searched as a separate corpus.
        skewed = segments.join(skewed_anchors, "anchor", "left_semi").select(
            *_SEGMENT_KEY, explode(array_repeat("text", col("copies")))
        )
        skewed = save(skewed.toDF(*ROW_KEY, "text"))
        skewed_spans = save(
            _find_repeated_spans(skewed, window, larger_sizes, shard_bytes, save)
        )
        non_skewed = segments.join(skewed_anchors, "anchor", "left_anti")
        spans = save(_search_shards(non_skewed, window, shard_bytes))
        spans = spans.union(skewed_spans.select(*ROW_KEY, inline("spans")))

    matches = locations.join(spans.toDF(*_SEGMENT_KEY, "first", "last"), _SEGMENT_KEY)
    return _merged(
        matches.selectExpr(*ROW_KEY, "start + first AS start", "start + last AS end")
    )


def _cut_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.bounded_batches(batches, "text", 1 << 21):
        data, offsets = arrays.flatten_binary(batch["text"])
        starts, lengths, anchors = segment_bounds(data, offsets, window, anchor_size)
        content = data.tobytes()
        bounds = zip(starts.tolist(), (starts + lengths).tolist())
        digests = [
            xxhash.xxh3_64_intdigest(content[start:end]) for start, end in bounds
        ]
        rows = np.searchsorted(offsets, starts, "right") - 1
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in ROW_KEY}
            | {
                "start": (starts - offsets[rows]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors.view(np.int64),
                "digest": np.array(digests, np.uint64).view(np.int64),
            }
        )


def segment_bounds(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return segment starts, lengths and anchors, with each window in exactly one segment."""
    n_candidates = window - anchor_size + 1
    # A text's windows start in the range [offset, stop).
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[stops] = True

    anchor_chunks = [np.empty(0, np.uint64)]
    min_starts = [[]]
    prev_min = np.zeros(1, np.uint64)
    for offset in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        chunk = data[offset : offset + _HASH_BATCH_SIZE + window - 1].astype(np.uint64)
        hashes = arrays.mix64(_sliding_reduce(chunk, anchor_size, _hash_pair))
        min_hashes = _sliding_reduce(hashes, n_candidates, np.minimum)
        boundary_mask = is_boundary[offset : offset + len(min_hashes)]
        boundary_mask |= np.diff(min_hashes, prepend=prev_min) != 0
        anchor_chunks.append(min_hashes[boundary_mask])
        min_starts.append(
            offset + np.flatnonzero(hashes[: len(min_hashes)] == min_hashes)
        )
        prev_min = min_hashes[-1:]

    anchors, min_starts = np.concatenate(anchor_chunks), np.concatenate(min_starts)
    bounds = np.flatnonzero(is_boundary)[: len(anchors) + 1]
    is_valid = bounds[:-1] < stops[np.searchsorted(offsets, bounds[:-1], "right") - 1]
    starts, ends, anchors = (
        bounds[:-1][is_valid],
        bounds[1:][is_valid],
        anchors[is_valid],
    )

    # If an anchor persists past a window that starts with it, it has recurred, as in periodic text.
    # Such a run may contain internal repeats and is unbounded, so split it into multiple segments.
    recurs = np.searchsorted(min_starts, starts) < np.searchsorted(min_starts, ends - 1)
    sizes = np.minimum(ends - starts - recurs, n_candidates)
    n_parts = -((starts - ends) // sizes)
    starts, ends, sizes, anchors = (
        np.repeat(x, n_parts) for x in (starts, ends, sizes, anchors)
    )
    starts += sizes * arrays.ranges(0, n_parts)
    return starts, np.minimum(ends - starts, sizes) + window - 1, anchors


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly doubling the covered width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashed = left * arrays.GOLDEN_GAMMA
    hashed ^= hashed >> 29
    hashed += right
    return hashed


def _deduplicate_segments(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each distinct segment's `text` and `copies`, capped at the two needed for a repeat."""
    # Any occurrence works, but the choice must be deterministic across task retries.
    first_location = F.min(struct(*ROW_KEY, "start", "length")).alias("place")
    copies = least(count("*"), lit(2)).cast("int").alias("copies")
    segments_by_text = (
        locations.groupBy(*_SEGMENT_KEY)
        .agg(first_location, copies)
        .select("*", "place.*")
        .groupBy(*ROW_KEY)
        .agg(
            collect_list(struct(*_SEGMENT_KEY, "copies", "length", "start")).alias(
                "wanted"
            )
        )
    )
    sources = (
        texts.dropDuplicates(ROW_KEY)
        .join(segments_by_text, ROW_KEY)
        .select("text", "wanted")
    )
    schema = "anchor long, digest long, copies int, length int, text binary"
    return map_batches(sources, _fetch_segments, schema)


def _fetch_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.flatten_binary(batch["text"])
        segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        text_starts = np.repeat(offsets[:-1], batch["wanted"].value_lengths())
        starts = text_starts + segments["start"].to_numpy()
        lengths = segments["length"].to_numpy()
        for part in arrays.bounded_slices(arrays.lengths_to_offsets(lengths), 1 << 20):
            content = data[arrays.ranges(starts[part], lengths[part])]
            texts = arrays.to_binary_array(
                content, arrays.lengths_to_offsets(lengths[part])
            )
            yield segments[part].drop_columns("start").append_column("text", texts)


def _search_shards(segments: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
    schema = "anchor long, digest long, start int, end int"
    return map_batches(
        by_anchor, _long_matches, schema, window=window, shard_bytes=shard_bytes
    )


def _long_matches(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches, shard_bytes):
        data, offsets = arrays.flatten_binary(shard["text"])
        statistics = RunLengthIndex(
            data, offsets, shard["copies"].to_numpy()
        ).matching_statistics()
        starts, n_windows, run_offsets = arrays.find_runs(statistics >= window, offsets)
        rows = arrays.parent_indices(run_offsets)
        starts -= offsets[rows]
        yield pa.record_batch(
            {name: shard[name].take(rows) for name in _SEGMENT_KEY}
            | {
                "start": starts.astype(np.int32),
                "end": (starts + n_windows + window - 1).astype(np.int32),
            }
        )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by anchor into shards, keeping each anchor in a single shard."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        anchor_starts = np.unique(batch["anchor"].to_numpy(), return_index=True)[1]
        bounds = np.append(anchor_starts, len(batch))
        byte_offsets = arrays.lengths_to_offsets(batch["length"].to_numpy())
        parts = arrays.bounded_slices(byte_offsets[bounds], shard_bytes)
        shards = [batch[bounds[part.start] : bounds[part.stop]] for part in parts]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def _merged(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into maximal `spans`, returning one row per text.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """
    return (
        matches.groupBy(*ROW_KEY)
        .agg(collect_set(expr("shiftleft(bigint(start), 32) + end")).alias("packed"))
        .selectExpr(
            *ROW_KEY,
            "sort_array(transform(packed, pair -> int(shiftright(pair, 32)))) AS starts",
            "sort_array(transform(packed, pair -> int(pair & 2147483647))) AS ends",
        )
        .selectExpr(
            *ROW_KEY,
            "filter(starts, (at, i) -> ifnull(at > get(ends, i - 1), true)) AS start",
            "filter(ends, (at, i) -> ifnull(at < get(starts, i + 1), true)) AS end",
        )
        .select(*ROW_KEY, arrays_zip("start", "end").alias("spans"))
    )


def _cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, text_spans: list[dict]) -> tuple[bytes, str]:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        pieces = [text[start:end] for start, end in zip(starts, ends)]
        return b"".join(pieces), "".join(
            piece.decode(errors="ignore") for piece in pieces
        )

    rows = zip(texts.to_pylist(), spans.to_pylist())
    result_type = pa.struct({"bytes": pa.binary(), "text": pa.string()})
    return pa.array(
        [strip_spans(*row) if row[1] else (None, None) for row in rows], result_type
    )
