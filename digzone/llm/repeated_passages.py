"""Exact substring deduplication of a corpus using sharded suffix arrays.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). A suffix
array of a whole corpus does not fit on one machine, so texts are split into pieces by their
minimizers, and pieces are sharded by anchor. Equal substrings have equal anchors, so no repeat
spans two shards, and a piece with a unique anchor need not be shuffled. Each shard's suffix array
is built by induced sorting, and its permuted longest common prefix (LCP) array gives exact repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from digzone.llm.batches import (
    numpy_to_binary,
    binary_to_numpy,
    iter_key_runs,
    slice_by_bytes,
    make_text_udf,
    rebatch_by_key,
)
from digzone.llm.minimizers import MIN_ANCHOR_LENGTH, cut
from digzone.llm.rows import pack_rows, unpack_rows, utf8
from digzone.llm.suffix_array import compute_permuted_lcp, suffix_array
from digzone.llm.words import split_words
from digzone.operators.bloom import BloomFilter
from digzone.operators.keyed import lookup_join, spread, union_all
from digzone.operators.lineage import materialize, scoped

SHARD_BYTES = 1 << 20
# An anchor with more distinct pieces than this is treated as skewed and replaced by longer anchors.
PIECES_PER_ANCHOR = 500
SLICE_BYTES = 1 << 20
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
REPEATS_SCHEMA = "anchor bigint, digest bigint, start bigint, end bigint"
END, SEPARATOR, FIRST_BYTE = 0, 1, 2


def remove_repeated_passages(
    docs: DataFrame, length: int = 400, pieces_per_anchor: int = PIECES_PER_ANCHOR
) -> DataFrame:
    """Return every row with the spans ``removed`` from its UTF-8 ``text`` and the bytes ``kept``.

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs elsewhere in
    the input, even in the same document. All occurrences are removed. ``removed`` lists the maximal
    spans by ``start`` and ``end``. ``kept`` is binary because a span may end inside a character.

    Null text is treated as empty, texts shorter than ``length`` are unchanged, and long texts are
    searched in full. Duplicate rows count as repeats, whether their ``doc_id`` is equal, different
    or null. Existing ``removed`` and ``kept`` columns are overwritten, and empty input produces
    empty output.
    """
    rows = _with_doc_key(docs)
    repeated_spans = _find_repeated_spans(
        _select_texts(rows), length, pieces_per_anchor
    )
    return unpack_rows(
        _apply_removals(rows, repeated_spans), removed=col("removed"), kept=col("kept")
    )


@scoped
def review_repeated_passages(
    docs: DataFrame, length: int = 400, words: int = 51
) -> DataFrame:
    """Return the output of ``remove_repeated_passages`` plus a ``has_repeats`` flag for review.

    The flag is set for rows with removed bytes, and for rows with a sequence of ``words`` words
    that also occurs elsewhere. Such a sequence may be too short in bytes to be removed, or differ
    in case and punctuation. It is found by running the same search over 16-bit word hashes, so a
    sequence one word too short is a false positive with odds of 1 in 30,000 per repetition. Edge
    cases are handled as in ``remove_repeated_passages``.
    """
    rows = _with_doc_key(docs)
    byte_repeats = _find_repeated_spans(_select_texts(rows), length, PIECES_PER_ANCHOR)
    encoded = materialize(
        _select_texts(rows).withColumn(
            "text", arrow_udf(_encode_words, "binary")("text")
        )
    )
    word_repeats = _find_repeated_spans(
        encoded, 2 * words, PIECES_PER_ANCHOR, settled=byte_repeats.select("doc")
    )
    flagged = materialize(byte_repeats.join(word_repeats.select("doc"), "doc", "full"))
    output_cols = {
        "removed": col("removed"),
        "kept": col("kept"),
        "has_repeats": col("is_listed"),
    }
    return unpack_rows(_apply_removals(rows, flagged), **output_cols)


def _with_doc_key(docs: DataFrame) -> DataFrame:
    """Pack rows with a ``doc`` key whose text hash disambiguates null or duplicate ids."""
    doc_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"), xxhash64("text").alias("hash")
    )
    return pack_rows(docs, doc=doc_key)


def _select_texts(rows: DataFrame) -> DataFrame:
    return rows.select("doc", utf8("row.text").alias("text"))


@scoped
def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    pieces_per_anchor: int,
    settled: DataFrame | None = None,
) -> DataFrame:
    """Return the ``spans`` of each ``doc`` with repeats. Documents in ``settled`` may be omitted."""
    if length < MIN_ANCHOR_LENGTH:
        raise ValueError(f"Passages must have at least {MIN_ANCHOR_LENGTH} bytes")
    pieces = _find_candidate_pieces(
        texts.filter(F.length("text") >= length), length, pieces_per_anchor, settled
    )
    piece_counts = pieces.groupBy("anchor", "digest", "text").count()
    repeats = (
        spread(piece_counts, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_find_shard_repeats, length=length), REPEATS_SCHEMA)
    )
    span = expr("struct(offset + start AS start, offset + end AS end)")
    return materialize(
        lookup_join(pieces.drop("text"), repeats, ["anchor", "digest"], "inner")
        .groupBy("doc")
        .agg(sort_array(collect_set(span)).alias("spans"))
    )


def _apply_removals(rows: DataFrame, repeated_spans: DataFrame) -> DataFrame:
    """Return each ``row`` with ``removed``, ``kept`` and ``is_listed`` (in ``repeated_spans``)."""
    bloom = BloomFilter(repeated_spans, "doc")
    empty_spans = array().cast(SPANS_SCHEMA)
    strip_udf = arrow_udf(
        _strip_spans, f"struct<removed: {SPANS_SCHEMA}, kept: binary>"
    )
    stripped = (
        lookup_join(
            bloom.passing(rows), repeated_spans.withColumn("listed", lit(True)), ["doc"]
        )
        .withColumn("rest", strip_udf(utf8("row.text"), coalesce("spans", empty_spans)))
        .selectExpr("row", "rest.*", "listed IS NOT NULL AS is_listed")
    )
    unaffected = bloom.failing(rows).select(
        "row", empty_spans, utf8("row.text"), lit(False)
    )
    return stripped.union(unaffected)


def find_repeated_runs(
    pieces: np.ndarray, offsets: np.ndarray, counts: np.ndarray, length: int
):
    """Return the piece index, start and end offset of each run of repeated substrings in a shard.

    ``pieces`` holds the concatenated distinct pieces and ``counts`` their occurrence counts. The
    suffixes that begin with a given substring are adjacent in the suffix array, and the substring
    is repeated if their counts total at least two.
    """
    text = np.insert(pieces.astype(np.int16) + FIRST_BYTE, offsets[1:], SEPARATOR)
    text[-1] = END
    bounds = offsets + np.arange(len(offsets))
    lcp, previous = compute_permuted_lcp(text, suffix_array(text))
    matches_previous = lcp >= length
    is_repeated = matches_previous | np.repeat(counts > 1, np.diff(bounds))
    is_repeated[previous[matches_previous]] = True
    # Exclude substrings that cross a piece boundary, since they are artefacts of concatenation.
    mask_lengths = np.column_stack(
        [np.diff(offsets) - length + 1, np.full(len(counts), length)]
    )
    is_repeated &= np.repeat(np.tile([True, False], len(counts)), mask_lengths.ravel())

    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    piece_idx = np.searchsorted(bounds, run_starts, side="right") - 1
    return (
        piece_idx,
        run_starts - bounds[piece_idx],
        run_stops - bounds[piece_idx] + length - 1,
    )


def _find_candidate_pieces(
    texts: DataFrame, length: int, pieces_per_anchor: int, settled: DataFrame | None
) -> DataFrame:
    """Return the pieces whose anchor occurs more than once, splitting anchors too big for a shard.

    A passage shared by many documents skews its anchor, with one distinct piece per surrounding
    context. Those pieces are split again with a smaller minimizer window (``choices``), giving
    longer anchors that include more context. At ``choices == 1`` the anchor is the entire
    substring, so the loop terminates.
    """
    choices = min(length * 2 // 3, length - MIN_ANCHOR_LENGTH + 1)
    anchors_udf = make_text_udf(
        partial(_compute_anchors, length=length, choices=choices), "array<bigint>"
    )
    doc_anchors = materialize(
        texts.select("doc", anchors_udf(col("text")).alias("anchors"))
    )
    is_unresolved = lit(True)
    if settled is not None:
        doc_anchors = lookup_join(
            doc_anchors, settled.withColumn("is_settled", lit(True)), ["doc"]
        )
        is_unresolved = col("is_settled").isNull()
    anchors = doc_anchors.select(
        "doc", is_unresolved.alias("is_open"), explode("anchors").alias("anchor")
    )
    is_candidate = expr("count(*) > 1 AND bool_or(is_open) AS matters")
    shared_anchors = materialize(
        anchors.groupBy("anchor").agg(is_candidate).filter("matters")
    )
    candidate_docs = materialize(
        lookup_join(
            BloomFilter(shared_anchors, "anchor").passing(anchors),
            shared_anchors,
            ["anchor"],
            "left_semi",
        )
        .groupBy("doc")
        .agg(collect_set("anchor").alias("wanted"))
    )
    pending = lookup_join(
        BloomFilter(candidate_docs, "doc").passing(texts),
        candidate_docs,
        ["doc"],
        "inner",
    )
    pending = pending.withColumn("offset", lit(0).cast("bigint"))
    completed = []
    while True:
        pieces = pending.mapInArrow(
            partial(_pieces, length=length, choices=choices),
            "doc struct<doc_id: bigint, hash: bigint>, offset bigint, anchor bigint, text binary",
        )
        pieces = materialize(pieces.withColumn("digest", xxhash64("text")), "zstd")
        distinct_counts = pieces.groupBy("anchor").agg(
            count_distinct("digest").alias("pieces")
        )
        skewed_anchors = materialize(
            distinct_counts.filter(col("pieces") > pieces_per_anchor)
        )
        if choices == 1 or skewed_anchors.isEmpty():
            return union_all([*completed, pieces])
        completed.append(lookup_join(pieces, skewed_anchors, ["anchor"], "left_anti"))
        pending = lookup_join(pieces, skewed_anchors, ["anchor"], "left_semi")
        choices = max(choices // 4, 1)


def _encode_words(texts: pa.Array) -> pa.Array:
    encoded = [pa.array([], pa.binary())]
    for rows in slice_by_bytes(
        pa.record_batch({"text": texts}), "text", 4 * SLICE_BYTES
    ):
        words = split_words(rows["text"])
        dict_array = words.spellings.dictionary_encode()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, dict_array.dictionary.to_numpy(False)), np.uint64
        )
        encoded.append(
            numpy_to_binary(hashes.astype(np.uint16)[dict_array.indices], words.offsets)
        )
    return pa.concat_arrays(encoded)


def _compute_anchors(text: bytes, length: int, choices: int) -> np.ndarray:
    return cut(text, length, choices)[0]


def _pieces(
    batches: Iterator[pa.RecordBatch], length: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Split each text into pieces, keeping only the anchors in the ``wanted`` column if present."""
    for batch in batches:
        for rows in slice_by_bytes(batch, "text", SLICE_BYTES):
            anchors, starts, pieces = [], [], []
            for row_idx, text in enumerate(rows["text"].to_pylist()):
                anchor, start, end = cut(text, length, choices)
                if "wanted" in rows.schema.names:
                    is_candidate = np.isin(
                        anchor, rows["wanted"][row_idx].values.to_numpy()
                    )
                    anchor, start, end = (
                        anchor[is_candidate],
                        start[is_candidate],
                        end[is_candidate],
                    )
                anchors.append(anchor)
                starts.append(start)
                pieces += [
                    text[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)
                ]
            source_idx = np.repeat(
                np.arange(len(rows)), [len(start) for start in starts]
            )
            yield pa.record_batch(
                {
                    "doc": rows["doc"].take(source_idx),
                    "offset": rows["offset"].to_numpy()[source_idx]
                    + np.concatenate(starts),
                    "anchor": np.concatenate(anchors),
                    "text": pa.array(pieces, pa.binary()),
                }
            )


def _find_shard_repeats(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Pack whole anchor groups into shards and find the repeated spans of their pieces.

    A piece that occurs more than once is repeated in full. Anchors with only such pieces, or with
    a single piece, do not need a suffix array.
    """

    def with_spans(
        pieces: pa.RecordBatch, start: np.ndarray, end: np.ndarray
    ) -> pa.RecordBatch:
        return pieces.append_column("start", pa.array(start)).append_column(
            "end", pa.array(end)
        )

    for batch in rebatch_by_key(batches, "anchor"):
        _, group_ids = np.unique(batch["anchor"].to_numpy(), return_inverse=True)
        is_unresolved = (
            np.bincount(group_ids, batch["count"].to_numpy() == 1)[group_ids] > 0
        )
        ends = np.diff(binary_to_numpy(batch["text"])[1])[~is_unresolved]
        yield with_spans(
            batch.select(["anchor", "digest"]).filter(~is_unresolved),
            np.zeros_like(ends),
            ends,
        )

        batch = batch.filter(is_unresolved & (np.bincount(group_ids)[group_ids] > 1))
        anchors = batch["anchor"].to_numpy()
        anchor_offsets = binary_to_numpy(batch["text"])[1][
            np.searchsorted(anchors, anchors)
        ]
        for shard_start, shard_stop in iter_key_runs(anchor_offsets // SHARD_BYTES):
            shard = batch[shard_start:shard_stop]
            piece_idx, start, end = find_repeated_runs(
                *binary_to_numpy(shard["text"]), shard["count"].to_numpy(), length
            )
            yield with_spans(
                shard.select(["anchor", "digest"]).take(piece_idx), start, end
            )


def _strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's sorted spans where they overlap or touch, and remove them from the text."""
    removed_spans, kept_bytes = [], []
    for text, text_spans in zip(texts, spans, strict=True):
        starts, ends = (field.to_numpy() for field in text_spans.values.flatten())
        ends = np.maximum.accumulate(ends)
        is_new_span = starts > np.concatenate([[-1], ends])[:-1]
        starts = starts[is_new_span].tolist()
        ends = ends[np.roll(is_new_span, -1)].tolist()
        text_bytes = text.as_py()
        removed_spans.append(list(zip(starts, ends, strict=True)))
        gaps = zip([0, *ends], [*starts, len(text_bytes)], strict=True)
        kept_bytes.append(b"".join(text_bytes[start:end] for start, end in gaps))
    columns = [pa.array(removed_spans, spans.type), pa.array(kept_bytes, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])
