"""Benchmark decontamination with an Aho-Corasick automaton (Aho and Corasick, 1975).

Benchmark items and documents are tokenised into words: A-Z is lower-cased, and every
non-alphanumeric ASCII character is a delimiter. Each window (word n-gram) of an item becomes a
pattern in a single automaton, which scans each document once without a shuffle. Matches are mapped
back to offsets in the original text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    arrow_udf,
    col,
    concat,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from digzone.llm.automaton import ITEM_SEPARATOR, WindowAutomaton
from digzone.llm.batches import iter_key_runs as equal_runs
from digzone.llm.batches import slice_by_bytes
from digzone.llm.rows import pack_rows, unpack_rows, utf8
from digzone.llm.words import WordBatch, split_words
from digzone.operators.lineage import materialize

WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")

# Bytes of text per automaton. For prose, it uses about four times this memory per Python worker.
AUTOMATON_BYTES = 64 << 20
SLICE_BYTES = 1 << 20

# Runs of matched words, as word indices [first, stop) and code point offsets [start, end).
RUNS_SCHEMA = "array<struct<first: bigint, stop: bigint, start: bigint, end: bigint>>"
SCAN_SCHEMA = f"struct<n_words: bigint, items: array<string>, runs: {RUNS_SCHEMA}>"


class BenchmarkScanner:
    """Scans text using an automaton of all benchmark windows, plus the item ids and vocabulary."""

    def __init__(self, ids: pa.Array, vocabulary: pa.Array, tables: dict) -> None:
        self._ids, self._vocabulary = ids, vocabulary
        self._automaton = WindowAutomaton.from_tables(tables)

    @staticmethod
    def compile(items: pa.Table, window: int) -> tuple[pa.Array, pa.Array, dict]:
        """Build the constructor arguments as plain arrays, which any worker can unpickle."""
        tokens = [
            words
            for batch in items.to_batches()
            for _, words in _iter_word_slices(batch["text"])
        ]
        vocabulary = pa.chunked_array(
            [words.spellings for words in tokens], pa.binary()
        ).unique()
        tokens = np.concatenate(
            [np.empty(0, np.int32), *(_encode_words(w, vocabulary) for w in tokens)]
        )
        return (
            items["item_id"].combine_chunks(),
            vocabulary,
            WindowAutomaton(tokens, window).tables,
        )

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[str], list[tuple]]]:
        """Yield the word count, matched item ids and runs of matched words for each text."""
        for chunk, words in _iter_word_slices(texts):
            results = [(count, [], []) for count in words.counts.tolist()]
            starts = words.offsets[:-1] + np.arange(len(chunk))
            matches = np.stack(
                self._automaton.find(_encode_words(words, self._vocabulary))
            )
            stops, lengths, states = matches[:, np.argsort(matches[0])]
            match_rows = np.searchsorted(starts, stops) - 1
            for start, end in equal_runs(match_rows):
                row, hits = match_rows[start], slice(start, end)
                ids = (
                    self._ids.take(self._automaton.holders(states[hits]))
                    .drop_null()
                    .unique()
                )
                runs = _merge_matches(
                    chunk[row].as_py(), stops[hits] - starts[row], lengths[hits]
                )
                results[row] = (results[row][0], sorted(ids.to_pylist()), runs)
            yield from results


def _encode_words(words: WordBatch, vocabulary: pa.Array) -> np.ndarray:
    return np.insert(words.numbers(vocabulary), words.offsets[1:], ITEM_SEPARATOR)


def _iter_word_slices(texts: pa.Array) -> Iterator[tuple[pa.Array, WordBatch]]:
    for batch in slice_by_bytes(pa.record_batch({"text": texts}), "text", SLICE_BYTES):
        yield batch["text"], split_words(batch["text"])


def _merge_matches(text: bytes, stops: np.ndarray, lengths: np.ndarray) -> list[tuple]:
    """Merge a text's matches, sorted by stop index, into runs with code point offsets."""
    starts = np.minimum.accumulate((stops - lengths)[::-1])[::-1]
    is_new_run = np.append(True, starts[1:] > stops[:-1])
    word_spans = [word.span() for word in WORD.finditer(text.decode(errors="replace"))]
    merged = zip(
        starts[is_new_run].tolist(),
        stops[np.roll(is_new_run, -1)].tolist(),
        strict=True,
    )
    return [
        (first, stop, word_spans[first][0], word_spans[stop - 1][1])
        for first, stop in merged
    ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate every document with the benchmark matches found in its ``text``.

    ``benchmark`` has an ``item_id`` and the text columns ``fields``, such as question and answer.
    A window is ``window`` consecutive words of a field, or the whole field if it is shorter. Adds:

    - ``n_words`` and ``n_hit``: the total word count and the count within any matched window;
    - ``items``: the ids of the matched items, sorted as strings;
    - ``spans``: the ``start`` and ``end`` code point offsets of each run of matched words.

    The benchmark's size is checked before it is broadcast. Above ``automaton_bytes`` it is hashed
    into shards of about that size, and the corpus is scanned once per shard with the same result.

    Null or empty document and item texts have no words, and long texts are not truncated. Items
    with a null id still match but are not listed, and duplicate ids are listed once. Each row is
    scanned independently, regardless of its id. Existing columns with the four output names are
    overwritten. An empty benchmark matches nothing, and empty input produces empty output.
    """
    scanned = _scan_documents(docs, benchmark, fields, window, automaton_bytes)
    return unpack_rows(
        scanned,
        n_words=col("scan.n_words"),
        n_hit=expr(
            "aggregate(scan.runs, 0L, (sum, run) -> sum + run.stop - run.first)"
        ),
        items=col("scan.items"),
        spans=transform("scan.runs", lambda run: run.dropFields("first", "stop")),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, with columns unchanged."""
    scanned = _scan_documents(docs, benchmark, fields, window, automaton_bytes)
    return unpack_rows(scanned.where(size("scan.runs") == 0))


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window: int,
    shard_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word")
    df = pack_rows(docs)
    for shard, items in enumerate(
        _iter_benchmark_shards(benchmark, fields, shard_bytes)
    ):
        scan = _make_scan_udf(docs.sparkSession, items, window)(utf8("row.text"))
        if shard == 0:
            df = df.withColumn("scan", scan)
        else:
            df = materialize(df).withColumn("more", scan)
            df = df.select("row", _merge_scans(col("scan"), col("more")).alias("scan"))
    return df


def _iter_benchmark_shards(
    benchmark: DataFrame, fields: Sequence[str], shard_bytes: int
) -> Iterator[pa.Table]:
    texts = explode(array(*map(utf8, fields))).alias("text")
    items = benchmark.select(col("item_id").cast("string"), texts).distinct()
    total_bytes = items.agg(F.sum(length("text") + 1)).first()[0] or 1
    n_shards = math.ceil(total_bytes / shard_bytes)
    for shard in range(n_shards):
        yield items.where(
            pmod(xxhash64("item_id", "text"), n_shards) == shard
        ).toArrow()


def _make_scan_udf(
    spark: SparkSession, items: pa.Table, window: int
) -> Callable[[Column], Column]:
    broadcast_args = spark.sparkContext.broadcast(
        BenchmarkScanner.compile(items, window)
    )
    scan_type = to_arrow_type(DataType.fromDDL(SCAN_SCHEMA))

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(BenchmarkScanner(*broadcast_args.value).scan(texts)), scan_type
        )

    return arrow_udf(scan, SCAN_SCHEMA)


def _merge_scans(left: Column, right: Column) -> Column:
    """Merge one text's scan results from two benchmark shards."""

    def merge_run(acc: Column, run: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged = last.withField("stop", greatest(last["stop"], run["stop"])).withField(
            "end", greatest(last["end"], run["end"])
        )
        return when(
            last["stop"] >= run["first"],
            array_append(F.slice(acc, 1, size(acc) - 1), merged),
        ).otherwise(array_append(acc, run))

    sorted_runs = sort_array(concat(left["runs"], right["runs"]))
    return left.withField(
        "items", sort_array(array_union(left["items"], right["items"]))
    ).withField("runs", aggregate(sorted_runs, array().cast(RUNS_SCHEMA), merge_run))
