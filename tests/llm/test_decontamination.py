from __future__ import annotations

import hashlib
import pickle
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from digzone.llm.decontamination import (
    BenchmarkScanner,
    drop_contaminated,
    find_contamination,
)
from digzone.llm.reports import benchmark_overlap
from tests.llm.corpus import (
    as_multiset,
    make_df,
    edge_case_documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text("question", 25)
ANSWER = generate_text("answer", 14, "cc")
BENCHMARK = [
    (2, QUESTION),
    (10, ANSWER),
    (10, ANSWER),
    (3, "Two Words"),
    (4, " ".join(QUESTION.split()[3:6])),
    (5, None),
    (6, "?!"),
    (None, "nameless item"),
]


def tokenize_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def make_brute_force_checker(benchmark: list[tuple], ngram_size: int = 10):
    ngram_index: dict[tuple, set] = {}
    for item_id, text in benchmark:
        words = tokenize_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    lengths = set(map(len, ngram_index))

    def check_overlap(text: str | None) -> tuple[int, int, list[str]]:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))

    return check_overlap


def documents() -> list[tuple]:
    question_words = QUESTION.split()
    return [
        (1, f"é before, {QUESTION.upper()}! after"),
        (2, "-\n".join(question_words[8:18])),
        (3, " ".join(question_words[8:17])),
        (4, f"{QUESTION} {ANSWER} gap two...words"),
        (5, "network two wordsmiths, atwo words"),
        (6, "a NAMELESS item"),
        (7, ANSWER.upper()),
        *edge_case_documents(),
    ]


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 120])
def test_hits_match_brute_force_ngram_search(spark, automaton_bytes):
    result_df = find_contamination(
        make_df(spark, documents()),
        make_df(spark, BENCHMARK, ITEMS_SCHEMA),
        automaton_bytes=automaton_bytes,
    )
    check_overlap = make_brute_force_checker(BENCHMARK)
    rows = collect_records(result_df)
    assert as_multiset(
        (r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in rows
    ) == as_multiset((doc_id, *check_overlap(text)) for doc_id, text, *_ in documents())
    passages = {
        r["doc_id"]: [r["text"][s["start"] : s["end"]] for s in r["spans"]]
        for r in rows
    }
    assert passages[1] == [QUESTION.upper()]
    assert passages[4] == [f"{QUESTION} {ANSWER}", "two...words"]
    assert passages[3] == passages[5] == []


@settings(deadline=None)
@given(
    st.lists(st.text("abc", max_size=12)), st.lists(st.text("abcd")), st.integers(1, 6)
)
def test_automaton_matches_brute_force_on_small_vocabulary(items, texts, window):
    items = [(str(index), " ".join(item)) for index, item in enumerate(items)]
    texts = [" ".join(text * 9) for text in texts]
    schema = pa.schema({"item_id": pa.string(), "text": pa.binary()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )
    scanner = BenchmarkScanner(*BenchmarkScanner.compile(table, window))
    actual = [
        (num_words, sum(stop - start for start, stop, *_ in spans), item_ids)
        for num_words, item_ids, spans in scanner.scan(pa.array(texts, pa.binary()))
    ]
    assert actual == list(map(make_brute_force_checker(items, window), texts))


def test_50mb_benchmark_requires_single_scan(spark, tmp_path, monkeypatch):
    word_ids = np.random.default_rng(0).zipf(1.1, 7_500_000) % 200_000
    words = pa.array([f"wrd{word_id}" for word_id in range(200_000)]).take(word_ids)
    texts = pc.binary_join(
        pa.ListArray.from_arrays(range(0, len(words) + 1, 50), words), " "
    )
    pq.write_table(
        pa.table({"item_id": range(len(texts)), "text": texts}), tmp_path / "items"
    )
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    docs_df = make_df(spark, [(1, f"See {texts[149_999]}."), (2, QUESTION)])
    result_df = find_contamination(docs_df, spark.read.parquet(str(tmp_path / "items")))
    assert (
        texts.nbytes > 50e6
        and len(broadcast_sizes) == 1
        and broadcast_sizes[0] < 4 * texts.nbytes
    )
    assert result_df.inputFiles() == []
    hits = {
        row["doc_id"]: (row["n_hit"], row["items"])
        for row in collect_records(result_df)
    }
    assert hits == {1: (50, ["149999"]), 2: (0, [])}


def test_matches_question_and_answer_fields_separately(spark):
    item = ("q1", "who is it", "the cook")
    benchmark_df = make_df(spark, [item], "item_id string, q string, a string")
    docs_df = make_df(spark, [(1, "Ask the cook."), (2, "is it the")])
    actual = collect_records(find_contamination(docs_df, benchmark_df, ("q", "a")))
    assert {row["doc_id"]: row["items"] for row in actual} == {1: ["q1"], 2: []}


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    docs_df = with_conflicting_columns(make_df(spark, documents()))
    clean_df = drop_contaminated(docs_df, make_df(spark, BENCHMARK, ITEMS_SCHEMA))
    check_overlap = make_brute_force_checker(BENCHMARK)
    assert as_multiset(collect_records(clean_df)) == as_multiset(
        row for row in collect_records(docs_df) if not check_overlap(row["text"])[1]
    )


def test_handles_empty_tables(spark):
    docs_df = make_df(spark, documents()[:3])
    benchmark_df = make_df(spark, BENCHMARK, ITEMS_SCHEMA)
    assert find_contamination(make_df(spark, []), benchmark_df).count() == 0
    result_df = find_contamination(
        with_conflicting_columns(docs_df), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert [(row["n_hit"], row["spans"]) for row in collect_records(result_df)] == [
        (0, [])
    ] * 3


def test_overlap_report_matches_brute_force_on_sample_corpus(spark, town):
    items = pq.read_table(f"{town}/benchmark.parquet").to_pylist()
    check_overlap = make_brute_force_checker(
        [(item["item_id"], item["text"]) for item in items]
    )
    expected = []
    for doc in pq.read_table(f"{town}/documents.parquet").to_pylist():
        num_words, num_hit_words, item_ids = check_overlap(doc["text"])
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                num_words,
                num_hit_words,
                len(item_ids),
                digest,
                num_hit_words > 0,
            )
        )
    assert any(row[-1] for row in expected)
    assert as_multiset(
        map(tuple, benchmark_overlap(spark, town).collect())
    ) == as_multiset(expected)
