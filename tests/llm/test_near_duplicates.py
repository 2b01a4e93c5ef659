from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from digzone.llm import chosen_path, near_duplicates
from digzone.llm.chosen_path import ChosenPath
from digzone.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from digzone.llm.reports import near_duplicate_groups
from digzone.llm.shingles import MinHasher, shingle_set
from digzone.llm.tiles import link_tiles
from tests.llm.corpus import (
    as_multiset,
    replace_random_words,
    make_df,
    label_components,
    edge_case_documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)


def brute_force_deduplicate(docs: list[tuple]) -> list[tuple]:
    sets, holders = {}, defaultdict(list)
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words
        }
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    shared = Counter(pair for ids in holders.values() for pair in combinations(ids, 2))
    links = [
        (a, b)
        for (a, b), n in shared.items()
        if 7 * n >= 3 * (len(sets[a]) + len(sets[b]))
    ]
    leaders = label_components(sets, links)
    return sorted((n, len(sets[n]), leaders[n], n == leaders[n]) for n in sets)


def collect_near_duplicates(spark, docs: list[tuple], **options) -> list[tuple]:
    return sorted(
        map(tuple, find_near_duplicates(make_df(spark, docs), **options).collect())
    )


def test_minwise_tokens_agree_as_often_as_sets_overlap():
    hasher = MinHasher(12, seed=0)
    roots = []
    sketches = []
    for seed in range(300):
        words = [f"w{seed}.{n}" for n in range(84)]
        a, b = (
            hasher.tokens(shingle_set(" ".join(w).encode(), 5))
            for w in (words, words[:64])
        )
        roots.append(np.mean(a[0] == b[0]))
        sketches.append(np.mean([x == y for x, y in zip(a[1], b[1], strict=True)]))
    assert np.mean(roots) == pytest.approx(0.75, abs=0.03)
    assert np.mean(sketches) == pytest.approx(0.75, abs=0.01)
    assert np.std(sketches) == pytest.approx((0.75 * 0.25 / 128) ** 0.5, rel=0.2)


def test_more_recall_takes_more_trees():
    assert (
        ChosenPath(recall=0.9).trees
        < ChosenPath().trees
        < ChosenPath(recall=0.9999).trees
    )
    with pytest.raises(ValueError, match="recall"):
        ChosenPath(recall=1)


def test_links_hold_exactly_at_the_threshold_and_along_chains(spark):
    texts = ["One two", "ONE\t two\n", "one two three", "É a", "é a", None, "", " "]
    for pair in range(40):
        words = [f"w{pair}.{n}" for n in range(104)]
        texts += [" ".join(words), " ".join(words[: 79 - pair % 2])]
    chain = generate_text("chain", 700).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 600, 10)]
    docs = list(enumerate(reversed(texts)))
    assert collect_near_duplicates(spark, docs) == brute_force_deduplicate(docs)


def test_crowds_and_shared_passages_are_split_without_losing_links(spark):
    tight = generate_text("tight", 300)
    loose = generate_text("loose", 150)
    passage = generate_text("passage", 60)
    texts = [tight] * 50 + [replace_random_words(tight, n, 1) for n in range(100)]
    texts += [replace_random_words(loose, n, 2 + n % 5) for n in range(120)]
    sharing = [f"{passage} {generate_text(n, 60)}" for n in range(150)]
    texts += sharing + [replace_random_words(text, text, 2) for text in sharing[:40]]
    docs = list(enumerate(texts))
    found = collect_near_duplicates(
        spark, docs, search=ChosenPath(leaf_rows=20), block_shingles=15_000
    )
    assert found == brute_force_deduplicate(docs)


def test_pages_of_one_template_are_not_compared_with_each_other(spark, monkeypatch):
    def words(name: object, count: int) -> str:
        return " ".join(f"{name}.{n}" for n in range(count))

    template = words("template", 56)
    pages = [f"{template} {words(n, 18)}" for n in range(400)]
    # With 8 of its own words a page is exactly at the threshold, and with 7 just below.
    pages += [
        f"{template} {words(n, 7 + n % 2)} {words(-n, 11 - n % 2)}"
        for n in range(1, 41)
    ]
    sent = []

    def counted(members, *others):
        sent.append(members.count())
        return link_tiles(members, *others)

    for module in (chosen_path, near_duplicates):
        monkeypatch.setattr(module, "link_tiles", counted)
    docs = list(enumerate(pages))
    found = collect_near_duplicates(
        spark, docs, search=ChosenPath(leaf_rows=20), block_shingles=10_000
    )
    assert (
        found == brute_force_deduplicate(docs)
        and sum(not kept for *_, kept in found) == 20
    )
    assert sum(sent) < 3 * len(docs)


def test_odd_rows_are_kept_and_repeats_are_dropped(spark):
    text = generate_text("original", 200)
    rows = [
        (5, text),
        (3, replace_random_words(text, 0, 1)),
        (8, text),
        (None, text),
        *edge_case_documents(),
    ]
    docs = with_conflicting_columns(make_df(spark, rows))
    expected = {
        repr(row) for row in collect_records(docs) if row["doc_id"] not in (5, 8)
    }
    assert as_multiset(collect_records(drop_near_duplicates(docs))) == sorted(expected)


def test_a_copy_goes_even_if_another_text_under_its_id_stays(spark):
    original = generate_text("original", 200)
    other = generate_text("other", 200)
    rows = [
        (1, original),
        (2, original),
        (2, other),
        (3, replace_random_words(original, 0, 1)),
        (3, None),
    ]
    kept = drop_near_duplicates(make_df(spark, rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept)) == [(1, original), (2, other), (3, None)]


def test_an_empty_table_stays_empty(spark):
    assert drop_near_duplicates(make_df(spark, [])).count() == 0


def test_report_on_the_sample_corpus(spark, town):
    docs = pq.read_table(f"{town}/documents.parquet").to_pylist()
    expected = brute_force_deduplicate([(doc["doc_id"], doc["text"]) for doc in docs])
    assert sorted(map(tuple, near_duplicate_groups(spark, town).collect())) == expected
