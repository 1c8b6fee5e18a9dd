"""Tests for the cuckoo index and the exact deduplication built on it."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from peerlens.llm import exact_dedup, jobs, sql
from peerlens.llm.corpus import read_corpus
from peerlens.llm.cuckoo import CuckooFilter, TextIndex
from peerlens.llm.exact_dedup import find_copies
from tests.llm.support import query_documents, create_table_df
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    collect_by_key,
    session_settings,
    as_tuples,
)


def make_hashed_content(number: int) -> tuple[bytes, bytes]:
    content = str(number).encode()
    return sha256(content).digest(), content


def test_filter_supports_high_load_with_few_false_positives():
    cuckoo = CuckooFilter(1024)
    assert all(cuckoo.add(make_hashed_content(number)[0]) for number in range(3500))
    assert all(make_hashed_content(number)[0] in cuckoo for number in range(3500))
    assert (
        sum(make_hashed_content(-number)[0] in cuckoo for number in range(1, 20_000))
        < 20
    )


def test_index_keeps_set_semantics_across_resizes():
    index = TextIndex(rows=1)
    expected = set()
    rng = random.Random(0)
    for number in rng.choices(range(3000), k=20_000):
        entry = index.find(*make_hashed_content(number))
        assert bool(entry) == (number in expected)
        if entry:
            index.delete(entry)
        else:
            index.insert(*make_hashed_content(number))
        expected ^= {number}
    assert sum(map(len, index.filter.rows)) == len(list(index)) == len(expected)


def test_index_resolves_hash_collisions_by_content():
    index = TextIndex()
    digest = make_hashed_content(0)[0]
    entries = [index.insert(digest, bytes([number])) for number in range(20)]
    index.delete(entries[3])
    actual = [index.find(digest, bytes([number])) for number in range(21)]
    assert actual == [*entries[:3], None, *entries[4:], None]


@pytest.mark.parametrize("settings", [{}, CLUSTER_LIKE_CONF])
def test_job_matches_reference_sql(spark, mixed_dir, settings):
    with session_settings(spark, settings):
        result = jobs.exact_copies(spark, mixed_dir).toArrow()
    expected = query_documents(mixed_dir, sql.EXACT_DEDUP_SQL)
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("index_bytes", [0, 20_000])
def test_full_index_does_not_split_duplicate_groups(spark, mixed_dir, index_bytes):
    docs = read_corpus(spark, mixed_dir).repartition(5)
    result = find_copies(docs, index_bytes=index_bytes).drop("text_hash").toArrow()
    assert_same_rows(result, query_documents(mixed_dir, sql.EXACT_DEDUP_SQL))


def test_task_memory_is_bounded_by_index_size():
    shards = iter(range(100_000))
    rows = (
        (make_hashed_content(n)[0], exact_dedup._NEW, 1, n, 0, bytes(1000), n, 1, n)
        for n in shards
    )
    next(exact_dedup._deduplicate_shards(rows, index_bytes=50_000))
    assert next(shards) <= 50


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\nb"),
        (None, "ab "),
        (4, "a b"),
        (5, None),
        (6, ""),
    ]
    result = find_copies(create_table_df(spark, rows).repartition(3))
    assert collect_by_key(result, "doc_id", "keep_id", "group_size", "kept") == {
        **dict.fromkeys([1, 3, None], (2, 4, False)),
        2: (2, 4, True),
        4: (4, 1, True),
        5: (5, 2, True),
        6: (5, 2, False),
    }


def test_keeps_exactly_one_of_many_identical_rows(spark):
    result = find_copies(create_table_df(spark, [(9, "again")] * 3000).repartition(6))
    counts = as_tuples(result.groupBy("kept", "keep_id", "group_size").count())
    assert sorted(counts) == [(False, 9, 3000, 2999), (True, 9, 3000, 1)]


def test_live_documents_take_precedence_unless_withdrawn(spark):
    result = find_copies(
        create_table_df(spark, [(1, "stays  live"), (2, "taken down"), (3, "new")]),
        live=create_table_df(spark, [(10, "stays live"), (20, "taken down")]),
        withdrawn=create_table_df(spark, [(20, "taken down"), (30, "never there")]),
    )
    assert collect_by_key(result, "doc_id", "keep_id", "group_size") == {
        1: (10, 2),
        2: (2, 1),
        3: (3, 1),
    }
