import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import repeats
from forecourt.llm.batches import as_bytes
from forecourt.llm.prefix_free import PrefixFreeParser
from forecourt.llm.recent_phrases import RecentPhraseCache
from forecourt.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_numbered_documents,
    generate_text,
)
from tests.support import tables


def remove_repeats_brute_force(texts, min_bytes):
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removed_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                len(data),
                [match.span() for match in re.finditer(b"\1+", removed_mask)],
                kept_bytes,
            )
        )
    return results


def run_repeat_removal(docs, **options):
    rows = collect_sorted_by_id(remove_repeats(docs, **options))
    return [
        (row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    ]


def make_overlapping_texts(count):
    """Build texts from overlapping substrings of a few sources, sized around the repeat threshold."""
    rng = random.Random(8)
    sources = [
        generate_text(1, 150),
        generate_text(2, 100, "ru"),
        "a" * 400,
        "abc" * 150,
        generate_text(3, 3_000),
    ]

    def sample_substring():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([5, 60, 99, 100, 101, 150, 300])]

    return [
        "".join(sample_substring() for _ in range(rng.randint(1, 8)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "text", [generate_text(1, 3_000), "a" * 500, "ab" * 250], ids=["prose", "a", "ab"]
)
def test_every_full_length_window_contains_a_trigger(text):
    parser = PrefixFreeParser(100)
    triggers = parser.triggers(np.frombuffer(text.encode(), np.uint8))
    starts = np.arange(len(text) - 99)
    assert (
        triggers[np.searchsorted(triggers, starts)] + parser.trigger_size
        <= starts + 100
    ).all()


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0" * 6, b"abcdef", b"abcde\xff"]),
            min_size=3,
            max_size=8,
        ),
        min_size=1,
        max_size=12,
    )
)
def test_phrase_rank_order_matches_byte_order(passage_parts):
    parser = PrefixFreeParser(17)
    passages = [b"".join(parts) for parts in passage_parts]
    dictionary, heads, parse = parser.order(*as_bytes(pa.array(passages)))
    phrases = dictionary.phrases.to_pylist()
    assert phrases == sorted(set(phrases))

    first_triggers = [
        parser.triggers(np.frombuffer(passage, np.uint8))[0] for passage in passages
    ]
    first_phrases = [
        passage[: offset + parser.trigger_size]
        for passage, offset in zip(passages, first_triggers)
    ]
    assert [phrases[head] for head in heads] == first_phrases
    suffixes = [passages[row][first_triggers[row] :] for row in parse.order]
    assert suffixes == sorted(suffixes)
    assert parse.common.tolist() == [
        len(commonprefix(pair)) for pair in pairwise(suffixes)
    ]


def test_cache_evicts_only_phrases_not_seen_recently():
    cache = RecentPhraseCache(batches=2)

    def add_batch(*entries):
        return cache.enter(*np.array(entries, np.int64).reshape(-1, 2).T).tolist()

    assert add_batch((7, 1), (8, 1), (7, 1), (7, 2)) == [1, 1, 0, 2]
    assert add_batch((7, 3), (7, 1)) == [3, 0]
    assert add_batch() == []
    assert add_batch((7, 1), (8, 1), (7, 2)) == [0, 1, 3]


def test_task_emits_few_copies_of_a_passage_repeated_in_every_batch():
    def make_batch(doc_id):
        text = f"{generate_text(doc_id, 30)} {generate_text(0, 80)} {generate_text(1_000 + doc_id, 30)}".encode()
        return pa.record_batch(
            {"doc_id": [doc_id], "variant": [0], "offset": [0], "bytes": [text]}
        )

    parser = PrefixFreeParser(100)
    parsed = repeats._parse_batches(parser, map(make_batch, range(1, 201)))
    rows = pa.Table.from_batches(parsed).to_pylist()
    emitted_counts = Counter((row["trigger"], row["salt"]) for row in rows)
    hot_triggers = parser.parse(
        *as_bytes(pa.array([generate_text(0, 80)]))
    ).trigger.tolist()
    assert max(emitted_counts[trigger, 0] for trigger in hot_triggers) == 2
    # Triggers that span the passage boundaries are infrequent and may be evicted between occurrences.
    assert max(emitted_counts.values()) <= 2 * 200 / repeats._CACHED_BATCHES
    assert [row["doc_id"] for row in rows if row["name"] is None] == list(range(2, 201))


def test_many_batches_out_of_order_match_brute_force(spark):
    texts = [*make_overlapping_texts(300), *make_overlapping_texts(100)]
    with tables.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert run_repeat_removal(
            make_numbered_documents(spark, texts).repartition(2)
        ) == remove_repeats_brute_force(texts, 100)


@pytest.mark.parametrize(
    "min_bytes, block_phrases", [(100, 50_000), (100, 6), (17, 50_000)]
)
def test_matches_brute_force(spark, as_on_a_cluster, min_bytes, block_phrases):
    texts = [
        *make_overlapping_texts(300),
        *EDGE_CASE_TEXTS,
        *make_overlapping_texts(20),
    ]
    actual = run_repeat_removal(
        make_numbered_documents(spark, texts),
        min_bytes=min_bytes,
        block_phrases=block_phrases,
    )
    assert actual == remove_repeats_brute_force(texts, min_bytes)


def test_removes_expected_spans_in_boundary_cases(spark):
    passage = generate_text(1, 50)[:100]
    texts = [
        passage,
        passage[:99],
        passage[:50],
        passage[50:],
        f"<{passage}>",
        "z" * 101,
    ]
    assert [
        removed
        for _, removed, _ in run_repeat_removal(make_numbered_documents(spark, texts))
    ] == [
        *[[]] * 4,
        [(1, 101)],
        [(1, 101)],
    ]


def test_handles_texts_spanning_multiple_chunks(spark):
    long_text = generate_text(1, 110_000)
    texts = [
        long_text + long_text[262_000:262_300],
        "x" + long_text[200_000:],
        "y" * 300_000,
    ]
    assert run_repeat_removal(
        make_numbered_documents(spark, texts)
    ) == remove_repeats_brute_force(texts, 100)


def test_handles_null_and_duplicate_ids(spark):
    text = generate_text(1, 50)[:150]
    rows = [(None, text), (3, text), (3, text), (3, "short"), (4, text), (4, text)]
    result_rows = remove_repeats(make_documents(spark, rows)).collect()
    assert Counter((row.doc_id, len(row.kept)) for row in result_rows) == {
        (None, 0): 1,
        (3, 150): 2,
        (3, 5): 1,
        (4, 0): 2,
    }


def test_handles_empty_input(spark):
    assert run_repeat_removal(make_documents(spark, [])) == []
