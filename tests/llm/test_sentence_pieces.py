import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from forecourt.llm.prefix_table import PieceAutomaton, PrefixTableEncoder
from forecourt.llm.queries import PIECE_MODEL
from forecourt.llm.sentence_pieces import decode, encode, load_piece_model, round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_numbered_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def model():
    return load_piece_model(PIECE_MODEL)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-3, 0), max_size=25
    ),
    st.text("ab", max_size=80),
)
def test_prefix_table_matches_naive_bpe_for_any_scores(merges, word):
    scores = {"a": 0, "b": 0} | merges
    ids = {piece: piece_id for piece_id, piece in enumerate(scores)}
    parts = list(word)
    while candidates := [
        i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in scores
    ]:
        best = max(candidates, key=lambda i: scores[parts[i] + parts[i + 1]])
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    encoder = PrefixTableEncoder(PieceAutomaton(ids), scores, range(256))
    assert (
        encoder.encode(pa.array([word] * 2)).to_pylist()
        == [[ids[part] for part in parts]] * 2
    )


def test_long_word_encoding_matches_sentencepiece(model, library):
    rng = random.Random(5)
    patterns = [
        "a",
        "=",
        ".",
        "ab",
        "abc",
        "hello",
        "-=",
        "é",
        "😀",
        "tion",
        "0",
        "中文",
    ]
    words = [
        f" {'x' * prefix_len}{pattern * 700}"
        for pattern in patterns
        for prefix_len in range(4)
    ]
    words += [" " * 999 + "x"]
    words += [
        " " + "".join(rng.choices(alphabet, k=5_000))
        for alphabet in ("ab", "中文字", "=-")
    ]
    words += [
        " " + "".join(rng.choice("a=.") * rng.randint(1, 200) for _ in range(200))
    ]
    encoder = PrefixTableEncoder(model.automaton, model.scores, model.byte_ids)
    assert encoder.encode(pa.array(words)).to_pylist() == library.encode(
        [w[1:] for w in words]
    )


def test_encoding_and_decoding_match_sentencepiece(spark, model, library):
    rng, pieces = random.Random(6), list(model.ids)
    edge_cases = [
        " ",
        "  ",
        "\u2581",
        "\n",
        "\r",
        "\x00",
        "𝔘",
        "😀",
        "<s>",
        "<0x41>",
        "\ufffd",
        "aaa",
    ]
    texts = [
        "".join(
            rng.choice(rng.choice([pieces, pieces[:500], edge_cases]))
            for _ in range(40)
        )
        for _ in range(1_500)
    ]
    texts += [
        " " * count + suffix for count in range(70) for suffix in ("", "the", "\r")
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(pieces),
        generate_text(1, 500_000),
        generate_text(2, 20_000).replace(" ", ""),
    ]
    expected = library.encode(["" if text is None else text for text in texts])
    rows = collect_sorted_by_id(
        round_trip(make_numbered_documents(spark, texts), model)
    )
    assert [row.ids for row in rows] == expected
    assert [row.text for row in rows] == [library.decode(ids) for ids in expected]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(7)
    space_id = model.ids[" "]
    id_pools = [
        range(3),
        range(3, 259),
        range(259, 400),
        [space_id, model.byte_ids[0x20]],
    ]
    sequences = [
        [rng.choice(rng.choice(id_pools)) for _ in range(rng.randint(1, 6))]
        for _ in range(2_000)
    ]
    rows = list(enumerate([*sequences, None, [], [None]]))
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model
    )
    assert [row.text for row in collect_sorted_by_id(decoded_df)] == [
        *map(library.decode, sequences),
        "",
        "",
        "",
    ]


def test_handles_duplicate_rows_and_empty_input(spark, model, library):
    encoded_df = encode(make_documents(spark, [(None, "Hello world")] * 2), model)
    assert encoded_df.collect() == [(None, library.encode("Hello world"))] * 2
    assert round_trip(make_documents(spark, []), model).isEmpty()
    assert round_trip(make_numbered_documents(spark, [None]), model).collect() == [
        (0, [], "")
    ]
