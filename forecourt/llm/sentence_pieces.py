"""SentencePiece encoding and decoding, for BPE models with byte fallback.

Pieces never cross word boundaries, so each task splits its texts into words, encodes each distinct
word once with the prefix table and gathers the ids with Arrow. No shuffle is needed. The
``sentencepiece`` library is only used on the driver, to read the model file.
"""

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, make_valid_utf8, replace, when

from forecourt.llm.batches import (
    as_bytes,
    split_batches,
    from_bytes,
    lengths,
    offsets_from_sizes,
)
from forecourt.llm.columns import text_or_empty
from forecourt.llm.prefix_table import PieceAutomaton, PrefixTableEncoder

Batches = Iterable[pa.RecordBatch]

# The symbols SentencePiece uses for a space and for an invalid UTF-8 byte.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"

_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with space markers replaced by spaces. ``surfaces`` maps ids to decoded bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    automaton: PieceAutomaton


def load_piece_model(name: str, folder: str | None = None) -> PieceModel:
    """Load a model file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Raises ValueError unless it is a BPE model with byte fallback whose only normalization is adding
    one leading space, and whose pieces never cross word boundaries.
    """
    # Imported lazily, since no other operator needs this optional dependency.
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    processor = SentencePieceProcessor(model_file=path)
    ids, scores, byte_ids, surfaces = {}, {}, [], []
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        if processor.is_byte(piece_id):
            surfaces.append(bytes([len(byte_ids)]))
            byte_ids.append(piece_id)
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(processor.decode([piece_id]).encode())
        else:
            surfaces.append(piece.encode())
            ids[piece], scores[piece] = piece_id, processor.get_score(piece_id)

    # A BPE model's scores are ranks, whereas a unigram model's are log probabilities.
    probe = " \N{FULLWIDTH LATIN CAPITAL LETTER A}  \N{LATIN SMALL LIGATURE FI}\t"
    if (
        len(byte_ids) != 256
        or processor.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK)
        or not all(score.is_integer() for score in scores.values())
        or any(" " in piece.lstrip(" ") for piece in ids)
        or not set("".join(ids)) <= ids.keys()
    ):
        raise ValueError(f"{path} is not a plain BPE model with byte fallback.")
    return PieceModel(ids, scores, byte_ids, surfaces, PieceAutomaton(ids))


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each text and return ``doc_id`` and its token ``ids``, without BOS or EOS.

    Null or empty texts have no ids. Null and duplicate document ids are passed through. Other
    columns are ignored. Texts and words may be of any length, and empty input returns no rows.
    """
    return _normalize_spaces(docs).mapInArrow(
        partial(_encode, model), "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for each row.

    Null lists, null ids and control ids decode to empty text. Each invalid UTF-8 byte becomes
    U+FFFD. An out-of-vocabulary id raises an error.
    """
    rows = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return rows.mapInArrow(
        partial(_decode, model), "doc_id long, ids array<int>, text string"
    )


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Run ``decode(encode(docs))`` in one Python worker per task instead of two."""
    return _normalize_spaces(docs).mapInArrow(
        lambda batches: _decode(model, _encode(model, batches)),
        "doc_id long, ids array<int>, text string",
    )


def _normalize_spaces(docs: DataFrame) -> DataFrame:
    """Replace space markers with spaces and add the model's leading space to non-empty texts."""
    text = replace(make_valid_utf8(text_or_empty()), lit(_SPACE_MARK), lit(" "))
    normalized = when(text_or_empty() == "", "").otherwise(concat(lit(" "), text))
    return docs.select(col("doc_id").cast("long"), normalized.alias("text"))


def _encode(model: PieceModel, batches: Batches) -> Iterator[pa.RecordBatch]:
    encoder = PrefixTableEncoder(model.automaton, model.scores, model.byte_ids)
    for batch in split_batches(batches, _BATCH_SIZE, "text"):
        data, offsets = as_bytes(batch["text"])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries).dictionary_encode()
        ids = encoder.encode(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.take(np.searchsorted(boundaries, offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(id_offsets, ids.values),
            }
        )


def _decode(model: PieceModel, batches: Batches) -> Iterator[pa.RecordBatch]:
    # A text's first piece uses a second surface table, without the leading space added by encoding.
    first_surfaces = list(model.surfaces)
    for piece, piece_id in model.ids.items():
        first_surfaces[piece_id] = piece.removeprefix(" ").encode()
    surfaces = pa.array(model.surfaces + first_surfaces, pa.large_binary())
    is_visible = pa.array([bool(surface) for surface in model.surfaces])

    for batch in split_batches(batches, _BATCH_SIZE, "ids"):
        ids = batch["ids"].flatten()
        id_offsets = offsets_from_sizes(lengths(batch["ids"]))
        visible_indices = (
            pc.indices_nonzero(is_visible.take(ids)).to_numpy().view(np.int64)
        )
        visible_ids = ids.take(visible_indices).to_numpy().copy()
        visible_offsets = np.searchsorted(visible_indices, id_offsets)
        visible_ids[np.unique(visible_offsets)[:-1]] += len(first_surfaces)
        data, offsets = as_bytes(surfaces.take(visible_ids))
        yield batch.append_column(
            "text", _decode_utf8(from_bytes(data, offsets[visible_offsets]))
        )


def _decode_utf8(raw_texts: pa.Array) -> pa.Array:
    try:
        return raw_texts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            text.decode(errors="surrogateescape") for text in raw_texts.to_pylist()
        )
        return pa.array(
            [re.sub(r"[\udc80-\udcff]", _REPLACEMENT, text) for text in escaped]
        )
