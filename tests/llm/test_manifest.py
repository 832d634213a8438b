from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from forecourt.llm import manifest as merkle
from forecourt.llm.manifest import (
    Manifest,
    build_manifest,
    find_missing_leaves,
    build_proofs,
    verify,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    uses_python_udf,
)

FIELDS = ("doc_id", "text", "lang", "source")


def sha256_hex(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(values) -> str:
    return sha256_hex(
        *("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values)
    )


def build_merkle_tree(digests, fan_out):
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    proofs, leaves_per_node = [[] for _ in digests], 1
    while len(digests) > 1:
        groups = [
            digests[start : start + fan_out]
            for start in range(0, len(digests), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                (groups[group_index][:offset], groups[group_index][offset + 1 :])
            )
        digests, leaves_per_node = [
            sha256_hex(*group) for group in groups
        ], leaves_per_node * fan_out
    return digests[0], proofs


def build_expected_proofs(leaves, fan_out=8):
    """Sort (lang, doc_id, digest) leaves; return each as (doc_id, digest, subroot, root, proof)."""
    leaves = sorted(leaves, key=lambda leaf: [(x is not None, x) for x in leaf])
    groups = [list(members) for _, members in groupby(leaves, lambda leaf: leaf[0])]
    subtrees = [
        build_merkle_tree([digest for *_, digest in members], fan_out)
        for members in groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (doc_id, digest, subroot, root, proof + subroot_proof)
        for members, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for (_, doc_id, digest), proof in zip(members, proofs)
    ]


def collect_proofs(manifest):
    proofs = (
        build_proofs(manifest)
        .orderBy("rank")
        .select("doc_id", "leaf", "subroot", "root", "proof")
    )
    return proofs.collect()


@pytest.mark.parametrize("fan_out", [3, 8])
def test_proofs_match_reference_merkle_tree(
    spark, as_on_a_cluster, monkeypatch, fan_out
):
    monkeypatch.setattr(merkle, "_BUCKET_RANKS", 16)
    lang_counts = {None: 9, "": 1, "en": 140, "é": 64, "z": 65, "😀": 2, "￿": 8}
    lang_counts |= {f"rare {n}": 1 for n in range(10)}
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    rows = [
        (7 * n % 311 - 50, generate_text(n, 3), lang, "web")
        for n, lang in enumerate(langs)
    ]
    rows += [
        (None, text, "en", None)
        for text in [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    ] + rows[:20] * 2
    manifest = build_manifest(make_documents(spark, rows), FIELDS, fan_out=fan_out)
    assert collect_proofs(manifest) == build_expected_proofs(
        [(row[2], row[0], hash_leaf(row)) for row in rows], fan_out
    )


def test_saved_manifest_detects_modified_unknown_and_missing_rows(spark, out):
    rows = [(n, f"text {n}", "en" if n < 20 else "de", None) for n in range(21)]
    rows += [(None, "one", None, None), (None, "two", None, None)]
    build_manifest(make_documents(spark, rows), FIELDS).save(out)
    manifest = Manifest.load(spark, out)

    modified = [
        (0, "Text 0", "en", None),
        (1, "text 1", "en", ""),
        (20, "text 20", "en", None),
    ]
    docs = make_documents(
        spark, [*modified, *rows[3:20], *rows[21:], *[rows[5]] * 5_000, (99, "new")]
    )
    results = verify(manifest, docs)
    assert not uses_python_udf(results)
    status_counts = Counter((row.doc_id, row.verified) for row in results.collect())
    failed = {(doc_id, False): 1 for doc_id in (0, 1, 20, 99)}
    passed = {(doc_id, True): 1 for doc_id in range(3, 20)} | {
        (5, True): 5_001,
        (None, True): 2,
    }
    assert status_counts == failed | passed

    modified_row, *_, unknown_row = collect_sorted_by_id(results.filter("NOT verified"))
    rebuilt_proofs = build_expected_proofs(
        [(row[2], row[0], hash_leaf(row)) for row in [modified[0], *rows[1:]]]
    )
    assert (modified_row.leaf, modified_row.folded_root) == (
        hash_leaf(rows[0]),
        rebuilt_proofs[0][3],
    )
    assert (unknown_row.leaf, unknown_row.proof, unknown_row.folded_root) == (
        None,
        None,
        None,
    )
    assert [
        row.doc_id for row in collect_sorted_by_id(find_missing_leaves(manifest, docs))
    ] == [0, 1, 2, 20]
    (proof_row,) = build_proofs(
        manifest, manifest.leaves.filter(col("doc_id") == 20)
    ).collect()
    assert proof_row.subroot == proof_row.leaf and len(proof_row.proof) == 1


def test_root_is_leaf_for_single_row_and_none_for_empty_input(spark):
    row = (1, "", None, None)
    single_row_manifest = build_manifest(make_documents(spark, [row]), FIELDS)
    assert collect_proofs(single_row_manifest) == [
        (1, *[sha256_hex("1:10:--")] * 3, [])
    ]
    assert verify(single_row_manifest, make_documents(spark, [row])).first().verified

    empty_manifest = build_manifest(make_documents(spark, []), FIELDS)
    assert (
        empty_manifest.root is None
        and verify(empty_manifest, make_documents(spark, [])).isEmpty()
    )
    assert not verify(empty_manifest, make_documents(spark, [row])).first().verified
