"""Tests for Merkle manifests. All documents, including the modified ones, are synthetic."""

import hashlib
import random

import pytest

from newsloom.llm import jobs
from newsloom.llm.merkle import (
    build_manifest,
    root_from_proof,
    proof_digest,
    verify_documents,
)
from newsloom.llm.time_forward import SweepConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_records,
    make_long_text,
    with_conflicting_columns,
)
from tests.support import rows, store, table

RECORD_SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(record: tuple) -> str:
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}"
        for value in record
    )


def reference_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each leaf's proof path as (left, right) sibling hashes per level."""
    paths, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            i, group_start = leaf_index // span, leaf_index // span // fan_out * fan_out
            path.append(
                (
                    "".join(nodes[group_start:i]),
                    "".join(nodes[i + 1 : group_start + fan_out]),
                )
            )
        nodes, span = [
            digest(nodes[i : i + fan_out]) for i in range(0, len(nodes), fan_out)
        ], span * fan_out
    return nodes[0], paths


def reference_manifest(records: list[tuple], fan_out: int = 8) -> list[tuple]:
    """Return ``(doc_id, leaf, subroot, root, path)`` per record. Input fields must be in ``RECORD_SCHEMA`` order."""
    languages = sort_records({(record[2],) for record in records})
    groups = [
        sort_records(
            (row[0], reference_leaf_hash(row)) for row in records if row[2] == lang
        )
        for (lang,) in languages
    ]
    trees = [reference_tree([leaf for _, leaf in group], fan_out) for group in groups]
    root, subroot_paths = reference_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (*entry, subroot, root, path + subroot_path)
        for group, (subroot, paths), subroot_path in zip(groups, trees, subroot_paths)
        for entry, path in zip(group, paths)
    ]


def check_manifest(
    spark, records: list[tuple], sweep: SweepConfig = SweepConfig()
) -> None:
    manifest_df = build_manifest(
        with_conflicting_columns(table(spark, RECORD_SCHEMA, records)).repartition(3),
        sweep=sweep,
    )
    actual = rows(
        manifest_df,
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest("proof"),
        root_from_proof("leaf", "proof"),
    )
    entries = reference_manifest(records, sweep.fan_out)
    assert actual == sort_records(
        (*entry, digest(map("".join, path)), entry[-1]) for *entry, path in entries
    )


@pytest.mark.parametrize(
    "sweep",
    [
        SweepConfig(),
        SweepConfig(block_levels=1),
        SweepConfig(fan_out=3, block_levels=2),
    ],
    ids=str,
)
def test_trees_match_reference_at_boundary_sizes(spark, many_partitions, sweep):
    sizes = {
        None: 9,
        "": 1,
        "de": 8,
        "en": 1025,
        "Z": 64,
        "é": 65,
        "～": 2,
        "😀": 512,
        "fr": 513,
        "it": 7,
    }
    languages = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = random.Random(3).sample(range(-5000, 5000), len(languages))
    check_manifest(
        spark,
        [
            (doc_id, "web", lang, 4, f"t{doc_id}")
            for doc_id, lang in zip(ids, languages)
        ],
        sweep,
    )


def test_null_long_and_duplicate_rows_each_get_a_leaf(spark):
    records = [
        (doc_id, None, None, None, text)
        for text in [*EDGE_CASE_TEXTS, "-", make_long_text()]
        for doc_id in (None, 1, 1)
    ]
    check_manifest(spark, records)


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    check_manifest(spark, [(1, "web", "en", 1, "a")])
    empty_df = table(spark, RECORD_SCHEMA, [])
    assert rows(verify_documents(empty_df, build_manifest(empty_df))) == []


def test_audit_reports_only_changed_missing_and_added_documents(spark, tmp_path):
    unchanged = [
        (doc_id, "web", "en", 1, text)
        for doc_id, text in [(None, "a"), (None, "b"), (1, "c"), (1, "c"), (2, "d")]
    ]
    before = [
        *unchanged,
        (2, "web", "en", 1, "e"),
        (3, "ab", "c", 1, ""),
        (4, "web", "de", 1, None),
        (5, None, "de", 1, ""),
    ]
    after = [
        *unchanged,
        (2, "web", "en", 1, "E"),
        (3, "a", "bc", 1, ""),
        (4, "web", "de", 1, ""),
        (6, "web", "de", 1, ""),
    ]
    jobs.merkle_manifest(
        spark, store(tmp_path / "before", "documents", RECORD_SCHEMA, before)
    ).write.parquet(f"{tmp_path}/m")
    assert rows(jobs.manifest_audit(spark, f"{tmp_path}/before", f"{tmp_path}/m")) == []
    findings_df = jobs.manifest_audit(
        spark,
        store(tmp_path / "after", "documents", RECORD_SCHEMA, after),
        f"{tmp_path}/m",
    )
    assert rows(findings_df) == [
        (2, "changed"),
        (3, "changed"),
        (4, "changed"),
        (5, "missing"),
        (6, "added"),
    ]
