import random
from collections import Counter

import corpus_pipeline
from newsloom.workspace import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_long_text,
    reference_token_ids,
    prose,
)
from tests.llm.test_packing import check_layout
from tests.support import rows, store, values


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(12)
    clean = [
        (
            doc_id,
            " ".join(prose(rng, 80)),
            "en",
            "hot" if doc_id < 40 else f"s{doc_id % 16}",
        )
        for doc_id in range(97)
    ]
    clean += [
        (None, "a text without an id", "en", "s0"),
        (98, "nor a label or a source"),
    ]
    clean += [(99, make_long_text(), "en", "s1")]
    no_language = [(100, None, "en"), (101, "", "en"), (102, "12 345 !", None)]
    duplicates = [clean[50], (110, clean[51][1].replace(" ", "\n"), "en", "s2")]
    near_duplicates = [
        (120, f"{clean[52][1]} more", "en", "s3"),
        (121, f"{make_long_text()} and so on".upper(), "en", "s3"),
    ]
    docs = documents(spark, clean + no_language + duplicates + near_duplicates)

    *filters, (_, pack) = corpus_pipeline.STAGES
    dropped = {}
    for name, stage in filters:
        filtered_df = materialize(stage(spark, docs, str(tmp_path)), name)
        assert filtered_df.dtypes == docs.dtypes and not Counter(
            rows(filtered_df)
        ) - Counter(rows(docs))
        dropped[name] = sorted(
            (
                Counter(values(docs, "doc_id")) - Counter(values(filtered_df, "doc_id"))
            ).elements()
        )
        docs = filtered_df
    dropped_by_mix = dropped.pop("source_mix")
    assert dropped == {
        "language_id": [100, 101, 102],
        "exact_dedup": [50, 110],
        "near_dedup": [120, 121],
    }
    # The hot source gets six of the 66 slots in period one and the first slot in period two, where the others run out.
    assert len(dropped_by_mix) == 40 - 7 and max(dropped_by_mix) < 40

    placements = rows(
        pack(spark, docs, str(tmp_path)), "sequence_id", "offset", "length"
    )
    n_tokens = sum(map(len, reference_token_ids(values(docs, "text"), 0)))
    assert sum(length for *_, length in placements) == n_tokens
    assert check_layout(placements, 2048) == -(-n_tokens // 2048)


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        rows(
            corpus_pipeline.run(
                spark, store(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
            )
        )
        == []
    )
