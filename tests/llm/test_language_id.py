import math
import re
import time
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pytest

from newsloom.llm import jobs
from newsloom.llm.language_id import (
    LanguageModel,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from newsloom.llm.lattice import N_BLOCKS, Lattice
from newsloom.llm.vocabularies import build_piece_matcher
from tests.llm.support import DOCUMENTS_SCHEMA, documents
from tests.support import rows, run_sql, store, to_sorted_tuples, values

PIECES = [" ", " a", " ab", "a", "b", "ab", "ba", "aba", "bж"]
LABELLED = [
    (1, "The weather is nice and the children are playing in the garden.", "en"),
    (2, "Das Wetter ist schön und die Kinder spielen im Garten.", "de"),
    (3, "ᚠᚢᚦᚨᚱᚲ ᚷᚹᚺᚾ ᛁᛃᛇᛈ", "runes"),
    (4, None, "en"),
    (5, "a text without a label", None),
]


def enumerate_segmentations(
    text: str, piece_ids: dict[str, int] = dict(zip(PIECES, range(99)))
):
    if not text:
        yield []
        return
    matches = [
        (piece_ids[text[:length]], length)
        for length in range(1, len(text) + 1)
        if text[:length] in piece_ids
    ]
    for piece_id, length in matches + (
        [] if text[0] in piece_ids else [(len(piece_ids) + ord(text[0]) // 128, 1)]
    ):
        yield from (
            [piece_id, *rest]
            for rest in enumerate_segmentations(text[length:], piece_ids)
        )


def test_lattice_sums_over_all_segmentations():
    words = ["ababab", "a", "bжa", "", "ж雪"]
    weights = np.array([1, 2, 3, 4, 5])
    probs = np.random.default_rng(7).uniform(0.01, 0.5, (len(PIECES) + N_BLOCKS, 2))
    lattice = Lattice(
        build_piece_matcher(zip(PIECES, range(99))),
        np.array(list(map(len, PIECES))),
        words,
    )
    likelihoods = np.array(
        [
            sum(
                probs[path].prod(axis=0) for path in enumerate_segmentations(f" {word}")
            )
            for word in words
        ]
    )
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))

    expected = np.zeros(len(probs))
    for word, weight, likelihood in zip(words, weights, likelihoods[:, 0]):
        for path in enumerate_segmentations(f" {word}"):
            for piece_id, count in Counter(path).items():
                expected[piece_id] += (
                    weight * count * math.prod(probs[path, 0]) / likelihood
                )
    assert lattice.expected_counts(np.log(probs[:, 0]), weights) == pytest.approx(
        expected
    )


def test_lattice_scores_million_character_word_within_time_limit():
    word = "".join(np.random.default_rng(1).choice(list("abж"), 1_000_000))
    start = time.process_time()
    lattice = Lattice(
        build_piece_matcher(zip(PIECES, range(99))),
        np.array(list(map(len, PIECES))),
        [word],
    )
    assert np.isfinite(
        lattice.log_likelihoods(np.full(len(PIECES) + N_BLOCKS, -2.0))
    ).all()
    assert time.process_time() - start < 5


def test_training_and_prediction_match_brute_force(spark):
    records = [
        (1, "the hat, the", "en"),
        (2, "that", "en"),
        (3, "Hat der", "de"),
        (4, "hat", None),
        (5, "at he", None),
    ]
    docs = documents(spark, records)
    languages = ["de", "en"]
    model = train_language_model(docs, passes=2)
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(model.pieces)}
    doc_words = [re.findall(r"\w+", text.lower()) for _, text, _ in records]
    doc_segmentations = [
        [list(enumerate_segmentations(f" {word}", piece_ids)) for word in words]
        for words in doc_words
    ]
    probs = np.full((2, len(piece_ids) + N_BLOCKS), 1 / (len(piece_ids) + N_BLOCKS))
    for _ in range(2):
        counts = np.full(probs.shape, 0.05)
        for word_segmentations, lang_idx in zip(doc_segmentations, [1, 1, 0]):
            for paths in word_segmentations:
                path_probs = np.array([probs[lang_idx, path].prod() for path in paths])
                for path, posterior in zip(paths, path_probs / path_probs.sum()):
                    np.add.at(counts[lang_idx], path, posterior)
        probs = counts / counts.sum(axis=1, keepdims=True)
    predictions = rows(identify_language(docs, model), "doc_id", "lang_pred", "score")
    for (_, predicted, score), word_segmentations in zip(
        predictions, doc_segmentations
    ):
        joint = np.prod(
            [
                sum(probs[:, path].prod(axis=1) for path in paths)
                for paths in word_segmentations
            ],
            axis=0,
        ) * [1, 2]
        assert (predicted, score) == (
            languages[joint.argmax()],
            pytest.approx(joint.max() / joint.sum(), abs=1e-4),
        )
    assert rows(identify_language(docs.limit(0), model)) == []


def test_predicts_held_out_documents_accurately(spark, data_dir):
    labels = dict(
        to_sorted_tuples(run_sql(data_dir, "SELECT doc_id, lang FROM documents"))
    )
    result = rows(jobs.language_id(spark, data_dir))
    assert [(doc_id, held_out) for doc_id, held_out, *_ in result] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels
    ]
    assert all(0 <= score <= 1 for *_, score in result)
    assert (
        mean(
            labels[doc_id] == predicted
            for doc_id, held_out, predicted, _ in result
            if held_out
        )
        >= 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    records = [
        (
            doc_id,
            "some words",
            "secret" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "known",
        )
        for doc_id in range(20)
    ]
    predictions = jobs.language_id(
        spark, store(tmp_path, "documents", DOCUMENTS_SCHEMA, records)
    )
    assert set(values(predictions, "lang_pred")) == {"known"}


def test_saved_model_handles_edge_case_texts(spark, tmp_path):
    train_language_model(documents(spark, LABELLED), passes=1).save(
        spark, f"{tmp_path}/model"
    )
    model = LanguageModel.load(spark, f"{tmp_path}/model")
    texts = [
        None,
        "",
        "12 + 3 ́",
        "DIE KINDER!!! 123",
        "ᛉᛊᛏ",
        "the garden " * 100_000,
        "kinder" * 3000,
    ]
    docs = documents(
        spark, [*enumerate(texts), (None, "the children"), (None, "the children")]
    )
    predictions = rows(identify_language(docs, model), "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in predictions] == [
        "en",
        "en",
        "und",
        "und",
        "und",
        "de",
        "runes",
        "en",
        "de",
    ]
    assert all(
        score == 0 if lang == "und" else 0.9 < score <= 1
        for _, lang, score in predictions
    )
    assert rows(filter_by_language_score(docs, model)) == rows(
        docs.filter("doc_id IS NULL OR doc_id > 2")
    )


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    docs = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    model = train_language_model(docs, passes=1)
    assert (
        rows(identify_language(docs, model), "lang_pred", "score") == [("a", 0.5)] * 2
    )
    assert rows(filter_by_language_score(docs, model)) == []


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "words"), (2, "123"), (3, None)])
    model = train_language_model(docs)
    assert (
        rows(identify_language(docs, model), "lang_pred", "score") == [("und", 0.0)] * 3
    )
    assert values(filter_by_language_score(docs, model), "doc_id") == [1]


def test_filters_out_scripts_unseen_in_training(spark):
    labelled = [(1, "the house is here", "en"), (2, "ሰላም ለዓለም", "am")]
    unlabelled = [
        (3, "дом стоит здесь"),
        (4, "雪が降る"),
        (5, "the house дом"),
        (6, "the дом стоит"),
        (7, "ዓለም"),
    ]
    docs = documents(spark, labelled + unlabelled)
    model = train_language_model(docs)
    scores = dict(rows(identify_language(docs, model), "doc_id", "score"))
    assert scores == pytest.approx(
        {1: 1, 2: 1, 3: 0, 4: 0, 5: 8 / 11, 6: 3 / 11, 7: 1}, abs=0.03
    )
    assert rows(filter_by_language_score(docs, model), "doc_id") == [
        (1,),
        (2,),
        (5,),
        (7,),
    ]
