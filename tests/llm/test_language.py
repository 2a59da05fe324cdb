import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa

from outskirts.llm.language import HypervectorEncoder, fit_profiles, identify_languages
from outskirts.llm.queries import document_languages
from outskirts.session import create_small_dataframe
from tests.brute_force import read
from tests.llm.made_up import SYLLABLES, make_adversarial_df, documents, prose
from tests.toy import collect_sorted_tuples


def make_labelled_df(spark, rows):
    return make_adversarial_df(
        create_small_dataframe(spark, rows, "lang string, text string")
    )


def test_text_vector_is_weighted_sum_of_trigram_vectors():
    rng = Random(1)
    encoder = HypervectorEncoder(dimensions=64, seed=1)
    texts = [
        "aaaa aaaa",
        *(
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyzß漢字", k=60))
            for _ in range(200)
        ),
    ]
    for text, vector in zip(
        texts, encoder.bundle(encoder.trigrams(pa.array(texts)), len(texts))
    ):
        padded, expected = f" {text} ", np.zeros(64)
        for trigram, count in Counter(zip(padded, padded[1:], padded[2:])).items():
            first, second, third = (encoder.letter(ord(letter)) for letter in trigram)
            expected += (
                round(2 * count**0.5) * np.roll(first, 2) * np.roll(second, 1) * third
            )
        assert np.array_equal(vector, expected)


def test_classifies_unseen_and_edge_case_texts_despite_mislabelled_duplicates(spark):
    rng = Random(2)
    training_rows = [
        (lang, prose(rng, 100, lang)) for lang in SYLLABLES for _ in range(30)
    ]
    training_rows += [("en", prose(rng, 8, "de"))] * 45 + [
        (None, "orphan"),
        ("xx", None),
        ("xx", "123"),
    ]
    profiles = fit_profiles(make_labelled_df(spark, training_rows))
    assert profiles.languages == ("de", "en", "ru")
    assert np.array_equal(
        fit_profiles(make_labelled_df(spark, training_rows).coalesce(1)).prototypes,
        profiles.prototypes,
    )

    cases = [
        (lang, prose(rng, n_words, lang))
        for lang in SYLLABLES
        for n_words in (8, 40, 50_000)
    ]
    cases += [
        ("ru", prose(rng, 9, "ru").upper()),
        *(("und", text) for text in (None, "", " 12 ½ _?! 😀")),
    ]
    cases += [("ru", f"{prose(rng, 300)} {prose(rng, 20_000, 'ru')}")]
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    predictions = collect_sorted_tuples(
        identify_languages(documents(spark, [(None, None), rows[0], *rows]), profiles)
    )
    assert [lang for _, lang, _ in predictions] == [
        "und",
        "en",
        *(lang for lang, _ in cases),
    ]
    assert all(
        score == 0 if lang == "und" else 0 < score <= 1
        for _, lang, score in predictions
    )


def test_ties_are_broken_alphabetically(spark):
    profiles = fit_profiles(
        make_labelled_df(spark, [("b", "same text"), ("a", "same text")])
    )
    assert collect_sorted_tuples(
        identify_languages(documents(spark, [(1, "Same, text!")]), profiles)
    ) == [(1, "a", 1.0)]


def test_empty_tables(spark):
    profiles = fit_profiles(make_labelled_df(spark, []))
    assert collect_sorted_tuples(
        identify_languages(documents(spark, [(1, "text")]), profiles)
    ) == [(1, "und", 0.0)]
    assert identify_languages(documents(spark, []), profiles).isEmpty()


def test_held_out_accuracy_on_sample_documents(spark, larger_dir):
    true_langs = {row["doc_id"]: row["lang"] for row in read(larger_dir, "documents")}
    predictions = document_languages(spark, larger_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_langs
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.99
    )
