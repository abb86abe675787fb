"""Language, quality and licence models: odd rows, exact small cases and accuracy on unseen documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from diceforge.llm import jobs, language, licences, quality

ODD = [None, "", " \n", "12 34 !!", "a", "same text", "same text", "wort " * 30_000]


def odd_frame(spark):
    return spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate([*ODD, "no id"])], "doc_id long, text string, lang string, score int")


def test_ngrams_are_counted_over_the_whole_text():
    grams, counts = language.ngram_counts("Ab, ab!")
    expected = Counter(" ab ab "[i : i + n] for n in range(1, 5) for i in range(8 - n))
    del expected[" "]
    decoded = {int(g).to_bytes(8, "big").decode("utf-16-be").lstrip("\0"): int(n) for g, n in zip(grams, counts)}
    assert decoded == expected


def test_distance_counts_ranks_out_of_place():
    gram = lambda text: int.from_bytes(text.encode("utf-16-be"), "big")
    keys = np.array(sorted(map(gram, ["a", "b", "c"])), np.uint64)
    profiles = language.LanguageProfiles(["x", "y"], keys, np.array([[0, 1], [1, 0], [4, 2]]), 4)
    text = "a" * 9  # its n-grams: aaaa, aaa, aa with a space and without; only "a" is in a profile
    lang, share, near = profiles.closest(text)
    top = language.most_frequent(*language.ngram_counts(text), 4).tolist()
    place = top.index(gram("a"))
    near_x, near_y = ((4 - abs(place - r)) / 16 for r in (0, 1))
    assert (lang, round(near, 9)) == ("x", round(near_x, 9)) and abs(share - near_x / (near_x + near_y)) < 1e-9


def test_languages_of_unseen_documents(spark, tables):
    found = jobs.identify_language_job(spark, f"{tables}/sf0.01")
    truth = jobs.read(spark, f"{tables}/sf0.01", "documents").select("doc_id", "lang")
    rows = found.filter("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "fr"), ("x", None)])], "doc_id long, text string, lang string")
    profiles = language.fit_profiles(docs)
    rows = language.identify_language(odd_frame(spark), profiles).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:4]] == ["und"] * 4 and {r.lang_pred for r in rows[4:]} <= {"en", "de"}
    assert rows[5][1:] == rows[6][1:]
    nothing = language.fit_profiles(docs.limit(0))
    assert {r.lang_pred for r in language.identify_language(odd_frame(spark), nothing).collect()} == {"und"}


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = quality.ByteCnn.fresh(width=3, n_filters=4)
    net.embed, net.filters, net.bias, net.top = (w.astype(np.float64) for w in net.weights())
    net.top[:] = rng.normal(size=len(net.top))
    texts = [rng.integers(0, 256, n, np.uint8).tobytes() for n in (0, 5, 255, 256, 900)]
    labels = np.array([1, 0, 1, 0, 1.0])

    def loss():
        scores = net.forward(texts)[0]
        return -np.mean(np.log(np.where(labels == 1, scores, 1 - scores)))

    for weights, gradient in zip(net.weights(), net.gradients(texts, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, step = weights[at], 1e-5
        weights[at] = kept + step
        above = loss()
        weights[at] = kept - step
        below = loss()
        weights[at] = kept
        assert abs((above - below) / (2 * step) - gradient[at]) < 1e-3 * max(1, abs(gradient[at]))


def test_a_text_scores_alike_alone_and_among_others():
    net = quality.ByteCnn.fresh()
    net.top[:] = np.random.default_rng(1).normal(size=len(net.top))
    texts = [b"", b"short", b"x" * 255, b"y" * 256, bytes(range(256)) * 9_000, b"end"]
    assert np.allclose(net.score(texts), [net.score([t])[0] for t in texts], atol=1e-5)


def test_quality_of_unseen_documents(spark, tables):
    found = jobs.score_quality_job(spark, f"{tables}/sf0.1")
    rows = found.filter("held_out").join(jobs.read(spark, f"{tables}/sf0.1", "labels"), "doc_id").collect()
    assert len(rows) > 500 and np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_quality_of_odd_rows_and_without_labels(spark):
    frame = odd_frame(spark)
    net = quality.fit_quality(frame, frame.select("doc_id", F.lit(None).cast("int").alias("quality")))
    rows = quality.score_quality(frame, net).collect()
    assert len(rows) == len(ODD) + 1 and {r.score for r in rows} == {0.5}
    assert quality.score_quality(frame.limit(0), net).count() == 0


def test_licences_are_named_and_other_text_is_unknown(spark):
    rng = random.Random(2)
    words = "the of and in a work free software under version license driver you may copy public".split()
    prose = [" ".join(rng.choices(words, k=12)) + "." for _ in range(300)]
    classifier = licences.train(prose[:200])
    for family, templates in licences.TEMPLATES.items():
        for template in templates:
            assert classifier.paragraph(template)[0] == family
    assert sum(classifier.paragraph(p)[0] != licences.UNKNOWN for p in prose[200:]) == 0
    texts = [*ODD, f"{prose[0]}\nReleased under the MIT License.\n{prose[1]}\nLicensed under CC BY-NC 4.0."]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    rows = licences.scan_licences(frame, classifier).orderBy("doc_id").collect()
    assert [r.licence for r in rows] == [licences.UNKNOWN] * len(ODD) + ["CC-BY-NC,MIT"]
    assert rows[-1].paragraphs == ["Released under the MIT License.", "Licensed under CC BY-NC 4.0."]
    assert licences.fit_licence_classifier(frame.limit(0)).paragraph("Released under the MIT License.")[0] == "MIT"


def test_licences_are_told_from_their_relatives_and_from_unlisted_ones():
    classifier = licences.train([])
    for text, family in {
        "Released under the BSD 2-Clause License": "BSD",
        "License: MIT": "MIT",
        "CC BY-SA 3.0": "CC-BY-SA",
        "Licensed under CC BY-SA 3.0": "CC-BY-SA",
        "This file is licensed under the GNU Affero General Public License, version 3.": "AGPL",
        "This file is licensed under the GNU General Public License, version 3.": "GPL",
        "Released under the ISC License.": "ISC",
        "Released under the Foobar License.": licences.UNKNOWN,
        "Licensed under the Example Public License, version 3.": licences.UNKNOWN,
    }.items():
        assert classifier.paragraph(text)[0] == family, text
