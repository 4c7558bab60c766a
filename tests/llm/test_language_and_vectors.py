"""Language recognition and whitening against plain Python. All texts and vectors are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from roadpulse.llm import embedding_whitening, language_filter

SYLLABLES = {"aa": "ka lo mi tu ne", "bb": "sch ung ver ein keit", "cc": "кы ла мо ши ну", "dd": "ka ung zz pa ne"}


def texts_of(lang, count, words, seed):
    rng = random.Random(f"{lang}{seed}")
    word = lambda: "".join(rng.choice(SYLLABLES[lang].split()) for _ in range(rng.randint(2, 4)))
    return [(f"{lang}{seed}{i}", lang, " ".join(word() for _ in range(rng.randint(*words))) + rng.choice([".", "!", " 12 €"])) for i in range(count)]


@pytest.fixture(scope="module")
def filters(spark):
    known = [row for lang in SYLLABLES for row in texts_of(lang, 120, (3, 40), "known")]
    odd = [("x", None, "no language"), ("y", "aa", None), ("z", "ee", "123 ..."), ("w", "aa", "")]
    return language_filter.learn(spark.createDataFrame(known + odd, "doc_id string, lang string, text string"))


def test_texts_kept_from_learning_get_their_language(spark, filters):
    assert filters.languages == sorted(SYLLABLES)
    unseen = [row for lang in SYLLABLES for row in texts_of(lang, 100, (1, 30), "new")]
    docs = spark.createDataFrame(unseen, "doc_id string, row string, text string")
    got = language_filter.identify(docs, filters).collect()
    assert len(got) == len(unseen) and all(0 <= r.score <= 1 for r in got)
    assert sum(r.lang_pred == r.row.row for r in got) >= 0.97 * len(got)


def test_filters_return_every_language_that_holds_a_sequence():
    rng = random.Random(5)
    held = {np.uint64(rng.getrandbits(64)): rng.getrandbits(70) | 1 for _ in range(5000)}
    slices = np.zeros((language_filter.POSITIONS, 2), np.uint64)
    for sequence, bits in held.items():
        for at in language_filter.positions(np.array([sequence])):
            slices[at[0]] |= np.array([bits & (2**64 - 1), bits >> 64], np.uint64)
    first, *others = language_filter.positions(np.array(list(held), np.uint64))
    found = np.bitwise_and.reduce([slices[x] for x in (first, *others)])
    wrong = 0
    for (low, high), bits in zip(found.tolist(), held.values(), strict=True):
        assert (low | high << 64) & bits == bits
        wrong += (low | high << 64) != bits
    assert wrong < 10


def test_sequences_match_plain_python():
    text = "Ab, cde-é\n\nÀ x1yz"
    plain = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    expected = [sum(" " not in plain[i + 1 : i + n - 1] for i in range(len(plain) - n + 1)) for n in language_filter.LENGTHS]
    assert [len(x) for x in language_filter.sequences(text)] == expected
    long = "abcdefg hij " * 100_000
    parts = list(language_filter.sequences(long))
    assert len(parts) > len(language_filter.LENGTHS) and len(set(np.concatenate(parts).tolist())) < 30


def test_odd_texts_and_tables(spark, filters):
    texts = [None, "", " \n", "12 €!", "²", "a", "kalomi", "kalomi", "kalomi " * 50_000, "\U0001f600 x"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "row int, text string, score string")
    got = {r.row.row: r.lang_pred for r in language_filter.identify(docs, filters).collect()}
    assert len(got) == len(texts) and [got[i] for i in range(5)] == ["und"] * 5
    assert got[6] == got[7] == got[8] == "aa" and got[5] != "und" != got[9]
    nothing = spark.createDataFrame([], "doc_id int, lang string, text string")
    unlearnt = language_filter.learn(nothing)
    assert unlearnt.languages == [] and language_filter.identify(nothing, filters).count() == 0
    assert {r.lang_pred for r in language_filter.identify(docs, unlearnt).collect()} == {"und"}


def whitened_by_hand(vectors, steps=256):
    grid = np.array([np.floor(steps * np.array(v)).astype(int) for v in vectors])
    fit = np.unique(grid, axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    order = np.argsort(-variances)[:4]
    deviation = [sum((len(fit) * int(a) - int(b)) ** 2 for a, b in zip(v, fit.sum(0))) for v in grid]
    return len(fit), deviation, (grid - fit.mean(0)) @ directions[:, order] / np.sqrt(variances[order]), variances[order] / variances.sum()


def test_whitening_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(embedding_whitening, "BLOCK_ENTRIES", 200)  # many small blocks
    rng = np.random.default_rng(7)
    base = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).tolist()
    vectors = base + base[:1] * 400
    odd = [None, [None] * 6, [1.0, float("nan"), 0.0, 0.0, 0.0, 0.0], [float("inf")] * 6]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    got = embedding_whitening.whiten(spark.createDataFrame(rows, "index int, embedding array<double>, x string").repartition(5)).collect()
    n, deviation, expected, explained = whitened_by_hand(vectors)
    assert len(got) == 4 * len(vectors) and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    projected = np.zeros((len(vectors), 4))
    for r in got:
        projected[r.row["index"], r.component - 1] = r.whitened
        assert r.deviation == deviation[r.row["index"]] and r.explained == pytest.approx(explained[r.component - 1])
    signs = np.sign((projected * expected).sum(0))
    assert np.allclose(projected, expected * signs)


def test_whitening_of_odd_tables(spark):
    table = lambda rows: spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id int, embedding array<float>")
    assert embedding_whitening.whiten(table([])).collect() == []
    assert embedding_whitening.whiten(table([None, [float("nan")]])).collect() == []
    assert embedding_whitening.whiten(table([[], []])).collect() == []
    assert embedding_whitening.whiten(table([[1.0, 2.0]] * 3)).collect() == []
    short = embedding_whitening.whiten(table([[1.0, 2.0], [1.0], [3.0, 0.5]])).collect()
    same = embedding_whitening.whiten(table([[1.0, 2.0], [1.0, 0.0], [3.0, 0.5]])).collect()
    assert len(short) == 6 and sorted(abs(r.whitened) for r in short) == pytest.approx(sorted(abs(r.whitened) for r in same))
