"""Spelling variants, quality rules and whitening against brute force on made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlake.llm import rule_forest, spelling, whitening


# -- spelling variants ---------------------------------------------------------------

def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def variants_by_brute_force(texts, min_length, ratio):
    words = Counter()
    for text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", lowered) if len(w) >= min_length)
    words = {w: n for w, n in words.items() if n >= 2}
    found = {}
    for w, n in words.items():
        near = sorted((-words[v], v) for v in words if one_edit_apart(w, v))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        found[w] = (form, n, len(near), words[form] if form else None)
    result = {}
    for w, (form, *rest) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        result[w] = (form, root, *rest)
    return result


@pytest.fixture(scope="module")
def misspelt():
    rng = random.Random(3)
    base = ["".join(rng.choices("abéÀx", k=rng.randint(4, 7))) for _ in range(25)] + ["aaaaaaaa", "z" * 300]
    texts = [None, "", "123 ... x", "AAAAAAA " * 200]
    for word in base:
        texts += [word.upper() if word.isascii() else word] * rng.choice([2, 30, 400])
        for _ in range(6):
            k, letter = rng.randrange(len(word)), rng.choice("abéÀxy")
            other = rng.choice([word[:k] + word[k + 1:], word[:k] + letter + word[k:], word[:k] + letter + word[k + 1:]])
            texts += [f"{other}, {other}"] * rng.choice([1, 3, 12])
    return texts


@pytest.mark.parametrize("max_blocks", [1 << 24, 8])
def test_variants_match_all_pairs_also_when_filters_are_full(table, misspelt, monkeypatch, max_blocks):
    monkeypatch.setattr(spelling, "MAX_BLOCKS", max_blocks)
    got = spelling.spelling_variants(table(list(enumerate(misspelt))), min_length=4, ratio=3).collect()
    assert {r.word: tuple(r)[1:] for r in got} == variants_by_brute_force(misspelt, 4, 3)
    assert len(got) == len({r.word for r in got}) and any(r.root != (r.form or r.word) for r in got)


def test_variants_of_an_empty_table(table):
    assert spelling.spelling_variants(table([])).count() == 0
    assert spelling.spelling_variants(table([(1, None), (2, "short")])).count() == 0


# -- quality rules ---------------------------------------------------------------------

def statistics_by_brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    counts = Counter(runs)
    covered = {k + j for k, run in enumerate(runs) if counts[run] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:k] for k, x in enumerate(lines)), len(covered)]


def test_rule_statistics_match_brute_force():
    rng = random.Random(1)
    texts = ["", " \n", "a", "a a a", "a a a a", "x\xa0y z", "é|é\n é|é\né|é", "\x1c a\x85b\n\n"]
    texts += ["".join(rng.choices(["a", "b", "é#", " ", " ", "\n", "\t", "☃"], k=rng.randint(1, 120))) for _ in range(300)]
    assert [rule_forest.rule_statistics(t.encode())[0] for t in texts] == [statistics_by_brute_force(t) for t in texts]


def test_repeated_words_do_not_depend_on_the_size_of_the_vocabulary():
    codes = np.random.default_rng(0).integers(0, 5, 400)
    assert rule_forest.repeated_words(codes, 5) == rule_forest.repeated_words(codes, 1 << 30) > 0


def documents(seed, n):
    """Ordinary documents, and every fifth one shouting or full of symbols; labels say which."""
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(rng.randint(60, 200))]
        text = " ".join(words)
        rows.append((k, [text.upper(), text.replace(" ", "## ")][k % 2] if k % 5 == 0 else text, int(k % 5 > 0)))
    return rows


def test_forest_finds_unseen_junk_and_keeps_good_documents(table):
    schema = "doc_id long, text string, quality int"
    known, fresh = table(documents(1, 500), schema), table(documents(2, 300), schema)
    forest = rule_forest.fit_on_sample(known.select("doc_id", "text"), known.select("doc_id", "quality"))
    got = rule_forest.judge_documents(fresh, forest).collect()
    assert len(got) == 300 and not any(r.base_failed for r in got)
    assert sum(r.kept for r in got if r.quality == 0) <= 3 and sum(not r.kept for r in got if r.quality == 1) <= 2
    again = rule_forest.fit_on_sample(known.repartition(5).select("doc_id", "text"), known.select("doc_id", "quality"))
    assert again.limit == forest.limit


def test_rules_on_odd_rows(table):
    rows = [(1, None), (2, ""), (2, ""), (None, "word " * 60), (4, " ".join(map(str, range(49)))), (5, " ".join(map(str, range(50))))]
    docs = table(rows).withColumn("KEPT", F.lit("old")).withColumn("row", F.lit(7))
    assert rule_forest.fit_on_sample(docs, table([], "doc_id long, quality int")) is None
    got = rule_forest.judge_documents(docs, None)
    assert got.columns == ["doc_id", "row", *rule_forest.COUNTS, "base_failed", "unusual", "kept"]
    assert sorted((r.doc_id or 0, r.n_words, r.base_failed, r.kept) for r in got.collect()) == [
        (0, 60, True, False), (1, 0, True, False), (2, 0, True, False), (2, 0, True, False), (4, 49, True, False),
        (5, 50, False, True)]
    assert rule_forest.judge_documents(table([]), None).count() == 0


# -- whitening ---------------------------------------------------------------------------

@pytest.mark.parametrize("kind", ["scaled", "repeated values", "equal variances"])
def test_whitening_matches_numpy(table, kind):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 12)) * (rng.uniform(0.05, 3, 12) if kind == "scaled" else 1)
    if kind == "repeated values":
        x[:, 6:] = x[:, :6]  # rank 6
    elif kind == "equal variances":
        x = np.concatenate([np.eye(12), -np.eye(12)])
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(-1, None), (-2, [1.0, None] * 6), (-3, [float("nan")] * 12), (-4, [float("-inf")] * 12), (-5, [1.0]), (-6, []),
           (-7, [1e300] * 12)]
    done, model = whitening.whiten(table(rows + odd, "id long, embedding array<double>"), k=8)
    got = {r.id: r for r in done.collect()}
    assert sorted(got) == list(range(len(x)))
    whole = np.floor(1024 * x).astype(int) + 100_000
    n, sums = len(x), whole.sum(axis=0)
    assert [got[k].deviation for k in range(n)] == ((n * whole - sums)**2).sum(axis=1).tolist()
    covariance = np.cov(whole.T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    k = 6 if kind == "repeated values" else 8
    assert len(model.components) == k and model.identity_error < 1e-9
    assert model.eigenvalues == pytest.approx(values[:k], rel=1e-9)
    assert model.explained == pytest.approx(values[:k] / values.sum(), rel=1e-9)
    assert np.abs(covariance @ model.components.T - model.components.T * model.eigenvalues).max() < 1e-8 * values[0]
    white = np.array([got[i].whitened for i in range(n)])
    expected = (whole - sums / n) @ model.components.T / np.sqrt(model.eigenvalues)
    assert np.abs(white - expected).max() < 1e-8
    assert np.abs(np.cov(white.T, bias=True) - np.eye(k)).max() < 1e-9


def test_whitening_without_variance_or_rows(table):
    schema = "id long, embedding array<float>, Whitened int"
    done, model = whitening.whiten(table([], schema))
    assert model is None and done.count() == 0 and done.columns == ["id", "deviation", "whitened"]
    done, model = whitening.whiten(table([(1, [0.5, 2.0], 1), (1, [0.5, 2.0], 1)], schema))
    assert [tuple(r) for r in done.collect()] == [(1, 0, []), (1, 0, [])] and model.identity_error == 0
