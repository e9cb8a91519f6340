"""Near-duplicate vectors, collocations and periodic runs against plain versions, on small tables with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopsight.llm import collocations, pivot_index, repetition
from shopsight.llm.words import WordEncoder, word_encoder


def plain_links(rows: list, least: float) -> dict[int, tuple[int, int]]:
    """Number of links and smallest linked id of every row by comparing all pairs."""
    unit = {}
    for i, (_, vector, label) in enumerate(rows):
        if label is not None and vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector):
            unit[i] = np.array(vector, float) / np.linalg.norm(np.array(vector, float))
    near = {i: [j for j in unit if i != j and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least] for i in unit}
    found = {}
    for i, row in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = [j for j in near.get(todo.pop(), ()) if j not in seen]
            seen.update(new)
            todo += new
        found[i] = (len(near.get(i, ())), min((rows[j][0] for j in seen if rows[j][0] is not None), default=row[0]))
    return found


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    rows = []
    for centre in draw.normal(size=(40, 16)):
        for _ in range(draw.integers(1, 12)):
            rows.append((len(rows), [float(x) for x in np.float32(centre + draw.normal(size=16) * 0.03)], int(draw.integers(0, 2))))
    again = rows[7][1]
    odd = [None, [], [0.0] * 16, [None] + again[1:], [float("nan")] + again[1:], [float("inf")] + again[1:], again[:15], [-0.0] + [1.0] * 15, [0.0] + [1.0] * 15, [1e-30] * 16, [1e30] * 16]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)]
    return rows + [(7, again, rows[7][2]), (2000, again, None), (None, again, rows[7][2])] + [(3000 + i, again, 1) for i in range(50)]


@pytest.mark.parametrize("tile_rows", [1024, 8])
def test_linked_vectors(spark, vectors, tile_rows):
    docs = spark.createDataFrame([(*r, "x") for r in vectors], "vec_id long, embedding array<float>, label int, vector string")
    expected = Counter((vectors[i][0], n, first) for i, (n, first) in plain_links(vectors, 0.98).items())
    got = pivot_index.linked_vectors(docs, tile_rows=tile_rows).collect()
    assert Counter(tuple(r)[:3] for r in got) == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in got if r.vec_id is not None)
    assert pivot_index.linked_vectors(docs.limit(0)).count() == 0


def plain_collocations(rows: list, least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[s : s + k] for p, a in found.items() for k in range(2, len(p)) for s in range(len(p) - k + 1) if a >= found[p[s : s + k]]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return out


def test_collocations(spark):
    draw = random.Random(2)
    phrases = ["of the", "New York City", "a b c d e f", "é à", "x y z", "the the the"]
    rows = [(draw.choice(["en", "de", None]), " ".join(draw.choice([*phrases, "the", "of,", "w%d" % draw.randrange(50), "a\tb", "end.\nOf"]) for _ in range(draw.randrange(60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("xx", " . "), ("en", "of the " * 20_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int")
    for least, top in ((5, 1000), (40, 7)):
        assert sorted(tuple(r) for r in collocations.collocations(docs, least, top).collect()) == sorted(plain_collocations(rows, least, top))
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_trie_sheds_whole_subtrees(monkeypatch):
    monkeypatch.setattr(collocations, "TABLE_PHRASES", 3)
    draw, trie, counts = random.Random(4), collocations.HatTrie(), Counter()
    for _ in range(3000):
        phrase = tuple(draw.randrange(1, 6) for _ in range(draw.randint(1, 5)))
        trie.add(phrase, 2)
        counts[phrase] += 2
    assert trie.size == len(counts)
    first = list(trie.shed(len(counts) // 2))
    assert trie.size <= len(counts) // 2 and all(len({p[0] for p, _ in run}) == 1 for run in first)
    assert Counter(dict(x for run in [*first, *trie.shed(0)] for x in run)) == counts and trie.size == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right, n = 7 * 10**12, 9 * 10**12 + 1, 8 * 10**12 + 3, 10**15 + 7
    phrases = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, left), ("en", "y", 1, right)], "lang string, phrase string, words int, a long")
    got = collocations.score_cuts(phrases, spark.createDataFrame([("en", n)], "lang string, n long")).first()
    assert got.score == 1000 * a * n // (left * right)


def plain_runs(words: list, least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """All runs by trying every period."""
    out = []
    for p in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + p < len(words):
            end = i
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            size = end + p - i
            if size >= max(least_words, least_repeats * p) and not any(words[i : i + size - q] == words[i + q : i + size] for q in range(1, p)):
                out.append((i, size, p))
            i = end + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_trying_every_period():
    draw = random.Random(1)
    for _ in range(400):
        words, kinds = [], draw.choice([1, 2, 3, 5])
        for _ in range(draw.randint(1, 8)):
            words += [draw.randrange(kinds) for _ in range(draw.randint(1, 7))] * draw.randint(1, 9)
        for limits in ((24, 3), (2, 2)):
            assert repetition.maximal_runs(np.array(words), *limits) == plain_runs(words, *limits)


def test_periodic_runs(spark):
    again = "so it goes on " * 9
    texts = [(1, f"First {again}and ends"), (1, f"First {again}and ends"), (2, None), (3, ""), (4, "\n"), (None, again), (5, "word " * 50_000), (6, f"{again}. {'é ' * 30}")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, runs int")
    got = repetition.periodic_runs(docs).collect()
    for row, (doc_id, text) in zip(got, texts, strict=True):
        words = re.findall(r"\S+", text or "")
        runs = [tuple(r) for r in row.runs]
        assert runs == (plain_runs(words, 24, 3) if len(words) < 1000 else [(0, 50_000, 1)])
        dropped = {i for start, size, period in runs for i in range(start + period, start + size)}
        assert (row.doc_id, row.collapsed) == (doc_id, " ".join(w for i, w in enumerate(words) if i not in dropped))
    report = {r.doc_id: r for r in repetition.run_report(repetition.periodic_runs(docs)).collect()}
    assert tuple(report[6])[:6] == (6, 2, 37, 30, 1, 30_000) and tuple(report[2])[:6] == (2, 0, None, None, None, None)
    assert repetition.periodic_runs(docs.limit(0)).count() == 0


def test_encoder_stays_exact_when_it_forgets():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    small, texts = WordEncoder(path, 2000), [f"word{i} and word{i // 2} again" for i in range(200)]
    assert [small.encode([t])[0] for t in texts] == word_encoder(path).encode(texts) and len(small._known) < 100
