"""The operators' functions on single texts, against plain versions and the tokenizer library."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from shopsight.llm import chunked_encoding, licenses, packing, quality, simhash, spot_signatures, token_files, toxicity
from shopsight.llm.words import word_encoder

#: Characters that word splitting, lower-casing and normalisation treat in different ways; made up for the test.
ODD = "ab'sΣé́ \n\t\x0b\x1c\x1f\x85\xa0 　!.1२<|\x00᠎​"


def odd_texts(n: int, longest: int = 40) -> list[str]:
    draw = random.Random(5)
    pieces = [*ODD, "<|endoftext|>", " the of ", "  "]
    return ["", *("".join(draw.choice(pieces) for _ in range(draw.randrange(longest))) for _ in range(n))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_equals_library(name):
    encoder = word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = odd_texts(4000)
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, ids, whole in zip(texts, encoder.encode(texts), expected):
        assert np.frombuffer(ids, encoder.id_type).tolist() == whole.ids, text


def test_joined_chunks_equal_whole_text():
    encoder = word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(6)
    for text in odd_texts(2000, 120):
        raw = text.encode()
        places = sorted({0, len(raw), *(p for p in (draw.randrange(len(raw) + 1) for _ in range(5)) if p == len(raw) or raw[p] & 0xC0 != 0x80)})
        shared = [(a, b, encoder.encode([raw[a:b].decode()])[0]) for a, b in zip(places, places[1:]) if draw.random() < 0.6]
        assert chunked_encoding.assemble(encoder, raw, shared) == encoder.encode([text])[0]


def test_shared_passage_is_cut_alike():
    draw = random.Random(7)
    words = lambda n: " ".join("".join(draw.choice("abcdeé") for _ in range(6)) for _ in range(n)).encode()
    passage = words(2000)
    chunks = []
    for before in (b"", words(100), words(333)):
        raw = before + passage
        places = chunked_encoding.cuts(raw)
        assert places[0] == 0 and places[-1] == len(raw)
        chunks.append({raw[a:b] for a, b in zip(places, places[1:])})
    assert len(set.intersection(*chunks)) >= 5


@pytest.mark.parametrize("high", [1, 2, 300, 50257, 2**32 - 1])
def test_block_round_trip(high):
    draw = np.random.default_rng(1)
    for n in (1, 31, 33, 5000):
        values = draw.integers(0, min(high, 1000), n, dtype=np.uint32)
        values[::60] = high
        assert (token_files.unpack_block(token_files.pack_block(values)) == values).all()


def test_token_file_round_trip():
    draw = np.random.default_rng(2)
    documents = [(i if i else None, draw.integers(0, 50000, n, dtype=np.uint32)) for i, n in enumerate([1, 0, 7, 400_000, 3])]
    out = io.BytesIO()
    assert token_files.write_file(out, iter(documents)) == (5, 400_011)
    back = list(token_files.read_file(out, len(out.getvalue())))
    assert [b[0] for b in back] == [d[0] for d in documents]
    assert all((b[1] == d[1]).all() for b, d in zip(back, documents))


def test_quality_measures_by_hand():
    line = "one two three four five six seven eight"
    text = f"{line}\n{line}\n \nNine #$ é!"
    n_words, chars, symbols, repeated_lines, repeated = quality.measure_text(text)[:5]
    assert (n_words, symbols, repeated_lines, repeated) == (19, 2, 1, 16)
    assert chars == len("".join(text.split()))


def test_repeated_words_against_plain_count():
    draw = random.Random(8)
    for _ in range(500):
        words = [draw.choice([b"a", b"b"]) for _ in range(draw.randrange(40))]
        times = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if times[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert quality.repeated_words(words) == len(covered)


def test_rejection_bound():
    assert quality.rejection_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100))
    assert quality.rejection_bound(5, 5, 0.05) == 1.0
    good, bad = [0] * (quality.STEPS + 1), [0] * (quality.STEPS + 1)
    good[0], good[3], bad[150] = 5000, 400, 50
    assert 3 < quality.choose_cutoff(good, bad, 0.02, 0.01) <= 150
    assert quality.choose_cutoff([20] + good[1:3] + [0] + good[4:], bad, 0.02, 0.01) is None


def test_fingerprint_against_plain_majority():
    for text in ["", "One", "a b c", "The cat sat on the mat the cat sat on the mat", *odd_texts(100)]:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % 2**64 == expected


def test_tree_groups_against_all_pairs():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2**63, 12, dtype=np.uint64)
    value = np.unique(np.concatenate([b ^ (np.uint64(1) << draw.integers(0, 64, (25, k), dtype=np.uint64)).sum(1, dtype=np.uint64) for b in base for k in (1, 3, 6)]))
    shard = np.sort(draw.integers(0, 3, len(value)))
    label = np.arange(len(value))
    near = (np.bitwise_count(value[:, None] ^ value) <= 4) & (shard[:, None] == shard)
    for _ in range(len(value)):
        label = np.where(near, label, len(value)).min(1)
    assert (simhash.BkForest(shard, value.view(np.int64)).groups(4) == label).all()


def test_license_phrases_against_plain_search():
    scanner, draw = licenses.LicenseScanner(licenses.PHRASES, licenses.TEMPLATES), random.Random(9)
    known = "under the mit license apache license version 2 cc by nc x licensed 0".split()
    for _ in range(5000):
        words = [draw.choice(known) for _ in range(draw.randrange(25))]
        found = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        got = scanner.scan("-".join(words).upper())
        assert got[:4] == (len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None)
        assert got[4] == ",".join(sorted({label for _, label in found}))
    notice = licenses.TEMPLATES[0][-1]
    assert "mit" in scanner.scan("Some text. " + notice.replace("obtaining", "getting"))[5]
    assert scanner.scan("a plain sentence about software and the public")[5] == ""


def test_packing_keeps_every_piece_within_capacity():
    draw = random.Random(10)
    lengths = [draw.randrange(1, 101) for _ in range(500)]
    _, held, final = packing.pack(lengths, (40, 70, 100))
    assert sorted(i for h in held for i in h) == list(range(500))
    for own, capacity in zip(held, final):
        used = sum(lengths[i] for i in own)
        assert used <= capacity and not any(used <= c < capacity for c in (40, 70, 100))
    assert sum(lengths) / sum(final) > 0.9


def test_likeness():
    text = "the red house and the old green tree with a long brown fence by the river"
    same = spot_signatures.fingerprint(text)
    assert spot_signatures.likeness(same, same) == spot_signatures.likeness("", "") == 1.0
    assert 0.3 < spot_signatures.likeness(same, spot_signatures.fingerprint(text.replace("river", "lake"))) < 1
    assert spot_signatures.likeness(same, "") == 0.0


def test_classifier_finds_planted_words():
    draw = random.Random(11)
    words = lambda: ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(60)]
    texts, toxic = [], []
    for i in range(800):
        own = words()
        if i % 5 == 0:
            own[draw.randrange(60)] = "zzyxqq"  # made up, stands for an insult
        texts.append(" ".join(own))
        toxic.append(i % 5 == 0)
    model = toxicity.train(texts[:600], np.array(toxic[:600]))
    assert ((toxicity.score(model, texts[600:]) >= 0.3) == np.array(toxic[600:])).mean() > 0.97
    assert 0 <= toxicity.score(model, [""])[0] <= 1
    assert toxicity.train([], np.empty(0, bool)).bias < 0


def test_classifier_learns_words_of_few_texts():
    draw = random.Random(12)
    texts, toxic = [], []
    for i in range(1200):
        own = ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(60)]
        if i % 8 == 0:
            own[draw.randrange(60)] = "wvutsr" if i % 80 == 0 else "zzyxqq"  # made up, stand for insults of a small and a large language
        texts.append(" ".join(own))
        toxic.append(i % 8 == 0)
    model = toxicity.train(texts[:1000], np.array(toxic[:1000]))
    found = toxicity.score(model, texts[1000:]) >= 0.3
    rare = np.array(["wvutsr" in t for t in texts[1000:]])
    assert found[rare].all() and not found[~np.array(toxic[1000:])].any()


def test_parts_learn_what_few_of_them_have():
    draw = random.Random(13)
    texts, toxic = [], []
    for i in range(2400):
        own = ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(60)]
        if i % 8 == 0:
            own[draw.randrange(60)] = "wvutsr" if i % 40 == 0 else "zzyxqq"  # made up, stand for insults of a small and a large language
        texts.append(" ".join(own))
        toxic.append(i % 8 == 0)
    rare, clean = np.array(["wvutsr" in t for t in texts[1600:]]), ~np.array(toxic[1600:])
    for parts in (1, 8):
        found = toxicity.score(toxicity.train(texts[:1600], np.array(toxic[:1600]), parts), texts[1600:]) >= 0.3
        assert found[rare].mean() >= 0.9 and not found[clean].any()
