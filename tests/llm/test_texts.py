"""Functions on texts alone: hashing, encoding, personal data, token codes, subsequences and classifiers."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chargeyard.llm.archives import Bundle, BundleWriter, parse_record, warc_record
from chargeyard.llm.decontamination import common_subsequence
from chargeyard.llm.encoding import default_tokenizer, word_encoder
from chargeyard.llm.personal_data import find_personal_data
from chargeyard.llm.quality import fit_pairs, text_features
from chargeyard.llm.token_files import TokenFile, TokenFileWriter, decode_levels, encode_levels
from chargeyard.llm.top_k import SlicedBlock, quantised
from chargeyard.llm.toxicity import WIDTHS, TextCnn, WordBuckets, best_threshold, fit_model
from chargeyard.llm.words import WordHasher, shingles, text_slices

TEXTS = ["A b  c", "", None, "a B c\n", " x", "xa", "b", "a b c d e f", "é è\x0bÉ", "w" * 600_000 + " a"]


def test_word_hashes_tell_words_apart():
    parts = [part for _, part in text_slices(pa.array(TEXTS), 8)]
    assert sum(map(len, parts)) == len(TEXTS)
    hasher, seen = WordHasher(), {}
    for part in parts:
        hashes, bounds = hasher(part)
        words = [re.findall(r"[^\x20\x09-\x0d]+", t.translate({c: c + 32 for c in range(65, 91)})) for t in part.to_pylist()]
        assert np.diff(bounds).tolist() == list(map(len, words))
        for word, value in zip(sum(words, []), hashes.tolist(), strict=True):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_short_texts_are_one_shingle():
    _, part = next(text_slices(pa.array(["a b", "a b", "b a", "", "a b c d e", "a b c d e a b c d e", "a"])))
    sets = shingles(*WordHasher()(part))
    assert list(map(len, sets)) == [1, 1, 1, 0, 1, 5, 1]
    assert sets[0] == sets[1] and sets[0] != sets[2] and sets[0] != sets[6]


def test_encoding_by_word_equals_the_tokenizer():
    texts = ["It's a test, don't. <|endoftext|> ok?!", "a\tb\x1cc  d", "İİ É é\n\ńx ñ.", "", "Ab12 $$. %.", "x" * 5000, "ALİ. ALİ, İL. \u0915\u095c."]
    encoder, plain = word_encoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert encoder.encode([None]) == [b""]


def _by_patterns(text):
    """Email, IP and phone spans by plain patterns; card numbers need a checksum and are tested apart."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    found += [(m.start(), 1, m.end()) for m in ips if all(int(part) <= 255 for part in m[0].split("."))]
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    return sorted(found + [(m.start(), 3, m.end()) for m in phones if 9 <= len(re.sub(r"\D", "", m[0])) <= 15])


def test_expanded_anchors_equal_plain_patterns():
    source = random.Random(4)
    for _ in range(20_000):
        text = "".join(source.choices("012345..- +()@@aZ._%é\n", k=source.randint(0, 40)))
        assert [span for span in find_personal_data(text) if span[1] in (0, 1, 3)] == _by_patterns(text)


def test_card_numbers_need_their_checksum():
    # Made-up numbers for the test; only the first passes the checksum.
    assert [s for s in find_personal_data("4111 1111 1111 1111 or 4111 1111 1111 1112 x") if s[1] == 2] == [(0, 2, 19)]
    assert find_personal_data("7" * 100_000) == []


def test_accounts_end_before_the_words_that_follow():
    # Made-up account numbers for the test, in the form of documentation examples.
    for account in ("DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "TR330006100519786457841326", "GB82 WEST 1234 5698 7654 32"):
        for after in ("", ".", " is mine.", " İstanbul", " \u212a and more words follow here"):
            assert [s for s in find_personal_data(f"IBAN {account}{after}") if s[1] == 5] == [(5, 5, 5 + len(account))]


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 65_535, 65_536, 3], list(range(0, 3_000_000, 997))])
def test_token_codes_round_trip(ids, scratch_dir):
    values = np.array(ids, np.uint32)
    assert decode_levels(*encode_levels(values)).tolist() == ids
    path = os.path.join(scratch_dir, "a.dac")
    with pa.OSFile(path, "wb") as out:
        writer = TokenFileWriter(out)
        writer.add(7, values[:2].astype("<u4").tobytes())
        writer.flush()
        writer.add(9, values[2:].astype("<u4").tobytes())
        writer.close()
    stored = TokenFile(path)
    assert len(stored) == len(ids)
    assert all(stored[i] == ids[i] for i in range(0, len(ids), max(1, len(ids) // 50)))
    assert [(doc, start, tokens.tolist()) for doc, start, tokens in stored.documents()] == [(7, 0, ids[:2]), (9, len(ids[:2]), ids[2:])]


def test_archived_records_are_found_by_id(scratch_dir):
    path = os.path.join(scratch_dir, "a.warc.zst")
    payloads = {i: os.urandom(50_000) for i in range(20)}
    with pa.OSFile(path, "wb") as out:
        bundle = BundleWriter(out)
        for i, payload in payloads.items():
            bundle.add(i, warc_record(i, "http://a b\r\n", payload, None, "2025-01-01T00:00:00Z"))
        bundle.close()
    stored = Bundle(path)
    assert parse_record(stored.record(13))[2] == payloads[13]
    assert [parse_record(record)[2] for record in stored.records()] == list(payloads.values())


def test_sliced_search_equals_sorting_all_scores():
    random_numbers = np.random.default_rng(2)
    for rows, dims in ((1, 1), (70, 3), (300, 9)):
        ids, values = np.arange(rows) * 3, random_numbers.integers(-5, 6, (rows, dims))
        block = SlicedBlock(ids, values)
        for query in random_numbers.integers(-9, 9, (20, dims)):
            scores = sorted((-int(score), int(i)) for i, score in zip(ids, values @ query, strict=True) if i != 3)
            assert sorted((-score, i) for i, score in block.top(query, 5, 3)) == scores[:5]


def test_large_components_take_part_in_the_search():
    rows, values = quantised(pa.array([[65_536.0, 1.0], [-1e9, 2.0], [float("inf"), 0.0], [0.5, 3.0]]))
    assert rows.tolist() == [0, 1, 3]
    scores = (values.astype(object) @ values[0].astype(object)).tolist()
    assert dict(SlicedBlock(rows, values).top(values[0], 3)) == dict(zip(rows.tolist(), scores, strict=True))
    with pytest.raises(OverflowError):
        quantised(pa.array([[1e300]]))


def test_common_subsequence():
    assert common_subsequence([1, 2, 3, 4], [1, 9, 3, 4, 2]) == 3
    assert common_subsequence([], [1]) == common_subsequence([1], []) == 0


def test_classifiers_learn_made_up_labels():
    source = random.Random(1)
    texts = [" ".join(source.choices(["alpha", "beta", "gamma", "delta"], k=30)) for _ in range(400)]
    marks = np.array([i % 2 for i in range(400)], np.float32)
    marks[source.sample(range(400), 100)] = 0
    marked = pa.array([text + (" nasty word" if mark else "") for text, mark in zip(texts, marks, strict=True)])
    model = fit_model(marked, marks, [None] * 400, steps=120)
    hashed = WordBuckets()
    bad, good, empty = model.network.scores(*hashed(pa.array(["alpha beta nasty word", "alpha beta", ""], pa.large_string())))
    assert bad > model.threshold > good and empty < model.threshold
    features = text_features(pa.array([t.upper() if m else t for t, m in zip(texts, marks, strict=True)], pa.large_string()), WordHasher())
    ranked = fit_pairs(features, marks).scores(features)
    assert ((ranked >= 0.3) == (marks == 1)).mean() > 0.99


def test_convolution_equals_a_plain_loop():
    texts = pa.array(["a bad text of words", "", "one", "two words"], pa.large_string())
    buckets, bounds = WordBuckets()(texts)
    network = TextCnn()
    pooled = network.pooled(buckets, bounds)
    for t in range(len(texts)):
        words = [network.weights["embedding"][pair].sum(0) for pair in buckets[bounds[t]: bounds[t + 1]]]
        for i, w in enumerate(WIDTHS):
            for f in range(network.filters):
                responses = [
                    sum(float(words[at + k] @ network.weights[f"filter{w}"][k][:, f]) for k in range(w)) if at + w <= len(words) else 0.0 for at in range(len(words))
                ]
                assert abs(pooled[t, i * network.filters + f] - max(responses, default=0.0)) < 1e-5


def test_toxic_words_are_learnt_from_few_labels():
    """Forty of 300 made-up texts hold one of four bad words; other words are random."""
    source = random.Random(3)
    marks = np.array([i % 15 in (0, 7) for i in range(600)], np.float32)
    texts = pa.array([" ".join(source.choices([f"w{n}" for n in range(3000)], k=80) + [source.choice(["nasty", "vile", "foul", "mean"])] * int(m)) for m in marks])
    model = fit_model(texts.slice(0, 300), marks[:300], [["en", None][i % 2] for i in range(300)])
    scores = model.network.scores(*WordBuckets()(texts.slice(300).cast(pa.large_string())))
    toxic, clean = scores[marks[300:] == 1], scores[marks[300:] == 0]
    assert (toxic[:, None] > clean).mean() > 0.9
    assert best_threshold(np.array([0.1, 0.2, 0.6, 0.8]), np.array([0, 0, 1, 1])) == pytest.approx(0.4)
