"""Packing, hard negatives and spelling variants against brute force, over small rows made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapwise.llm import negatives, packing, spelling

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def made_up_texts() -> list[str | None]:
    """Invented texts of 0 to 900 words, odd characters and special tokens included."""
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["river", "Stone's", "naïve", "x1y22", "ÜBER-all", "don't!"]) + str(rng.randrange(9)) * rng.randrange(2)
                      for _ in range(rng.choice([1, 5, 30, 200, 900]))) for _ in range(150)]
    odd = [None, "", " \n\t", "áb  c\x85d\x1ce", "x<|endoftext|>Y <|startoftext|>", "ΟΔΟΣ İI 가나 \U0001F600!", "'s''S'll", "q" * 3000]
    return texts + odd + texts[:3]


def test_packed_sequences_hold_every_token_once(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i if i % 50 else None, text, 1, "x") for i, text in enumerate(texts)],
                                 "doc_id long, text string, piece int, sequence_id string")
    packed = packing.pack(docs, TOKENIZER, capacity=256)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = Counter()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 256):
            expected[i if i % 50 else None, at // 256, at, tuple(ids[at:at + 256])] += 1
    rows = packed.collect()
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows) == expected
    whole = {r.sequence_id: np.frombuffer(r["ids"], "<u4") for r in packing.sequences(packed).collect()}
    for r in rows:
        assert whole[r.sequence_id][r.offset:r.offset + r["length"]].tobytes() == r["ids"]
    assert max(map(len, whole.values())) <= 256
    total = sum(r["length"] for r in rows)
    assert sum(map(len, whole.values())) == total
    assert len(whole) <= 1.02 * total / 256 + 1
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_plans_place_every_length_in_few_sequences(seed):
    rng = random.Random(seed)
    lengths = Counter(min(1000, int(rng.lognormvariate(5, 1.2)) + 1) for _ in range(20_000 if seed % 2 else 300))
    planned = packing.plan(lengths, 1000)
    placed = Counter()
    for some in planned:
        assert some.room >= 0 and some.room + sum(length * copies for length, copies in some.held) == 1000
        for length, copies in some.held:
            placed[length] += copies * some.count
    assert placed == lengths
    assert sum(some.count for some in planned) <= 1.01 * sum(length * n for length, n in lengths.items()) / 1000 + 1


def made_up_vectors() -> list[tuple]:
    """Clustered random vectors in four labels with copies, odd rows included."""
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(12, 6))
    rows = [(i, int(rng.integers(4)), (centers[i % 12] + rng.normal(size=6) * 0.4).tolist()) for i in range(600)]
    rows += [(i, rows[50][1], rows[50][2]) for i in range(600, 640)] + [(700, 2, [0.0] * 6), (750, 9, rows[3][2])]
    return rows + [(800, None, rows[1][2]), (850, 1, None), (900, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (950, 1, [float("nan")] * 6), (1000, 1, [1.0]),
                   (None, 1, rows[1][2]), (3, rows[3][1], rows[3][2])]


def test_hard_negatives_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 64)
    monkeypatch.setattr(negatives, "GROUP_ANCHORS", 4)
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    usable = [(i, label, np.floor(256 * np.array(v, dtype=np.float32).astype(float))) for i, label, v in rows
              if None not in (i, label, v) and None not in v and len(v) == 6 and np.isfinite(v).all()]
    expected = Counter()
    for anchor, label, vector in usable:
        if anchor % 50:
            continue
        scored = sorted((-int(vector @ v), i, other) for i, other, v in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            for rank, (negative_score, negative, _) in enumerate(fitting, 1):
                expected[anchor, positive, rank, negative, -score, -negative_score] += 1
    found = negatives.hard_negatives(table, F.col("vec_id") % 50 == 0)
    assert Counter(map(tuple, found.collect())) == expected
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_high_thresholds_index_few_dimensions_and_lose_nothing():
    rng = np.random.default_rng(1)
    anchors, lists = rng.integers(-99, 99, (7, 40)).astype(float), rng.integers(-99, 99, (40, 90)).astype(float)
    lists[10:] = np.round(lists[10:] / 30)
    scores = anchors @ lists
    for floor in (-1e9, 0.0, np.quantile(scores, 0.9), np.quantile(scores, 0.999), 1e9):
        a, m, s = negatives.pairs_above(anchors, lists, np.full(7, floor))
        assert set(zip(a, m, s)) == {(i, j, scores[i, j]) for i, j in zip(*np.nonzero(scores >= floor))}


def distance_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[at:] == b[at + 1:] if len(a) < len(b) else len(a) == len(b) and a[at + 1:] == b[at + 1:])


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(8)
    stems = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(6, 11))) for _ in range(25)] + ["a" * 8, "a" * 9]
    counts = Counter({w: rng.choice([1, 2, 40, 400]) for w in stems})
    for word in list(counts) * 6:
        at = rng.randrange(len(word))
        counts[rng.choice([word[:at] + word[at + 1:], word[:at] + "é" + word[at:], word[:at] + "b" + word[at + 1:]])] += rng.choice([1, 2, 3, 30])
    counts |= {"riverstone": 400, "riverston": 30, "riversto": 2}
    table = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 3, "word string")
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = defaultdict(list)
    for a in words:
        near[a] = sorted((-words[b], b) for b in words if distance_one(a, b))
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 10 * n else None for w, n in words.items()}
    roots = {}
    for w in words:
        roots[w] = w
        while form[roots[w]]:
            roots[w] = form[roots[w]]
    assert len(set(roots.values())) < len(words) and any(form[f] for f in form.values() if f)
    expected = {(w, form[w], roots[w], n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert set(map(tuple, spelling.spelling_variants(table).collect())) == expected
    assert spelling.spelling_variants(table.limit(0)).count() == 0
    texts = spark.createDataFrame([("Don't STOP, naïve×3 ÀÉ_x",), (None,), ("12",)], "text string")
    assert [r[0] for r in texts.select(spelling.words_of(F.col("text"))).collect()] == [
        ["don", "t", "stop", "naïve×", "ÀÉ", "x"], [], []]


def test_distances_are_computed_last_and_for_words_that_agree_in_one_half(spark):
    near = {"abcdefg", "xbcdefg", "abcdefx", "abcxdefg", "abcefg", "abcdef", "bcdefg"}
    words = spark.createDataFrame([(w, 2) for w in sorted(near | {"gfedcba", "abxxefg"})], "word string, n long")
    found = spelling.near_words(words, 6)
    assert {r.near for r in found.where("word = 'abcdefg'").collect()} == near - {"abcdefg"}
    condition = next(line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line)
    assert condition.index("levenshtein") > condition.index("substring") > condition.index("signature")
