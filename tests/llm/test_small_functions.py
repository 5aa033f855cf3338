"""Helpers of the text operators against plain versions of the same rule."""

from __future__ import annotations

import random
import re
import time

import numpy as np

from tickflow.llm import decontaminate, language_id, line_dedup, packing, simhash, tokens, toxicity


def test_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            corner, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                corner, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, corner + (x != y))
        return row[-1]

    dice = random.Random(5)
    for _ in range(3000):
        a, b = ([dice.choice("abc") for _ in range(dice.randint(0, 9))] for _ in "ab")
        most = dice.randint(0, 6)
        assert line_dedup.within_edits(a, b, most) == (distance(a, b) <= most)


def test_sketches_allow_every_similar_pair():
    rng = random.Random(3)
    for _ in range(500):
        a = [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(rng.randint(1, 60))]
        b = list(a)
        for _ in range(rng.randint(0, len(a) // 3)):
            at = rng.randrange(len(b) + 1)
            b[at : at + rng.randint(0, 1)] = ["new"] * rng.randint(0, 1)
        one, other = (np.frombuffer(line_dedup.sketch(" ".join(x).encode()), np.uint64)[None] for x in (a, b))
        if line_dedup.within_edits(a, b, int(0.2 * max(len(a), len(b)) + 1e-9)):
            assert line_dedup.may_be_similar(one, other, 0.8).all()


def test_maximal_runs():
    def runs(x, a, b):
        best = max(((sum(x[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
        if best[0] <= 0:
            return []
        total, _, i, j = best
        return [*runs(x, a, i), (i, j - 1, round(total, 6)), *runs(x, j, b)]

    dice = random.Random(3)
    for _ in range(500):
        gains = {i: dice.uniform(0.1, 5) for i in range(dice.randint(0, 12)) if dice.random() < 0.5}
        x = [gains.get(i, 0) - 0.5 for i in range(12)]
        found = toxicity.maximal_runs(list(gains), list(gains.values()), 0.5)
        assert [(a, b, round(total, 6)) for a, b, total in found] == runs(x, 0, 12)


def test_packing_plan_places_every_piece_and_leaves_little_room():
    dice = random.Random(1)
    for size in (1, 7, 100):
        counts = {n: dice.randint(0, 40) for n in range(1, size + 1)}
        plan = packing.plan_sequences(counts, size)
        assert all(sum(n * k for n, k in used.items()) <= size for _, used in plan)
        assert {n: sum(t * u.get(n, 0) for t, u in plan) for n in counts} == counts
    # Where pieces are short against the sequence, sequences must be nearly full.
    size = 300
    plan = packing.plan_sequences(counts, size)
    assert sum(t for t, _ in plan) <= 1.02 * sum(n * k for n, k in counts.items()) / size + 1


def test_shortest_piece_gives_way_to_two():
    # Greedy filling takes 6 and 3; 2 and 2 fill the room of the 3 better.
    assert packing.plan_sequences({6: 1, 3: 1, 2: 2}, 10)[0] == (1, {6: 1, 2: 2})


def test_words_give_the_same_tokens_as_the_whole_text():
    definition = tokens.tokenizer_json()
    words = tokens.WordTokens(definition)
    dice, letters = random.Random(2), "abcXYZ'st \n\t\x1c\x85\xa0éÉİßΣ́１½。漢-.,! 🙂'll"
    texts = ["".join(dice.choice(letters) for _ in range(dice.randint(0, 60))) for _ in range(500)]
    texts += ["a<|endoftext|>B C", "<|ENDOFTEXT|> Word"]
    for text, ids in zip(texts, words.encode([t.encode() for t in texts])):
        assert ids.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    assert [len(ids) for ids in words.encode([None, b"", b" "])] == [0, 0, 0]


def test_item_matches():
    dice = random.Random(4)
    for _ in range(300):
        items = [[dice.choice("abcd") for _ in range(dice.randint(0, 9))] for _ in range(4)]
        text = [dice.choice("abcde") for _ in range(30)]
        hit, names = set(), set()
        for k, item in enumerate(items):
            n = min(4, len(item))
            for i in range(len(item) - n + 1 if n else 0):
                for j in range(len(text) - n + 1):
                    if text[j : j + n] == item[i : i + n]:
                        hit |= set(range(j, j + n))
                        names.add(str(k))
        automaton = decontaminate.ItemAutomaton(tuple((str(k), " ".join(item)) for k, item in enumerate(items)), 4)
        spans, found = automaton.matches([w.encode() for w in text])
        assert (set().union(*(range(a, b) for a, b in spans)), found) == (hit, names)


def test_best_path_pays_for_each_switch():
    def best(scores, switch):
        paths = np.stack(np.meshgrid(*[range(scores.shape[1])] * len(scores), indexing="ij"), -1).reshape(-1, len(scores))
        totals = scores[np.arange(len(scores)), paths].sum(axis=1) - switch * (paths[:, 1:] != paths[:, :-1]).sum(axis=1)
        return totals.max()

    dice = np.random.default_rng(1)
    for _ in range(200):
        scores = dice.normal(size=(6, 3))
        path = language_id.best_path(scores, 0.8)
        total = scores[np.arange(6), path].sum() - 0.8 * (path[1:] != path[:-1]).sum()
        assert np.isclose(total, best(scores, 0.8))


def test_long_texts_have_the_fingerprint_of_all_their_shingles(monkeypatch):
    text = " ".join(str(i) for i in range(1000)).encode()
    whole = simhash.fingerprint(text, 3)
    monkeypatch.setattr(simhash, "_STEP", 7)
    assert simhash.fingerprint(text, 3) == whole
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(b" \n", 3) == 0


def test_languages_are_told_about_as_fast_as_words_are_found():
    model = language_id.LanguageModel(["en"], {}, {})
    assert next(model.judge(["one² ½ two"]))["score"] == 1.0
    text = "word " * 200_000

    def seconds(work):
        start = time.process_time()
        work()
        return time.process_time() - start

    found = min(seconds(lambda: re.findall(r"[^\W\d_]+", text)) for _ in range(3))
    assert min(seconds(lambda: list(model.judge([text]))) for _ in range(3)) < 12 * found
