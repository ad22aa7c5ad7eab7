"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from flowlens.llm import collocations as module
from flowlens.llm.collocations import collocations, text_slices

from .rows import ODD_TEXTS

SCHEMA = "text string, lang string, n string, phrase string, bits int"


def expected(rows, min_count, per_lang=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for at in range(len(words) - size + 1):
                    counts[lang][tuple(words[at : at + size])] += 1
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        kept = []
        for phrase, a in candidates.items():
            inside = (
                longer
                for longer in candidates
                if len(longer) > len(phrase)
                and any(longer[k : k + len(phrase)] == phrase for k in range(len(longer) - len(phrase) + 1))
            )
            if any(100 * candidates[longer] >= 80 * a for longer in inside):
                continue
            score, k = min((2000000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:per_lang], start=1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows():
    pick = random.Random(5)
    words = ["Alpha", "beta", "GAMMA", "délta", "漢字", "it's", "a", "b", "c", "d", "\U0001f600"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "!? "]
    rows = [
        ("".join(pick.choice(words[: 3 + i % 9]) + pick.choice(ends) for _ in range(pick.randint(0, 60))), pick.choice(["en", "fr", None]))
        for i in range(150)
    ]
    rows += [("the United Nations Council of state", "en")] * 12 + [("fixed set phrase here", "und")] * 9
    return rows + rows[:20] + [(text, "en") for text in ODD_TEXTS]


@pytest.mark.parametrize("min_count, per_lang", [(4, 2000), (30, 2000), (4, 7)])
def test_equals_a_plain_count(spark, min_count, per_lang):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "x", None, 1) for row in rows], SCHEMA).repartition(5)
    found = sorted(tuple(row) for row in collocations(docs, min_count, per_lang).collect())
    assert found == expected(rows, min_count, per_lang)
    assert found


def test_a_full_bitmap_changes_nothing(spark, monkeypatch):
    rows = made_up_rows()[:120]
    docs = spark.createDataFrame([(*row, "x", None, 1) for row in rows], SCHEMA).repartition(2)
    monkeypatch.setattr(module, "_bitmap", lambda phrases: module.np.full(8, 255, "uint8"))
    assert sorted(tuple(row) for row in collocations(docs, 4).collect()) == expected(rows, 4)


def test_slices_keep_pieces_whole():
    text = "one two. three four five, six " * 20 + "z" * 300 + ". last"
    joined = [piece for _, plain in text_slices([("en", text)], 50) for piece in plain.decode().split("\n")]
    assert joined == re.split("[.,]", text)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(None, None, "", "", 1)], SCHEMA)).collect() == []
