from __future__ import annotations

import random

import pytest

from flowlens.llm import near_duplicates as near
from tests.llm.rows import ODD_TEXTS, WORD, documents, prose


def edited(text: str, changes: int, seed: int) -> str:
    pick, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def brute_force(texts: list[str | None]) -> list[tuple]:
    """Class, links and copies of every text by comparing all pairs."""
    distinct = sorted({text or "" for text in texts})
    sets = []
    for text in distinct:
        words = WORD.findall(text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links, root = [0] * len(sets), list(range(len(sets)))
    for a, one in enumerate(sets):
        for b in range(a):
            both = len(one & sets[b])
            if both and both >= 0.8 * (len(one) + len(sets[b]) - both):
                links[a] += 1
                links[b] += 1
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    number = {text: i for i, text in enumerate(distinct)}
    owner = [number[text or ""] for text in texts]
    top = {r: max(i for i, own in enumerate(owner) if root[own] == r) for r in set(root)}
    return [(i, top[root[own]], links[own], owner.count(own)) for i, own in enumerate(owner)]


def near_copies() -> list[str | None]:
    passage = prose(60, 5)
    texts = [*ODD_TEXTS[:-1], "one two three", "one  two three"]
    for seed in range(12):
        text = prose(100, 10 + seed)
        texts += [text, edited(text, 1 + seed % 5, seed), text]
    base = prose(150, 99)
    texts += [edited(base, k % 4, 200 + k) for k in range(60)]  # one large group
    texts += [f"{passage} {prose(120, 300 + k)}" for k in range(60)]  # a shared passage is no link
    return texts


@pytest.mark.parametrize("bucket_rows", [8, 512])
def test_classes_and_links_equal_brute_force(spark, bucket_rows):
    texts = near_copies()
    got = near.near_duplicate_classes(documents(spark, texts), bucket_rows=bucket_rows)
    rows = sorted(tuple(r) for r in got.select("doc_id", "class_id", "n_links", "n_copies").collect())
    assert rows == brute_force(texts)


def test_one_of_each_class_stays(spark):
    text = prose(100, 1)
    texts = [text, edited(text, 1, 2), prose(100, 3), None, "short"]
    docs = documents(spark, texts)
    left = near.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(row.doc_id for row in left.collect()) == [1, 2, 3, 4]


def test_runs_reach_the_recall():
    assert 1 - (1 - 0.8**near.LEVELS) ** near.runs_needed() >= near.RECALL


def test_empty_table(spark):
    assert near.near_duplicate_classes(documents(spark, ["a"]).limit(0)).count() == 0
