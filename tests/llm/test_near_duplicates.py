"""Groups of near duplicates against a comparison of all pairs of sets."""

import random
from itertools import combinations

from courtline.llm.near_duplicates import drop_near_duplicates, near_duplicates


def shingle_set(text, k):
    words = (text or "").lower().split()
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def smallest_ids(docs, k, percent):
    group = {i: i for i, _ in docs}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    sets = {i: shingle_set(t, k) for i, t in docs}
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            a, b = find(a), find(b)
            group[max(a, b)] = min(a, b)
    return {i: find(i) for i in group}


def made_up(rng):
    """Texts with exact copies, copies with a few other words, and texts that share a passage."""
    line = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage, texts = line(60), []
    for _ in range(12):
        base = line(rng.choice([3, 30, 150, 400]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 3])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
            texts.append(" ".join(copy))
        texts.append(" ".join(passage + line(60)))
    return texts + ["a b", "A  b", "a", "", "", None, " \t"]


def test_same_groups_as_all_pairs(spark):
    texts = made_up(random.Random(6))
    docs = list(enumerate(random.Random(7).sample(texts, len(texts))))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    for k, percent in ((4, 80), (5, 80)):
        rows = near_duplicates(table, shingle=k, percent=percent).collect()
        assert {r.doc_id: r.component_id for r in rows} == smallest_ids(docs, k, percent)
        assert all(r.n_shingles == len(shingle_set(docs[r.doc_id][1], k)) for r in rows)


def test_links_inside_a_large_group_of_less_similar_texts(spark):
    """All texts are 78% alike; those of a pair share one more word, which makes it just over 80%."""
    docs = []
    for i in range(900):
        words = [f"w{j}" for j in range(400)]
        for n, at in enumerate(range(10, 400, 33)):
            words[at] = f"x{i}.{n}"
        if i < 120:
            words[10] = f"pair{i // 2}"
        docs.append((i, " ".join(words)))
    assert smallest_ids(docs[:4], 4, 80) == {0: 0, 1: 0, 2: 2, 3: 2}
    rows = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), shingle=4).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 if i < 120 else i for i, _ in docs}


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(3, long, "x"), (2, long, "y"), (2, long, "y"), (None, long, "z"), (5, None, "n"), (6, "", "n"), (7, "other words here", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id, r.node) for r in kept.collect()) == [(2, "y"), (5, "n"), (6, "n"), (7, "x")]
    assert drop_near_duplicates(table.limit(0)).count() == 0
