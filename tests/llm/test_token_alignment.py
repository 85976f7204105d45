"""Token alignment against a comparison of all token ranges, with ids from the tokenizers' own libraries."""

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from courtline.llm.token_alignment import _byte_level, align_tokens, read_file

LEFT, RIGHT = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def ranges(ids, spelled):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(spelled(i)), i))
        at = out[-1][1]
    return out


def expected(texts):
    left, right, bytes_of = Tokenizer.from_file(LEFT), SentencePieceProcessor(model_file=RIGHT), _byte_level(read_file(LEFT)).tokens
    left.encode_special_tokens = True
    piece = lambda i: (bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode())
    rows, links = [], []
    for text in texts:
        whole = f" {text}".encode() if text else None
        a = left.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        if not text or b"".join(map(bytes_of.__getitem__, a)) != whole or b"".join(map(piece, b)) != whole:
            a, b = [], []
        a, b = ranges(a, bytes_of.__getitem__), ranges(b, piece)
        cuts = sorted({x[1] for x in a} & {x[1] for x in b})
        groups = [";".join("|".join(",".join(str(i) for x, y, i in side if lo <= x and y <= hi) for side in (a, b))
                           for lo, hi in zip([0, *cuts], cuts))]
        links.append([(i, j) for x, y, i in a for u, v, j in b if x < v and u < y])
        rows.append([len(a), len(b), len(cuts), len(links[-1]), hashlib.sha256(groups[0].encode()).hexdigest() if a else ""])
    count = Counter(x for doc in links for x in doc)
    most = Counter()
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    return [(*row, sum(count[x] == most[x[1]] for x in doc), sum(count[x] for x in doc)) for row, doc in zip(rows, links)]


def test_same_as_comparing_all_ranges(spark):
    rng = random.Random(8)
    characters = [*"aAbeht' \t\n\r.-_9", "\x1c", "\x85", "\xa0", "½", "é", "中", "😀", "'s", "<|endoftext|>", "<s>", "<0x41>", "▁", "the quick", " ther"]
    texts = ["".join(rng.choices(characters, k=rng.randint(0, 40))) for _ in range(150)]
    texts += [None, "", " ", "  ", "a ", "a  ", "\n", "The thing was there. " * 60, "The thing was there.", "The thing was there."]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3)
    want = expected(texts)
    assert sum(r[0] > 0 for r in want) > 60 and want[texts.index("  ")][0]
    for share in (0.0, 0.01, 1.0):  # counts of all pairs shared, of some, of none
        rows = align_tokens(table, read_file(LEFT), read_file(RIGHT), ["doc_id", "n_a"], min_share=share).collect()
        assert len(rows) == len(texts)
        for r in rows:
            got = (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum)
            assert got == want[r.doc.doc_id], texts[r.doc.doc_id]


def test_empty_table_and_long_text(spark):
    schema = "doc_id long, text string"
    none = align_tokens(spark.createDataFrame([], schema), read_file(LEFT), read_file(RIGHT), ["doc_id"])
    assert none.count() == 0
    long = "a" * 20_000 + " the cat sat on the mat" * 20_000
    row = align_tokens(spark.createDataFrame([(1, long)], schema), read_file(LEFT), read_file(RIGHT), ["doc_id"]).first()
    assert row.n_links == row.n_a + row.n_b - row.n_groups and row.n_a > 100_000
