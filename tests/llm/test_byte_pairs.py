"""Encoding against the tiktoken library, and exact round trips."""

import hashlib
import os
import random

import tiktoken

from courtline.llm.byte_pairs import SPLIT_PATTERN, _ranks, decode_tokens, encode_texts, read_ranks, token_digests


def test_same_ids_as_the_library_and_exact_round_trip(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(ranks), special_tokens={})
    rng = random.Random(4)
    characters = [*"aAbeht' \t\n\r.-_9", "\x1c", "\x85", "\xa0", "​", "½", "é", "中", "😀", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(characters, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "", "a" * 30_000, " " * 5000, "the quick brown fox " * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    encoded = encode_texts(docs, ranks, ["doc_id"]).select("doc.doc_id", "found.tokens")
    rows = decode_tokens(encoded, ranks).select("*", *token_digests()).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.tokens == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, r.tokens)).encode()).hexdigest()
    at_once = encode_texts(docs, ranks, ["doc_id"], decode=True).select("doc.doc_id", "found.*").collect()
    assert sorted((r.doc_id, r.tokens, bytes(r.decoded)) for r in at_once) == sorted((r.doc_id, r.tokens, bytes(r.decoded)) for r in rows)
    assert decode_tokens(encoded.limit(0), ranks).count() == 0
