"""Encoding, decoding and alignment against the tokenizers' own libraries."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkmine.llm import alignment, byte_bpe


@pytest.fixture(scope="module")
def texts(spark, odd_documents, sample_documents):
    """Sample and odd rows, and invented mixes of spaces, apostrophes, rare characters and special tokens' strings."""
    draw = random.Random(3)
    parts = [*"ab's 't'rl \n\t　é1½!<|>'' ▁\x00٣🎉", "<|endoftext|>", "<s>", "  ", "the ", "<0x41>", "aaaa", "'re", "'ll"]
    mixes = ["".join(draw.choices(parts, k=draw.randrange(1, 40))) for _ in range(600)]
    rows = spark.createDataFrame([(1000 + i // 2, t) for i, t in enumerate([*mixes, "<|endo", "ftext|>", "<|endoftext|>", "y" * 50_000])], "doc_id long, text string")
    return odd_documents.select("doc_id", "text").unionByName(rows).unionByName(sample_documents.select("doc_id", "text").limit(200)).repartition(3).persist()


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("special", [True, False])
def test_tokens_equal_the_library_and_decode_to_the_text(spark, texts, special):
    tokenizer = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = not special
    got = byte_bpe.decode_tokens(byte_bpe.encode_texts(texts, special=special)).collect()
    want = [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids, r.text or "") for r in texts.collect()]
    assert sorted(((r.doc_id, memoryview(bytes(r.ids)).cast("I").tolist(), r.decoded) for r in got), key=str) == sorted(want, key=str)
    assert all(r.n_tokens == len(r.ids) // 4 for r in got)
    assert byte_bpe.encode_texts(texts.limit(0)).count() == 0


def test_broken_characters_decode_like_the_library(spark):
    tokenizer = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    ids = tokenizer.encode("é🎉 x", add_special_tokens=False).ids
    runs = [ids[i:j] for i in range(len(ids)) for j in range(i, len(ids) + 1)]
    rows = spark.createDataFrame([(i, bytearray(b"".join(x.to_bytes(4, "little") for x in run))) for i, run in enumerate(runs)] + [(-1, None)], "doc_id long, ids binary")
    got = {r.doc_id: r.decoded for r in byte_bpe.decode_tokens(rows).collect()}
    assert got == {i: tokenizer.decode(run, skip_special_tokens=False) for i, run in enumerate(runs)} | {-1: ""}


def _groups(text, tokenizer, pieces):
    """Brute force: the groups (a ids, b ids) between byte offsets at which tokens of both sides end."""
    letters = {letter: b for b, letter in byte_bpe._byte_letters().items()}
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    spell_a = lambda i: bytes(letters[c] for c in tokenizer.id_to_token(i))
    spell_b = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    if not text or b"".join(map(spell_b, b)) != (" " + text).encode():
        return []
    groups, i, j, at_a, at_b = [], 0, 0, 0, 0
    while i < len(a):
        left, right = [a[i]], []
        at_a, i = at_a + len(spell_a(a[i])), i + 1
        while at_a != at_b:
            if at_b < at_a:
                right.append(b[j])
                at_b, j = at_b + len(spell_b(b[j])), j + 1
            else:
                left.append(a[i])
                at_a, i = at_a + len(spell_a(a[i])), i + 1
        groups.append((left, right))
    return groups


def test_alignment_equals_brute_force(spark, texts):
    tokenizer = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=_vocabulary("piece_bpe_32k.model"))
    docs = [(r.doc_id, _groups(r.text or "", tokenizer, pieces)) for r in texts.collect()]
    links = [[(x, y) for a, b in groups for x in a for y in b] for _, groups in docs]
    count = Counter(pair for x in links for pair in set(x))
    best = defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    want = []
    for (doc, groups), x in zip(docs, links):
        spelt = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        want.append((doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(x), hashlib.sha256(spelt.encode()).hexdigest() if spelt else "",
                     sum(count[p] == best[p[0]] for p in x), sum(count[p] for p in x)))
    found = alignment.link_counts(texts)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert alignment.link_counts(texts.limit(0)).count() == 0

    rows = alignment.align_texts(texts).withColumn("in_group", F.expr("forall(overlaps, x -> a_groups[x.a] = b_groups[x.b])")).collect()
    again = []
    for r in rows:
        groups = [([], []) for _ in range(max(r.a_groups, default=-1) + 1)]
        for side, ids, numbers in ((0, r.a_ids, r.a_groups), (1, r.b_ids, r.b_groups)):
            for i, k in zip(ids, numbers):
                groups[k][side].append(i)
        again.append((r.doc_id, groups))
    assert sorted(again, key=str) == sorted(docs, key=str)
    assert all(r.in_group and {x.a for x in r.overlaps} == set(range(len(r.a_ids))) and {x.b for x in r.overlaps} == set(range(len(r.b_ids))) for r in rows)


def test_digests_of_the_documents_table(spark, data_root):
    """The jobs over a whole table give digests of what the libraries give."""
    tables = f"{data_root}/sf0.001"
    tokenizer = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    sha = lambda x: hashlib.sha256(x).hexdigest()
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    ids = {d: tokenizer.encode(t, add_special_tokens=False).ids for d, t in docs.items()}
    want = {(d, len(x), sha(b"".join(i.to_bytes(4, "little") for i in x)), sha(docs[d].encode())) for d, x in ids.items()}
    assert {tuple(r) for r in byte_bpe.encoded_documents(spark, tables).collect()} == want
    assert {r.doc_id for r in alignment.document_alignments(spark, tables).where("n_groups > 0 and length(groups_sha256) = 64").collect()} == {d for d, t in docs.items() if t}
