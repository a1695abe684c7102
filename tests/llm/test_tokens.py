"""Token counts, packing and token files against the whole-text encoding. All texts are made up."""

import os
import random
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm import packing, token_counts, token_files
from vigil.llm.tokens import Encoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, length int, ids string, n_tokens string"
TEXTS = [
    None,
    "",
    " ",
    "The quick  brown fox,\n\n it's 3.5 km away!",
    "naïve café\t 中文 text  ",
    "ends with  <|endoftext|> inside",
    "word " * 3000,
    "x" * 5000,
    "a b",
    "a b",
]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "x", None) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], 1, "x", None)], SCHEMA)


def test_encoder_matches_library_on_odd_characters():
    of, chance = Encoder(VOCABULARY, remembered=50), random.Random(5)
    signs = [*"ab. ,!'s1\n\t \r\x1c\x1f\x85\xa0é中́२", "<|endoftext|>", "  ", " ", "​"]
    texts = ["".join(chance.choice(signs) for _ in range(chance.randrange(25))) for _ in range(5000)]
    for k in range(0, len(texts), 700):
        assert of.encode(texts[k : k + 700]) == of.whole(texts[k : k + 700])


def test_encoder_matches_library_on_words_with_marks():
    of, chance = Encoder(VOCABULARY, remembered=50), random.Random(6)
    words, marks = ["Word", "naïve", "it", "ÉTÉ", "ſ", "x" * 60], ["", "", ".", "%%%", "!?", "'s", ".'", "'", "-", "_[", "\\", "1", "\x00", "\x01"]
    texts = ["".join(chance.choice(["", " ", "\n", "\n ", "  "]) + chance.choice(words) + chance.choice(marks) for _ in range(20)) for _ in range(1000)]
    for k in range(0, len(texts), 300):
        assert of.encode(texts[k : k + 300]) == of.whole(texts[k : k + 300])
    assert len(of.known) > 50  # the first batch is remembered, and nothing after it
    before = len(of.known)
    of.encode(["unheard-of"])
    assert len(of.known) == before


def test_splicing_gives_the_whole_text_s_ids(plain):
    of, chance = Encoder(VOCABULARY), random.Random(1)
    for _ in range(60):
        text = "".join(chance.choice(["word", " ", "  ", "\n", "x" * 40, "é", "12", "<|endoftext|>", ".\n\n"]) for _ in range(200))
        assert token_counts.spliced_ids(of, text, chunk=64, overlap=4).tolist() == plain(text)
    assert token_counts.spliced_ids(of, "y" * 999, chunk=50, overlap=5).tolist() == plain("y" * 999)


def test_counts(docs, plain):
    rows = token_counts.token_counts(docs, VOCABULARY, 1024).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in rows) == sorted(
        (i, len((t or "").encode()), n := len(plain(t)), n > 1024) for i, t in [*enumerate(TEXTS), (3, TEXTS[3])]
    )
    assert token_counts.token_counts(docs.limit(0), VOCABULARY).count() == 0


def test_closest_fill_against_all_subsets():
    chance = random.Random(3)
    for _ in range(200):
        counts = {chance.randrange(1, 30): chance.randrange(1, 4) for _ in range(4)}
        room = chance.randrange(60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        used = packing.closest_fill(sorted(counts), counts, room)
        assert all(n <= counts[k] for k, n in used.items())
        assert sum(k * n for k, n in used.items()) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("size", [16, 1024])
def test_packing_keeps_every_token_once(docs, plain, size):
    rows = packing.pack(docs.where("doc_id != 3").repartition(3), VOCABULARY, size).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, bytes(r.ids), r.length, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        if i != 3:
            want = array("I", [*plain(text), 0]).tobytes()
            assert b"".join(p[1] for p in sorted(pieces[i])) == want
            assert all(4 * p[0] == sum(len(q[1]) for q in pieces[i] if q[0] < p[0]) and p[3] == len(want) // 4 for p in pieces[i])
    for places in sequences.values():
        total = sum(n for _, n in places)
        assert [o for o, _ in sorted(places)] == np.cumsum([0, *(n for _, n in sorted(places))]).tolist()[:-1]
        assert total == size or total < size and total & total - 1 == 0
    assert packing.pack(docs.limit(0), VOCABULARY).count() == 0


@pytest.mark.parametrize("size", [8, 1024])
def test_token_files_round_trip(spark, docs, plain, scratch, size):
    files = token_files.write_token_files(docs.repartition(3), f"{scratch}/files", VOCABULARY, size)
    rows = sorted(token_files.read_documents(spark, files).withColumn("sum", F.crc32("ids")).collect(), key=lambda r: r.start)
    start = 0
    for r, (i, text) in zip(rows, sorted([*enumerate(TEXTS), (3, TEXTS[3])], key=lambda x: x[0]), strict=True):
        ids = array("I", [*plain(text), 0])
        assert (r.doc_id, r.start, r.n_tokens, r.sum) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for f in files.collect():
        with pa.memory_map(f.path) as source:
            reader = pa.ipc.open_file(source)
            before = pa.total_allocated_bytes()
            batch = reader.get_batch(0)
            assert batch.column("ids").type.list_size == size and len(batch.column("ids")[0]) == size
            assert pa.total_allocated_bytes() == before  # mapped, not copied
    empty = token_files.write_token_files(docs.limit(0), f"{scratch}/none", VOCABULARY)
    assert token_files.read_documents(spark, empty).count() == 0
