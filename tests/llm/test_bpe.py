import hashlib
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from staffcast.llm.bpe import Encoder, decoded, encoded, encoding_digests, vocabulary_file, with_token_ids


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_any_mix_of_characters_has_the_ids_of_the_whole(library):
    rng, encoder = random.Random(4), Encoder(vocabulary_file())
    for _ in range(2000):
        text = "x" * rng.choice([0, 2000]) + "".join(rng.choices("ab1é'st .!\n\t\r\x0b\x1c\x1f\x85\xa0\u180e\u2003\u2028\u3000\u200b漢😀", k=rng.randrange(14)))
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_long_unsplit_text_has_the_ids_of_the_whole(library):
    rng, encoder = random.Random(3), Encoder(vocabulary_file())
    for alphabet in ("ab", "aeinrst", "éèüß漢字かな", "0123456789", "!?-=*", "_", "　\n \t", "thenandingaftersuch"):
        for n in (1, 7, 300, 5000):
            piece = "".join(rng.choices(alphabet, k=n))
            text = f"one {piece} two's\n\n<|endoftext|>{piece}'s <|endoftext|>"
            assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids, (alphabet, n)
            if alphabet.isalpha() or alphabet == "_":
                assert encoder.encode_unsplit(piece, leaf=16) == library.encode(piece, add_special_tokens=False).ids, (alphabet, n)


def test_ids_and_text_go_there_and_back(spark, library):
    texts = ["", None, "a<|endoftext|>b", "naïve 😀 text\r\n\tand  more ", "x" * 30000, "\x00\x1c\x85"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    for r in decoded(encoded(docs)).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert bytes(r.token_ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert r.decoded_text == library.decode(ids, skip_special_tokens=False) == (texts[r.doc_id] or "")
    assert with_token_ids(docs.limit(0)).columns == ["doc_id", "text", "token_ids", "n_tokens"]
    assert with_token_ids(docs.limit(0)).count() == 0


def test_digests_of_the_sample_documents(spark, folder, library):
    texts = dict(tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    rows = encoding_digests(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
