"""Token ids against the tiktoken library, and the round trip."""

import os
import random

import numpy as np
import tiktoken

from sparkclim.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def reference():
    ranks = {token: i for i, token in enumerate(bpe.read_ranks(RANKS))}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(1)
    alphabet = "aàbßéÉ 'tsllre\n\t\r 　 \x1c\x85漢字дан🙂👩‍👩‍👧0१½!?.,<|endoftext|>ա́"
    return ["", " ", "\n\n  x", "it's we'll", "<|endoftext|>", "é" * 5000, "aaab" * 20_000,
            *("".join(rng.choice(alphabet) for _ in range(rng.randrange(200))) for _ in range(600))]


def test_ids_equal_the_reference_library_and_decode_to_the_text(spark):
    texts, known = [*odd_texts(), None], reference()
    docs = spark.createDataFrame([(i, t, "old", 1.5) for i, t in enumerate(texts)], "doc_id long, text string, decoded string, token_ids double")
    coded = bpe.encode(docs, RANKS, offsets=True)
    for row in bpe.decode(coded, RANKS).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == known.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        tokens = known.encode_ordinary(text)
        assert list(row.token_starts) == (known.decode_with_offsets(tokens)[1] if tokens else [])


def test_characters_split_alike_in_both_regular_expression_libraries():
    encoder = bpe.Encoder(bpe.build_tokenizer(bpe.read_ranks(RANKS)).to_str())
    for c in map(chr, range(ord(bpe.SAME_CLASSES) + 1)):
        text = f"a{c}1{c}! {c}"
        assert encoder.pattern.findall(text) == [p for p, _ in encoder.splitter.pre_tokenize_str(text)]


def test_digests_of_repeated_null_and_missing_rows(spark):
    rows = [(1, "same text"), (1, "same text"), (None, None), (3, "")]
    got = bpe.digests(spark.createDataFrame(rows, "doc_id long, text string"), RANKS).collect()
    n = len(reference().encode_ordinary("same text"))
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 0), (1, n), (1, n), (3, 0)]
    assert bpe.digests(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
