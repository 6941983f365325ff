import os
import random
import zlib
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slatewright.llm import packing, queries
from slatewright.llm.tokens import Encoder
from tests.llm.corpus import documents, generate_random_text, read_table_rows

TEXT_FRAGMENTS = [
    *" \n\n\t\r\x1c\x85\xa0\u2003\u3000.,|<'aZ1é中😀",
    "'s",
    "the",
    "<|endoftext|>",
    "x" * 1200,
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
)


def read_tokenizer_definition(name=packing.DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return Encoder(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assemble_sequences(chunks, window):
    """Return each sequence's token count, asserting its chunks are contiguous from offset 0."""
    token_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    assert max(token_counts.values()) <= window
    return list(token_counts.values())


@settings(deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encode, tokenizer = encoders
    ids, offsets = encode(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@settings(deadline=None, max_examples=100)
@given(parts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_batches_with_shared_words_matches_reference_tokenizer(
    encoders, parts
):
    encode, tokenizer = encoders
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr("slatewright.llm.tokens.WORDS_AT_ONCE", 3)
        encoded = list(
            encode.in_parts([pa.array(texts, pa.string()) for texts in parts])
        )
    for texts, (ids, offsets) in zip(parts, encoded, strict=True):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected


def test_token_ids_are_independent_of_adjacent_texts(encoders):
    encode, tokenizer = encoders
    texts = [
        "".join(fragments)
        for fragments in product(["", *" \n|a.'", "<|endoftext|>"], repeat=4)
    ]
    random.Random(14).shuffle(texts)
    ids, offsets = encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@given(st.lists(st.integers(1, 16)), st.integers(16, 33))
def test_best_fit_selects_smallest_sufficient_capacity(lengths, window):
    capacities = []
    for length, (sequence, offset) in zip(
        lengths, packing.best_fit(lengths, window), strict=True
    ):
        best_capacity = min(
            (capacity for capacity in capacities if capacity >= length), default=window
        )
        capacities += [window] * (sequence == len(capacities))
        assert capacities[sequence] == best_capacity == window - offset
        capacities[sequence] -= length


def test_packing_preserves_all_tokens_of_edge_case_documents(spark, ids_of):
    rng = random.Random(12)
    rows = [(i, generate_random_text(rng, rng.randint(1, 40))) for i in range(100)]
    rows += [
        (None, None),
        (100, ""),
        (101, generate_random_text(rng, 30_000)),
        (102, " a" * 63),
    ]
    rows += [(7, "again")] * 900
    packed = packing.pack(documents(spark, rows), window=64, pool_size=200)
    manifest = queries.piece_manifest(packed).collect()
    assert max(np.bincount([entry.sequence_id >> 32 for entry in manifest])) <= 400
    assert sum(assemble_sequences(manifest, 64)) == sum(
        len(ids_of(text)) for _, text in rows
    )

    actual = []
    for sequence in packed.sequences(pad_id=50256).collect():
        *chunks, padding = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        assert len(sequence.ids) == 4 * 64 and set(padding) <= {50256}
        actual += zip(sequence.doc_ids, (chunk.tolist() for chunk in chunks))
    tokenized = [(doc_id, ids_of(text)) for doc_id, text in rows]
    expected = [
        (i, ids[start : start + 64])
        for i, ids in tokenized
        for start in range(0, len(ids), 64)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_sample_data_packs_with_high_utilization(spark, medium_data, ids_of):
    chunks = queries.packed_pieces(spark, medium_data).collect()
    expected = []
    for doc_id, text in read_table_rows(medium_data, "documents", "doc_id", "text"):
        ids = np.array(ids_of(text), "<u4")
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert np.mean(assemble_sequences(chunks, 2048)) > 0.99 * 2048
