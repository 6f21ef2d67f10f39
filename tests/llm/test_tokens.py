from __future__ import annotations

import json
import math
import random
import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from carestrata.llm import jobs
from carestrata.llm.tokens.counts import (
    _TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from carestrata.llm.tokens.packing import OpenBins, assemble_sequences, pack_pieces
from carestrata.llm.tokens.pieces import tokenize_into_pieces
from carestrata.llm.tokens.sentence_pieces import PieceModel
from carestrata.llm.tokens.vocabulary import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, table
from tests.support import collect_records, collect_sorted_tuples

# Synthetic inputs chosen to cover both sides of every text-splitting boundary.
EDGE_CASE_CHARS = [*" \n\t\r\x00\x1c\x85\xa0 ᠎   　", *"aZéÉßÿ×÷İΣςЖ中😀7٣²'.,!%\"|≮́"]
EDGE_CASE_CHARS += [
    "'s",
    "'LL",
    "the",
    " the",
    "  ",
    "\n\n",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request) -> Vocabulary:
    return Vocabulary.load(request.param)


@pytest.fixture(scope="module")
def awkward_rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(30))) for _ in range(6000)
    ]
    unicode_text = " ".join(
        f"{chr(code_point)}a{chr(code_point)} {chr(code_point)}."
        for code_point in range(0x600)
    )
    return [
        *EDGE_CASE_ROWS,
        *enumerate(
            [*texts, unicode_text, generate_text(1, 40_000), "x" * 50_000], start=10
        ),
    ]


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous_packing(packed_pieces: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_token_counts_match_tokenizer(spark, vocabulary, awkward_rows):
    tokenizer = vocabulary.tokenizer()
    expected = [
        (doc_id, len((text or "").encode()), len(encode_text(tokenizer, text)))
        for doc_id, text in awkward_rows
    ]
    assert vocabulary.keeps_words_apart
    assert [
        tuple(row)
        for row in count_tokens(documents(spark, awkward_rows), vocabulary).collect()
    ] == expected


@pytest.mark.parametrize("by_word", [True, False])
def test_token_counts_match_sentencepiece(spark, awkward_rows, by_word):
    model = PieceModel.load("piece_bpe_32k.model")
    assert (
        model.keeps_words_apart
        and "▁the" in model.whole
        and not {"<s>", "<0x41>"} & model.whole
    )
    encode = SentencePieceProcessor(model_proto=model.definition).encode
    rows = [*awkward_rows, (7, "<s> a▁ ▁▁b <0x41></s> ")]
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    counts_df = count_tokens(
        documents(spark, rows), replace(model, keeps_words_apart=by_word)
    )
    assert [tuple(row) for row in counts_df.collect()] == expected


def test_piece_token_ids_match_tokenizer(spark, vocabulary, awkward_rows):
    tokenizer, expected = vocabulary.tokenizer(), []
    for doc_id, text in awkward_rows:
        token_ids = np.array([*encode_text(tokenizer, text), 7], "<u4")
        chunks = np.split(token_ids, range(16, len(token_ids), 16))
        expected += [
            (doc_id, piece_index, 16 * piece_index, len(chunk), chunk.tobytes())
            for piece_index, chunk in enumerate(chunks)
        ]
    pieces_df = tokenize_into_pieces(
        documents(spark, awkward_rows), vocabulary, capacity=16, end_id=7
    )
    assert [tuple(row.values()) for row in collect_records(pieces_df)] == expected


def test_full_word_cache_does_not_change_counts(monkeypatch):
    monkeypatch.setattr("carestrata.llm.tokens.vocabulary.REMEMBERED_BYTES", 60_000)
    vocabulary = Vocabulary.load("byte_bpe_50k.json")
    counter = _TokenCounter(vocabulary, find_single_token_strings(vocabulary))
    tokenizer = vocabulary.tokenizer()
    for text in [
        generate_text(0, 250),
        "",
        generate_text(0, 250),
        *(generate_text(seed, 2000) for seed in range(1, 5)),
    ]:
        assert counter.count(pa.array([text.encode()])).tolist() == [
            len(encode_text(tokenizer, text))
        ]


def test_unreachable_bpe_entry_is_not_counted_as_single_token(spark):
    token_to_id = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    tokenizer = Tokenizer(
        models.BPE(token_to_id, [("b", "c"), ("a", "b"), ("ab", "c")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.enable_truncation(2)
    vocabulary = Vocabulary.of(tokenizer.to_str())
    assert find_single_token_strings(vocabulary) == set(token_to_id) - {"abc"}
    assert collect_sorted_tuples(
        count_tokens(documents(spark, [(1, "abc ab bc")]), vocabulary)
    ) == [(1, 9, 4)]


def test_texts_are_not_split_when_tokens_can_span_words():
    tokenizer_config = json.loads(Vocabulary.load("byte_bpe_50k.json").definition)
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    segments, _, _ = Vocabulary.of(json.dumps(tokenizer_config)).cut(
        pa.array([b"a b, c", b"", b"d e"])
    )
    assert segments == [b"a b, c", b"d e"]


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_each_piece_is_placed_in_best_fit_bin(case):
    capacity, lengths = case
    bins = OpenBins(capacity)
    bin_usage = defaultdict(int)
    for length in lengths:
        best_fit_usage = max(
            (used for used in bin_usage.values() if used + length <= capacity),
            default=0,
        )
        bin_id, offset = bins.place(length)
        assert offset == bin_usage[bin_id] == best_fit_usage
        bin_usage[bin_id] += length


def test_sequence_packing_round_trips(spark):
    vocabulary = Vocabulary.load("word_bpe_49k.json")
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id, doc_id % 90)) for doc_id in range(10, 600)),
        (600, generate_text(1, 20_000)),
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), vocabulary, capacity=128, end_id=0
    )
    packed_df = pack_pieces(pieces_df, capacity=128, pieces_per_shard=400)
    assert_contiguous_packing(collect_records(packed_df), 128)
    unpacked = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 128], strict=True
        )
    ]
    assert sorted(unpacked, key=repr) == sorted(
        collect_sorted_tuples(pieces_df.select("doc_id", "ids")), key=repr
    )
    repacked_df = pack_pieces(
        packed_df.repartition(5), capacity=128, pieces_per_shard=400
    )
    assert collect_sorted_tuples(repacked_df) == collect_sorted_tuples(packed_df)


def test_packing_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(Exception, match="doesn't fit"):
        pack_pieces(spark.range(1).selectExpr("9 AS length"), capacity=8).collect()


def test_empty_input_returns_empty_output(spark):
    assert jobs.build_packing_plan(documents(spark, [])).isEmpty()
    assert count_tokens(
        documents(spark, []), Vocabulary.load("byte_bpe_50k.json")
    ).isEmpty()


def test_packing_job_preserves_tokens_and_is_near_optimal(spark, sample_dir):
    tokenizer = Vocabulary.load("word_bpe_49k.json").tokenizer()
    expected = set()
    for row in table(sample_dir, "documents"):
        token_ids = np.array([*encode_text(tokenizer, row["text"]), 0], "<u4")
        expected |= {
            (row["doc_id"], start, zlib.crc32(token_ids[start : start + 2048]))
            for start in range(0, len(token_ids), 2048)
        }
    packed_pieces = collect_records(jobs.packed_sequences(spark, sample_dir))
    assert sorted(
        (piece["doc_id"], piece["start"], piece["ids_crc32"]) for piece in packed_pieces
    ) == sorted(expected)
    assert assert_contiguous_packing(packed_pieces, 2048) <= 1.005 * math.ceil(
        sum(piece["length"] for piece in packed_pieces) / 2048
    )


def test_token_count_job_flags_documents_over_limit(spark, sample_dir):
    tokenizer = Vocabulary.load("byte_bpe_50k.json").tokenizer()
    expected_counts = {
        row["doc_id"]: len(encode_text(tokenizer, row["text"]))
        for row in table(sample_dir, "documents")
    }
    counts_df = jobs.token_counts(spark, sample_dir).select(
        "doc_id", "n_tokens", "over_limit"
    )
    assert collect_sorted_tuples(counts_df) == sorted(
        (doc_id, count, count > 1024) for doc_id, count in expected_counts.items()
    )
