import pickle
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from outskirts.errors import ConfigurationError
from outskirts.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from outskirts.llm.queries import packed_pieces
from outskirts.llm.tokenizing import Encoder, load_vocabulary
from tests.brute_force import read
from tests.llm.made_up import documents, prose
from tests.toy import collect_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\v\0\x1c\x85\xa0 　́.,'~<!1aesZΣİß漢😀",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
    "~\v",
]


def assert_matches_tokenizer(encoder, tokenizer, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    for text, doc_token_ids in zip(
        texts, np.split(token_ids, offsets[1:-1]), strict=True
    ):
        assert (
            doc_token_ids.tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        ), repr(text)


def get_sequence_lengths(pieces, capacity):
    """Return the length of each sequence, asserting that its pieces are contiguous and fit within capacity."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return lengths


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(spark, name):
    rng = Random(1)
    definition = load_vocabulary(spark, name).shipped.value["definition"]
    encoder = Encoder(definition, max_words=500)
    tokenizer = Tokenizer.from_str(definition)
    assert_matches_tokenizer(encoder, tokenizer, [None, ""])
    assert encoder.by_words
    for _ in range(10):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(500)
        ]
        assert_matches_tokenizer(encoder, tokenizer, [*texts, None, prose(rng, 300)])


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.shipped.value["definition"])
    tokenizer.normalizer = normalizers.Prepend("#")
    encoder = Encoder(tokenizer.to_str())
    assert_matches_tokenizer(encoder, tokenizer, ["two words~\v", None])
    assert not encoder.by_words


def test_executors_can_unpickle_vocabulary_without_this_package(spark):
    assert b"outskirts.llm" not in pickle.dumps(
        load_vocabulary(spark, "word_bpe_49k.json").shipped.value
    )


def test_load_vocabulary_requires_tokenizer_dir(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError, match="TOKENIZER_DIR"):
        load_vocabulary(spark, "any.json")


def test_each_placement_minimizes_sum_of_squares():
    def compute_placement_cost(bin_id, size):
        new_levels = fill_levels + Counter({bin_id: size})
        return sum(
            count**2
            for level, count in Counter(new_levels.values()).items()
            if level < 20
        )

    rng = Random(2)
    packer = SumOfSquaresPacker(20)
    fill_levels = Counter()
    for size in rng.choices([3, 4, 7, 9, 11, 12, 20], k=400):
        candidate_bins = [
            bin_id
            for bin_id in [*fill_levels, len(fill_levels)]
            if fill_levels[bin_id] + size <= 20
        ]
        best = min(
            (compute_placement_cost(bin_id, size), -fill_levels[bin_id])
            for bin_id in candidate_bins
        )
        bin_id, offset = packer.place(size)
        assert (
            compute_placement_cost(bin_id, size),
            -offset,
        ) == best and offset == fill_levels[bin_id]
        fill_levels[bin_id] += size


def pack_sizes(sizes, capacity, min_gap):
    """Pack documents of the given sizes and return each document's pieces and each bin's fill level."""
    packer = SumOfSquaresPacker(capacity, min_gap)
    remaining_tokens = sum(sizes) - np.cumsum(sizes)
    fill_levels = Counter()
    pieces = [
        list(packer.pieces(size, remaining))
        for size, remaining in zip(sizes, remaining_tokens.tolist())
    ]
    for size, doc_pieces in zip(sizes, pieces):
        assert [start for start, *_ in doc_pieces] + [size] == [0] + [
            start + length for start, length, *_ in doc_pieces
        ]
        for _, length, bin_id, offset in doc_pieces:
            assert offset == fill_levels[bin_id] and 0 < length <= capacity - offset
            fill_levels[bin_id] += length
    return pieces, fill_levels


@pytest.mark.parametrize(
    "choices", [[257], [3, 500], range(260, 400), range(1, 2000), [1], [512, 1024]]
)
def test_padding_is_bounded_across_length_distributions(choices):
    sizes = Random(4).choices(choices, k=3000)
    _, fill_levels = pack_sizes(sizes, capacity=512, min_gap=4)
    assert 512 * len(fill_levels) - sum(sizes) < 4 * len(fill_levels) + 512


def test_documents_are_split_only_to_fill_leftover_gaps():
    sizes = Random(5).choices(range(1, 300), k=3000)
    pieces, _ = pack_sizes(sizes, capacity=512, min_gap=4)
    unsplit_pieces, _ = pack_sizes(sizes, capacity=512, min_gap=512)
    assert all(len(doc_pieces) == 1 for doc_pieces in unsplit_pieces)
    assert pieces[:2900] == unsplit_pieces[:2900] and pieces != unsplit_pieces


def test_packing_is_independent_of_arrow_batch_size(spark, vocabulary, configure):
    docs_df = documents(spark, [(n, "a " * (9 + n % 3)) for n in range(2000)]).coalesce(
        1
    )
    expected = collect_sorted_tuples(
        pack_documents(docs_df, vocabulary, 2, capacity=16, min_gap=2)
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    assert (
        collect_sorted_tuples(
            pack_documents(docs_df, vocabulary, 2, capacity=16, min_gap=2)
        )
        == expected
    )
    assert len(expected) > 2000


def test_every_token_is_packed_exactly_once(spark, vocabulary, plain_ids):
    rng = Random(3)
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        prose(rng, 5000),
        *(prose(rng, n % 25) for n in range(150)),
    ]
    docs_df = documents(spark, [*enumerate(texts), (2, texts[2]), (None, "orphan")])
    packed_df = pack_documents(docs_df, vocabulary, end_id=2, capacity=64)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 64).collect()
    }

    actual = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset :].startswith(piece.ids)
            and piece.offset in sequence.offsets
        )
        actual[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    expected = {
        doc_id: [*plain_ids(text), 2]
        for doc_id, text in [*enumerate(texts), (None, "orphan")]
    }
    assert actual == expected | {2: 2 * expected[2]}
    for sequence_id, length in get_sequence_lengths(pieces, 64).items():
        padding = np.frombuffer(sequences[sequence_id].ids, "<u4")[length:]
        assert padding.tolist() == [7] * (0 if length.bit_count() == 1 else 64 - length)


def test_packing_is_independent_of_row_order_within_partition(spark, vocabulary):
    docs_df = documents(spark, [(n, "a " * (n * 7 % 30)) for n in range(50)]).coalesce(
        1
    )
    by_text_df, by_id_df = (
        pack_documents(docs_df.sortWithinPartitions(sort_col), vocabulary, 2, 32)
        for sort_col in ("text", "doc_id")
    )
    assert collect_sorted_tuples(by_text_df) == collect_sorted_tuples(by_id_df)
    assert pack_documents(documents(spark, []), vocabulary, 2).isEmpty()


def test_sample_documents_pack_with_little_padding(spark, larger_dir, plain_ids):
    token_ids_by_doc = {
        row["doc_id"]: np.array([*plain_ids(row["text"]), 2], "<u4")
        for row in read(larger_dir, "documents")
    }
    pieces = packed_pieces(spark, larger_dir).collect()
    for piece in pieces:
        doc_token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(doc_token_ids),
            zlib.crc32(doc_token_ids[piece.start :][: piece.length]),
        )
    lengths = get_sequence_lengths(pieces, 4096)
    assert (
        sum(map(len, token_ids_by_doc.values()))
        == lengths.total()
        > 0.99 * 4096 * len(lengths)
    )
