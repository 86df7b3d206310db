import itertools
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeroclime.llm import queries
from aeroclime.llm.arrays import sizes_to_offsets
from aeroclime.llm.huffman import CanonicalCode, code_lengths
from aeroclime.llm.token_files import read_token_files, write_token_files
from aeroclime.llm.tokens import ID_DTYPE, tokenizer_file
from aeroclime.session import setting
from tests.llm.corpora import collect_by_id, read_sample_table


def make_token_df(spark, rows):
    packed = [
        (doc_id, None if ids is None else np.array(ids, ID_DTYPE).tobytes(), 0, "x")
        for doc_id, ids in rows
    ]
    return spark.createDataFrame(
        packed, "doc_id long, ids binary, start int, data string"
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 200), min_size=2, max_size=7), st.integers(3, 5))
def test_code_lengths_are_optimal_within_length_limit(counts, max_length):
    candidates = itertools.combinations_with_replacement(
        range(1, max_length + 1), len(counts)
    )
    costs = [
        np.dot(lengths, sorted(counts)[::-1])
        for lengths in candidates
        if sum(0.5**n for n in lengths) <= 1
    ]
    lengths = code_lengths(np.array(counts), max_length)
    assert lengths.max() <= max_length and (0.5**lengths).sum() == 1
    assert np.dot(lengths.astype(int), counts) == min(costs)


def test_codes_are_canonical_and_infeasible_length_limit_raises():
    code = CanonicalCode(np.array([3, 3, 3, 3, 3, 2, 4, 4], np.uint8), 4)
    codewords = [f"{int(bits):064b}"[:n] for bits, n in zip(code.codes, code.lengths)]
    assert codewords == ["010", "011", "100", "101", "110", "00", "1110", "1111"]
    with pytest.raises(ValueError):
        code_lengths(np.ones(9, int), 3)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 39), max_size=40), min_size=1, max_size=6),
    st.integers(1, 9),
)
def test_encoding_round_trip_with_skewed_counts(sequences, block_size):
    ids = np.array(sum(sequences, []), ID_DTYPE)
    sizes = np.array(list(map(len, sequences)))
    code = CanonicalCode(code_lengths(2 ** np.arange(40), 24), block_size)
    data, byte_offsets, checkpoints = code.encode(ids, sizes_to_offsets(sizes))
    assert (
        code.decode(data.tobytes(), byte_offsets, checkpoints, sizes).tolist()
        == ids.tolist()
    )


def test_block_decodes_independently_of_preceding_bytes():
    ids = np.random.default_rng(0).zipf(1.5, 1000).clip(max=500).astype(ID_DTYPE)
    code = CanonicalCode(code_lengths(np.bincount(ids), 12), 100)
    data, _, checkpoints = code.encode(ids, np.array([0, 1000]))
    data[: checkpoints[7] // 8] = 0
    assert (
        code.decode_blocks(data.tobytes(), checkpoints[7:8], np.array([100])).tolist()
        == ids[700:800].tolist()
    )


def test_multi_file_round_trip_orders_edge_case_rows_by_doc_id(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [
        (int(doc_id), rng.zipf(1.3, 40).clip(max=70_000).tolist())
        for doc_id in rng.permutation(300) * 7 - 500
    ]
    rows += [(2**62, [5] * 400_000), (3, []), (5, None), (6, [1, 2]), (6, [1, 2])]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_token_files(make_token_df(spark, [*rows, (None, [9])]), str(tmp_path))
    assert len(list(tmp_path.glob("*.huf"))) > 1
    rows = sorted((doc_id, ids or []) for doc_id, ids in rows)
    expected = [
        (doc_id, start, ids)
        for (doc_id, ids), start in zip(
            rows, sizes_to_offsets([len(ids) for _, ids in rows])
        )
    ]
    actual = read_token_files(spark, str(tmp_path)).collect()
    assert (
        sorted(
            (row.doc_id, row.start, np.frombuffer(row.ids, ID_DTYPE).tolist())
            for row in actual
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, [4, 4, 4])]])
def test_round_trip_with_at_most_one_distinct_token(spark, tmp_path, rows):
    write_token_files(make_token_df(spark, rows), str(tmp_path))
    actual = read_token_files(spark, str(tmp_path)).collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, ID_DTYPE).tolist()) for row in actual
    ] == rows


def test_rejects_non_empty_output_directory_and_corrupt_file(spark, tmp_path):
    tokens_df = make_token_df(spark, [(1, list(range(500)))])
    write_token_files(tokens_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_files(tokens_df, str(tmp_path))
    (file,) = tmp_path.glob("*.huf")
    data = bytearray(file.read_bytes())
    data[-100] ^= 1
    file.write_bytes(data)
    with pytest.raises(Exception, match="damaged segment"):
        read_token_files(spark, str(tmp_path)).collect()


def test_round_trip_query_on_sample_data(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.BYTE_TOKENIZER))
    start = 0
    actual = collect_by_id(queries.token_file_round_trip(spark, data_dir))
    for document in sorted(
        read_sample_table(data_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(
            [
                *tokenizer.encode(document["text"] or "", add_special_tokens=False).ids,
                0,
            ],
            ID_DTYPE,
        )
        assert actual[document["doc_id"]][1:] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_token_ids_are_read_once_for_counting_and_once_for_encoding(spark, tmp_path):
    n_reads = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def make_token_ids(doc_id):
        n_reads.add(1)
        return np.array([doc_id, 0], ID_DTYPE).tobytes()

    write_token_files(
        spark.range(100).select(
            F.col("id").alias("doc_id"), make_token_ids("id").alias("ids")
        ),
        str(tmp_path),
    )
    assert n_reads.value == 200
    actual = read_token_files(spark, str(tmp_path)).collect()
    assert sorted((row.doc_id, row.start) for row in actual) == [
        (doc_id, 2 * doc_id) for doc_id in range(100)
    ]
