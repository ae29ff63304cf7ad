from __future__ import annotations

import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from propensity.llm import jobs
from propensity.llm.packed_ids import PackedIds, bits_per_id, pack, unpack, write_packed
from propensity.llm.token_files import read_token_files, write_token_files
from propensity.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_records, random_text
from tests.support import read_pandas, collect_sorted, settings


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size=-1):
        self.bytes_read += size
        return super().read(size)


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_is_contiguous_and_round_trips_at_every_width(width):
    for count in (0, 1, 8, 29):
        ids = (
            np.random.default_rng(width)
            .integers(0, 1 << width, count, dtype=np.uint64)
            .astype(np.uint32)
        )
        packed = pack(ids, width).tobytes()
        assert int.from_bytes(packed, "little") == sum(
            int(token_id) << width * i for i, token_id in enumerate(ids)
        )
        assert unpack(packed, width)[:count].tolist() == ids.tolist()


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [bits_per_id(max_id) for max_id in (0, 1, 255, 256, 31_999, 50_256)] == [
        1,
        1,
        8,
        9,
        15,
        16,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([256]), 8)


def test_random_access_reads_only_required_blocks():
    ids = np.random.default_rng(0).integers(0, 1 << 15, 100_000).astype(np.uint32)
    file = CountingFile()
    write_packed(file, pa.array([5, None, 9]), np.array([4000, 200, 95_800]), ids, 15)
    assert file.tell() < 100_000 * 15 / 8 + 400
    file.seek(0)
    packed = PackedIds(file)
    assert packed.doc_ids.to_pylist() == [5, None, 9]
    assert packed.document(1).tolist() == ids[4000:4200].tolist()
    assert file.bytes_read < 16_000
    for start, stop in [
        (0, 0),
        (4096, 4096),
        (4095, 8193),
        (99_999, 100_000),
        (100_000, 100_000),
    ]:
        assert packed.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        packed.ids(5, 100_001)
    with pytest.raises(ValueError, match="cut short"):
        PackedIds(io.BytesIO(file.getvalue()[:-9])).document(2)


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, odd_docs, tokenizer_path, library_ids, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            odd_docs, f"file://{tmp_path}", tokenizer_path, end_id=0, ids_per_file=50
        )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = sort_records(
        (doc_id, [*library_ids(text), 0]) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in expected]
    assert sort_records((row.doc_id, row.ids) for row in rows) == expected
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows[:-1])]
    ).tolist()

    files = [
        PackedIds(io.BytesIO(path.read_bytes()))
        for path in sorted((tmp_path / "ids").iterdir())
    ]
    assert len(files) > 5 and {file.width for file in files} == {16}
    stream = np.concatenate([file.ids(0, len(file)) for file in files])
    assert stream.tolist() == [token for row in rows for token in row.ids]


def test_supports_custom_tokenizer_sort_order_and_special_characters_in_path(
    spark, tmp_path
):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = [random_text(20, 1).upper(), "Two  words\n"]
    docs = documents(spark, texts)
    output_dir = str(tmp_path / "100% of the ids")
    write_token_files(docs, output_dir, path, end_id=70_000, order=[-docs.doc_id])
    encodings = Tokenizer.from_file(path).encode_batch(
        texts[::-1], add_special_tokens=False
    )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.ids for row in rows] == [
        [*encoding.ids, 70_000] for encoding in encodings
    ]


def test_empty_input_round_trips_and_overwrite_is_rejected(
    spark, no_docs, tokenizer_path, tmp_path
):
    write_token_files(no_docs, str(tmp_path), tokenizer_path, end_id=0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, str(tmp_path), tokenizer_path, end_id=0)


def test_job_checksums_match_reference_tokenizer(spark, tiny_dir, library_ids):
    docs = read_pandas(tiny_dir, "documents").sort_values("doc_id")
    ids = [np.array([*library_ids(text), 0], "<u4") for text in docs.text]
    offsets = np.cumsum([0, *map(len, ids)]).tolist()
    expected = list(zip(docs.doc_id, offsets, map(len, ids), map(zlib.crc32, ids)))
    assert collect_sorted(jobs.packed_tokens(spark, tiny_dir)) == expected
