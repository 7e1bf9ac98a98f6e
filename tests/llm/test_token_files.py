"""Round-trip tests for token files using PyArrow, random access and the Spark reader."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from rowtide.llm import files
from rowtide.llm.pieces import read_tokenizer
from rowtide.llm.token_files import (
    TokenLayout,
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer("word_bpe_49k.json")


@pytest.mark.parametrize(("end_id", "width"), [(1, pa.uint16()), (70_000, pa.uint32())])
def test_round_trip_in_doc_id_order(spark, tmp_path, definition, end_id, width):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 20_000),
        *(generate_text(n, n) for n in range(40)),
    ]
    rows = [(None, "no id"), (-9, "twice"), (-9, "twice"), *enumerate(texts)]
    layout = TokenLayout(
        end_id, pad_id=7, sequence_length=16, batch_sequences=3, file_tokens=100
    )
    path = str(tmp_path / "token files")
    tokenizer = Tokenizer.from_str(definition)
    docs = with_conflicting_columns(documents(session, reversed(rows)), "file", "start")
    manifest = (
        write_token_files(docs, path, definition, layout)
        .orderBy("first_token")
        .collect()
    )

    expected, token_stream = Counter(), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected[doc_id, len(token_stream), len(ids), tuple(ids)] += 1
        token_stream += ids
    actual = read_token_files(spark, path).collect()
    assert Counter((*row[:3], tuple(row.ids)) for row in actual) == expected

    sequences = list(TokenSequences(path))
    token_mask_pairs = [
        pair
        for ids, mask in sequences
        for pair in zip(ids, mask.to_pylist(), strict=True)
    ]
    assert [i for i, is_content in token_mask_pairs if is_content] == token_stream
    assert {i for i, is_content in token_mask_pairs if not is_content} == {7}
    assert all(len(ids) == 16 and not ids.flags.owndata for ids, _ in sequences)
    last_file = manifest[-1]
    assert (
        len(manifest) > 8
        and len(sequences) == last_file.first_sequence + last_file.n_sequences
    )
    schema = pa.ipc.open_stream(f"{path}/{manifest[0].file}").schema
    assert schema.field("input_ids").type == pa.list_(width, 16)


def test_empty_table_writes_empty_dataset_that_cannot_be_overwritten(
    spark, tmp_path, definition
):
    args = (documents(spark, []), str(tmp_path), definition, TokenLayout(1))
    assert write_token_files(*args).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_manifest_excludes_files_from_failed_task_attempts(spark, tmp_path):
    output_dir = files.resolve_output_folder(spark, str(tmp_path))

    def write_and_fail_once(batches):
        name, sink = files.create(output_dir, ".bin")
        with sink:
            sink.write(bytes([TaskContext.get().attemptNumber()]))
        yield pa.record_batch({"file": [name]})
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    files.commit(
        spark.range(0, 2, 1, 2).mapInArrow(write_and_fail_once, "file string"),
        output_dir,
    )
    manifest = files.read_manifest(spark, output_dir).collect()
    assert [files.open_file(output_dir, row.file).read() for row in manifest] == [
        b"\1",
        b"\1",
    ]
    assert len(list(tmp_path.glob("*.bin"))) == 4
