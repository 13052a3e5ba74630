"""LLM CLI tests. The WARC archive is synthetic."""

import gzip

import pytest

from orderlake.llm import warc
from orderlake.llm.cli import main
from orderlake.llm.corpus import read_corpus
from tests.comparing import assert_rows_equal


def test_writes_output_and_refuses_to_overwrite(spark, small_dir, tmp_path):
    command = ["chat-texts", "--data", small_dir, "--output", str(tmp_path / "out")]
    main(command)
    with pytest.raises(Exception, match="already exists"):
        main(command)
    output_df = spark.read.parquet(str(tmp_path / "out")).filter(
        "part = 0 AND text LIKE '<chat>%'"
    )
    conversations = read_corpus(spark, small_dir, "conversations")
    assert_rows_equal(
        output_df.select("conv_id"), conversations.select("conv_id").distinct()
    )


def test_writes_normalised_archives_and_report(spark, tmp_path):
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(gzip.compress(record * 3))
    main(
        [
            "normalise-archives",
            "--data",
            f"{tmp_path}/in",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    report = spark.read.parquet(f"{tmp_path}/out/report")
    archive_dir = f"{tmp_path}/out/archives"
    assert_rows_equal(report.select("records", "fault"), [(3, None)])
    records = warc.read_records(warc.read_index(spark, archive_dir), archive_dir)
    assert_rows_equal(records.select("payload"), [(b"hi",)] * 3)
