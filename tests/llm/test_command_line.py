"""Test that the CLI passes its arguments through to the operators."""

from rainshed.llm.__main__ import main
from rainshed.llm.chunks import get_vocabulary_path
from rainshed.llm.queries import BYTE_TOKENIZER
from tests.llm.texts import collect_by_id, create_documents_df


def test_pack_partitions_output_by_length_bucket(spark, tmp_path):
    create_documents_df(
        spark, ["one two three four five six seven eight"]
    ).write.parquet(str(tmp_path / "in"))
    options = (
        "--tokenizer-file",
        str(get_vocabulary_path(BYTE_TOKENIZER)),
        "--max-length",
        "4",
    )
    main(["pack", str(tmp_path / "in"), str(tmp_path / "out"), *options])
    assert sorted(folder.name for folder in tmp_path.glob("out/length=*")) == [
        "length=1",
        "length=4",
    ]


def test_judge_urls_applies_url_rules_option(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://a.test/de/x"), (2, "http://a.test/en/")],
        "page_id bigint, url string",
    )
    pages.write.parquet(str(tmp_path / "in"))
    main(
        [
            "judge-urls",
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            "--url-rules",
            "block:test/de/",
        ]
    )
    assert collect_by_id(spark.read.parquet(str(tmp_path / "out")), "verdict") == {
        1: "block",
        2: "allow",
    }
