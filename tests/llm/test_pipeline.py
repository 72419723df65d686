"""End-to-end tests that the training sequences reflect every pipeline stage."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from rainshed.llm.chunks import get_vocabulary_path
from rainshed.llm.queries import BYTE_TOKENIZER
from rainshed.session import scratch_folder, scratch_scope
from rainshed.sources.files import HadoopFileSystem
from tests.llm.texts import create_documents_df, generate_text


def test_converts_raw_documents_to_training_sequences(spark, tmp_path):
    long_text = generate_text(1, 3000)
    passage = generate_text(2, 60)
    # The email address is synthetic.
    cases = [
        (long_text, long_text),
        (None, None),
        ("too short", None),
        ("buy it now " * 40, None),
        (long_text, None),
        (f"{long_text} again", None),
        (f"{passage} {generate_text(3)}", f"{passage} {generate_text(3)}"),
        (
            f"{generate_text(4)}\n{passage} {generate_text(5)}",
            f"{generate_text(4)}\n{generate_text(5)}",
        ),
        (f"{generate_text(6)} jo@example.org", f"{generate_text(6)} [EMAIL]"),
    ]
    documents_df = create_documents_df(spark, [text for text, _ in cases])
    documents_df.union(documents_df).write.parquet(str(tmp_path / "documents.parquet"))

    token_ids = defaultdict(list)
    for row in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(BYTE_TOKENIZER)))
    assert token_ids == {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, (_, text) in enumerate(cases)
        if text
    }


def test_fully_filtered_corpus_leaves_only_stage_outputs_in_scratch(spark, tmp_path):
    create_documents_df(spark, [None, ""], ids=[None, 1]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with scratch_scope(spark):
        assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
        assert len(HadoopFileSystem(spark).matching(scratch_folder(spark), "*")) == len(
            corpus_pipeline.STAGES
        )
