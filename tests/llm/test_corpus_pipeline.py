"""What the corpus pipeline hands on from stage to stage."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import SCHEMA, documents


def test_last_stage_returns_the_tokens(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {row[0]: row[1] or "" for row in documents(10)}
    _, encode = corpus_pipeline.STAGES[-1]
    found = encode(spark, spark.createDataFrame(documents(10), SCHEMA), "").collect()
    assert len(found) == len(texts)
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode(texts[row.doc_id]).ids
        assert row.n_tokens == len(ids)
