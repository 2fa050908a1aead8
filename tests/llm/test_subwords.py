import os
import random

import sentencepiece

from shoplake.llm.subwords import encode_and_decode
from tests.llm.rows import ODD_TEXTS, documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(1)
    texts = ODD_TEXTS + ["    ", "  two  spaces ▁ ", "<s> </s> <0x41>", "日本語のテキスト", "ab" * 300]
    texts += ["".join(rng.choice("abcdeinorst  ▁\n.é字🎉=<>_1234") for _ in range(rng.randint(0, 200))) for _ in range(500)]
    texts += ["".join(library.id_to_piece(rng.randint(300, 31999)) for _ in range(30)) for _ in range(500)]
    rows = encode_and_decode(documents(spark, texts), MODEL).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(texts[row["doc_id"]] or "")
        assert row["ids"] == expected
        assert row["decoded"] == library.decode(expected)


def test_no_rows(spark):
    assert encode_and_decode(documents(spark, []), MODEL).count() == 0
