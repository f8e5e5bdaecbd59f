import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from circulation.llm.packing import assemble_sequences
from circulation.llm.queries import PACKING_TOKENIZER
from circulation.llm.tokenizing import resolve_tokenizer_path
from circulation.sources.scratch import materialise
from tests.llm.corpus import (
    documents,
    mutate_words,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_as_map, values


def test_stages_drop_expected_rows_and_pack_remaining_documents(spark):
    clean_texts = {
        1: generate_text(1, 300),
        2: generate_text(2, 3000),
        3: generate_text(3, 200, "south"),
    }
    rows = [
        (1, clean_texts[1], "north"),
        (2, clean_texts[2], None),
        (3, clean_texts[3], "south"),
        (3, clean_texts[3], "south"),
        (10, None, "north"),
        (11, generate_text(4).replace(" ", " | "), "north"),
        (20, generate_text(5, 200, "east"), None),
        (30, clean_texts[1].replace(" ", "  "), "north"),
        (40, mutate_words(clean_texts[1], 1, 4), "north"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), extra_ids in zip(
        filters, ([3, 20, 30, 40], [3, 30, 40], [40], []), strict=True
    ):
        columns = docs.columns
        docs = materialise(stage(spark, docs, ""))
        assert docs.columns == columns and values(docs, "doc_id") == [
            *clean_texts,
            *extra_ids,
        ]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    packed = pack(spark, docs, "")
    pieces = sorted(packed.collect())
    sequences = collect_as_map(assemble_sequences(packed), "sequence_id", "ids")
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in pieces
    )
    for doc_id, text in clean_texts.items():
        *ids, end_id = np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id), "<u4"
        )
        assert (tokenizer.decode(ids), end_id) == (text, 2)


def test_language_filter_keeps_all_rows_of_unlabelled_corpus(spark):
    docs = documents(spark, [generate_text(1), generate_text(2)])
    assert corpus_pipeline.filter_by_language(spark, docs, "").count() == 2


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
