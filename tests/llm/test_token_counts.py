from pathlib import Path
from random import Random
from struct import pack

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from circulation.llm.queries import run_token_counts
from circulation.llm.token_counts import Vocabulary, count_tokens, read_vocabulary
from circulation.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_as_map, read_rows

MODEL = "piece_bpe_32k.model"
# Appending this protobuf fragment to a model file sets its model type to unigram.
UNIGRAM_MODEL_TYPE_OVERRIDE = b"\x12\x02\x18\x01"


def unigram_tokenizer(vocabulary):
    byte_pieces = [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256) if vocabulary.byte_fallback
    ]
    pieces = [("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def test_token_counts_match_unigram_tokenizer(spark, tiny, tmp_path):
    tokenizer = unigram_tokenizer(read_vocabulary(resolve_tokenizer_path(MODEL)))
    texts = [row["text"] for row in read_rows(tiny, "documents")]
    texts += [*EDGE_CASE_TEXTS, "▁marked▁▁spaces", generate_text(1, 40_000)]
    actual = collect_as_map(
        run_token_counts(spark, write_corpus(tmp_path, texts)), "doc_id", "n_tokens"
    )
    assert actual == {
        doc_id: len(tokenizer.encode(text or "")) for doc_id, text in enumerate(texts)
    }


def test_per_word_token_counts_match_sentencepiece(spark, tiny, tmp_path):
    # SentencePiece sums scores in single precision, so this model's -1e9 score would mask the rest.
    model_bytes = Path(resolve_tokenizer_path(MODEL)).read_bytes()
    path = str(tmp_path / "unigram.model")
    Path(path).write_bytes(
        model_bytes.replace(pack("<f", -1e9), pack("<f", -4e4))
        + UNIGRAM_MODEL_TYPE_OVERRIDE
    )
    model = SentencePieceProcessor(model_file=path)
    texts = [row["text"] for row in read_rows(tiny, "documents")[:40]]
    words = sorted(set(" ".join(texts).split()))
    counts_df = count_tokens(documents(spark, words, 1), read_vocabulary(path))
    assert collect_as_map(counts_df, "text", "n_tokens") == {
        word: len(model.encode(word)) for word in words
    }


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_handles_score_ties_and_unknown_characters(spark, byte_fallback):
    # Scores are nearly proportional to length, so paths with different token counts often tie.
    rng = Random(1)
    pieces = {"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)}
    scores = {
        p: -float(len(p) + (rng.random() < 0.2))
        for p in sorted(pieces | {*"ab▁", "▁a"})
    }
    vocabulary = Vocabulary(scores, byte_fallback)
    texts = [
        "".join(rng.choices("aaabbbcc é🎵", k=rng.randrange(40))) for _ in range(600)
    ]
    texts += [
        "".join(rng.choices("aaaabbbbcccé🎵", k=length)) for length in range(250, 300)
    ]
    docs_df = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    tokenizer = unigram_tokenizer(vocabulary)
    actual = count_tokens(docs_df, vocabulary).select("text", "n_tokens").collect()
    assert sorted(actual) == sorted(
        (text, len(tokenizer.encode(text))) for text in texts
    )


def test_empty_table_returns_no_token_counts(spark, tmp_path):
    assert run_token_counts(spark, write_corpus(tmp_path, [])).collect() == []
