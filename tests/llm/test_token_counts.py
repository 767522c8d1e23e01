import string
from random import Random

import pytest
from tokenizers import Tokenizer

from offerhouse.llm.queries import document_token_counts
from offerhouse.llm.tables import WORD_TOKENIZER, tokenizer_path
from offerhouse.llm.token_counts import count_tokens
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    make_documents_df,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)


def compute_reference_token_counts(docs, tokenizer_name):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in ((doc_id, text or "") for doc_id, text in docs):
        yield doc_id, len(text.encode()), len(
            tokenizer.encode(text, add_special_tokens=False)
        )


@pytest.mark.parametrize(
    ("name", "broadcast"),
    [(WORD_TOKENIZER, 200), (WORD_TOKENIZER, 0), ("byte_bpe_50k.json", 10**5)],
)
def test_edge_case_counts_match_reference_tokenizer(spark, name, broadcast):
    rng = Random(1)
    fragments = [
        *map(chr, range(0x180)),
        *string.punctuation,
        *" " * 60,
        *generate_words(rng, 60),
    ]
    fragments += ["'s", "'LL", "\u0301", "Σ", "\u2028", "\u3000", "½"] * 5
    fragments += ["<|endoftext|>", "<|startoftext|>"] * 5
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1000)]
    docs = with_edge_case_rows([*texts, " ".join(generate_words(rng, 20_000))])
    input_df = with_conflicting_columns(
        make_documents_df(spark, docs), "n_bytes", "frequency"
    )
    counts_df = count_tokens(
        input_df, tokenizer_path(name), broadcast_pretokens=broadcast
    )
    assert_rows_equal(counts_df, compute_reference_token_counts(docs, name))


def test_sample_counts_match_reference_tokenizer(spark, sample_export):
    docs = read_sample_rows(sample_export, "documents", "doc_id", "text")
    expected = compute_reference_token_counts(docs, WORD_TOKENIZER)
    assert_rows_equal(
        document_token_counts(spark, sample_export),
        ((*row, row[2] > 2048) for row in expected),
    )


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(
        make_documents_df(spark, []), tokenizer_path(WORD_TOKENIZER)
    ).isEmpty()
