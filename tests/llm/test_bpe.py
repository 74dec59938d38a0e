"""Tests for BPE round trips and parity with the ``tokenizers`` library."""

import json
import os
from pathlib import Path
from random import Random

import pytest
from tokenizers import Tokenizer

from comeback.llm import bpe
from comeback.llm.queries import TOKENIZER_FILE, load_default_vocabulary
from comeback.sources.literals import create_small_df
from tests.llm.support import index_by_id, make_documents_df

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\ufeff\0'\"!<|>stdmS07½٣éß語😀\u0301",
    *[
        "  ",
        "'s",
        "'re",
        "'ve",
        "'ll",
        "the",
        "aa",
        "ab",
        "---",
        "<|endoftext|>",
        "<|endoftext",
    ],
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))


def test_encode_matches_library_and_round_trips_on_edge_cases(spark, library):
    rng = Random(1)
    mixed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(20_000)
    ]
    repeated_texts = [
        unit * count
        for unit in ("a", " ", "-", "0", "ab", "\n")
        for count in range(1, 70)
    ]
    long_texts = [
        "".join(rng.choices("etaoin", k=300_000)),
        "=" * 100_001,
        "word, " * 1_500_000,
    ]
    texts = dict(enumerate([None, "", *mixed_texts, *repeated_texts, *long_texts]))
    encoded = index_by_id(
        bpe.encode(
            make_documents_df(spark, texts), load_default_vocabulary(), round_trip=True
        )
    )
    for doc_id, text in texts.items():
        assert (
            encoded[doc_id].token_ids
            == library.encode(text or "", add_special_tokens=False).ids
        )
        assert encoded[doc_id].decoded_text == (text or "")


def test_special_tokens_do_not_span_documents(spark, library):
    texts = {1: "a<|endof", 2: "text|>b"}
    docs = create_small_df(spark, texts.items(), "doc_id long, text string").coalesce(1)
    encoded = bpe.encode(docs, load_default_vocabulary())
    assert dict(encoded.collect()) == {
        doc_id: library.encode(text).ids for doc_id, text in texts.items()
    }


def test_decode_matches_library_on_arbitrary_ids(spark, library):
    rng = Random(2)
    id_lists = [rng.choices(range(rng.choice([256, 50_400])), k=8) for _ in range(2000)]
    id_lists += [[], [50256], None, [None, -1, 64]]
    tokens_df = create_small_df(
        spark, enumerate(id_lists), "doc_id long, token_ids array<int>"
    )
    decoded = index_by_id(bpe.decode(tokens_df, load_default_vocabulary()))
    for doc_id, ids in enumerate(id_lists):
        valid_ids = [token for token in ids or [] if token is not None and token >= 0]
        assert decoded[doc_id].text == library.decode(
            valid_ids, skip_special_tokens=False
        )


@pytest.mark.parametrize(
    "change",
    [
        lambda spec: spec.update(normalizer={"type": "Lowercase"}),
        lambda spec: spec["model"]["merges"].reverse(),
    ],
    ids=["normaliser", "merge order"],
)
def test_rejects_incompatible_tokenizer_configs(tokenizer_file, tmp_path, change):
    spec = json.loads(tokenizer_file.read_text(encoding="utf-8"))
    change(spec)
    (tmp_path / "changed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="changed.json"):
        bpe.Vocabulary.load(tmp_path / "changed.json")
