"""Test the BPE automaton against sequential merges, and the codec against `tokenizers`."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortmart.llm import queries
from cohortmart.llm.bpe_automaton import compile_merges
from cohortmart.llm.tokenization import BpeCodec
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_document_rows,
    generate_text,
)
from tests.support import multiset, make_df, get_query_plan


def apply_merges_in_order(word, merges):
    tokens = list(word)
    for pair in merges:
        index = 0
        while index < len(tokens):
            if tuple(tokens[index : index + 2]) == pair:
                tokens[index : index + 2] = ["".join(pair)]
            index += 1
    return tokens


@pytest.mark.parametrize("few_words", [0, 10, 30])
def test_automaton_matches_reference_on_random_merge_lists(few_words):
    rng = random.Random(1)
    for _ in range(300):
        tokens, merges = list("abc"[: rng.randint(1, 3)]), []
        alphabet = tokens.copy()
        for _ in range(rng.randrange(25)):
            pair = tuple(
                rng.choices(tokens, [1 / len(token) ** 2 for token in tokens], k=2)
            )
            if "".join(pair) not in tokens:
                tokens.append("".join(pair))
                merges.append(pair)
        automaton = compile_merges(
            {token: n for n, token in enumerate(tokens)}, alphabet, merges
        )
        words = [rng.choices(alphabet, k=length) for length in range(30)]
        symbols = np.array(
            [alphabet.index(letter) for word in words for letter in word]
        )
        ids, offsets = automaton.walk(
            symbols, np.cumsum([0, *map(len, words)]), few_words
        )
        tokenized_words = [
            [tokens[n] for n in word_ids] for word_ids in np.split(ids, offsets[1:-1])
        ]
        assert tokenized_words == [
            apply_merges_in_order(word, merges) for word in words
        ]


def test_rejects_merge_that_uses_a_token_before_it_is_defined():
    with pytest.raises(ValueError, match="before"):
        compile_merges({"a": 0, "aa": 1, "aaa": 2}, ["a"], [("aa", "a"), ("a", "a")])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, tokenizer_dir, name):
    rng = random.Random(2)
    code_points = [
        *range(0x3000),
        *rng.sample(range(0xE000, 0x20000), 3000),
        *b" 'st\n" * 900,
    ]
    texts = ["".join(map(chr, rng.choices(code_points, k=80))) for _ in range(200)]
    texts += [
        "a<|endoftext|>b <|ENDOFTEXT|><|startoftext|>\u0301",
        "It's 2026, they'll've </w>",
    ]
    texts += [f"{c} a{c}B 1{c}{c}. '{c}" for c in map(chr, range(0x260))]
    texts += [
        "a" * 30_001,
        "".join(rng.choices("etaoin", k=30_000)),
        generate_text(50_000, 1),
        "end ",
    ]
    texts += ["".join(rng.choices("acgt", k=300_000))]
    rows = make_document_rows([*EDGE_CASE_TEXTS, *texts])
    path = f"{tokenizer_dir}/{name}"
    codec = BpeCodec(spark, path)
    tokenizer = Tokenizer.from_file(path)

    encoded_df = make_documents_df(spark, rows, "ids").withColumn(
        "ids", codec.encode("text")
    )
    actual = encoded_df.select("text", "ids", codec.decode("ids")).collect()
    assert len(actual) == len(rows)
    for text, ids, decoded in actual:
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert name.startswith("word") or decoded == (text or "")
    assert (
        make_documents_df(spark, [])
        .select(codec.decode(codec.encode("text")))
        .collect()
        == []
    )

    edge_cases_df = make_df(
        spark, "ids array<bigint>", [(None,), ([],), ([-5, 70, None, 10**9, 127],)]
    )
    decoded = [text for (text,) in edge_cases_df.select(codec.decode("ids")).collect()]
    assert decoded == ["", "", tokenizer.decode([70, 127])]


def test_rejects_tokenizer_with_dropout(spark, tokenizer_dir, tmp_path):
    config = json.loads(
        Path(tokenizer_dir, queries.WORD_TOKENIZER).read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BpeCodec(spark, str(tmp_path / "dropout.json"))


def test_report_matches_reference_on_sample_data(
    spark, tokenizer_dir, sample_dir, sample_texts
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.WORD_TOKENIZER}")
    expected = []
    for doc_id, text in sample_texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs]
        expected.append((doc_id, len(ids), *digests))
    report_df = queries.encoded_documents(spark, sample_dir)
    assert get_query_plan(report_df).count("encode_and_decode(") == 1
    assert multiset(report_df.collect()) == multiset(expected)
