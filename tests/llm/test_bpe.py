"""Test BPE encoding via the word lookup table against the tokenizers library on full texts."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit, when
from tokenizers import AddedToken, Tokenizer, decoders, pre_tokenizers

from tests.llm.samples import EDGE_CASE_ROWS, make_docs, sort_rows, collect_sorted
from wardbook.functions.text import WHITE_SPACE
from wardbook.llm import bpe
from wardbook.llm.corpus import get_word_tokenizer_path
from wardbook.llm.queries import token_round_trip

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize(
    ("name", "head_bytes"),
    [(WORD_ENDS, 0), (WORD_ENDS, 30_000), (WORD_ENDS, 10**7), (BYTE_LEVEL, 30_000)],
)
def test_ids_and_decoded_text_match_tokenizers_library(
    spark, tiny_batches, name, head_bytes
):
    # Synthetic fragments that are special cases for normalization and pre-tokenization.
    fragments = [
        *" \n\t\x1f\u00a0\u2003\u0301'sS1²Σİß.é字",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'ll",
    ]
    rng = random.Random(1)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=25))) for n in range(100, 160)
    ]
    path = get_word_tokenizer_path().with_name(name)
    tokenizer = Tokenizer.from_file(str(path))
    decoded = bpe.decode(bpe.encode(make_docs(spark, rows), path, head_bytes), path)
    expected = sort_rows(
        (doc_id, *round_trip(tokenizer, text)) for doc_id, text in rows
    )
    assert collect_sorted(decoded, "doc_id", "ids", "decoded") == expected


def test_decoder_restores_words_and_truncation_is_ignored(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(get_word_tokenizer_path()))
    path = tmp_path / "t.json"
    tokenizer.decoder = decoders.BPEDecoder("</w>")
    tokenizer.enable_truncation(2)
    tokenizer.save(str(path))
    docs = make_docs(spark, [(1, "unquestionably strange wordforms")])
    assert bpe.decode(bpe.encode(docs, path), path).first().decoded == docs.first().text


@pytest.mark.parametrize("encode", [bpe.encode, bpe.encode_and_decode])
def test_uses_one_python_worker_per_task_even_with_few_rare_words(
    spark, capsys, encode
):
    encode(
        make_docs(spark, [(1, "a few common words")]), get_word_tokenizer_path()
    ).explain()
    nodes = re.findall(r"\b(?:MapInArrow|Exchange)\b", capsys.readouterr().out)
    assert (
        nodes[:3] == ["MapInArrow", "Exchange", "MapInArrow"]
        and nodes.count("MapInArrow") == 2
    )


def test_null_and_unknown_ids_are_skipped(spark):
    ids = when(col("id") == 0, array(*map(lit, [0, None, -5, 10**6, 1])))
    encoded = spark.range(2).select(col("id").alias("doc_id"), ids.alias("ids"))
    decoded = bpe.decode(encoded, get_word_tokenizer_path())
    assert collect_sorted(decoded, "doc_id", "decoded") == [(0, '! "'), (1, "")]


def test_empty_input_returns_no_rows(spark):
    path = get_word_tokenizer_path()
    assert bpe.decode(bpe.encode(make_docs(spark, []), path), path).isEmpty()


def test_whitespace_splitting_preserves_byte_level_ids():
    tokenizer = Tokenizer.from_file(
        str(get_word_tokenizer_path().with_name(BYTE_LEVEL))
    )
    # Synthetic fragments: every kind of whitespace, mixed with anything else that can start a token.
    fragments = [
        *WHITE_SPACE,
        *" " * 20,
        *"\n\n\x1c\u200bas1.é«字の",
        "<|endoftext|>",
        "'ll",
        "the",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=n % 14)) for n in range(20_000)]
    words_per_text = (
        bpe._make_splitter(tokenizer)(pa.array(texts)).as_lists().to_pylist()
    )
    assert list(map("".join, words_per_text)) == texts
    for text, words in zip(texts, words_per_text):
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        assert encoding.ids == round_trip(tokenizer, text)[0]


def test_rejects_tokenizers_that_merge_across_words(spark, tmp_path):
    path = str(get_word_tokenizer_path().with_name(BYTE_LEVEL))
    without_regex, with_phrase, with_rstrip = (
        Tokenizer.from_file(path) for _ in range(3)
    )
    without_regex.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    with_phrase.add_tokens(["two words"])
    with_rstrip.add_tokens([AddedToken("<mask>", rstrip=True)])
    for tokenizer in (without_regex, with_phrase, with_rstrip):
        tokenizer.save(str(tmp_path / "t.json"))
        with pytest.raises(ValueError, match="merges across white space"):
            bpe.encode(make_docs(spark, []), tmp_path / "t.json")


def test_query_hashes_match_tokenizers_library(spark, folders):
    def compute_count_and_hashes(text):
        ids, decoded = round_trip(tokenizer, text)
        hash_inputs = (" ".join(map(str, ids)), decoded)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    tokenizer = Tokenizer.from_file(str(get_word_tokenizer_path()))
    docs = pq.read_table(f"{folders['small']}/documents.parquet").to_pylist()
    expected = sort_rows(
        (doc["doc_id"], *compute_count_and_hashes(doc["text"])) for doc in docs
    )
    assert collect_sorted(token_round_trip(spark, folders["small"]), "*") == expected
